"""Runnable jobs: each function takes a Spark session and the folder that
holds the store tables, plus the job's parameters, and returns a DataFrame.
Multi-report runs (the nightly inventory run, ingestion, snapshots) live here
as well."""
