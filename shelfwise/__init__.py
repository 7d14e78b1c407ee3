"""Retail store analytics on Spark.

Reports, table-maintenance jobs and constraint checks over the tables of a
chain of grocery store tills (catalogue, people, sales history, alerts and
request feeds), written as DataFrame plans that Spark's optimizer can push
down, prune and parallelise.
"""

from shelfwise.sources.tables import StoreTables, read_table

__all__ = ["StoreTables", "read_table"]
