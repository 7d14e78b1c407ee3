"""Reports, derived summaries, maintenance jobs and constraint checks.

Each function takes a `StoreTables` (plus parameters such as the as-of date)
and returns a DataFrame; nothing is collected to the driver.
"""
