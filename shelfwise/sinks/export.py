"""Exporting a report result as CSV, JSON lines or a Markdown table.

Every format is written by the executors, one file per partition: CSV files
each carry a header line, JSON files hold one object per line, and each
Markdown file is a complete table (header line, separator line, then one
' | '-joined line per row, in which a backslash stands before backslashes and
bars, and line breaks are written as \\n and \\r). Nothing passes through the driver, so a report
of any size exports. An empty result writes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

FORMATS = ("csv", "json", "markdown")


def _markdown_lines(columns: list[str]):
    header = " | ".join(columns)
    separator = " | ".join("---" for _ in columns)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Called once per partition: the partition's file starts with the
        # table header, then its rows follow in order.
        yield pd.DataFrame({"value": [header, separator]})
        for batch in batches:
            yield batch[["value"]]

    return per_partition


def _markdown_cell(column: str) -> Column:
    cell = F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))
    for plain, escaped in (("\\", "\\\\"), ("|", "\\|"), ("\n", "\\n"), ("\r", "\\r")):
        cell = F.replace(cell, F.lit(plain), F.lit(escaped))
    return cell


def export_report(df: DataFrame, path: str, fmt: str) -> DataFrame:
    """Write `df` below folder `path` in format `fmt` (csv, json or
    markdown) and return one row: format, rows_written, written.

    An unknown format raises ValueError before anything is written; an empty
    result writes nothing and reports 0 rows.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported export format: {fmt!r} (use one of {', '.join(FORMATS)})")
    spark = df.sparkSession
    if df.isEmpty():
        return spark.createDataFrame([(fmt, 0, False)], "format string, rows_written bigint, written boolean")
    written = Observation()
    rows = df.observe(written, F.count(F.lit(1)).alias("n"))
    if fmt == "csv":
        # Leading and trailing spaces are data (names may carry them), and quotes are doubled.
        rows.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    elif fmt == "json":
        rows.write.option("ignoreNullFields", False).json(path)
    else:
        lines = rows.select(F.concat_ws(" | ", *map(_markdown_cell, df.columns)).alias("value"))
        lines.mapInPandas(_markdown_lines(df.columns), "value string").write.text(path)
    return spark.createDataFrame([(fmt, written.get["n"], True)], "format string, rows_written bigint, written boolean")
