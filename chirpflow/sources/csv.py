"""Headerless CSV as positional string columns ``_c0, _c1, ...``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Values keep their edge spaces, and a quote inside a value is doubled.
_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def read_headerless_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every field stays a string; nothing is inferred. Empty values become null.

    With ``multi_line`` values may hold line breaks, and each file is read by one
    task, so large inputs should come as many files. Without it, files are split
    among tasks and every line is a row.
    """
    return spark.read.options(**_OPTIONS, multiLine=multi_line).csv(path)


def write_headerless_csv(df: DataFrame, path: str) -> None:
    df.write.options(**_OPTIONS).csv(path)
