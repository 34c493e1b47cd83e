"""The key-value bulk load: contact lines to cells, malformed lines to rejects.

The functions taking ``(spark, folder)`` read ``cell_lines`` from ``folder``
and are the registered queries of this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.sources import cells, stages


def load_cells(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Store ``cells`` and ``rejects`` under ``out_dir``; returns the stored cells."""
    stages.materialize(spark, f"{out_dir}/rejects", lambda: cells.cell_line_rejects(lines))
    return stages.materialize(
        spark, f"{out_dir}/cells", lambda: cells.to_cells(cells.read_cell_lines(lines)), cells.write_cells
    )


def load_contact_cells(spark: SparkSession, folder: str) -> DataFrame:
    return load_cells(spark, cells.cell_lines(spark, folder), stages.new_run_dir(spark, "cells"))


def read_cell_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cells.read_cell_lines(cells.cell_lines(spark, folder))


def cell_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return cells.cell_line_rejects(cells.cell_lines(spark, folder))
