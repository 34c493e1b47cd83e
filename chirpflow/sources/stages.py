"""Stored stage tables and the job's working folder.

Stages are unpartitioned Parquet tables. ``materialize`` writes a stage into a
fresh staging folder and renames it into place only once the write has
committed, so a stage folder is either absent or complete: a rerun after a stop
reuses finished stages and recomputes the rest, and never appends to a stage.
On object stores without atomic rename, point the working folder at a file
system that has one (HDFS, or a cloud file system with hierarchical names).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# A page is as large as its row group, and values are written as they are: only then does the
# compression see that a long array repeats that of the row before.
LARGE_ROW_GROUPS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(32 << 20),
    "parquet.block.row.count.limit": "256",
    "parquet.page.size.row.check.min": "1",
}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    # Hadoop would move the folder inside an existing one.
    if fs.exists(hdst) or not fs.rename(hsrc, hdst):
        raise RuntimeError(f"could not move {src} to {dst}; does {dst} already exist?")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def work_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and streaming progress.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, which is then set as its
    checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    root = tempfile.mkdtemp(prefix="chirpflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the working folder."""
    return f"{work_root(spark)}/chirpflow/{job}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` stored as a table in the shared folder, so that repeated steps start from there.

    A table has its real size. ``DataFrame.checkpoint`` would keep the estimate, which every
    join multiplies, until planning alone takes minutes.
    """
    spark = rows.sparkSession
    path = f"{new_run_dir(spark, 'step')}/rows"
    write_stage(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_stage(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as unpartitioned Parquet; by default fail if ``path`` exists."""
    df.write.mode(mode).parquet(path)


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write ``df``, whose rows may hold megabytes each, in small row groups, repeated arrays in little space.

    Spark reads up to 4096 rows of a row group at once, and by default writes at least
    100 before it looks at their size; with such rows either fills an executor's memory.
    """
    df.write.options(**LARGE_ROW_GROUPS).parquet(path)


def materialize(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    writer: Callable[[DataFrame, str], None] | None = None,
) -> DataFrame:
    """Reuse the committed table at ``path`` or build, write and move it there.

    ``build`` is only called when the stage is missing, so finished stages cost
    nothing on a rerun. The write goes to a staging folder beside ``path`` and
    is renamed into place after it commits, so readers never see half a table.
    """
    if not is_complete(spark, path):
        staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
        df = build()
        if writer is None:
            write_stage(df, staging)
        else:
            writer(df, staging)
        rename(spark, staging, path)
    return read_stage(spark, path)
