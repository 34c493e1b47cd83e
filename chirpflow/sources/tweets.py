"""Tweet sources: stored captures and raw JSON dump lines.

JSON lines are parsed with Spark's variant type, which lets each declared field
be checked for its JSON kind: a bigint field takes only an integer that fits
64 bits, a string field only a string, a struct only an object and a list only
an array; anything else, a missing key or a JSON null gives null. Lines that
are not one JSON object (empty, junk, truncated, ``null``, arrays) give no
tweet row and are kept apart, with their file and line number, for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.schemas import TWEET_SCHEMA

# A JSON text is an object exactly when its first non-blank character is '{'.
_OBJECT_START = r"^[ \t\r\n]*\{"


def read_raw_tweets(spark: SparkSession, path: str) -> DataFrame:
    """Stored tweet captures (Parquet), read with the declared tweet schema."""
    return spark.read.schema(TWEET_SCHEMA).parquet(path)


def raw_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_tweets(spark, f"{folder}/raw_tweets.parquet")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of JSON dump files (plain or gzip; a file, folder or glob).

    Returns ``source_file, line_no, line`` with 0-based line numbers per file.
    Plain files may be split across tasks, so a line's number is its offset in
    its split plus the line count of the file's earlier splits. The split
    counts form a small table (one row per split), so no file is ever gathered
    into a single task.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("source_file", "_split").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("source_file").orderBy("_split")
    splits = splits.withColumn("_base", F.sum("_n").over(before) - F.col("_n"))
    return lines.join(splits, ["source_file", "_split"]).select(
        "source_file",
        (F.col("_base") + F.col("_seq") - F.col("_first")).alias("line_no"),
        "line",
    )


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _typed(v: Column, dtype: T.DataType) -> Column:
    """The variant ``v`` as ``dtype`` when it has the matching JSON kind, else null."""
    kind = _kind(v)
    if isinstance(dtype, T.LongType):
        return F.when(kind == "BIGINT", F.variant_get(v, "$", "bigint"))
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.variant_get(v, "$", "string"))
    if isinstance(dtype, T.StructType):
        fields = [
            _typed(F.variant_get(v, f"$.{f.name}", "variant"), f.dataType).alias(f.name)
            for f in dtype.fields
        ]
        return F.when(kind.startswith("OBJECT"), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        elements = F.variant_get(v, "$", "array<variant>")
        return F.when(
            kind.startswith("ARRAY"),
            F.transform(elements, lambda e: _typed(e, dtype.elementType)),
        )
    raise TypeError(f"no JSON kind rule for {dtype.simpleString()}")


def _with_parsed(lines: DataFrame) -> DataFrame:
    """Add ``_doc``, the line's object, or null if the line is anything else.

    The parser stops after the first value, so a line only counts if it also
    parses inside a list and inside an object: text after the object breaks one
    of the two. Of repeated keys the last counts, for which the session's
    ``spark.sql.variant.allowDuplicateKeys`` is switched on.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col("line")
    parsed = F.try_parse_json(line)
    alone = [F.concat(F.lit("["), line, F.lit("]")), F.concat(F.lit('{"v":'), line, F.lit("}"))]
    is_object = line.rlike(_OBJECT_START) & parsed.isNotNull()
    for text in alone:
        is_object = is_object & F.try_parse_json(text).isNotNull()
    return lines.withColumn("_doc", F.when(is_object, parsed))


def parse_tweet_lines(lines: DataFrame, schema: T.StructType = TWEET_SCHEMA) -> DataFrame:
    """Typed nested tweet rows, one per line that is a JSON object.

    ``lines`` has ``source_file, line_no, line``. Unknown fields are ignored;
    objects without tweet fields (delete notices, limits) give rows of nulls
    that later validation drops.
    """
    doc = _with_parsed(lines).filter(F.col("_doc").isNotNull())
    fields = [
        _typed(F.variant_get(F.col("_doc"), f"$.{f.name}", "variant"), f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return doc.select("source_file", "line_no", *fields)


def malformed_tweet_lines(lines: DataFrame) -> DataFrame:
    """The lines that are not one JSON object, as given."""
    return (
        _with_parsed(lines)
        .filter(F.col("_doc").isNull())
        .select("source_file", "line_no", "line")
    )


def tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/tweet_lines.parquet")


def deleted_tweets(lines: DataFrame) -> DataFrame:
    """``id`` of every tweet that a line reports as deleted, each once."""
    notice = F.variant_get(F.col("_doc"), "$.delete.status.id", "variant")
    return _with_parsed(lines).select(_typed(notice, T.LongType()).alias("id")).where("id is not null").distinct()
