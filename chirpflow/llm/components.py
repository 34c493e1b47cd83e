"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.sources.stages import work_root

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and go on from there, so a lost executor loses nothing.

    Shuffle files that led to them are removed at once, as nothing reads them again.
    """
    work_root(spark)
    before = spark.conf.get(REMOVE_SHUFFLES, None)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        return rows.select("*").checkpoint()  # a new query, as the setting counts when a query is made
    finally:
        if before is None:
            spark.conf.unset(REMOVE_SHUFFLES)
        else:
            spark.conf.set(REMOVE_SHUFFLES, before)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one: the larger neighbours, or the smaller ones and the node."""
    if large:
        ends = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        node, other = "high", "low"
    else:
        ends, node, other = links, "high", "low"
    smallest = ends.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("least"))
    smallest = smallest.withColumn("least", F.least("node", "least"))
    met = ends.join(smallest, ends[node] == smallest["node"])
    if large:
        out = met.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        own = smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))
        out = met.select(F.col("low").alias("high"), F.col("least").alias("low")).union(own)
    return out.where("high <> low").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) of every linked node, where component is the smallest node reachable.

    ``links`` has two columns of one orderable type, in any direction; repeated
    links, self-links and links with a null end add nothing. A node with many
    links is handled by partial minima and a join, never as one group.
    """
    one, two = (F.col(f"`{c}`") for c in links.columns)
    links = saved(
        spark,
        links.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
        .where(one.isNotNull() & two.isNotNull() & (one != two))
        .distinct(),
    )
    digest = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == digest or now[0] == 0:
            break
        digest = now
        links = saved(spark, _star(_star(links, large=True), large=False))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
