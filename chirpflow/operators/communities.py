"""Communities of users who interact mostly among themselves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.network import REPLY_WEIGHT

STEPS = 4  # moves between two looks at what they gained


def _ties(reacted: DataFrame) -> DataFrame:
    """``one, two, weight``: how much two different users interact, from both ends."""
    weight = F.when(F.col("kind") == "reply", REPLY_WEIGHT).otherwise(1)
    pairs = reacted.where("author <> target").groupBy(F.least("author", "target").alias("a"), F.greatest("author", "target").alias("b"))
    ends = F.array(F.struct(F.col("a").alias("one"), F.col("b").alias("two")), F.struct(F.col("b").alias("one"), F.col("a").alias("two")))
    return pairs.agg(F.sum(weight).alias("weight")).select(F.inline(ends), "weight")


def _moved(ties: DataFrame, members: DataFrame, everything: int, step: int) -> DataFrame:
    """``members`` after half of them, chosen by hash, moved to the community that suits them best.

    A community suits a member by the weight of their ties to it, less what
    chance would give between the two. Equal ones go to the smallest id.
    """
    places = members.select(F.col("member").alias("two"), "community").hint("merge")
    toward = ties.where("one <> two").join(places, "two").groupBy(F.col("one").alias("member"), "community").agg(F.sum("weight").alias("near"))
    stay = members.select("member", "community", F.lit(0).cast("long").alias("near"))
    options = toward.union(stay).groupBy("member", "community").agg(F.sum("near").alias("near"))
    sizes = members.groupBy("community").agg(F.sum("degree").alias("size"))
    own = members.select("member", "degree", F.col("community").alias("own"))
    others = F.col("size") - F.when(F.col("community") == F.col("own"), F.col("degree")).otherwise(0)
    suits = F.col("near") - F.col("degree").cast("double") * others / F.lit(everything)
    best = F.min_by("community", F.struct(-suits, F.col("community") != F.col("own"), "community"))
    chosen = options.join(sizes.hint("merge"), "community").join(own.hint("merge"), "member").groupBy("member", "degree", "own").agg(best.alias("best"))
    moves = F.pmod(F.xxhash64("member", F.lit(step)), F.lit(2)) == 0
    return chosen.select("member", F.when(moves, F.col("best")).otherwise(F.col("own")).alias("community"), "degree")


def _modularity(ties: DataFrame, members: DataFrame, everything: int) -> float:
    """The share of ties inside communities, less the share that chance would give; from whole numbers, so repeatable."""
    one, two = (members.select(F.col("member").alias(end), F.col("community").alias(f"in_{end}")).hint("merge") for end in ("one", "two"))
    inside = ties.join(one, "one").join(two, "two").where("in_one = in_two").agg(F.sum("weight")).first()[0] or 0
    size = F.sum("degree").cast("decimal(19,0)")
    squares = members.groupBy("community").agg(size.alias("size")).agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0
    return inside / everything - int(squares) / everything**2


def user_communities(reacted: DataFrame, store: Callable[[DataFrame], DataFrame], precision: float = 0.01) -> DataFrame:
    """``user_id_str, community, members``: each user's community, named after its smallest user id.

    Users start alone and move to where their ties are stronger than chance
    would have it. Once that gains less than ``precision``, each community becomes one member
    of a smaller graph, and the same goes on there until nothing is gained.
    Ties and communities only meet in joins and sums, which Spark combines and splits,
    so neither a user whom everybody knows nor a large community fills one task. The many joins
    merge sorted tables: to broadcast one, Spark would collect it on the driver each time.
    """
    ties = store(_ties(reacted))
    everything = ties.agg(F.sum("weight")).first()[0]
    users = store(ties.select(F.col("one").alias("user"), F.col("one").alias("member")).distinct())
    reached = -1.0
    while everything:
        alone = ties.groupBy(F.col("one").alias("member")).agg(F.sum("weight").alias("degree"))
        members = store(alone.select("member", F.col("member").alias("community"), "degree"))
        best, kept, step = _modularity(ties, members, everything), None, 0
        while True:
            for step in range(step + 1, step + 1 + STEPS):
                members = store(_moved(ties, members, everything, step))
            quality = _modularity(ties, members, everything)
            gained = quality - best
            if gained > 0:
                best, kept = quality, members
            if gained <= precision:
                break
        if kept is None or best - reached <= precision:
            break
        reached = best
        place = kept.select("member", "community").hint("merge")
        users = store(users.join(place, "member").select("user", F.col("community").alias("member")))
        one, two = (place.withColumnsRenamed({"member": end, "community": f"in_{end}"}).hint("merge") for end in ("one", "two"))
        joined = ties.join(one, "one").join(two, "two").groupBy(F.col("in_one").alias("one"), F.col("in_two").alias("two"))
        ties = store(joined.agg(F.sum("weight").alias("weight")))
    named = users.groupBy("member").agg(F.min("user").alias("community"), F.count("*").alias("members"))
    return users.join(named.hint("merge"), "member").select(F.col("user").alias("user_id_str"), "community", "members")
