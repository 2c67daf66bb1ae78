"""Candidate grouping for set similarity joins, without pairwise comparisons.

Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). There are no false negatives: two similar sets always share a group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.shuffles import with_group_aggregates
from gaugeflow.session import materialize


def group_by_prefixes(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return ``(group, id)`` rows in which sets that meet the similarity threshold share a group.

    Shingles are ordered from rarest to most common. The number remaining in a set from the first
    shared shingle onward bounds the overlap, and therefore the size of the other set. Pages that
    share only boilerplate have too few shingles remaining at that point and join no group.
    """
    size, shingle_key = F.col("size"), ["shingle"]
    sized_sets = shingle_sets.select("id", F.size("shingles").alias("size"), "shingles")
    shared_postings = with_group_aggregates(
        sized_sets.select("id", size, F.explode("shingles").alias("shingle")),
        shingle_key,
        {"holders": F.count("*")},
        spread_by="id",
        refine=lambda shingle_stats: shingle_stats.filter("holders > 1"),
    )
    most_common_first = Window.partitionBy("id").orderBy(
        F.desc("holders"), F.desc("shingle")
    )
    n_remaining = F.row_number().over(most_common_first).cast("long")
    prefixes = (
        shared_postings.select("id", size, "shingle", n_remaining.alias("n_left"))
        .filter(100 * F.col("n_left") >= threshold_percent * size.cast("long"))
        .withColumn(
            "room",
            F.expr(
                f"{100 + threshold_percent} * n_left DIV {threshold_percent} - size"
            ),
        )
    )
    size_bound_aggs = {"least_size": F.min(size), "most_room": F.max("room")}
    prefix_postings = with_group_aggregates(
        prefixes,
        shingle_key,
        {"holders": F.count("*"), "group": F.min("id"), **size_bound_aggs},
        spread_by="id",
        refine=lambda shingle_stats: shingle_stats.filter(
            "holders > 1 AND least_size <= most_room"
        ),
    )
    candidates = prefix_postings.filter("least_size <= room AND size <= most_room")
    return _merge_groups(materialize(candidates.select("group", "id").distinct()))


def _merge_groups(members: DataFrame) -> DataFrame:
    """Merge each group into the lowest-numbered group that its first member belongs to.

    This collapses the many posting lists of a near-duplicate cluster into one group, so its members
    are compared only once.
    """
    min_groups = members.groupBy("id").agg(F.min("group")).toDF("group", "lowest")
    with_min_group = with_group_aggregates(
        members,
        ["group"],
        {},
        "id",
        refine=lambda groups: groups.join(min_groups, "group", "left"),
    )
    return with_min_group.select(
        F.least("group", "lowest").alias("group"), "id"
    ).distinct()
