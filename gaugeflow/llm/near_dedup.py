"""Near-duplicate detection using an inverted index over MinHash signature coordinates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gaugeflow.llm import texts
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.linking import link_within_groups
from gaugeflow.llm.minhash import SimilaritySettings
from gaugeflow.llm.prefix_filter import group_by_prefixes
from gaugeflow.llm.shuffles import (
    materialize_and_release,
    materialize_and_clean_up,
    with_group_aggregates,
)
from gaugeflow.llm.tasks import Rows, map_partitions
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.session import materialize

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, signature array<bigint>, marks binary"
# When sizing a block of texts, this many shingles count as one additional document.
_SHINGLES_PER_ROW = 512
# At this group size and above, prefix filtering is cheaper than worst-case pairwise comparison.
_LARGE_GROUP_THRESHOLD = 32


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster documents into connected components of similar texts and flag one to keep in each.

    1. Documents with identical shingle sets are linked and deduplicated to one representative.
    2. Each set is indexed by every (coordinate, value) of its signature. A pair with
       ``min_matches`` collisions must share a posting list outside each set's ``min_matches - 1``
       longest, so those are skipped and only the remaining prefix of short lists is merged.
    3. Within the merged lists, collisions are counted over the full signatures. Shared boilerplate
       inflates lists with dissimilar texts, so an exact prefix filter splits large groups first.
    4. Candidates that reach the threshold are joined to their texts and verified on full sets.

    Steps 3 and 4 run in blocks of about ``block_rows`` and never materialize all pairs in a group.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its component) and the ``kept`` flag.

    Null texts and texts without words are never linked, and long texts are not truncated. A row
    with a null id is kept, with a null component. Rows that share an id are treated as one
    document, linked through any of their texts, and each still gets an output row. Other columns
    are ignored, and empty input returns no rows.
    """

    def build() -> DataFrame:
        sketches = materialize(_compute_sketches(docs, similarity))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        shingle_sets = materialize_and_release(
            _deduplicate_shingle_sets(valid_sketches)
        )
        memberships = materialize_and_release(
            _merge_prefix_lists(shingle_sets, similarity.min_matches)
        )
        memberships = _split_large_groups(memberships, shingle_sets, docs, similarity)
        candidates = materialize(
            _find_candidates(memberships, shingle_sets, similarity, block_rows)
        )
        verified_edges = _verify_candidates(candidates, docs, similarity, block_rows)

        first_id_agg = {"first_id": F.min("doc_id")}
        exact_matches = with_group_aggregates(
            valid_sketches, ["set_digest"], first_id_agg, spread_by="doc_id"
        )
        roots = connected_components(
            verified_edges.union(exact_matches.select("doc_id", "first_id"))
        )
        return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )

    return materialize_and_clean_up(build)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps, with all their original columns."""
    duplicate_ids = (
        mark_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select(texts.doc_id(), texts.row_struct())
    return rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_partition(rows: Rows) -> Rows:
        for doc_id, text in rows:
            shingles = similarity.shingles(text)
            digest = xxh3_128_digest(shingles.tobytes())
            signature = similarity.signature(shingles)
            low_bytes = signature.astype(np.uint8).tobytes()
            yield doc_id, len(shingles), digest, signature.view(np.int64), low_bytes

    return map_partitions(
        docs.select(texts.doc_id(), texts.utf8_text()), sketch_partition, _SKETCH_SCHEMA
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct shingle set, with its smallest ``doc_id`` and a new ``id``."""
    sketch_aggs = [
        F.any_value(name).alias(name) for name in ("n_shingles", "signature", "marks")
    ]
    shingle_sets = sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"), *sketch_aggs
    )
    return shingle_sets.drop("set_digest").withColumn(
        "id", F.monotonically_increasing_id()
    )


def _merge_prefix_lists(shingle_sets: DataFrame, min_matches: int) -> DataFrame:
    """Assign a ``group`` to each posting list in a set's prefix, merging lists by smallest id.

    Near duplicates share dozens of lists, mostly with the same smallest id, so they fall into few
    groups. ``centrality`` is the total length of a set's shared lists, which is high if it
    resembles many other sets. ``has_long_lists`` is true if most of its skipped lists are long. A
    single common line only inflates a few lists, however long they get.
    """
    signature_values = shingle_sets.select(
        "id", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = with_group_aggregates(
        signature_values.select("id", F.xxhash64("coordinate", "value").alias("term")),
        ["term"],
        {"length": F.count("*"), "group": F.min("id")},
        spread_by="id",
        refine=lambda term_stats: term_stats.filter(F.col("length") > 1),
    )
    lists_by_set = postings.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("length", "term", "group"))).alias(
            "lists"
        ),
        F.sum("length").alias("centrality"),
        (
            2 * F.count_if(F.col("length") >= _LARGE_GROUP_THRESHOLD) >= min_matches
        ).alias("has_long_lists"),
    )
    prefix = F.slice(
        "lists.group", 1, F.greatest(F.size("lists") - min_matches + 1, F.lit(0))
    )
    return lists_by_set.select(
        F.explode(F.array_distinct(prefix)).alias("group"), "*"
    ).drop("lists")


def _split_large_groups(
    memberships: DataFrame,
    shingle_sets: DataFrame,
    docs: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Regroup the members of large groups by the rarest shingles in their full shingle sets."""

    def shingle_partition(rows: Rows) -> Rows:
        for doc_id, text in rows:
            yield doc_id, similarity.shingles(text).view(np.int64)

    large_groups = materialize(
        memberships.groupBy("group")
        .count()
        .filter(F.col("count") >= _LARGE_GROUP_THRESHOLD)
    )
    if large_groups.isEmpty():
        return memberships.drop("has_long_lists")

    def build() -> DataFrame:
        with_counts = join_lookup_table(memberships, large_groups, ["group"], "left")
        # Also regroup a set if only its skipped posting lists reach the size threshold.
        needs_regrouping = F.col("count").isNotNull() | F.col("has_long_lists")
        sets_to_regroup = (
            with_counts.filter(needs_regrouping).select("id", "centrality").distinct()
        )
        members = materialize(
            sets_to_regroup.join(shingle_sets.select("id", "doc_id"), "id")
        )
        full_texts = docs.select(texts.doc_id(), texts.utf8_text()).join(
            members, "doc_id", "semi"
        )
        shingled = map_partitions(
            full_texts, shingle_partition, "doc_id bigint, shingles array<bigint>"
        )
        # Use negative ids so that new group ids cannot collide with existing ones.
        shingled = materialize(
            shingled.withColumn("id", -1 - F.monotonically_increasing_id())
        )
        prefix_groups = group_by_prefixes(shingled, similarity.percent).join(
            shingled, "id"
        )
        regrouped = (
            prefix_groups.select("group", "doc_id").distinct().join(members, "doc_id")
        )
        small_groups = with_counts.filter(F.col("count").isNull()).drop(
            "count", "has_long_lists"
        )
        # Drop small groups whose members were all regrouped: the new groups cover their pairs.
        not_regrouped = small_groups.join(members, "id", "left_anti")
        return small_groups.join(not_regrouped, "group", "semi").unionByName(
            regrouped.drop("doc_id")
        )

    return materialize_and_clean_up(build)


def _find_candidates(
    memberships: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilaritySettings,
    block_rows: int,
) -> DataFrame:
    """Return documents that reach the collision threshold, in groups covering every such pair."""
    payloads = shingle_sets.select("id", F.col("marks").alias("payload"))
    members = memberships.withColumn("weight", F.lit(1))
    links = link_within_groups(members, payloads, similarity.colliding, block_rows)
    # A group that was compared in a single block is split into its connected components.
    group = F.when(F.col("blocks") == 1, F.col("root")).otherwise(F.col("group"))
    matched = links.filter(F.col("id") != F.col("root")).select(
        group.alias("group"), F.explode(F.array("id", "root")).alias("id")
    )
    return (
        matched.distinct()
        .join(memberships.select("id", "centrality").distinct(), "id")
        .join(shingle_sets, "id")
        .select("group", "doc_id", "n_shingles", "centrality")
    )


def _verify_candidates(
    candidates: DataFrame,
    docs: DataFrame,
    similarity: SimilaritySettings,
    block_rows: int,
) -> DataFrame:
    """Return edges with the same connected components as the candidates' exact similarity graph."""
    members = candidates.withColumns(
        {"id": F.col("doc_id"), "weight": F.col("n_shingles") + _SHINGLES_PER_ROW}
    )
    full_texts = docs.select(texts.doc_id(), texts.utf8_text()).toDF("id", "payload")
    block_weight = block_rows * _SHINGLES_PER_ROW
    links = link_within_groups(members, full_texts, similarity.alike, block_weight)
    return links.select("id", "root")
