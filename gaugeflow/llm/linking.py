"""Find connected members within arbitrarily large groups without materializing all pairs."""

from collections.abc import Callable, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.shuffles import (
    materialize_and_release,
    range_array,
    with_group_aggregates,
)
from gaugeflow.llm.tasks import Rows, map_partitions
from gaugeflow.session import materialize

Comparison = Callable[[Sequence[bytes]], np.ndarray]


def link_within_groups(
    members: DataFrame, payloads: DataFrame, compare: Comparison, block_weight: int
) -> DataFrame:
    """Link each group's members with the same connectivity as an all-pairs ``compare``.

    ``members`` has ``group``, ``id``, ``weight`` and ``centrality``, and ``payloads`` has ``id``
    and ``payload``. ``compare`` takes a sequence of payloads and returns their adjacency matrix.

    Each group is hash-partitioned into blocks of about ``block_weight``, and its most central
    member, the pivot, is replicated to every block. Members connected to the pivot are transitively
    connected to each other, so their cross-block pairs are skipped; this makes the cost linear for
    a large group of near duplicates. The remaining members are then compared with every block, so
    no link is missed. A task compares at most two blocks at a time and emits one row per member.

    Returns ``group``, ``id``, a ``root`` the member is connected to, and the group's block count
    as ``blocks``.
    """
    aggregates = {
        "n_members": F.count("*"),
        "blocks": F.ceil(F.sum("weight") / block_weight),
        "pivot": F.min(F.struct(-F.col("centrality"), "id"))["id"],
    }
    with_stats = with_group_aggregates(
        members,
        ["group"],
        aggregates,
        "id",
        refine=lambda groups: groups.filter("n_members > 1"),
    )
    n_blocks, pivot = F.col("blocks"), F.col("pivot")
    with_blocks = with_stats.select(
        "group",
        "id",
        "weight",
        F.least(n_blocks, F.col("n_members") - 1).alias("blocks"),
        F.when(n_blocks > 1, pivot).alias("pivot"),
    )
    with_payloads = materialize_and_release(with_blocks.join(payloads, "id"))

    block_id = F.pmod(F.xxhash64("id"), n_blocks)
    block_ids = F.when(F.col("id") == pivot, range_array(n_blocks)).otherwise(
        F.array(block_id)
    )
    intra_block_links = materialize(
        _link_within_tiles(with_payloads, block_ids, compare)
    )
    unresolved = intra_block_links.filter((n_blocks > 1) & ~F.col("with_pivot")).select(
        "group", "id"
    )
    if unresolved.isEmpty():
        return intra_block_links.drop("with_pivot")

    is_unresolved = F.col("is_loose")
    n_batches = F.col("batches")
    unresolved_flags = unresolved.distinct().withColumn("is_loose", F.lit(True))
    pending_members = with_group_aggregates(
        with_payloads.filter(n_blocks > 1).join(
            unresolved_flags, ["group", "id"], "left"
        ),
        ["group"],
        {
            "batches": F.ceil(
                F.sum(F.when(is_unresolved, F.col("weight"))) / block_weight
            )
        },
        spread_by="id",
        refine=lambda groups: groups.filter(n_batches > 0),
    )
    batch_id = F.pmod(F.hash("id"), n_batches)
    block_tiles = F.transform(
        range_array(n_batches), lambda i: block_id * n_batches + i
    )
    batch_tiles = F.transform(range_array(n_blocks), lambda i: i * n_batches + batch_id)
    tiles = F.when(is_unresolved, F.array_union(block_tiles, batch_tiles)).otherwise(
        block_tiles
    )
    cross_block_links = _link_within_tiles(pending_members, tiles, compare).filter(
        F.col("id") != F.col("root")
    )
    return intra_block_links.union(materialize(cross_block_links)).drop("with_pivot")


def _link_within_tiles(
    members: DataFrame, tiles: Column, compare: Comparison
) -> DataFrame:
    """Replicate each member to its ``tiles`` and find its component root within each tile."""

    def link_partition(rows: Rows) -> Rows:
        for (group, _, n_blocks), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            *_, is_pivot, ids, payloads = zip(*tile_rows)
            for member_id, root_index in zip(
                ids, _component_roots(compare(payloads)).tolist()
            ):
                yield group, member_id, ids[root_index], n_blocks, is_pivot[root_index]

    is_pivot = F.col("id").eqNullSafe(F.col("pivot")).alias("is_pivot")
    tiled = (
        members.select(
            "group", F.explode(tiles).alias("tile"), "blocks", is_pivot, "id", "payload"
        )
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", F.desc("is_pivot"), "id")
    )
    schema = "group bigint, id bigint, root bigint, blocks bigint, with_pivot boolean"
    return map_partitions(tiled, link_partition, schema)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
