"""Approximate maximum inner product search over a stored index of sorted projections."""

import io
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.projections import ProjectionIndex, SearchSettings
from gaugeflow.llm.tasks import Rows, map_partitions
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.session import materialize

_SHARD_KEYS = ["shard", "dimensions"]
_INDEX_SCHEMA = "shard int, dimensions int, max_norm double, arrays binary"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Shards are not split below this many vectors just to increase parallelism.
_SMALL_SHARD_SIZE = 4096
_WAVE_GROWTH_FACTOR = 16
# The norms within a shard differ by at most this factor.
_NORM_BAND_RATIO = 1.2


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. Every vector is indexed, and a query never
    matches its own id. To search the same vectors repeatedly, store the result of ``build_index``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties are broken by the smaller id, and a query with at most ``k`` candidates returns them all.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or contains a
    null or non-finite value. Only vectors of the same dimension are compared. Duplicate ids are
    resolved by keeping the lexicographically greatest vector. Other columns are ignored, and empty
    input returns no rows.
    """
    return search_index(
        materialize(build_index(vectors, settings)), queries, k, settings
    )


def build_index(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Build an index table with one row per ``shard``.

    The ``arrays`` column holds the shard's serialized ids, vectors and projection sort orders.

    Vectors are bucketed into bands by norm, and each band is hash-partitioned into shards. Similar
    norms within a shard make the hashing more selective, and ``max_norm`` bounds its scores.
    """

    def build_shards(rows: Rows) -> Rows:
        for shard_key, shard_rows in groupby(rows, itemgetter(0, 1)):
            ids, matrix = map(
                np.array,
                zip(*((vec_id, np.array(vector)) for *_, vec_id, vector in shard_rows)),
            )
            index = ProjectionIndex(matrix, settings)
            buffer = io.BytesIO()
            matrix_f32 = matrix.astype(np.float32)
            stored_vectors = (
                matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix
            )
            np.savez(
                buffer,
                ids=ids,
                vectors=stored_vectors,
                order=index.order,
                seed=settings.seed,
            )
            yield *shard_key, index.max_norm, buffer.getvalue()

    band_keys = ["dimensions", "band"]
    count = F.col("count")
    parallelism = F.lit(vectors.sparkSession.sparkContext.defaultParallelism)
    min_shard_counts = F.ceil(count / settings.shard_rows), F.least(
        parallelism, F.floor(count / _SMALL_SHARD_SIZE)
    )
    banded = _clean_vectors(vectors).withColumn(
        "band", F.round(F.log(_NORM_BAND_RATIO, "norm"))
    )
    bands = (
        banded.groupBy(*band_keys)
        .count()
        .withColumn("shards", F.greatest(*min_shard_counts))
        .withColumn(
            "end",
            F.sum("shards").over(Window.partitionBy("dimensions").orderBy("band")),
        )
    )
    shard = F.col("end") - 1 - F.pmod(F.xxhash64("vec_id"), "shards")
    sharded = (
        join_lookup_table(banded, materialize(bands), band_keys)
        .select(shard.cast("int").alias("shard"), "dimensions", "vec_id", "vector")
        .repartition(*_SHARD_KEYS)
        .sortWithinPartitions(*_SHARD_KEYS, "vec_id")
    )
    return map_partitions(sharded, build_shards, _INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Run ``find_nearest_neighbours`` on a stored index built with the same projections and seed.

    Each query requests a full top ``k`` from every shard that could contain a result. Shards are
    searched in waves, each growing the total covered by a factor of sixteen. The ``k``-th best
    score so far is used to prune shards, narrow the search windows in the remaining ones, and
    filter out worse hits before the shuffle.
    """

    def search_partition(rows: Rows) -> Rows:
        for _, shard_rows in groupby(rows, itemgetter(0, 1)):
            yield from _search_shard(
                next(shard_rows)[2], (row[3:] for row in shard_rows), k, settings
            )

    shard_metadata = materialize(index.select(*_SHARD_KEYS, "max_norm").coalesce(1))
    n_shards = (shard_metadata.agg(F.max("shard")).first()[0] or 0) + 1
    valid_queries = materialize(
        _clean_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    start_shard = F.pmod(F.hash("query_id"), F.lit(n_shards))
    # Allow a small tolerance, since the product of the norms rounds differently from a score.
    can_prune = F.col("bound") > F.col("norm") * F.col("max_norm") * (1 + 1e-9)

    top_k, n_visited = None, 0
    bounded_queries = valid_queries.withColumn("bound", F.lit(-math.inf))
    while n_visited < n_shards:
        offset = n_visited
        n_visited = min(n_shards, max(1, n_visited * _WAVE_GROWTH_FACTOR))
        wave = bounded_queries.withColumn(
            "shard",
            F.explode(F.sequence(start_shard + offset, start_shard + n_visited - 1)),
        )
        routed = join_lookup_table(
            wave.withColumn("shard", F.col("shard") % n_shards),
            shard_metadata,
            _SHARD_KEYS,
        )
        shard_queries = routed.filter(~can_prune).select(
            *_SHARD_KEYS, "query_id", "vector", "bound"
        )
        search_input = index.select(*_SHARD_KEYS, "arrays").unionByName(
            shard_queries, allowMissingColumns=True
        )
        sorted_input = search_input.repartition(*_SHARD_KEYS).sortWithinPartitions(
            *_SHARD_KEYS, "query_id"
        )
        hits = map_partitions(sorted_input, search_partition, _HIT_SCHEMA)
        hits = hits if top_k is None else hits.unionByName(top_k.drop("rank"))
        top_k = materialize(hits.withColumn("rank", rank).filter(F.col("rank") <= k))
        bounds = top_k.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("bound")
        )
        bounded_queries = valid_queries.join(bounds, "query_id", "left").fillna(
            -math.inf, ["bound"]
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    return (
        df.filter(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").cast("array<double>").alias("vector"))
        .withColumns({"dimensions": F.size("vector"), "norm": norm})
    )


def _search_shard(
    shard_bytes: bytes, queries: Iterator[tuple], k: int, settings: SearchSettings
) -> Rows:
    """Deserialize a shard once and yield up to ``k`` hits for each query."""
    arrays = np.load(io.BytesIO(shard_bytes))
    ids, order = arrays["ids"], arrays["order"]
    if (len(order), arrays["seed"]) != (settings.projections, settings.seed):
        raise ValueError("The index was built with other projections")
    index = ProjectionIndex(arrays["vectors"].astype(np.float64), settings, order)
    radius = index.first_radius(k)
    indexed_ids = set(ids.tolist())
    for query_id, query, bound in queries:
        row_indices, scores = index.search(
            np.array(query), k + (query_id in indexed_ids), radius, bound
        )
        is_hit = (ids[row_indices] != query_id) & (scores >= bound)
        hit_ids = ids[row_indices[is_hit]]
        scores = scores[is_hit]
        for i in np.argsort(-scores, kind="stable")[:k]:
            yield query_id, hit_ids[i], scores[i]
