"""Skew-tolerant joins and windows that stay parallel when one site has a large share of the rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.functions.clock import epoch_hour

SALTS_SETTING = "spark.gaugeflow.salts"

# (min, max) rows per range partition: splitting is allowed down to the min, required above the max.
_ROWS_PER_RANGE = (20_000, 500_000)
_SAMPLING_BUCKETS = 1_024
# An archived reading takes three or four bytes.
_BYTES_PER_TASK = 2 << 20
_SIEVE_WORDS = 1 << 19


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def estimate_task_count(
    stored_df: DataFrame, bytes_per_task: int = _BYTES_PER_TASK
) -> int:
    """Estimate the task count for a stored table, by default about 500,000 readings per task."""
    cores = stored_df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(_estimate_size_bytes(stored_df) / bytes_per_task))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_lookup_table(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join reading-level ``rows`` to a per-site ``lookup`` on ``keys`` and an optional ``condition``.

    The lookup table grows with the network, so it is broadcast only while it is small. Otherwise
    the join is salted to spread each key over several tasks, and since both sides are then
    reshuffled, adaptive query execution can split those tasks further.
    """
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    else:
        num_salts = int(lookup.sparkSession.conf.get(SALTS_SETTING, "16"))
        rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    joined = rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined.drop(*key_aliases.values(), "_salt")


def prefilter_by_key_hour(
    rows: DataFrame, key_hours: DataFrame, key: str, time: str, days: int
) -> DataFrame:
    """Drop most ``rows`` whose key and hour are not in ``key_hours``, without shuffling ``rows``.

    Like a Bloom filter, this has no false negatives, so an exact join can follow. ``key_hours``,
    which should span about ``days`` days, is broadcast as a bitmap with a bounded number of words.
    Keys collide when there are too many, but only within a 64-hour block, so a busy day does not
    raise the false positive rate of other blocks.
    """
    num_blocks = math.ceil(days * 24 / 64) + 1
    hour = epoch_hour(time)
    words_per_block = F.lit(max(1, _SIEVE_WORDS // num_blocks))
    word_index = F.pmod(
        F.shiftright(hour, 6), F.lit(num_blocks)
    ) * words_per_block + F.pmod(F.xxhash64(key), words_per_block)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(hour, F.lit(64)).cast("int")
    )
    bitmap = key_hours.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def try_repartition_by_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Range-partition by ``keys`` with a bounded partition size, or return None if a key is too large.

    All aggregations and windows whose keys include ``keys`` then reuse this shuffle. Without it
    each one shuffles separately, but reduces a hot key map-side. ``rows`` should be cheap to read,
    as the keys are counted and sampled first.
    """
    num_partitions = estimate_bounded_task_count(rows, keys)
    return rows.repartitionByRange(num_partitions, *keys) if num_partitions else None


def estimate_bounded_task_count(
    rows: DataFrame, keys: Sequence[Column | str]
) -> int | None:
    """Estimate a task count that bounds the rows per task, or return None if a key is too large."""
    min_rows, max_rows = _ROWS_PER_RANGE
    bucket_sizes = [
        n
        for _, n in rows.groupBy(F.pmod(F.xxhash64(*keys), _SAMPLING_BUCKETS))
        .count()
        .collect()
    ]
    total_rows = sum(bucket_sizes)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if max(bucket_sizes, default=0) > max_rows + total_rows / _SAMPLING_BUCKETS:
        return None
    return max(1, math.ceil(total_rows / max_rows), min(total_rows // min_rows, cores))


def split_into_slices(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Range-partition evenly by ``keys`` and ``order``, and add the partition ID as ``slice``.

    A window over a key and slice never holds more than one shuffle partition, however large the
    key is. Range boundaries are sampled, so materialize the result if it is read more than once.
    """
    return df.repartitionByRange(*keys, order).withColumn(
        "slice", F.spark_partition_id()
    )


def add_running_totals(
    slices: DataFrame,
    keys: Sequence[str],
    order: str,
    prefix_terms: Mapping[str, Column],
    suffix_terms: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-key sums of ``prefix_terms`` through each row and of ``suffix_terms`` after it.

    Running sums are computed within each slice, then offset by the totals of the key's other slices.
    """
    suffix_terms = suffix_terms or {}
    partition_cols = [*keys, "slice"]
    terms = {**prefix_terms, **suffix_terms}

    def running_window(
        partition_by: Sequence[str], order_by: Column, end: int
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, end)
        )

    def sum_over(term: Column | str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(term).over(window), F.lit(0))

    slice_totals = slices.groupBy(*partition_cols).agg(
        *[F.sum(term).alias(n) for n, term in terms.items()]
    )
    slice_offsets = slice_totals.select(
        *partition_cols,
        *[
            sum_over(name, running_window(keys, F.asc("slice"), -1)).alias(name)
            for name in prefix_terms
        ],
        *[
            sum_over(name, running_window(keys, F.desc("slice"), -1)).alias(name)
            for name in suffix_terms
        ],
    )
    local_sums = {
        **{
            name: sum_over(term, running_window(partition_cols, F.asc(order), 0))
            for name, term in prefix_terms.items()
        },
        **{
            name: sum_over(term, running_window(partition_cols, F.desc(order), -1))
            for name, term in suffix_terms.items()
        },
    }
    return slices.join(slice_offsets, partition_cols).withColumns(
        {name: F.col(name) + local_sum for name, local_sum in local_sums.items()}
    )
