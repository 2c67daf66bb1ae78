"""Skew-resistant shuffles, and helpers that free the disk space used by shuffle files."""

from collections.abc import Callable, Mapping, Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.session import materialize, scratch_scope

_NUM_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    spread_by: str,
    refine: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add group aggregates to each row, like a window, using a salted join to avoid skew.

    Groups are aggregated map-side first. Each records its rows' salts (hashed from ``spread_by``)
    in a 64-bit mask and is joined back on those salts only. Small groups therefore aren't
    replicated, while a hot key is spread over 64 tasks, which adaptive execution can split further.

    ``refine`` may filter or join the aggregated groups before they are joined back. ``keys`` must
    not be null. The output keeps the ``salt`` column, so a window partitioned by the keys and the
    salt needs no extra shuffle.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALTS)))
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    salt_mask = F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)), lambda n: F.getbit("salts", n) == 1
    )
    groups = refine(salted_df.groupBy(*keys).agg(salt_mask, *agg_exprs))
    return salted_df.join(
        groups.withColumn("salt", F.explode(used_salts)).drop("salts"), [*keys, "salt"]
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    spread_by: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``rank``, using a tree reduction.

    Each group is hashed into one bucket per shuffle partition, and each round merges the top rows
    of 64 buckets. This avoids sending all of a large group to one task, regardless of the limit.
    """
    num_buckets = get_shuffle_partitions(df)
    while True:
        bucket_window = Window.partitionBy(
            *keys, F.pmod(F.xxhash64(spread_by), F.lit(num_buckets))
        )
        ranked_df = df.withColumn(
            "rank", F.row_number().over(bucket_window.orderBy(*order_by))
        )
        df = ranked_df.filter(F.col("rank") <= limit)
        if num_buckets == 1:
            return df
        num_buckets = -(-num_buckets // _NUM_SALTS)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, then trigger a GC so executors delete upstream shuffle files.

    Spark deletes shuffle files only after their plans are garbage collected, and its own periodic
    GC runs just every 30 minutes.
    """
    materialized_df = materialize(df)
    df.sparkSession._jvm.System.gc()
    return materialized_df


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize_and_release, build_df())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_array(count: Column | int) -> Column:
    """Return an array of longs from 0 to ``count`` - 1, or an empty array if ``count`` is 0."""
    return F.slice(
        F.sequence(F.lit(-1), F.lit(count).cast("long") - 1), 2, F.lit(count)
    )
