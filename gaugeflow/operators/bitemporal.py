"""Bitemporal readings, tracked by event time (when measured) and system time (when known).

A *run* is identified by the UTC epoch hour at which it starts, and sees all data fetched before
then. A *fact* is a row version that is valid for runs from ``known_from`` (inclusive) to
``known_until`` (exclusive). ``known_until`` is null for the current version.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.clock import epoch_hour
from gaugeflow.operators.revisions import ARCHIVE_ORDER_COLUMNS, keep_latest

VALIDITY_COLUMNS = ("known_from", "known_until")
# Sentinel run later than any timestamp, so it sees the final version of every reading.
HINDSIGHT_RUN = 2**40


def first_run_after(fetched_at: Column | str) -> Column:
    """Return the first run that can see a row fetched at ``fetched_at``."""
    return epoch_hour(fetched_at) + 1


def is_known_at(run: Column) -> Column:
    """Return whether ``run`` falls within the row's validity interval."""
    known_until = F.col("known_until")
    return (F.col("known_from") <= run) & (known_until.isNull() | (run < known_until))


def with_validity(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each reading's SCD Type 2 history, with one fact per ``value`` change visible to a run.

    Readings are first deduplicated to one per key and fetch hour, so the history stays short
    however often they are redelivered. An unchanged value does not start a new fact.
    """
    versions = readings.withColumn("known_from", first_run_after("fetched_at"))
    history_window = Window.partitionBy(*keys).orderBy("known_from")
    is_changed = ~F.struct("value").eqNullSafe(
        F.lag(F.struct("value")).over(history_window)
    )
    return (
        keep_latest(versions, [*keys, "known_from"], ARCHIVE_ORDER_COLUMNS)
        .withColumn("is_news", is_changed)
        .filter("is_news")
        .withColumn("known_until", F.lead("known_from").over(history_window))
        .select(*keys, "value", *VALIDITY_COLUMNS)
    )


def max_known_as_of(
    facts: DataFrame, runs: DataFrame, keys: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """For each key and ``run``, return the maximum of each of ``values`` over the facts valid then.

    Avoids joining each run to its key's full history. Open-ended facts use a running maximum. A
    running maximum can't expire values, so each closed fact is instead indexed by the aligned
    blocks of 1, 2, 4, ... runs that cover its interval, as in a segment tree. Each run then looks
    up the block of each size that contains it.
    """
    fact_values = facts.select(
        *keys, *VALIDITY_COLUMNS, *(value.alias(name) for name, value in values.items())
    )
    max_aggs = [F.max(name).alias(name) for name in values]
    known_from, known_until = map(F.col, VALIDITY_COLUMNS)

    open_facts = (
        fact_values.filter(known_until.isNull())
        .groupBy(*keys, known_from.alias("run"))
        .agg(*max_aggs)
    )
    running_window = Window.partitionBy(*keys).orderBy("run")
    open_maxima = (
        open_facts.unionByName(
            runs.withColumn("asked", F.lit(True)), allowMissingColumns=True
        )
        .withColumns({name: F.max(name).over(running_window) for name in values})
        .filter("asked")
    )

    first_block = -F.expr("shiftright(-known_from, level)")
    last_block = F.expr("shiftright(known_until, level)") - 1
    blocks = (
        fact_values.filter(known_until.isNotNull())
        .withColumn(
            "level",
            F.explode(
                F.sequence(F.lit(0), F.length(F.bin(known_until - known_from)) - 1)
            ),
        )
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
    )
    closed_maxima = (
        runs.join(blocks.select(*keys, "level").distinct(), list(keys))
        .withColumn("block", F.expr("shiftright(run, level)"))
        .join(
            blocks.groupBy(*keys, "level", "block").agg(*max_aggs),
            [*keys, "level", "block"],
        )
    )
    candidates = open_maxima.unionByName(closed_maxima, allowMissingColumns=True)
    return candidates.groupBy(*keys, "run").agg(*max_aggs)


def join_facts_as_of(
    facts: DataFrame, snapshots: DataFrame, keys: Sequence[str], hours: int
) -> DataFrame:
    """Join each snapshot to the facts valid at its ``run`` in the ``hours`` ending at its ``newest``.

    This is a range join on both time dimensions. Facts are bucketed by ``hour`` into blocks of
    ``hours`` hours, and each snapshot joins to the one or two blocks that it overlaps.
    """
    hour, newest = F.col("hour"), F.col("newest")
    oldest = newest - hours + 1
    overlapping_blocks = F.sequence(F.floor(oldest / hours), F.floor(newest / hours))
    # Force a sort-merge join: consecutive hours look tiny on disk and could otherwise be broadcast.
    bucketed_facts = facts.withColumn("block", F.floor(hour / hours)).hint("merge")
    return (
        snapshots.withColumn("block", F.explode(overlapping_blocks))
        .join(bucketed_facts, [*keys, "block"])
        .filter(hour.between(oldest, newest) & is_known_at(F.col("run")))
    )
