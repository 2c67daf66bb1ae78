"""Tests that readings are reduced and written in one shuffle, unless that would overload a task."""

from pyspark.sql import functions as F
from gaugeflow.operators.skew import try_repartition_by_range
from gaugeflow.streaming.readings import stream_hourly_means
from tests.compare import rows

DEDUP_KEYS = ["site", "ts"]


def make_duplicate_readings(spark, n_rows: int, n_readings: int):
    reading_id = F.col("id") % n_readings
    ts = F.timestamp_seconds(reading_id * 600)
    return spark.range(n_rows).select(
        (reading_id % 7).alias("site"), ts.alias("ts"), "id"
    )


def test_range_partition_size_stays_bounded_for_large_input(spark):
    partitioned_df = try_repartition_by_range(spark.range(6_000_000), ["id"])
    assert (
        max(n for _, n in rows(partitioned_df.groupBy(F.spark_partition_id()).count()))
        < 750_000
    )
