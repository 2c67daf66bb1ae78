"""Tests that group aggregates stay exact and partitions stay balanced under key skew."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from gaugeflow.llm.shuffles import with_group_aggregates
from tests.compare import assert_same_rows


def test_hot_key_is_aggregated_exactly_and_spread_across_partitions(as_if_large):
    key = F.when(F.col("id") < 9000, 0).otherwise(F.col("id") % 500)
    skewed_df = as_if_large.range(10_000).select(key.alias("key"), "id")
    actual = with_group_aggregates(
        skewed_df, ["key"], {"total": F.sum("id")}, spread_by="id"
    )
    expected = skewed_df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(actual.drop("salt"), expected)
    partition_counts = actual.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 4500
