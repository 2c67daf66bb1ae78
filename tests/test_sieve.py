"""Bulk key lookups prefilter a stored table to avoid shuffling its full history."""

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import skew
from gaugeflow.sources import store
from gaugeflow.sources.store import Outputs
from tests.compare import assert_same_rows
from tests.support import count_shuffled_rows


def history(spark):
    """Return 500 hourly rows for each of 200 sites, with timestamps spanning the Unix epoch."""
    hour = F.timestamp_seconds((F.col("id") % 500 - 100) * 3_600)
    return spark.range(100_000).select(
        F.expr("string(id DIV 500) AS site"), hour.alias("ts"), "id"
    )


def test_sparse_key_lookup_avoids_full_table_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_MAX_BROADCAST_KEYS", 10)
    table = Outputs(spark, tmp_path).table("log", "ts", "site")
    table.replace(history(spark))
    lookup_df = history(spark).filter("id % 101 = 0")
    matched_df = table.matching(lookup_df.select("site", "ts"))
    assert count_shuffled_rows(matched_df) < 5_000
    assert_same_rows(matched_df, lookup_df)


@pytest.mark.parametrize("words, days", [(1, 1), (100, 21), (1 << 19, 2)])
def test_saturated_prefilter_has_no_false_negatives(spark, monkeypatch, words, days):
    monkeypatch.setattr(skew, "_SIEVE_WORDS", words)
    lookup_df = history(spark).filter("id % 101 = 0")
    filtered_df = skew.prefilter_by_key_hour(
        history(spark), lookup_df, "site", "ts", days
    )
    assert_same_rows(filtered_df.filter("id % 101 = 0"), lookup_df)
