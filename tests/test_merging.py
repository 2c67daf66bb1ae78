"""Tests that incoming and stored rows are merged in the same tasks that write the result."""

from gaugeflow.operators.revisions import merge_revisions
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import create_small_df
from tests.compare import rows
from tests.support import at, physical_plan

INCOMING_SCHEMA = (
    "ts timestamp, site string, value double, fetched_at timestamp, payload_id bigint"
)


def test_merge_uses_one_shuffle_and_does_not_match_null_keys(spark, tmp_path):
    table = Outputs(spark, tmp_path).table("readings", time="ts", key="site")
    stored_rows = [
        (at(0), site, 1.0, at(2), None, "untouched") for site in ("a", "b", "c", None)
    ]
    incoming_rows = [
        (at(0), site, 2.0, at(1 if site == "b" else 3), 7)
        for site in ("a", "b", "d", None)
    ]
    stored_df = table.replace(
        create_small_df(spark, stored_rows, f"{INCOMING_SCHEMA}, outcome string")
    )
    incoming_df = create_small_df(spark, incoming_rows, INCOMING_SCHEMA)
    merged_df = merge_revisions(
        stored_df, incoming_df, ["ts", "site"], "value", table.gather
    )
    assert physical_plan(merged_df).count("Exchange") == 1
    written_df = table.replace(merged_df)
    assert written_df.columns == stored_df.columns
    assert rows(written_df.select("site", "outcome", "value")) == [
        ("a", "updated", 2.0),
        ("b", "stale", 1.0),
        ("c", "untouched", 1.0),
        ("d", "inserted", 2.0),
        (None, "inserted", 2.0),
        (None, "untouched", 1.0),
    ]
