"""Incremental ingest decodes only files that can affect its window and matches a full decode."""

import json
import os

import pytest

from gaugeflow.plans.ingest.jobs import gauge_network_ingest, observed_rain_ingest
from tests.compare import rows
from tests.support import STAGE, at, naive_at, corrupt_files, write_tables

pytestmark = pytest.mark.side_by_side

STATIONS = [("1", 1, "outlet", None)]


def make_response_row(payload_id: int, fetch_day: int, *days: int) -> tuple:
    points = [
        {"dateTime": at(24 * day).isoformat(), "value": str(payload_id)} for day in days
    ]
    series = {
        "variable": {"variableCode": [{"value": STAGE}]},
        "values": [{"value": points}],
    }
    return (
        payload_id,
        "1",
        at(24 * fetch_day),
        json.dumps({"value": {"timeSeries": [series]}}),
    )


def count_scanned_files(df) -> int:
    """Return the number of payload files scanned by ``df``, which must already have been executed."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    payload_scans = [scan for scan in scans if "body" in scan.schema().simpleString()]
    return sum(scan.metrics().apply("numFiles").value() for scan in payload_scans)


def test_incremental_ingest_skips_empty_files_and_files_before_window(spark, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_tables(landing_dir, stations=STATIONS, gauge_payloads=[])
    write_tables(
        landing_dir,
        gauge_payloads=[make_response_row(1, 1, 1), make_response_row(2, 2)],
    )
    assert rows(
        gauge_network_ingest(spark, landing_dir, output_dir).select("outlet_height")
    ) == [(1,)]

    corrupt_files(landing_dir.glob("gauge_payloads.parquet/*"))
    write_tables(landing_dir, gauge_payloads=[make_response_row(9, 9, 9)])
    assert rows(
        gauge_network_ingest(spark, landing_dir, output_dir).select("outlet_height")
    ) == [(9,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        gauge_network_ingest(spark, landing_dir, output_dir, days=10)


def test_overwritten_raw_file_is_decoded_again(spark, tmp_path):
    raw_file = tmp_path / "gauge_payloads.raw" / "1" / "response.json"
    raw_file.parent.mkdir(parents=True)
    write_tables(tmp_path, stations=STATIONS)
    for day, expected in ((-20, []), (1, [(naive_at(24),)])):
        raw_file.write_text(make_response_row(1, 0, day)[-1])
        os.utime(raw_file, (0, at(48 + day).timestamp()))
        assert (
            rows(gauge_network_ingest(spark, tmp_path, tmp_path).select("ts"))
            == expected
        )
