"""Tests for batch job outputs, reports, idempotency and handling of missing inputs."""

import os
from pathlib import Path

import pytest

from gaugeflow.files import MissingInputError
from gaugeflow.plans.archive import jobs as archive
from gaugeflow.plans.dashboard.jobs import forecast_board
from gaugeflow.plans.features.jobs import hourly_feature_table
from gaugeflow.plans.ingest.jobs import gauge_network_ingest
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.wide_csv import BasinCsvExport, read_series_csv
from gaugeflow.streaming.readings import stream_gauge_ingest
from tests import odd_network
from tests.compare import assert_same_rows, run_reference_query, rows
from tests.support import at, naive_at, run_with_interruptions, write_tables

pytestmark = pytest.mark.side_by_side


def write_odd_network_without(folder: Path, *excluded: str) -> str:
    tables = {
        name: table
        for name, table in odd_network.build_tables().items()
        if name not in excluded
    }
    return write_tables(folder, **tables)


def test_ingest_filters_to_time_window_and_reports_stations_without_readings(
    spark, odd_dir, tmp_path
):
    network_df = gauge_network_ingest(spark, odd_dir, tmp_path, days=1, as_of=at(14))
    assert rows(network_df.select("ts", "headwater_height")) == [
        (naive_at(-10), 10),
        (naive_at(-9), 9),
    ]
    report_df = (
        Outputs(spark, tmp_path).table("reports/stations_without_readings").read()
    )
    all_site_ids = {station[0] for station in odd_network.build_tables()["stations"]}
    assert {row.site_id for row in report_df.collect()} == all_site_ids - {"010"}

    assert gauge_network_ingest(spark, odd_dir, tmp_path, as_of=at(-1_000)).count() == 0
    assert_same_rows(Outputs(spark, tmp_path).table("gauge_network").read(), network_df)


@pytest.mark.parametrize("absent", ["gauge_readings", "outlook_payloads"])
def test_features_require_gauge_readings_and_rain_forecast(spark, tmp_path, absent):
    with pytest.raises(MissingInputError, match=absent):
        hourly_feature_table(
            spark, write_odd_network_without(tmp_path / "in", absent), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()


def test_features_allow_missing_rain_readings_and_rating_params(spark, tmp_path):
    input_dir = write_odd_network_without(tmp_path, "rain_readings", "rating_params")
    features_df = hourly_feature_table(spark, input_dir)
    write_tables(tmp_path, rain_readings=[], rating_params=[])
    assert_same_rows(
        features_df, run_reference_query(input_dir, "hourly_feature_table")
    )


def test_compaction_partitions_by_day_and_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        archive.gauge_archive_compaction(spark, odd_dir, tmp_path)
    table = Outputs(spark, tmp_path).table("compacted_readings")
    assert_same_rows(
        table.read(), run_reference_query(odd_dir, "gauge_archive_compaction")
    )
    partition_rows = rows(table.read(["day=2025-11-01/bucket=0"]).select("ts"))
    assert {ts.date() for (ts,) in partition_rows} == {at(24).date()}


@pytest.mark.parametrize(
    "job", [archive.gauge_archive_upsert, archive.rain_archive_upsert]
)
def test_upsert_recovers_from_interruptions_and_is_idempotent(
    spark, odd_dir, tmp_path, job
):
    expected = run_reference_query(odd_dir, job.__name__)
    assert_same_rows(run_with_interruptions(job, spark, odd_dir, tmp_path), expected)
    assert_same_rows(job(spark, odd_dir, tmp_path), expected)


def test_csv_export_is_partitioned_by_basin_and_preserved_after_empty_run(
    spark, odd_dir, tmp_path
):
    output_dir = tmp_path / "out"
    exported_df = archive.network_csv_export(spark, odd_dir, output_dir)
    empty_input_dir = write_tables(tmp_path / "in", stations=[], gauge_readings=[])
    assert archive.network_csv_export(spark, empty_input_dir, output_dir).count() == 0

    export = BasinCsvExport(Outputs(spark, output_dir).folder / "network_csv")
    assert_same_rows(export.read(), exported_df)
    (file,) = Path(export.current_folder().uri).glob("basin_id=3/*.csv")
    header, first_row, *_ = file.read_text().splitlines()
    assert header.startswith("ts,headwater_flow,headwater_height,")
    assert first_row == "2025-10-31 01:00:00.000000+00:00,,,,,,,,2.25,,,,"


def test_csv_reader_accepts_any_timestamp_column_name(as_if_large, tmp_path):
    file = tmp_path / "series.csv"
    file.write_text(",level\n2025-10-31 01:00:00,1.5\n2025-10-31 03:00:00+01:00,NaN\n")
    series_df = read_series_csv(as_if_large, str(file), "ts timestamp, level double")
    assert rows(series_df) == [(naive_at(1), 1.5), (naive_at(2), None)]


def test_dashboard_reports_basins_with_malformed_forecast_documents(
    spark, odd_dir, tmp_path
):
    cards_df = forecast_board(spark, odd_dir, tmp_path).filter(
        "basin_id = 1 AND unit = 'ft'"
    )
    assert rows(cards_df.select("current_text", "projected_text", "last_update")) == [
        ("-1.00", "0.99", "Just Now"),
        ("910.13", "2.67", "Just Now"),
    ]
    report_df = (
        Outputs(spark, tmp_path).table("reports/unreadable_forecast_documents").read()
    )
    assert rows(report_df.select("basin_id")) == [(2,), (3,)]
