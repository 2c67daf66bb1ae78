"""Jobs that compact and upsert the archives, and import and export gauge data as CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.network import (
    build_network_table,
    deduplicate_points,
    deduplicate_rain_entries,
)
from gaugeflow.operators.revisions import (
    ARCHIVE_ORDER_COLUMNS,
    RAIN_KEY,
    READING_KEY,
    clean_readings,
    deduplicate_rain,
    current_readings,
    keep_latest,
    merge_revisions,
)
from gaugeflow.plans.series.steps import read_named_readings
from gaugeflow.session import materialize
from gaugeflow.sources.gauges import flatten_gauge_json
from gaugeflow.sources.store import Outputs, StoredTable
from gaugeflow.sources.tables import Inputs
from gaugeflow.sources.wide_csv import BasinCsvExport, parse_csv_cells


def gauge_archive_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest revision of each archived gauge reading, partitioned by day."""
    compacted = current_readings(
        Inputs(spark, data_dir).read("gauge_readings"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count("*").alias("n_rows"),
    )
    table = Outputs(spark, out_dir).table(
        "compacted_readings", time="ts", key="site_id"
    )
    return table.replace(compacted)


def gauge_archive_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert landed gauge responses into the readings table, recording each row's merge outcome.

    The first run seeds the table from the archive.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, out_dir).table("current_readings", time="ts", key="site_id")
    if not table.exists:
        repartitioned, keys = table.gather(
            clean_readings(inputs.read("gauge_readings")), READING_KEY
        )
        _seed_table(table, keep_latest(repartitioned, keys, ARCHIVE_ORDER_COLUMNS))
    incoming = deduplicate_points(flatten_gauge_json(inputs.read("gauge_payloads")))
    return _merge_into_table(table, incoming, READING_KEY, "value")


def rain_archive_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert landed rain responses into the rain table, recording each row's merge outcome.

    The first run seeds the table from the archive.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, out_dir).table(
        "current_rain", time="local_time", key="location_id"
    )
    if not table.exists:
        _seed_table(table, deduplicate_rain(inputs.read("rain_readings")))
    return _merge_into_table(
        table,
        deduplicate_rain_entries(inputs.read("rain_payloads")),
        RAIN_KEY,
        "precip_mm",
    )


def _seed_table(table: StoredTable, snapshot: DataFrame) -> None:
    initial_merge_cols = {
        "payload_id": F.lit(None).cast("long"),
        "outcome": F.lit("untouched"),
    }
    table.replace(snapshot.withColumns(initial_merge_cols))


def _merge_into_table(
    table: StoredTable, incoming: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    incoming = materialize(incoming)
    affected_partitions = table.partitions_of(incoming)
    merged = merge_revisions(
        table.read(affected_partitions), incoming, keys, value_col, table.gather
    )
    table.rewrite(affected_partitions, merged)
    return table.read().drop("payload_id")


def network_csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import legacy wide CSV exports into one long table, keeping the latest export on conflict."""
    cells = parse_csv_cells(Inputs(spark, data_dir).read("network_files"))
    order_cols = ["exported_at", "file_id", "line_no", "column_no"]
    imported = keep_latest(cells, ["basin_id", "series", "ts"], order_cols).select(
        "basin_id", "series", "ts", "value", "file_id"
    )
    return (
        Outputs(spark, out_dir).table("imported_readings", time="ts").replace(imported)
    )


def network_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the gauge archive as wide CSV files per basin, and return the exported data."""
    readings = read_named_readings(Inputs(spark, data_dir))
    export = BasinCsvExport(Outputs(spark, out_dir).folder / "network_csv")
    return export.write(build_network_table(readings))
