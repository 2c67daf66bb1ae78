"""Dashboard datasets: one card per site, including sites derived from a gauged site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.display import format_by_unit, trend_direction
from gaugeflow.operators.revisions import keep_latest
from gaugeflow.operators.skew import join_lookup_table
from gaugeflow.sources.forecasts import forecast_entries

DOCUMENT_ORDER_COLUMNS = ("published_at", "document_id")


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each basin, even if it can't be parsed."""
    return keep_latest(documents, ["basin_id"], DOCUMENT_ORDER_COLUMNS)


def map_targets_to_sites(
    df: DataFrame, board_targets: DataFrame, value_columns: tuple[str, ...]
) -> DataFrame:
    """Map rows keyed by forecast ``target`` to dashboard sites, adding display name and unit.

    An ungauged site is flagged as ``derived`` and copies its source's rows, with ``value_columns``
    scaled by its ratio. Targets with no matching site are dropped.
    """
    sites = board_targets.select(
        F.coalesce("source_target", "target").alias("source"),
        "target",
        "display_name",
        "unit",
        F.col("source_target").isNotNull().alias("derived"),
        "ratio",
    )
    scale_factor = F.when(F.col("derived"), F.col("ratio")).otherwise(1.0)
    return (
        join_lookup_table(df.withColumnRenamed("target", "source"), sites, ["source"])
        .withColumns({name: F.col(name) * scale_factor for name in value_columns})
        .drop("source", "ratio")
    )


def build_dashboard_cards(documents: DataFrame, board_targets: DataFrame) -> DataFrame:
    """Build cards from parsed forecast documents, skipping entries missing either value."""
    value_columns = ("current_value", "projected")
    issued_at = F.nullif(F.try_element_at("doc", F.lit("timestamp")), F.lit(""))
    last_update = F.coalesce(issued_at, F.lit("Just Now")).alias("last_update")
    entries = forecast_entries(documents.select("basin_id", last_update, "doc"))
    current = F.col("current_value")
    projected = F.col("projected")
    unit = F.col("unit")
    return map_targets_to_sites(
        entries.dropna(subset=value_columns), board_targets, value_columns
    ).select(
        "basin_id",
        "target",
        "display_name",
        "unit",
        *value_columns,
        trend_direction(current, projected).alias("direction"),
        format_by_unit(current, unit).alias("current_text"),
        format_by_unit(projected, unit).alias("projected_text"),
        "last_update",
    )


def build_site_history(observed: DataFrame, board_targets: DataFrame) -> DataFrame:
    """Map the observed hourly values of each target to its dashboard sites."""
    return map_targets_to_sites(observed, board_targets, ("value",)).select(
        "basin_id", "target", "ts", "display_name", "unit", "derived", "value"
    )
