"""Verification of published forecasts against observed values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import HORIZON_HOURS, TARGETS
from gaugeflow.functions.clock import add_hours
from gaugeflow.functions.parsing import parse_issue_time
from gaugeflow.operators.board import DOCUMENT_ORDER_COLUMNS
from gaugeflow.operators.revisions import keep_latest
from gaugeflow.sources.bodies import prevent_filter_pushdown
from gaugeflow.sources.forecasts import forecast_entries, parse_forecast_documents

# A drop smaller than this is treated as no change, which is classified as rising.
_LEVEL_TOLERANCE = 1e-6


def build_forecast_history(published: DataFrame) -> DataFrame:
    """Return the latest published forecast for each basin, target and issue hour ``ts``."""
    issue_time = parse_issue_time(F.try_element_at("doc", F.lit("timestamp")))
    documents = parse_forecast_documents(published).withColumn(
        "ts", prevent_filter_pushdown(issue_time)
    )
    entries = forecast_entries(documents.dropna(subset="ts")).filter(
        F.col("target").isin(*TARGETS)
    )
    return keep_latest(
        entries, ["basin_id", "target", "ts"], DOCUMENT_ORDER_COLUMNS
    ).select(
        "basin_id",
        "target",
        "ts",
        add_hours("ts", HORIZON_HOURS).alias("valid_ts"),
        "current_value",
        "projected",
        "document_id",
    )


def verify_forecasts(history: DataFrame, observed: DataFrame) -> DataFrame:
    """Add the observed value, forecast error and direction hit flag to each complete forecast."""
    current = F.col("current_value")
    projected = F.col("projected")
    actual = F.col("observed")
    same_direction = (projected >= current) == (actual >= current - _LEVEL_TOLERANCE)
    actuals = observed.withColumnsRenamed({"ts": "valid_ts", "value": "observed"})
    return (
        history.dropna(subset=["current_value", "projected"])
        .join(actuals, ["basin_id", "target", "valid_ts"], "left")
        .select(
            *history.drop("document_id").columns,
            actual,
            (projected - actual).alias("forecast_error"),
            same_direction.alias("direction_hit"),
        )
    )


def compute_skill_scores(verified: DataFrame) -> DataFrame:
    """Compute error metrics per basin and target, with a persistence (no-change) baseline."""
    error = F.col("forecast_error")
    return verified.groupBy("basin_id", "target").agg(
        F.count("*").alias("n_forecasts"),
        F.count("observed").alias("n_verified"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("current_value") - F.col("observed"))).alias("no_change_mae"),
        F.avg(F.col("direction_hit").cast("double")).alias("hit_rate"),
    )
