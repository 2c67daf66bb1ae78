"""Jobs that build the dashboard's cards and history, and verify forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import DOWNSTREAM_SERIES
from gaugeflow.operators import board, outlook, verification
from gaugeflow.operators.features import drop_unobserved, get_observed_targets
from gaugeflow.plans.features.steps import read_bridge_ratings
from gaugeflow.plans.series.steps import read_gauge_hours, read_rain_hours
from gaugeflow.session import materialize
from gaugeflow.sources.forecasts import parse_forecast_documents
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import Inputs


def forecast_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build dashboard cards from each basin's latest document, and report malformed documents."""
    inputs = Inputs(spark, data_dir)
    latest = board.get_latest_documents(inputs.read("published_forecasts"))
    documents = materialize(parse_forecast_documents(latest))
    malformed = documents.filter(F.col("doc").isNull()).drop("doc")
    Outputs(spark, out_dir).report("unreadable_forecast_documents", malformed)
    return board.build_dashboard_cards(documents, inputs.read("board_targets"))


def hourly_target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly values of every dashboard site, including derived sites."""
    inputs = Inputs(spark, data_dir)
    # Covers the same hours as the feature table, but skips its unneeded rain and window features.
    hourly = read_gauge_hours(inputs, (*DOWNSTREAM_SERIES, "outlet_height"))
    observed = get_observed_targets(
        drop_unobserved(hourly), read_bridge_ratings(inputs)
    )
    return board.build_site_history(observed, inputs.read("board_targets"))


def published_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all published forecasts, deduplicated by basin, target and issue hour."""
    return verification.build_forecast_history(
        Inputs(spark, data_dir).read("published_forecasts")
    )


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each published forecast to the value observed six hours later."""
    inputs = Inputs(spark, data_dir)
    hourly = read_gauge_hours(inputs, DOWNSTREAM_SERIES)
    observed = get_observed_targets(hourly, read_bridge_ratings(inputs))
    return verification.verify_forecasts(
        published_forecast_history(spark, data_dir), observed
    )


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, error and hit rate of published forecasts per basin and target."""
    return verification.compute_skill_scores(forecast_verification(spark, data_dir))


def rain_forecast_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rain forecast vintage, with complete intervals and their lead times."""
    return outlook.build_forecast_vintages(
        Inputs(spark, data_dir).read("outlook_payloads")
    )


def rain_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the expected rain over the next 6, 24 and 72 hours from each basin's latest forecast."""
    return outlook.sum_expected_rain(rain_forecast_vintages(spark, data_dir))


def rain_forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast with observed rain for each basin, by lead time in days."""
    observed_rain = read_rain_hours(Inputs(spark, data_dir))
    return outlook.verify_rain_forecasts(
        rain_forecast_vintages(spark, data_dir), observed_rain
    )
