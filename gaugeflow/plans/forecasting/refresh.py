"""The end-to-end refresh pipeline, checkpointed so that it can resume after an interruption."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.files import CommitLog, MissingInputError
from gaugeflow.functions.clock import ntz_to_utc
from gaugeflow.models.forests import ForestSettings
from gaugeflow.models.registry import SPARK_FAILURES
from gaugeflow.operators.features import build_features
from gaugeflow.operators.hourly import build_basin_hours
from gaugeflow.plans.features.steps import open_feature_table, read_bridge_ratings
from gaugeflow.plans.forecasting.steps import publish_forecasts, train_models
from gaugeflow.plans.ingest import steps as ingest
from gaugeflow.session import run_concurrently
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import Inputs, create_small_df

log = logging.getLogger(__name__)

_INGEST_STEPS: dict[str, Callable[..., DataFrame]] = {
    ingest.NETWORK_TABLE: ingest.store_network,
    ingest.OBSERVED_RAIN_TABLE: ingest.store_observed_rain,
    ingest.FORECAST_RAIN_TABLE: ingest.store_rain_forecast,
}


def ingest_sources(inputs: Inputs, outputs: Outputs) -> None:
    """Ingest the three sources concurrently. A failed or empty source keeps its previous table."""

    def try_ingest(table_name: str) -> str | None:
        try:
            df = _INGEST_STEPS[table_name](inputs, outputs, keep_if_empty=True)
        except (MissingInputError, *SPARK_FAILURES):
            log.exception(
                "Ingesting %s failed; its earlier table stays in use", table_name
            )
            return "failed"
        return "empty" if df.isEmpty() else None

    results = zip(
        _INGEST_STEPS, run_concurrently(inputs.spark, try_ingest, _INGEST_STEPS)
    )
    stale_sources = [
        (table_name, problem) for table_name, problem in results if problem
    ]
    report = create_small_df(
        inputs.spark, stale_sources, "source string, problem string"
    )
    outputs.report("stale_sources", report)


def merge_sources(inputs: Inputs, outputs: Outputs) -> None:
    """Build the feature table from the ingested tables. Observed rain is optional."""
    network = outputs.table(ingest.NETWORK_TABLE).read()
    rain_dfs = [outputs.table(ingest.FORECAST_RAIN_TABLE).read()]
    observed_table = outputs.table(ingest.OBSERVED_RAIN_TABLE)
    if observed_table.exists:
        rain_dfs.append(
            observed_table.read().withColumn("ts", ntz_to_utc(F.col("local_time")))
        )
    features = build_features(
        build_basin_hours(network, *rain_dfs), read_bridge_ratings(inputs, outputs)
    )
    open_feature_table(outputs).replace(features)


def refresh(inputs: Inputs, outputs: Outputs, settings: ForestSettings) -> None:
    """Ingest, merge, train and publish, or resume the remaining steps of an interrupted refresh.

    Each step commits its output atomically and is then checkpointed in a commit log. An
    interrupted step is rerun.
    """
    steps = {
        "ingest": partial(ingest_sources, inputs, outputs),
        "merge": partial(merge_sources, inputs, outputs),
        "train": partial(train_models, outputs, settings),
        "publish": partial(publish_forecasts, outputs),
    }
    commit_log = CommitLog(outputs.folder / "refresh_journal")
    checkpoint = commit_log.latest()
    remaining = (
        checkpoint["remaining"]
        if checkpoint and checkpoint["remaining"]
        else list(steps)
    )
    while remaining:
        step_name, *remaining = remaining
        log.info("Refresh step: %s", step_name)
        try:
            steps[step_name]()
        except MissingInputError:
            # Reset the checkpoint, since only an earlier step can produce the missing input.
            commit_log.add({"remaining": list(steps)}, after=checkpoint)
            raise
        checkpoint = commit_log.add({"remaining": remaining}, after=checkpoint)
