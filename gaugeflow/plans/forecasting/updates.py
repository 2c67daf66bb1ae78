"""Incremental hourly forecasts, with cost proportional to the data landed since the last run.

The features and each basin's last known values are updated from new files only, so finding the
row to score does not require rescanning the archives or the feature history.
"""

import logging

from pyspark.sql import DataFrame

from gaugeflow.incremental.applied_files import AppliedFiles
from gaugeflow.incremental.keyed_table import KeyedTable
from gaugeflow.incremental.observations import observations
from gaugeflow.models.forests import ForestSettings
from gaugeflow.operators.hourly import BASIN_KEY
from gaugeflow.plans.features.steps import open_feature_store
from gaugeflow.plans.forecasting import steps
from gaugeflow.session import materialize, scratch_scope
from gaugeflow.sources.store import Outputs, StoredTable
from gaugeflow.sources.tables import Inputs

log = logging.getLogger(__name__)

_FOLDER = "incremental_forecast"


def update_forecasts(
    inputs: Inputs, outputs: Outputs, settings: ForestSettings, retrain: bool = False
) -> DataFrame:
    """Process new files, republish the affected basins and return all forecasts.

    Files are marked as applied last, so the next run completes an interrupted one.
    """
    store = open_feature_store(inputs, outputs, _FOLDER, for_scoring=True)
    file_tracker = AppliedFiles(inputs, outputs.table(f"{_FOLDER}/applied_files"))
    forecast_table = outputs.table(f"{_FOLDER}/forecasts", key="basin_id")
    registry = steps.model_registry(outputs)
    new_observations = observations(
        file_tracker.unapplied("gauge_readings"),
        file_tracker.unapplied("rain_readings", optional=True),
        file_tracker.unapplied("outlook_payloads"),
    )
    with scratch_scope(), store.updating(new_observations) as changed_basins:
        if retrain or registry.notes() is None:
            steps.train_and_save(store.features.read(), registry, settings)
        _rescore(outputs, forecast_table, store.last_known, changed_basins)
    file_tracker.record()
    return forecast_table.read()


def _rescore(
    outputs: Outputs,
    forecast_table: StoredTable,
    last_known: KeyedTable,
    changed_basins: DataFrame,
) -> None:
    """Score ``changed_basins``, or all basins if the forecasts are not from the active models.

    The table metadata records which models produced the forecasts. A corrupt or failed model is
    not recorded, so every run rescores all basins until that model works or is replaced.
    """
    registry = steps.model_registry(outputs)
    version, model_keys = registry.in_force()
    if forecast_table.notes.get("made_by") != _model_metadata(
        version, [key["target"] for key in model_keys]
    ):
        changed_basins = changed_basins.union(
            last_known.read().select(*BASIN_KEY)
        ).distinct()
    basins = materialize(changed_basins)
    if forecast_table.exists and basins.isEmpty():
        log.info(
            "No basin and no model has changed; the published forecasts stay as they are"
        )
        return

    models = registry.load()
    latest_features = materialize(last_known.matching(basins))
    forecasts = steps.score_hours(latest_features, models).drop("n_examples")
    removed_basins = basins.join(latest_features, list(BASIN_KEY), "left_anti")
    steps.publish_documents(outputs, latest_features, forecasts, removed_basins)
    scored_targets = [
        target for (target,) in forecasts.select("target").distinct().collect()
    ]
    forecast_table.upsert(
        forecasts, scope=basins, made_by=_model_metadata(models.version, scored_targets)
    )


def _model_metadata(version: int, targets: list[str]) -> dict[str, int | list[str]]:
    return {"version": version, "targets": sorted(targets)}
