"""Export the saved models and verify prediction parity on every stored feature row."""

import logging
from functools import reduce
from itertools import compress

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import FEATURES
from gaugeflow.models.forests import Forecaster
from gaugeflow.models.portable import export_model
from gaugeflow.models.registry import SPARK_FAILURES
from gaugeflow.models.reports import all_targets
from gaugeflow.operators.examples import build_scoring_rows
from gaugeflow.plans.features.steps import read_stored_features
from gaugeflow.plans.forecasting.steps import model_registry
from gaugeflow.session import run_concurrently, materialize
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import create_small_df

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = """
    basin_id bigint, ts timestamp, target string, path string, n_missing int, current_value double,
    original_projected double, projected double
"""


def export_and_verify(outputs: Outputs) -> DataFrame:
    """Export each loadable model and score all feature rows with the original and the export.

    The exported pipeline is loaded with plain MLlib and receives rows without null imputation.
    """
    spark = outputs.spark
    export_dir = outputs.folder / "exported_models"
    scoring_rows = materialize(
        build_scoring_rows(read_stored_features(outputs)), ["target"]
    )
    empty_df = create_small_df(spark, [], _COMPARISON_SCHEMA)
    n_missing = sum(F.col(name).isNull().cast("int") for name in FEATURES)

    def export_and_compare(forecaster: Forecaster) -> DataFrame:
        path = export_model(forecaster, export_dir)
        exported_model = PipelineModel.load((export_dir / path).uri)
        model_rows = forecaster.trained_on.select(scoring_rows).withColumn(
            "n_missing", n_missing
        )
        export_predictions = exported_model.transform(model_rows).withColumnRenamed(
            "projected", "exported"
        )
        column_renames = {"projected": "original_projected", "exported": "projected"}
        predictions = forecaster.score(export_predictions).withColumnsRenamed(
            column_renames
        )
        return materialize(
            predictions.withColumn("path", F.lit(path)).select(*empty_df.columns)
        )

    saved_forecasters = model_registry(outputs).load().forecasters
    forecasters = list(
        compress(
            saved_forecasters,
            run_concurrently(spark, _loads_in_mllib, saved_forecasters),
        )
    )
    comparison = reduce(
        DataFrame.union,
        run_concurrently(spark, export_and_compare, forecasters),
        empty_df,
    )
    exported_targets = [
        forecaster.trained_on.key["target"] for forecaster in forecasters
    ]
    skipped_targets = all_targets(spark).filter(~F.col("target").isin(exported_targets))
    outputs.report("targets_not_exported", skipped_targets)
    outputs.report(
        "export_disagreements",
        comparison.filter("NOT projected <=> original_projected"),
    )
    return comparison


def _loads_in_mllib(forecaster: Forecaster) -> bool:
    try:
        return forecaster.forest is not None
    except SPARK_FAILURES:
        log.exception(
            "The model for %s can't be loaded and is left out",
            forecaster.trained_on.key,
        )
        return False
