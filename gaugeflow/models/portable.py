"""Export models as MLlib pipelines so that any Spark job can score without this library.

    PipelineModel.load("exported_models/outlet_flow").transform(df)

``df`` must contain the model's feature columns, in any order and of any numeric type. The pipeline
adds a ``projected`` column.
"""

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from gaugeflow.files import Location
from gaugeflow.models.forests import Forecaster

_VECTOR = "__model_inputs"
_PREDICTION = "__model_output"


def to_pipeline_model(forecaster: Forecaster) -> PipelineModel:
    """Build a pipeline of built-in MLlib stages that predicts exactly as ``Forecaster.score`` does.

    Null and NaN features are imputed with their training means, so rows are scored independently.
    """
    summary = forecaster.trained_on
    means = forecaster.trained_on.feature_means
    imputed_columns = {name: f"__filled_{name}" for name in forecaster.features}
    impute_exprs = ", ".join(
        f"coalesce(nanvl(double({name}), NULL), {_double_literal(means[name])}) AS {column}"
        for name, column in imputed_columns.items()
    )
    low, high = map(_double_literal, summary.forecast_range)
    temp_columns = ", ".join([*imputed_columns.values(), _VECTOR, _PREDICTION])
    clamp_expr = f"least(greatest({_PREDICTION}, {low}), {high}) AS projected"
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {impute_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=list(imputed_columns.values()), outputCol=_VECTOR
            ),
            forecaster.forest.copy()
            .setFeaturesCol(_VECTOR)
            .setPredictionCol(_PREDICTION),
            SQLTransformer(
                statement=f"SELECT * EXCEPT ({temp_columns}), {clamp_expr} FROM __THIS__"
            ),
        ]
    )


def export_model(forecaster: Forecaster, folder: Location) -> str:
    """Export a model to a stable path under ``folder`` and return the relative path.

    The export is fully staged before it replaces the previous one, which is archived under
    ``_earlier`` like previous table versions. The swap is not atomic: the path does not exist
    between the two renames.
    """
    name = "-".join(map(str, forecaster.trained_on.key.values()))
    version = f"{name}-{uuid.uuid4().hex}"
    staging_dir = folder / "_drafts" / version
    export_dir = folder / name
    to_pipeline_model(forecaster).save(staging_dir.uri)
    if export_dir.exists():
        export_dir.move_to(folder / "_earlier" / version)
    staging_dir.move_to(export_dir)
    return name


def _double_literal(number: float) -> str:
    return f"double('{number!r}')"
