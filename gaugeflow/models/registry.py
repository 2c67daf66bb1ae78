"""Registry of forecast model sets, which are replaced atomically while other jobs keep scoring."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from gaugeflow.files import CommitLog, Location, MissingInputError
from gaugeflow.models.forests import Forecaster, TrainingSet, union_scores
from gaugeflow.models.mllib_format import read_forest
from gaugeflow.session import run_concurrently, materialize

log = logging.getLogger(__name__)

SPARK_FAILURES = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class ModelSet:
    """The successfully loaded models of one registry version."""

    version: int
    notes: dict[str, Any]
    forecasters: list[Forecaster]

    def score(self, df: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Score a materialized DataFrame, logging and skipping any model that fails.

        The result is also materialized, so select only the required ``columns`` for large inputs.
        """

        def try_score(forecaster: Forecaster) -> DataFrame | Exception:
            try:
                return materialize(forecaster.score(df).select(*columns))
            except SPARK_FAILURES as exc:
                log.exception(
                    "The model for %s failed and is left out", forecaster.trained_on.key
                )
                return exc

        results = run_concurrently(df.sparkSession, try_score, self.forecasters)
        scored = [result for result in results if isinstance(result, DataFrame)]
        if len(results) > 1 and not scored:
            raise RuntimeError(
                "Every model failed, so the fault lies elsewhere"
            ) from results[0]
        return (
            reduce(DataFrame.union, scored)
            if scored
            else union_scores(df, []).select(*columns)
        )


class ModelRegistry:
    """A directory of versioned model sets, in which the latest committed set is active."""

    def __init__(self, location: Location) -> None:
        self.location = location
        self._commits = CommitLog(location)
        self._loaded: ModelSet | None = None

    def notes(self) -> dict[str, Any] | None:
        """Return the metadata saved with the active set, or None if no set has been saved."""
        commit = self._commits.latest()
        return commit["notes"] if commit else None

    def in_force(self) -> tuple[int, list[dict[str, str | int]]]:
        """Return the active set's version and model keys without loading the models."""
        commit = self._commits.latest() or {"version": 0, "models": []}
        return commit["version"], [
            entry["trained_on"]["key"] for entry in commit["models"]
        ]

    def save(
        self, forecasters: Sequence[Forecaster], keep_others: bool = False, **notes: Any
    ) -> None:
        """Write the models in MLlib format, then commit them as the active set.

        With ``keep_others``, active models that are not being replaced carry over to the new set.
        """
        folder = f"models-{uuid.uuid4().hex}"

        def save_model(forecaster: Forecaster) -> dict[str, Any]:
            path = "/".join([folder, *map(str, forecaster.trained_on.key.values())])
            forecaster.folder.copy_to(self.location / path)
            summary = asdict(forecaster.trained_on)
            return {
                "path": path,
                "features": forecaster.features,
                "trained_on": summary,
            }

        entries = run_concurrently(self.location.spark, save_model, forecasters)
        previous = self._commits.latest()
        replaced_keys = [f.trained_on.key for f in forecasters]
        if keep_others and previous:
            entries += [
                e
                for e in previous["models"]
                if e["trained_on"]["key"] not in replaced_keys
            ]
        self._commits.add({"models": entries, "notes": notes}, after=previous)

    def load(self) -> ModelSet:
        """Load the active set, logging and skipping any missing or corrupt model."""
        commit = self._commits.latest()
        if commit is None:
            raise MissingInputError(f"No models have been saved at {self.location.uri}")
        if self._loaded is not None and self._loaded.version == commit["version"]:
            return self._loaded
        results = run_concurrently(
            self.location.spark, self._load_one, commit["models"]
        )
        models = ModelSet(commit["version"], commit["notes"], [f for f in results if f])
        if all(results):
            self._loaded = models
        return models

    def _load_one(self, entry: dict[str, Any]) -> Forecaster | None:
        trained_on = TrainingSet(**entry["trained_on"])
        folder = self.location / entry["path"]
        try:
            trees = read_forest(folder)
        except (MissingInputError, LookupError, ValueError, *SPARK_FAILURES):
            log.exception(
                "The model for %s can't be loaded and is left out", trained_on.key
            )
            return None
        return Forecaster(trained_on, tuple(entry["features"]), trees, folder)
