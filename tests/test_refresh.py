"""End-to-end tests of the refresh pipeline, from landed responses to published forecasts."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pytest
from gaugeflow.models.forests import ForestSettings
from gaugeflow.plans.features.jobs import hourly_feature_table
from gaugeflow.plans.features.steps import read_stored_features
from gaugeflow.plans.ratings.jobs import rating_params_refresh
from tests.compare import to_sorted_pandas, rows
from tests.support import FLOW, STAGE, at, make_reading, write_tables

pytestmark = pytest.mark.side_by_side

SMALL_FOREST = ForestSettings(trees=10, max_depth=5)
SETUP_TABLES = ("stations", "rain_locations", "rating_params")


def copy_tables(source_dir: str, target_dir: Path, *table_names: str) -> Path:
    target_dir.mkdir(exist_ok=True)
    for name in table_names:
        shutil.copy(Path(source_dir) / f"{name}.parquet", target_dir)
    return target_dir


def test_features_use_refitted_rating_only_when_enabled(spark, tmp_path):
    stages = [1.0 + hour / 4 for hour in range(20)]
    readings = [
        make_reading("1", STAGE, hour, stage) for hour, stage in enumerate(stages)
    ]
    readings += [
        make_reading("1", FLOW, hour, 10 * stage**2)
        for hour, stage in enumerate(stages)
    ]
    stations = [("1", 1, "bridge", None)]
    data_dir = write_tables(
        tmp_path, stations=stations, gauge_readings=readings, outlook_payloads=[]
    )
    rating_params_refresh(spark, data_dir, tmp_path / "out")
    for use_refits, flow_at_one_foot in ((False, 38.5), (True, 10.0)):
        features_pdf = to_sorted_pandas(
            hourly_feature_table(spark, data_dir, tmp_path / "out", use_refits)
        )
        assert features_pdf["bridge_flow_est"][0] == pytest.approx(flow_at_one_foot)
