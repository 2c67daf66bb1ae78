"""Table writes are atomic and rewrite only the affected partitions."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gaugeflow.files import MissingInputError
from gaugeflow.session import materialize, get_shared_folder
from gaugeflow.sources.store import Outputs
from gaugeflow.sources.tables import create_small_df
from gaugeflow.streaming.readings import stream_gauge_ingest
from tests.compare import rows
from tests.support import SimulatedStop, at, stopping_after


@pytest.fixture
def reopen(spark, tmp_path):
    single_bucket_session = spark.newSession()
    single_bucket_session.conf.set("spark.gaugeflow.buckets", "1")
    return lambda: Outputs(single_bucket_session, tmp_path).table(
        "levels", time="ts", key="site"
    )


@pytest.fixture
def levels(spark):
    def build_df(*readings: tuple[str, int, int]):
        records = [(site, at(hours), level) for site, hours, level in readings]
        return create_small_df(spark, records, "site string, ts timestamp, level int")

    return build_df


def test_reading_missing_table_raises(reopen):
    with pytest.raises(MissingInputError, match="levels"):
        reopen().read()


def test_upsert_inserts_updates_and_deletes_only_in_affected_partitions(reopen, levels):
    reopen().replace(levels(("a", 0, 1), ("a", 30, 2), ("b", 30, 3), ("c", 30, 4)))
    old_snapshot = reopen()
    changes_df = levels(("a", 30, 20), ("a", 60, 50))
    scope_df = changes_df.union(levels(("b", 30, 0))).select("site", "ts")
    for _ in range(2):
        reopen().upsert(changes_df, scope_df)
    assert [row[-1] for row in rows(reopen().read())] == [1, 20, 50, 4]
    assert [row[-1] for row in rows(old_snapshot.read())] == [1, 2, 3, 4]
    untouched_partition = "day=2025-10-31/bucket=0"
    assert (
        reopen().partitions[untouched_partition]
        == old_snapshot.partitions[untouched_partition]
    )
    assert len(reopen().superseded()) == 3


def test_interrupted_or_failed_write_leaves_table_unchanged(reopen, levels, tmp_path):
    reopen().replace(levels(("a", 0, 1)))
    with pytest.raises(SimulatedStop), stopping_after(0, tmp_path):
        reopen().replace(levels(("a", 0, 2)))
    with pytest.raises(Exception, match="disk on fire"):
        reopen().replace(reopen().read().filter(F.raise_error("disk on fire").isNull()))
    assert rows(reopen().read()) == rows(levels(("a", 0, 1)))


def test_empty_replace_truncates_table_unless_keep_if_empty(reopen, levels):
    reopen().replace(levels(("a", 0, 1)))
    assert reopen().replace(levels(), keep_if_empty=True).count() == 0
    assert reopen().read().count() == 1
    reopen().replace(levels())
    assert reopen().read().count() == 0
    assert reopen().read().dtypes == levels().dtypes


def test_concurrent_writer_is_rejected(reopen, levels):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(levels(("a", 0, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(levels(("b", 0, 1)))


def test_table_keeps_original_bucket_count(as_if_large, tmp_path, reopen, levels):
    two_bucket_table = Outputs(as_if_large, tmp_path).table(
        "levels", time="ts", key="site"
    )
    two_bucket_table.replace(levels(*[(site, 0, 1) for site in "abcdefghijklmnop"]))
    changes_df = levels(("e", 0, 2))
    reopen().upsert(changes_df, changes_df.select("site", "ts"))
    assert (len(reopen().partitions), len(reopen().superseded())) == (2, 1)
    assert reopen().read().agg(F.sum("level")).first()[0] == 17


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_stream_cleans_up_intermediate_results(spark, odd_dir, tmp_path):
    shared_dir = Path(get_shared_folder(spark).uri)
    entries_before = set(shared_dir.iterdir())
    stream_gauge_ingest(spark, odd_dir, tmp_path)
    assert set(shared_dir.iterdir()) == entries_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
