"""Tests for exact deduplication with the digest index, within and across batches."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from gaugeflow.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from gaugeflow.llm.jobs import exact_copy_groups
from tests.compare import assert_same_rows, run_reference_query, rows
from tests.llm.corpus import make_documents, make_text
from tests.support import physical_plan

pytestmark = pytest.mark.side_by_side


def test_sample_matches_reference_query_without_python_udfs(spark, data_dir):
    groups = exact_copy_groups(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", physical_plan(groups))
    assert_same_rows(groups, run_reference_query(data_dir, "exact_copy_groups"))


def test_normalization_only_collapses_ascii_whitespace(as_if_large, tmp_path):
    long_text = make_text(200_000, 1)
    texts = [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        " a b",
        "A b",
        "a\xa0b",
        None,
        "",
        " ",
        "\n\n",
    ]
    texts += [long_text, long_text + ".", long_text.replace(" ", "  ")]
    index = DigestIndex(as_if_large, tmp_path)
    actual = rows(
        mark_exact_duplicates(
            make_documents(as_if_large, list(enumerate(texts))), index
        )
    )
    assert [row[1] for row in actual] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 8, 10, 11, 10]
    assert actual[2] == (2, 0, 3, False, hashlib.sha256(b"a b").hexdigest())


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(as_if_large, tmp_path):
    records = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (0, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
    ]
    docs = make_documents(as_if_large, records)
    marked = mark_exact_duplicates(docs, DigestIndex(as_if_large, tmp_path / "marked"))
    assert rows(marked.select("doc_id", "keep_id", "kept")) == [
        (0, 0, True),
        (1, 0, False),
        (1, 1, False),
        (1, 1, True),
        (None, 1, False),
        (None, None, False),
        (None, None, True),
    ]
    deduplicated = drop_exact_duplicates(
        docs, DigestIndex(as_if_large, tmp_path / "kept")
    )
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id", "text")) == [
        (0, "b"),
        (1, "a"),
        (None, "c"),
    ]


def test_later_batches_deduplicate_against_index_and_add_only_new_digests(
    spark, as_if_large, tmp_path
):
    index_dir = tmp_path / "it's here"
    first_batch = make_documents(spark, [(n, f"text {n}") for n in range(10, 40)])
    assert (
        mark_exact_duplicates(
            first_batch, DigestIndex(spark, index_dir, buckets=3)
        ).count()
        == 30
    )

    second_batch = make_documents(
        as_if_large, [(1, "text  12"), (3, "new"), (2, "new")]
    )
    for _ in range(2):
        index = DigestIndex(as_if_large, index_dir)
        marked = mark_exact_duplicates(second_batch, index).select(
            "doc_id", "keep_id", "kept"
        )
        assert rows(marked) == [(1, 12, False), (2, 2, True), (3, 2, False)]
        assert (index.buckets, index.entries().count()) == (3, 31)

    for file in index_dir.glob("*.parquet"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)
    batch = as_if_large.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    plan = physical_plan(index.unseen(batch))
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_drops_cross_batch_duplicates_without_leaking_catalog_tables(spark, tmp_path):
    def deduplicate(records: list[tuple], batch_id: str | None = None) -> list[str]:
        index = DigestIndex(spark, tmp_path)
        deduplicated = drop_exact_duplicates(
            make_documents(spark, records), index, batch_id
        )
        return [text for (text,) in rows(deduplicated.select("text"))]

    spark = spark.newSession()
    spark.sql(f"CREATE DATABASE later_batches LOCATION '{tmp_path / '_database'}'")
    spark.catalog.setCurrentDatabase("later_batches")
    first_batch = [(1, "a"), (None, "b")]
    assert deduplicate(first_batch) == ["a", "b"]
    assert deduplicate([*first_batch, (2, "c")]) == ["c"]
    assert deduplicate(first_batch[::-1]) == ["a", "b"]
    assert deduplicate(first_batch, "delivered twice") == []
    assert not spark.sql("SHOW TABLES").collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        drop_exact_duplicates(
            make_documents(spark, []), DigestIndex(spark, tmp_path)
        ).count()
        == 0
    )
