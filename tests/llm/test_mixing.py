"""Tests that data mixing meets per-source targets and follows the curriculum schedules."""

from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.jobs import build_curriculum_mix, read_table
from gaugeflow.llm.mixing import (
    plan_curriculum,
    build_ramp_schedules,
    build_training_order,
)
from gaugeflow.sources.tables import create_small_df
from tests.compare import assert_same_rows, to_sorted_pandas, rows
from tests.llm.corpus import make_documents, make_text, split_words

pytestmark = pytest.mark.side_by_side


def make_schedules(spark, **weights):
    return create_small_df(
        spark, list(weights.items()), "source string, weights array<double>"
    )


def test_sample_mix_meets_targets_regardless_of_partitioning(
    spark, as_if_large, data_dir
):
    mix = to_sorted_pandas(build_curriculum_mix(spark, data_dir))
    docs = to_sorted_pandas(read_table(spark, data_dir, "documents"))
    assert list(mix["size"]) == [len(split_words(text)) for text in docs["text"]]
    assert (mix["taken"] <= 3 * mix["size"]).all()
    weights = np.resize([1, 2, 3], mix["source"].nunique())
    for weight, (_, source_docs) in zip(weights, mix.groupby("source")):
        target = mix["size"].sum() * weight / weights.sum()
        assert list(source_docs["target"].unique()) == pytest.approx([target])
        assert (source_docs["source_size"] == source_docs["size"].sum()).all()
        assert abs(source_docs["taken"].sum() - target) <= 0.5
        assert np.ptp(source_docs["taken"] / source_docs["size"]) <= 1
    assert_same_rows(build_curriculum_mix(as_if_large, data_dir), mix)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, tmp_path):
    # In code point order, the weights are B 1, a 2, b 3, é 1 and null 2. Of 1,000 words, a is capped
    # at 0 and b at 30. Their excess pushes null over its cap of 450, so B and é split the rest.
    sizes = {"B": 540, "a": 0, "b": 10, "é": 300, None: 150}
    records = [
        (n, "w " * 10, None, name)
        for name, size in sizes.items()
        for n in range(size // 10)
    ]
    records += [(98, None, None, "a"), (99, " \n", None, "a")]
    make_documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    mix = build_curriculum_mix(spark, str(tmp_path))
    assert rows(
        mix.groupBy("source", F.round("target", 6)).agg(F.sum("taken"), F.count("*"))
    ) == [
        ("B", 260.0, 260, 54),
        ("a", 0.0, 0, 2),
        ("b", 30.0, 30, 1),
        ("é", 260.0, 260, 30),
        (None, 450.0, 450, 15),
    ]


def test_source_shares_follow_schedules_in_each_training_quarter(as_if_large):
    weights = {"early": [3.0, 0.0, 0.0], "late": [0.0, 3.0, 3.0], "steady": [1.0]}
    records = [
        (n, make_text(5 + n % 7, n), None, name) for name in weights for n in range(600)
    ]
    plan = plan_curriculum(
        make_documents(as_if_large, records), make_schedules(as_if_large, **weights)
    )
    ordered = (
        build_training_order(plan)
        .select("row.source", "row.text", "position")
        .toPandas()
    )
    assert (
        ordered["position"].is_monotonic_increasing
        and ordered["position"].between(0, 1).all()
    )

    word_counts = ordered["text"].str.count(" ") + 1
    quarter = (4 * (word_counts.cumsum() - 1) // word_counts.sum()).rename("quarter")
    shares = (
        word_counts.groupby([ordered["source"], quarter]).sum().unstack(fill_value=0)
        / word_counts.sum()
    )
    expected = np.array([[2.25, 0.75, 0, 0], [0.75, 2.25, 3, 3], [1, 1, 1, 1]]) / 16
    assert shares.to_numpy() == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("whole_documents", [False, True])
def test_positions_match_reference_implementation(as_if_large, whole_documents):
    weights = {"rising": [0.0, 4.0, 5.0], "steady": [1.0], "alone": [2.0, 0.0]}
    records = [
        (n, make_text(1 + n % 40, n), None, "steady" if n % 5 else "rising")
        for n in range(300)
    ]
    docs = make_documents(
        as_if_large, [*records, (300, make_text(4000, 1), None, "alone")]
    )
    plan = plan_curriculum(
        docs, make_schedules(as_if_large, **weights), whole_documents=whole_documents
    )

    times, expected = np.linspace(0, 1, 200_001), []
    sorted_plan = to_sorted_pandas(
        plan.select("draw", "row.doc_id", "row.source", "size", "target")
    )
    for name, source_docs in sorted_plan.groupby("source"):
        rate = np.interp(times, np.linspace(0, 1, len(weights[name])), weights[name])
        cum_weight = np.cumsum([0, *(rate[1:] + rate[:-1])])
        target = source_docs["target"].max()
        cum_words = 0
        for doc_id, size in cycle(zip(source_docs["doc_id"], source_docs["size"])):
            n_words = size if whole_documents else min(size, round(target) - cum_words)
            if cum_words + n_words / 2 >= target or not n_words:
                break
            position = np.interp(
                (cum_words + n_words / 2) / target, cum_weight / cum_weight[-1], times
            )
            expected.append((doc_id, n_words, position))
            cum_words += n_words
    actual = rows(build_training_order(plan).select("row.doc_id", "words", "position"))
    assert np.array(actual) == pytest.approx(np.array(sorted(expected)), abs=1e-6)


def test_position_ties_are_broken_by_random_draw(spark):
    docs = make_documents(spark, [(n, "a b", None, f"s{n}") for n in range(9)])
    plan = plan_curriculum(docs, build_ramp_schedules(docs, [1]))
    ordered = build_training_order(plan).select("row.doc_id", "position").collect()
    assert ordered == [
        (doc_id, 0.5) for _, doc_id in rows(plan.select("draw", "row.doc_id"))
    ]


def test_handles_edge_case_rows_and_invalid_schedules(spark):
    records = [*[(1, "a b", None, "x")] * 2, (None, make_text(100_000, 1), None, "x")]
    records += [
        (2, "a b", None, "unscheduled"),
        (3, "a b", None, "absurd"),
        (4, "", None, "x"),
    ]
    schedules = make_schedules(
        spark, x=[1.0], absurd=[None, -1.0, float("nan")], unused=[5.0]
    )
    plan = plan_curriculum(
        make_documents(spark, records), schedules, share=9.0, max_epochs=2
    )
    assert rows(
        plan.select("row.doc_id", F.size("positions"), "size", "row.target")
    ) == [
        *[(1, 2, 2, "mine")] * 2,
        (2, 0, 2, "mine"),
        (3, 0, 2, "mine"),
        (4, 0, 0, "mine"),
        (None, 2, 100_000, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        build_training_order(
            plan_curriculum(empty_df, build_ramp_schedules(empty_df, [1, 2]))
        ).count()
        == 0
    )
