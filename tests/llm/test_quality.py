"""Tests for text metrics against a Python reference and predictions against held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.jobs import assess_document_quality, read_table
from gaugeflow.llm.quality import BAD, GOOD, VoteModel, fit_vote_model, score_quality
from gaugeflow.llm.text_measures import compute_text_metrics
from gaugeflow.sources.tables import create_small_df
from tests.compare import assert_same_rows, run_reference_query, to_sorted_pandas, rows
from tests.llm.corpus import make_documents, make_text, split_words
from tests.support import physical_plan

pytestmark = pytest.mark.side_by_side

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def make_sentences(n_lines: int, seed: object) -> str:
    lines = (make_text(9, (seed, line)).split() for line in range(n_lines))
    return "\n".join(f"{' '.join(w[:4])} of a {' '.join(w[4:])} to be." for w in lines)


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    sizes = len(words), len("".join(words))
    return (
        doc_id,
        *sizes,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_matches_reference_query_and_labels(spark, data_dir):
    scored = assess_document_quality(spark, data_dir)
    assert_same_rows(
        scored.select(*BASE_COLUMNS, "base_failed"),
        run_reference_query(data_dir, "text_measures"),
    )

    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.expr("quality = 1 AS good")
    )
    labelled = to_sorted_pandas(scored.join(labels, "doc_id"))
    assert not labelled.query("base_failed")["kept"].any()
    keep_rate = labelled.query("not base_failed").groupby("good")["kept"].mean()
    assert keep_rate[True] >= 0.98 and keep_rate[False] <= 0.1


def test_edge_case_metrics_match_reference_without_python_udfs(as_if_large):
    texts = [
        None,
        "",
        " \t\n\x0b\r",
        "one",
        "a a",
        "a a a",
        "a a a a",
        "x\n\nx\n \nx \nx\r\nx",
    ]
    texts += [
        "😀 <b> é\xa0é #1 & 100% |",
        "a b c d a b c",
        "A b c a b c",
        make_text(60_000, 1) * 2,
    ]
    records = [*enumerate(texts), (20, "twice"), (20, "twice"), (None, "a b c a b c")]
    docs = make_documents(as_if_large, records)
    plan = physical_plan(compute_text_metrics(docs.repartition(2)))
    assert not re.search("Python|Pandas|Arrow", plan) and plan.count("sort_array") == 1
    scored = score_quality(docs)
    assert rows(scored.select(*BASE_COLUMNS)) == [
        reference_quality_metrics(*row) for row in records
    ]
    assert rows(scored.select("base_failed", "kept").distinct()) == [(True, False)]


def test_vote_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.97, 0.7, 0.5])
    accuracy_on_bad = np.array([0.6, 0.8, 0.5, 0.4, 0.9, 0.5])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 6)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD) * (rng.random((20_000, 6)) < 0.8)
    records = list(zip(votes.tolist(), is_good[:, 0].tolist()))
    votes_df = create_small_df(spark, records, "votes array<int>, is_good boolean")

    model = fit_vote_model(votes_df.select("votes"), 6)
    assert (
        model.distance(VoteModel(0.7, tuple(accuracy_on_good), tuple(accuracy_on_bad)))
        < 0.03
    )
    scored = votes_df.withColumn("quality", model.posterior(F.col("votes"))).toPandas()

    def likelihood(p_good_vote: np.ndarray) -> np.ndarray:
        return np.select(
            [votes == GOOD, votes == BAD], [p_good_vote, 1 - p_good_vote], 1
        ).prod(axis=1)

    joint_good = 0.7 * likelihood(accuracy_on_good)
    joint_bad = 0.3 * likelihood(1 - accuracy_on_bad)
    assert (
        np.abs(scored["quality"] - joint_good / (joint_good + joint_bad)).mean() < 0.01
    )
    posterior_accuracy = ((scored["quality"] >= 0.5) == scored["is_good"]).mean()
    assert (
        posterior_accuracy
        > ((votes != BAD).all(axis=1) == scored["is_good"]).mean() + 0.2
    )


def test_keeps_documents_with_one_negative_vote_and_drops_those_with_several(spark):
    clean = [make_sentences(10, n) for n in range(200)]
    unpunctuated = [text.replace(".", "") for text in clean[:20]]
    # Synthetic low-quality text: all caps with exclamation marks, and words wrapped in symbols.
    low_quality = [text.upper().replace(" ", "!! ") for text in clean[:15]]
    low_quality += [text.replace(" ", "*** ") for text in clean[:15]]
    scored = to_sorted_pandas(
        score_quality(
            make_documents(spark, list(enumerate(clean + unpunctuated + low_quality)))
        )
    )
    assert not scored["base_failed"].any()
    assert list(scored["kept"]) == [True] * 220 + [False] * 30
    assert [list(scored["objections"][n]) for n in (0, 200)] == [[], ["line_ends"]]


def test_keeps_all_clean_documents_and_empty_input_returns_no_rows(spark):
    clean = make_documents(spark, [(n, make_sentences(5 + n, n)) for n in range(3)])
    assert rows(score_quality(clean).select("kept")) == [(True,)] * 3
    assert score_quality(make_documents(spark, [])).count() == 0
