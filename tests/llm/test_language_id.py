"""Tests for language identification on held-out texts and on texts that should be rejected."""

import re
import zlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.jobs import predict_languages, read_table
from gaugeflow.llm.language_id import (
    TrainingSettings,
    drop_rejected,
    identify_languages,
    train_language_model,
)
from tests.compare import to_sorted_pandas, rows
from tests.llm.corpus import SYLLABLES, make_documents, make_text

pytestmark = pytest.mark.side_by_side

FAST_TRAINING_SETTINGS = TrainingSettings(
    rows_per_language=20, updates_per_language=500
)


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, make_text(60, n, lang), lang) for n in range(100) for lang in ("aa", "bb")
    ]
    invalid_records = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (3, make_text(60, 0, "cc"), None),
    ]
    return train_language_model(
        make_documents(spark, records + invalid_records), FAST_TRAINING_SETTINGS
    )


def test_identifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir, "documents")
    predictions = to_sorted_pandas(predict_languages(spark, data_dir))
    in_holdout_fold = predictions["doc_id"].map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2
    )
    assert predictions["held_out"].equals(in_holdout_fold)
    held_out = predictions.merge(to_sorted_pandas(docs)).query("held_out")
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
    assert (
        predictions["score"].between(0, 1).all()
        and predictions["rejected"].mean() < 0.01
    )

    is_held_out = F.col("doc_id").isin(held_out["doc_id"].tolist())
    relabelled = docs.withColumn(
        "lang", F.when(is_held_out, "zz").otherwise(F.col("lang"))
    )
    relabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_sorted_pandas(predict_languages(spark, str(tmp_path))).equals(predictions)


def test_scores_are_calibrated_on_short_texts(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where("doc_id < 600"))
    held_out = to_sorted_pandas(docs.where("doc_id >= 600")).groupby("lang").head(40)
    outcomes = [
        (lang == row.lang, score, rejected)
        for row in held_out.itertuples()
        for lang, score, rejected in map(model.predict, row.text.split()[20:45])
    ]
    correct, score, rejected = map(np.array, zip(*outcomes))
    assert score.mean() == pytest.approx(correct.mean(), abs=0.05)
    assert correct[rejected].mean() < 0.6 < 0.9 < correct[~rejected].mean()


def test_handles_edge_case_texts_and_unknown_scripts(spark, model):
    mostly_bb = f"{make_text(20_000, 1, 'aa')} {make_text(100_000, 1, 'bb')}"
    records = [
        (1, None),
        (2, ""),
        (3, "12 ½ !?"),
        (4, mostly_bb),
        (5, make_text(30, 1, "bb").upper()),
    ]
    records += [(5, make_text(30, 1).replace(" ", "")), (None, make_text(30, 2), "bb")]
    docs = make_documents(spark, records)
    assert model.languages == ["aa", "bb"]
    assert rows(identify_languages(docs, model).drop("score")) == [
        *[(doc_id, "und", True) for doc_id in (1, 2, 3)],
        (4, "bb", False),
        (5, "aa", False),
        (5, "bb", False),
        (None, "aa", False),
    ]
    accepted = drop_rejected(docs, model)
    assert (accepted.columns, accepted.count()) == (docs.columns, 4)
    assert model.predict(make_text(200, 1, "cc"))[2]


def test_long_text_counts_each_subword_occurrence_once(model):
    words = make_text(37, 1).encode().split()
    (logits, n_subwords), (repeated_logits, n_repeated_subwords) = model.logits(
        words
    ), model.logits(words * 1000)
    assert n_subwords == sum(3 * len(word) for word in words)
    assert (
        n_repeated_subwords == 1000 * n_subwords
        and repeated_logits == pytest.approx(logits, rel=1e-3)
    )


def test_model_trained_without_labels_rejects_only_texts_without_letters(spark):
    docs = make_documents(spark, [(1, "some words"), (2, "...")])
    empty_model = train_language_model(docs)
    assert rows(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]
    empty_docs = make_documents(spark, [])
    assert identify_languages(empty_docs, train_language_model(empty_docs)).count() == 0


def test_learns_language_from_one_heavily_duplicated_text(spark):
    records = [
        (n, make_text(40, 1, lang), lang) for n in range(2000) for lang in ("aa", "bb")
    ]
    model = train_language_model(make_documents(spark, records), FAST_TRAINING_SETTINGS)
    assert [model.predict(make_text(40, 2, lang))[0] for lang in ("aa", "bb")] == [
        "aa",
        "bb",
    ]


def test_learns_from_short_text_followed_by_long_numeric_table(spark):
    numeric_table = " ".join(map(str, range(30_000)))
    records = [
        (n, f"{make_text(60, n, 'bb')}\n{numeric_table}", "bb") for n in range(12)
    ]
    docs = make_documents(
        spark, records + [(n, make_text(60, n), "aa") for n in range(12, 24)]
    )
    predictions = identify_languages(
        docs, train_language_model(docs, FAST_TRAINING_SETTINGS)
    )
    assert rows(predictions.select("doc_id", "lang_pred")) == rows(
        docs.select("doc_id", "lang")
    )


def test_scores_match_naive_reference_implementation(model):
    text = f"Ka, 12 ÜBER-{make_text(9_000, 1, 'bb')} {make_text(9_000, 1)}"
    buckets = [
        int.from_bytes(padded_word[start:][:length]) * 0x9E3779B1 % 2**32
        >> 32 - FAST_TRAINING_SETTINGS.bucket_bits
        for word in re.findall(r"[^\W\d]+", text.lower())
        for padded_word in [f" {word} ".encode()]
        for length in (2, 3, 4)
        for start in range(len(padded_word) - length + 1)
    ]
    scale = model.sharpness * len(buckets) / (len(buckets) + model.damping)
    exp_logits = np.exp(
        scale * model.embeddings[buckets].astype(float).mean(axis=0) @ model.output
    )
    expected = model.languages[exp_logits.argmax()], pytest.approx(
        exp_logits.max() / exp_logits.sum(), abs=1e-4
    )
    assert model.predict(text)[:2] == expected
    uniform_model = replace(model, output=np.zeros_like(model.output))
    assert uniform_model.predict(text) == ("aa", 0.5, True)


def test_max_rows_is_divided_among_languages(spark):
    docs = make_documents(
        spark,
        [(n, make_text(80, n, lang), lang) for n in range(9) for lang in SYLLABLES],
    )
    model = train_language_model(docs, replace(FAST_TRAINING_SETTINGS, max_rows=5))
    expected_model = train_language_model(
        docs, replace(FAST_TRAINING_SETTINGS, rows_per_language=1)
    )
    assert np.array_equal(model.embeddings, expected_model.embeddings)
    with pytest.raises(ValueError, match="more languages"):
        train_language_model(docs, replace(FAST_TRAINING_SETTINGS, max_rows=2))
