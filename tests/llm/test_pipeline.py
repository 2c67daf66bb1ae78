"""Tests that each pipeline stage's output feeds the next and that interrupted runs resume."""

from collections import Counter
from itertools import islice

import pytest

import corpus_pipeline
from tests.compare import to_sorted_pandas
from tests.llm.corpus import make_documents, replace_random_words, make_text
from tests.support import SimulatedStop, stopping_after

pytestmark = pytest.mark.side_by_side


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    langs = ["aa", "bb"] * 30
    clean = [
        (n, make_text(150, n, lang), lang, f"s{n % 3}") for n, lang in enumerate(langs)
    ]
    clean += [
        (60, make_text(20_000, 60), None, None),
        (None, make_text(150, 61), "aa", "s2"),
    ]
    unreadable = [
        (100, None, "aa", "s0"),
        (101, "", None, "s1"),
        (102, "1 2 3", "aa", None),
    ]
    exact_dups = [clean[0], (110, clean[1][1].replace(" ", "\n"), "bb", "s2")]
    near_dups = [
        (120 + n, replace_random_words(clean[2][1], 2, n), "aa", "s0") for n in range(3)
    ]
    docs = make_documents(spark, clean + unreadable + exact_dups + near_dups)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    output_dir = tmp_path / "out"
    with pytest.raises(SimulatedStop), stopping_after(1, output_dir):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    pieces = to_sorted_pandas(corpus_pipeline.run(spark, str(tmp_path), output_dir))

    def count_output_ids(stage: str, attempts: int = 1) -> Counter:
        attempt_dirs = list(output_dir.glob(f"{stage}/rows-*"))
        stage_df = spark.read.parquet(str(attempt_dirs[0]))
        assert (stage_df.columns, len(attempt_dirs)) == (docs.columns, attempts)
        return Counter(row.doc_id for row in stage_df.collect())

    assert count_output_ids("language_id") == Counter(
        row[0] for row in clean + exact_dups + near_dups
    )
    assert count_output_ids("exact_dedup", attempts=2) == Counter(
        row[0] for row in clean + near_dups
    )
    assert count_output_ids("near_dedup") == Counter(row[0] for row in clean)
    mixed_counts = count_output_ids("mixing")
    assert (
        mixed_counts.keys() <= {row[0] for row in clean}
        and max(mixed_counts.values()) == 3
    )

    by_row = pieces.fillna({"doc_id": -1}).groupby(["row_id", "doc_id", "doc_tokens"])
    packed_lengths = by_row["length"].sum()
    assert list(packed_lengths) == list(
        packed_lengths.index.get_level_values("doc_tokens")
    )
    packed_counts = Counter(packed_lengths.index.get_level_values("doc_id"))
    assert packed_counts == {
        -1 if doc_id is None else doc_id: n for doc_id, n in mixed_counts.items()
    }


def test_packing_preserves_curriculum_order_across_sections(as_if_large, tmp_path):
    docs = make_documents(
        as_if_large, [(n, make_text(30, n), None, f"s{n % 3}") for n in range(300)]
    )
    mixed = corpus_pipeline.mix_sources(as_if_large, docs, tmp_path)
    curriculum = iter([row.doc_id for row in mixed.collect()])
    mixed.write.parquet(str(tmp_path / "mixed"))
    reloaded = as_if_large.read.parquet(str(tmp_path / "mixed"))
    pieces = to_sorted_pandas(
        corpus_pipeline.pack_sequences(as_if_large, reloaded, tmp_path)
    )
    sections = pieces.drop_duplicates("row_id").groupby("section")["doc_id"]
    assert list(sections.groups) == [0, 1, 2, 3]
    for _, ids in sections:
        assert Counter(ids) == Counter(islice(curriculum, len(ids)))


def test_empty_input_returns_no_pieces(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("language_id", 0),
        ("exact_dedup", 1),
        ("near_dedup", 2),
        ("mixing", 0),
        ("packing", 2),
    ],
)
def test_each_stage_handles_null_rows(spark, tmp_path, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(stage(spark, make_documents(spark, [(None, None)] * 2), tmp_path).collect())
        == n_rows
    )
