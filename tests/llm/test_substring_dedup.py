"""Tests that substring deduplication removes repeated passages at any offset and nothing else."""

import random

import numpy as np
import pytest

from gaugeflow.llm.jobs import read_table, deduplicate_passages
from gaugeflow.llm.substring_dedup import (
    ChunkingSettings,
    gear_hashes,
    remove_repeated_passages,
)
from tests.compare import rows
from tests.llm.corpus import make_documents, make_text, split_words

pytestmark = pytest.mark.side_by_side

CHUNKING = ChunkingSettings()


def chunk_digests(text: str) -> set[int]:
    return set(CHUNKING.chunks(text.encode())[0].tolist())


def find_duplicate_word_positions(
    texts: dict[int, str], ngram_size: int
) -> dict[int, set[int]]:
    """Return each document's word positions in n-grams that also occur under a smaller id."""
    first_seen = {}
    positions = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        for start in range(len(words) - ngram_size + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + ngram_size]), doc_id)
                != doc_id
            ):
                positions[doc_id].update(range(start, start + ngram_size))
    return positions


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 200, dtype=np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(gear_hashes(byte[None])[0])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    before = make_text(2000, 1)
    after = make_text(2000, 2)
    original = chunk_digests(f"{before} {after}")
    shifted = chunk_digests(f"new {before} words here {after}")
    assert len(original) > 600 and len(original - shifted) <= 20


def test_detects_fifty_word_passage_regardless_of_surrounding_text():
    for n in range(1500):
        rng = random.Random(n)
        passage = make_text(50, n) if n % 2 else " ".join(rng.choices("abcdefgh", k=50))
        texts = [
            f"{make_text(rng.randrange(30), (n, variant))} {passage} {make_text(rng.randrange(30), variant)}"
            for variant in range(2)
        ]
        assert chunk_digests(texts[0]) & chunk_digests(texts[1])


def test_removes_long_repeats_and_preserves_unique_text_in_sample(spark, tiny_dir):
    texts = dict(
        rows(read_table(spark, tiny_dir, "documents").select("doc_id", "text"))
    )
    removable, long_repeats = (
        find_duplicate_word_positions(texts, ngram_size)
        for ngram_size in (CHUNKING.match_words, 50)
    )
    results = deduplicate_passages(spark, tiny_dir).collect()
    n_detected = 0
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        removed_positions = {
            pos
            for r in row.removed
            for pos in range(r.first_word, r.first_word + r.n_words)
        }
        assert (
            removed_positions <= removable[row.doc_id]
            and len(removed_positions) == row.removed_words <= row.shared_words
        )
        assert removed_positions or (
            not long_repeats[row.doc_id] and row.text == texts[row.doc_id]
        )
        remaining_words = [
            word
            for n, word in enumerate(split_words(texts[row.doc_id]))
            if n not in removed_positions
        ]
        assert split_words(row.text) == remaining_words
        assert all(span.source_id < row.doc_id for span in row.removed)
        n_detected += len(removed_positions & long_repeats[row.doc_id])
    assert n_detected > 0.9 * sum(map(len, long_repeats.values()))


def test_handles_edge_case_documents(as_if_large):
    passage = make_text(80, 1, "cc")
    self_repeated = make_text(80, 2)
    long_text = make_text(100_000, 3)
    unchanged = [
        (1, passage),
        (2, f" {self_repeated}\n{self_repeated}"),
        (2, self_repeated),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    unchanged += [(6, "x" * 100_000), (None, passage)]
    duplicates = [(7, passage.replace(" ", " \n")), (7, passage), (8, long_text)]
    result = remove_repeated_passages(
        make_documents(as_if_large, unchanged + duplicates)
    )
    actual = rows(result.select("doc_id", "text", "removed_words"))
    assert [row[:2] for row in actual if not row[2]] == unchanged
    assert [row for row in actual if row[2]] == [
        (7, "", 80),
        (7, "", 80),
        (8, "", 100_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0
