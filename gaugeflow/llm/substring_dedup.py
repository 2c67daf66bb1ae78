"""Cross-document substring deduplication, using content-defined chunking with a gear hash."""

import re
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gaugeflow.llm import texts
from gaugeflow.llm.shuffles import materialize_and_clean_up, with_group_aggregates
from gaugeflow.llm.tasks import Rows, map_partitions
from gaugeflow.session import materialize

# A pseudorandom value for each byte. The hash is 16 bits wide, so it depends only on the last
# 16 bytes, which span at most 8 words.
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_GEAR_WORDS = 8

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_RESULT_SCHEMA = """
    doc_id bigint, text binary, removed_words bigint, shared_words bigint,
    removed array<struct<first_word bigint, n_words bigint, source_id bigint>>
"""


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for chunks of up to ``max_chunk_words`` that detect any ``passage_words`` repeat.

    A chunk ends at the word with the minimum rolling hash in a window of ``max_chunk_words`` words.
    Boundaries depend only on local content, so an insertion shifts only nearby ones. Unlike testing
    the hash against a bitmask, this also bounds the words missed at each end of a passage.
    """

    passage_words: int = 50
    max_chunk_words: int = 10

    def __post_init__(self) -> None:
        if self.max_chunk_words < 1 or self.match_words < 1:
            raise ValueError("passage_words is too small for chunks of this size")

    @property
    def match_words(self) -> int:
        """The number of words guaranteed to be chunked identically in every copy of a passage."""
        return self.passage_words - 2 * (self.max_chunk_words - 1) - _GEAR_WORDS

    def chunks(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's digest and the start and end (exclusive) of the words it covers.

        A digest extends over subsequent chunks until it covers ``match_words`` words. Otherwise,
        in a large corpus, each short chunk of an original sentence would match somewhere by chance.
        """
        words = text.split()
        if len(words) < max(self.match_words, self.max_chunk_words):
            return (np.empty(0, np.int64),) * 3
        normalized = b" ".join(words) + b" "
        data = np.frombuffer(normalized, np.uint8)
        space_offsets = np.flatnonzero(data == ord(" "))
        min_indices = sliding_window_view(
            gear_hashes(data)[space_offsets], self.max_chunk_words
        ).argmin(axis=1)
        is_boundary = np.zeros(len(words) + 1, bool)
        is_boundary[min_indices + np.arange(1, len(min_indices) + 1)] = is_boundary[
            0
        ] = is_boundary[-1] = True
        boundaries = np.flatnonzero(is_boundary)

        starts = boundaries[boundaries <= len(words) - self.match_words]
        ends = boundaries[boundaries.searchsorted(starts + self.match_words)]
        # Add one more digest to cover the trailing chunks.
        starts = np.append(starts, starts[-1])
        ends = np.append(ends, len(words))
        word_offsets = np.append(0, space_offsets + 1)
        byte_ranges = zip(word_offsets[starts].tolist(), word_offsets[ends].tolist())
        digests = np.array(
            [xxh3_64_intdigest(normalized[a:b]) for a, b in byte_ranges], np.uint64
        )
        return digests.view(np.int64), starts, ends


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, in four window-doubling passes."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Remove from each text the chunks that also occur in a document with a smaller id.

    Every passage of ``passage_words`` words shared by two documents is detected, regardless of
    whitespace, and passages shorter than ``match_words`` are never removed. A few words may remain
    at either end of a removed passage.

    Returns per row: ``doc_id``, the remaining ``text``, ``removed_words``, ``shared_words`` (words
    in chunks that occur in any other document, removed or not) and the ``removed`` word ranges,
    each with the id of the document where its first chunk was first seen.

    Null texts, empty texts and rows with a null id pass through unchanged. Texts of any length are
    chunked in full. Repeats within a document, or across rows with the same id, are not removed.
    Other columns are ignored, and empty input returns no rows.
    """

    def deduplicate_partition(rows: Rows) -> Rows:
        for doc_id, text, digests, owners in rows:
            if text and digests:
                yield doc_id, *_remove_duplicate_chunks(
                    doc_id, text, dict(zip(digests, owners)), chunking
                )
            else:
                yield doc_id, text, 0, 0, []

    shared_chunks = materialize_and_clean_up(
        lambda: _find_shared_chunks(docs, chunking)
    )
    text_df = docs.select(texts.doc_id(), F.col("text").cast("string").cast("binary"))
    joined_df = text_df.join(shared_chunks, "doc_id", "left").select(
        *text_df.columns, "digests", "owners"
    )
    return map_partitions(joined_df, deduplicate_partition, _RESULT_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


def _find_shared_chunks(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """Return each document's shared ``digests`` and their ``owners`` (the minimum ``doc_id``)."""

    def compute_digests(rows: Rows) -> Rows:
        return ((doc_id, chunking.chunks(text)[0]) for doc_id, text in rows)

    text_df = docs.select(texts.doc_id(), texts.utf8_text()).dropna(subset="doc_id")
    digests_df = materialize(
        map_partitions(text_df, compute_digests, "doc_id bigint, digests array<bigint>")
    )
    shared_chunks = with_group_aggregates(
        digests_df.select("doc_id", F.explode("digests").alias("digest")),
        ["digest"],
        {"owner": F.min("doc_id"), "last": F.max("doc_id")},
        spread_by="doc_id",
        refine=lambda chunks: chunks.filter(F.col("owner") < F.col("last")),
    )
    chunks_by_doc = shared_chunks.groupBy("doc_id").agg(
        F.collect_set(F.struct("digest", "owner")).alias("all")
    )
    return chunks_by_doc.select(
        "doc_id",
        F.col("all.digest").alias("digests"),
        F.col("all.owner").alias("owners"),
    )


def _remove_duplicate_chunks(
    doc_id: int,
    text: bytes,
    owner_by_digest: dict[int, int],
    chunking: ChunkingSettings,
) -> tuple:
    words = _WORD_AND_SPACE.findall(text)
    is_shared, ranges = np.zeros(len(words), bool), []
    for digest, start, end in zip(
        *(column.tolist() for column in chunking.chunks(text))
    ):
        if digest not in owner_by_digest:
            continue
        is_shared[start:end] = True
        if owner_by_digest[digest] == doc_id:
            continue
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([start, end, owner_by_digest[digest]])

    for start, end, _ in reversed(ranges):
        del words[start:end]
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    removed = [(start, end - start, owner) for start, end, owner in ranges]
    return (
        leading_whitespace + b"".join(words),
        len(is_shared) - len(words),
        int(is_shared.sum()),
        removed,
    )
