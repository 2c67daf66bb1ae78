"""Count padded word n-grams (sliding windows of words) for phrase mining.

Most n-grams occur only once, so shuffling one row per n-gram would move several times the corpus
size. Instead, each batch of texts is pre-aggregated and shuffled as compressed partial counts.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gaugeflow.llm import texts
from gaugeflow.llm.shuffles import get_shuffle_partitions
from gaugeflow.llm.tasks import (
    Batches,
    Rows,
    bounded_batches,
    map_batches,
    map_partitions,
    iter_rows,
)

# Terminates a text segment and pads n-grams that extend past its end, so it is never a word.
PADDING = "\n"

_PHRASE_DELIMITERS = ".,;:!?\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} {PADDING * len(_PHRASE_DELIMITERS)}".encode(),
)
_TEXT_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.binary()})
_PARTIAL_COUNT_SCHEMA = "lang string, bucket bigint, words binary, counts binary"
_TEXT_BYTES_PER_BUCKET = 4 << 20
# A batch holds as much text as a bucket, because larger partial counts compress better. Only very
# short texts hit this row limit before the byte limit.
_TEXTS_PER_BATCH = 1 << 16


def count_windows(
    docs_df: DataFrame, word_cols: Sequence[str], min_count: int
) -> DataFrame:
    """Return n-gram counts for the caller to sum, as ``lang``, the ``word_cols`` and ``count``.

    N-grams are hash-bucketed by their first two words, with one bucket per 4 MB of text. A frequent
    n-gram is shuffled once per batch, however often it occurs. Once a prefix occurs fewer than
    ``min_count`` times, its last word and all later words are replaced with padding (the first word
    is always kept). This doesn't affect the totals of frequent prefixes.
    """
    lang = F.coalesce(
        F.col("lang").cast("string"), F.lit(texts.UNDETERMINED_LANGUAGE)
    ).alias("lang")
    text_df = docs_df.select(lang, texts.utf8_text())
    text_bytes = text_df.agg(F.sum(F.length("text"))).first()[0] or 0
    n_chunks = text_bytes // _TEXT_BYTES_PER_BUCKET
    n_buckets = max(n_chunks, get_shuffle_partitions(docs_df), 2)
    # Every partition emits partial counts for every bucket, so coalesce small partitions first.
    text_df = text_df.coalesce(
        max(n_chunks, docs_df.sparkSession.sparkContext.defaultParallelism)
    )

    def count_partition(documents: Rows) -> Rows:
        for batch in bounded_batches(
            documents, _TEXT_SCHEMA, _TEXTS_PER_BATCH, _TEXT_BYTES_PER_BUCKET
        ):
            for language, group in groupby(
                sorted(batch, key=itemgetter(0)), itemgetter(0)
            ):
                text = PADDING.encode().join(text for _, text in group)
                yield from (
                    (language, *partial)
                    for partial in _build_partial_counts(text, word_cols, n_buckets)
                )

    def merge_buckets(batches: Batches) -> Batches:
        for (language, _), bucket_rows in groupby(iter_rows(batches), itemgetter(0, 1)):
            merged = _merge_partial_counts(
                *list(zip(*bucket_rows))[2:], word_cols, min_count
            )
            yield from merged.add_column(
                0, "lang", pa.repeat(language, len(merged))
            ).to_batches()

    partials_df = map_partitions(
        text_df, count_partition, _PARTIAL_COUNT_SCHEMA
    ).repartition("lang", "bucket")
    schema = ", ".join(
        ["lang string", *(f"{name} binary" for name in word_cols), "count bigint"]
    )
    counts_df = map_batches(
        partials_df.sortWithinPartitions("lang", "bucket"), merge_buckets, schema
    )
    return counts_df.withColumns(
        {name: F.col(name).cast("string") for name in word_cols}
    )


def _build_partial_counts(
    text: bytes, word_cols: Sequence[str], n_buckets: int
) -> Iterator[tuple]:
    """Count the n-grams in ``text`` and yield ``(bucket, compressed n-grams, counts)`` per bucket."""
    padding = PADDING.encode()
    vocabulary, ids = _dictionary_encode(
        text.translate(_NORMALIZATION_TABLE).replace(padding, b" %b " % padding)
    )
    starts = np.flatnonzero(ids)
    ids = np.pad(ids, (0, len(word_cols)))
    id_columns = [ids[starts]]
    for position in range(1, len(word_cols)):
        id_columns.append(ids[starts + position] * (id_columns[-1] != 0))
    *id_columns, counts = _sum_counts(
        id_columns, np.ones(len(starts), np.int64), word_cols
    )

    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64)
    bigram_hashes = (
        word_hashes[id_columns[0]] * np.uint64(3) + word_hashes[id_columns[1]]
    )
    order = bigram_hashes.argsort()
    buckets, bucket_starts = np.unique(
        bigram_hashes[order] // np.uint64(2**64 // n_buckets), return_index=True
    )
    words = (vocabulary.take(id_column[order]) for id_column in id_columns)
    empty, space = (pa.scalar(value, vocabulary.type) for value in (b"", b" "))
    _, offsets, ngram_buffer = pc.binary_join_element_wise(
        *words, empty, space
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)
    counts = counts[order].astype(np.uint32)
    compress = zstandard.ZstdCompressor(level=1).compress
    for bucket, start, end in zip(
        buckets.tolist(), bucket_starts, [*bucket_starts[1:], len(order)]
    ):
        bucket_ngrams = ngram_buffer[offsets[start] : offsets[end]]
        yield bucket, compress(bucket_ngrams), counts[start:end].tobytes()


def _merge_partial_counts(
    words: Sequence[bytes],
    counts: Sequence[bytes],
    word_cols: Sequence[str],
    min_count: int,
) -> pa.Table:
    """Merge a bucket's partial counts, padding each n-gram once its prefix is below ``min_count``."""
    vocabulary, ids = _dictionary_encode(
        b"".join(map(zstandard.ZstdDecompressor().decompress, words))
    )
    id_columns = ids.reshape(-1, len(word_cols)).T
    order = np.lexsort(id_columns[::-1])
    id_columns = id_columns[:, order]
    ngram_counts = np.frombuffer(b"".join(counts), np.uint32)[order].astype(np.int64)
    is_new_prefix = np.logical_or.accumulate(np.diff(id_columns, prepend=-1) != 0)
    for id_column, is_new in zip(id_columns[1:], is_new_prefix[1:]):
        prefix_counts = np.add.reduceat(ngram_counts, np.flatnonzero(is_new))
        id_column *= prefix_counts[is_new.cumsum() - 1] >= min_count
    *id_columns, ngram_counts = _sum_counts(list(id_columns), ngram_counts, word_cols)
    decoded_columns = [
        vocabulary.take(id_column).cast(pa.binary()) for id_column in id_columns
    ]
    return pa.table([*decoded_columns, ngram_counts], [*word_cols, "count"])


def _dictionary_encode(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split ``text`` on spaces and return the vocabulary and each word's id. Padding has id 0."""
    text_array = pa.array([b"%b %b" % (PADDING.encode(), text)], pa.large_binary())
    words = pc.split_pattern(text_array, b" ").flatten()
    encoded = words.filter(pc.binary_length(words).cast(pa.bool_())).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]


def _sum_counts(
    id_columns: list[np.ndarray], counts: np.ndarray, word_cols: Sequence[str]
) -> list[np.ndarray]:
    grouped = pa.table([*id_columns, counts], [*word_cols, "count"]).group_by(
        word_cols, use_threads=False
    )
    summed = grouped.aggregate([("count", "sum")])
    return [summed[name].to_numpy() for name in (*word_cols, "count_sum")]
