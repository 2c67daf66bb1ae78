"""Hierarchical sequence packing with multiple context sizes and load-balanced training steps."""

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm import texts
from gaugeflow.llm.tasks import Rows, map_partitions
from gaugeflow.llm.tokens import ID_BYTES, Encoder, ids_to_bytes

_SEQUENCE_SCHEMA = """
    section string, step_id bigint, worker int, sequence_id bigint, tier int, n_tokens int,
    ids binary,
    pieces array<struct<
        doc_id bigint, row_id bigint, start bigint, length bigint, offset bigint, doc_tokens bigint
    >>
"""
# As in monotonically_increasing_id, generated ids store the partition id above this many bits.
_SERIAL_BITS = 33


@dataclass(frozen=True)
class PackingPlan:
    """Context sizes (``tiers``) and the batch shape of a training step.

    In each step, each of the ``workers`` receives ``tokens_per_worker`` tokens in sequences of a
    single tier. A task packs about ``pool_tokens`` tokens at a time, which bounds its memory use.
    ``end_id`` is the end-of-document token appended to every document.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    workers: int = 8
    tokens_per_worker: int = 4096
    end_id: int = 0
    pool_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if not self.tiers or any(
            tier < 1 or self.tokens_per_worker % tier for tier in self.tiers
        ):
            raise ValueError("Every tier must be positive and divide tokens_per_worker")

    def tier_of(self, length: int) -> int:
        """Return the smallest context size that fits ``length`` tokens."""
        return min(tier for tier in self.tiers if tier >= length)


class _Piece(NamedTuple):
    length: int
    start: int
    doc_id: int | None
    row_id: int
    all_ids: bytes

    def cut(self, offset: int, length: int) -> "_Piece":
        return _Piece(
            length, self.start + offset, self.doc_id, self.row_id, self.all_ids
        )


_Sequence = list[_Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    plan: PackingPlan = PackingPlan(),
    section: Column | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, without a shuffle.

    Each document is split into full windows of the largest tier, and the remainder goes to the
    smallest tier that fits it. Tiers are packed in descending order, longest piece first. Gaps are
    filled from the smaller tiers, and a piece is split only if none fits whole, so every sequence
    except the last in a pool is full. Sequences with similar attention cost are batched into steps.

    Returns one row per sequence: ``section``, ``step_id``, ``worker``, ``sequence_id``, ``tier``,
    ``n_tokens``, the unpadded token ``ids`` (32-bit little-endian) and its ``pieces``. Generated
    ids are unique but not consecutive. Packing depends on the input's partitioning and row order,
    and never mixes rows from different sections. Each tier's last step in a section may be partial.

    A null or empty text produces only the end token, and a long text produces multiple pieces. Rows
    with null or duplicate ids are packed normally and distinguished by ``row_id``; ties in length
    are broken by input order. Other columns are ignored, and empty input returns no sequences.
    """
    encode = Encoder(docs.sparkSession, tokenizer_file)
    end_token = ids_to_bytes([plan.end_id])

    def tokenize_rows(
        rows: Iterable[tuple], row_ids: Iterator[int]
    ) -> Iterator[_Piece]:
        for _, _, doc_id, text in rows:
            token_ids = encode(text.decode(errors="replace")) + end_token
            yield _Piece(
                len(token_ids) // ID_BYTES, 0, doc_id, next(row_ids), token_ids
            )

    def pack_partition(rows: Rows) -> Rows:
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            row_ids, sequence_ids, step_ids = (
                count(partition_id << _SERIAL_BITS) for _ in range(3)
            )
            for section_name, section_rows in groupby(partition_rows, itemgetter(1)):
                pools = _iter_pools(
                    tokenize_rows(section_rows, row_ids), plan.pool_tokens
                )
                for (tier, step), step_id in zip(_iter_steps(pools, plan), step_ids):
                    for position, sequence in enumerate(step):
                        worker = _snake_order_worker(position, plan.workers)
                        yield section_name, step_id, worker, next(
                            sequence_ids
                        ), tier, *_serialize_sequence(sequence)

    keys = F.spark_partition_id(), F.lit(section).cast("string").alias("section")
    return map_partitions(
        docs.select(*keys, texts.doc_id(), texts.utf8_text()),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )


def _iter_pools(
    documents: Iterable[_Piece], pool_tokens: int
) -> Iterator[list[_Piece]]:
    pool, n_tokens = [], 0
    for document in documents:
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
        pool.append(document)
        n_tokens += document.length
    yield pool


def _pack_pool(
    documents: list[_Piece], plan: PackingPlan
) -> Iterator[tuple[int, _Sequence]]:
    """Pack one pool of documents, yielding ``(tier, sequence)`` pairs."""
    max_tier = max(plan.tiers)
    by_length = attrgetter("length")
    pending = []
    for document in documents:
        n_windows, remainder = divmod(document.length, max_tier)
        for window in range(n_windows):
            yield max_tier, [document.cut(window * max_tier, max_tier)]
        if remainder:
            pending.append(document.cut(n_windows * max_tier, remainder))

    pending.sort(key=by_length)
    while pending:
        sequence = [pending.pop()]
        tier = plan.tier_of(sequence[0].length)
        gap = tier - sequence[0].length
        while gap and pending:
            n_fitting = bisect_right(pending, gap, key=by_length)
            filler = pending.pop(max(n_fitting - 1, 0))
            if filler.length > gap:
                insort(pending, filler.cut(gap, filler.length - gap), key=by_length)
                filler = filler.cut(0, gap)
            sequence.append(filler)
            gap -= filler.length
        yield tier, sequence


def _iter_steps(
    pools: Iterable[list[_Piece]], plan: PackingPlan
) -> Iterator[tuple[int, list[_Sequence]]]:
    """Yield each step's tier and sequences, in descending order of attention cost.

    Sequences that do not fill a step carry over to the next pool.
    """
    pending_by_tier = {tier: [] for tier in plan.tiers}
    for pool in pools:
        for tier, sequence in _pack_pool(pool, plan):
            pending_by_tier[tier].append(sequence)
        for tier, sequences in pending_by_tier.items():
            batch_size = plan.workers * plan.tokens_per_worker // tier
            sequences.sort(key=_attention_cost, reverse=True)
            while len(sequences) >= batch_size:
                yield tier, sequences[:batch_size]
                del sequences[:batch_size]
    yield from (
        (tier, sequences) for tier, sequences in pending_by_tier.items() if sequences
    )


def _attention_cost(sequence: _Sequence) -> int:
    return sum(piece.length**2 for piece in sequence)


def _snake_order_worker(position: int, n_workers: int) -> int:
    """Return the worker for a sorted position, reversing direction each round to balance load."""
    round_index, offset = divmod(position, n_workers)
    return n_workers - 1 - offset if round_index % 2 else offset


def _serialize_sequence(sequence: _Sequence) -> tuple[int, bytes, list[tuple]]:
    offset, token_chunks, pieces = 0, [], []
    for length, start, doc_id, row_id, all_ids in sequence:
        token_chunks.append(all_ids[start * ID_BYTES : (start + length) * ID_BYTES])
        pieces.append((doc_id, row_id, start, length, offset, len(all_ids) // ID_BYTES))
        offset += length
    return offset, b"".join(token_chunks), pieces
