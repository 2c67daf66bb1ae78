"""Tests that Python worker output is batched within row count and size limits."""

import pyarrow as pa
import pytest

from gaugeflow.llm.tasks import bounded_batches

ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.binary(), "ranges": pa.list_(pa.int64())}
)


@pytest.mark.parametrize(
    "texts, sizes",
    [
        ([], []),
        ([None, b"", b"short"] * 200, [256, 256, 88]),
        ([b"x" * 3_000_000] * 7, [3, 3, 1]),
        ([b"short", b"x" * 20_000_000, b"short"], [2, 1]),
    ],
)
def test_long_texts_reduce_rows_per_batch_without_dropping_rows(texts, sizes):
    rows = [(doc_id, text, []) for doc_id, text in enumerate(texts)]
    batches = list(bounded_batches(iter(rows), ARROW_SCHEMA))
    assert list(map(len, batches)) == sizes
    assert [row for batch in batches for row in batch] == rows


@pytest.mark.parametrize(
    "text, sizes", [(b"0123456789", [400, 400, 200]), (b"", [900, 100])]
)
def test_batch_ends_at_first_of_max_rows_or_max_size(text, sizes):
    batches = bounded_batches(
        iter([(0, text, [])] * 1000), ARROW_SCHEMA, max_rows=900, max_size=4000
    )
    assert list(map(len, batches)) == sizes
