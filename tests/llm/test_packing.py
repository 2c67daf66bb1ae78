"""Tests that packing preserves the tokenizer's ids and produces full, balanced sequences."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from gaugeflow.llm.jobs import (
    default_tokenizer,
    list_pieces,
    pack_and_list_pieces,
    read_table,
)
from gaugeflow.llm.packing import PackingPlan, pack_documents
from gaugeflow.llm.tokens import Encoder, to_ranked_encoding
from tests.compare import to_sorted_pandas
from tests.llm.corpus import make_documents, make_text
from tests.support import physical_plan


def reference_token_ids(
    texts: list[str | None], tokenizer: Tokenizer, end: tuple = (0,)
) -> list[bytes]:
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, *end], "<u4").tobytes() for encoding in encodings]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, name):
    path = str(Path(default_tokenizer()).with_name(name))
    encode = Encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    whitespace = " \t\n\r\x0b\x1c\x1f\x85\xa0\u180e\u2003\u200b\u2028\u3000"
    other_chars = "asZ1!'é×ɏɐß中😀\u0301\xad"
    fragments = st.sampled_from(
        [*whitespace, *other_chars, "'re", "the", "<|endoftext|>"]
    )

    @settings(max_examples=1500, deadline=None, database=None, derandomize=True)
    @given(st.lists(fragments, max_size=12).map("".join))
    def check(text):
        assert [encode(text)] == reference_token_ids([text], tokenizer, end=())

    check()


def test_encoder_matches_reference_tokenizer_across_unicode(spark, tokenizer):
    assert to_ranked_encoding(tokenizer) is not None
    encode = Encoder(spark, default_tokenizer())
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    blocks = [
        map(chr, code_points[start : start + 256])
        for start in range(0, len(code_points), 256)
    ]
    texts = ["".join(f"\n\n{character}'s" for character in block) for block in blocks]
    expected = reference_token_ids(texts, tokenizer, end=())
    assert [
        hex(ord(text[2])) for text, ids in zip(texts, expected) if encode(text) != ids
    ] == []


@pytest.mark.parametrize("run", [" ", "\n", "a"])
def test_encodes_run_of_over_a_million_characters(spark, tokenizer, run):
    text = f"x{run * 1_100_000}x"
    assert [Encoder(spark, default_tokenizer())(text)] == reference_token_ids(
        [text], tokenizer, end=()
    )


@pytest.mark.parametrize(
    ("tokens", "merges"),
    [
        (["bc", "ab"], [("a", "b"), ("b", "c")]),
        (["bc", "ab", "abc"], [("b", "c"), ("a", "b"), ("ab", "c")]),
    ],
    ids=["ids out of order", "a token that its own spelling doesn't reach"],
)
def test_falls_back_to_merge_list_when_ranks_cannot_express_merges(
    spark, tmp_path, tokens, merges
):
    # These vocabularies are synthetic.
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*ByteLevel.alphabet(), *tokens])
    }
    custom_tokenizer = Tokenizer(BPE(vocabulary, merges))
    path = str(tmp_path / "odd.json")
    custom_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    custom_tokenizer.save(path)
    assert to_ranked_encoding(custom_tokenizer) is None
    assert [Encoder(spark, path)("abc abc")] == reference_token_ids(
        ["abc abc"], custom_tokenizer, end=()
    )


@pytest.mark.side_by_side
def test_sample_tokens_are_packed_exactly_once_into_full_sequences(
    spark, tiny_dir, tokenizer
):
    docs = to_sorted_pandas(read_table(spark, tiny_dir, "documents"))
    expected = dict(zip(docs["doc_id"], reference_token_ids(docs["text"], tokenizer)))
    result = pack_and_list_pieces(spark, tiny_dir)
    assert "Exchange" not in physical_plan(result)
    pieces = to_sorted_pandas(result)
    for piece in pieces.itertuples():
        ids = expected[piece.doc_id]
        assert piece.doc_tokens * 4 == len(ids)
        assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start :][: 4 * piece.length])
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values(offset_col)
        assert (
            ordered.groupby(group_col)["length"]
            .cumsum()
            .equals(ordered[offset_col] + ordered["length"])
        )
    assert pieces["length"].sum() * 4 == sum(map(len, expected.values()))

    sequences = pieces.groupby(["sequence_id", "tier"], as_index=False)["length"].sum()
    assert set(sequences["tier"]) <= {256, 512, 1024}
    assert (sequences["length"] <= sequences["tier"]).all()
    assert (sequences["length"] < sequences["tier"]).sum() <= 1


@pytest.mark.side_by_side
def test_edge_case_documents_round_trip_with_small_pools(spark, tokenizer):
    records = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "<|endoftext|>"),
    ]
    records += [(4, make_text(30_000, 4)), (5, "x" * 20_000)]
    records += [(n, make_text(n, n)) for n in range(10, 99)]
    plan = PackingPlan(pool_tokens=5000)
    sequences = pack_documents(
        make_documents(spark, records).coalesce(2), default_tokenizer(), plan
    )
    reassembled = defaultdict(bytes)
    for piece in sorted(
        list_pieces(sequences).collect(), key=lambda piece: piece.start
    ):
        reassembled[piece.row_id, piece.doc_id] += piece.ids
    doc_ids, texts = zip(*records)
    actual = Counter((doc_id, tokens) for (_, doc_id), tokens in reassembled.items())
    assert actual == Counter(zip(doc_ids, reference_token_ids(texts, tokenizer)))
    assert to_sorted_pandas(sequences.select("sequence_id"))["sequence_id"].is_unique


@pytest.mark.side_by_side
def test_fills_gaps_from_shorter_tiers_before_splitting_documents(spark):
    # Each " a" is one token and end-of-text adds another, so a document's token count equals its id.
    docs = make_documents(
        spark, [(n, " a" * (n - 1)) for n in (29, 12, 7, 6, 5, 3, 2)]
    ).coalesce(1)
    sequences = pack_documents(
        docs, default_tokenizer(), PackingPlan((4, 8, 16))
    ).collect()
    actual = [
        (s.tier, [(p.doc_id, p.start, p.length) for p in s.pieces]) for s in sequences
    ]
    assert sorted(actual, reverse=True) == [
        (16, [(29, 16, 13), (3, 0, 3)]),
        (16, [(29, 0, 16)]),
        (16, [(12, 0, 12), (2, 0, 2), (5, 0, 2)]),
        (8, [(7, 0, 7), (5, 2, 1)]),
        (8, [(6, 0, 6), (5, 3, 2)]),
    ]


@pytest.mark.side_by_side
def test_each_step_uses_one_tier_and_balances_attention_cost_across_workers(
    spark, data_dir
):
    pieces = to_sorted_pandas(pack_and_list_pieces(spark, data_dir)).eval(
        "cost = length ** 2"
    )
    assert (pieces.groupby("step_id")["tier"].nunique() == 1).all()
    assert pieces["tier"].nunique() > 1
    full_steps = pieces[
        pieces.groupby("step_id")["length"].transform("sum") == 8 * 4096
    ]
    assert pieces["step_id"].nunique() - full_steps["step_id"].nunique() <= 4
    costs = full_steps.groupby(["step_id", "worker"])["cost"].sum().groupby("step_id")
    assert (costs.size() == 8).all()
    assert (costs.max() / costs.mean()).mean() < 1.02


@pytest.mark.side_by_side
def test_sections_are_packed_separately_and_empty_input_returns_no_sequences(spark):
    docs = make_documents(spark, [(n, "a b") for n in range(6)]).coalesce(1)
    sequences = pack_documents(
        docs, default_tokenizer(), section=F.col("doc_id") < 2
    ).collect()
    assert [sorted(p.doc_id for p in s.pieces) for s in sequences] == [
        [0, 1],
        [2, 3, 4, 5],
    ]
    assert pack_documents(make_documents(spark, []), default_tokenizer()).count() == 0
