"""Tokenization with a ``tokenizers`` file, in memory that doesn't grow as a worker encodes text."""

import json
import re
import struct
from itertools import pairwise

from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

ID_BYTES = 4

# The byte-level BPE pre-tokenization pattern, minus the rule that splits the last character off a
# whitespace run for the next token. That rule needs a lookahead, which slows the whole pattern and
# fails on very long runs, so those splits are made first. Only Python treats U+001C to U+001F as
# whitespace.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
_PENULTIMATE_SPACE = re.compile(r"[^\S\x1c-\x1f](?=[^\S\x1c-\x1f][\S\x1c-\x1f])")

# Byte-level BPE vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = {
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte): byte
    for byte in range(256)
}


class Encoder:
    """Encodes a text as token ids, packed into ``bytes`` as unsigned 32-bit integers.

    No special tokens are added, and any that appear in the input are encoded as ordinary text. The
    tokenizer file is read on the driver and broadcast, so the payload is the size of the
    vocabulary. Plain byte-level BPE uses ``tiktoken``, which produces the same ids without tracking
    offsets.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_file(str(tokenizer_file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._shared = spark.sparkContext.broadcast(
            to_ranked_encoding(tokenizer) or tokenizer
        )

    def __call__(self, text: str) -> bytes:
        tokenizer = self._shared.value
        if isinstance(tokenizer, Tokenizer):
            tokenizer.encode_special_tokens = True
            return ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
        boundaries = [
            0,
            *(match.end() for match in _PENULTIMATE_SPACE.finditer(text)),
            len(text),
        ]
        return b"".join(
            ids_to_bytes(tokenizer.encode_ordinary(text[a:b]))
            for a, b in pairwise(boundaries)
        )


def ids_to_bytes(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def to_ranked_encoding(tokenizer: Tokenizer) -> Encoding | None:
    """Convert the tokenizer to a ``tiktoken`` encoding, or return None if the ids could differ.

    Rank-based BPE merges any adjacent pair that forms a token, lowest id first. This is equivalent
    to applying the merge list in order if ids increase along it and each token encodes to itself.
    """
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level(config):
        return None
    vocab = config["model"]["vocab"]
    model = tokenizer.model
    merged_tokens = ["".join(pair) for pair in config["model"]["merges"]]
    tokens = [*_CHAR_TO_BYTE, *merged_tokens]
    if any(
        [part.value for part in model.tokenize(token)] != [token] for token in tokens
    ):
        return None
    if any(
        vocab[earlier] >= vocab[later] for earlier, later in pairwise(merged_tokens)
    ):
        return None
    ranks = {bytes(map(_CHAR_TO_BYTE.get, token)): vocab[token] for token in tokens}
    return Encoding(
        "byte-level",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer applies only standard byte-level pre-tokenization and BPE merges."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config.get("added_tokens", []))
    )
