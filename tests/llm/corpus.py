"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.sources.tables import create_small_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "po", "su", "ta", "vi", "ho", "ju"],
    "bb": ["sch", "ber", "ung", "keit", "zw", "ü", "ach", "pf", "eck", "rg"],
    "cc": ["да", "нет", "мо", "ря", "же", "шу", "ки", "ла", "бы", "цо"],
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    row salt salts digest serial identity kept keep_id group_size id group root weight payload size
    draw slice target position positions start score rank shard block vector page original part
    section prediction capture pattern day number body first_turn digests owners n_shingles
    piece words word_0 phrase count length lines windows votes quality n_words content fault place
    tie segment edit cost slice bound norm batch_id
""".split()


def make_text(n_words: int, seed: object, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang[, source]])`` tuples and add colliding columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    schema = "doc_id bigint, text string, lang string, source string"
    return with_colliding_columns(create_small_df(spark, padded_rows, schema))
