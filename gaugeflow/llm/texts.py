"""Column helpers for documents. Null text is treated as empty; words split on ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UNDETERMINED_LANGUAGE = "und"

_WHITE_SPACE = " \t\n\v\f\r"
_SORT_PREFIX_CHARS = 32


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def utf8_text() -> Column:
    """Return the text as UTF-8 bytes, on which Python's ``split`` and ``lower`` are ASCII-only."""
    return text().cast("binary").alias("text")


def word_count() -> Column:
    """Return the number of words in the text."""
    return F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long")


def last_character(column: Column) -> Column:
    """Return the last non-whitespace character, or an empty string if there is none."""
    return F.right(F.rtrim(column, F.lit(_WHITE_SPACE)), F.lit(1))


def text_sort_key(column: Column) -> Column:
    """Return a compact sort key for a text: its first 32 characters, then its hash.

    Range partitioning collects a sample of the keys to the driver, so they mustn't be full texts.
    """
    return F.struct(F.left(column, F.lit(_SORT_PREFIX_CHARS)), F.xxhash64(column))


def normalize_whitespace() -> Column:
    """Collapse each run of whitespace to one space. The regex skips single spaces entirely."""
    return F.regexp_replace(
        text(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")
