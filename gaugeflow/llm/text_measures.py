"""Per-row text quality metrics that distinguish prose from menus, lists and spam."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm import texts
from gaugeflow.llm.shuffles import range_array

_WINDOW_WORDS = 3
_MAX_SHORT_WORD_CHARS = 3
# Metrics computed by counting regex matches.
_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_mark_runs": r"\p{Punct}{2,}",
}
_SENTENCE_TERMINATORS = list(".!?\"'”’»)…。！？।؟")


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts over each row's full text, all 0 if it is null.

    * ``n_words`` counts all words, ``n_short_words`` those of at most three characters,
      ``n_letterless_words`` those with no letters and ``n_stutters`` those equal to the previous
      word.
    * ``n_repeat_words`` counts words covered by a word trigram that occurs more than once.
    * ``word_chars`` counts code points in words, including ``n_letters``, ``n_capitals`` and
      ``n_symbols``; ``n_mark_runs`` counts runs of ASCII punctuation.
    * ``n_lines`` counts non-blank lines, ``n_dup_lines`` those that duplicate an earlier line and
      ``n_ended_lines`` those that end with a sentence terminator.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )

    def ends_with_terminator(line: Column) -> Column:
        return texts.last_character(line).isin(_SENTENCE_TERMINATORS)

    starts = range_array(F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0)))
    ngrams = F.arrays_zip(
        F.transform(starts, ngram_at).alias("words"), starts.alias("start")
    )
    metrics = {
        "n_words": F.size(words),
        "n_short_words": F.size(
            F.filter(words, lambda word: F.length(word) <= _MAX_SHORT_WORD_CHARS)
        ),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "word_chars": F.length(F.array_join(words, "")),
        "n_letters": F.length(text)
        - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _PATTERNS.items()
        },
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_ended_lines": F.size(F.filter(lines, ends_with_terminator)),
    }
    return (
        docs.select(texts.doc_id(), texts.text().alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(texts.WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(texts.WORD_PATTERN)),
        )
        .withColumn("windows", F.sort_array(ngrams))
        .select(
            "doc_id",
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )
    )


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by duplicate n-grams. ``ngrams`` must be sorted."""

    def covered_positions(i: Column) -> Column:
        starts = ngrams[i]["start"], ngrams[i + 1]["start"]
        return F.array(
            *(start + offset for start in starts for offset in range(_WINDOW_WORDS))
        )

    duplicate_indices = F.filter(
        range_array(F.size(ngrams)),
        lambda i: ngrams[i]["words"] == F.get(ngrams, (i + 1).cast("int"))["words"],
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, covered_positions)))
    )
