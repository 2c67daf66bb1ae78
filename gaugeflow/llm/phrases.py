"""Collocation mining: find phrases whose words occur together far more often than apart.

Only the longest n-gram windows are counted. A window starts at every word and is padded at the end
of its text segment, so a shorter phrase's count is the sum over the windows that start with it, and
a single ROLLUP produces the counts for all lengths.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.shuffles import top_n_per_group, with_group_aggregates
from gaugeflow.llm.word_windows import PADDING, count_windows
from gaugeflow.session import materialize

SCORE_SCALE = 1_000_000

_PHRASE_KEYS = ["lang", "phrase"]


@dataclass(frozen=True)
class PhraseSettings:
    """Thresholds for selecting candidate phrases and filtering out fragments.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is a
    fragment if a longer candidate containing it occurs at least ``fragment_percent`` as often.
    """

    max_words: int = 3
    min_count: int = 10
    fragment_percent: int = 50

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("A phrase has at least two words and occurs at least once")


def mine_phrases(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Score the frequent phrases in each ``lang``, excluding fragments of longer phrases.

    ASCII letters are lowercased, and a phrase never spans punctuation or a line break. A phrase
    with count ``a`` is split at each word boundary into two parts with counts ``l`` and ``r``. Its
    ``score`` is the minimum of ``floor(1,000,000 * a**2 / (l * r))`` over all splits, computed
    exactly; ties go to the first split.

    Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in the language) and ``score``.

    A null text is treated as empty, and a null language as ``und``. Long texts are not truncated,
    and duplicate rows are counted each time. Other columns, including the id, are ignored. Empty
    input returns no rows.
    """
    counts = materialize(count_phrases(docs, settings))
    totals = counts.filter("length = 0").select("lang", F.col("count").alias("n"))
    candidates = counts.filter("length >= 2").withColumnRenamed("count", "a")
    is_fragment = 100 * _to_decimal(
        "longer"
    ) >= settings.fragment_percent * _to_decimal("a")
    scored = (
        _min_split_scores(candidates, counts)
        .join(_max_superphrase_counts(candidates), _PHRASE_KEYS, "left")
        .filter(~is_fragment.eqNullSafe(True))
    )
    with_totals = with_group_aggregates(
        scored,
        ["lang"],
        {},
        spread_by="phrase",
        refine=lambda langs: langs.join(totals, "lang"),
    )
    return with_totals.select(*_PHRASE_KEYS, "a", "l", "r", "n", "score")


def rank_top_phrases(phrases: DataFrame, top_n: int) -> DataFrame:
    """Return the top phrases per language with their ``rank`` by score, count and UTF-8 bytes."""
    sort_order = F.desc("score"), F.desc("a"), F.asc("phrase")
    ranked = top_n_per_group(phrases, ["lang"], sort_order, top_n, spread_by="phrase")
    return ranked.select(
        "lang", F.col("rank").cast("long"), *phrases.drop("lang").columns
    )


def count_phrases(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Count the frequent phrases of every ``length`` in each ``lang``, including single words.

    The empty phrase (length 0) holds the language's total word count. Every subphrase of a frequent
    phrase is also frequent, so it is always present in the result.
    """
    word_cols = [f"word_{i}" for i in range(settings.max_words)]
    is_unpadded = reduce(
        Column.__and__, [~F.col(name).eqNullSafe(PADDING) for name in word_cols]
    )
    length = sum(F.col(name).isNotNull().cast("int") for name in word_cols)
    return (
        count_windows(docs, word_cols, settings.min_count)
        .rollup("lang", *word_cols)
        .agg(F.sum("count").alias("count"))
        .filter(F.col("lang").isNotNull() & is_unpadded)
        .select(
            "lang",
            F.concat_ws(" ", *word_cols).alias("phrase"),
            length.alias("length"),
            "count",
        )
        .filter(F.col("count") >= settings.min_count)
    )


def _min_split_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's minimum ``score`` over all splits, with that split's ``l`` and ``r``.

    Frequent parts are salted to avoid join skew.
    """
    split_pos, length = F.col("cut"), F.col("length")
    sides = F.array(
        _slice_phrase(F.lit(1), split_pos),
        _slice_phrase(split_pos + 1, length - split_pos),
    )
    parts = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), length - 1))
    ).select(*_PHRASE_KEYS, "a", "cut", F.posexplode(sides).alias("side", "part"))
    part_counts = counts.select("lang", F.col("phrase").alias("part"), "count")
    join_keys = ["lang", "part"]
    parts_with_counts = with_group_aggregates(
        parts,
        join_keys,
        {},
        spread_by="phrase",
        refine=lambda groups: groups.join(part_counts, join_keys),
    )
    ordered_counts = F.sort_array(F.collect_list(F.struct("side", "cut", "count")))[
        "count"
    ]

    def score_split(left_count: Column, index: Column) -> Column:
        right_count = F.col("parts")[index + length - 1]
        numerator = SCORE_SCALE * _to_decimal("a") * _to_decimal("a")
        score = F.call_function(
            "div", numerator, _to_decimal(left_count) * _to_decimal(right_count)
        )
        return F.struct(
            score.alias("score"),
            index.alias("cut"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    return (
        parts_with_counts.groupBy(*_PHRASE_KEYS, "a")
        .agg(ordered_counts.alias("parts"), (F.max("cut") + 1).alias("length"))
        .withColumn(
            "weakest",
            F.array_min(F.transform(F.slice("parts", 1, length - 1), score_split)),
        )
        .select(*_PHRASE_KEYS, "a", "weakest.*")
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each subphrase, return the highest count of any ``longer`` candidate containing it."""
    length = F.col("length")
    subphrase_length = F.col("inner")
    return (
        candidates.filter(length > 2)
        .withColumn("inner", F.explode(F.sequence(F.lit(2), length - 1)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), length - subphrase_length + 1))
        )
        .groupBy(
            "lang", _slice_phrase(F.col("start"), subphrase_length).alias("phrase")
        )
        .agg(F.max("a").alias("longer"))
    )


def _slice_phrase(start: Column, n_words: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, n_words), " ")


def _to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products have up to 38 digits of precision."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19, 0)")
