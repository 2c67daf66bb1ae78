"""Quality filtering by weak supervision, using only DataFrame operations.

Each rule votes for or against a document, or abstains. No labels are needed: rule accuracies are
estimated from their agreement by expectation-maximisation (Dawid and Skene, 1979). Documents are
filtered on their posterior probability of being good, so one negative vote need not reject them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.text_measures import compute_text_metrics
from gaugeflow.session import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule on ``measure``, a SQL expression over the ``compute_text_metrics`` columns.

    It votes good within the ``usual`` range and bad outside the ``tolerable`` range. It abstains
    in between, or when the measure is null.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        value = F.expr(self.measure)
        good_case = F.when(value.between(*self.usual), GOOD)
        return good_case.when(~value.between(*self.tolerable), BAD).otherwise(ABSTAIN)


PROSE_RULES = (
    QualityRule("length", "n_words", (100, 100_000), (50, 1_000_000)),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3.5, 8), (3, 10)),
    QualityRule(
        "short_words", "try_divide(n_short_words, n_words)", (0.2, 0.6), (0.08, 0.8)
    ),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        (0, 0.08),
        (0, 0.2),
    ),
    QualityRule("letters", "try_divide(n_letters, word_chars)", (0.9, 1), (0.8, 1)),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.15), (0, 0.4)),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.03), (0, 0.1)),
    QualityRule("mark_runs", "try_divide(n_mark_runs, n_words)", (0, 0.05), (0, 0.2)),
    QualityRule("stutters", "try_divide(n_stutters, n_words)", (0, 0.05), (0, 0.2)),
    QualityRule("repeats", "try_divide(n_repeat_words, n_words)", (0, 0.15), (0, 0.35)),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)
    ),
    QualityRule("line_ends", "try_divide(n_ended_lines, n_lines)", (0.6, 1), (0.12, 1)),
)


@dataclass(frozen=True)
class QualitySettings:
    """Filter thresholds and parameters for estimating rule accuracies.

    Regardless of the votes, a text needs at least ``min_words`` words, with at most
    ``max_repeat_percent`` of them in repeated n-grams. It is then kept if its probability of being
    good is at least ``min_quality``.

    ``expected_good`` is the prior fraction of good documents, and ``expected_accuracy`` is a rule's
    prior accuracy on the good and bad documents it votes on. The priors have a pseudo-count of
    ``belief_rows`` documents, which stabilizes the estimates on small datasets.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5
    expected_good: float = 0.8
    expected_accuracy: tuple[float, float] = (0.98, 0.3)
    belief_rows: float = 10.0
    max_rounds: int = 100
    tolerance: float = 1e-4


@dataclass(frozen=True)
class VoteModel:
    """The fraction of good documents and per-class rule accuracies (``on_good``, ``on_bad``).

    Both accuracies are needed because most rules detect one kind of low-quality text and pass all
    others, so a negative vote is far more informative than a positive one.
    """

    share_good: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes.

        A rule that performs no better than chance is ignored rather than inverted.
        """
        weights = [
            (
                [
                    math.log((1 - sensitivity) / specificity),
                    0.0,
                    math.log(sensitivity / (1 - specificity)),
                ]
                if sensitivity + specificity > 1
                else [0.0] * 3
            )
            for sensitivity, specificity in zip(self.on_good, self.on_bad)
        ]
        log_ratios = F.zip_with(
            votes, F.lit(weights), lambda vote, rule_weights: rule_weights[vote - BAD]
        )
        prior_log_odds = F.lit(math.log(self.share_good / (1 - self.share_good)))
        return 1 / (
            1 + F.exp(-F.aggregate(log_ratios, prior_log_odds, lambda acc, x: acc + x))
        )

    def distance(self, other: "VoteModel") -> float:
        """Return the maximum absolute difference between the two models' parameters."""
        params, other_params = (
            (m.share_good, *m.on_good, *m.on_bad) for m in (self, other)
        )
        return max(abs(a - b) for a, b in zip(params, other_params))


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    settings: QualitySettings = QualitySettings(),
    model: VoteModel | None = None,
) -> DataFrame:
    """Compute text metrics, apply the rules, and weight their votes by accuracy.

    Accuracies are estimated from all of ``docs`` unless a previously fitted ``model`` is given.
    Texts are read once and never shuffled.

    Returns one row per input row: the ``compute_text_metrics`` columns, ``votes`` in rule order,
    ``objections`` (names of the rules that voted bad), the posterior ``quality``, ``base_failed``
    and ``kept``.

    A null or empty text has no words and fails, and long texts are not truncated. The quality
    threshold is inclusive. Rows with null or duplicate ids are scored and counted normally. Other
    columns are ignored, and empty input returns no rows.
    """
    votes = F.col("votes")
    votes_df = materialize(compute_text_metrics(docs)).withColumn(
        "votes", F.array(*map(QualityRule.vote, rules))
    )
    model = model or fit_vote_model(votes_df, len(rules), settings)
    failed_rules = [F.when(votes[i] == BAD, rule.name) for i, rule in enumerate(rules)]
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > settings.max_repeat_percent * n_words
    )
    return (
        votes_df.withColumn("objections", F.array_compact(F.array(*failed_rules)))
        .withColumn("quality", model.posterior(votes))
        .withColumn("base_failed", (n_words < settings.min_words) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= settings.min_quality)
        )
    )


def fit_vote_model(
    votes_df: DataFrame, n_rules: int, settings: QualitySettings = QualitySettings()
) -> VoteModel:
    """Estimate rule accuracies from the ``votes`` column of all rows.

    Rows with the same votes have the same posterior, so the corpus is aggregated once, map-side,
    into at most ``3 ** n_rules`` vote patterns. Each EM iteration aggregates only those patterns.
    """
    pattern_counts = materialize(votes_df.groupBy("votes").count()).coalesce(1)
    on_good, on_bad = ((accuracy,) * n_rules for accuracy in settings.expected_accuracy)
    model = VoteModel(settings.expected_good, on_good, on_bad)
    for _ in range(settings.max_rounds):
        model, previous_model = _em_step(model, pattern_counts, settings), model
        if model.distance(previous_model) <= settings.tolerance:
            break
    return model


def _em_step(
    model: VoteModel, pattern_counts: DataFrame, settings: QualitySettings
) -> VoteModel:
    """Compute expected good and bad counts per vote pattern, then re-estimate the model."""
    vote, n_rows = F.col("vote"), F.col("count")
    n_good = F.col("good")
    n_bad = n_rows - F.col("good")

    def smoothed_ratio(numerator: Column, denominator: Column, prior: float) -> Column:
        return (F.sum(numerator) + prior * settings.belief_rows) / (
            F.sum(denominator) + settings.belief_rows
        )

    def estimate_accuracy(n_docs: Column, label: int, prior: float) -> Column:
        is_correct = (vote == label).cast("int")
        has_voted = (vote != ABSTAIN).cast("int")
        return smoothed_ratio(n_docs * is_correct, n_docs * has_voted, prior)

    estimates = (
        pattern_counts.withColumn("good", n_rows * model.posterior(F.col("votes")))
        .select(n_rows, n_good, F.posexplode("votes").alias("rule", "vote"))
        .groupBy("rule")
        .agg(
            smoothed_ratio(n_good, n_rows, settings.expected_good),
            estimate_accuracy(n_good, GOOD, settings.expected_accuracy[0]),
            estimate_accuracy(n_bad, BAD, settings.expected_accuracy[1]),
        )
        .collect()
    )
    if not estimates:
        return model
    _, good_fractions, on_good, on_bad = zip(*sorted(estimates))
    return VoteModel(good_fractions[0], on_good, on_bad)
