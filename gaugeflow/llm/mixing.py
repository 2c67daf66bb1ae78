"""Curriculum data mixing: sample and order documents by source weights that vary over training.

A *schedule* is a row of ``source`` and ``weights``: the source's weight at evenly spaced times from
the start of training (0) to its end (1), linearly interpolated. A single weight is constant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm import texts
from gaugeflow.llm.shuffles import range_array, get_shuffle_partitions
from gaugeflow.operators.skew import add_running_totals, split_into_slices
from gaugeflow.session import materialize


def build_ramp_schedules(
    docs: DataFrame, weights: Sequence[float], ramp: float = 0.5
) -> DataFrame:
    """Build linear schedules, assigning ``weights`` round-robin to the sorted sources.

    Sources are sorted by code point, nulls last. The mix starts more uniform and ends more skewed:
    each weight starts shifted toward the mean by ``ramp`` times its distance from it, and ends
    shifted equally far the other way. Its average over training is exactly the assigned weight.
    The ramp is reduced if any weight would become negative.
    """
    source = F.col("source").cast("string")
    sources = docs.select(
        F.struct(source.isNull().alias("last"), source.alias("name")).alias("by")
    )
    sliced_sources = materialize(split_into_slices(sources.distinct(), [], "by"))
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    weighted = add_running_totals(sliced_sources, [], "by", {"rank": F.lit(1)}).select(
        F.col("by.name").alias("source"),
        F.lit([float(w) for w in weights])[weight_index].alias("weight"),
    )
    n_cycles, remainder = divmod(
        n_sources := max(sliced_sources.count(), 1), len(weights)
    )
    mean = (n_cycles * sum(weights) + sum(weights[:remainder])) / n_sources
    ramp = min(
        [ramp, *(weight / (mean - weight) for weight in weights if weight < mean)]
    )
    weight = F.col("weight")
    shift = (mean - weight) * ramp
    return weighted.select(
        "source", F.array(weight + shift, weight - shift).alias("weights")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
    whole_documents: bool = False,
) -> DataFrame:
    """Compute how many times each document is sampled, and its positions in training.

    The word budget is ``share`` times the total word count. Each source's target is proportional to
    the integral of its schedule, capped at ``max_epochs`` times its size; any excess is
    redistributed to the other sources. Each source's documents are sampled in a seeded order,
    repeated every epoch, and the last copy is truncated at the word that meets the target. With
    ``whole_documents``, that copy is instead kept or dropped, whichever is closer to the target. A
    copy's position is the time at which the source's cumulative demand reaches the copy's midpoint.
    Large sources are split into ranges of the seeded order, so no task processes a whole source,
    and the result doesn't depend on partitioning.

    Returns one row per input row: the ``carry`` columns as the struct ``row``, the seeded sort key
    ``draw``, ``size`` in words, ``source_size``, ``target``, the number of words ``taken`` and the
    ``positions`` of its copies. Texts are shuffled only if they are included in ``carry``.

    A null source is treated as a separate source. Texts are counted in full, regardless of length.
    Null texts, texts without words and sources without a schedule are never sampled. Null, negative
    and non-finite weights count as 0, and if a source has several schedules, the greatest is used.
    Rows with null or duplicate ids get no special treatment. Other columns are passed through in
    ``row``, and an empty input returns no rows.
    """
    sort_key = F.xxhash64(F.lit(seed), texts.doc_id(), texts.text())
    slice_bits = get_shuffle_partitions(docs).bit_length() + 1
    row = F.struct(*carry).alias("row")
    size = texts.word_count().alias("size")
    rows = docs.select(row, _source_key(), size, sort_key.alias("draw"))
    rows = rows.withColumn("slice", F.shiftright("draw", 64 - slice_bits))

    def sum_preceding(
        value_col: str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value_col)

    slice_keys = ["source", "slice"]
    slices = _materialize_totals(
        rows.groupBy(*slice_keys).agg(F.sum("size").alias("words"))
    )
    slice_offsets = slices.select(
        *slice_keys, sum_preceding("words", ["source"], "slice").alias("start")
    )
    sources = _with_targets(_compute_demands(slices, schedules), share, max_epochs)
    with_offsets = rows.join(
        slice_offsets.join(sources, "source"), slice_keys
    ).withColumn("start", F.col("start") + sum_preceding("size", slice_keys, "draw"))

    size, start, epoch_words, target = map(
        F.col, ("size", "start", "source_size", "target")
    )
    if whole_documents:
        sampled_words = size * F.greatest(
            F.ceil((target - start - size / 2) / epoch_words), F.lit(0)
        )
    else:
        rounded_target = F.round(target).cast("long")
        last_epoch_words = F.least(
            size, F.greatest(rounded_target % epoch_words - start, F.lit(0))
        )
        sampled_words = size * F.floor(rounded_target / epoch_words) + last_epoch_words

    def compute_position(epoch: Column) -> Column:
        midpoint = epoch * epoch_words + start + _words_in_epoch(epoch) / 2
        return _time_at_fraction(midpoint / target)

    epochs = range_array(F.when(size > 0, F.ceil(F.col("taken") / size)).otherwise(0))
    positions = F.transform(epochs, compute_position).alias("positions")
    plan = with_offsets.withColumn(
        "taken", F.when(size > 0, sampled_words).otherwise(0)
    )
    return plan.select(
        "row", "draw", "size", "source_size", "target", "taken", positions
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one ``row``, ``position`` and ``words`` count per document copy.

    The result is sorted by position, with ties broken by ``draw``.
    """
    copies = plan.select("*", F.posexplode("positions").alias("epoch", "position"))
    words = _words_in_epoch(F.col("epoch")).alias("words")
    return (
        copies.select("row", "position", words, "draw")
        .orderBy("position", "draw")
        .drop("draw")
    )


def _words_in_epoch(epoch: Column) -> Column:
    return F.least("size", F.col("taken") - epoch * F.col("size"))


def _materialize_totals(totals: DataFrame) -> DataFrame:
    """Materialize an aggregate table as one file per core rather than per shuffle partition."""
    return materialize(
        totals.coalesce(totals.sparkSession.sparkContext.defaultParallelism)
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _compute_demands(slices: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, ``weights`` and ``demand`` (the weights' cumulative integral)."""
    source_weights = schedules.groupBy(_source_key()).agg(
        F.max("weights").alias("weights")
    )
    weights = F.col("weights")
    n_steps = F.size("weights") - 1
    sanitized_weights = F.transform(
        weights.cast("array<double>"),
        lambda weight: F.when((weight > 0) & (weight < float("inf")), weight).otherwise(
            0.0
        ),
    )
    constant_weights = F.array_repeat(
        F.coalesce(F.get(sanitized_weights, 0), F.lit(0.0)), 2
    )

    def integrate_trapezoid(weight: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice(weights, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (total - (weights[0] + weight) / 2) / n_steps

    return _materialize_totals(
        slices.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "source", "left")
        .withColumn(
            "weights",
            F.when(n_steps > 0, sanitized_weights).otherwise(constant_weights),
        )
        .withColumn("demand", F.transform(weights, integrate_trapezoid))
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The rate of words per unit of demand is raised until uncapped sources fill the remaining budget.
    """
    demand = F.element_at("demand", -1)
    cap = F.col("source_size") * float(max_epochs)
    rate, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = demand * rate < cap
        n_uncapped, uncapped_demand, remaining_budget = sources.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, demand)),
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_uncapped, 0.0).otherwise(cap)),
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_demand:
            return sources.withColumn("target", F.least(demand * rate, cap))
        rate = max(rate, remaining_budget / uncapped_demand)
        prev_n_uncapped = n_uncapped


def _time_at_fraction(fraction: Column) -> Column:
    """Return the time at which the source's cumulative demand reaches ``fraction`` of its total.

    Demand is quadratic between consecutive schedule points. It is inverted using the form of the
    quadratic formula that remains valid for a constant weight.
    """
    weights = F.col("weights")
    demand = F.col("demand")
    n_steps = F.size("weights") - 1
    target_demand = fraction * F.element_at(demand, -1)
    step = F.least(F.size(F.filter(demand, lambda x: x <= target_demand)), n_steps) - 1
    area = (target_demand - demand[step]) * n_steps
    weight = weights[step]
    root = F.sqrt(
        F.greatest(weight**2 + 2 * (weights[step + 1] - weight) * area, F.lit(0.0))
    )
    return (
        step + F.coalesce(F.try_divide(2 * area, weight + root), F.lit(0.0))
    ) / n_steps
