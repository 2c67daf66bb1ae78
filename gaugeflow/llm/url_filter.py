"""Point-in-time URL filtering: each capture is checked against the rules active when fetched."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.shuffles import with_group_aggregates
from gaugeflow.session import materialize

# Matches an optional scheme and user info, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
# Ordered from most lenient to strictest; this also breaks ties between entries with equal timestamps.
_ACTIONS = ("lift", "allow", "block")
_RULE_KEYS = ("list_name", "pattern")
_SECONDS_PER_DAY = 86_400
_PERIOD_DAYS = 32
# Sentinel period for intervals that are open-ended or overlap more than two periods.
_OPEN_END = 2**62


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into validity intervals.

    An entry has ``list_name``, ``pattern``, ``action`` (block, allow or lift), ``category``,
    ``effective_at`` and ``expires_at``. The pattern is a domain, which also matches its subdomains,
    optionally followed by whole path segments. An entry is valid until it expires or is superseded
    by the next entry for the same list and pattern; ``lift`` only closes the previous entry.

    Returns ``list_name``, the normalized ``pattern``, ``action``, ``category``, ``valid_from``
    (inclusive) and ``valid_to`` (exclusive, null if open-ended).

    Entries without a host, an effective time or a known action are dropped, and a null list name is
    treated as empty. Among entries with the same timestamp, the strictest wins, then the one that
    expires last, so duplicates yield a single interval. Other columns are ignored.
    """
    strictness = F.array_position(F.lit(list(_ACTIONS)), F.col("action"))
    rules = entries.filter(
        (strictness > 0) & (F.size(_host_labels("pattern")) > 0)
    ).select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        "action",
        "category",
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.col("expires_at").cast("timestamp").alias("expires_at"),
    )
    rules = rules.dropna(subset="valid_from").withColumn(
        "day", _epoch_day("valid_from")
    )

    # Partition each pattern's entries by day so that no single task sorts its full history.
    day_starts = rules.groupBy(*_RULE_KEYS, "day").agg(
        F.min("valid_from").alias("next_day_from")
    )
    next_day_start = F.lead("next_day_from").over(
        Window.partitionBy(*_RULE_KEYS).orderBy("day")
    )
    day_window = Window.partitionBy(*_RULE_KEYS, "day").orderBy(
        "valid_from", strictness, F.asc_nulls_last("expires_at"), "category"
    )
    superseded_at = F.coalesce(F.lead("valid_from").over(day_window), "next_day_from")
    return (
        rules.join(
            day_starts.withColumn("next_day_from", next_day_start), [*_RULE_KEYS, "day"]
        )
        .withColumn("valid_to", F.least(superseded_at, "expires_at"))
        .filter(
            (F.col("action") != "lift")
            & _is_before_end(F.col("valid_from"), F.col("valid_to"))
        )
        .select(*_RULE_KEYS, "action", "category", "valid_from", "valid_to")
    )


def apply_url_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Apply to each capture (``page_id``, ``url``, ``fetched_at``) the rules active at fetch time.

    Among matching rules, precedence goes to the longest host, then the longest path, then a block,
    then the newest. Each capture is looked up by every pattern that could match it and joined only
    to the intervals that overlap its fetch day. Hot hosts are salted to avoid skew.

    Returns per row: ``page_id``, ``url``, ``fetched_at``, ``blocked``, and the winning rule's
    ``list_name``, ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``.

    A capture with no host or no fetch time matches nothing and isn't blocked, and an empty rule set
    blocks nothing. Lookups per URL are bounded by the deepest pattern, regardless of URL length.
    Rows with null or duplicate ids each get their own result. Other columns are ignored, and empty
    input returns no rows.
    """
    intervals = materialize(
        intervals.withColumn("n_labels", F.size(_host_labels("pattern"))).withColumn(
            "n_segments", F.size(_path_segments("pattern"))
        )
    )
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    url = F.col("url").cast("string")
    fetch_time = F.col("fetched_at").cast("timestamp")
    capture_df = captures.select(
        F.struct("page_id", url.alias("url"), fetch_time.alias("fetched_at")).alias(
            "capture"
        )
    )

    fetched_at = F.col("capture.fetched_at")
    active_matches = with_group_aggregates(
        _explode_lookup_keys(capture_df, max_labels or 1, max_segments or 0),
        ["pattern", "day"],
        {},
        spread_by="capture",
        refine=lambda pattern_days: _with_intervals(pattern_days, intervals),
    ).filter(
        (F.col("valid_from") <= fetched_at)
        & _is_before_end(fetched_at, F.col("valid_to"))
    )

    precedence = "n_labels", "n_segments", "action", "valid_from"
    winning_rule = F.max(
        F.struct(*precedence, *_RULE_KEYS, "category", "valid_to")
    ).alias("entry")
    rule_cols = (*_RULE_KEYS, "action", "category", "valid_from", "valid_to")
    return capture_df.join(
        active_matches.groupBy("capture").agg(winning_rule), "capture", "left"
    ).select(
        "capture.*",
        F.col("entry.action").eqNullSafe("block").alias("blocked"),
        *(f"entry.{name}" for name in rule_cols),
    )


def _with_intervals(pattern_days: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each ``pattern`` and ``day`` to the intervals that overlap it.

    The range join is bucketed into 32-day periods, so no task gets a pattern's full history. Longer
    intervals join to all days through a sentinel key, but each list can hold at most eleven of them
    per pattern per year.
    """
    day = F.col("day")
    first_period, last_period = (
        F.floor(_epoch_day(bound) / _PERIOD_DAYS)
        for bound in ("valid_from", "valid_to")
    )
    interval_periods = F.when(
        last_period - first_period <= 1, F.sequence(first_period, last_period)
    ).otherwise(F.lit([_OPEN_END]))
    lookup_periods = F.array(F.floor(day / _PERIOD_DAYS), F.lit(_OPEN_END))
    return (
        pattern_days.withColumn("period", F.explode(lookup_periods))
        .join(
            intervals.withColumn("period", F.explode(interval_periods)),
            ["pattern", "period"],
        )
        .filter(
            (_epoch_day("valid_from") <= day)
            & _is_before_end(day - 1, _epoch_day("valid_to"))
        )
    )


def _explode_lookup_keys(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into one row per combination of host suffix and path prefix."""

    def explode_lengths(min_length: int, array_col: str, max_length: int) -> Column:
        return F.explode(
            F.sequence(F.lit(min_length), F.least(F.size(array_col), F.lit(max_length)))
        )

    host_suffix = F.slice("labels", -F.col("n_labels"), F.col("n_labels"))
    pattern = _build_pattern(host_suffix, F.slice("segments", 1, F.col("n_segments")))
    return (
        captures.withColumns(
            {
                "labels": _host_labels("capture.url"),
                "segments": _path_segments("capture.url"),
            }
        )
        .filter(F.size("labels") > 0)
        .withColumn("n_labels", explode_lengths(1, "labels", max_labels))
        .withColumn("n_segments", explode_lengths(0, "segments", max_segments))
        .select(
            "capture",
            pattern.alias("pattern"),
            _epoch_day("capture.fetched_at").alias("day"),
        )
    )


def _host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _epoch_day(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY)


def _is_before_end(value: Column, end: Column) -> Column:
    return end.isNull() | (value < end)
