"""Conversation repair: minimum-cost edits that make user and assistant turns alternate."""

import hashlib
from collections import Counter
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm import texts
from gaugeflow.llm.repair_automaton import (
    DELETE,
    END_STATE,
    INSERT,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    SuffixAutomaton,
    apply_edit,
)
from gaugeflow.llm.shuffles import with_group_aggregates
from gaugeflow.llm.tasks import Rows, map_partitions
from gaugeflow.session import materialize

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_DIGEST_BYTES = 16
_EDIT_SCHEMA = """
    conv_id bigint, segment bigint, step int, edit string, cost bigint, turn bigint, role string,
    fault string, new_role string, content binary
"""
_REPORT_SCHEMA = """
    conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    cost bigint, audit string, repaired_sha256 string
"""


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), max_segment_rows: int = 4096
) -> DataFrame:
    """Find the cheapest edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A row's fault is the first that
    applies of ``blank`` (no words), ``duplicate`` (same role and text as an earlier row) and
    ``truncated`` (doesn't end in ``.``, ``!`` or ``?``). Each row is kept (K), assigned a new role
    (R) or deleted (D); blank and duplicate rows are always deleted. An empty turn can be inserted
    (I) anywhere. Cost ties are broken by the lexicographic order of the edit codes.

    The search runs only on signatures of roles and faults, and solves each distinct suffix once
    across all conversations. Long conversations are split into segments of at most
    ``max_segment_rows`` rows, each solved independently for every possible end state. Segmentation
    does not affect the result.

    Returns one row per edit, sequenced by ``conv_id``, ``segment`` and ``step``: the ``edit`` and
    its ``cost``, the input row's ``turn``, ``role`` and ``fault`` (null for an insertion), and the
    repaired turn's ``new_role`` and ``text`` (null for a deletion).

    A null role or text is treated as empty, and texts are never truncated. Rows with a null
    ``conv_id`` form one conversation. Null turns sort first, and rows with the same turn are
    ordered by role and then by ``texts.text_sort_key``. Other columns are ignored, and empty input
    returns no rows.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    id_cols = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    dedup_key = F.concat(F.to_json(F.struct("conv_id", "role")), "text")
    hashed_turns = turns.select(*id_cols, role, texts.text().alias("text")).withColumn(
        "content", F.substring(F.unhex(F.sha2(dedup_key, 256)), 1, _DIGEST_BYTES)
    )
    segments = materialize(
        _split_into_segments(_detect_faults(hashed_turns), max_segment_rows)
    )
    audits = _select_cheapest_audits(materialize(_solve_segments(segments, costs)))
    edits = _audits_to_edits(segments.join(audits, "segment"), costs)

    # At most one row keeps each content hash. Give the rest unique join keys to avoid null skew.
    join_key = F.coalesce("content", F.concat_ws(":", "segment", "step").cast("binary"))
    distinct_texts = hashed_turns.select("content", "text").dropDuplicates(["content"])
    return (
        edits.withColumn("content", join_key)
        .join(distinct_texts.hint("merge"), "content", "left")
        .withColumn(
            "text", F.when(F.col("edit") == INSERT, "").otherwise(F.col("text"))
        )
        .drop("content")
    )


def report_repairs(edits: DataFrame) -> DataFrame:
    """Summarize each conversation's faults and the result of applying ``edits``.

    Returns ``conv_id``; the count of missing turn numbers as ``gaps``; counts of ``blank``,
    ``duplicate`` and ``truncated`` rows; the count of ``illegal`` adjacent role pairs; the total
    ``cost``; the edit codes as ``audit``; and the ``repaired_sha256`` of the ``role:text`` lines.

    Partial SHA-256 digests can't be merged, so each conversation is streamed through a single task,
    which keeps only the audit string in memory.
    """

    def summarize_partition(rows: Rows) -> Rows:
        for conv_id, conv_edits in groupby(rows, itemgetter(0)):
            yield conv_id, *_summarize_edits(conv_edits)

    line = F.concat("new_role", F.lit(":"), "text").cast("binary")
    sorted_df = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "step"
    )
    initial = F.left("role", F.lit(1))
    projected_df = sorted_df.select(
        "conv_id", "edit", "cost", "turn", initial, "fault", line
    )
    return map_partitions(projected_df, summarize_partition, _REPORT_SCHEMA)


def _detect_faults(turns: DataFrame) -> DataFrame:
    """Add each row's ``fault`` and global sort position (``place``), and drop its text."""
    last_char = texts.last_character(F.col("text"))
    fault = F.when(last_char == "", BLANK).when(
        ~last_char.isin(".", "!", "?"), TRUNCATED
    )
    tiebreakers = {
        "tie": texts.text_sort_key(F.col("text")),
        "serial": F.monotonically_increasing_id(),
    }
    sort_cols = "conv_id", "turn", "role", *tiebreakers
    indexed_df = materialize(
        turns.withColumns({"fault": fault, **tiebreakers})
        .drop("text")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("place", F.monotonically_increasing_id())
        .drop(*tiebreakers)
    )
    first_seen_df = with_group_aggregates(
        indexed_df, ["content"], {"first": F.min("place")}, spread_by="place"
    )
    is_duplicate = (F.col("place") > F.col("first")) & ~F.col("fault").eqNullSafe(BLANK)
    return first_seen_df.withColumn(
        "fault", F.when(is_duplicate, DUPLICATE).otherwise(F.col("fault"))
    )


def _split_into_segments(turns: DataFrame, max_segment_rows: int) -> DataFrame:
    """Group consecutive turns into segments, each with its reversed signature (``backwards``)."""
    initial = F.left("role", F.lit(1))
    fault = F.col("fault")
    role_code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(fault.isNull(), role_code).when(
        fault == TRUNCATED, F.upper(role_code)
    )
    row = F.struct(
        "place",
        symbol.otherwise(UNUSABLE).alias("symbol"),
        "turn",
        "role",
        "fault",
        "content",
    )
    return (
        turns.groupBy("conv_id", F.expr(f"place DIV {max_segment_rows}"))
        .agg(
            F.min("place").alias("segment"),
            F.sort_array(F.collect_list(row)).alias("rows"),
        )
        .withColumn("backwards", F.reverse(F.array_join("rows.symbol", "")))
        .select("conv_id", "segment", "backwards", "rows")
    )


def _solve_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each segment's ``cost`` and ``audit`` for every feasible ``state`` and ``goal``.

    Distinct signatures are range-partitioned by suffix, so each task builds its own part of the
    automaton and overlaps with an adjacent partition only on the nodes of a single path.
    """

    def solve_partition(rows: Rows) -> Rows:
        automaton = SuffixAutomaton(costs)
        for goal, reversed_signature, salts in rows:
            yield goal, reversed_signature, salts, automaton.solve(
                goal, reversed_signature
            )

    def with_plans(signatures: DataFrame) -> DataFrame:
        sorted_df = signatures.repartitionByRange(*suffix_keys).sortWithinPartitions(
            *suffix_keys
        )
        plans_ddl = "plans array<struct<cost bigint, audit string>>"
        return map_partitions(
            sorted_df,
            solve_partition,
            f"goal int, backwards string, salts bigint, {plans_ddl}",
        )

    suffix_keys = ["goal", "backwards"]
    conv_window = Window.partitionBy("conv_id").orderBy("segment")
    is_last = F.lead("segment").over(conv_window).isNull()
    segment_goals = segments.select(
        "segment",
        F.lag("segment").over(conv_window).isNull().alias("is_first"),
        F.when(is_last, F.lit([END_STATE]))
        .otherwise(F.lit(list(STATES)))
        .alias("goals"),
    )
    subproblems = (
        segments.drop("rows")
        .join(segment_goals, "segment")
        .withColumn("goal", F.explode("goals"))
    )
    return (
        with_group_aggregates(
            subproblems, suffix_keys, {}, spread_by="segment", refine=with_plans
        )
        .select("*", F.posexplode("plans").alias("state", "plan"))
        .filter(
            F.col("plan").isNotNull() & (~F.col("is_first") | (F.col("state") == START))
        )
        .select("conv_id", "segment", "is_first", "state", "goal", "plan.*")
    )


def _select_cheapest_audits(solutions: DataFrame) -> DataFrame:
    """Return the entry ``state`` and ``audit`` of each ``segment`` on the minimum-cost path.

    Only multi-segment conversations need a path search, and it shuffles their costs by
    conversation without the audit strings.
    """

    def find_cheapest_paths(rows: Rows) -> Rows:
        for _, conversation in groupby(rows, itemgetter(0)):
            cost_to_go, choices = {END_STATE: 0}, []
            for segment, candidates in groupby(conversation, itemgetter(1)):
                totals = [
                    (s, c + cost_to_go[g], rank, g)
                    for *_, s, g, c, rank in candidates
                    if g in cost_to_go
                ]
                best = {
                    state: (total, goal)
                    for state, total, _, goal in sorted(totals)[::-1]
                }
                cost_to_go = {state: total for state, (total, _) in best.items()}
                choices.append(
                    (segment, {state: goal for state, (_, goal) in best.items()})
                )
            state = START
            for segment, goal_by_state in reversed(choices):
                yield segment, state, (state := goal_by_state[state])

    is_single_segment = F.col("is_first") & (F.col("goal") == END_STATE)
    multi_segment_df = solutions.filter(~is_single_segment)
    rank = F.rank().over(Window.partitionBy("segment", "state").orderBy("audit"))
    transitions = multi_segment_df.select(
        "conv_id", "segment", "state", "goal", "cost", rank
    )
    reversed_df = transitions.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("segment")
    )
    best_paths = map_partitions(
        reversed_df, find_cheapest_paths, "segment bigint, state int, goal int"
    )
    selected_df = multi_segment_df.join(best_paths, best_paths.columns, "left_semi")
    return (
        solutions.filter(is_single_segment)
        .unionByName(selected_df)
        .select("segment", "state", "audit")
    )


def _audits_to_edits(audited_segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Expand each segment's audit into one row per edit. Only retained rows keep ``content``."""

    def expand_audits(segments: Rows) -> Rows:
        for conv_id, segment, state, audit, *columns in segments:
            rows = zip(*columns)
            for step, edit in enumerate(audit):
                turn, role, fault, content = (
                    (None,) * 4 if edit == INSERT else next(rows)
                )
                state, new_role = apply_edit(state, edit, role)
                cost = costs.of(edit, fault == TRUNCATED)
                new_content = None if edit == DELETE else content
                yield conv_id, segment, step, edit, cost, turn, role, fault, new_role, new_content

    fields = (f"rows.{name}" for name in ("turn", "role", "fault", "content"))
    projected_df = audited_segments.select(
        "conv_id", "segment", "state", "audit", *fields
    )
    return map_partitions(projected_df, expand_audits, _EDIT_SCHEMA)


def _summarize_edits(edits: Rows) -> tuple:
    fault_counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    gaps = illegal_pairs = total_cost = 0
    prev_turn = prev_initial = None
    separator = b""
    for _, edit, cost, turn, initial, fault, line in edits:
        audit += edit.encode()
        total_cost += cost
        if edit != INSERT:
            fault_counts[fault] += 1
            gaps += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            illegal_pairs += (
                prev_initial is not None
                and prev_initial + initial not in _VALID_ROLE_PAIRS
            )
            prev_turn, prev_initial = turn, initial
        if edit != DELETE:
            digest.update(separator + line)
            separator = b"\n"
    counts = (
        min(gaps, 2**63 - 1),
        *(fault_counts[name] for name in FAULTS),
        illegal_pairs,
        total_cost,
    )
    return *counts, audit.decode(), digest.hexdigest()
