"""Tests that captures are classified by the rules valid at fetch time. All sites are fictional."""

import random

import pytest

from gaugeflow.llm.jobs import classify_captures
from gaugeflow.llm.url_filter import apply_url_rules, build_validity_intervals
from gaugeflow.sources.tables import create_small_df
from tests.compare import rows
from tests.llm.corpus import with_colliding_columns
from tests.support import at, naive_at, physical_plan

pytestmark = pytest.mark.side_by_side

ENTRY_SCHEMA = """
    list_name string, pattern string, action string, category string, effective_at timestamp,
    expires_at timestamp
"""


def maybe_at(hours: float | None):
    return None if hours is None else at(hours)


def make_rule_intervals(spark, *entries: tuple):
    """Build validity intervals from (list name, pattern, action, start hour, expiry hour) tuples."""
    records = [(*entry[:3], "spam", *map(maybe_at, entry[3:])) for entry in entries]
    return build_validity_intervals(
        with_colliding_columns(create_small_df(spark, records, ENTRY_SCHEMA))
    )


def make_captures(spark, records: list[tuple]):
    timestamped = [(page_id, url, maybe_at(hours)) for page_id, url, hours in records]
    return with_colliding_columns(
        create_small_df(
            spark, timestamped, "page_id bigint, url string, fetched_at timestamp"
        )
    )


def test_rule_is_valid_until_expired_or_superseded(as_if_large):
    intervals = make_rule_intervals(
        as_if_large,
        *[("main", "A.example.", "block", 0, None)] * 2,
        ("main", "a.example", "lift", 100, None),
        ("main", "a.example", "lift", 200, None),
        ("main", "a.example", "block", 200, 201),
        ("main", "https://a.example/", "allow", 202, 900),
        ("main", "a.example", "block", 300, None),
        (None, "a.example/x/", "block", 50, None),
        ("main", "b.example", "block", 50, 50),
        ("main", None, "block", 0, None),
        ("main", "a.example", "block", None, None),
        ("main", "a.example", "ponder", 10, None),
    )
    assert rows(
        intervals.select("list_name", "pattern", "valid_from", "valid_to", "action")
    ) == [
        ("", "a.example/x", naive_at(50), None, "block"),
        ("main", "a.example", naive_at(0), naive_at(100), "block"),
        ("main", "a.example", naive_at(200), naive_at(201), "block"),
        ("main", "a.example", naive_at(202), naive_at(300), "allow"),
        ("main", "a.example", naive_at(300), None, "block"),
    ]


def test_rules_respect_time_host_and_path_boundaries(as_if_large):
    rules = make_rule_intervals(
        as_if_large,
        ("main", "bad.example", "block", 10, 20),
        ("main", "bad.example/fine", "allow", 0, None),
        ("other", "bad.example", "allow", 15, None),
    )
    cases = [
        (1, "http://bad.example", 9.999, False),
        (2, "http://bad.example", 10, True),
        (3, "http://bad.example", 19.999, True),
        (4, "http://bad.example", 20, False),
        (5, " HTTPS://me:pw@WWW.Bad.Example.:8080/a?b#c", 12, True),
        (6, "http://notbad.example/bad.example?u=@bad.example", 12, False),
        (7, "http://m.bad.example/fine/page", 12, False),
        (8, "http://bad.example/finer", 12, True),
        (9, "http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000, 12, True),
        (10, None, 12, False),
        (11, "", 12, False),
        (12, "http://bad.example", None, False),
        *[(13, "bad.example", 12, True)] * 2,
        (None, "http://bad.example", 12, True),
    ]
    classified = apply_url_rules(
        make_captures(as_if_large, [case[:3] for case in cases]), rules
    )
    assert rows(classified.select("page_id", "blocked")) == [
        (case[0], case[3]) for case in cases
    ]
    assert not any(
        operator in physical_plan(classified) for operator in ("Broadcast", "Cartesian")
    )


def test_actions_match_replay_of_rule_history(spark):
    rng = random.Random(1)
    patterns = [
        "a.example",
        "a.example/x",
        "a.example/x/y",
        "w.a.example",
        "w.a.example/x",
    ]
    entries = [
        (
            "main",
            rng.choice(patterns),
            rng.choice(["block", "allow", "lift"]),
            hour,
            expiry,
        )
        for hour in rng.sample(range(1000), 120)
        for expiry in [rng.choice([None, hour + 30])]
    ]
    records = [
        (n, f"http://{rng.choice(patterns)}/z", rng.randrange(1100)) for n in range(400)
    ]

    def resolve_action(url: str, hour: int) -> str | None:
        latest_entries = {
            e[1]: e for e in sorted(entries, key=lambda e: e[3]) if e[3] <= hour
        }
        for _, pattern, action, _, expiry in (
            latest_entries[p] for p in reversed(patterns) if p in latest_entries
        ):
            if (
                f"{pattern}/" in url
                and action != "lift"
                and (expiry is None or hour < expiry)
            ):
                return action
        return None

    classified = apply_url_rules(
        make_captures(spark, records), make_rule_intervals(spark, *entries)
    )
    expected = [(n, resolve_action(url, hour)) for n, url, hour in records]
    assert rows(classified.select("page_id", "action")) == expected


def test_empty_rules_block_nothing_and_empty_captures_return_no_rows(spark):
    captures = make_captures(spark, [(1, "http://a.example", 0)])
    assert rows(
        apply_url_rules(captures, make_rule_intervals(spark)).select("blocked")
    ) == [(False,)]
    rules = make_rule_intervals(spark, ("main", "a.example", "block", 0, None))
    assert apply_url_rules(make_captures(spark, []), rules).count() == 0


def test_job_matches_short_and_long_intervals_across_years(spark, tmp_path):
    intervals = [
        (24 * day, 24 * day + 5 * day + 1) for day in (1, 40, 100, 150, 300, 500, 700)
    ]
    entries = [
        ("main", "a.example", "block", "spam", at(start), at(end))
        for start, end in intervals
    ]
    create_small_df(spark, entries, ENTRY_SCHEMA).write.parquet(
        str(tmp_path / "url_lists.parquet")
    )
    hours = range(0, 22_000, 6)
    captures = make_captures(
        spark, [(hour, "http://a.example", hour) for hour in hours]
    )
    captures.write.parquet(str(tmp_path / "captures.parquet"))
    expected = [
        (hour, any(start <= hour < end for start, end in intervals)) for hour in hours
    ]
    assert (
        rows(classify_captures(spark, str(tmp_path)).select("page_id", "blocked"))
        == expected
    )
