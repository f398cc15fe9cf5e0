"""Tests for the as-of join against a per-capture replay of list history. All URLs are synthetic."""

import random
from datetime import datetime, timedelta

from stationcast.llm.url_lists import ACTIONS, flag_blocked_captures, validity_intervals
from tests.llm.texts import (
    create_partitioned_df,
    collect_sorted,
    with_conflicting_columns,
)

CAPTURE_SCHEMA = "doc_id long, url string, fetched_at timestamp_ntz"
LIST_ENTRY_SCHEMA = (
    "list_name string, pattern string, effective_at timestamp_ntz, action string"
)


def hour(offset: int) -> datetime:
    return datetime(2025, 3, 28) + timedelta(hours=offset)


def brute_force_url_match(
    host: str, path: str, fetched_at: datetime, entries: list[tuple]
) -> tuple:
    state = {}
    for list_name, pattern, effective_at, action in sorted(
        entries, key=lambda e: (e[2], ACTIONS.index(e[3]))
    ):
        domain, slash, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if is_match and effective_at <= fetched_at:
            rank = -domain.count("."), -pattern.count("/"), action == "allow", list_name
            state[list_name, pattern] = action != "remove" and (
                rank,
                list_name,
                pattern,
                effective_at,
            )
    if not any(state.values()):
        return False, None, None, None
    rank, *entry = min(filter(None, state.values()))
    return not rank[2], *entry


def test_blocked_flags_match_history_replay(spark):
    rng = random.Random(6)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test"]
    paths = ["", "/p", "/p/q", "/pq"]

    def sample_url_event() -> tuple:
        return rng.choice(hosts), rng.choice(paths), hour(6 * rng.randrange(40))

    list_events = [sample_url_event() for _ in range(150)]
    entries = [
        (rng.choice("LM"), h + p, timestamp, rng.choice(ACTIONS))
        for h, p, timestamp in list_events
    ]
    fetch_events = [sample_url_event() for _ in range(400)]
    captures = [
        (n, f"https://{host}{path}", timestamp)
        for n, (host, path, timestamp) in enumerate(fetch_events)
    ]
    flagged_df = flag_blocked_captures(
        create_partitioned_df(spark, captures, CAPTURE_SCHEMA),
        create_partitioned_df(spark, entries, LIST_ENTRY_SCHEMA),
    )
    assert [row[3:] for row in collect_sorted(flagged_df)] == [
        brute_force_url_match(*event, entries) for event in fetch_events
    ]


def test_entry_is_valid_until_superseded(spark):
    history = [(0, "block"), (0, "block"), (5, "remove"), (50, "remove"), (50, "Allow")]
    entries = [("L", "*.A.test/p/", hour(offset), action) for offset, action in history]
    entries += [("L", "a.test/p", None, "block"), ("L", "a.test/p", hour(1), "other")]
    entries += [(None, "a.test", hour(1), "block"), ("L", None, hour(1), "block")]
    assert sorted(
        validity_intervals(
            create_partitioned_df(spark, entries, LIST_ENTRY_SCHEMA)
        ).collect()
    ) == [
        ("L", "a.test/p", "allow", hour(50), None, 2, 1),
        ("L", "a.test/p", "block", hour(0), hour(5), 2, 1),
    ]


def test_edge_case_captures_get_expected_flags(spark):
    blocked_urls = [
        " HTTP://user:pw@WWW.A.Test.:8080//p/?q=1#f",
        "a.test/p",
        "a.test/p",
        f"//{'x.' * 5000}a.test/p{'/y' * 5000}",
    ]
    unblocked_urls = [
        None,
        "",
        "http://",
        "a.test/P",
        "http://b.test/?u=a.test/p",
        "a.test@b.test/p",
    ]
    rows = [(n, url, hour(1)) for n, url in enumerate(blocked_urls + unblocked_urls)]
    captures_df = with_conflicting_columns(
        create_partitioned_df(spark, [*rows, (99, "a.test/p", None)], CAPTURE_SCHEMA)
    )
    entries_df = with_conflicting_columns(
        create_partitioned_df(
            spark, [("L", "a.test/p", hour(1), "block")], LIST_ENTRY_SCHEMA
        )
    )
    flagged_rows = collect_sorted(flag_blocked_captures(captures_df, entries_df))
    assert [row.blocked for row in flagged_rows] == [True] * 4 + [False] * 7
    assert (flagged_rows[0].pattern, flagged_rows[0].day) == ("a.test/p", "mine")


def test_handles_empty_captures_or_entries(spark):
    captures_df = create_partitioned_df(spark, [(1, "a.test", hour(1))], CAPTURE_SCHEMA)
    entries_df = create_partitioned_df(
        spark, [("L", "a.test", hour(0), "block")], LIST_ENTRY_SCHEMA
    )
    assert (
        flag_blocked_captures(captures_df, entries_df.limit(0)).first().blocked is False
    )
    assert flag_blocked_captures(captures_df.limit(0), entries_df).collect() == []
