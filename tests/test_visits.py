"""Page paths, user segments and the purchase outlook, over visits."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicktide.operators import outlook, paths, segments
from clicktide.operators.sequence import running_totals
from clicktide.sources.tables import visit_events

FOLDERS = ["sf0.01", "odd"]


def _sessions(events) -> dict:
    found = defaultdict(list)
    for row in events.where("session_id is not null").collect():
        found[row.session_id, row.user_id].append(row)
    return {key: sorted(rows, key=lambda r: (r.event_ts_ts, r.event_id)) for key, rows in found.items()}


def _frequent(walks: list, least: int) -> dict:
    """Every path of at least ``least`` walks, grown page by page from the earliest match in each walk."""
    found, open_paths = {}, [((), [(i, 0) for i in range(len(walks))])]
    while open_paths:
        path, matches = open_paths.pop()
        longer = defaultdict(list)
        for i, start in matches:
            pages = walks[i][0]
            for page in set(pages[start:]):
                longer[page].append((i, pages.index(page, start) + 1))
        for page, ends in longer.items():
            if len(ends) >= least:
                found[(*path, page)] = (len(ends), sum(walks[i][1] for i, _ in ends))
                open_paths.append(((*path, page), ends))
    return found


def test_paths_longer_than_ten_pages_and_too_few_sessions(spark):
    start = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    schema = "session_id string, user_id string, event_id string, event_ts_ts timestamp, event_type string, page string"
    visits = [(f"s{s}", "u", f"{i:02}", start, "purchase" if i == 12 and s % 2 else "click", "home") for s in range(20) for i in range(14)]
    found = paths.frequent_paths(spark.createDataFrame(visits, schema)).collect()
    assert {(len(r.path), r.sessions, r.purchasing_sessions) for r in found} == {(n, 20, 10) for n in range(1, 13)}
    assert paths.frequent_paths(spark.createDataFrame(visits[14:], schema)).isEmpty()
    assert paths.frequent_paths(spark.createDataFrame([], schema)).isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_users_are_in_the_nearest_segment(spark, data_root, folder):
    events = visit_events(spark, f"{data_root}/{folder}")
    counts = defaultdict(Counter)
    for row in events.select("user_id", "event_type").collect():
        counts[row.user_id][row.event_type] += 1
    shares = {user: tuple(kinds[kind] / kinds.total() for kind in segments.DESCRIBED_BY) for user, kinds in counts.items()}
    result = {r.user_id: r for r in segments.segment_users(events).collect()}
    assert result.keys() == shares.keys()
    members = defaultdict(list)
    for user, row in result.items():
        members[row.segment].append(shares[user])
    assert sorted(members) == [1, 2, 3, 4, 5]
    centres = {number: [sum(x) / len(x) for x in zip(*found)] for number, found in members.items()}
    away = lambda user, number: sum((a - b) ** 2 for a, b in zip(shares[user], centres[number])) ** 0.5
    for user, row in result.items():
        assert row.distance == pytest.approx(away(user, row.segment), abs=1e-9)
        assert row.distance <= min(away(user, number) for number in centres) + 0.001
    assert len({(shares[user], row.segment) for user, row in result.items()}) == len(set(shares.values()))


@pytest.mark.parametrize("mixes", [0, 1, 3, 5, 6])
def test_few_kinds_of_users(spark, mixes):
    # One user in each mix but the first, which a thousand share, so that segments could easily stay empty.
    users = [(f"u{i}", "click") for i in range(1000)][: 1000 * mixes] + [(f"v{m}", kind) for m in range(1, mixes) for kind in ["click"] * (m - 1) + ["play"]]
    result = segments.segment_users(spark.createDataFrame(users, "user_id string, event_type string")).collect()
    assert len(result) == len({user for user, _ in users}) and {r.segment for r in result} == set(range(1, min(mixes, 5) + 1))


def test_running_totals_over_many_hours(spark, sf001):
    events = visit_events(spark, sf001).withColumn("user_id", F.when(F.col("user_id") > "user_2", F.col("user_id")))
    result = running_totals(events, ["user_id"], ["event_ts_ts", "event_id"], {"plays": F.col("event_type") == "play", "rows": F.lit(1)}).collect()
    by_user = defaultdict(list)
    for row in result:
        by_user[row.user_id].append(row)
    assert len(result) == events.count() and len(by_user[None]) > 100
    for rows in by_user.values():
        rows.sort(key=lambda r: (r.event_ts_ts, r.event_id))
        plays = 0
        for place, row in enumerate(rows, 1):
            plays += row.event_type == "play"
            assert (row._sum_rows, row._sum_plays, row._all_rows) == (place, plays, len(rows))
            assert (row._key_start, row._key_end) == (rows[0].event_ts_ts, rows[-1].event_ts_ts)
        assert {r._all_plays for r in rows} == {plays}
