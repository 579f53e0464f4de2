"""Viewing habits, similar titles, duplicate accounts and audience shifts against plain calculations."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np

from reelmetrics.operators import accounts, habits, sequences, shifts, similar, trending

HISTORY = "history_id long, profile_id long, content_id long, last_watched timestamp_ntz, progress_percentage int"


def _views(rows):
    return [(i, profile, title, at, 50) for i, (profile, title, at) in enumerate(rows)]


def test_a_profile_with_many_likes_is_cut_into_tiles(spark):
    pick = random.Random(1)
    likes = {(p, pick.randrange(60)) for p in range(12) for _ in range(pick.randint(1, 50))} | {(99, t) for t in range(60)}
    ratings = spark.createDataFrame([(i, p, t, 5, None) for i, (p, t) in enumerate(sorted(likes))], "rating_id long, profile_id long, content_id long, rating int, review string")
    by_title = defaultdict(set)
    for profile, title in likes:
        by_title[title].add(profile)
    expected = set()
    for title, own in by_title.items():
        scored = [(-len(own & o) / len(own | o), -len(own & o), t) for t, o in by_title.items() if t != title and len(own & o) >= 2]
        expected |= {(title, rank, t, -common, -score) for rank, (score, common, t) in enumerate(sorted(scored)[:10], 1)}
    for block in (4, 300):
        assert {tuple(r) for r in similar.similar_titles(ratings, block=block).collect()} == expected


def test_chains_of_near_addresses_are_one_group(spark):
    # Addresses made up for the test.
    rows = [(9, "ana@x.io"), (2, " ANA@x.io"), (3, "anna@x.io"), (4, "anne@x.io"), (5, "ab@x.io"), (6, "ba@x.io"), (7, " "), (8, ""), (10, None),
            (11, "ünal@x.io"), (12, "unal@x.io"), (2, " ANA@x.io"), (13, "a"), (14, "b"), (15, "cd")]
    users = spark.createDataFrame(rows, "user_id long, email string")
    assert sorted(map(tuple, accounts.duplicate_accounts(users).collect())) == [
        (2, 2, 4), (3, 2, 4), (4, 2, 4), (9, 2, 4), (11, 11, 2), (12, 11, 2), (13, 13, 2), (14, 13, 2)]


def test_orders_of_titles_equal_trying_all(spark):
    pick = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    rows = [(p, pick.randrange(7), start + dt.timedelta(hours=pick.randrange(12))) for p in range(40) for _ in range(pick.randint(1, 8))]
    first = defaultdict(dict)
    for profile, title, at in rows:
        first[profile][title] = min(at, first[profile].get(title, at))
    follow = Counter()
    for own in first.values():
        for size in range(1, len(own) + 1):
            follow.update(s for s in itertools.permutations(own, size) if all(own[a] < own[b] for a, b in itertools.pairwise(s)))
    table = spark.createDataFrame([*_views(rows), (999, 1, 1, None, 5)], HISTORY)
    for percent in (5, 10):
        found = {(*r.watched, r.next_content_id): (r.viewers, round(r.share, 9)) for r in sequences.watch_next(table, percent).collect()}
        assert found == {s: (n, round(n / follow[s[:-1]], 9)) for s, n in follow.items() if len(s) > 1 and 100 * n >= percent * len(first)}
    assert sequences.watch_next(table.limit(0)).collect() == []


def _cost(counts, cuts, penalty):
    total = penalty * len(cuts)
    for part in np.split(np.array(counts), cuts):
        total -= 2 * part.sum() * math.log(part.sum() / len(part)) if part.sum() else 0
    return total


def test_cuts_are_as_cheap_as_any(spark):
    pick = random.Random(4)
    for _ in range(60):
        level = pick.choice([0, 1, 5])
        counts = [pick.randint(0, 3) + (level if i > 5 else 0) for i in range(11)]
        penalty = pick.choice([0.5, 2, 6])
        best = min(_cost(counts, cuts, penalty) for n in range(11) for cuts in itertools.combinations(range(1, 11), n))
        assert _cost(counts, shifts.best_cuts(np.array(counts), penalty), penalty) < best + 1e-6
    days = [dt.datetime(2026, 1, 1, 9) + dt.timedelta(days=i) for i in range(60)]
    rows = [(1, 5, day) for i, day in enumerate(days) for _ in range(1 if i < 30 else 9)] + [(1, 6, day) for day in days] + [(1, 5, None)]
    found = shifts.audience_shifts(spark.createDataFrame(_views(rows), HISTORY), "2026-01-01", "2026-03-01").collect()
    assert [tuple(r) for r in found] == [(5, dt.date(2026, 1, 31), 1.0, 9.0)]


def test_a_sitting_can_last_for_days(spark):
    start = dt.datetime(2026, 1, 1, 23)
    rows = [(1, i % 5, start + dt.timedelta(hours=3 * i)) for i in range(40)] + [(1, 9, start + dt.timedelta(hours=3 * 39 + 3, seconds=1)), (2, 1, start)]
    found = sorted(map(tuple, habits.viewing_sittings(spark.createDataFrame(_views(rows), HISTORY)).collect()))
    late = rows[40][2]
    assert found == [(1, start, rows[39][2], 40, 5), (1, late, late, 1, 1), (2, start, start, 1, 1)]


def test_stored_counts_and_new_views_give_the_ranking_of_all_views(spark):
    pick = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows = _views([(1, pick.randrange(9), start + dt.timedelta(hours=pick.randrange(1500))) for _ in range(400)])
    cut = start + dt.timedelta(hours=1400)
    whole, before, after = (spark.createDataFrame(part, HISTORY) for part in (rows, [r for r in rows if r[3] < cut], [r for r in rows if r[3] >= cut]))
    merged = trending.merge_counts(*(trending.decayed_counts(part, "2026-01-01") for part in (before, after)))
    found = {r.content_id: r.score for r in trending.trending_decayed(merged, "2026-01-01", "2026-05-02").collect()}
    at = dt.datetime(2026, 5, 2)
    expected = Counter()
    for _, _, title, seen, _ in rows:
        expected[title] += 2 ** -((at - seen) / dt.timedelta(days=7))
    assert found.keys() == expected.keys() and all(math.isclose(found[t], expected[t]) for t in found)
    # Another landmark changes nothing.
    other = trending.trending_decayed(trending.decayed_counts(whole, "2026-06-01"), "2026-06-01", "2026-05-02").collect()
    assert all(math.isclose(found[r.content_id], r.score) for r in other)


def test_series_of_any_length_are_cut_together():
    rng = np.random.default_rng(3)
    rows = rng.poisson(np.repeat([[0.02], [0.3], [4], [0]], 60, 1) * np.repeat([1, 6, 1], 20))
    assert shifts.cuts_of_rows(rows, 5.0) == [shifts.best_cuts(row, 5.0) for row in rows]
    assert any(shifts.cuts_of_rows(rows, 5.0))


def test_only_addresses_that_share_a_form_are_moved_as_text(spark, monkeypatch):
    kept = {}

    def stored(df, name, store=accounts.stored):
        kept[name] = store(df, name)
        return kept[name]

    monkeypatch.setattr(accounts, "stored", stored)
    # Made-up addresses.
    users = spark.createDataFrame(
        [(1, "anna@a.test"), (2, "anne@a.test"), (3, "bernard@b.test"), (4, "xavier@c.test")], "user_id long, email string")
    assert sorted(map(tuple, accounts.duplicate_accounts(users).collect())) == [(1, 1, 2), (2, 1, 2)]
    assert {row.user_id for row in kept["filed-addresses"].collect()} == {1, 2}
