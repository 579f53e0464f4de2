"""Keys, defaults, merges and deletes on immutable tables."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from reelmetrics.operators import maintenance
from reelmetrics.operators.content import continue_watching
from reelmetrics.operators.keys import dense_ids
from reelmetrics.schema import REFERENCES, TABLE_NAMES, TABLE_SCHEMAS
from reelmetrics.sources.parquet import read_table, read_tables

T = dt.datetime


def test_dense_ids_do_not_depend_on_partitioning(spark, data_root):
    wh = read_table(spark, f"{data_root}/sf0.001", "watch_history")
    batch = wh.drop("history_id")
    a = maintenance.assign_keys(wh, batch.repartition(1))
    b = maintenance.assign_keys(wh, batch.repartition(7, "profile_id"))
    m = wh.agg(F.max("history_id")).first()[0]
    ids = sorted(r[0] for r in a.select("history_id").collect())
    assert ids == list(range(m + 1, m + 1 + batch.count()))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_dense_ids_follow_order_with_nulls_first(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,)], "v int")
    got = sorted((r.id, r.v) for r in dense_ids(df, [F.col("v").asc_nulls_first()], "id", 10).collect())
    assert got == [(10, None), (11, 1), (12, 2), (13, 3)]


def test_apply_defaults_fills_only_an_absent_column(spark):
    now = T(2027, 1, 1, 3)
    with_col = spark.createDataFrame([(1, 2, 3, None, 50)], TABLE_SCHEMAS["watch_history"])
    assert maintenance.apply_defaults(with_col, now).first()["last_watched"] is None
    without = with_col.drop("last_watched")
    out = maintenance.apply_defaults(without, now)
    assert out.columns == [f.name for f in TABLE_SCHEMAS["watch_history"].fields]
    assert out.first()["last_watched"] == now


def test_a_load_that_stopped_anywhere_appends_each_row_once(spark, data_root, scratch):
    wh = read_table(spark, f"{data_root}/sf0.001", "watch_history")
    m, old = wh.agg(F.max("history_id")).first()[0], wh.count()
    batch = wh.limit(40).select("profile_id", "content_id", "progress_percentage").repartition(3)
    for stopped in ("never", "before publishing", "while publishing", "after publishing"):
        target, staging = f"{scratch}/{stopped}/wh", f"{scratch}/{stopped}/loads"
        wh.write.parquet(target)
        if stopped != "never":
            new = maintenance.assign_keys(wh, maintenance.apply_defaults(batch, T(2027, 1, 1)))
            new.write.parquet(f"{staging}/monday")
            part = {"before publishing": 0, "while publishing": 17, "after publishing": 40}[stopped]
            new.where(F.col("history_id") <= m + part).write.mode("append").parquet(target)
        for load in ("monday", "monday", "tuesday"):
            found = maintenance.incremental_watch_load(spark, target, batch, T(2027, 1, 1), load, staging)
            first = m + (41 if load == "tuesday" else 1)
            assert sorted(r.history_id for r in found.collect()) == list(range(first, first + 40))
        after = spark.read.parquet(target)
        assert after.count() == old + 80 and after.where(F.col("history_id") > m).select("history_id").distinct().count() == 80


def test_insert_if_absent_keeps_first_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, 1), (1, 1), (2, 2)], "content_id long, genre_id long")
    batch = spark.createDataFrame([(1, 1, 0), (4, 1, 1), (4, 1, 2)], "content_id long, genre_id long, arrival long")
    once = maintenance.insert_if_absent(target, batch, ["content_id", "genre_id"], "arrival")
    assert sorted(map(tuple, once.collect())) == [(1, 1), (1, 1), (2, 2), (4, 1)]
    twice = maintenance.insert_if_absent(once, batch, ["content_id", "genre_id"], "arrival")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_cascade_delete_leaves_no_orphans(spark, data_root):
    tables = read_tables(spark, f"{data_root}/odd", TABLE_NAMES)
    keys = tables["movies_shows"].select("content_id").limit(5)
    remaining, removed = maintenance.cascade_delete(tables, "movies_shows", keys)
    assert set(remaining) == {"movies_shows", "episodes", "content_genres", "watch_history", "ratings"}
    gone = removed["movies_shows"].select("content_id").distinct()
    for name in ("episodes", "content_genres", "watch_history", "ratings"):
        assert remaining[name].join(gone, "content_id", "left_semi").count() == 0
        assert remaining[name].count() + removed[name].count() == tables[name].count()


def test_delete_accounts_outcomes_and_rerun(spark, data_root, scratch):
    tables = read_tables(spark, f"{data_root}/sf0.001", ("users", "profiles", "subscriptions", "watch_history", "ratings"))
    subscribed = tables["subscriptions"].select("user_id").first()[0]
    free = tables["users"].join(tables["subscriptions"], "user_id", "left_anti").select("user_id").first()[0]
    ids = spark.createDataFrame([(subscribed,), (free,), (10**12,)], "user_id long")
    outcome, remaining = maintenance.delete_accounts(tables, ids)
    got = {r.user_id: (r.outcome, r.rows_removed) for r in outcome.collect()}
    assert got[subscribed] == ("blocked", 0) and got[10**12] == ("absent", 0)
    assert got[free][0] == "deleted" and got[free][1] >= 1
    before = sum(t.count() for n, t in tables.items() if n != "subscriptions")
    assert before - sum(t.count() for t in remaining.values()) == got[free][1]
    maintenance.write_tables(remaining, scratch)
    again_tables = dict(tables, **{n: spark.read.parquet(f"{scratch}/{n}") for n in remaining})
    again, _ = maintenance.delete_accounts(again_tables, ids)
    assert sum(r.rows_removed for r in again.collect()) == 0


def test_blocked_deletes_lists_every_blocking_row(spark, data_root):
    subs = read_table(spark, f"{data_root}/odd", "subscriptions")
    keys = subs.select("plan_id").distinct()
    assert maintenance.blocked_deletes(subs, "subscription_plans", keys).count() == subs.count()


def test_resume_merge_is_order_independent_and_idempotent(spark, data_root, scratch):
    wh = read_table(spark, f"{data_root}/odd", "watch_history")
    year = F.year("last_watched")
    parts = [wh.where(year >= 2026), wh.where(year < 2026), wh.where(year.isNull())]
    for i, batch in enumerate(parts + parts[::-1]):
        maintenance.merge_resume_state(f"{scratch}/a", batch)
    maintenance.merge_resume_state(f"{scratch}/b", wh)
    a = maintenance.read_resume_table(spark, f"{scratch}/a")
    b = maintenance.read_resume_table(spark, f"{scratch}/b")
    maintenance.compact_resume_state(spark, f"{scratch}/a", f"{scratch}/c")
    assert spark.read.parquet(f"{scratch}/c").count() == wh.where("last_watched is not null").select("profile_id", "content_id").distinct().count()
    expected = sorted(map(tuple, continue_watching(wh).collect()))
    assert sorted(map(tuple, a.collect())) == expected == sorted(map(tuple, b.collect()))


def test_day_partitions_round_trip(spark, data_root, scratch):
    wh = read_table(spark, f"{data_root}/odd", "watch_history")
    maintenance.write_watch_history_by_day(wh, f"{scratch}/by_day")
    maintenance.write_watch_history_by_day(wh.repartition(16), f"{scratch}/by_day")
    days = [d for d in Path(f"{scratch}/by_day").iterdir() if d.is_dir()]
    assert sum(len(list(d.glob("*.parquet"))) for d in days) <= 1.2 * len(days)
    back = spark.read.parquet(f"{scratch}/by_day").drop("watch_date")
    cols = [f.name for f in TABLE_SCHEMAS["watch_history"].fields]
    assert back.select(*cols).exceptAll(wh).count() == 0 and wh.exceptAll(back.select(*cols)).count() == 0
    counts = maintenance.partition_row_counts(spark, f"{scratch}/by_day")
    assert counts.agg(F.sum("row_count")).first()[0] == wh.count()


def test_reference_list_is_complete():
    assert len(REFERENCES) == 10


def test_deletes_keep_the_stored_column_order(spark, data_root):
    tables = {t: read_table(spark, f"{data_root}/odd", t) for t in TABLE_SCHEMAS}
    columns = {t: df.columns for t, df in tables.items()}
    keys = spark.createDataFrame([(1,), (2,)], "user_id long")
    remaining, removed = maintenance.cascade_delete(tables, "users", keys)
    _, left = maintenance.delete_accounts(tables, keys)
    for part in (remaining, removed, left):
        assert {t: df.columns for t, df in part.items()} == {t: columns[t] for t in part}
    assert maintenance.blocked_deletes(tables["subscriptions"], "users", keys).columns == columns["subscriptions"]


def test_account_outcomes_are_found_once(spark):
    """Deleting reads the stored outcomes, whatever ids are missing or repeated."""
    tables = {
        "users": spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id long"),
        "profiles": spark.createDataFrame([(10, 1), (10, 1), (20, 2), (30, None)], "profile_id long, user_id long"),
        "subscriptions": spark.createDataFrame([(2,), (None,)], "user_id long"),
        "watch_history": spark.createDataFrame([(10,), (10,), (20,), (None,)], "profile_id long"),
        "ratings": spark.createDataFrame([(10,), (30,)], "profile_id long"),
    }
    outcome, remaining = maintenance.delete_accounts(tables, spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "id long"))
    assert set(map(tuple, outcome.collect())) == {(1, "deleted", 7), (2, "blocked", 0), (3, "absent", 0), (None, "absent", 0)}
    assert len(outcome.inputFiles()) > 0 and "Join" not in outcome._jdf.queryExecution().toString()
    assert {name: df.count() for name, df in remaining.items()} == {"users": 2, "profiles": 2, "watch_history": 2, "ratings": 1}
