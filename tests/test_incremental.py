"""Metric tables kept current from changes equal those of a full run over the records held."""

from pyspark.sql import functions as F

from reelmetrics.plans.etl import RESULT_TABLES, nightly_etl
from reelmetrics.plans.incremental import MetricStore
from reelmetrics.schema import METRIC_INPUTS
from reelmetrics.sources.parquet import read_table
from tests.conftest import normalise


def test_every_night_equals_a_full_run(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    tables = {name: read_table(spark, source, name) for name in METRIC_INPUTS}
    history = tables["watch_history"]
    catalogue = [tables[name] for name in ("movies_shows", "episodes", "content_genres", "genres")]
    ids = history.select("history_id")
    store = MetricStore(spark, f"{scratch}/store")
    part = lambda n: F.pmod(F.xxhash64("history_id"), F.lit(n))
    nights = [
        ("2026-06-01", history.where(part(3) > 0), ids.limit(0)),
        # Some are deleted and added again in one night, some were never held.
        ("2026-12-20", history.where(part(5) == 1), ids.where(part(4) == 2)),
        ("2026-12-20", history.limit(0), ids.where(part(4) == 2)),
        ("2027-01-01", history, ids.where("history_id < 0")),
    ]
    held = set()
    for night, (as_of, added, deleted) in enumerate(nights, 1):
        held -= {r[0] for r in deleted.collect()}
        held |= {r[0] for r in added.select("history_id").collect()}
        for _ in range(2 if night == 2 else 1):  # a night can be run again
            found = store.update(night, as_of, added, deleted, *catalogue)
        full = f"{scratch}/full-{night}"
        for name, df in tables.items():
            kept = df.join(spark.createDataFrame([(i,) for i in sorted(held)], "history_id long"), "history_id", "left_semi") if name == "watch_history" else df
            kept.write.parquet(f"{full}/{name}.parquet")
        nightly_etl(spark, full, f"{full}/out", as_of)
        for name in RESULT_TABLES:
            expected = spark.read.parquet(f"{full}/out/{name}")
            assert found[name].columns == expected.columns, name
            assert normalise(found[name].collect()) == normalise(expected.collect()), (night, name)


def test_viewers_are_tied_to_periods_by_number_and_looked_up_once(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    history, *catalogue = (read_table(spark, source, name) for name in ("watch_history", "movies_shows", "episodes", "content_genres", "genres"))
    store = MetricStore(spark, f"{scratch}/store")
    store.update(1, "2026-12-01", history.where("history_id % 2 = 0"), history.select("history_id").limit(0), *catalogue)
    store.update(2, "2027-01-01", history, history.select("history_id").limit(0), *catalogue)
    # Text would be stored and shuffled for every record.
    assert "string" not in dict(store.night(2).read(spark, "viewer_records").dtypes).values()
    total = lambda night, table: store.night(night).read(spark, table).agg(F.sum("active_users")).first()[0]
    assert total(2, "viewer_changes") == sum(total(2, name) - total(1, name) for name in ("dau_table", "wau_table", "mau_table"))
