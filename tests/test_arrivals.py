"""Jobs on order records as they arrive: rows worked out by hand, the stated SQL, and stopped runs."""

from datetime import date, datetime

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from orderlake.plans import arrivals as A
from orderlake.plans import refresh as N
from orderlake.sources import catalog
from orderlake.sources.files import read_table

SCHEMA = "arrival_id long, order_id long, store_id long, order_status string, order_amount double, created_at timestamp_ntz, arrived_at timestamp_ntz, file_name string"


def at(day: int, hour: int = 2) -> datetime:
    return datetime(2022, 3, day, hour)


# Made-up records.  Order 1 is sent again unchanged, then corrected, then moved
# to another day and store; order 2 changes within one arrival; order 3 has no
# amount, order 4 a clock that runs ahead, order 5 comes four days late.
ROWS = [
    (1, 1, 7, "FINISHED", 10.0, at(1, 9), at(2), "a"),
    (2, 1, 7, "FINISHED", 10.0, at(1, 9), at(3), "b"),
    (3, 1, 7, "FINISHED", 12.5, at(1, 9), at(4), "c"),
    (9, 1, 8, "FINISHED", 12.5, at(2, 9), at(6), "d"),
    (4, 2, 7, "FINISHED", 5.0, at(1, 8), at(2), "a"),
    (5, 2, 7, " canceled ", 5.0, at(1, 8), at(2), "a"),
    (6, 3, 7, "FINISHED", None, at(2, 8), at(3), "b"),
    (7, 4, 7, "FINISHED", 1.0, at(9, 8), at(3), "b"),
    (8, 5, 7, "FINISHED", 2.0, at(1, 9), at(6), "d"),
    (10, 6, 7, "FINISHED", 3.0, at(5, 10), at(5, 11), "e"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_versions(made_up):
    found = rows(A.version_history(made_up.where("order_id < 4")))
    assert found == [
        (1, 1, 7, "FINISHED", 10.0, at(2), at(4)),
        (1, 2, 7, "FINISHED", 12.5, at(4), at(6)),
        (1, 3, 8, "FINISHED", 12.5, at(6), None),
        (2, 1, 7, " canceled ", 5.0, at(2), None),
        (3, 1, 7, "FINISHED", None, at(3), None),
    ]


def test_restatements(made_up):
    assert rows(A.restatements(made_up)) == [
        (date(2022, 3, 1), at(2), 15.0, 7.0, 2, at(6)),
        (date(2022, 3, 2), at(6), 12.5, 12.5, 0, None),
        (date(2022, 3, 5), at(5, 11), 3.0, 3.0, 0, None),
    ]


def test_a_moment_that_cancels_out_is_no_restatement(spark):
    # Made-up: two orders swap their amounts in one arrival.
    swap = [(i, o, 1, "FINISHED", a, at(1, 9), at(d), "f") for i, o, a, d in ((1, 1, 4.0, 2), (2, 2, 6.0, 2), (3, 1, 6.0, 3), (4, 2, 4.0, 3))]
    assert rows(A.restatements(spark.createDataFrame(swap, SCHEMA))) == [(date(2022, 3, 1), at(2), 10.0, 10.0, 0, None)]


def test_lateness(made_up):
    assert rows(A.lateness_by_file(made_up)) == [
        ("a", at(2), 3, 0, 0, 0.0),
        ("b", at(3), 3, 1, 0, 0.0),
        ("c", at(4), 1, 0, 0, 23.0),
        ("d", at(6), 2, 0, 2, 97.0),
        ("e", at(5, 11), 1, 0, 0, 0.0),
    ]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (A.order_version_history, A.ORDER_VERSION_HISTORY_SQL),
    (A.revenue_restatements, A.REVENUE_RESTATEMENTS_SQL),
    (A.late_arrival_audit, A.LATE_ARRIVAL_AUDIT_SQL),
], ids=["versions", "restatements", "lateness"])
def test_same_rows_as_sql(spark, data_root, tables, job, sql):
    folder = str(data_root / tables)
    assert_same_rows(job(spark, folder), sql, folder)


REVENUE = [
    (date(2022, 3, 1), 7, 2, 1, 7.0, at(6)),
    (date(2022, 3, 2), 8, 1, 0, 12.5, at(6)),
    (date(2022, 3, 5), 7, 1, 0, 3.0, at(5, 11)),
]


@pytest.mark.parametrize("runs", [["abcde"], ["a", "b", "c", "e", "d"], ["d", "ad", "e", "cb"]], ids="-".join)
def test_any_order_of_files_gives_the_same_revenue(spark, made_up, runs):
    layer = f"refresh_{'_'.join(runs)}"
    N.create_state(spark, layer, buckets=2)
    for files in runs:
        found = N.refresh_daily_revenue(made_up.where(F.col("file_name").isin(*files)), layer)
    assert rows(found) == REVENUE
    assert rows(spark.table(f"{layer}.orders_unusable").select("arrival_id")) == [(6,), (7,)]
    before = catalog.table_location(spark, f"{layer}.order_changes")
    assert rows(N.refresh_daily_revenue(made_up, layer)) == REVENUE
    assert catalog.table_location(spark, f"{layer}.order_changes") == before


@pytest.mark.parametrize("stop_at", range(1, 6))
def test_a_stopped_run_is_completed_by_the_next(spark, made_up, monkeypatch, stop_at):
    layer = f"stopped_{stop_at}"
    N.create_state(spark, layer, buckets=2)
    N.refresh_daily_revenue(made_up.where("file_name IN ('a', 'b', 'c')"), layer)
    calls = []

    def stopping(step):
        def run(*args, **more):
            calls.append(step)
            result = step(*args, **more)
            if len(calls) == stop_at:
                raise RuntimeError("stopped")
            return result

        return run

    with monkeypatch.context() as patched:
        for name in ("write_table", "replace_partitions", "merge_into_buckets"):
            patched.setattr(N.catalog, name, stopping(getattr(catalog, name)))
        with pytest.raises(RuntimeError):
            N.refresh_daily_revenue(made_up.where("file_name = 'd'"), layer)
    with pytest.raises(ValueError, match="unfinished"):
        N.refresh_daily_revenue(made_up.where("file_name = 'e'"), layer)
    assert rows(N.refresh_daily_revenue(made_up.where("file_name IN ('d', 'e')"), layer)) == REVENUE


def test_refresh_equals_sql(spark, data_root):
    folder = str(data_root / "sf0.01")
    arrivals = read_table(spark, folder, "order_arrivals")
    N.refresh_daily_revenue(arrivals.where("file_name < 'orders_2022-11'"), "refresh_sf")
    assert_same_rows(N.refresh_daily_revenue(arrivals, "refresh_sf"), N.NIGHTLY_ORDER_REFRESH_SQL, folder)
