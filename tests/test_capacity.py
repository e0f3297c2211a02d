"""Open orders, shifts and exact percentiles: rows worked out by hand, brute force and the stated SQL."""

from datetime import date, datetime
from random import Random

import numpy as np
import pytest
from compare import assert_same_rows

from orderlake.operators.dedup import keep_one_order_per_number
from orderlake.operators.intervals import merged_intervals, most_at_once
from orderlake.operators.quantiles import grouped_quantiles
from orderlake.plans import capacity as C
from orderlake.plans import relations as R


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2022, 3, day, hour, minute)


def test_open_over_midnight(spark):
    # Made-up intervals: one ends just as another starts, one lasts for days.
    rows = [(1, at(1, 9), at(1, 10)), (1, at(1, 10), at(1, 11)), (1, at(1, 23), at(4, 0)), (1, at(2, 8), at(2, 9)), (2, at(5, 1), at(5, 1)), (2, at(5, 2), at(6, 0))]
    found = most_at_once(spark.createDataFrame(rows, "k long, start timestamp_ntz, end timestamp_ntz"), "k")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, date(2022, 3, 1), 1, at(1, 9)), (1, date(2022, 3, 2), 2, at(2, 8)), (1, date(2022, 3, 3), 1, at(3)), (2, date(2022, 3, 5), 1, at(5, 2))
    ]


def test_shifts_by_hand(spark):
    # Made-up runs: two overlap, the next starts exactly an hour after them and crosses midnight, the last one much later.
    rows = [(1, at(1, 20), at(1, 22), 1, 5), (1, at(1, 21), at(1, 21, 30), 1, None), (1, at(1, 23), at(2, 1), 1, 2), (1, at(2, 0), at(2, 2), 1, 1), (1, at(2, 3, 1), at(2, 3, 1), 1, None)]
    found = merged_intervals(spark.createDataFrame(rows, "k long, start timestamp_ntz, end timestamp_ntz, n long, m long"), "k", 3600)
    assert sorted((r.start, r.end, r.n, r.m, float(r.busy_seconds) / 3600) for r in found.collect()) == [(at(1, 20), at(2, 2), 4, 8, 5.0), (at(2, 3, 1), at(2, 3, 1), 1, None, 0.0)]


@pytest.mark.parametrize("cell", [3, 4096])
def test_grouped_quantiles_by_brute_force(spark, cell):
    rng = Random(cell)
    groups = {None: [7], "a": [rng.randrange(-50, 50) for _ in range(300)], "b": [5, 1], "c": [rng.choice((1, 10_000)) for _ in range(41)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("a", None), ("d", None)]
    found = grouped_quantiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"mid": 500, "high": 900, "top": 1000}, cell)
    assert {r.k: (r.rows, r.mid, r.high, r.top) for r in found.collect()} == {
        k: (len(v), *(pytest.approx(float(np.quantile(v, p))) for p in (0.5, 0.9, 1.0))) for k, v in groups.items()
    }


def test_one_order_per_number(spark):
    # Made-up ids: '7', '07' and ' 7 ' are one order, of which the cancellation wins.
    rows = [("7", "FINISHED", "1"), ("07", "canceled ", "2"), (" 7 ", "FINISHED", "0"), ("8", "FINISHED", "3"), ("x", "FINISHED", "4"), (None, "FINISHED", "5")]
    found = keep_one_order_per_number(spark.createDataFrame(rows, "order_id string, order_status string, note string"))
    assert {r.order_id: r.note for r in found.collect()} == {7: "2", 8: "3"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (C.hub_peak_open_orders, C.HUB_PEAK_OPEN_ORDERS_SQL),
    (C.hub_delivery_percentiles_exact, C.HUB_DELIVERY_PERCENTILES_EXACT_SQL),
    (C.driver_shifts, C.DRIVER_SHIFTS_SQL),
    (R.order_facts, R.ORDER_FACTS_SQL),
], ids=["open", "percentiles", "shifts", "facts"])
def test_same_rows_as_sql(spark, data_root, tables, job, sql):
    folder = str(data_root / tables)
    assert_same_rows(job(spark, folder), sql, folder)
