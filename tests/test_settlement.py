"""Accounts, alerts and forecasts: the stated SQL, rows worked out by hand and held-out error."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from compare import assert_same_rows

from orderlake.plans import alerts as A
from orderlake.plans import forecast as F
from orderlake.plans import settlement as S

ARRIVALS = "arrival_id long, order_id long, store_id long, order_status string, order_amount double, created_at timestamp_ntz, arrived_at timestamp_ntz, file_name string"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (S.landing_reconciliation, S.LANDING_RECONCILIATION_SQL),
    (S.store_monthly_statement, S.STORE_MONTHLY_STATEMENT_SQL),
    (A.store_revenue_alerts, A.STORE_REVENUE_ALERTS_SQL),
    (A.late_delivery_causes, A.LATE_DELIVERY_CAUSES_SQL),
], ids=["landing", "statement", "alerts", "causes"])
def test_same_rows_as_sql(spark, data_root, tables, job, sql):
    folder = str(data_root / tables)
    assert_same_rows(job(spark, folder), sql, folder)


def test_landing_by_hand(spark):
    # Made-up records: one is right, one altered, one landed twice, and one amount cannot be read on either side.
    raw = [("1", "7", "finished ", "5.50"), ("2", "7", "FINISHED", "6"), ("3", "07", "CANCELED", "1"), ("3", "7", "CANCELED", "1.0"), ("4", "7", None, "n/a")]
    sent = [(1, 7, "FINISHED", 5.5), (2, 7, "FINISHED", 6.5), (3, 7, "CANCELED", 1.0), (4, 7, None, None)]
    columns = "order_id {0}, store_id {0}, order_status string, order_amount {1}"
    found = S.unequal_records(spark.createDataFrame(raw, columns.format("string", "string")), spark.createDataFrame(sent, columns.format("long", "double")))
    assert sorted(tuple(r) for r in found.collect()) == [(2, 7, "FINISHED", 6.0, 1, 0), (2, 7, "FINISHED", 6.5, 0, 1), (3, 7, "CANCELED", 1.0, 2, 1)]


def test_every_payment_is_found_once(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = S.store_monthly_statement(spark, folder, layer="settled")
    total = spark.read.parquet(f"{folder}/payments.parquet").selectExpr("sum(round(cast(payment_amount as decimal(38,10)), 2))").first()[0]
    still_open = spark.table("settled.open_payments").selectExpr("sum(round(cast(payment_amount as decimal(38,10)), 2))").first()[0]
    assert found.selectExpr("sum(received + refunds)").first()[0] + still_open == total


def test_statement_by_hand(spark):
    at = lambda day: datetime(2022, 3, day)
    # Made-up orders: the first is canceled later, the second has two payments, the third none.
    arrivals = spark.createDataFrame([
        (1, 1, 7, "FINISHED", 9.0, at(1), at(2), "a"), (2, 1, 7, "CANCELED", 9.0, at(1), at(3), "b"), (3, 2, 7, None, 5.0, at(1), at(2), "a"), (4, 3, 7, "FINISHED", 5.0, at(1), at(2), "a"),
    ], ARRIVALS)
    payments = spark.createDataFrame([(1, 1, 9.0, 1.0, "PAID"), (2, 2, 3.005, 0.1, "PAID"), (3, 2, 2.0, None, "PAID"), (4, 3, 5.0, 0.5, "AWAITING"), (5, 99, 1.0, 0.1, "PAID")],
                                     "payment_id long, payment_order_id long, payment_amount double, payment_fee double, payment_status string")
    stores = spark.createDataFrame([("07", "R$ 1.000,50"), ("7", "49.9"), ("7", None)], "store_id string, store_plan_price string")
    settled, still_open = S.statements(arrivals, payments, stores)
    assert [tuple(r) for r in settled.collect()] == [(7, date(2022, 3, 1), 3, *map(Decimal, ("5.01", "9.00", "0.10", "1000.50", "-995.59")))]
    assert sorted(r.payment_id for r in still_open.collect()) == [4, 5]


def test_alerts_by_hand(spark):
    # Made-up store: 10 a day for 28 days, then nothing, then 100, then 10 again.
    amounts = {**{d: 10.0 for d in range(28)}, 29: 100.0, 30: 10.0}
    day = lambda d: datetime(2022, 3, 1) + timedelta(d)
    rows = spark.createDataFrame([(d, d, 7, "FINISHED", a, day(d), day(d + 1), "f") for d, a in amounts.items()], ARRIVALS)
    assert sorted(tuple(r)[1:4] for r in A.revenue_alerts(rows).collect()) == [(date(2022, 3, 29), "LOW", 0.0), (date(2022, 3, 30), "HIGH", 100.0)]
    assert A.revenue_alerts(rows.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecast(spark, data_root, tables):
    folder = str(data_root / tables)
    found = F.hub_demand_forecast(spark, folder, layer="forecasts").toPandas()
    hubs = spark.read.parquet(f"{folder}/hubs.parquet").select("hub_id").distinct().count()
    assert len(found) == hubs * 14 * 24 and (found.predicted_orders >= 0).all()
    hourly = F.hourly_orders(*[spark.read.parquet(f"{folder}/{t}.parquet") for t in ("order_arrivals", "raw_stores", "hubs")]).toPandas()
    start = found.order_date.min()
    past = hourly[hourly.order_date < start]
    plain = past.groupby(["hub_id", "hour"]).orders.sum() / (start - hourly.order_date.min()).days
    mean = found.join(plain.rename("plain"), on=["hub_id", "hour"]).plain.fillna(0)
    rmse = lambda predicted: ((found.actual_orders - predicted) ** 2).mean() ** 0.5
    assert rmse(found.predicted_orders) <= 1.1 * rmse(mean)
    assert found.actual_orders.sum() == hourly[hourly.order_date >= start].orders.sum()
    ahead = spark.table("forecasts.hub_demand_forecast").toPandas()
    assert len(ahead) == len(found) and ahead.order_date.min() == found.order_date.max() + timedelta(1)


