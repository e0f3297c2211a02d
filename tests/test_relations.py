import pytest

from orderlake.plans import cleaning as C
from orderlake.plans import relations as R
from orderlake.plans import validation as V

from compare import assert_same_rows

CASES = [
    (C.dedup_by_key, C.DEDUP_BY_KEY_SQL),
    (C.silver_orders, C.SILVER_ORDERS_SQL),
    (C.conform_types, C.CONFORM_TYPES_SQL),
    (C.stores_conform, C.STORES_CONFORM_SQL),
    (V.store_name_conflicts, V.STORE_NAME_CONFLICTS_SQL),
    (V.orders_unknown_store, V.ORDERS_UNKNOWN_STORE_SQL),
    (V.cancellation_rate_by_store, V.CANCELLATION_RATE_BY_STORE_SQL),
    (V.orders_without_payment, V.ORDERS_WITHOUT_PAYMENT_SQL),
    (V.orders_without_delivery, V.ORDERS_WITHOUT_DELIVERY_SQL),
    (R.channel_revenue, R.CHANNEL_REVENUE_SQL),
    (R.hub_daily_orders, R.HUB_DAILY_ORDERS_SQL),
    (R.hub_delivery_cost, R.HUB_DELIVERY_COST_SQL),
    (R.driver_delivery_summary, R.DRIVER_DELIVERY_SUMMARY_SQL),
    (R.payment_reconciliation, R.PAYMENT_RECONCILIATION_SQL),
    (R.order_facts, R.ORDER_FACTS_SQL),
    (R.order_stage_durations, R.ORDER_STAGE_DURATIONS_SQL),
    (R.table_row_counts, R.TABLE_ROW_COUNTS_SQL),
    (R.top_orders_for_store, R.TOP_ORDERS_FOR_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_dedup_by_key_is_idempotent(spark, data_root):
    from orderlake.operators.dedup import keep_one_order

    raw = spark.read.parquet(str(data_root / "odd" / "raw_orders.parquet"))
    once = keep_one_order(raw)
    twice = keep_one_order(once)
    assert once.count() == once.select("order_id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_silver_orders_rerun_keeps_rows_after(spark, data_root):
    from orderlake.plans.cleaning import publish_distinct

    first = C.silver_orders(spark, str(data_root / "odd")).first()
    again = publish_distinct(spark.table("silver.orders"), "silver.orders_again").first()
    assert again["rows_before"] == first["rows_after"] == again["rows_after"]


def test_conform_types_quarantines_bad_rows(spark, data_root):
    odd = str(data_root / "odd")
    good = C.conform_types(spark, odd).count()
    bad = spark.table("silver.orders_quarantine")
    total = spark.read.parquet(f"{odd}/raw_orders.parquet").count()
    assert good + bad.count() == total
    assert bad.where("size(failed_columns) = 0").count() == 0
    assert "order_amount" in {c for r in bad.select("failed_columns").collect() for c in r[0]}
