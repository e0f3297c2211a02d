from orderlake.plans import revenue

from compare import assert_same_rows


def test_daily_revenue_by_store_matches_sql(spark, sf01):
    df = revenue.daily_revenue_by_store(spark, sf01)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["date", "bigint", "string", "double"]
    assert_same_rows(df, revenue.DAILY_REVENUE_BY_STORE_SQL, sf01)


def test_daily_revenue_by_name_matches_sql(spark, sf01):
    df = revenue.daily_revenue_by_name(spark, sf01)
    assert_same_rows(df, revenue.DAILY_REVENUE_BY_NAME_SQL, sf01)


def test_monthly_store_revenue_matches_sql(spark, sf01):
    df = revenue.monthly_store_revenue(spark, sf01)
    assert_same_rows(df, revenue.MONTHLY_STORE_REVENUE_SQL, sf01)


def test_top_stores_per_month_matches_sql(spark, sf01):
    df = revenue.top_stores_per_month(spark, sf01)
    assert_same_rows(df, revenue.TOP_STORES_PER_MONTH_SQL, sf01)


def test_publish_by_month_replaces_only_months_present(spark):
    import datetime as dt

    from orderlake.plans.revenue import publish_by_month

    schema = "month date, store_id long, store_name string, total_amount double, orders long"
    jan, feb = dt.date(2022, 1, 1), dt.date(2022, 2, 1)
    # Made-up monthly totals: a first run with two months, then a rerun of February only.
    publish_by_month(spark.createDataFrame([(jan, 1, "A", 10.0, 1), (feb, 1, "A", 20.0, 2)], schema), "gold.months_test")
    table = publish_by_month(spark.createDataFrame([(feb, 2, "B", 5.0, 1)], schema), "gold.months_test")
    got = sorted((r["month"], r["store_id"], r["total_amount"]) for r in table.collect())
    assert got == [(jan, 1, 10.0), (feb, 2, 5.0)]
