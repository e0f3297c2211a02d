"""Physical plans of the report jobs: no Python UDFs, no forced single
partition, no window over all rows, and scans read only needed columns."""

import pytest

from orderlake.plans import (
    cleaning,
    geography,
    imputation,
    profiles,
    relations,
    revenue,
    selections,
    validation,
)

JOBS = [
    revenue.top_stores_per_month,
    selections.orders_above_100,
    selections.channel_orders,
    selections.orders_with_store_name,
    selections.store_totals_sorted,
    selections.delivery_cost_charged,
    profiles.null_audit,
    profiles.duplicate_summary,
    profiles.describe_orders,
    profiles.type_failure_audit,
    profiles.ntile_amount,
    profiles.quartile_profile,
    profiles.approx_distinct_orders_by_store,
    imputation.impute_median,
    imputation.impute_mode,
    cleaning.dedup_by_key,
    cleaning.stores_conform,
    validation.store_name_conflicts,
    validation.cancellation_rate_by_store,
    validation.orders_without_delivery,
    relations.channel_revenue,
    relations.hub_daily_orders,
    relations.hub_delivery_cost,
    relations.payment_reconciliation,
    relations.driver_delivery_summary,
    relations.order_stage_durations,
    relations.top_orders_for_store,
    geography.store_nearest_hub,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Coalesce 1" not in plan
    # A window's partition spec is printed as the second list; [] means all rows.
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [], [" not in line, line


def test_revenue_scan_reads_only_needed_columns(spark, sf001):
    from orderlake.operators.conform import revenue_orders
    from orderlake.sources.files import read_table

    plan = _plan(revenue_orders(read_table(spark, sf001, "raw_orders")))
    schema = [l for l in plan.splitlines() if "ReadSchema" in l or "FileScan" in l][0]
    assert "order_delivery_cost" not in schema and "order_moment_delivered" not in schema
