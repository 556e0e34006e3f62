"""Plan properties that matter at scale: pushdown, no Python in the hot path, per-group limits."""

import os

import pytest

from tillbook import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(spark, data_root):
    # Show pushed filters in full instead of cutting them at 100 characters.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield os.path.join(data_root, "sf0.01")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_week_bound_and_type_reach_the_scan(spark, data_dir):
    plan = plan_of(jobs.top_by_revenue(spark, data_dir))
    assert "GreaterThanOrEqual(transaction_datetime" in plan
    assert "LessThan(transaction_datetime" in plan
    assert "EqualTo(transaction_type,balance)" in plan


def test_report_time_bound_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.previous_week(spark, data_dir))
    assert "GreaterThanOrEqual(report_datetime" in plan and "LessThan(report_datetime" in plan


def test_unused_columns_are_not_read(spark, data_dir):
    plan = plan_of(jobs.weekly_kpis(spark, data_dir))
    assert "balance_after" not in plan


def test_top_k_is_a_group_limit(spark, data_dir):
    df = jobs.top_by_revenue(spark, data_dir)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


@pytest.mark.parametrize("name", ["weekly_kpis", "weekday_comparison", "summary_text", "price_change_log",
                                  "receipt_sessions", "top_products_history", "band_refresh_iterative"])
def test_no_python_in_plan(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["ranking_text", "summary_text", "weekly_report_history"])
def test_sale_lines_are_read_once(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("transaction_product_price#") and sum(
        "Relation [" in line and "transaction_id#" in line for line in plan.splitlines()) == 1


def test_expected_revenue_needs_no_sorted_aggregation(spark, data_dir):
    assert "SortAggregate" not in plan_of(jobs.expected_revenue(spark, data_dir))


@pytest.mark.parametrize("name", ["name_drift", "heavy_hitter_products"])
def test_copies_are_looked_for_after_the_shuffle(spark, data_dir, name):
    """Not before it, where a task would have to sort its whole share of the lines."""
    lines = plan_of(getattr(jobs, name)(spark, data_dir)).splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(transaction_id" in line)
    assert not any("Aggregate" in line and "transaction_id" in line for line in lines[shuffle:])


def test_lost_sales_puts_its_inputs_in_order_once(spark, data_dir):
    """What is read several times is stored first, so the result's plan no longer reads the tables themselves."""
    files = jobs.lost_sales(spark, data_dir).inputFiles()
    assert files and not any("stock_ledger" in f or "outlet_transactions" in f for f in files)
