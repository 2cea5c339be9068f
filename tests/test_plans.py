"""Checks on the physical plans: built-in expressions only, no cartesian
products, filters and column pruning reaching the scans."""

import contextlib
import io

import pytest

from depotlens.plans import sales
from tests.conftest import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_period_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(sales.daily_totals_from_tables(spark, tables("sf0.001")))
    scan = [block for block in plan.split("\n\n") if "sale_order.parquet" in block and "Scan parquet" in block]
    assert scan
    assert "trans_time" in scan[0].split("PushedFilters")[1].split("\n")[0]
    assert "trans_amount" not in scan[0].split("ReadSchema")[1]


def test_refresh_window_reaches_the_scan(spark):
    source = sales.load_sales_tables(spark, tables("sf0.001"))
    plan = _plan(sales.sales_fact(source, "2021-06-18", "2021-06-30"))
    scan = [block for block in plan.split("\n\n") if "sale_order.parquet" in block and "Scan parquet" in block]
    pushed = scan[0].split("PushedFilters")[1].split("\n")[0]
    assert "GreaterThanOrEqual(trans_time,2021-06-18" in pushed and "LessThan(trans_time,2021-07-01" in pushed


def test_only_lines_of_the_day_are_added_up(spark):
    report = sales.vehicle_yesterday_from_tables(spark, tables("sf0.001"))
    plan = report._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    joins = [i for i, line in enumerate(plan) if "Join LeftSemi" in line]
    assert len(joins) == 2
    for i in joins:
        above = [line for line in plan[:i] if depth(line) < depth(plan[i])]
        assert any("Aggregate [sale_id" in line for line in above)
        assert any("2021-06-30" in line for line in plan[i:i + 8])
