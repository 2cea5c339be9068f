"""Properties that hold on any input."""

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotlens.plans import sales
from tests.conftest import tables

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

small = st.one_of(st.none(), st.integers(min_value=-3, max_value=40))
dashboard_row = st.tuples(st.sampled_from(["C1", "C2", "c1", "C3 "]), st.sampled_from(["A", "a", "A ", "B"]),
                          st.sampled_from(["V1", "V2"]), small, small, small, small, small, small, small)


def test_fact_units_add_up(spark):
    t = sales.load_sales_tables(spark, tables("sf0.01"))
    fact = sales.sales_fact(t)
    sold = sales.sale_sold_by_size(t["sale_detail"], t["product"])
    joined = fact.join(sold, "sale_id")
    for size in ("6kg", "13kg", "50kg"):
        bad = joined.filter(F.col(f"refill_{size}") + F.col(f"outright_{size}") != F.col(f"sold_{size}"))
        assert bad.count() == 0


def test_run_rate_and_vehicle_counts_agree(spark):
    fact = sales.sales_fact_from_tables(spark, tables("sf0.01")).cache()
    card = sales.daily_scorecard(fact)
    last = card.orderBy(F.col("sale_date").desc()).first()
    assert last.run_rate == card.agg(F.sum("total_sales")).first()[0]
    active = dict(sales.daily_active_vehicles(fact).collect())
    util = {r.sale_date: r.total_assets for r in sales.daily_utilisation(fact).collect()}
    assert active == util
    fact.unpersist()


def test_every_period_sale_is_in_fact_or_dropped(spark):
    t = sales.load_sales_tables(spark, tables("odd"))
    in_fact = sales.sales_fact(t).select("sale_id").distinct()
    dropped = sales.sales_dropped_by_joins(t).select("sale_id")
    period = sales.period_orders(t["sale_order"], sales.PERIOD_START, sales.PERIOD_END).select("sale_id")
    assert in_fact.join(dropped, "sale_id").count() == 0
    assert in_fact.unionByName(dropped).exceptAll(period).count() == 0
    assert period.exceptAll(in_fact.unionByName(dropped)).count() == 0


def test_approximate_visits_within_five_percent(spark):
    fact = sales.sales_fact_from_tables(spark, tables("sf0.1"))
    exact = dict(fact.groupBy("sale_date").agg(F.count_distinct("sale_id")).collect())
    approx = dict(sales.daily_visits_approx(fact).collect())
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
