import datetime as dt

from pyspark.sql import functions as F

from depotlens.plans import sales
from tests.sales_cases import sales_tables

D = dt.date


def test_fact_rows_and_units(spark):
    fact = sales.sales_fact(sales_tables(spark))
    rows = fact.orderBy("sale_id", "terminal_id").collect()
    assert [r.sale_id for r in rows] == [1, 2, 3, 4, 4, 6]
    one = rows[0]
    assert (one.refill_6kg, one.outright_6kg, one.outright_13kg, one.sold_burner) == (2, 1, 1, 1)
    assert rows[2].outright_6kg == -1 and rows[2].terminal_name is None
    assert {r.terminal_name for r in rows[3:5]} == {"T1", "T2"}
    assert one.vehicle_model == "Truck" and one.driver_name == "Ana  Bo"
    assert (one.time_of_day, one.month_name, one.day_name, one.week_number) == (28800, "January", "Monday", 1)


def test_daily_scorecard(spark):
    got = [tuple(r) for r in sales.daily_scorecard(sales.sales_fact(sales_tables(spark))).orderBy("sale_date")
           .collect()]
    assert got == [
        (D(2021, 1, 4), 3, 0, 7, 7, 2, 1, 1, 7, 3, 2),
        (D(2021, 1, 5), 1, 0, 10, 17, 10, 1, 0, 10, 1, 10),
        (D(2021, 1, 6), 1, 0, 1, 18, 1, 0, 0, None, None, 1),
    ]


def test_quarantine_and_drop_reasons(spark):
    tables = sales_tables(spark)
    assert [r.sale_id for r in sales.sales_without_lines(tables).collect()] == [5]
    assert [tuple(r) for r in sales.sales_dropped_by_joins(tables).collect()] == [(5, "no_lines")]


def test_trip_copies(spark):
    t = sales_tables(spark)
    got = {r.trip_id: (r.loadings, r.terminals, r.fact_copies) for r in
           sales.trip_loading_terminals(t["trip_planning"], t["stock_movement"], t["terminal"]).collect()}
    assert got == {1: (1, 1, 1), 2: (0, 0, 1), 3: (2, 2, 2), 4: (0, 0, 1)}


def test_vehicle_rules_are_exact(spark):
    from depotlens.sources import schemas
    vehicles = spark.createDataFrame(
        [(1, "Home Delivery", "Van", 1, None), (2, "A", "RetailShop", 1, None), (3, "B", "Retailshop", 1, None),
         (4, "C", " Virtual ", None, None), (5, "D", "virtual ", None, None), (6, "E", "Truck", 1, None)],
        schemas.VEHICLE)
    got = {r.vehicle_id: (r.kept_a, r.kept_b, r.kept_c) for r in sales.vehicle_rule_flags(vehicles).collect()}
    assert got == {1: (False, False, True), 2: (False, True, True), 3: (True, True, False),
                   4: (False, False, False), 5: (False, False, False), 6: (True, True, True)}


def test_long_shift_boundary_and_running_total(spark):
    fact = sales.sales_fact(sales_tables(spark))
    shifts = sales.long_shifts_running(fact, as_of="2021-01-05").collect()
    assert [(r.vreg_no, r.time_in_market, r.running_total) for r in shifts] == [("V1", 21600, 5)]


def test_vehicle_day_totals_row(spark):
    fact = sales.sales_fact(sales_tables(spark))
    out = sales.vehicle_day_totals(fact)
    total = out.filter("vreg_no = 'Total'").collect()
    assert len(total) == 1 and total[0].total_sales == 15 and total[0].time_start is None
    empty = sales.vehicle_day_totals(fact.limit(0)).collect()
    assert len(empty) == 1 and empty[0].total_sales == 0 and empty[0].load_capacity == 0


def test_one_terminal_per_trip_keeps_lowest(spark):
    fact = sales.sales_fact(sales_tables(spark), one_terminal_per_trip=True)
    rows = fact.filter("sale_id = 4").collect()
    assert [(r.terminal_id, r.terminal_name) for r in rows] == [(101, "T1")]
    assert fact.count() == 5


def test_incremental_refresh_equals_full_rebuild(spark, workdir):
    import datetime as dt
    from decimal import Decimal

    from depotlens.plans import jobs
    from depotlens.sources import schemas
    from tests.sales_cases import write_tables

    tables = sales_tables(spark)
    write_tables(spark, tables, f"{workdir}/v1")
    jobs.build_fact_table(spark, f"{workdir}/v1", f"{workdir}/out")
    # A late sale for 2021-01-05 arrives, and sale 6 gains a line.
    late_order = spark.createDataFrame(
        [(8, 3, 2, dt.datetime(2021, 1, 5, 12), Decimal("1.00"), dt.datetime(2021, 1, 9))], schemas.SALE_ORDER)
    late_lines = spark.createDataFrame([(8, 60, 4, None), (6, 500, 1, None)], schemas.SALE_DETAIL)
    tables2 = dict(tables, sale_order=tables["sale_order"].unionByName(late_order),
                   sale_detail=tables["sale_detail"].unionByName(late_lines))
    write_tables(spark, tables2, f"{workdir}/v2")
    refreshed = jobs.build_fact_table(spark, f"{workdir}/v2", f"{workdir}/out", refresh_since="2021-01-05")
    full = sales.sales_fact(tables2)
    assert sorted(map(tuple, refreshed.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    assert refreshed.filter("sale_id = 8").count() == 2


def test_drivers_of_one_name_stay_apart(spark):
    t = sales_tables(spark)
    # Made up: two drivers share a name and have no payroll number; sale 2 moves to the other's trip.
    staff = [(7, "Ana", None, "Bo", None, None), (8, "Ana", None, "Bo", None, None)]
    t["staff"] = spark.createDataFrame(staff, t["staff"].schema)
    t["trip_planning"] = t["trip_planning"].withColumn("driver_id", F.expr("if(trip_id = 3, 8L, 7L)").cast(
        t["trip_planning"].schema["driver_id"].dataType))
    t["sale_order"] = t["sale_order"].withColumn("trip_id", F.expr("if(sale_id = 2, 3L, trip_id)"))
    days = sales.driver_day(sales.sales_fact(t, more_columns=["driver_id"])).orderBy("sale_date", "driver_id")
    assert [(r.sale_date.day, r.driver_id, r.visits, r.total_sales) for r in days.collect()] == [
        (4, 7, 1, 4), (4, 8, 1, 2), (5, 8, 1, 10)]


def test_units_by_size_and_route(spark):
    fact = sales.sales_fact(sales_tables(spark))
    first = sales.daily_sales_by_size(fact).filter("sale_date = '2021-01-04'").first()
    assert (first.refill_6kg, first.outright_6kg, first.outright_13kg, first.outright_50kg) == (5, 0, 1, 1)
    assert (first.sold_burner, first.total_sales) == (1, 7)
    routes = sales.route_month(fact).orderBy("visits").collect()
    assert [(r.visits, r.served, r.trips, r.refills, r.outright, r.drop_size) for r in routes] == [
        (1, 1, 1, 2, 2, 4), (2, 1, 2, 0, 11, 6)]


def test_totals_as_known_grow_with_late_sales(spark):
    # Of the sales on 4 January, sale 3 arrived five days later; it has 2 units.
    fact = sales.sales_fact(sales_tables(spark), more_columns=["received_at"])
    found = sorted(map(tuple, sales.daily_totals_as_known(fact).collect()))
    day = lambda d: dt.date(2021, 1, d)
    assert found == [(day(4), 0, 2, 5, 3, 5 / 7), (day(4), 5, 3, 7, 2, 1.0), (day(5), 0, 1, 10, 10, 1.0), (day(6), 0, 1, 1, 1, 1.0)]
