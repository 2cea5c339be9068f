"""The sales fact and the delivery reports built on it.

The fact has one row per sale and loading terminal of its trip: products
sold per size, empties exchanged per size (refill) and the rest (outright),
with driver, vehicle, outlet, route, terminal and calendar columns.

Plan shape, chosen for very large order and line tables:

* lines and exchanges of the period's sales are aggregated per sale *before*
  they meet the orders (joining them first would multiply rows);
* the orders are filtered to the period at the Parquet scan, then joined
  to the two per-sale aggregates, which are already hash-partitioned on
  ``sale_id`` so only the orders move;
* trips are resolved once at trip grain (driver, vehicle and the trip's
  loading terminals) and then joined to the sales;
* the planner broadcasts small dimensions and AQE splits skewed join
  partitions (one wholesale customer holds a large share of sales).

Each report is then one grouped aggregate over the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions.expressions import (
    calendar_columns,
    distinct_count,
    full_name,
    ratio_half_even,
    row_total,
    size_code,
    sum_by_code,
    trim_text,
)
from depotlens.operators.relational import (
    OUTRIGHT_COLUMNS,
    REFILL_COLUMNS,
    UNIT_COLUMNS,
    exclude_assets,
    in_period,
    min_duration,
    month_to_date,
    previous_day,
    rule_a_keeps,
    rule_b_keeps,
    rule_c_keeps,
    running_sum,
    standard_report,
    with_total_row,
)
from depotlens.sources.tables import load_sales_tables, load_table

# Default reporting period and as-of date of the daily report.
PERIOD_START = "2021-01-01"
PERIOD_END = "2021-06-30"
AS_OF = "2021-07-01"

# A vehicle-day counts as a long shift from six hours in market.
LONG_SHIFT_SECONDS = 6 * 3600

# Size codes of sold products and the fact columns they fill.
SOLD_SIZES = (("6KG", "sold_6kg"), ("13KG", "sold_13kg"), ("50KG", "sold_50kg"),
              ("BRN", "sold_burner"), ("GRL", "sold_grill"), ("LOP", "sold_hose_pipe"),
              ("RGT", "sold_regulator"))
# Size codes of exchanged empties.
EXCHANGE_SIZES = (("6KG", "exch_6kg"), ("13KG", "exch_13kg"), ("50KG", "exch_50kg"))

LOADING = 1  # stock movement type of a vehicle loading at a terminal

FACT_COLUMNS = (
    "trip_id", "sale_id", "vreg_no", "vehicle_model", "load_capacity", "usage_type", "driver_name",
    "payroll_number", "phone_number", "customer_id", "customer_name", "contact_person",
    "contact_number", "route_name", "region", "cust_lat", "cust_lon",
    "outright_6kg", "outright_13kg", "outright_50kg", "refill_6kg", "refill_13kg", "refill_50kg",
    "sold_burner", "sold_grill", "sold_hose_pipe", "sold_regulator", "trans_amount",
    "terminal_name", "trans_time", "con_lat", "con_lon", "terminal_id",
    "sale_date", "time_of_day", "month_number", "month_name", "day_name", "week_number",
)


# --- building blocks of the fact ---------------------------------------------

def product_sizes(product: DataFrame, exchange_pool_only: bool = False) -> DataFrame:
    """``(material_code, size_code)`` of the fixed product list."""
    p = product
    if exchange_pool_only:
        p = p.filter(F.col("in_exchange_pool"))
    return p.select("material_code", size_code("size").alias("size_code"))


def sale_sold_by_size(sale_detail: DataFrame, product: DataFrame) -> DataFrame:
    """Per sale: quantity sold of each cylinder size and accessory, and the
    line amounts. Only lines of known products count; a sale whose lines
    are all of other sizes still appears, with zeros."""
    lines = sale_detail.join(product_sizes(product), "material_code")
    return (lines.groupBy("sale_id")
            .agg(*sum_by_code("size_code", "quantity", SOLD_SIZES),
                 F.sum("sku_trans_amount").cast("decimal(18,2)").alias("sku_trans_amount")))


def sale_exchanged_by_size(sale_refill_exchange: DataFrame, product: DataFrame) -> DataFrame:
    """Per sale: empties taken back of each cylinder size (exchange-pool
    products only)."""
    exch = sale_refill_exchange.join(product_sizes(product, exchange_pool_only=True), "material_code")
    return exch.groupBy("sale_id").agg(*sum_by_code("size_code", "quantity", EXCHANGE_SIZES))


def loading_terminals(stock_movement: DataFrame, terminal: DataFrame) -> DataFrame:
    """Loading movements from known terminals: ``trip_id`` and terminal
    fields, one row per movement (repeats kept)."""
    t = terminal.select("terminal_id", "terminal_name", F.col("latitude").alias("con_lat"),
                        F.col("longitude").alias("con_lon"))
    moves = (stock_movement.filter(F.col("movement_type") == LOADING)
             .select("trip_id", F.col("from_terminal_id").alias("terminal_id")))
    return moves.join(t, "terminal_id")


def trip_dimension(trip_planning: DataFrame, staff: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Trips with a known driver and vehicle, with their display fields."""
    drivers = staff.select(F.col("user_id").alias("driver_id"),
                           full_name("first_name", "middle_name", "last_name").alias("driver_name"),
                           "payroll_number", "phone_number")
    vehicles = vehicle.select("vehicle_id", "vreg_no", trim_text("vehicle_model").alias("vehicle_model"),
                              "load_capacity", "usage_type")
    return (trip_planning.select("trip_id", "driver_id", "vehicle_id")
            .join(drivers, "driver_id")
            .join(vehicles, "vehicle_id")
            .drop("vehicle_id"))


def outlet_dimension(outlet: DataFrame) -> DataFrame:
    return outlet.select("customer_id", "customer_name", "contact_person", "contact_number", "route_name",
                         "region", F.col("latitude").alias("cust_lat"), F.col("longitude").alias("cust_lon"))


def period_orders(sale_order: DataFrame, start: str, end: str) -> DataFrame:
    return in_period(sale_order, "trans_time", start, end).select(
        "sale_id", "trip_id", "customer_id", "trans_time", "trans_amount", "received_at")


def sales_fact(tables: dict[str, DataFrame], start: str = PERIOD_START, end: str = PERIOD_END,
               one_terminal_per_trip: bool = False, more_columns: Sequence[str] = ()) -> DataFrame:
    """Join the ten sales tables into the sales fact for a period.

    One row per sale that has a planned trip with a known driver and
    vehicle, a known outlet and at least one line of a known product, times
    each loading of its trip from a known terminal (one row with missing
    terminal fields when the trip has none). A trip loaded twice therefore
    repeats its sales, doubling units but not distinct visits; pass
    ``one_terminal_per_trip`` to keep only the lowest terminal id.
    ``more_columns`` can add ``driver_id`` and ``received_at``.
    """
    orders = period_orders(tables["sale_order"], start, end)
    # Lines of other periods' sales are left out before they are added up.
    of_period = lambda lines: lines.join(orders.select("sale_id"), "sale_id", "left_semi")
    sold = sale_sold_by_size(of_period(tables["sale_detail"]), tables["product"]).drop("sku_trans_amount")
    exch = sale_exchanged_by_size(of_period(tables["sale_refill_exchange"]), tables["product"])
    per_sale = (orders
                .join(sold, "sale_id")
                .join(exch, "sale_id", "left"))

    loads = loading_terminals(tables["stock_movement"], tables["terminal"])
    if one_terminal_per_trip:
        loads = (loads.groupBy("trip_id")
                 .agg(F.min(F.struct("terminal_id", "terminal_name", "con_lat", "con_lon")).alias("t"))
                 .select("trip_id", "t.*"))
    trips = trip_dimension(tables["trip_planning"], tables["staff"], tables["vehicle"])
    trip_rows = trips.join(loads, "trip_id", "left")

    fact = (per_sale.join(trip_rows, "trip_id")
            .join(outlet_dimension(tables["outlet"]), "customer_id"))

    units = {}
    for (code, exch_col), refill, outright in zip(EXCHANGE_SIZES, REFILL_COLUMNS, OUTRIGHT_COLUMNS):
        sold_col = dict(SOLD_SIZES)[code]
        refill_value = F.coalesce(F.col(exch_col), F.lit(0))
        units[refill] = refill_value
        units[outright] = F.col(sold_col) - refill_value
    fact = fact.withColumns(units).withColumns(calendar_columns("trans_time"))
    return fact.select(*FACT_COLUMNS, *more_columns)


def sales_fact_from_tables(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                           end: str = PERIOD_END) -> DataFrame:
    return sales_fact(load_sales_tables(spark, tables_dir), start, end)


def write_sales_fact(fact: DataFrame, path: str) -> None:
    """Write the fact as a Parquet table partitioned by ``sale_date``.

    The rebalance hint lets AQE size the write tasks from the data: a busy
    date is split over several files and quiet dates are combined, so no
    single task writes a whole large date.
    """
    (fact.hint("rebalance", "sale_date")
     .write.mode("overwrite").partitionBy("sale_date").parquet(path))


def refresh_sales_fact(tables: dict[str, DataFrame], path: str, since: str, end: str = PERIOD_END) -> None:
    """Rewrite only the ``sale_date`` partitions from ``since`` to ``end`` of
    a fact table written by ``write_sales_fact``; older dates stay as they
    are.

    Sales reach the database up to days after they happen, so a daily run
    needs to recompute only the last days of the period, not all of it:
    the orders of those dates are read through the pushed-down time filter,
    and dynamic partition overwrite replaces exactly the dates recomputed.
    A date that lost all its sales is overwritten with an empty file.
    """
    fact = sales_fact(tables, since, end)
    spark = fact.sparkSession
    staged = f"{path}_window"
    write_sales_fact(fact, staged)
    window = spark.read.schema(fact.schema).parquet(staged).select(*FACT_COLUMNS)
    dates = lambda df: {row.sale_date for row in df.filter(
        F.col("sale_date").between(F.lit(since).cast("date"), F.lit(end).cast("date"))).select("sale_date").distinct().collect()}
    emptied = dates(spark.read.schema(fact.schema).parquet(path)) - dates(window)
    (window.hint("rebalance", "sale_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sale_date").parquet(path))
    for date in emptied:
        window.limit(0).drop("sale_date").write.mode("overwrite").parquet(f"{path}/sale_date={date}")


# --- validation ---------------------------------------------------------------

def sales_without_lines(tables: dict[str, DataFrame], start: str = PERIOD_START,
                        end: str = PERIOD_END) -> DataFrame:
    """Period sales with no line of a known product: they cannot enter the
    fact and are quarantined."""
    known_lines = tables["sale_detail"].join(product_sizes(tables["product"]), "material_code") \
        .select("sale_id")
    orders = in_period(tables["sale_order"], "trans_time", start, end) \
        .select("sale_id", "trip_id", "customer_id", "trans_time")
    return orders.join(known_lines, "sale_id", "left_anti")


def sales_dropped_by_joins(tables: dict[str, DataFrame], start: str = PERIOD_START,
                           end: str = PERIOD_END) -> DataFrame:
    """Every period sale missing from the fact, with the first failing
    reason: no_lines, no_trip, no_driver, no_vehicle, no_outlet."""
    orders = in_period(tables["sale_order"], "trans_time", start, end) \
        .select("sale_id", "trip_id", "customer_id")
    with_lines = tables["sale_detail"].join(product_sizes(tables["product"]), "material_code") \
        .select("sale_id").distinct().withColumn("has_lines", F.lit(True))
    trips = (tables["trip_planning"].select("trip_id", "driver_id", "vehicle_id")
             .join(tables["staff"].select(F.col("user_id").alias("driver_id"),
                                          F.lit(True).alias("has_driver")), "driver_id", "left")
             .join(tables["vehicle"].select("vehicle_id", F.lit(True).alias("has_vehicle")),
                   "vehicle_id", "left")
             .select("trip_id", F.lit(True).alias("has_trip"), "has_driver", "has_vehicle"))
    outlets = tables["outlet"].select("customer_id", F.lit(True).alias("has_outlet"))
    checked = (orders.join(with_lines, "sale_id", "left")
               .join(trips, "trip_id", "left")
               .join(outlets, "customer_id", "left"))
    reason = (F.when(F.col("has_lines").isNull(), "no_lines")
              .when(F.col("has_trip").isNull(), "no_trip")
              .when(F.col("has_driver").isNull(), "no_driver")
              .when(F.col("has_vehicle").isNull(), "no_vehicle")
              .when(F.col("has_outlet").isNull(), "no_outlet"))
    return checked.select("sale_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def trip_loading_terminals(trip_planning: DataFrame, stock_movement: DataFrame,
                           terminal: DataFrame) -> DataFrame:
    """Per planned trip: loadings from known terminals, distinct terminals,
    and how many fact rows each of its sales gets."""
    loads = loading_terminals(stock_movement, terminal)
    per_trip = loads.groupBy("trip_id").agg(F.count(F.lit(1)).alias("loadings"),
                                            F.count_distinct("terminal_id").alias("terminals"))
    out = trip_planning.select("trip_id").join(per_trip, "trip_id", "left")
    return out.select("trip_id",
                      F.coalesce("loadings", F.lit(0)).cast("long").alias("loadings"),
                      F.coalesce("terminals", F.lit(0)).cast("long").alias("terminals"),
                      F.greatest(F.coalesce("loadings", F.lit(0)), F.lit(1)).cast("long")
                      .alias("fact_copies"))


def vehicle_rule_flags(vehicle: DataFrame) -> DataFrame:
    """Whether each of the three market-vehicle rules keeps each vehicle
    (the retail-shop route part of rule B depends on the sale, not here)."""
    model = trim_text("vehicle_model")
    vreg = F.col("vreg_no")
    return vehicle.select("vehicle_id", "vreg_no", model.alias("vehicle_model"),
                          F.coalesce(rule_a_keeps(model, vreg), F.lit(False)).alias("kept_a"),
                          F.coalesce(rule_b_keeps(model, vreg), F.lit(False)).alias("kept_b"),
                          F.coalesce(rule_c_keeps(model), F.lit(False)).alias("kept_c"))


def driver_names(staff: DataFrame) -> DataFrame:
    return staff.select("user_id", full_name("first_name", "middle_name", "last_name").alias("driver_name"),
                        "payroll_number", "phone_number")


# --- reports over the fact ------------------------------------------------------

def _refill_outright_total():
    refills = F.sum(F.col("refill_6kg") + F.col("refill_13kg") + F.col("refill_50kg"))
    outright = F.sum(F.col("outright_6kg") + F.col("outright_13kg") + F.col("outright_50kg"))
    return refills.alias("refills"), outright.alias("outright")


def terminal_month(fact: DataFrame, by_year: bool = False) -> DataFrame:
    """Rule A; per terminal and month name (or year and month number):
    active days, visits, customers served, refills, outrights, total and the
    daily and per-visit drop sizes."""
    df = exclude_assets(fact, "A")
    if by_year:
        df = df.withColumn("year", F.year("sale_date").cast("int"))
        keys = ["terminal_name", "year", "month_number"]
    else:
        keys = ["terminal_name", "month_name"]
    refills, outright = _refill_outright_total()
    out = df.groupBy(*keys).agg(distinct_count("sale_date").alias("days_active"),
                                distinct_count("sale_id").alias("visits"),
                                distinct_count("customer_id").alias("served"),
                                refills, outright)
    out = out.withColumn("total_sales", F.col("refills") + F.col("outright"))
    return out.select(*keys, "days_active", "visits", "served", "refills", "outright", "total_sales",
                      ratio_half_even("total_sales", "days_active").alias("drop_size_terminal"),
                      ratio_half_even("total_sales", "visits").alias("drop_size_customer"))


def customer_terminal_day(fact: DataFrame) -> DataFrame:
    """Units per customer name, vehicle, terminal, both coordinate pairs and
    date, zero totals dropped (negative totals stay)."""
    keys = ["customer_name", "vreg_no", "terminal_name", "cust_lat", "cust_lon", "con_lat", "con_lon",
            "sale_date"]
    refills, outright = _refill_outright_total()
    out = fact.groupBy(*keys).agg(refills, outright)
    out = out.withColumn("total_sales", F.col("refills") + F.col("outright"))
    return out.filter(F.col("total_sales") != 0)


def terminal_day(fact: DataFrame) -> DataFrame:
    """Rule A; per terminal and date: total sales and selling-time span."""
    df = exclude_assets(fact, "A")
    total = row_total(UNIT_COLUMNS)
    out = df.groupBy("terminal_name", "sale_date").agg(
        F.sum(total).alias("total_sales"), F.min("time_of_day").alias("time_start"),
        F.max("time_of_day").alias("time_end"))
    return out.withColumn("time_in_market", (F.col("time_end") - F.col("time_start")).cast("int"))


VEHICLE_TERMINAL_KEYS = ["vreg_no", "vehicle_model", "load_capacity", "region", "terminal_name", "month_name",
                         "sale_date", "day_name"]
VEHICLE_DAY_KEYS = ["vreg_no", "vehicle_model", "load_capacity", "month_name", "sale_date", "day_name"]
VEHICLE_YESTERDAY_KEYS = ["vreg_no", "vehicle_model", "load_capacity", "sale_date", "day_name"]


def vehicle_terminal_yesterday(fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Rule A, yesterday; standard measures per vehicle, region and loading
    terminal."""
    df = exclude_assets(previous_day(fact, as_of), "A")
    return standard_report(df, VEHICLE_TERMINAL_KEYS)


def _sold_outright():
    return F.sum(F.col("outright_6kg") + F.col("outright_13kg") + F.col("outright_50kg")).alias("sold_outright")


def vehicle_day_period(fact: DataFrame) -> DataFrame:
    """Rule B; per date and vehicle over the whole period: standard measures
    plus total outright."""
    return standard_report(exclude_assets(fact, "B"), ["sale_date", "vreg_no"], [_sold_outright()])


def vehicle_month_to_date(fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Rule B; per date and vehicle from the first day of yesterday's month
    up to yesterday."""
    df = exclude_assets(month_to_date(fact, as_of), "B")
    return standard_report(df, ["sale_date", "vreg_no"], [_sold_outright()])


def vehicle_yesterday(fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Rule B, yesterday; standard measures per vehicle."""
    df = exclude_assets(previous_day(fact, as_of), "B")
    return standard_report(df, VEHICLE_YESTERDAY_KEYS)


def vehicle_count_yesterday(fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Rule B, yesterday: one row with the number of distinct vehicles."""
    df = exclude_assets(previous_day(fact, as_of), "B")
    return df.agg(F.count_distinct("vreg_no").alias("vehicles"))


def long_shifts(fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Yesterday's market vehicles with at least six hours in market."""
    return min_duration(vehicle_yesterday(fact, as_of), "time_in_market", LONG_SHIFT_SECONDS)


def long_shifts_running(fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Long shifts with a running total of sales within each date, ordered
    by vehicle, model and capacity (missing last)."""
    order = [F.col(c).asc_nulls_last() for c in ("vreg_no", "vehicle_model", "load_capacity")]
    return running_sum(long_shifts(fact, as_of), ["sale_date"], order, "total_sales", "running_total")


def vehicle_day(fact: DataFrame) -> DataFrame:
    """Rule A; per vehicle and day: standard measures."""
    return standard_report(exclude_assets(fact, "A"), VEHICLE_DAY_KEYS)


def vehicle_day_all(fact: DataFrame) -> DataFrame:
    """All vehicles; per vehicle and day: standard measures."""
    return standard_report(fact, VEHICLE_DAY_KEYS)


def vehicle_day_totals(fact: DataFrame) -> DataFrame:
    """The rule-A vehicle-day report with one grand-total row appended."""
    report = vehicle_day(fact)
    sums = ["load_capacity", "routes_served", "trips", "visits", *UNIT_COLUMNS, "total_sales"]
    return with_total_row(report, "vreg_no", "Total", sums)


def vehicle_days(fact: DataFrame) -> DataFrame:
    """Fact rows aggregated to vehicle-days (vehicle, model, capacity, date):
    distinct sales, unit sums and the selling-time span.

    A sale has one trip, hence one vehicle, and one date, so each sale falls
    in exactly one vehicle-day: distinct sales add up across a date's
    vehicle-days, and daily reports can start from this much smaller table.
    """
    return fact.groupBy("sale_date", "vreg_no", "vehicle_model", "load_capacity").agg(
        F.count_distinct("sale_id").alias("visits"),
        *[F.sum(c).alias(c) for c in UNIT_COLUMNS],
        F.min("time_of_day").alias("time_start"), F.max("time_of_day").alias("time_end"))


def daily_all(fact: DataFrame) -> DataFrame:
    """All vehicles; per date: visits, vehicles, units, per-vehicle averages,
    drop size and selling-time span (from vehicle-days, one pass)."""
    out = vehicle_days(fact).groupBy("sale_date").agg(
        F.sum("visits").cast("long").alias("visits"),
        F.count_distinct("vreg_no").alias("assets"),
        *[F.sum(c).cast("long").alias(c) for c in UNIT_COLUMNS],
        F.min("time_start").alias("time_start"), F.max("time_end").alias("time_end"))
    out = out.withColumn("total_sales", row_total(UNIT_COLUMNS))
    return out.select("sale_date", "visits", "assets", *UNIT_COLUMNS, "total_sales",
                      ratio_half_even("total_sales", "assets").alias("avg_sales_per_asset"),
                      ratio_half_even("visits", "assets").alias("avg_visits_per_asset"),
                      ratio_half_even("total_sales", "visits").alias("drop_size"),
                      "time_start", "time_end",
                      (F.col("time_end") - F.col("time_start")).cast("int").alias("time_in_market"))


def _vehicle_day_spans(fact_c: DataFrame) -> DataFrame:
    """Vehicle-days (vehicle, model, capacity, date) with time in market."""
    return (fact_c.groupBy("vreg_no", "vehicle_model", "load_capacity", "sale_date")
            .agg((F.max("time_of_day") - F.min("time_of_day")).alias("time_in_market")))


def daily_utilisation(fact: DataFrame) -> DataFrame:
    """Rule C; per date: market vehicles and vehicle-days of six hours or
    more. Two aggregation stages: vehicle-days, then dates."""
    spans = _vehicle_day_spans(exclude_assets(fact, "C"))
    return spans.groupBy("sale_date").agg(
        F.count_distinct("vreg_no").alias("total_assets"),
        F.count_if(F.col("time_in_market") >= LONG_SHIFT_SECONDS).alias("more_than_6hrs"))


def daily_long_shift_vehicles(fact: DataFrame) -> DataFrame:
    """Rule C without home delivery; per date: vehicles with a vehicle-day of
    six hours or more."""
    df = exclude_assets(fact, "C").filter(F.col("vreg_no") != F.lit("Home Delivery"))
    spans = min_duration(_vehicle_day_spans(df), "time_in_market", LONG_SHIFT_SECONDS)
    return spans.groupBy("sale_date").agg(F.count_distinct("vreg_no").alias("vehicles"))


def daily_active_vehicles(fact: DataFrame) -> DataFrame:
    """Rule C; per date: distinct vehicles that sold."""
    return exclude_assets(fact, "C").groupBy("sale_date").agg(F.count_distinct("vreg_no").alias("vehicles"))


def daily_totals(fact: DataFrame) -> DataFrame:
    """All vehicles; per date: total units, outright units and visits."""
    total = row_total(UNIT_COLUMNS)
    return fact.groupBy("sale_date").agg(F.sum(total).alias("total_sales"), _sold_outright(),
                                         F.count_distinct("sale_id").alias("visits"))


def daily_totals_as_known(fact: DataFrame) -> DataFrame:
    """Each date's totals as they were known on the day itself and on later days, while its sales still arrived.

    ``fact`` also has ``received_at``. ``days_late`` counts days from the sale to
    its arrival; one that arrives earlier counts as 0. A row holds all sales that
    had arrived by the end of that day, and their share of the date's final units.
    """
    late = F.greatest(F.date_diff(F.col("received_at").cast("date"), "sale_date"), F.lit(0))
    arrived = fact.groupBy("sale_date", late.alias("days_late")).agg(
        F.count_distinct("sale_id").alias("visits"), F.sum(row_total(UNIT_COLUMNS)).alias("total_sales"), _sold_outright())
    of_date = Window.partitionBy("sale_date")
    known = of_date.orderBy("days_late").rowsBetween(Window.unboundedPreceding, 0)
    measures = ("visits", "total_sales", "sold_outright")
    return arrived.select("sale_date", "days_late", *[F.sum(m).over(known).alias(m) for m in measures],
                          F.sum("total_sales").over(of_date).alias("final")).select(
        "sale_date", "days_late", *measures, F.try_divide("total_sales", "final").alias("known_share"))


def daily_visits_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: approximate distinct visits (HyperLogLog++), mergeable across
    partitions so it needs no exact de-duplication shuffle."""
    return fact.groupBy("sale_date").agg(
        F.approx_count_distinct("sale_id", rsd).cast("double").alias("visits_estimate"))


def daily_scorecard(fact: DataFrame) -> DataFrame:
    """The mailed daily scorecard.

    Per sale date: visits, units and outright over all vehicles; the
    running total of units over dates; market vehicles (rule C) and their
    long shifts; per-vehicle and per-visit ratios. Dates whose vehicles
    are all excluded get 0 vehicles and missing ratios.

    One pass over the fact: every daily measure comes from its vehicle-days
    (see ``vehicle_days``). The running total needs a global order, but it
    runs on one row per date, so its single window partition holds only as
    many rows as the period has days.
    """
    days = vehicle_days(fact).select(
        "sale_date", "vreg_no", "vehicle_model", "visits",
        row_total(UNIT_COLUMNS).alias("total_sales"), row_total(OUTRIGHT_COLUMNS).alias("sold_outright"),
        (F.col("time_end") - F.col("time_start")).alias("time_in_market"))
    market = F.coalesce(rule_c_keeps(F.col("vehicle_model")), F.lit(False))
    df = days.groupBy("sale_date").agg(
        F.sum("visits").cast("long").alias("visits"),
        F.sum("total_sales").cast("long").alias("total_sales"),
        F.sum("sold_outright").cast("long").alias("sold_outright"),
        F.count_distinct(F.when(market, F.col("vreg_no"))).alias("total_assets"),
        F.count_if(market & (F.col("time_in_market") >= LONG_SHIFT_SECONDS)).cast("long").alias("more_than_6hrs"))
    df = running_sum(df, [], [F.col("sale_date").asc()], "total_sales", "run_rate")
    return df.select("sale_date", "visits", F.lit(0).cast("long").alias("normalised_forecast"),
                     "total_sales", "run_rate", "sold_outright", "total_assets", "more_than_6hrs",
                     ratio_half_even("total_sales", "total_assets").alias("avg_sales_per_asset"),
                     ratio_half_even("visits", "total_assets").alias("avg_visits_per_asset"),
                     ratio_half_even("total_sales", "visits").alias("drop_size"))


def terminal_yesterday(fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Rule A, yesterday; standard measures per terminal."""
    df = exclude_assets(previous_day(fact, as_of), "A")
    return standard_report(df, ["terminal_name", "sale_date"])


def daily_sales_by_size(fact: DataFrame) -> DataFrame:
    """All vehicles; per date: refills and outrights of each cylinder size,
    accessories sold and total cylinder units (the size mix behind the
    daily scorecard)."""
    accessories = ("sold_burner", "sold_grill", "sold_hose_pipe", "sold_regulator")
    out = fact.groupBy("sale_date").agg(*[F.sum(c).alias(c) for c in UNIT_COLUMNS],
                                        *[F.sum(c).alias(c) for c in accessories])
    total = row_total(UNIT_COLUMNS)
    return out.withColumn("total_sales", total)


def route_month(fact: DataFrame) -> DataFrame:
    """Rule B (market vehicles, no shop routes); per route, region, year and
    month: visits, customers served, trips, units and drop size per visit."""
    df = exclude_assets(fact, "B").withColumn("year", F.year("sale_date").cast("int"))
    keys = ["route_name", "region", "year", "month_number"]
    refills, outright = _refill_outright_total()
    out = df.groupBy(*keys).agg(distinct_count("sale_id").alias("visits"),
                                distinct_count("customer_id").alias("served"),
                                distinct_count("trip_id").alias("trips"), refills, outright)
    out = out.withColumn("total_sales", F.col("refills") + F.col("outright"))
    return out.withColumn("drop_size", ratio_half_even("total_sales", "visits"))


def driver_day(fact: DataFrame) -> DataFrame:
    """Rule A; per driver and day: standard measures, the driver-level view
    of the vehicle-day report. The fact must carry ``driver_id``, as drivers
    can share a name and lack a payroll number."""
    return standard_report(exclude_assets(fact, "A"), ["driver_id", "payroll_number", "driver_name", "sale_date"])


# Every report over the fact, in publishing order.
FACT_REPORTS = {
    "terminal_month": terminal_month,
    "customer_terminal_day": customer_terminal_day,
    "terminal_day": terminal_day,
    "vehicle_terminal_yesterday": vehicle_terminal_yesterday,
    "vehicle_day_period": vehicle_day_period,
    "vehicle_yesterday": vehicle_yesterday,
    "vehicle_count_yesterday": vehicle_count_yesterday,
    "long_shifts": long_shifts,
    "long_shifts_running": long_shifts_running,
    "vehicle_day": vehicle_day,
    "daily_all": daily_all,
    "vehicle_day_all": vehicle_day_all,
    "daily_utilisation": daily_utilisation,
    "daily_active_vehicles": daily_active_vehicles,
    "daily_totals": daily_totals,
    "daily_scorecard": daily_scorecard,
    "terminal_yesterday": terminal_yesterday,
}
# Columns each published report is sorted by (dates first, as mailed).
REPORT_ORDER = {
    "terminal_month": ["terminal_name", "month_name"],
    "customer_terminal_day": ["sale_date", "customer_name", "vreg_no", "terminal_name"],
    "terminal_day": ["sale_date", "terminal_name"],
    "vehicle_terminal_yesterday": ["sale_date", "vreg_no", "terminal_name"],
    "vehicle_day_period": ["sale_date", "vreg_no"],
    "vehicle_yesterday": ["sale_date", "vreg_no"],
    "vehicle_count_yesterday": [],
    "long_shifts": ["sale_date", "vreg_no"],
    "long_shifts_running": ["sale_date", "vreg_no", "vehicle_model", "load_capacity"],
    "vehicle_day": ["sale_date", "vreg_no"],
    "daily_all": ["sale_date"],
    "vehicle_day_all": ["sale_date", "vreg_no"],
    "daily_utilisation": ["sale_date"],
    "daily_active_vehicles": ["sale_date"],
    "daily_totals": ["sale_date"],
    "daily_scorecard": ["sale_date"],
    "terminal_yesterday": ["sale_date", "terminal_name"],
}
AS_OF_REPORTS = {"vehicle_terminal_yesterday", "vehicle_yesterday", "vehicle_count_yesterday", "long_shifts",
                 "long_shifts_running", "terminal_yesterday", "vehicle_month_to_date"}


def run_fact_report(name: str, fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    fn = FACT_REPORTS[name]
    return fn(fact, as_of) if name in AS_OF_REPORTS else fn(fact)


# --- entry points over a folder of tables ----------------------------------------
# Each takes (spark, tables_dir) and builds the fact for the default period.

def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_fact_from_tables(spark, tables_dir)


def _last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact of the period's last day, which is the day before ``AS_OF``."""
    return sales_fact_from_tables(spark, tables_dir, start=PERIOD_END)


def terminal_month_from_tables(spark, tables_dir):
    return terminal_month(_fact(spark, tables_dir))


def terminal_month_by_year_from_tables(spark, tables_dir):
    return terminal_month(_fact(spark, tables_dir), by_year=True)


def customer_terminal_day_from_tables(spark, tables_dir):
    return customer_terminal_day(_fact(spark, tables_dir))


def terminal_day_from_tables(spark, tables_dir):
    return terminal_day(_fact(spark, tables_dir))


def vehicle_terminal_yesterday_from_tables(spark, tables_dir):
    return vehicle_terminal_yesterday(_last_day(spark, tables_dir))


def vehicle_day_period_from_tables(spark, tables_dir):
    return vehicle_day_period(_fact(spark, tables_dir))


def vehicle_month_to_date_from_tables(spark, tables_dir):
    return vehicle_month_to_date(sales_fact_from_tables(spark, tables_dir, start=f"{PERIOD_END[:7]}-01"))


def vehicle_yesterday_from_tables(spark, tables_dir):
    return vehicle_yesterday(_last_day(spark, tables_dir))


def vehicle_count_yesterday_from_tables(spark, tables_dir):
    return vehicle_count_yesterday(_last_day(spark, tables_dir))


def long_shifts_from_tables(spark, tables_dir):
    return long_shifts(_last_day(spark, tables_dir))


def long_shifts_running_from_tables(spark, tables_dir):
    return long_shifts_running(_last_day(spark, tables_dir))


def vehicle_day_from_tables(spark, tables_dir):
    return vehicle_day(_fact(spark, tables_dir))


def vehicle_day_all_from_tables(spark, tables_dir):
    return vehicle_day_all(_fact(spark, tables_dir))


def vehicle_day_totals_from_tables(spark, tables_dir):
    return vehicle_day_totals(_fact(spark, tables_dir))


def daily_all_from_tables(spark, tables_dir):
    return daily_all(_fact(spark, tables_dir))


def daily_utilisation_from_tables(spark, tables_dir):
    return daily_utilisation(_fact(spark, tables_dir))


def daily_long_shift_vehicles_from_tables(spark, tables_dir):
    return daily_long_shift_vehicles(_fact(spark, tables_dir))


def daily_active_vehicles_from_tables(spark, tables_dir):
    return daily_active_vehicles(_fact(spark, tables_dir))


def daily_totals_from_tables(spark, tables_dir):
    return daily_totals(_fact(spark, tables_dir))


def daily_totals_as_known_from_tables(spark, tables_dir):
    return daily_totals_as_known(sales_fact(load_sales_tables(spark, tables_dir), more_columns=["received_at"]))


def daily_visits_approx_from_tables(spark, tables_dir):
    return daily_visits_approx(_fact(spark, tables_dir))


def daily_scorecard_from_tables(spark, tables_dir):
    return daily_scorecard(_fact(spark, tables_dir))


def daily_sales_by_size_from_tables(spark, tables_dir):
    return daily_sales_by_size(_fact(spark, tables_dir))


def route_month_from_tables(spark, tables_dir):
    return route_month(_fact(spark, tables_dir))


def driver_day_from_tables(spark, tables_dir):
    return driver_day(sales_fact(load_sales_tables(spark, tables_dir), more_columns=["driver_id"]))


def terminal_yesterday_from_tables(spark, tables_dir):
    return terminal_yesterday(_last_day(spark, tables_dir))


def sale_sold_by_size_from_tables(spark, tables_dir):
    return sale_sold_by_size(load_table(spark, tables_dir, "sale_detail"),
                             load_table(spark, tables_dir, "product"))


def sale_exchanged_by_size_from_tables(spark, tables_dir):
    return sale_exchanged_by_size(load_table(spark, tables_dir, "sale_refill_exchange"),
                                  load_table(spark, tables_dir, "product"))


def sales_without_lines_from_tables(spark, tables_dir):
    return sales_without_lines(load_sales_tables(spark, tables_dir))


def sales_dropped_by_joins_from_tables(spark, tables_dir):
    return sales_dropped_by_joins(load_sales_tables(spark, tables_dir))


def trip_loading_terminals_from_tables(spark, tables_dir):
    return trip_loading_terminals(load_table(spark, tables_dir, "trip_planning"),
                                  load_table(spark, tables_dir, "stock_movement"),
                                  load_table(spark, tables_dir, "terminal"))


def vehicle_rule_flags_from_tables(spark, tables_dir):
    return vehicle_rule_flags(load_table(spark, tables_dir, "vehicle"))


def driver_names_from_tables(spark, tables_dir):
    return driver_names(load_table(spark, tables_dir, "staff"))
