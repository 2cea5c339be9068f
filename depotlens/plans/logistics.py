"""Where deliveries come from and go to: trips, terminals and customers.

These reports count each sale once, whereas the sales fact repeats the sales
of a trip that loaded twice. They therefore start from ``sales_once``, a row per
sale, and add terminals where needed from the loadings of its trip.
"""

from __future__ import annotations

from datetime import date as date_type

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.functions.expressions import row_total
from depotlens.functions.places import distance_km, known_place
from depotlens.operators.relational import UNIT_COLUMNS
from depotlens.plans.sales import AS_OF, LOADING, PERIOD_END, PERIOD_START, loading_terminals, sales_fact, terminal_day
from depotlens.sources.tables import load_sales_tables

FORECAST_CUTOFF = "2021-06-02"
FORECAST_DAYS = 28
# Days whose mean may be a terminal's level, and how many days' worth of the
# level each weekday's own mean is mixed with.
LEVEL_DAYS = (28, 56, 153)
WEEKDAY_PRIOR = 50
# Customers are alike if they bought on about as many days of so many past ones.
# Each group's share of returning customers is mixed with as many average ones.
RETURN_HISTORY_DAYS = 125
RETURN_PRIOR = 20


def sales_once(tables: dict[str, DataFrame], start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """The sales fact with one row per sale, ``units`` being the sum of its refills and outrights.

    Of several loading terminals it names the one with the lowest id.
    """
    return sales_fact(tables, start, end, one_terminal_per_trip=True).withColumn("units", row_total(UNIT_COLUMNS))


def trip_distance(tables: dict[str, DataFrame]) -> DataFrame:
    """Per trip: the way from its terminal through its sales in order of time, and units sold per kilometre.

    Places that are not known are left out. A trip with fewer than two known
    ones has no distance.
    """
    sales = sales_once(tables)
    here, start = known_place(F.col("cust_lat"), F.col("cust_lon")), known_place(F.col("con_lat"), F.col("con_lon"))
    earlier = Window.partitionBy("trip_id").orderBy("trans_time", "sale_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last(F.when(here, F.struct(F.col("cust_lat").alias("lat"), F.col("cust_lon").alias("lon"))), ignorenulls=True)
                        .over(earlier), F.when(start, F.struct(F.col("con_lat").alias("lat"), F.col("con_lon").alias("lon"))))
    legs = sales.withColumns({"here": here, "before": before}).withColumn(
        "leg", F.when(F.col("here"), distance_km(F.col("before.lat"), F.col("before.lon"), F.col("cust_lat"), F.col("cust_lon"))))
    trips = legs.groupBy("trip_id", "vreg_no").agg(
        F.count("*").alias("visits"), F.count_if("here").alias("located_visits"), F.sum("units").alias("total_sales"),
        F.sum("leg").alias("distance_km"))
    return trips.withColumn("units_per_km", F.try_divide("total_sales", "distance_km"))


def terminal_places(terminal: DataFrame) -> DataFrame:
    """Each terminal's ``lat`` and ``lon``, both missing where its place is not known."""
    place = known_place(F.col("latitude"), F.col("longitude"))
    return terminal.select("terminal_id", F.when(place, F.col("latitude")).alias("lat"), F.when(place, F.col("longitude")).alias("lon"))


def with_nearest_terminal(df: DataFrame, places: DataFrame, lat: Column, lon: Column) -> DataFrame:
    """Add ``nearest``: distance, id and place of the terminal nearest to ``lat`` and ``lon``, the lowest id on a tie.

    The terminals, a short fixed list, are compared within each row. ``nearest``
    is missing where a coordinate is.
    """
    listed = places.filter("lat is not null").agg(F.collect_list(F.struct("lat", "lon", "terminal_id"))).scalar()
    nearest = F.array_min(F.transform("terminals", lambda t: F.struct(
        distance_km(lat, lon, t["lat"], t["lon"]).alias("km"), t["terminal_id"].alias("id"), t["lat"].alias("lat"), t["lon"].alias("lon"))))
    return df.withColumn("terminals", listed).withColumn("nearest", F.when(lat.isNotNull() & lon.isNotNull(), nearest)).drop("terminals")


def terminal_catchment(tables: dict[str, DataFrame]) -> DataFrame:
    """Per customer and terminal that supplied them: visits, units and distance, and the nearest terminal of all.

    Places that are not known have no distance, and such a terminal is never the nearest.
    """
    terminals = terminal_places(tables["terminal"])
    loads = loading_terminals(tables["stock_movement"], tables["terminal"]).select("trip_id", "terminal_id", "terminal_name").distinct()
    sales = sales_once(tables).select("trip_id", "customer_id", "cust_lat", "cust_lon", "units")
    supplied = sales.join(loads, "trip_id").groupBy("customer_id", "terminal_id", "terminal_name", "cust_lat", "cust_lon").agg(
        F.count("*").alias("visits"), F.sum("units").alias("total_sales"))
    there = known_place(F.col("cust_lat"), F.col("cust_lon"))
    lat, lon = F.when(there, F.col("cust_lat")), F.when(there, F.col("cust_lon"))
    out = with_nearest_terminal(supplied.join(terminals, "terminal_id"), terminals, lat, lon)
    return out.select("customer_id", "terminal_id", "terminal_name", "visits", "total_sales",
                      distance_km(lat, lon, F.col("lat"), F.col("lon")).alias("distance_km"),
                      F.col("nearest.id").alias("nearest_terminal_id"), F.col("nearest.km").alias("nearest_km"))


def terminal_utilisation(tables: dict[str, DataFrame], start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per terminal and loading date: loadings, vehicles loaded, and what those trips sold on any date.

    A trip that loaded twice on one day counts its sales once. Loadings
    without a time share a row per terminal.
    """
    day = F.col("moved_at").cast("date")
    of_period = day.isNull() | day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    moves = tables["stock_movement"].filter((F.col("movement_type") == LOADING) & of_period)
    loads = moves.groupBy(F.col("from_terminal_id").alias("terminal_id"), day.alias("load_date"), "trip_id").agg(F.count("*").alias("loadings"))
    sold = sales_once(tables, start, end).groupBy("trip_id").agg(F.count("*").alias("visits"), F.sum("units").alias("units"))
    trips = loads.join(tables["trip_planning"].select("trip_id", "vehicle_id"), "trip_id", "left").join(sold, "trip_id", "left")
    days = trips.groupBy("terminal_id", "load_date").agg(
        F.sum("loadings").alias("loadings"), F.count_distinct("vehicle_id").alias("vehicles_loaded"),
        F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"), F.coalesce(F.sum("units"), F.lit(0)).alias("total_sales"))
    return days.join(tables["terminal"].select("terminal_id", "terminal_name"), "terminal_id").select(
        "terminal_id", "terminal_name", "load_date", "loadings", "vehicles_loaded", "visits", "total_sales")


def customer_visit_frequency(tables: dict[str, DataFrame], as_of: str = AS_OF) -> DataFrame:
    """Per customer: visits, days with a visit, the mean and longest gap between these, and days since the last.

    Sales are first added up by day, so that a customer with many of them
    leaves at most a row per day to put in order.
    """
    days = sales_once(tables).groupBy("customer_id", "customer_name", "sale_date").agg(F.count("*").alias("visits"))
    before = F.lag("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    gaps = days.withColumn("gap", F.date_diff("sale_date", before))
    return gaps.groupBy("customer_id", "customer_name").agg(
        F.sum("visits").alias("visits"), F.count("*").alias("visit_days"), F.min("sale_date").alias("first_visit"),
        F.max("sale_date").alias("last_visit"), F.avg("gap").alias("mean_gap_days"), F.max("gap").alias("longest_gap_days"),
        F.date_diff(F.lit(as_of).cast("date"), F.max("sale_date")).alias("days_since_last"))


def customer_cylinder_balance(tables: dict[str, DataFrame]) -> DataFrame:
    """Per customer and cylinder size: sold, returned, the balance of the two, and when it was lowest.

    A refill takes an empty cylinder back. The running balance is taken within
    each day, then over the days, so that no task orders all sales of a
    customer. It may fall below 0: then more came back than had been sold.
    """
    sizes = F.array(*[F.struct(F.lit(size).alias("size"), F.col(f"refill_{size.lower()}").cast("long").alias("refill"),
                               F.col(f"outright_{size.lower()}").cast("long").alias("gain")) for size in ("6KG", "13KG", "50KG")])
    sales = sales_once(tables).select("customer_id", "sale_date", "trans_time", "sale_id", F.inline(sizes))
    keys = ["customer_id", "size"]
    so_far = Window.partitionBy(*keys, "sale_date").orderBy("trans_time", "sale_id").rowsBetween(Window.unboundedPreceding, 0)
    days = sales.withColumn("level", F.sum("gain").over(so_far)).groupBy(*keys, "sale_date").agg(
        F.sum("refill").alias("refill"), F.sum("gain").alias("gain"), F.min(F.struct("level", "trans_time")).alias("low"))
    earlier = Window.partitionBy(*keys).orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("gain").over(earlier), F.lit(0))
    days = days.withColumn("low", F.struct((before + F.col("low.level")).alias("level"), F.col("low.trans_time").alias("at")))
    return days.groupBy(*keys).agg(
        F.sum(F.col("refill") + F.col("gain")).alias("sold"), F.sum("refill").alias("returned"), F.sum("gain").alias("balance"),
        F.min("low").alias("low")).select(*keys, "sold", "returned", "balance", F.col("low.level").alias("lowest_balance"),
                                          F.col("low.at").alias("lowest_at"))


def customer_return_forecast(fact: DataFrame, cutoff: str = FORECAST_CUTOFF, ahead: int = FORECAST_DAYS) -> DataFrame:
    """Each customer's chance of buying within ``ahead`` days after ``cutoff``, and whether they did.

    Customers are grouped by how many days they bought on and by whether that was
    lately. The chance is the share of each group's customers who came back
    when the same was asked ``ahead`` days before the cut-off. Small groups are
    drawn towards ``baseline``, the share of all customers who bought in the last
    ``ahead`` days. Sales after the cut-off only decide ``bought``.
    """
    date, last = F.col("sale_date"), F.lit(cutoff).cast("date")
    within = lambda until, days: (date <= until) & (date > F.date_sub(until, days))
    before = F.date_sub(last, ahead)

    def group(until: Column) -> Column:
        """Half powers of two of the number of days with a sale, and whether one was lately.

        Customers who last bought before the history are taken as those with one day,
        as at the earlier date there is none before it to learn from.
        """
        days = F.greatest(F.count_if(within(until, RETURN_HISTORY_DAYS)), F.lit(1))
        return F.struct(F.floor(2 * F.log2(days + 1)).alias("days"), (F.count_if(within(until, ahead)) > 0).alias("lately"))

    customers = fact.select("customer_id", "sale_date").distinct().groupBy("customer_id").agg(
        F.min(date).alias("first"), F.coalesce(F.bool_or((date > last) & (date <= F.date_add(last, ahead))), F.lit(False)).alias("bought"),
        (F.count_if(within(last, ahead)) > 0).alias("came_back"), group(before).alias("then"), group(last).alias("now"))
    customers = customers.filter(F.col("first") <= last)
    baseline = customers.agg(F.avg(F.col("came_back").cast("int"))).scalar()
    groups = customers.filter(F.col("first") <= before).groupBy(F.col("then").alias("now")).agg(
        F.count("*").alias("known"), F.count_if("came_back").alias("returned"))
    # There are at most 28 groups: 14 numbers of days, lately or not.
    rows = customers.join(F.broadcast(groups), "now", "left").fillna(0, ["known", "returned"]).withColumn("baseline", baseline)
    return rows.select("customer_id", "bought", "baseline", (
        (F.col("returned") + RETURN_PRIOR * F.col("baseline")) / (F.col("known") + RETURN_PRIOR)).alias("chance"))


def terminal_forecast(days: DataFrame, start: str = PERIOD_START, cutoff: str = FORECAST_CUTOFF, ahead: int = FORECAST_DAYS) -> DataFrame:
    """Forecast units per terminal and date for the days after ``cutoff``, beside what was sold.

    ``days`` has ``terminal_name``, ``sale_date`` and ``total_sales``; dates
    without a row sold nothing. Each terminal's level is the mean of its last
    weeks or months. Which of ``LEVEL_DAYS`` is decided by how well each would have
    foretold the last ``ahead`` days before the cut-off. The level is then scaled
    by the terminal's usual share of that weekday. All of this is one aggregate by
    terminal, so every one is fitted in parallel. ``baseline`` is the mean of all
    days up to the cut-off.
    """
    date, units, last = F.col("sale_date"), F.col("total_sales"), F.lit(cutoff).cast("date")
    past = date.between(F.lit(start).cast("date"), last)
    first = date_type.fromisoformat(start)
    length = (date_type.fromisoformat(cutoff) - first).days + 1
    weekdays = [len(range((k - first.weekday()) % 7, length, 7)) for k in range(7)]
    total = lambda condition, value=units: F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("double")
    tested = past & (date > F.date_sub(last, ahead))

    def level(number: int, back: int):
        """Mean of so many days that end ``back`` days before the cut-off, or of all there are."""
        until = F.date_sub(last, back)
        return total(past & (date <= until) & (date > F.date_sub(until, number))) / max(1, min(number, length - back))

    # The sum of squared errors of a constant forecast, from the sums of values and of their squares.
    squares, sums = total(tested, units.cast("double") * units), total(tested)
    error = lambda value: squares - 2 * value * sums + ahead * value * value
    best = F.array_min(F.array(*[F.struct(error(level(n, ahead)).alias("error"), level(n, 0).alias("level")) for n in LEVEL_DAYS]))
    fitted = days.groupBy("terminal_name").agg(
        (total(past) / length).alias("baseline"), best["level"].alias("level"), F.count_if(past).alias("known"),
        F.array(*[(total(past & (F.weekday("sale_date") == k)) + WEEKDAY_PRIOR * total(past) / length) / (weekdays[k] + WEEKDAY_PRIOR)
                  for k in range(7)]).alias("usual"),
        F.map_from_entries(F.collect_list(F.when((date > last) & (date <= F.date_add(last, ahead)), F.struct(date, units)))).alias("sold"))
    dates = F.sequence(F.date_add(last, 1), F.date_add(last, ahead))
    rows = fitted.filter("known > 0").withColumn("sale_date", F.explode(dates))
    share = F.coalesce(F.try_divide(F.get("usual", F.weekday("sale_date")), F.col("baseline")), F.lit(1.0))
    return rows.select("terminal_name", "sale_date", F.coalesce(F.try_element_at("sold", "sale_date"), F.lit(0)).alias("actual"),
                       "baseline", (F.col("level") * share).alias("forecast"))


# --- entry points over a folder of tables ----------------------------------------

def trip_distance_from_tables(spark, tables_dir):
    return trip_distance(load_sales_tables(spark, tables_dir))


def terminal_catchment_from_tables(spark, tables_dir):
    return terminal_catchment(load_sales_tables(spark, tables_dir))


def terminal_utilisation_from_tables(spark, tables_dir):
    return terminal_utilisation(load_sales_tables(spark, tables_dir))


def customer_visit_frequency_from_tables(spark, tables_dir):
    return customer_visit_frequency(load_sales_tables(spark, tables_dir))


def customer_cylinder_balance_from_tables(spark, tables_dir):
    return customer_cylinder_balance(load_sales_tables(spark, tables_dir))


def customer_return_forecast_from_tables(spark, tables_dir):
    return customer_return_forecast(sales_fact(load_sales_tables(spark, tables_dir)))


def terminal_forecast_from_tables(spark, tables_dir):
    return terminal_forecast(terminal_day(sales_fact(load_sales_tables(spark, tables_dir))))
