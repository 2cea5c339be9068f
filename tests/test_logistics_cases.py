"""Hand-worked logistics reports over the small made-up sales database."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from depotlens.functions.places import distance_km, known_place
from depotlens.plans import logistics
from depotlens.sources import schemas
from tests.conftest import tables
from tests.sales_cases import sales_tables

D, DEGREE = dt.date, math.pi * 6371 / 180


def replaced(spark, name, rows):
    return {**sales_tables(spark), name: spark.createDataFrame(rows, schemas.TABLES[name])}


def outlets(first, second):
    return [(1, 10, "Shop", None, None, *first, "North", "Highlands"), (2, 11, "Shop", None, None, *second, "South", "Lakeside")]


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_distances(spark):
    places = [(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0), (90.0, 0.0, -90.0, 50.0), (0.0, 179.5, 0.0, -179.5), (None, 1.0, 1.0, 1.0)]
    found = spark.createDataFrame(places, "a double, b double, c double, d double").select(distance_km(*map(F.col, "abcd")), known_place(F.col("a"), F.col("b")))
    assert [r[0] for r in found.collect()] == [pytest.approx(DEGREE), 0, pytest.approx(180 * DEGREE), pytest.approx(DEGREE), None]
    assert [r[1] for r in found.collect()] == [False, True, True, True, False]


def test_trip_goes_from_terminal_through_known_places(spark):
    # Terminals T1 at (1, 2) and T2 at (3, 4); trip 3 loads at both, trips 2 and 4 at none.
    found = by_key(logistics.trip_distance(replaced(spark, "outlet", outlets((1.0, 2.0), (2.0, 2.0)))), "trip_id")
    assert {k[0]: (r.visits, r.located_visits, r.total_sales) for k, r in found.items()} == {1: (2, 2, 5), 2: (1, 1, 2), 3: (1, 1, 5), 4: (1, 1, 1)}
    assert found[1,].distance_km == pytest.approx(DEGREE) == found[3,].distance_km
    assert found[1,].units_per_km == pytest.approx(5 / DEGREE)
    assert found[2,].distance_km is None and found[4,].units_per_km is None
    found = by_key(logistics.trip_distance(replaced(spark, "outlet", outlets((0.0, 0.0), (1.0, 2.0)))), "trip_id")
    assert (found[1,].located_visits, found[1,].distance_km, found[1,].units_per_km) == (1, 0, None)


def test_nearest_terminal_may_be_another(spark):
    found = by_key(logistics.terminal_catchment(replaced(spark, "outlet", outlets((2.0, 3.0), (None, 3.0)))), "customer_id", "terminal_id")
    assert {k: (r.visits, r.total_sales) for k, r in found.items()} == {(1, 101): (1, 4), (2, 101): (2, 6), (2, 102): (1, 5)}
    assert found[2, 101].distance_km is found[2, 101].nearest_km is found[2, 101].nearest_terminal_id is None
    # A tie goes to the lower id; an unknown terminal is never the nearest.
    tie = {**replaced(spark, "outlet", outlets((2.0, 3.0), (1.0, 1.0))), "terminal": spark.createDataFrame(
        [(101, "T1", 0.0, 0.0), (102, "T2", 2.0, 4.0), (100, "T0", 2.0, 2.0)], schemas.TABLES["terminal"])}
    found = by_key(logistics.terminal_catchment(tie), "customer_id", "terminal_id")
    assert found[1, 101].nearest_terminal_id == 100 and found[1, 101].distance_km is None
    assert found[2, 102].nearest_km < found[2, 102].distance_km


def test_trip_loaded_twice_sells_once(spark):
    at = lambda d: dt.datetime(2021, 1, d, 6)
    moves = [(1, 1, 101, 1, at(4)), (2, 1, 101, 1, at(4)), (3, 3, 101, 1, at(4)), (4, 3, 102, 1, None), (5, 99, 102, 1, None),
             (6, 1, 101, 2, at(4)), (7, 1, 101, 1, at(4).replace(year=2020)), (8, 1, 999, 1, at(4))]
    found = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in logistics.terminal_utilisation(replaced(spark, "stock_movement", moves)).collect())
    assert found == [(101, D(2021, 1, 4), 3, 1, 3, 10), (102, None, 2, 1, 1, 5)]


def test_gaps_between_visit_days(spark):
    found = by_key(logistics.customer_visit_frequency(sales_tables(spark)), "customer_id")
    assert tuple(found[1,])[2:] == (3, 2, D(2021, 1, 4), D(2021, 1, 6), 2.0, 2, 176)
    assert tuple(found[2,])[2:] == (2, 2, D(2021, 1, 4), D(2021, 1, 5), 1.0, 1, 177)


def days(spark, units):
    """Made-up terminal days: A steady, B growing, a nameless one with a weekly rhythm, and C with later sales only."""
    first = D(2021, 1, 1)
    rows = [(name, first + dt.timedelta(k), value(k)) for name, value in units.items() for k in range(181)]
    rows = [r for r in rows if r[2] is not None]
    return spark.createDataFrame(rows, "terminal_name string, sale_date date, total_sales long")


def test_forecast_uses_the_past_only_and_beats_the_baseline(spark):
    units = {"A": lambda k: 50, "B": lambda k: 10 + 2 * k, None: lambda k: 70 if k % 7 == 3 else None, "C": lambda k: 5 if k > 160 else None}
    found = by_key(logistics.terminal_forecast(days(spark, units)), "terminal_name", "sale_date")
    assert len(found) == 3 * 28 and {k[0] for k in found} == {"A", "B", None}
    assert all(r.forecast == pytest.approx(50) and r.actual == 50 for k, r in found.items() if k[0] == "A")
    error = lambda name: sum((r[name] - r.actual) ** 2 for r in found.values())
    assert error("forecast") < 0.5 * error("baseline")
    changed = {name: (lambda k, f=f: 999 if k > 152 else f(k)) for name, f in units.items() if name != "C"}
    later = by_key(logistics.terminal_forecast(days(spark, changed)), "terminal_name", "sale_date")
    assert {k: r.forecast for k, r in later.items()} == {k: r.forecast for k, r in found.items()}
    assert all(r.actual == 999 for r in later.values())


def test_cylinder_balance_falls_when_more_comes_back_than_is_sold(spark):
    found = by_key(logistics.customer_cylinder_balance(sales_tables(spark)), "customer_id", "size")
    assert len(found) == 6
    first, second = dt.datetime(2021, 1, 4, 8), dt.datetime(2021, 1, 4, 9)
    assert tuple(found[1, "6KG"])[2:] == (6, 5, 1, 0, second)
    assert tuple(found[1, "13KG"])[2:] == (1, 0, 1, 1, first)
    assert tuple(found[1, "50KG"])[2:] == (0, 0, 0, 0, first)
    assert tuple(found[2, "13KG"])[2:] == (5, 0, 5, 0, dt.datetime(2021, 1, 4, 14))


def test_cylinder_balance_matches_a_plain_running_sum(spark):
    """Made-up sales of one day and the next, some returning more than they sell."""
    amounts = [(2, 1), (1, 4), (1, 1), (5, 2), (1, 9), (3, 0)]
    times = [dt.datetime(2021, 2, 1 + k // 3, 8 + k) for k in range(6)]
    tables = {**replaced(spark, "sale_order", [(k, 1, 1, time, None, time) for k, time in enumerate(times)]),
              "sale_detail": spark.createDataFrame([(k, 60, sold, None) for k, (sold, _) in enumerate(amounts)], schemas.TABLES["sale_detail"]),
              "sale_refill_exchange": spark.createDataFrame([(k, 60, back) for k, (_, back) in enumerate(amounts)], schemas.TABLES["sale_refill_exchange"])}
    levels = [sum(sold - back for sold, back in amounts[: k + 1]) for k in range(6)]
    row = by_key(logistics.customer_cylinder_balance(tables), "customer_id", "size")[1, "6KG"]
    assert tuple(row)[2:] == (13, 17, levels[-1], min(levels), times[levels.index(min(levels))])


def _bought(spark, rows):
    return spark.createDataFrame([(k, D.fromisoformat(d)) for k, d in rows], "customer_id long, sale_date date")


def test_return_chance_rests_on_the_past(spark):
    # Customers 1 to 60 buy every week; 61 to 120 bought once in January, 200 after the cut-off only.
    past = [(k, (D(2021, 1, 6) + dt.timedelta(7 * week)).isoformat()) for k in range(1, 61) for week in range(21)]
    past += [(k, "2021-01-10") for k in range(61, 121)]
    later = [(k, "2021-06-20") for k in range(1, 61)] + [(200, "2021-06-03"), (61, "2021-07-01")]
    found = by_key(logistics.customer_return_forecast(_bought(spark, past + later)), "customer_id")
    assert len(found) == 120 and all(r.baseline == 0.5 and r.bought == (r.customer_id <= 60) for r in found.values())
    assert found[1,].chance == pytest.approx((60 + 10) / 80) and found[61,].chance == pytest.approx(10 / 80)
    alone = by_key(logistics.customer_return_forecast(_bought(spark, past)), "customer_id")
    assert {k: r.chance for k, r in alone.items()} == {k: r.chance for k, r in found.items()}


def test_return_chance_without_history_is_the_baseline(spark):
    found = logistics.customer_return_forecast(_bought(spark, [(1, "2021-06-02"), (1, "2021-06-02")])).collect()
    assert [tuple(r) for r in found] == [(1, False, 1.0, 1.0)]


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_return_forecast_beats_the_baseline(spark, name):
    rows = logistics.customer_return_forecast_from_tables(spark, tables(name)).collect()
    error = lambda column: sum((r[column] - r.bought) ** 2 for r in rows)
    mean = lambda bought: sum(r.chance for r in rows if r.bought == bought) / sum(r.bought == bought for r in rows)
    assert error("chance") < error("baseline") and mean(True) > mean(False)
