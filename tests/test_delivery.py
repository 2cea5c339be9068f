"""Trip plans over made-up customers, checked against plain sorting and every possible turn."""

import itertools
import math
import random
from collections import defaultdict

import pytest

from depotlens.plans import delivery
from depotlens.sources import schemas

FREQUENCY = "customer_id long, mean_gap_days double, days_since_last int"


def km(a, b):
    lat, other = math.radians(a[0]), math.radians(b[0])
    chord = math.sin((lat - other) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(chord))


def length(way):
    return sum(itertools.starmap(km, itertools.pairwise(way)))


def bearing(a, b):
    lat, other, turn = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    north = math.cos(lat) * math.sin(other) - math.sin(lat) * math.cos(other) * math.cos(turn)
    return math.degrees(math.atan2(math.sin(turn) * math.cos(other), north)) % 360


def due(spark, places, terminals, frequency=None):
    outlets = [(k, 1, "Shop", None, None, *place, "North", "Highlands") for k, place in places.items()]
    return delivery.due_customers(
        spark.createDataFrame(frequency or [(k, 2.0, 2) for k in places], FREQUENCY), spark.createDataFrame(outlets, schemas.OUTLET),
        spark.createDataFrame([(k, f"T{k}", *place) for k, place in terminals.items()], schemas.TERMINAL))


def test_only_overdue_customers_from_the_nearest_terminal(spark):
    places = {1: (0.0, 1.0), 2: (0.0, 1.0), 3: (0.0, 1.0), 4: (0.0, 0.0), 5: (None, 1.0), 6: (0.0, 4.0)}
    frequency = [(1, 3.0, 3), (2, 3.1, 3), (3, None, 90), (4, 1.0, 2), (5, 1.0, 2), (6, 1.0, 2)]
    # Terminals 7 and 8 are equally far from customer 1; terminal 2 has no known place.
    found = delivery.plan_trips(due(spark, places, {8: (0.0, 2.0), 7: (0.0, 0.001 - 0.001 + 2.0), 2: (0.0, 0.0)}, frequency))
    rows = {r.customer_id: tuple(r)[1:] for r in found.collect()}
    assert rows.keys() == {1, 4, 5, 6} and rows[4] == rows[5] == (None,) * 4
    assert rows[1][:2] == rows[6][:2] == (7, 1) and {rows[1][2], rows[6][2]} == {1, 2}


def test_without_known_terminals_nobody_has_a_trip(spark):
    assert [tuple(r) for r in delivery.plan_trips(due(spark, {1: (1.0, 1.0)}, {2: (None, None)})).collect()] == [(1, None, None, None, None)]


def test_trips_are_few_and_no_turn_shortens_them(spark):
    draw = random.Random(3)
    places = {k: (draw.uniform(-2, 2), draw.uniform(-2, 2)) for k in range(1, 131)}
    places |= {k: places[1] for k in range(131, 136)} | {136: (0.5, 0.5)}
    terminals = {1: (0.5, 0.5), 2: (-1.0, -1.0)}
    trips, owned = defaultdict(dict), defaultdict(list)
    for r in delivery.plan_trips(due(spark, places, terminals)).collect():
        assert km(terminals[r.terminal_id], places[r.customer_id]) == pytest.approx(min(km(t, places[r.customer_id]) for t in terminals.values()))
        trips[r.terminal_id, r.trip_number][r.stop_number] = r
        owned[r.terminal_id].append(r.customer_id)
    assert sorted(sum(owned.values(), [])) == sorted(places)
    for terminal, customers in owned.items():
        numbers = sorted(number for t, number in trips if t == terminal)
        assert numbers == list(range(1, math.ceil(len(customers) / 20) + 1))
        start, total = terminals[terminal], 0
        for number in numbers:
            stops = trips[terminal, number]
            assert sorted(stops) == list(range(1, len(stops) + 1)) and len(stops) <= 20
            way = [start] + [places[stops[k].customer_id] for k in sorted(stops)]
            assert [stops[k].leg_km for k in sorted(stops)] == pytest.approx(list(itertools.starmap(km, itertools.pairwise(way))), abs=1e-6)
            for a, b in itertools.combinations(range(1, len(way) + 1), 2):
                assert length(way[:a] + way[a:b][::-1] + way[b:]) > length(way) - 0.001
            total += length(way)
        swept = sorted(customers, key=lambda k: (bearing(start, places[k]), k))
        assert total <= sum(length([start] + [places[k] for k in swept[n:n + 20]]) for n in range(0, len(swept), 20)) + 1e-6
