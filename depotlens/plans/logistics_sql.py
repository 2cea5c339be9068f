"""Reference SQL (DuckDB dialect) stating what each logistics query returns."""

from depotlens.plans.sales_sql import SALES_FACT_QUERY, TERMINAL_DAY

_UNITS = "refill_6kg + refill_13kg + refill_50kg + outright_6kg + outright_13kg + outright_50kg"
# Each sale once, at the loading terminal with the lowest id.
_SALES = f"""
SELECT * EXCLUDE (copy) FROM (
  SELECT *, {_UNITS} AS units, row_number() OVER (PARTITION BY sale_id ORDER BY terminal_id NULLS LAST) AS copy
  FROM ({SALES_FACT_QUERY})
) WHERE copy = 1"""


def _km(a: str, b: str) -> str:
    """Distance from the straight line between two points of the unit sphere."""
    x = lambda p: f"cos(radians({p}_lat)) * cos(radians({p}_lon))"
    y = lambda p: f"cos(radians({p}_lat)) * sin(radians({p}_lon))"
    z = lambda p: f"sin(radians({p}_lat))"
    line = " + ".join(f"({part(a)} - {part(b)}) ** 2" for part in (x, y, z))
    return f"(12742 * asin(sqrt({line}) / 2))"


TRIP_DISTANCE = f"""
WITH sale AS ({_SALES}), point AS (
  SELECT trip_id, cust_lat AS here_lat, cust_lon AS here_lon, trans_time, sale_id FROM sale
  UNION ALL SELECT DISTINCT trip_id, con_lat, con_lon, NULL::TIMESTAMP, NULL::BIGINT FROM sale
), leg AS (
  SELECT *, lag(here_lat) OVER way AS last_lat, lag(here_lon) OVER way AS last_lon
  FROM point WHERE here_lat IS NOT NULL AND here_lon IS NOT NULL AND (here_lat != 0 OR here_lon != 0)
  WINDOW way AS (PARTITION BY trip_id ORDER BY trans_time NULLS FIRST, sale_id NULLS FIRST)
), way AS (SELECT trip_id, sum({_km("last", "here")}) AS distance_km FROM leg GROUP BY trip_id)
SELECT trip_id, vreg_no, count(*) AS visits, count_if(cust_lat + cust_lon IS NOT NULL AND (cust_lat != 0 OR cust_lon != 0))::BIGINT AS located_visits,
  sum(units)::BIGINT AS total_sales, any_value(distance_km) AS distance_km,
  sum(units) / nullif(any_value(distance_km), 0) AS units_per_km
FROM sale LEFT JOIN way USING (trip_id) GROUP BY trip_id, vreg_no"""

# How far each customer is from each terminal, and which is nearest.
_PLACES = f"""
WITH known AS (
  SELECT terminal_id, latitude AS t_lat, longitude AS t_lon FROM terminal
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude != 0 OR longitude != 0)
), customer_place AS (
  SELECT customer_id, latitude AS c_lat, longitude AS c_lon FROM outlet
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (latitude != 0 OR longitude != 0)
), apart AS (SELECT customer_id, terminal_id, {_km("c", "t")} AS km FROM customer_place, known),
nearest AS (SELECT customer_id, min(km) AS nearest_km, arg_min(terminal_id, (km, terminal_id)) AS nearest_terminal_id FROM apart GROUP BY 1)"""

TERMINAL_CATCHMENT = f"""
{_PLACES}, supplied AS (
  SELECT customer_id, terminal_id, terminal_name, count(*) AS visits, sum(units)::BIGINT AS total_sales
  FROM (SELECT DISTINCT sale_id, customer_id, terminal_id, terminal_name, {_UNITS} AS units FROM ({SALES_FACT_QUERY}))
  WHERE terminal_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, terminal_id, terminal_name, visits, total_sales, km AS distance_km, nearest_terminal_id, nearest_km
FROM supplied LEFT JOIN apart USING (customer_id, terminal_id) LEFT JOIN nearest USING (customer_id)"""

TERMINAL_UTILISATION = f"""
WITH load AS (
  SELECT terminal_id, terminal_name, moved_at::DATE AS load_date, trip_id
  FROM stock_movement JOIN terminal ON terminal_id = from_terminal_id
  WHERE movement_type = 1 AND (moved_at IS NULL OR moved_at::DATE BETWEEN DATE '2021-01-01' AND DATE '2021-06-30')
), sold AS (
  SELECT terminal_id, load_date, count(*) AS visits, sum(units)::BIGINT AS units
  FROM (SELECT DISTINCT terminal_id, load_date, trip_id FROM load) JOIN (SELECT trip_id, units FROM ({_SALES})) USING (trip_id)
  GROUP BY ALL
), loaded AS (
  SELECT terminal_id, terminal_name, load_date, count(*) AS loadings, count(DISTINCT vehicle_id) AS vehicles_loaded
  FROM load LEFT JOIN trip_planning USING (trip_id) GROUP BY ALL
)
SELECT l.*, coalesce(visits, 0) AS visits, coalesce(units, 0) AS total_sales
FROM loaded l LEFT JOIN sold s ON l.terminal_id = s.terminal_id AND l.load_date IS NOT DISTINCT FROM s.load_date"""

CUSTOMER_VISIT_FREQUENCY = f"""
WITH sale AS ({_SALES}), gap AS (
  SELECT customer_id, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
  FROM (SELECT DISTINCT customer_id, sale_date FROM sale)
), gaps AS (SELECT customer_id, avg(gap) AS mean_gap_days, max(gap)::INT AS longest_gap_days FROM gap GROUP BY 1)
SELECT customer_id, customer_name, count(*) AS visits, count(DISTINCT sale_date) AS visit_days,
  min(sale_date) AS first_visit, max(sale_date) AS last_visit, any_value(mean_gap_days) AS mean_gap_days,
  any_value(longest_gap_days) AS longest_gap_days, (DATE '2021-07-01' - max(sale_date))::INT AS days_since_last
FROM sale JOIN gaps USING (customer_id) GROUP BY customer_id, customer_name"""

# What was sold and the baseline; the forecast itself has no one right value.
TERMINAL_FORECAST_ACTUALS = f"""
WITH day AS ({TERMINAL_DAY}), terminals AS (
  SELECT terminal_name, sum(total_sales) / 153.0::DOUBLE AS baseline FROM day WHERE sale_date <= DATE '2021-06-02' GROUP BY 1
)
SELECT t.terminal_name, d::DATE AS sale_date, coalesce(day.total_sales, 0)::BIGINT AS actual, baseline
FROM terminals t CROSS JOIN range(DATE '2021-06-03', DATE '2021-07-01', INTERVAL 1 DAY) x(d)
LEFT JOIN day ON day.sale_date = d AND day.terminal_name IS NOT DISTINCT FROM t.terminal_name"""

DASHBOARD_EXPORT = f"""
SELECT concat('CU', customer_id) AS customer_code, route_name AS sales_area, vreg_no, units::BIGINT AS total_sales,
  refill_6kg, refill_13kg, refill_50kg, outright_6kg, outright_13kg, outright_50kg FROM ({_SALES})"""

_GAINS = " UNION ALL ".join(
    f"SELECT customer_id, '{size}' AS size, trans_time, sale_id, refill_{size.lower()} AS refill, outright_{size.lower()} AS gain FROM sale"
    for size in ("6KG", "13KG", "50KG"))
CUSTOMER_CYLINDER_BALANCE = f"""
WITH sale AS ({_SALES}), level AS (
  SELECT *, sum(gain) OVER (PARTITION BY customer_id, size ORDER BY trans_time, sale_id)::BIGINT AS level FROM ({_GAINS})
), lowest AS (
  SELECT *, min(level) OVER (PARTITION BY customer_id, size) AS lowest_balance FROM level
)
SELECT customer_id, size, sum(refill + gain)::BIGINT AS sold, sum(refill)::BIGINT AS returned, sum(gain)::BIGINT AS balance,
  min(lowest_balance) AS lowest_balance, min(trans_time) FILTER (WHERE level = lowest_balance) AS lowest_at
FROM lowest GROUP BY customer_id, size"""

# Who is due and from where; trips and their order have no one right value.
DUE_CUSTOMERS = f"""
WITH frequency AS ({CUSTOMER_VISIT_FREQUENCY}), place AS ({_PLACES} SELECT * FROM nearest)
SELECT customer_id, nearest_terminal_id AS terminal_id
FROM frequency LEFT JOIN place USING (customer_id) WHERE days_since_last >= mean_gap_days"""

# Who came back and the baseline; the chance itself has no one right value.
CUSTOMER_RETURNS = f"""
WITH customer AS (
  SELECT customer_id, count_if(sale_date BETWEEN DATE '2021-06-03' AND DATE '2021-06-30') > 0 AS bought,
    count_if(sale_date BETWEEN DATE '2021-05-06' AND DATE '2021-06-02') > 0 AS lately
  FROM ({SALES_FACT_QUERY}) GROUP BY 1 HAVING min(sale_date) <= DATE '2021-06-02'
)
SELECT customer_id, bought, avg(lately::INT) OVER () AS baseline FROM customer"""
