"""Reference SQL (DuckDB dialect) stating what each sensor dataset returns,
over a view named ``sensor_reading``."""

from depotlens.plans.sales_sql import _half_even

SITE_INVENTORY = """
SELECT site, count(*) AS readings, count(DISTINCT date) AS days FROM sensor_reading GROUP BY site"""



def _mean2(col: str) -> str:
    """Exact mean of the readings' decimal values, half to even at 2 digits."""
    scaled = f"CAST(sum(CAST({col} AS DECIMAL(38, 10))) * 10000000000 AS HUGEINT)"
    return (f"CASE WHEN count({col}) = count(*) THEN "
            f"CAST({_half_even(scaled, f'count({col}) * 100000000')} AS DOUBLE) / 100 END")


DAILY_MEANS = f"""
SELECT site, CAST(max(month) AS INTEGER) AS month, date,
  {_mean2('temperature1')} AS temperature1, {_mean2('temperature2')} AS temperature2
FROM sensor_reading GROUP BY site, date"""

READING_RANGE = """
SELECT site, min(date_time) AS first_reading, max(date_time) AS last_reading FROM sensor_reading GROUP BY site"""

PROBE_STATS = """
SELECT site, 'temperature1' AS probe, min(temperature1) AS minimum, max(temperature1) AS maximum,
  avg(temperature1) AS mean, stddev_samp(temperature1) AS sd FROM sensor_reading GROUP BY site
UNION ALL
SELECT site, 'temperature2', min(temperature2), max(temperature2), avg(temperature2), stddev_samp(temperature2)
FROM sensor_reading GROUP BY site"""

SITE_COMPARISON = f"""
WITH daily AS ({DAILY_MEANS}),
grid AS (
  SELECT unnest((SELECT list(date ORDER BY date)[1:214] FROM daily
                 WHERE site = (SELECT min(site) FROM daily))) AS date, site
  FROM (SELECT DISTINCT site FROM daily)
)
SELECT g.date, g.site, d.temperature1, d.temperature2
FROM grid g LEFT JOIN daily d ON d.site = g.site AND d.date = g.date"""

TEMPERATURE_SERIES = f"""
WITH daily AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY site ORDER BY date) AS INTEGER) AS day_index
               FROM ({DAILY_MEANS}))
SELECT site, date, 'temperature1' AS series, day_index, temperature1 AS value FROM daily
WHERE date BETWEEN DATE '2021-03-01' AND DATE '2021-09-30'
UNION ALL
SELECT site, date, 'temperature2', day_index, temperature2 FROM daily
WHERE date BETWEEN DATE '2021-03-01' AND DATE '2021-09-30'"""

SENSOR_READINGS_MERGE = """
SELECT site, date_time, date, month, year, temperature1, temperature2 FROM sensor_reading"""

PROBE_GAP = f"""
SELECT site, date, temperature1, temperature2,
  CAST(CAST(temperature2 AS DECIMAL(12, 2)) - CAST(temperature1 AS DECIMAL(12, 2)) AS DOUBLE) AS gap
FROM ({DAILY_MEANS})"""

HOURLY_TEMPERATURES = """
WITH value AS (
  SELECT DISTINCT site, date_time, 1 AS probe, temperature1 AS value FROM sensor_reading
  UNION ALL SELECT DISTINCT site, date_time, 2, temperature2 FROM sensor_reading
)
SELECT site, date_trunc('hour', date_time) AS hour,
  avg(value) FILTER (WHERE probe = 1) AS temperature1, avg(value) FILTER (WHERE probe = 2) AS temperature2,
  count(value) FILTER (WHERE probe = 1) AS values1, count(value) FILTER (WHERE probe = 2) AS values2
FROM value WHERE date_time IS NOT NULL GROUP BY ALL"""

# The next time with a value ends an outage; all times before it that lack one share it.
PROBE_OUTAGES = """
WITH reading AS (
  SELECT site, date_time, unnest(['temperature1', 'temperature2']) AS probe,
    unnest([bool_or(temperature1 IS NOT NULL), bool_or(temperature2 IS NOT NULL)]) AS filled
  FROM sensor_reading WHERE date_time IS NOT NULL GROUP BY site, date_time
), ended AS (
  SELECT *, min(CASE WHEN filled THEN date_time END) OVER (
    PARTITION BY site, probe ORDER BY date_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS resumed_at
  FROM reading
)
SELECT site, probe, min(date_time) AS started_at, resumed_at, count(*) AS missed,
  datediff('microsecond', min(date_time), resumed_at) // 1000000 AS seconds
FROM ended WHERE NOT filled GROUP BY site, probe, resumed_at"""

PROBE_GLITCHES = """
WITH point AS (
  SELECT site, probe, date_time, value, count(*) AS readings
  FROM (SELECT site, date_time, unnest(['temperature1', 'temperature2']) AS probe, unnest([temperature1, temperature2]) AS value
        FROM sensor_reading WHERE date_time IS NOT NULL)
  WHERE value IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT *, median(value) OVER (
    PARTITION BY site, probe ORDER BY date_time, value ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS expected
  FROM point
)
SELECT site, probe, date_time, value, expected, readings FROM judged WHERE abs(value - expected) > 50"""
