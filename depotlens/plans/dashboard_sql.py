"""Reference SQL (DuckDB dialect) stating what each dashboard dataset
returns, over a view named ``dashboard_sale``."""

from depotlens.plans.sales_sql import _half_even

_UNITS = "refill_6kg + refill_13kg + refill_50kg + outright_6kg + outright_13kg + outright_50kg"


def _strict_sum(expr: str) -> str:
    """Sum that is NULL when any input is NULL, 0 over no rows."""
    return f"CASE WHEN count(*) FILTER (WHERE ({expr}) IS NULL) = 0 THEN CAST(coalesce(sum({expr}), 0) AS BIGINT) END"


DASHBOARD_KPIS = f"""
SELECT customer_rows,
  CAST({_half_even('total * 100', 'customer_rows')} AS DOUBLE) / 100 AS drop_size,
  CASE WHEN drop_size BETWEEN 10 AND 20 THEN 'danger' WHEN drop_size BETWEEN 25 AND 30 THEN 'warning'
       WHEN drop_size BETWEEN 40 AND 50 THEN 'success' END AS drop_size_band,
  refills, outrights
FROM (SELECT count(*) AS customer_rows, {_strict_sum('total_sales')} AS total,
        {_strict_sum('refill_6kg + refill_13kg + refill_50kg')} AS refills,
        {_strict_sum('outright_6kg + outright_13kg + outright_50kg')} AS outrights
      FROM dashboard_sale)"""

AREA_SALES = f"""
SELECT * FROM (SELECT sales_area, {_strict_sum(_UNITS)} AS units FROM dashboard_sale GROUP BY sales_area)
WHERE units > 3000"""

TOP_AREA_SHARE = f"""
SELECT sales_area, units, units / sum(units) OVER () AS share FROM (
  SELECT sales_area, {_strict_sum(_UNITS)} AS units FROM dashboard_sale GROUP BY sales_area)
WHERE units > 5000"""

TRUCK_SALES = f"""
SELECT vreg_no, sales, 'VRegNo ' || vreg_no || ' TotalSales: ' || CAST(sales AS VARCHAR) AS label FROM (
  SELECT vreg_no, {_strict_sum('total_sales')} AS sales FROM dashboard_sale GROUP BY vreg_no)
WHERE sales > 3000"""

CUSTOMER_SALES = f"""
SELECT customer_code, sales, 'CustomerCode ' || customer_code || ' TotalSales: ' || CAST(sales AS VARCHAR) AS label
FROM (SELECT customer_code, {_strict_sum(_UNITS)} AS sales FROM dashboard_sale GROUP BY customer_code)
WHERE sales > 280"""

BROWSE_SALES = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_code, sales_area, vreg_no,
           refill_6kg, refill_13kg, refill_50kg, outright_6kg, outright_13kg, outright_50kg) AS row_number,
         customer_code, sales_area, vreg_no, total_sales, refill_6kg, refill_13kg, refill_50kg,
         outright_6kg, outright_13kg, outright_50kg
  FROM dashboard_sale
  WHERE refill_13kg BETWEEN 1 AND 5 AND lower(sales_area) LIKE '%mill%')
WHERE row_number BETWEEN 26 AND 50"""

AREA_HEATMAP = """
SELECT sales_area, total_sales, grouping(sales_area) = 1 AS all_areas, grouping(total_sales) = 1 AS all_totals,
  count(*) AS rows
FROM dashboard_sale GROUP BY CUBE (sales_area, total_sales)"""

_SKU_COLUMNS = ("refill_6kg", "refill_13kg", "refill_50kg", "outright_6kg", "outright_13kg", "outright_50kg")


def _pair(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
            f"AND min({a}) FILTER (WHERE {both}) < max({a}) FILTER (WHERE {both}) "
            f"AND min({b}) FILTER (WHERE {both}) < max({b}) FILTER (WHERE {both}) "
            f"THEN corr({b}, {a}) END AS correlation, "
            f"count(*) FILTER (WHERE {both}) AS pairs FROM dashboard_sale")


SKU_CORRELATION = "\nUNION ALL\n".join(
    _pair(a, b) for i, a in enumerate(_SKU_COLUMNS) for b in _SKU_COLUMNS[i + 1:])

DASHBOARD_SALES_LOAD = """
SELECT customer_code, sales_area, vreg_no, total_sales, refill_6kg, refill_13kg, refill_50kg,
  outright_6kg, outright_13kg, outright_50kg
FROM dashboard_sale"""

DASHBOARD_PIVOT = """
SELECT sales_area, vreg_no, grouping(sales_area) = 1 AS all_areas, grouping(vreg_no) = 1 AS all_vehicles,
  count(*) AS rows, count(DISTINCT total_sales) AS unique_values, sum(total_sales)::BIGINT AS total, avg(total_sales) AS average,
  quantile_cont(total_sales, 0.5) AS median, min(total_sales) AS minimum, max(total_sales) AS maximum,
  var_samp(total_sales) AS variance, sum(total_sales) / nullif((SELECT sum(total_sales) FROM dashboard_sale), 0) AS share
FROM dashboard_sale GROUP BY CUBE (sales_area, vreg_no)"""
