"""Declared schemas of the source tables.

Every read states its schema, so a drifting export fails loudly instead of
being re-inferred, and no inference pass is spent on large inputs.
"""

from pyspark.sql import types as T

_L, _S, _D, _I, _B = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SALE_ORDER = _schema(("sale_id", _L), ("trip_id", _L), ("customer_id", _L), ("trans_time", _TS),
                     ("trans_amount", _MONEY), ("received_at", _TS))
SALE_DETAIL = _schema(("sale_id", _L), ("material_code", _L), ("quantity", _L), ("sku_trans_amount", _MONEY))
SALE_REFILL_EXCHANGE = _schema(("sale_id", _L), ("material_code", _L), ("quantity", _L))
PRODUCT = _schema(("material_code", _L), ("size", _S), ("description", _S), ("in_exchange_pool", _B))
STOCK_MOVEMENT = _schema(("movement_id", _L), ("trip_id", _L), ("from_terminal_id", _L), ("movement_type", _I),
                         ("moved_at", _TS))
TERMINAL = _schema(("terminal_id", _L), ("terminal_name", _S), ("latitude", _D), ("longitude", _D))
TRIP_PLANNING = _schema(("trip_id", _L), ("driver_id", _L), ("vehicle_id", _L), ("planned_date", T.DateType()))
STAFF = _schema(("user_id", _L), ("first_name", _S), ("middle_name", _S), ("last_name", _S),
                ("payroll_number", _S), ("phone_number", _S))
VEHICLE = _schema(("vehicle_id", _L), ("vreg_no", _S), ("vehicle_model", _S), ("load_capacity", _I),
                  ("usage_type", _S))
OUTLET = _schema(("customer_id", _L), ("route_id", _L), ("customer_name", _S), ("contact_person", _S),
                 ("contact_number", _S), ("latitude", _D), ("longitude", _D), ("route_name", _S), ("region", _S))
DASHBOARD_SALE = _schema(("customer_code", _S), ("sales_area", _S), ("vreg_no", _S), ("total_sales", _L),
                         ("refill_6kg", _L), ("refill_13kg", _L), ("refill_50kg", _L),
                         ("outright_6kg", _L), ("outright_13kg", _L), ("outright_50kg", _L))
SENSOR_READING = _schema(("site", _S), ("date_time", _TS), ("date", T.DateType()), ("month", _I), ("year", _I),
                         ("temperature1", _D), ("temperature2", _D), ("source_file", _S))

# The columns a logger file carries; the site comes from its folder.
LOGGER_FILE = _schema(("date_time", _TS), ("date", T.DateType()), ("month", _I), ("year", _I),
                      ("temperature1", _D), ("temperature2", _D))

TABLES = {
    "sale_order": SALE_ORDER,
    "sale_detail": SALE_DETAIL,
    "sale_refill_exchange": SALE_REFILL_EXCHANGE,
    "product": PRODUCT,
    "stock_movement": STOCK_MOVEMENT,
    "terminal": TERMINAL,
    "trip_planning": TRIP_PLANNING,
    "staff": STAFF,
    "vehicle": VEHICLE,
    "outlet": OUTLET,
    "dashboard_sale": DASHBOARD_SALE,
    "sensor_reading": SENSOR_READING,
}

SALES_TABLES = ("sale_order", "sale_detail", "sale_refill_exchange", "product", "stock_movement",
                "terminal", "trip_planning", "staff", "vehicle", "outlet")
