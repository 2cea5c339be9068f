"""A small hand-worked sales database (made up for the tests).

V1 is a truck and V2 a virtual vehicle. Trips 1 and 3 use V1, trips 2 and 4
use V2. Trip 1 loads at T1, trip 3 at T1 and T2, trips 2 and 4 have no
loading. Sale 5 has no product line and sale 7 falls after the period.
"""

import datetime as dt
from decimal import Decimal

from depotlens.sources import schemas

TS = dt.datetime


def sales_tables(spark):
    rows = {
        "sale_order": [
            (1, 1, 1, TS(2021, 1, 4, 8), Decimal("10.00"), TS(2021, 1, 4, 9)),
            (2, 1, 2, TS(2021, 1, 4, 14), Decimal("20.00"), TS(2021, 1, 4, 15)),
            (3, 2, 1, TS(2021, 1, 4, 9), None, TS(2021, 1, 9, 9)),
            (4, 3, 2, TS(2021, 1, 5, 10), Decimal("5.00"), TS(2021, 1, 5, 11)),
            (5, 3, 1, TS(2021, 1, 5, 11), Decimal("1.00"), TS(2021, 1, 5, 12)),
            (6, 4, 1, TS(2021, 1, 6, 11), Decimal("2.00"), TS(2021, 1, 6, 12)),
            (7, 1, 1, TS(2021, 7, 1, 0), Decimal("3.00"), TS(2021, 7, 1, 1)),
        ],
        "sale_detail": [
            (1, 60, 3, Decimal("3.00")), (1, 130, 1, Decimal("1.00")), (1, 900, 1, None),
            (2, 500, 1, Decimal("5.00")), (3, 60, 2, Decimal("2.00")), (4, 130, 5, Decimal("5.00")),
            (6, 60, 1, Decimal("1.00")), (7, 60, 1, Decimal("1.00")),
        ],
        "sale_refill_exchange": [(1, 60, 2), (3, 60, 3)],
        "product": [(60, "6KG ", "six", True), (130, "13kg", "thirteen", True), (500, "50KG", "fifty", True),
                    (900, "BRN", "burner", False)],
        "stock_movement": [(1, 1, 101, 1, None), (2, 3, 101, 1, None), (3, 3, 102, 1, None),
                           (4, 1, 101, 2, None)],
        "terminal": [(101, "T1", 1.0, 2.0), (102, "T2", 3.0, 4.0)],
        "trip_planning": [(1, 7, 1, None), (2, 7, 2, None), (3, 7, 1, None), (4, 7, 2, None)],
        "staff": [(7, "Ana", None, "Bo", "P7", "+999 1")],
        "vehicle": [(1, "V1", " Truck ", 480, "Market"), (2, "V2", "Virtual", None, "Virtual")],
        "outlet": [(1, 10, "Shop One", None, None, 0.5, 0.6, "North", "Highlands"),
                   (2, 11, "Shop Two", None, None, 0.7, 0.8, "South", "Lakeside")],
    }
    return {name: spark.createDataFrame(data, schemas.TABLES[name]) for name, data in rows.items()}


def write_tables(spark, tables, folder):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
