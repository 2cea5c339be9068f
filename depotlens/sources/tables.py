"""Load source tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.sources.schemas import SALES_TABLES, TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (column pruning and filters
    reach the Parquet scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def load_sales_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The ten tables of the sales database, keyed by table name."""
    return {name: load_table(spark, tables_dir, name) for name in SALES_TABLES}
