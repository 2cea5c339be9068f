"""Tables that operators write between their steps, and small shared helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.session import checkpoint_root

# The white space that separates words, as a regular expression.
SPACES = r"[\x20\x09-\x0D]+"

# Folders written by the operator that runs, to be removed when it is done.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only. Nothing reads the step's shuffle files
    again, so they are removed at once.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Write an operator's result, then remove the tables of its own steps."""
    @wraps(operator)
    def run(*args, **settings) -> DataFrame:
        written: list[str] = []
        token = _written.set(written)
        try:
            result = operator(*args, **settings)
        finally:
            _written.reset(token)
        result = save(result, operator.__name__.replace("_", "-"))
        spark = result.sparkSession
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return result

    return run


def free_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_share(id_column: Column, parts: int, part: int) -> Column:
    """Whether the checksum of an id, as text, leaves remainder ``part``."""
    text = F.coalesce(id_column.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % parts == part


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a setting of the session for the jobs run inside."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def arrow_rows(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Send at most ``rows`` rows at once to Python in jobs run inside."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
