"""Scalar and aggregate column expressions shared by every report.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- text -----------------------------------------------------------------

def trim_text(c: ColumnLike) -> Column:
    """Strip outer blanks (vehicle models are stored padded)."""
    return F.trim(_col(c))


def size_code(c: ColumnLike) -> Column:
    """Normalise a product size for comparison: upper case, trailing blanks
    removed, so ``13kg``, ``6KG `` and ``Rgt `` match their codes."""
    return F.upper(F.rtrim(_col(c)))


def full_name(first: ColumnLike, middle: ColumnLike, last: ColumnLike) -> Column:
    """``first + ' ' + middle + ' ' + last`` with a missing part read as
    empty text and nothing trimmed, so a missing middle name leaves two
    spaces."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (first, middle, last)]
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2])


def label(*parts: ColumnLike | int | float) -> Column:
    """Concatenate text parts and columns into a chart label; plain Python
    strings are literals, integer columns print without decimals."""
    cols = [F.lit(p) if not isinstance(p, Column) else p.cast("string") for p in parts]
    return F.concat(*cols)


# --- numbers ---------------------------------------------------------------

def zero_fill(c: ColumnLike) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def when_code(code_col: ColumnLike, code: str, value: ColumnLike) -> Column:
    """``value`` where the code column equals ``code``, else 0 (a missing
    value adds 0)."""
    return F.when(_col(code_col) == F.lit(code), zero_fill(value)).otherwise(F.lit(0))


def sum_by_code(code_col: ColumnLike, value: ColumnLike, codes: Sequence[tuple[str, str]]) -> list[Column]:
    """One conditional sum per ``(code, output_name)``; always non-null."""
    return [F.sum(when_code(code_col, code, value)).alias(name) for code, name in codes]


def row_total(cols: Iterable[ColumnLike]) -> Column:
    """Sum across columns of one row; missing if any part is missing."""
    cols = [_col(c) for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def strict_sum(c: ColumnLike) -> Column:
    """Aggregate sum that is missing when any input is missing, and 0 over no
    rows (the convention of the reporting tools these numbers come from)."""
    c = _col(c)
    return F.when(F.count_if(c.isNull()) == 0, F.coalesce(F.sum(c), F.lit(0)))


def distinct_count(c: ColumnLike) -> Column:
    """Exact number of distinct values, with a missing value counted as one
    value of its own."""
    return F.count_distinct(F.struct(_col(c)))


def _floor_div(n: Column, d: Column) -> Column:
    # n - pmod(n, d) is an exact multiple of d; decimal division keeps it exact.
    r = F.pmod(n, d)
    return ((n - r).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")


def ratio_half_even(numerator: ColumnLike, denominator: ColumnLike, digits: int = 0) -> Column:
    """Exact ``numerator / denominator`` of integers, rounded half to even to
    ``digits`` decimals; missing when the denominator is 0 or missing.

    Integer quotient and remainder decide the rounding, so ties are seen
    exactly (floating point would misplace ties such as 1.015).
    Returns a long for ``digits == 0`` and a double otherwise.
    """
    n0, d0 = _col(numerator).cast("long"), _col(denominator).cast("long")
    n = F.when(d0 < 0, -n0).otherwise(n0) * F.lit(10 ** digits)
    d = F.abs(d0)
    q = _floor_div(n, d)
    twice_r = F.pmod(n, d) * 2
    bump = (F.when(twice_r > d, 1)
            .when((twice_r == d) & (F.pmod(q, F.lit(2)) == 1), 1)
            .otherwise(0))
    rounded = F.when(d != 0, q + bump)
    if digits == 0:
        return rounded
    return (rounded.cast("decimal(38,0)") / F.lit(10 ** digits)).cast("double")


def exact_mean(c: ColumnLike, digits: int = 2, scale: int = 10) -> Column:
    """Mean of the decimal values of a column, rounded half to even.

    Doubles are summed as decimals (their shortest decimal form), so the
    mean of readings such as 6.6 and 6.7 is exact and ties round to even.
    Missing inputs are skipped; combine with a null guard where one
    missing value must make the mean missing.
    """
    c = _col(c)
    total = F.sum(c.cast(f"decimal(38,{scale})"))
    return F.bround(total / F.count(c), digits).cast("double")


# --- time --------------------------------------------------------------------

def date_of(c: ColumnLike) -> Column:
    return _col(c).cast("date")


def time_of_day(c: ColumnLike) -> Column:
    """Whole seconds since midnight of a wall-clock timestamp."""
    c = _col(c)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def month_name(c: ColumnLike) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(_col(c), "MMMM")


def weekday_name(c: ColumnLike) -> Column:
    """Full English weekday name (``Monday``)."""
    return F.date_format(_col(c), "EEEE")


def week_number(c: ColumnLike) -> Column:
    """ISO-8601 week of the year."""
    return F.weekofyear(_col(c)).cast("int")


def parse_timestamp(c: ColumnLike) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss[.ffffff]`` to a wall-clock timestamp; bad
    text becomes missing."""
    return _col(c).try_cast("timestamp_ntz")


def calendar_columns(ts: ColumnLike) -> dict[str, Column]:
    """Calendar parts derived from a sale timestamp."""
    ts = _col(ts)
    return {
        "sale_date": date_of(ts),
        "time_of_day": time_of_day(ts),
        "month_number": F.month(ts).cast("int"),
        "month_name": month_name(ts),
        "day_name": weekday_name(ts),
        "week_number": week_number(ts),
    }


# --- bands -------------------------------------------------------------------

# Gauge bands of the dashboard's drop size: (label, low, high), inclusive.
DROP_SIZE_BANDS = (("danger", 10, 20), ("warning", 25, 30), ("success", 40, 50))


def band(c: ColumnLike, ranges: Sequence[tuple[str, float, float]] = DROP_SIZE_BANDS) -> Column:
    """Label of the first inclusive range holding the value; missing in the
    gaps between ranges."""
    c = _col(c)
    expr = None
    for name, low, high in ranges:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
