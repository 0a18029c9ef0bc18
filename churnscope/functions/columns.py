"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Matching form of an email: lower case, spaces trimmed at both ends."""
    return F.lower(F.trim(col(c)))


def identity_key(email: str | Column, fallback: str | Column) -> Column:
    """Unified customer key: MD5 of the normalised email, else of the fallback id.

    A blank email is not null, so every blank email shares one key.
    """
    return F.md5(F.coalesce(norm(email), col(fallback)))


def parse_ts(c: str | Column) -> Column:
    """Text to timestamp; values that do not parse become null."""
    return col(c).try_cast("timestamp")


def parse_date(c: str | Column) -> Column:
    """Text to date; values that do not parse become null."""
    return col(c).try_cast("date")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Complete 24-hour periods from start to end (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", col(start), col(end))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("SECOND", col(start), col(end))


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def dec(c: str | Column, precision: int = 20, scale: int = 0) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """round(num / den, places), half up, computed in decimal, as double.

    Doubles round the binary value, which can turn an exact tie down; the
    decimal quotient keeps ties exact.
    """
    q = dec(num, 20, 4) / dec(den, 20, 4)
    return F.round(q, places).cast("double")


def round_half_up(c: Column, places: int) -> Column:
    """Round a double half up on its shortest decimal text, as Spark SQL does."""
    return F.round(c, places)


def flag(cond: Column) -> Column:
    """A 0/1 integer from a condition; null conditions give 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def first_match(cases: Sequence[tuple[Column, object]], default: object) -> Column:
    """A CASE WHEN chain: the first condition that holds gives the value."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def dollars(c: str | Column) -> Column:
    """'$' and the value with thousands commas, 0 decimals, half to even."""
    return F.concat(F.lit("$"), F.format_number(col(c), 0))


def null_safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is zero or null."""
    return F.try_divide(num, den)


def exact_sum(c: str | Column) -> Column:
    """Sum of a money column in decimal, returned as double.

    A double sum depends on the order rows arrive in, so it could change with
    the partitioning; the decimal sum of the same values does not.
    """
    return F.sum(col(c).cast("decimal(38,10)")).cast("double")


def exact_avg(c: str | Column) -> Column:
    """Mean of a money column in decimal, returned as double."""
    return F.avg(col(c).cast("decimal(38,10)")).cast("double")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    Joined on a constant key with a broadcast: the right side is a global
    aggregate, so it holds one row (none when its input was empty: nulls).
    """
    k = "_one_row_key"
    return (df.withColumn(k, F.lit(1))
            .join(F.broadcast(one_row.withColumn(k, F.lit(1))), k, "left").drop(k))
