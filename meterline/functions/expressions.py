"""Scalar column expressions.

Every function here returns a ``pyspark.sql.Column`` built from built-in
functions, so the work stays inside whole-stage code generation; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

ColumnOrName = Column | str

# Text that stands for a NULL part of a surrogate key, so that a NULL and an
# empty string give different keys (the convention of the dbt_utils package).
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"

# Company names of the vendor ids that report trips; any other id has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}

MONEY_TYPE = DecimalType(18, 3)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: ColumnOrName) -> Column:
    """Exact three-decimal amount; a value out of range becomes NULL."""
    return _col(c).try_cast(MONEY_TYPE)


def to_int(c: ColumnOrName, source_type: DataType | None = None) -> Column:
    """32-bit integer; floating input is rounded half to even first.

    Truncating 2.7 to 2 would silently change counts read from text sources
    that write integers as ``2.0``; out-of-range values become NULL.
    """
    col = _col(c)
    if isinstance(source_type, (DoubleType, FloatType)):
        col = F.bround(col, 0)
    return col.try_cast("int")


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the parts' texts joined by ``-``.

    Timestamps print as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it
    is non-zero; NULL parts print as :data:`NULL_KEY_TOKEN`.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed between two zoneless timestamps, as a bigint.

    Seconds are ignored, so 10:00:59 to 10:01:00 is one minute; the value is
    negative when ``end`` precedes ``start``. Built from calendar fields rather
    than an interval so that no time zone can shift it.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return (days * 1440
            + (F.hour(e) * 60 + F.minute(e)).cast("long")
            - (F.hour(s) * 60 + F.minute(s)).cast("long"))


def vendor_name(vendor_id: ColumnOrName) -> Column:
    """Company name of a vendor id, NULL when the id is not known."""
    vid = _col(vendor_id)
    expr = None
    for key, name in VENDOR_NAMES.items():
        expr = F.when(vid == key, F.lit(name)) if expr is None else expr.when(vid == key, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def day_bucket(ts: ColumnOrName) -> Column:
    """Midnight of the timestamp's day, still a zoneless timestamp."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def month_start(ts_or_date: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(ts_or_date).cast("date"), "month")


def month_bucket(ts: ColumnOrName) -> Column:
    """Midnight of the first of the month, as a zoneless timestamp."""
    return month_start(ts).cast("timestamp_ntz")


def week_start(d: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    day = _col(d).cast("date")
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def is_weekend(ts: ColumnOrName) -> Column:
    """True on Saturdays and Sundays (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_col(ts)).isin(1, 7)


def parse_day(text: str, pattern: str | None = None) -> Column:
    """A literal as a zoneless timestamp: ``yyyy-MM-dd[ HH:mm:ss]``, or as ``pattern`` says.

    A pattern without a time of day gives midnight; a text that does not
    follow the pattern fails the query.
    """
    if pattern is None:
        return F.lit(text).cast("timestamp_ntz")
    return F.to_timestamp_ntz(F.lit(text), F.lit(pattern))


def fill_default(c: ColumnOrName, value) -> Column:
    """Replace NULL by a default value."""
    return F.coalesce(_col(c), F.lit(value))


def percent_of(num: ColumnOrName, den: ColumnOrName) -> Column:
    """100 * num / den as a double; NULL when the divisor is zero or NULL."""
    return F.try_divide((_col(num) * 100).cast("double"), _col(den).cast("double"))


def mean_of(c: ColumnOrName) -> Column:
    """Aggregate mean as a double, skipping NULLs; NULL over no values.

    Sums decimals exactly and divides once, instead of averaging in decimal
    arithmetic, which rounds at seven places.
    """
    col = _col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def exact_sum(c: ColumnOrName) -> Column:
    """Aggregate exact sum of a money column as decimal(38,3)."""
    return F.sum(_col(c)).cast(DecimalType(38, 3))


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (zoneless), as a bigint.

    Fractions of a second are ignored on both sides; negative when ``end``
    precedes ``start``.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    def clock(t):
        return (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("long")
    return days * 86400 + clock(e) - clock(s)
