"""Column expressions for dates, ages and age bands."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the reports: key, label, lowest age, highest age (None = open).
AGE_BANDS = (
    (1, "0-17", 0, 17),
    (2, "18-34", 18, 34),
    (3, "35-49", 35, 49),
    (4, "50-64", 50, 64),
    (5, "65+", 65, None),
)
# Short codes of the same bands, in key order, as the age-band dimension stores them.
AGE_BAND_CODES = ("0_17", "18_34", "35_49", "50_64", "65_PLUS")

_EPOCH = _dt.date(1970, 1, 1)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """Integer yyyymmdd of a date; NULL stays NULL."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key) -> Column:
    """The date of an integer yyyymmdd; NULL stays NULL."""
    key = col_(key)
    return F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100)


def month_start(d) -> Column:
    return F.trunc(col_(d), "month")


def month_name(d) -> Column:
    """Full English month name, 'January'."""
    return F.date_format(col_(d), "MMMM")


def day_number(d) -> Column:
    """Days since 1970-01-01."""
    return F.datediff(col_(d), F.lit(_EPOCH))


def date_bucket(d, bucket_days: int) -> Column:
    """Index of the fixed-width block of days that holds a date."""
    return F.floor(day_number(d) / F.lit(bucket_days)).cast("long")


def age_at(birth, as_of) -> Column:
    """Completed years at ``as_of``.

    The birthday itself counts; a 29 February birth turns a year older on
    1 March of a common year. Comparing month and day avoids building an
    invalid date. NULL when either date is NULL.
    """
    birth, as_of = col_(birth), col_(as_of)
    later_in_year = (F.month(birth) * 100 + F.dayofmonth(birth)) > (F.month(as_of) * 100 + F.dayofmonth(as_of))
    return (F.year(as_of) - F.year(birth) - F.when(later_in_year, 1).otherwise(0)).cast("int")


def _band(age: Column, pick) -> Column:
    expr = None
    for key, label, low, high in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        value = F.lit(pick(key, label))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def age_band(age) -> Column:
    """Band label of an age; NULL for a negative or NULL age."""
    return _band(col_(age), lambda key, label: label)


def age_band_key(age) -> Column:
    """Band key 1 to 5 of an age; NULL for a negative or NULL age."""
    return _band(col_(age), lambda key, label: key).cast("int")


def band_key_of_label(label) -> Column:
    expr = None
    label = col_(label)
    for key, text, _, _ in AGE_BANDS:
        expr = F.when(label == text, F.lit(key)) if expr is None else expr.when(label == text, F.lit(key))
    return expr.cast("int")
