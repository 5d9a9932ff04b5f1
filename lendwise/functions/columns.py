"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise import schema


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def midnight(day: Column) -> Column:
    """Local midnight of a date, as a timestamp without zone."""
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; null if either part is null."""
    return F.concat(first, F.lit(" "), last)


def derived_status(return_date: Column, due_date: Column, as_of) -> Column:
    """Status the write trigger stores: returned, else overdue, else active."""
    day = as_of if isinstance(as_of, Column) else date_lit(as_of)
    return (
        F.when(return_date.isNotNull(), F.lit("returned"))
        .when(due_date < day, F.lit("overdue"))
        .otherwise(F.lit("active"))
    )


def late_fee(return_date: Column, due_date: Column) -> Column:
    """2.50 per whole day between due date and return date, as NUMERIC(10,2)."""
    days = F.datediff(return_date, due_date)
    return (days.cast("decimal(10,0)") * F.lit(Decimal(schema.LATE_FEE_PER_DAY))).cast("decimal(10,2)")


def key_text(cols: list[str]) -> Column:
    """A key as text: decimal digits, parts joined by '|', a null part as ''."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.concat_ws("|", *parts)


def value_text(cols: list[str]) -> Column:
    """A natural-key value as text: strings as stored, dates ISO, parts joined by '|'."""
    parts = [F.col(c).cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    return F.concat_ws("|", *parts)


def sql_name(c: Column) -> Column:
    """An identifier as an unquoted SQL name compares: blanks trimmed, lower case."""
    return F.lower(F.trim(c))


def email_shape_ok(email: Column) -> Column:
    """The loose e-mail rule: an '@' with a '.' somewhere after it."""
    return email.like("%@%.%")


def char_length_trimmed(c: Column) -> Column:
    """Length in code points once trailing spaces (U+0020) are removed."""
    return F.char_length(F.rtrim(c))
