"""Request frames derived from the circulation command log.

The lifecycle operators take frames of requests; a desk application would
build them from its own calls. The batch jobs build them from the logged
commands, one request per distinct ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import utc_date
from lendwise.sources.tables import checkout_commands, return_commands


def checkout_requests(log: DataFrame) -> DataFrame:
    """``seq, book_id, reader_id, employee_id, due_date, loan_date`` per checkout."""
    return checkout_commands(log).select(
        "seq", "book_id", "reader_id", "employee_id", "due_date",
        utc_date(F.col("ts")).alias("loan_date"),
    )


def snapshot_return_requests(log: DataFrame) -> DataFrame:
    """Returns of snapshot loans (no ``checkout_seq``): ``seq, loan_id, return_date``."""
    return (
        return_commands(log)
        .filter(F.col("checkout_seq").isNull())
        .select("seq", "loan_id", utc_date(F.col("ts")).alias("return_date"))
    )


def returned_loan_ids(log: DataFrame) -> DataFrame:
    """Distinct ``loan_id`` values named by return commands."""
    return log.filter(F.col("kind") == "return").select("loan_id").distinct()


def checkout_book_ids(log: DataFrame) -> DataFrame:
    """Distinct ``book_id`` values of checkout commands (null counted once)."""
    return log.filter(F.col("kind") == "checkout").select("book_id").distinct()


def first_return_dates(log: DataFrame) -> DataFrame:
    """For each named loan, the date of the lowest-seq return command naming it."""
    first = (
        return_commands(log)
        .filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.min(F.struct("seq", "ts")).alias("_first"))
    )
    return first.select("loan_id", utc_date(F.col("_first.ts")).alias("return_date"))
