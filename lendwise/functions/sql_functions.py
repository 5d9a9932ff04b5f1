"""The two lookup functions of the circulation desk as Spark SQL functions.

``is_book_available(book_id)`` is true when the book has a free copy and
raises for an unknown book; ``count_reader_overdue_loans(reader_id)`` counts a
reader's unreturned loans past due on a given day. Both are SQL functions
over temporary views, so Catalyst inlines them and decorrelates the lookup
into a join when a query applies them to a column.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lendwise.functions.columns import as_date
from lendwise.sources.tables import Library


def register_sql_functions(spark: SparkSession, db: Library, as_of, prefix: str = "lib") -> None:
    """Register ``<prefix>_books`` and ``<prefix>_loans`` views and the two functions."""
    db["books"].createOrReplaceTempView(f"{prefix}_books")
    db["loans"].distinct().createOrReplaceTempView(f"{prefix}_loans")
    day = as_of_literal(as_of)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION is_book_available(p_book_id BIGINT) RETURNS BOOLEAN
        RETURN CASE
          WHEN (SELECT count(*) FROM {prefix}_books b WHERE b.book_id = p_book_id) = 0
            THEN raise_error(format_string('Book with id %s does not exist.', p_book_id))
          ELSE (SELECT max(b.available_copies) > 0 FROM {prefix}_books b WHERE b.book_id = p_book_id)
        END"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION count_reader_overdue_loans(p_reader_id BIGINT) RETURNS INT
        RETURN (SELECT CAST(count(*) AS INT) FROM {prefix}_loans l
                WHERE l.reader_id = p_reader_id AND l.return_date IS NULL AND l.due_date < DATE '{day}')"""
    )


def as_of_literal(as_of) -> str:
    return as_date(as_of).isoformat()
