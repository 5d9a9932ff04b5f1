"""Circulation reports over the lending tables.

Each report is a function from a ``Library`` (plus parameters) to a
DataFrame. Literals the library's desk uses become parameters with those
values as defaults. Every report aggregates before it joins where it can, so
the shuffles carry one row per key rather than one row per loan, and leaves
the join strategy to adaptive execution: small dimension sides become
broadcasts at run time once their real size is known, large ones stay
sort-merge joins.

Next to each report is ``<NAME>_SQL``: the same report as standard SQL over
the raw tables, used as an independent check of the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import date_lit, derived_status, full_name
from lendwise.sources.tables import Library, distinct_loans

DEFAULT_AS_OF = "2026-06-18"
OPEN_STATUSES = ["active", "overdue"]


def books_by_author(db: Library, last_name: str) -> DataFrame:
    """Books written by authors with an exact surname, one row per book and
    matching author, sorted by title."""
    authors = db["authors"].filter(F.col("last_name") == F.lit(last_name)).select(
        "author_id", full_name(F.col("first_name"), F.col("last_name")).alias("author")
    )
    pairs = db["book_authors"].select("book_id", "author_id").dropDuplicates()
    books = db["books"].select("book_id", "title", "isbn", "publication_year")
    return (
        pairs.join(authors, "author_id", "inner")
        .join(books, "book_id", "inner")
        .orderBy(F.col("title").asc_nulls_last(), "book_id", "author_id")
        .select("book_id", "title", "isbn", "publication_year", "author")
    )


def busiest_surname(db: Library) -> str | None:
    """The surname linked to the most book-author pairs (ties: lowest text).

    Used to pick a representative surname when none is given.
    """
    row = (
        db["book_authors"]
        .join(db["authors"].select("author_id", "last_name"), "author_id")
        .filter(F.col("last_name").isNotNull())
        .groupBy("last_name")
        .count()
        .orderBy(F.col("count").desc(), "last_name")
        .first()
    )
    return None if row is None else row["last_name"]


BUSIEST_SURNAME_SQL = """(SELECT a.last_name FROM book_authors ba JOIN authors a ON a.author_id = ba.author_id
   WHERE a.last_name IS NOT NULL GROUP BY a.last_name ORDER BY count(*) DESC, a.last_name LIMIT 1)"""

BOOKS_BY_AUTHOR_SQL = f"""
SELECT b.book_id, b.title, b.isbn, b.publication_year, a.first_name || ' ' || a.last_name AS author
FROM (SELECT DISTINCT book_id, author_id FROM book_authors) ba
JOIN authors a ON a.author_id = ba.author_id
JOIN books b ON b.book_id = ba.book_id
WHERE a.last_name = {BUSIEST_SURNAME_SQL}
"""


def _genre_books(db: Library, genre_names: list[str]) -> DataFrame:
    genres = db["genres"].filter(F.col("name").isin(genre_names)).select("genre_id", "name")
    return db["book_genres"].join(genres, "genre_id", "inner").select("book_id", "name")


def readers_by_genre(db: Library, genre: str = "Science Fiction") -> DataFrame:
    """Distinct readers who ever borrowed a book of the genre, any status."""
    tagged = _genre_books(db, [genre]).select("book_id").distinct()
    existing = tagged.join(db["books"].select("book_id"), "book_id", "left_semi")
    borrowers = db["loans"].select("reader_id", "book_id").join(existing, "book_id", "left_semi")
    return (
        db["readers"]
        .join(borrowers.select("reader_id").distinct(), "reader_id", "left_semi")
        .orderBy(F.col("last_name").asc_nulls_last(), "reader_id")
        .select("reader_id", "first_name", "last_name", "email", F.lit(genre).alias("genre"))
    )


READERS_BY_GENRE_SQL = """
SELECT r.reader_id, r.first_name, r.last_name, r.email, 'Science Fiction' AS genre
FROM readers r
WHERE EXISTS (
  SELECT 1 FROM loans l JOIN books b ON b.book_id = l.book_id
  JOIN book_genres bg ON bg.book_id = b.book_id JOIN genres g ON g.genre_id = bg.genre_id
  WHERE l.reader_id = r.reader_id AND g.name = 'Science Fiction')
"""


def loans_last_month(db: Library, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans dated on or after one calendar month before ``as_of``; one row."""
    since = F.add_months(date_lit(as_of), -1)
    return (
        distinct_loans(db["loans"].select("loan_id", "loan_date"))
        .filter(F.col("loan_date") >= since)
        .agg(F.count(F.lit(1)).alias("loans_last_month"))
    )


LOANS_LAST_MONTH_SQL = """
SELECT count(*) AS loans_last_month FROM (SELECT DISTINCT * FROM loans) l
WHERE l.loan_date >= DATE '2026-06-18' - INTERVAL 1 MONTH
"""


def overdue_loans(db: Library, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unreturned loans due before ``as_of``, judged by dates, most overdue first."""
    day = date_lit(as_of)
    loans = distinct_loans(
        db["loans"].select("loan_id", "book_id", "reader_id", "loan_date", "due_date", "return_date")
    ).filter(F.col("return_date").isNull() & (F.col("due_date") < day))
    return (
        loans.join(db["books"].select("book_id", "title"), "book_id", "inner")
        .join(
            db["readers"].select(
                "reader_id", full_name(F.col("first_name"), F.col("last_name")).alias("reader")
            ),
            "reader_id",
            "inner",
        )
        .select(
            "loan_id", "title", "reader", "loan_date", "due_date",
            F.datediff(day, F.col("due_date")).cast("int").alias("days_overdue"),
        )
        .orderBy(F.col("days_overdue").desc(), "loan_id")
    )


OVERDUE_LOANS_SQL = """
SELECT l.loan_id, b.title, r.first_name || ' ' || r.last_name AS reader, l.loan_date, l.due_date,
       CAST(DATE '2026-06-18' - l.due_date AS INTEGER) AS days_overdue
FROM (SELECT DISTINCT * FROM loans) l
JOIN books b ON b.book_id = l.book_id
JOIN readers r ON r.reader_id = l.reader_id
WHERE l.return_date IS NULL AND l.due_date < DATE '2026-06-18'
"""


def _loan_counts(db: Library) -> DataFrame:
    return distinct_loans(db["loans"].select("loan_id", "reader_id")).groupBy("reader_id").agg(
        F.count(F.lit(1)).alias("loan_count")
    )


def loans_per_reader(db: Library, min_loans: int = 1) -> DataFrame:
    """Readers with at least ``min_loans`` loans, busiest first."""
    counts = _loan_counts(db)
    return (
        db["readers"]
        .select("reader_id", "first_name", "last_name")
        .join(counts, "reader_id", "left")
        .withColumn("loan_count", F.coalesce(F.col("loan_count"), F.lit(0)).cast("long"))
        .filter(F.col("loan_count") >= F.lit(min_loans))
        .orderBy(F.col("loan_count").desc(), F.col("last_name").asc_nulls_last(), "reader_id")
    )


LOANS_PER_READER_SQL = """
SELECT r.reader_id, r.first_name, r.last_name, count(l.loan_id) AS loan_count
FROM readers r LEFT JOIN (SELECT DISTINCT * FROM loans) l ON l.reader_id = r.reader_id
GROUP BY r.reader_id, r.first_name, r.last_name
HAVING count(l.loan_id) >= 1
"""


def never_borrowed_books(db: Library) -> DataFrame:
    """Books that appear in no loan at all."""
    return (
        db["books"]
        .select("book_id", "title", "isbn")
        .join(db["loans"].select("book_id").distinct(), "book_id", "left_anti")
        .orderBy(F.col("title").asc_nulls_last(), "book_id")
    )


NEVER_BORROWED_BOOKS_SQL = """
SELECT b.book_id, b.title, b.isbn FROM books b
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.book_id = b.book_id)
"""


def readers_with_open_loans(db: Library, more_than: int = 1) -> DataFrame:
    """Readers with more than ``more_than`` loans stored as active or overdue."""
    open_counts = (
        distinct_loans(db["loans"].select("loan_id", "reader_id", "status"))
        .filter(F.col("status").isin(OPEN_STATUSES))
        .groupBy("reader_id")
        .count()
        .filter(F.col("count") > F.lit(more_than))
    )
    return db["readers"].select("reader_id", "first_name", "last_name").join(
        open_counts, "reader_id", "left_semi"
    )


READERS_WITH_OPEN_LOANS_SQL = """
SELECT r.reader_id, r.first_name, r.last_name FROM readers r
WHERE (SELECT count(*) FROM (SELECT DISTINCT * FROM loans) l
       WHERE l.reader_id = r.reader_id AND l.status IN ('active', 'overdue')) > 1
"""


def people_directory(db: Library) -> DataFrame:
    """Readers and staff in one list, tagged by type, sorted by name."""
    cols = ["first_name", "last_name", "email"]
    readers = db["readers"].select(*cols, F.lit("reader").alias("person_type"))
    staff = db["employees"].select(*cols, F.lit("employee").alias("person_type"))
    return (
        readers.unionByName(staff)
        .distinct()
        .orderBy(
            F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(),
            F.col("email").asc_nulls_last(), "person_type",
        )
    )


PEOPLE_DIRECTORY_SQL = """
SELECT first_name, last_name, email, 'reader' AS person_type FROM readers
UNION
SELECT first_name, last_name, email, 'employee' AS person_type FROM employees
"""


def books_not_on_loan(db: Library) -> DataFrame:
    """Books with no loan stored as active or overdue (not the same as in stock)."""
    out = db["loans"].filter(F.col("status").isin(OPEN_STATUSES)).select("book_id").distinct()
    return (
        db["books"]
        .select("book_id", "title")
        .join(out, "book_id", "left_anti")
        .orderBy(F.col("title").asc_nulls_last(), "book_id")
    )


BOOKS_NOT_ON_LOAN_SQL = """
SELECT b.book_id, b.title FROM books b
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.book_id = b.book_id AND l.status IN ('active', 'overdue'))
"""


def readers_of_both_genres(db: Library, a: str = "Novel", b: str = "History") -> DataFrame:
    """Readers who borrowed books of both genres; one book with both tags is enough."""
    flags = (
        _genre_books(db, [a, b])
        .groupBy("book_id")
        .agg(
            F.max((F.col("name") == F.lit(a)).cast("int")).alias("has_a"),
            F.max((F.col("name") == F.lit(b)).cast("int")).alias("has_b"),
        )
    )
    both = (
        db["loans"]
        .select("reader_id", "book_id")
        .join(flags, "book_id", "inner")
        .groupBy("reader_id")
        .agg(F.max("has_a").alias("has_a"), F.max("has_b").alias("has_b"))
        .filter((F.col("has_a") == 1) & (F.col("has_b") == 1))
    )
    return db["readers"].select("reader_id", "first_name", "last_name").join(
        both, "reader_id", "left_semi"
    )


READERS_OF_BOTH_GENRES_SQL = """
SELECT r.reader_id, r.first_name, r.last_name FROM readers r
WHERE r.reader_id IN (
  SELECT l.reader_id FROM loans l JOIN book_genres bg ON bg.book_id = l.book_id
  JOIN genres g ON g.genre_id = bg.genre_id WHERE g.name = 'Novel'
  INTERSECT
  SELECT l.reader_id FROM loans l JOIN book_genres bg ON bg.book_id = l.book_id
  JOIN genres g ON g.genre_id = bg.genre_id WHERE g.name = 'History')
"""


def reader_history(db: Library) -> DataFrame:
    """Every reader with the loan count and sorted distinct titles ever borrowed."""
    loans = distinct_loans(db["loans"].select("loan_id", "reader_id", "book_id"))
    counts = loans.groupBy("reader_id").agg(F.count(F.lit(1)).alias("borrow_count"))
    titles = (
        loans.select("reader_id", "book_id")
        .join(db["books"].select("book_id", "title").filter(F.col("title").isNotNull()), "book_id")
        .select("reader_id", "title")
        .distinct()
        .groupBy("reader_id")
        .agg(F.array_join(F.array_sort(F.collect_list("title")), ", ").alias("books_ever_borrowed"))
    )
    return (
        db["readers"]
        .select("reader_id", "first_name", "last_name")
        .join(counts, "reader_id", "left")
        .join(titles, "reader_id", "left")
        .select(
            "reader_id", "first_name", "last_name",
            F.coalesce(F.col("borrow_count"), F.lit(0)).cast("long").alias("borrow_count"),
            F.coalesce(F.col("books_ever_borrowed"), F.lit("")).alias("books_ever_borrowed"),
        )
        .orderBy(F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last(), "reader_id")
    )


READER_HISTORY_SQL = """
SELECT r.reader_id, r.first_name, r.last_name,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM loans) l WHERE l.reader_id = r.reader_id) AS borrow_count,
       COALESCE((SELECT string_agg(t.title, ', ' ORDER BY t.title)
                 FROM (SELECT DISTINCT b.title FROM loans l JOIN books b ON b.book_id = l.book_id
                       WHERE l.reader_id = r.reader_id AND b.title IS NOT NULL) t), '') AS books_ever_borrowed
FROM readers r
"""


def loan_ledger(db: Library) -> DataFrame:
    """One denormalised row per loan with reader name, title, dates and status."""
    readers = db["readers"].select(
        "reader_id", F.col("first_name").alias("reader_first_name"),
        F.col("last_name").alias("reader_last_name"),
    )
    books = db["books"].select("book_id", F.col("title").alias("book_title"))
    return (
        distinct_loans(
            db["loans"].select("loan_id", "book_id", "reader_id", "loan_date", "due_date", "return_date", "status")
        )
        .join(readers, "reader_id", "inner")
        .join(books, "book_id", "inner")
        .orderBy(
            F.col("reader_last_name").asc_nulls_last(), F.col("loan_date").asc_nulls_last(), "loan_id"
        )
        .select(
            "reader_first_name", "reader_last_name", "book_title", "loan_date", "due_date",
            "return_date", "status",
        )
    )


LOAN_LEDGER_SQL = """
SELECT r.first_name AS reader_first_name, r.last_name AS reader_last_name, b.title AS book_title,
       l.loan_date, l.due_date, l.return_date, l.status
FROM (SELECT DISTINCT * FROM loans) l
JOIN readers r ON r.reader_id = l.reader_id
JOIN books b ON b.book_id = l.book_id
"""

MATCH_COLUMNS = ["book_id", "reader_id", "employee_id", "loan_date", "due_date", "status"]


def latest_matching_loan(db: Library, criteria: DataFrame | None = None) -> DataFrame:
    """Highest loan id matching each criteria tuple; tuples with nulls match nothing.

    Without ``criteria``, every distinct null-free tuple of the loans table is a
    criterion, which makes this a group-by rather than a join.
    """
    loans = db["loans"].select("loan_id", *MATCH_COLUMNS).dropna(subset=MATCH_COLUMNS)
    best = loans.groupBy(*MATCH_COLUMNS).agg(F.max("loan_id").alias("loan_id"))
    if criteria is None:
        return best
    wanted = criteria.select(*MATCH_COLUMNS).dropna().distinct()
    return wanted.join(best, MATCH_COLUMNS, "inner")


LATEST_MATCHING_LOAN_SQL = """
SELECT book_id, reader_id, employee_id, loan_date, due_date, status, max(loan_id) AS loan_id
FROM loans
WHERE book_id IS NOT NULL AND reader_id IS NOT NULL AND employee_id IS NOT NULL
  AND loan_date IS NOT NULL AND due_date IS NOT NULL AND status IS NOT NULL
GROUP BY book_id, reader_id, employee_id, loan_date, due_date, status
"""


def loans_by_id(db: Library, ids: DataFrame) -> DataFrame:
    """Loan rows for a frame of ``loan_id`` values; null and unknown ids give nothing."""
    return distinct_loans(db["loans"]).join(ids.select("loan_id"), "loan_id", "left_semi")


LOANS_BY_ID_SQL = """
SELECT DISTINCT l.* FROM loans l
WHERE l.loan_id IN (SELECT loan_id FROM circulation_log WHERE kind = 'return')
"""


def book_stock(db: Library, ids: DataFrame) -> DataFrame:
    """Stored stock counters for a frame of ``book_id`` values."""
    return (
        db["books"]
        .select("book_id", "title", "available_copies", "total_copies")
        .join(ids.select("book_id"), "book_id", "left_semi")
    )


BOOK_STOCK_SQL = """
SELECT b.book_id, b.title, b.available_copies, b.total_copies FROM books b
WHERE b.book_id IN (SELECT book_id FROM circulation_log WHERE kind = 'checkout')
"""


def loan_penalties(db: Library, ids: DataFrame) -> DataFrame:
    """Requested loans with their fines; loans without a fine drop out."""
    loans = distinct_loans(db["loans"].select("loan_id", "status", "return_date")).join(
        ids.select("loan_id"), "loan_id", "left_semi"
    )
    return loans.join(
        db["penalties"].select("loan_id", "amount", "reason", "paid"), "loan_id", "inner"
    ).select(
        "loan_id", F.col("status").alias("status_after_return"), "return_date", "amount", "reason", "paid"
    )


LOAN_PENALTIES_SQL = """
SELECT l.loan_id, l.status AS status_after_return, l.return_date, p.amount, p.reason, p.paid
FROM (SELECT DISTINCT * FROM loans) l JOIN penalties p ON p.loan_id = l.loan_id
WHERE l.loan_id IN (SELECT loan_id FROM circulation_log WHERE kind = 'return')
"""


def monthly_loan_counts(db: Library) -> DataFrame:
    """Loans made in each calendar month that has any."""
    return (
        distinct_loans(db["loans"].select("loan_id", "loan_date"))
        .filter(F.col("loan_date").isNotNull())
        .groupBy(F.trunc("loan_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("loans"))
        .orderBy("month")
    )


MONTHLY_LOAN_COUNTS_SQL = """
SELECT CAST(date_trunc('month', loan_date) AS DATE) AS month, count(*) AS loans
FROM (SELECT DISTINCT * FROM loans) l WHERE loan_date IS NOT NULL GROUP BY 1
"""


def _genre_loans(db: Library) -> DataFrame:
    loans = distinct_loans(db["loans"].select("loan_id", "book_id", "reader_id"))
    tags = db["book_genres"].select("book_id", "genre_id").dropDuplicates()
    return loans.join(tags, "book_id", "inner")


def loans_per_genre(db: Library) -> DataFrame:
    """Loans and distinct borrowers per genre; genres without loans give zeros."""
    per_genre = _genre_loans(db).groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("loans"), F.countDistinct("reader_id").alias("readers")
    )
    return (
        db["genres"]
        .select("genre_id", "name")
        .join(per_genre, "genre_id", "left")
        .select(
            "genre_id", "name",
            F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"),
            F.coalesce(F.col("readers"), F.lit(0)).cast("long").alias("readers"),
        )
    )


LOANS_PER_GENRE_SQL = """
SELECT g.genre_id, g.name, count(DISTINCT t.loan_id) AS loans, count(DISTINCT t.reader_id) AS readers
FROM genres g LEFT JOIN (
  SELECT bg.genre_id, l.loan_id, l.reader_id FROM loans l JOIN book_genres bg ON bg.book_id = l.book_id
) t ON t.genre_id = g.genre_id
GROUP BY g.genre_id, g.name
"""


def approx_genre_readership(db: Library, sketch_bits: int = 14) -> DataFrame:
    """Distinct borrowers per genre from a HyperLogLog sketch of 2^``sketch_bits`` registers.

    With 14 bits the standard error is below 1%, so a 5% error is over five
    standard deviations away. The sketches merge map-side, and repeated loans
    or tags cannot change them, so nothing is de-duplicated first.
    """
    sketch = (
        db["loans"].select("book_id", "reader_id")
        .join(db["book_genres"].select("book_id", "genre_id"), "book_id")
        .groupBy("genre_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("reader_id", sketch_bits)).alias("estimate"))
    )
    return (
        db["genres"]
        .select("genre_id")
        .join(sketch, "genre_id", "left")
        .select("genre_id", F.coalesce(F.col("estimate"), F.lit(0)).cast("double").alias("readers_estimate"))
    )


def stale_status_audit(db: Library, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans whose stored status differs from what their dates give on ``as_of``."""
    loans = distinct_loans(db["loans"].select("loan_id", "status", "return_date", "due_date"))
    derived = derived_status(F.col("return_date"), F.col("due_date"), as_of)
    return loans.select(
        "loan_id", F.col("status").alias("stored_status"), derived.alias("derived_status")
    ).filter(~F.col("stored_status").eqNullSafe(F.col("derived_status")))


STALE_STATUS_AUDIT_SQL = """
SELECT loan_id, stored_status, derived_status FROM (
  SELECT DISTINCT loan_id, status AS stored_status,
    CASE WHEN return_date IS NOT NULL THEN 'returned'
         WHEN due_date < DATE '2026-06-18' THEN 'overdue' ELSE 'active' END AS derived_status
  FROM loans) t
WHERE stored_status IS DISTINCT FROM derived_status
"""


def stock_reconciliation(db: Library) -> DataFrame:
    """Books whose stored copies-out count disagrees with their unreturned loans."""
    open_loans = (
        distinct_loans(db["loans"].select("loan_id", "book_id", "return_date"))
        .filter(F.col("return_date").isNull())
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("open_loans"))
    )
    return (
        db["books"]
        .select("book_id", "total_copies", "available_copies")
        .join(open_loans, "book_id", "left")
        .withColumn("open_loans", F.coalesce(F.col("open_loans"), F.lit(0)).cast("long"))
        .withColumn(
            "difference",
            (F.col("total_copies").cast("long") - F.col("available_copies").cast("long"))
            - F.col("open_loans"),
        )
        .filter(~F.col("difference").eqNullSafe(F.lit(0)))
    )


STOCK_RECONCILIATION_SQL = """
SELECT * FROM (
  SELECT b.book_id, b.total_copies, b.available_copies, count(l.loan_id) AS open_loans,
         CAST(b.total_copies AS BIGINT) - b.available_copies - count(l.loan_id) AS difference
  FROM books b LEFT JOIN (SELECT DISTINCT * FROM loans) l
    ON l.book_id = b.book_id AND l.return_date IS NULL
  GROUP BY b.book_id, b.total_copies, b.available_copies) t
WHERE difference IS DISTINCT FROM 0
"""


def reader_account_statement(db: Library, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per reader: loans out, how many are overdue, and unpaid fines owed."""
    day = date_lit(as_of)
    loans = distinct_loans(db["loans"].select("loan_id", "reader_id", "due_date", "return_date"))
    out = (
        loans.filter(F.col("return_date").isNull())
        .groupBy("reader_id")
        .agg(
            F.count(F.lit(1)).alias("open_loans"),
            F.sum(F.when(F.col("due_date") < day, 1).otherwise(0)).alias("overdue_loans"),
        )
    )
    fines = (
        db["penalties"]
        .filter(~F.col("paid"))
        .select("loan_id", "amount")
        .join(loans.select("loan_id", "reader_id"), "loan_id", "inner")
        .groupBy("reader_id")
        .agg(F.count(F.lit(1)).alias("unpaid_fines"), F.sum("amount").alias("unpaid_amount"))
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        db["readers"]
        .select("reader_id")
        .join(out, "reader_id", "left")
        .join(fines, "reader_id", "left")
        .select(
            "reader_id",
            F.coalesce(F.col("open_loans"), F.lit(0)).cast("long").alias("open_loans"),
            F.coalesce(F.col("overdue_loans"), F.lit(0)).cast("int").alias("overdue_loans"),
            F.coalesce(F.col("unpaid_fines"), F.lit(0)).cast("long").alias("unpaid_fines"),
            F.coalesce(F.col("unpaid_amount").cast("decimal(20,2)"), zero).alias("unpaid_amount"),
        )
    )


READER_ACCOUNT_STATEMENT_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans)
SELECT r.reader_id,
  (SELECT count(*) FROM l WHERE l.reader_id = r.reader_id AND l.return_date IS NULL) AS open_loans,
  CAST((SELECT count(*) FROM l WHERE l.reader_id = r.reader_id AND l.return_date IS NULL
        AND l.due_date < DATE '2026-06-18') AS INTEGER) AS overdue_loans,
  (SELECT count(*) FROM penalties p JOIN l ON l.loan_id = p.loan_id
    WHERE l.reader_id = r.reader_id AND NOT p.paid) AS unpaid_fines,
  CAST(COALESCE((SELECT sum(p.amount) FROM penalties p JOIN l ON l.loan_id = p.loan_id
    WHERE l.reader_id = r.reader_id AND NOT p.paid), 0) AS DECIMAL(20,2)) AS unpaid_amount
FROM readers r
"""


AGE_BUCKETS = [(1, 7, "1-7"), (8, 30, "8-30"), (31, 90, "31-90")]
OLDEST_BUCKET = "over 90"


def overdue_aging(db: Library, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unreturned loans past due, per genre and age bucket of days overdue.

    A loan of a book with two genres counts in both; a loan whose book has no
    genre tag counts under a null genre. Books need not exist in ``books``.
    """
    day = date_lit(as_of)
    overdue = distinct_loans(
        db["loans"].select("loan_id", "book_id", "due_date", "return_date")
    ).filter(F.col("return_date").isNull() & (F.col("due_date") < day))
    days_over = F.datediff(day, F.col("due_date"))
    bucket = F.lit(OLDEST_BUCKET)
    for lo, hi, name in reversed(AGE_BUCKETS):
        bucket = F.when(days_over.between(lo, hi), F.lit(name)).otherwise(bucket)
    tags = db["book_genres"].select("book_id", "genre_id").dropDuplicates()
    return (
        overdue.withColumn("age_bucket", bucket)
        .join(tags, "book_id", "left")
        .groupBy("genre_id", "age_bucket")
        .agg(F.count(F.lit(1)).alias("loans"))
    )


OVERDUE_AGING_SQL = """
WITH o AS (
  SELECT DISTINCT loan_id, book_id, due_date FROM loans
  WHERE return_date IS NULL AND due_date < DATE '2026-06-18'),
b AS (
  SELECT o.*, CASE WHEN DATE '2026-06-18' - due_date BETWEEN 1 AND 7 THEN '1-7'
                   WHEN DATE '2026-06-18' - due_date BETWEEN 8 AND 30 THEN '8-30'
                   WHEN DATE '2026-06-18' - due_date BETWEEN 31 AND 90 THEN '31-90'
                   ELSE 'over 90' END AS age_bucket FROM o)
SELECT t.genre_id, b.age_bucket, count(*) AS loans
FROM b LEFT JOIN (SELECT DISTINCT book_id, genre_id FROM book_genres) t ON t.book_id = b.book_id
GROUP BY t.genre_id, b.age_bucket
"""


def fine_collection_summary(db: Library) -> DataFrame:
    """Fines raised per month of creation and reason, with what is paid and outstanding."""
    zero = F.lit(0).cast("decimal(20,2)")
    amount = F.col("amount").cast("decimal(20,2)")
    return (
        db["penalties"]
        .select(F.trunc(F.to_date("created_at"), "month").alias("month"), "reason", "paid", amount.alias("amount"))
        .groupBy("month", "reason")
        .agg(
            F.count(F.lit(1)).alias("fines"),
            F.sum(F.when(F.col("paid"), 1).otherwise(0)).cast("long").alias("paid_fines"),
            F.coalesce(F.sum("amount"), zero).cast("decimal(20,2)").alias("amount"),
            F.coalesce(F.sum(F.when(F.col("paid"), F.col("amount"))), zero).cast("decimal(20,2)").alias("paid_amount"),
            F.coalesce(F.sum(F.when(~F.col("paid"), F.col("amount"))), zero)
            .cast("decimal(20,2)")
            .alias("outstanding_amount"),
        )
    )


FINE_COLLECTION_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, reason, count(*) AS fines,
       CAST(sum(CASE WHEN paid THEN 1 ELSE 0 END) AS BIGINT) AS paid_fines,
       CAST(COALESCE(sum(amount), 0) AS DECIMAL(20,2)) AS amount,
       CAST(COALESCE(sum(CASE WHEN paid THEN amount END), 0) AS DECIMAL(20,2)) AS paid_amount,
       CAST(COALESCE(sum(CASE WHEN NOT paid THEN amount END), 0) AS DECIMAL(20,2)) AS outstanding_amount
FROM penalties GROUP BY 1, 2
"""


def _month(col: str):
    return F.trunc(F.col(col), "month")


def reader_turnover(db: Library, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per calendar month: readers registered, readers whose first loan fell in
    the month, and readers whose last loan fell twelve months earlier (lapsed).

    Months with none of the three, and months after the one of ``as_of``, are
    absent: nobody has lapsed before the time has passed. Loans count once per distinct
    row; loans of readers missing from ``readers`` still count.
    """
    per_reader = distinct_loans(db["loans"].select("loan_id", "reader_id", "loan_date")).groupBy("reader_id").agg(
        F.min("loan_date").alias("first_loan"), F.max("loan_date").alias("last_loan")
    )
    registered = db["readers"].filter(F.col("registration_date").isNotNull()).select(
        _month("registration_date").alias("month"), F.lit(1).alias("registered"), F.lit(0).alias("first_loans"),
        F.lit(0).alias("lapsed"),
    )
    firsts = per_reader.select(
        _month("first_loan").alias("month"), F.lit(0).alias("registered"), F.lit(1).alias("first_loans"),
        F.lit(0).alias("lapsed"),
    )
    lapsed = per_reader.select(
        F.add_months(_month("last_loan"), 12).alias("month"), F.lit(0).alias("registered"),
        F.lit(0).alias("first_loans"), F.lit(1).alias("lapsed"),
    )
    return (
        registered.unionByName(firsts).unionByName(lapsed)
        .filter(F.col("month") <= F.lit(as_of).cast("date"))
        .groupBy("month")
        .agg(
            F.sum("registered").cast("long").alias("registered"),
            F.sum("first_loans").cast("long").alias("first_loans"),
            F.sum("lapsed").cast("long").alias("lapsed"),
        )
    )


READER_TURNOVER_SQL = """
WITH r AS (SELECT reader_id, min(loan_date) AS first_loan, max(loan_date) AS last_loan
           FROM (SELECT DISTINCT * FROM loans) l GROUP BY reader_id),
e AS (
  SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, 1 AS registered, 0 AS first_loans, 0 AS lapsed
  FROM readers WHERE registration_date IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('month', first_loan) AS DATE), 0, 1, 0 FROM r
  UNION ALL SELECT CAST(date_trunc('month', last_loan) + INTERVAL 12 MONTH AS DATE), 0, 0, 1 FROM r)
SELECT month, CAST(sum(registered) AS BIGINT) AS registered, CAST(sum(first_loans) AS BIGINT) AS first_loans,
       CAST(sum(lapsed) AS BIGINT) AS lapsed
FROM e WHERE month <= DATE '2026-06-18' GROUP BY month
"""


def genre_seasonality(db: Library) -> DataFrame:
    """Loans per genre and calendar month of the year, across all years.

    A loan of a book with two genres counts in both; tags need not point to an
    existing book. Only combinations with loans appear.
    """
    loans = distinct_loans(db["loans"].select("loan_id", "book_id", "loan_date")).filter(
        F.col("loan_date").isNotNull()
    )
    tags = db["book_genres"].select("book_id", "genre_id").dropDuplicates()
    return (
        loans.join(tags, "book_id", "inner")
        .groupBy("genre_id", F.month("loan_date").alias("month_of_year"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )


GENRE_SEASONALITY_SQL = """
SELECT bg.genre_id, CAST(month(l.loan_date) AS INTEGER) AS month_of_year, count(*) AS loans
FROM (SELECT DISTINCT * FROM loans) l
JOIN (SELECT DISTINCT book_id, genre_id FROM book_genres) bg ON bg.book_id = l.book_id
WHERE l.loan_date IS NOT NULL
GROUP BY 1, 2
"""


def copy_utilisation(db: Library, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per book and month, the share of copy-days on loan before ``as_of``.

    A loan takes one copy from its loan date up to, not including, its return
    date; an unreturned loan takes it until ``as_of``. Loans are cut into months
    before they are summed. Shares above 1 show loans that stored stock does not
    explain; books without copies have a null share.
    """
    end = F.lit(as_of).cast("date")
    month_after = F.add_months("month", 1)
    loans = (
        distinct_loans(db["loans"].select("loan_id", "book_id", "loan_date", "return_date"))
        .withColumn("until", F.least(F.coalesce("return_date", end), end))
        .filter(F.col("until") > F.col("loan_date"))
    )
    months = F.sequence(F.trunc("loan_date", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month"))
    used = (
        loans.withColumn("month", F.explode(months))
        .withColumn("days", F.datediff(F.least("until", month_after), F.greatest("loan_date", "month")))
        .groupBy("book_id", "month")
        .agg(F.sum("days").alias("loan_days"))
    )
    copy_days = F.col("total_copies").cast("long") * F.datediff(F.least(month_after, end), F.col("month"))
    return (
        db["books"].select("book_id", "total_copies").join(used, "book_id")
        .withColumn("copy_days", copy_days)
        .select(
            "book_id", "month", "loan_days", "copy_days",
            F.when(F.col("total_copies") >= 1, F.col("loan_days") / F.col("copy_days")).alias("utilisation"),
        )
    )


COPY_UTILISATION_SQL = """
WITH l AS (SELECT DISTINCT loan_id, book_id, loan_date,
                  least(coalesce(return_date, DATE '2026-06-18'), DATE '2026-06-18') AS until FROM loans),
d AS (SELECT book_id, unnest(generate_series(loan_date, until - 1, INTERVAL 1 DAY)) AS day FROM l WHERE until > loan_date),
m AS (SELECT book_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS loan_days FROM d GROUP BY 1, 2),
c AS (SELECT m.*, b.total_copies,
             CAST(b.total_copies AS BIGINT) * (least(CAST(month + INTERVAL 1 MONTH AS DATE), DATE '2026-06-18') - month) AS copy_days
      FROM m JOIN books b USING (book_id))
SELECT book_id, month, loan_days, copy_days, CASE WHEN total_copies >= 1 THEN loan_days / copy_days END AS utilisation FROM c
"""
