"""Upkeep of the catalogue: new books, authors listed twice, and notices to readers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendwise.functions.columns import date_lit, email_shape_ok
from lendwise.functions.ranking import dense_rank_by
from lendwise.operators.components import connected_components
from lendwise.operators.integrity import row_check_rules, type_bound_rules
from lendwise.operators.lifecycle import max_key
from lendwise.sources.tables import Library, distinct_loans

LINKS = {"book_authors": ("author_id", "authors"), "book_genres": ("genre_id", "genres")}


def add_catalogue_books(db: Library, arrivals: DataFrame, stage) -> tuple[Library, DataFrame, DataFrame]:
    """Add ``arrivals`` (rows like ``books``), taken in ``book_id`` order, to the books of ``db``.

    ``db`` has the links of the arrivals under their arrival ids. An arrival is
    refused for the first reason that applies: ``null_value`` (no title),
    ``check_failed``, ``too_long``, ``isbn_exists`` (in the catalogue or in an
    earlier accepted arrival) or ``publisher_not_found``. Accepted ones get new
    ids after the largest in use by either side. ``stage(df, name)`` stores an
    intermediate result.

    Returns the new library, one outcome per arrival, and the refused rows with
    their reason.
    """
    breaks = lambda rules: F.greatest(F.lit(False), *[broken for _, broken in rules])
    own_reason = (
        F.when(F.col("title").isNull(), "null_value")
        .when(breaks(row_check_rules("books")), "check_failed")
        .when(breaks(type_bound_rules("books")), "too_long")
    )
    known_isbn = db["books"].select("isbn", F.lit(True).alias("isbn_known")).distinct()
    publishers = db["publishers"].select("publisher_id", F.lit(True).alias("publisher_known")).distinct()
    checked = stage(
        arrivals.withColumn("own_reason", own_reason)
        .join(known_isbn, "isbn", "left")
        .join(publishers, "publisher_id", "left")
        .withColumn("no_publisher", F.col("publisher_id").isNotNull() & F.col("publisher_known").isNull()),
        "checked",
    )
    # Of the arrivals that fail nothing else, the first with an ISBN takes it.
    takers = checked.where("own_reason is null and isbn_known is null and not no_publisher")
    first = takers.groupBy("isbn").agg(F.min("book_id").alias("taken_by"))
    reason = (
        F.when(F.col("own_reason").isNotNull(), F.col("own_reason"))
        .when(F.col("isbn_known").isNotNull() | (F.col("taken_by") < F.col("book_id")), "isbn_exists")
        .when(F.col("no_publisher"), "publisher_not_found")
    )
    decided = stage(checked.join(first, "isbn", "left").withColumn("reason", reason), "decided")
    start = max(max_key(db["books"], "book_id"), max_key(arrivals, "book_id"))
    ranked = dense_rank_by(decided.select("book_id", "reason"), [], "book_id", "rank", F.col("reason").isNull())
    ids = stage(ranked.where("reason is null").select("book_id", (F.lit(start) + F.col("rank")).alias("new_id")), "ids")

    columns = db["books"].columns
    added = decided.join(ids, "book_id").withColumn("book_id", F.col("new_id")).select(columns)
    tables = {"books": db["books"].unionByName(added)}
    outcomes = decided.select("book_id", "reason").join(ids, "book_id", "left")
    for table, (key, parent) in LINKS.items():
        existing = db[parent].select(key).distinct()
        links = db[table].join(ids, "book_id").join(existing, key, "left_semi").select("book_id", "new_id", key).distinct()
        kept = db[table].join(arrivals.select("book_id").distinct(), "book_id", "left_anti")
        tables[table] = kept.unionByName(links.select(F.col("new_id").alias("book_id"), key))
        outcomes = outcomes.join(links.groupBy("book_id").agg(F.count("*").alias(table)), "book_id", "left")
    outcomes = outcomes.select(
        F.col("book_id").alias("arrival_id"),
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.col("new_id").alias("book_id"),
        F.coalesce("book_authors", F.lit(0)).cast("long").alias("author_links"),
        F.coalesce("book_genres", F.lit(0)).cast("long").alias("genre_links"),
    )
    return db.replace(**tables), outcomes, decided.where("reason is not null").select(*columns, "reason")


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Without outer spaces, in lower case and composed Unicode; accents stay. Nulls stay null."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.strip(" ").lower()), na_action="ignore")


def merge_duplicate_authors(db: Library, stage) -> tuple[Library, DataFrame]:
    """Merge authors with the same names and birth date into the one with the lowest id.

    Authors without a birth date or a name stay apart. Returns the new library
    and, per author merged away, ``kept_author_id`` and the number of ``books``
    that were linked to the author.
    """
    person = [plain_name("first_name").alias("first"), plain_name("last_name").alias("last"), "birth_date"]
    people = stage(db["authors"].select("author_id", *person).dropna(), "people")
    kept = people.groupBy("first", "last", "birth_date").agg(F.min("author_id").alias("kept_author_id"))
    merged = stage(
        people.join(kept, ["first", "last", "birth_date"]).where("author_id <> kept_author_id").select("author_id", "kept_author_id"),
        "merged",
    )
    links = db["book_authors"].join(merged, "author_id", "left")
    moved = links.withColumn("author_id", F.coalesce("kept_author_id", "author_id")).select(db["book_authors"].columns).distinct()
    books = db["book_authors"].join(merged.select("author_id"), "author_id").groupBy("author_id").agg(F.countDistinct("book_id").alias("books"))
    report = merged.join(books, "author_id", "left").withColumn("books", F.coalesce("books", F.lit(0)).cast("long"))
    return db.replace(authors=db["authors"].join(merged, "author_id", "left_anti").select(db["authors"].columns), book_authors=moved), report


def group_editions(db: Library, stage) -> DataFrame:
    """For each book its work, how many editions the work has, and how many of their copies are in.

    Editions of a work have the same title and share an author, or are linked by
    a chain of such pairs; ``work_id`` is the lowest ``book_id`` among them. Titles
    compare like authors' names, and authors listed twice count as one. A book
    without a title or a listed author is a work of its own.

    Books that share title and author are all linked to the first of them, so a
    title with very many editions gives as many links, not pairs.
    """
    persons, _ = merge_duplicate_authors(db, stage)
    credits = persons["book_authors"].join(persons["authors"].select("author_id").distinct(), "author_id", "left_semi")
    titles = db["books"].where("title is not null").select("book_id", plain_name("title").alias("title"))
    credited = stage(titles.join(credits, "book_id"), "credited_titles")
    first = credited.groupBy("title", "author_id").agg(F.min("book_id").alias("first_id"))
    links = credited.join(first, ["title", "author_id"]).select(F.col("book_id").alias("a"), F.col("first_id").alias("b"))
    works = connected_components(links).select(F.col("node").alias("book_id"), F.col("root").alias("work_id"))
    copies = F.greatest(F.coalesce("available_copies", F.lit(0)), F.lit(0)).alias("copies")
    books = db["books"].select("book_id", copies).join(works, "book_id", "left").withColumn("work_id", F.coalesce("work_id", "book_id"))
    books = stage(books, "books_by_work")
    sums = books.groupBy("work_id").agg(F.count("*").alias("editions"), F.sum("copies").cast("long").alias("copies_in"))
    return books.join(sums, "work_id").select("book_id", "work_id", "editions", "copies_in")


def reader_notices(db: Library, as_of, days_ahead: int = 3) -> DataFrame:
    """The notices of a day: loans due within ``days_ahead`` days, and unpaid fines charged on ``as_of``.

    Dates decide whether a loan is out, not its stored status. Notices to
    missing readers drop out. ``deliverable`` tells whether the reader's e-mail
    address has the declared shape.
    """
    day = date_lit(as_of)
    loans = distinct_loans(db["loans"].select("loan_id", "book_id", "reader_id", "loan_date", "due_date", "return_date", "status", "employee_id"))
    due = loans.where(F.col("return_date").isNull() & F.col("due_date").between(day, F.date_add(day, days_ahead)))
    fines = db["penalties"].where(~F.col("paid") & (F.col("created_at").cast("date") == day)).select("penalty_id", "loan_id", "amount")
    common = ["loan_id", "book_id", "reader_id", "due_date"]
    none = lambda kind: F.lit(None).cast(kind)
    notices = due.select(
        F.lit("due_soon").alias("kind"), *common, none("long").alias("penalty_id"), none("decimal(10,2)").alias("amount")
    ).unionByName(fines.join(loans, "loan_id").select(F.lit("fine").alias("kind"), *common, "penalty_id", "amount"))
    deliverable = F.coalesce(email_shape_ok(F.col("email")), F.lit(False))
    return (
        notices.join(db["readers"].select("reader_id", "email"), "reader_id")
        .join(db["books"].select("book_id", "title"), "book_id", "left")
        .select("kind", "loan_id", "penalty_id", "reader_id", "email", deliverable.alias("deliverable"), "title", "due_date", "amount")
    )
