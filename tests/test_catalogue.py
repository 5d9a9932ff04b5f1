"""Catalogue upkeep and notices on the small made-up library, with results worked out by hand."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql.types import StructField, StructType

from conftest import data_dir
from lendwise import schema
from lendwise.operators import catalogue
from lendwise.sources.tables import load_library


def keep(df, name):
    return df.cache()


def table(spark, name, rows):
    """Rows of a table that may hold nulls anywhere."""
    return spark.createDataFrame(rows, StructType([StructField(f.name, f.dataType) for f in schema.SCHEMAS[name].fields]))


@pytest.mark.parametrize("merged_first", [False, True])
def test_editions_equal_a_plain_search(spark, merged_first):
    db = load_library(spark, data_dir("sf0.001"))
    plain = lambda text: unicodedata.normalize("NFC", text.strip(" ").lower())
    persons = {}
    for row in db["authors"].collect():
        whole = None not in (row.first_name, row.last_name, row.birth_date)
        persons[row.author_id] = (plain(row.first_name), plain(row.last_name), row.birth_date) if whole else row.author_id
    writers = {}
    for row in db["book_authors"].collect():
        if row.author_id in persons:
            writers.setdefault(row.book_id, set()).add(persons[row.author_id])
    books = {row.book_id: row for row in db["books"].collect()}
    by_title = {}
    for book_id, row in books.items():
        if row.title is not None:
            by_title.setdefault(plain(row.title), []).append(book_id)
    work = {book_id: {book_id} for book_id in books}
    for group in by_title.values():
        for a in group:
            for b in group:
                if writers.get(a, set()) & writers.get(b, set()) and work[a] is not work[b]:
                    work[a] |= work[b]
                    for book_id in work[a]:
                        work[book_id] = work[a]
    want = {b: (min(w), len(w), sum(max(0, books[i].available_copies or 0) for i in w)) for b, w in work.items()}
    if merged_first:
        db, _ = catalogue.merge_duplicate_authors(db, keep)
    assert {row.book_id: tuple(row)[1:] for row in catalogue.group_editions(db, keep).collect()} == want
    assert max(size for _, size, _ in want.values()) > 1
