"""The Spark replay equals applying the commands one at a time in plain Python."""

import collections
import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from conftest import data_dir
from lendwise import schema
from lendwise.operators import reports
from lendwise.plans import jobs
from lendwise.sources.tables import load_library, read_table
from sequential_model import replay_model


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _compare(new_db, outcomes, expected):
    exp_out, exp_loans, exp_books, exp_pen = expected
    assert sorted(tuple(r) for r in outcomes.collect()) == sorted(exp_out)
    for table, exp_rows, key in [
        ("loans", exp_loans, "loan_id"), ("books", exp_books, "book_id"), ("penalties", exp_pen, "penalty_id"),
    ]:
        got = {r[key]: r.asDict() for r in new_db[table].collect()}
        want = {r[key]: r for r in exp_rows}
        assert got == want, table


command = st.tuples(
    st.sampled_from(["checkout", "checkout", "return", "return", "renew"]),
    st.integers(0, 12),            # day offset
    st.sampled_from([11, 12, 12, 13, 99]),  # book (99 is unknown)
    st.sampled_from([41, 43, 99, None]),
    st.integers(-2, 20),           # due offset
    st.sampled_from([None, 61, 62, 63, 64, 66, 67, 68, 69, 70, 99]),  # loan id, some made by the log
    st.integers(0, 40),            # checkout seq pick
)


request = st.tuples(
    st.sampled_from([11, 12, 13, 14, 99, None]),   # book (13 has no copy, 99 is unknown)
    st.sampled_from([41, 42, 43, 99, None]),      # reader (43 inactive, 99 unknown)
    st.sampled_from([51, 52, 99, None]),         # employee
    st.sampled_from([-1, 0, 14, None]),        # due offset from the loan date
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_genre_readership_estimate_within_five_percent(spark, scale):
    db = load_library(spark, data_dir(scale))
    exact = {r.genre_id: r.readers for r in reports.loans_per_genre(db).collect()}
    estimate = {r.genre_id: r.readers_estimate for r in reports.approx_genre_readership(db).collect()}
    assert set(exact) == set(estimate)
    for genre, n in exact.items():
        if n == 0:
            assert estimate[genre] == 0
        else:
            assert abs(estimate[genre] - n) <= 0.05 * n, (genre, n, estimate[genre])


def test_preview_matches_model_diff(spark):
    folder = data_dir("sf0.01")
    got = {(r.table_name, r.key, r.change) for r in jobs.preview_changes_job(spark, folder).collect()}
    loans = {r["loan_id"]: r for r in _rows(folder, "loans")}
    books = _rows(folder, "books")
    penalties = _rows(folder, "penalties")
    _, new_loans, new_books, new_pen = replay_model(
        books, _rows(folder, "readers"), _rows(folder, "employees"), list(loans.values()), penalties,
        _rows(folder, "circulation_log"),
    )
    want = set()
    for table, key, before, after in [
        ("loans", "loan_id", list(loans.values()), new_loans),
        ("books", "book_id", books, new_books),
        ("penalties", "penalty_id", penalties, new_pen),
    ]:
        b = {r[key]: r for r in before}
        a = {r[key]: r for r in after}
        for k in set(b) | set(a):
            if k not in b:
                want.add((table, k, "insert"))
            elif k not in a:
                want.add((table, k, "delete"))
            elif b[k] != a[k]:
                want.add((table, k, "update"))
    assert got == want
