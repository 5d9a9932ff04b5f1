"""CSV round trip, clustered layout and the shape of the physical plans."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from conftest import data_dir
from lendwise.operators import  reports
from lendwise.plans import jobs
from lendwise.sources import storage
from lendwise.sources.exports import export_csv, read_csv_export, read_clustered, with_lookups, write_clustered
from lendwise.sources.tables import load_library, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_round_trip_keeps_blanks_quotes_nulls_and_empty_strings(spark, scratch_dir):
    # Awkward values made up for the test.
    rows = [
        ("Anna", "  O'Brien ", 'Say "hi", then leave', dt.date(2026, 1, 2), dt.date(2026, 1, 16), None, "active"),
        ("", None, "line one\nline two", dt.date(2026, 2, 1), dt.date(2026, 2, 15), dt.date(2026, 2, 3), "returned"),
        ("Zoë", "Łęcka", ",", None, dt.date(2026, 3, 1), None, "overdue "),
    ]
    df = spark.createDataFrame(rows, jobs.LEDGER_SCHEMA)
    path = export_csv(df, f"{scratch_dir}/ledger.csv", single_file=True)
    back = read_csv_export(spark, path, jobs.LEDGER_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(p).read() for p in glob.glob(f"{path}/*.csv"))
    assert text.startswith("reader_first_name,reader_last_name,book_title,")
    assert '"Say ""hi"", then leave"' in text and '""' in text


def test_ledger_export_equals_ledger(spark):
    folder = data_dir("odd")
    back = jobs.export_loan_ledger_csv_job(spark, folder)
    ledger = reports.loan_ledger(load_library(spark, folder))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, ledger.collect()), key=str)


def test_clustered_layout_keeps_rows(spark, scratch_dir):
    db = load_library(spark, data_dir("odd"))
    counts = {r.table_name: r.row_count for r in write_clustered(db, f"{scratch_dir}/layout").collect()}
    for t in ["loans", "penalties", "books"]:
        back = read_clustered(spark, f"{scratch_dir}/layout", t)
        assert counts[t] == db[t].count()
        assert back.exceptAll(db[t]).count() == 0 and db[t].exceptAll(back).count() == 0
    # Status folders let a status filter skip the returned history.
    active = read_clustered(spark, f"{scratch_dir}/layout", "loans").filter(F.col("status") == "active")
    assert "PartitionFilters: [isnotnull(status" in _plan(active)


def test_report_plans_push_filters_and_prune_columns(spark):
    db = load_library(spark, data_dir("sf0.001"))
    plan = _plan(reports.overdue_loans(db))
    loans_scan = [line for line in plan.splitlines() if "loans.parquet" in line or "loan_id:bigint" in line]
    pushed = " ".join(loans_scan)
    assert "IsNull(return_date)" in pushed and "LessThan(due_date,2026-06-18)" in pushed
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert (
        "ReadSchema: struct<loan_id:bigint,book_id:bigint,reader_id:bigint,loan_date:date,"
        "due_date:date,return_date:date>" in plan
    )


def test_no_python_outside_the_replay(spark):
    db = load_library(spark, data_dir("sf0.001"))
    for df in [reports.reader_history(db), reports.loans_per_genre(db), reports.reader_account_statement(db)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_runs_are_published_only_after_their_writes(spark, scratch_dir):
    run = storage.new_run_dir(spark, "example", scratch_dir)
    assert not storage.is_published(spark, run)
    storage.write_table(spark.range(3), f"{run}/tables", "numbers")
    assert not storage.is_published(spark, run)
    storage.publish(spark, run, ["numbers"])
    assert storage.is_published(spark, run)
    assert storage.new_run_dir(spark, "example", scratch_dir) != run


def test_a_loan_lookup_skips_row_groups(spark, scratch_dir):
    """Loans are sorted by reader and book; their Bloom filters still find one by its id."""
    loans = spark.range(200_000).selectExpr(
        "id * 7 as loan_id", "hash(id) % 1000 as book_id", "hash(id, 1) % 1000 as reader_id", "'returned' as status"
    )
    small = with_lookups(loans.repartitionByRange(8, "reader_id", "book_id").sortWithinPartitions("reader_id", "book_id").write, "loans")
    small.parquet(f"{scratch_dir}/loans")

    def rows_read(bloom):
        found = spark.read.option("parquet.filter.bloom.enabled", bloom).parquet(f"{scratch_dir}/loans").where("loan_id = 700007")
        assert len(found.collect()) == 1
        return found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()

    assert rows_read("true") * 4 < rows_read("false")
