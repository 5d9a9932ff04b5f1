"""Batch jobs: one function per job, each taking ``(spark, tables_dir)``.

A job reads the lending tables and logs under ``tables_dir``, runs one
operator over all of them and returns its result as a DataFrame. Jobs that
change tables write the new tables into a fresh run folder under the shared
folder named by ``spark.checkpoint.dir`` and publish the run only after every
write succeeded; the returned frame is read back from what was written.

Parameters keep the defaults the library's desk uses; the report date
``as_of`` defaults to the catalogue snapshot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators import access, catalogue, commands, integrity, lifecycle, planning, replay, reports, writes
from lendwise.plans import requests as rq
from lendwise.streaming import access as access_stream
from lendwise.streaming import accounts as account_stream
from lendwise.streaming import circulation as circulation_stream
from lendwise.sources import exports, loader, storage
from lendwise.sources.tables import Library, checkout_commands, distinct_loans, load_library, read_table

AS_OF = "2026-06-18"


class Run:
    """A fresh output folder for one job run, with staging and publishing."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.dir = storage.new_run_dir(spark, job, out_dir)
        self.tables: list[str] = []

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        return storage.written(df, f"{self.dir}/_stage", name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.tables.append(name)
        return storage.written(df, f"{self.dir}/tables", name)

    def write_library(self, db: Library, names: list[str]) -> Library:
        return Library({t: self.write(db[t], t) for t in names})

    def write_changes(self, table: str, changes: DataFrame) -> DataFrame:
        """Write only what changed in a table (see ``changed_rows`` and ``deleted_rows``)."""
        self.tables.append(f"changes/{table}")
        return storage.written(changes, f"{self.dir}/changes", table)

    def write_touched(self, db: Library, **keys: DataFrame) -> None:
        """Write the rows of each named table whose key is among the given ones."""
        for table, touched in keys.items():
            rows = db[table].join(touched.distinct(), touched.columns, "left_semi").select(*db[table].columns)
            self.write_changes(table, storage.changed_rows(rows))

    def write_new_loans(self, old_db: Library, db: Library) -> None:
        """Write the loans that ``db`` has after the last one in ``old_db``; the older ones are not read for it."""
        last = lifecycle.max_key(old_db["loans"], "loan_id")
        self.write_changes("loans", storage.changed_rows(db["loans"].filter(F.col("loan_id") > last)))

    def publish(self) -> None:
        storage.publish(self.spark, self.dir, self.tables)


def _db(spark: SparkSession, tables_dir: str) -> Library:
    return load_library(spark, tables_dir)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "circulation_log")


# Reports -----------------------------------------------------------------


def books_by_author_job(spark: SparkSession, tables_dir: str, last_name: str | None = None) -> DataFrame:
    """Books by an author surname; without one, the surname with the most books."""
    db = _db(spark, tables_dir)
    name = reports.busiest_surname(db) if last_name is None else last_name
    return reports.books_by_author(db, name)


def readers_by_genre_job(spark, tables_dir, genre="Science Fiction"):
    return reports.readers_by_genre(_db(spark, tables_dir), genre)


def loans_last_month_job(spark, tables_dir, as_of=AS_OF):
    return reports.loans_last_month(_db(spark, tables_dir), as_of)


def overdue_loans_job(spark, tables_dir, as_of=AS_OF):
    return reports.overdue_loans(_db(spark, tables_dir), as_of)


def loans_per_reader_job(spark, tables_dir, min_loans=1):
    return reports.loans_per_reader(_db(spark, tables_dir), min_loans)


def never_borrowed_books_job(spark, tables_dir):
    return reports.never_borrowed_books(_db(spark, tables_dir))


def readers_with_open_loans_job(spark, tables_dir, more_than=1):
    return reports.readers_with_open_loans(_db(spark, tables_dir), more_than)


def people_directory_job(spark, tables_dir):
    return reports.people_directory(_db(spark, tables_dir))


def books_not_on_loan_job(spark, tables_dir):
    return reports.books_not_on_loan(_db(spark, tables_dir))


def readers_of_both_genres_job(spark, tables_dir, a="Novel", b="History"):
    return reports.readers_of_both_genres(_db(spark, tables_dir), a, b)


def reader_history_job(spark, tables_dir):
    return reports.reader_history(_db(spark, tables_dir))


def loan_ledger_job(spark, tables_dir):
    return reports.loan_ledger(_db(spark, tables_dir))


def latest_matching_loan_job(spark, tables_dir):
    return reports.latest_matching_loan(_db(spark, tables_dir))


def loans_by_id_job(spark, tables_dir):
    return reports.loans_by_id(_db(spark, tables_dir), rq.returned_loan_ids(_log(spark, tables_dir)))


def book_stock_job(spark, tables_dir):
    return reports.book_stock(_db(spark, tables_dir), rq.checkout_book_ids(_log(spark, tables_dir)))


def loan_penalties_job(spark, tables_dir):
    return reports.loan_penalties(_db(spark, tables_dir), rq.returned_loan_ids(_log(spark, tables_dir)))


def monthly_loan_counts_job(spark, tables_dir):
    return reports.monthly_loan_counts(_db(spark, tables_dir))


def loans_per_genre_job(spark, tables_dir):
    return reports.loans_per_genre(_db(spark, tables_dir))


def approx_genre_readership_job(spark, tables_dir):
    return reports.approx_genre_readership(_db(spark, tables_dir))


def stale_status_audit_job(spark, tables_dir, as_of=AS_OF):
    return reports.stale_status_audit(_db(spark, tables_dir), as_of)


def stock_reconciliation_job(spark, tables_dir):
    return reports.stock_reconciliation(_db(spark, tables_dir))


def reader_account_statement_job(spark, tables_dir, as_of=AS_OF):
    return reports.reader_account_statement(_db(spark, tables_dir), as_of)


# Lifecycle ----------------------------------------------------------------


def book_availability_job(spark, tables_dir):
    return lifecycle.book_availability(_db(spark, tables_dir), rq.checkout_book_ids(_log(spark, tables_dir)))


def reader_overdue_counts_job(spark, tables_dir, as_of=AS_OF):
    db = _db(spark, tables_dir)
    log = _log(spark, tables_dir)
    ids = db["readers"].select("reader_id").unionByName(
        log.filter(F.col("kind") == "checkout").select("reader_id")
    )
    return lifecycle.reader_overdue_counts(db, ids, as_of)


def derive_loan_status_job(spark, tables_dir, as_of=AS_OF):
    return lifecycle.derive_loan_status(_db(spark, tables_dir)["loans"], as_of)


def assess_late_penalties_job(spark, tables_dir, as_of=AS_OF, out_dir=None):
    """Append the automatic fine to late returns without one; returns the new fines."""
    db = _db(spark, tables_dir)
    run = Run(spark, "assess_late_penalties", out_dir)
    new_db, fines = lifecycle.assess_late_penalties(db, as_of)
    fines = run.stage(fines, "new_fines")
    run.write_changes("penalties", storage.changed_rows(fines))
    run.publish()
    return fines


def process_checkouts_job(spark, tables_dir, out_dir=None):
    """Apply the logged checkouts against stored stock; returns one outcome per request."""
    db = _db(spark, tables_dir)
    run = Run(spark, "process_checkouts", out_dir)
    requests = run.stage(rq.checkout_requests(_log(spark, tables_dir)), "requests")
    new_db, outcomes, judged = lifecycle.process_checkouts(db, requests, stage=run.stage)
    out = run.write(outcomes, "outcomes")
    run.write_new_loans(db, new_db)
    run.write_touched(new_db, books=judged.filter("accepted").select("book_id"))
    run.publish()
    return out


def process_returns_job(spark, tables_dir, out_dir=None):
    """Apply the logged returns of snapshot loans; returns one outcome per request."""
    db = _db(spark, tables_dir)
    run = Run(spark, "process_returns", out_dir)
    requests = run.stage(rq.snapshot_return_requests(_log(spark, tables_dir)), "requests")
    new_db, outcomes, _ = lifecycle.process_returns(db, requests, stage=run.stage)
    out = run.write(outcomes, "outcomes")
    ended = out.filter("accepted").select("loan_id")
    run.write_touched(new_db, loans=ended, books=new_db["loans"].join(ended, "loan_id", "left_semi").select("book_id"), penalties=ended)
    run.publish()
    return out


def insert_loans_job(spark, tables_dir, as_of=AS_OF, out_dir=None):
    """Insert the logged checkouts directly as loan rows, screened by the table's rules."""
    db = _db(spark, tables_dir)
    run = Run(spark, "insert_loans", out_dir)
    rows = rq.checkout_requests(_log(spark, tables_dir))
    new_db, outcomes = lifecycle.insert_loans(db, rows, as_of, stage=run.stage)
    run.write_new_loans(db, new_db)
    run.publish()
    return outcomes


def update_loans_job(spark, tables_dir, as_of=AS_OF, out_dir=None):
    """Set return dates on the loans the log names, re-deriving status and fining once."""
    db = _db(spark, tables_dir)
    run = Run(spark, "update_loans", out_dir)
    changes = rq.first_return_dates(_log(spark, tables_dir))
    new_db, result = lifecycle.update_loans(db, changes, as_of, stage=run.stage)
    result = run.stage(result, "result")
    dated = result.filter("accepted").select("loan_id")
    run.write_touched(new_db, loans=dated, penalties=dated)
    run.publish()
    return result


# Integrity ----------------------------------------------------------------


def check_not_null_job(spark, tables_dir):
    return integrity.check_not_null(_db(spark, tables_dir))


def check_primary_keys_job(spark, tables_dir):
    return integrity.check_primary_keys(_db(spark, tables_dir))


def check_unique_job(spark, tables_dir):
    return integrity.check_unique(_db(spark, tables_dir))


def check_row_rules_job(spark, tables_dir):
    return integrity.check_row_rules(_db(spark, tables_dir))


def check_type_bounds_job(spark, tables_dir):
    return integrity.check_type_bounds(_db(spark, tables_dir))


def check_foreign_keys_job(spark, tables_dir):
    return integrity.check_foreign_keys(_db(spark, tables_dir))


def audit_library_integrity_job(spark, tables_dir, out_dir=None):
    """Audit all ten tables against every declared rule and write the violations table."""
    run = Run(spark, "audit_library_integrity", out_dir)
    out = run.write(integrity.audit_library_integrity(_db(spark, tables_dir)), "violations")
    run.publish()
    return out


# Circulation log ----------------------------------------------------------


def validate_circulation_log_job(spark, tables_dir, out_dir=None):
    """Quarantine problem commands and pass each clean seq on once."""
    run = Run(spark, "validate_circulation_log", out_dir)
    problems, passed = commands.validate_circulation_log(_log(spark, tables_dir))
    out = run.write(problems, "quarantine")
    run.write(passed, "commands")
    run.publish()
    return out


def _screened_log(spark, tables_dir, run: Run):
    """The screened log, the commands to apply, and outcomes that refuse conflicting copies."""
    screened = run.stage(commands.screen_commands(_log(spark, tables_dir)), "screened")
    conflicting = screened.filter(F.col("problem") == "conflicting_copies")
    applicable = screened.join(conflicting.select("seq"), "seq", "left_anti").select(*commands.LOG_COLUMNS)
    refused = conflicting.select(
        "seq", "kind", F.lit(False).alias("accepted"), F.col("problem").alias("reason"),
        F.lit(None).cast("long").alias("loan_id"),
    )
    return screened, applicable, refused


def replay_circulation_job(spark, tables_dir, out_dir=None):
    """Apply the whole interleaved log in seq order; returns the outcome log."""
    run = Run(spark, "replay_circulation", out_dir)
    screened, applicable, refused = _screened_log(spark, tables_dir, run)
    new_db, outcomes, _ = replay.replay(_db(spark, tables_dir), applicable, stage=run.stage)
    run.write(screened.filter(F.col("problem").isNotNull()).select("seq", "problem", "copies"), "quarantine")
    out = run.write(outcomes.unionByName(refused), "outcomes")
    run.write_library(new_db, ["books", "loans", "penalties"])
    run.publish()
    return out


def circulation_outcome_counts_job(spark, tables_dir, out_dir=None):
    """Commands per kind and reason in a replay of the whole log."""
    run = Run(spark, "circulation_outcome_counts", out_dir)
    _, applicable, refused = _screened_log(spark, tables_dir, run)
    outcomes, _, _ = replay.judge(_db(spark, tables_dir), applicable, stage=run.stage)
    return replay.outcome_counts(outcomes.unionByName(refused))


def preview_changes_job(spark, tables_dir, out_dir=None):
    """Rows a replay of the log would insert, update or delete; writes no lending table."""
    run = Run(spark, "preview_changes", out_dir)
    before = _db(spark, tables_dir)
    _, applicable, _ = _screened_log(spark, tables_dir, run)
    changed, outcomes, loans = replay.replay_changes(before, applicable, stage=run.stage)
    changed = changed.replace(penalties=run.stage(changed["penalties"], "fines"))
    touched = replay.touched_keys(changed, outcomes, changed["penalties"])
    return run.stage(commands.preview_changes(before.replace(loans=loans), changed, touched), "changes")


# Table writes -------------------------------------------------------------


def adjust_stock_job(spark, tables_dir, out_dir=None):
    """Net copy-count changes per book from the log's checkouts and returns."""
    db = _db(spark, tables_dir)
    log = _log(spark, tables_dir)
    taken = log.filter((F.col("kind") == "checkout") & F.col("book_id").isNotNull()).dropDuplicates(
        ["seq"]
    ).select("book_id", F.lit(-1).alias("delta"))
    back = (
        log.filter(F.col("kind") == "return")
        .dropDuplicates(["seq"])
        .select("loan_id")
        .join(distinct_loans(db["loans"].select("loan_id", "book_id")), "loan_id")
        .select("book_id", F.lit(1).alias("delta"))
    )
    run = Run(spark, "adjust_stock", out_dir)
    new_db, outcomes = writes.adjust_stock(db, taken.unionByName(back), stage=run.stage)
    run.write_touched(new_db, books=outcomes.filter("accepted").select("book_id"))
    run.publish()
    return outcomes


def apply_defaults_job(spark, tables_dir, as_of=AS_OF):
    """The log's checkouts as loan inserts with omitted columns defaulted."""
    rows = checkout_commands(_log(spark, tables_dir)).select(
        "seq", "book_id", "reader_id", "employee_id", "due_date"
    )
    return writes.apply_defaults("loans", rows, as_of).drop("loan_id")


def assign_ids_job(spark, tables_dir):
    """New loan ids for the log's seqs, following the largest loan id in use."""
    db = _db(spark, tables_dir)
    seqs = _log(spark, tables_dir).select("seq").distinct()
    return writes.assign_ids(seqs, writes.next_key(db, "loans"))


def insert_if_absent_job(spark, tables_dir):
    """Unpaid fines inserted into the paid ones where their loan has no fine yet."""
    penalties = _db(spark, tables_dir)["penalties"]
    return writes.insert_if_absent(
        penalties.filter(F.col("paid")), penalties.filter(~F.col("paid")), "loan_id", "penalty_id"
    )


def pay_penalties_job(spark, tables_dir, out_dir=None):
    """Pay the fines of loans the log returns; repeats change nothing."""
    db = _db(spark, tables_dir)
    ids = db["penalties"].join(rq.returned_loan_ids(_log(spark, tables_dir)), "loan_id", "left_semi")
    run = Run(spark, "pay_penalties", out_dir)
    new_db, outcome = writes.pay_penalties(db, ids)
    run.write_touched(new_db, penalties=outcome.filter("changed").select("penalty_id"))
    run.publish()
    return outcome


def update_rows_job(spark, tables_dir, as_of=AS_OF, out_dir=None):
    """Assign loans without an employee to the self-service account (employee 1)."""
    db = _db(spark, tables_dir)
    changes = (
        distinct_loans(db["loans"]).filter(F.col("employee_id").isNull())
        .select("loan_id", F.lit(1).cast("long").alias("employee_id"))
    )
    run = Run(spark, "update_rows", out_dir)
    new_db, touched = writes.update_rows(db, "loans", changes, "loan_id", as_of)
    touched = run.write_changes("loans", storage.changed_rows(touched))
    run.publish()
    return touched.select("loan_id", "employee_id", "status")


def update_key_cascade_job(spark, tables_dir, as_of=AS_OF, out_dir=None, offset=1_000_000_000_000_000):
    """Move every reader id up by ``offset`` and carry it into their loans."""
    db = _db(spark, tables_dir)
    mapping = db["readers"].select(
        F.col("reader_id").alias("old"), (F.col("reader_id") + F.lit(offset)).alias("new")
    )
    run = Run(spark, "update_key_cascade", out_dir)
    new_db, _, rewritten = writes.update_key_cascade(db, "readers", mapping, as_of)
    run.write_library(new_db, ["readers", "loans"])
    run.publish()
    return rewritten


def add_catalogue_books_job(spark, tables_dir, since="2026-01-01", out_dir=None):
    """Add the books created from ``since`` on to the catalogue of the older ones; returns one outcome each."""
    db = _db(spark, tables_dir)
    older = F.coalesce(F.col("created_at") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    run = Run(spark, "add_catalogue_books", out_dir)
    new_db, outcomes, refused = catalogue.add_catalogue_books(
        db.replace(books=db["books"].filter(older)), db["books"].filter(~older), stage=run.stage
    )
    run.write_library(new_db, ["books", "book_authors", "book_genres"])
    run.write(refused, "refused_books")
    outcomes = run.write(outcomes, "outcomes")
    run.publish()
    return outcomes


def merge_duplicate_authors_job(spark, tables_dir, out_dir=None):
    """List each author once; returns the authors merged away."""
    run = Run(spark, "merge_duplicate_authors", out_dir)
    new_db, merged = catalogue.merge_duplicate_authors(_db(spark, tables_dir), stage=run.stage)
    run.write_library(new_db, ["authors", "book_authors"])
    merged = run.write(merged, "merged_authors")
    run.publish()
    return merged


def group_editions_job(spark, tables_dir, out_dir=None):
    """Group the editions of the catalogue into works."""
    run = Run(spark, "group_editions", out_dir)
    return catalogue.group_editions(_db(spark, tables_dir), stage=run.stage)


def reader_notices_job(spark, tables_dir, as_of=AS_OF, days_ahead=3, out_dir=None):
    """Prepare the day's notices; undeliverable ones are also written apart."""
    run = Run(spark, "reader_notices", out_dir)
    notices = run.stage(catalogue.reader_notices(_db(spark, tables_dir), as_of, days_ahead), "notices")
    run.write(notices.filter("deliverable"), "deliverable")
    run.write(notices.filter("not deliverable"), "undeliverable")
    run.publish()
    return notices


def purge_inactive_readers_job(spark, tables_dir, out_dir=None):
    """Delete inactive readers with no loan history; returns the deleted readers."""
    db = _db(spark, tables_dir)
    run = Run(spark, "purge_inactive_readers", out_dir)
    new_db, deleted = writes.purge_inactive_readers(db, stage=run.stage)
    run.write_changes("readers", storage.deleted_rows("readers", deleted))
    run.publish()
    return deleted


def delete_restrict_job(spark, tables_dir, out_dir=None):
    """Delete authors without a birth date unless a book still names them."""
    db = _db(spark, tables_dir)
    keys = db["authors"].filter(F.col("birth_date").isNull()).select("author_id")
    run = Run(spark, "delete_restrict", out_dir)
    new_db, outcomes, _ = writes.delete_rows(db, "authors", keys, stage=run.stage)
    run.write_changes("authors", storage.deleted_rows("authors", outcomes.filter("deleted")))
    run.publish()
    return outcomes


def delete_cascade_job(spark, tables_dir, out_dir=None):
    """Delete books without copies unless loaned; their author and genre links go too."""
    db = _db(spark, tables_dir)
    keys = db["books"].filter(F.col("total_copies") <= 0).select("book_id")
    run = Run(spark, "delete_cascade", out_dir)
    new_db, outcomes, removed = writes.delete_rows(db, "books", keys, stage=run.stage)
    counts = outcomes
    for child, name in [("book_authors", "authors_removed"), ("book_genres", "genres_removed")]:
        per_book = removed[child].groupBy("book_id").agg(F.count(F.lit(1)).alias(name))
        counts = counts.join(per_book, "book_id", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("long")
        )
    result = run.stage(counts.select("book_id", "deleted", "reason", "authors_removed", "genres_removed"), "outcomes")
    run.write_changes("books", storage.deleted_rows("books", result.filter("deleted")))
    for links in ("book_authors", "book_genres"):
        run.write_changes(links, storage.deleted_rows(links, removed[links]))
    run.publish()
    return result


def delete_set_null_job(spark, tables_dir, out_dir=None):
    """Delete publishers repeating an earlier publisher's name; their books lose the reference."""
    db = _db(spark, tables_dir)
    named = db["publishers"].filter(F.col("name").isNotNull())
    firsts = named.groupBy("name").agg(F.min("publisher_id").alias("_first"))
    keys = (
        named.join(firsts, "name")
        .filter(F.col("publisher_id") > F.col("_first"))
        .select("publisher_id")
    )
    run = Run(spark, "delete_set_null", out_dir)
    new_db, outcomes, removed = writes.delete_rows(db, "publishers", keys, stage=run.stage)
    cleared = run.stage(
        removed["books"].select("book_id", F.col("publisher_id").alias("former_publisher_id")), "cleared"
    )
    run.write_changes("publishers", storage.deleted_rows("publishers", outcomes.filter("deleted")))
    run.write_touched(new_db, books=cleared.select("book_id"))
    run.publish()
    return cleared


# Sources, sinks and access ------------------------------------------------


def load_library_tables_job(spark, tables_dir, out_dir=None):
    """Load the ten raw tables with declared types, quarantining rule-breaking rows."""
    run = Run(spark, "load_library_tables", out_dir)
    counts = loader.load_library_tables(spark, tables_dir, run.dir)
    out = run.write(counts, "counts")
    run.publish()
    return out


def load_consistent_library_job(spark, tables_dir, out_dir=None):
    """Load the ten raw tables so that every declared rule holds; returns the refused rows' keys and reasons."""
    run = Run(spark, "load_consistent_library", out_dir)
    refused = loader.load_consistent_library(spark, tables_dir, run.dir)
    run.publish()
    return refused


LEDGER_SCHEMA = T.StructType([
    T.StructField("reader_first_name", T.StringType()),
    T.StructField("reader_last_name", T.StringType()),
    T.StructField("book_title", T.StringType()),
    T.StructField("loan_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("return_date", T.DateType()),
    T.StructField("status", T.StringType()),
])


def export_loan_ledger_csv_job(spark, tables_dir, out_dir=None, single_file=False):
    """Write the loan ledger as CSV and return it read back from the file."""
    run = Run(spark, "export_loan_ledger_csv", out_dir)
    path = exports.export_csv(reports.loan_ledger(_db(spark, tables_dir)), f"{run.dir}/loan_ledger.csv", single_file)
    run.tables.append("loan_ledger.csv")
    run.publish()
    return exports.read_csv_export(spark, path, LEDGER_SCHEMA)


def write_clustered_layout_job(spark, tables_dir, out_dir=None):
    """Store the ten tables laid out for their common lookups; returns row counts."""
    run = Run(spark, "write_clustered_layout", out_dir)
    counts = exports.write_clustered(_db(spark, tables_dir), f"{run.dir}/tables")
    out = run.stage(counts, "counts")
    run.publish()
    return out


def publish_role_extract_job(spark, tables_dir, out_dir=None):
    """Write, per role, exactly the tables it may read, with a manifest."""
    db = _db(spark, tables_dir)
    run = Run(spark, "publish_role_extract", out_dir)
    manifests = [access.publish_role_extract(db, role, f"{run.dir}/{role}") for role in access.ROLES]
    manifest = manifests[0]
    for m in manifests[1:]:
        manifest = manifest.unionByName(m)
    out = run.write(manifest, "manifest")
    run.publish()
    return out


def authorize_requests_job(spark, tables_dir):
    """Label each distinct access request allowed or denied under the grant matrix."""
    return access.authorize_requests(read_table(spark, tables_dir, "access_log"))


# Streaming ----------------------------------------------------------------


def stream_circulation_job(spark, tables_dir, out_dir=None):
    """Run the circulation stream over the whole log; returns the outcome rows."""
    run = Run(spark, "stream_circulation", out_dir)
    query, state = circulation_stream.start_circulation_stream(spark, tables_dir, run.dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return state.outcomes()


def stream_reader_accounts_job(spark, tables_dir, as_of="2027-06-18", out_dir=None):
    """Run the circulation stream over the whole log; returns the readers' totals that it kept."""
    run = Run(spark, "stream_reader_accounts", out_dir)
    query, state = account_stream.start_account_stream(spark, tables_dir, run.dir, as_of)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return state.totals()


def stream_authorize_requests_job(spark, tables_dir, out_dir=None):
    """Run the access-labelling stream over the whole log; returns the labelled rows."""
    run = Run(spark, "stream_authorize_requests", out_dir)
    query = access_stream.start_access_stream(spark, tables_dir, run.dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(
        "request_id bigint, ts timestamp, login string, session_role string, table_name string, "
        "action string, allowed boolean"
    ).parquet(f"{run.dir}/labelled")


# Further desk reports ------------------------------------------------------


def overdue_aging_job(spark, tables_dir, as_of=AS_OF):
    """Overdue loans per genre and age bucket, for desk follow-up."""
    return reports.overdue_aging(_db(spark, tables_dir), as_of)


def fine_collection_summary_job(spark, tables_dir):
    """Fines raised, paid and outstanding per month and reason."""
    return reports.fine_collection_summary(_db(spark, tables_dir))


def reader_turnover_job(spark, tables_dir, as_of=AS_OF):
    """Readers registered, starting to borrow and lapsing, per month up to ``as_of``."""
    return reports.reader_turnover(_db(spark, tables_dir), as_of)


def copy_utilisation_job(spark, tables_dir, as_of=AS_OF):
    """Share of copy-days on loan per book and month, to spot short and idle titles."""
    return reports.copy_utilisation(_db(spark, tables_dir), as_of)


def genre_seasonality_job(spark, tables_dir):
    """Loans per genre and month of the year, to plan stock by season."""
    return reports.genre_seasonality(_db(spark, tables_dir))


def extra_copies_needed_job(spark, tables_dir):
    """Copies each book would have needed to serve every valid checkout of the log."""
    run = Run(spark, "extra_copies_needed")
    _, applicable, _ = _screened_log(spark, tables_dir, run)
    return planning.extra_copies_needed(_db(spark, tables_dir), applicable)


def recommend_books_job(spark, tables_dir):
    """Ten new books for every reader who has borrowed before."""
    return planning.recommend_books(_db(spark, tables_dir))
