"""Closing the circulation log month by month, with each close starting from the one before.

Every close is a published run of its own. A list under ``closes`` names the runs
in order, and a month is added to it only after its run was published. So when a
close fails, the next call leaves the finished months alone and repeats the
broken one from the last published tables.

A run holds all rows that differ from the source tables, those of earlier months
included. Opening any month thus reads the source and one set of changes, however
many closes came before.

Closes only change loans that the log names or makes. Those are taken out of the loan
history once; of the others, the closes need no more than how many are out per due date.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import date_lit, utc_date
from lendwise.operators import commands, replay
from lendwise.plans.jobs import Run
from lendwise.sources import storage
from lendwise.sources.tables import Library, distinct_loans, load_library, read_table

CHANGED = ["loans", "books", "penalties"]


def closed_months(spark: SparkSession, root: str) -> list[tuple[dt.date, str]]:
    """The finished closes under ``root``, oldest first: each month's first day and its run folder."""
    rows = storage.read_if_present(lambda: spark.read.schema("month date, run string").json(f"{root}/closes"))
    return [] if rows is None else sorted((row["month"], row["run"]) for row in rows.distinct().collect())


def moving_loans(db: Library, log: DataFrame) -> DataFrame:
    """The distinct stored loans that ``log`` names, and the latest one, whose id new loans follow."""
    ids = log.filter(F.col("kind") == "return").select("loan_id").union(db["loans"].agg(F.max("loan_id")))
    return distinct_loans(db["loans"].join(ids.filter(F.col("loan_id").isNotNull()).distinct(), "loan_id", "left_semi").select(*db["loans"].columns))


def out_by_due_date(loans: DataFrame) -> DataFrame:
    """Loans still out, counted per ``due_date``."""
    out = distinct_loans(loans.select("loan_id", "due_date", "return_date", "status").filter(F.col("return_date").isNull()))
    return out.groupBy("due_date").agg(F.count("*").alias("loans"))


def standing(db: Library, month: dt.date, others: DataFrame | None = None) -> DataFrame:
    """One row: loans still out, those due before the next month begins, and unpaid fines.

    ``others`` counts loans that ``db`` leaves out, as ``out_by_due_date`` does.
    """
    due = F.col("due_date") < F.add_months(date_lit(month), 1)
    loans = out_by_due_date(db["loans"])
    loans = loans if others is None else loans.unionByName(others)
    fines = db["penalties"].distinct().filter(~F.col("paid"))
    out = loans.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in (("open_loans", F.col("loans")), ("overdue_loans", F.when(due, F.col("loans"))))])
    owed = fines.agg(
        F.count("*").alias("unpaid_fines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("unpaid_amount")
    )
    return out.join(owed)


def close_month(
    spark: SparkSession, source_dir: str, log: DataFrame, month: dt.date, root: str, earlier: list[str],
    moving: DataFrame | None = None, others: DataFrame | None = None,
) -> str:
    """Apply one month's screened commands to the tables of the last run in ``earlier`` and publish the result.

    Refuses to start from a run that was not published. ``moving`` may hold the
    stored loans that closes can change (see ``moving_loans``) and ``others`` the
    count of the rest that are out; by default all loans are read. Returns the new run's folder.
    """
    run = Run(spark, f"{month:%Y-%m}", root)
    source = load_library(spark, source_dir)
    source = source if moving is None else source.replace(loans=moving)
    db = storage.open_run(spark, earlier[-1], source) if earlier else source
    prior = spark.read.parquet(*[f"{folder}/tables/outcomes" for folder in earlier]) if earlier else None
    conflicting = F.coalesce(F.col("problem") == "conflicting_copies", F.lit(False))
    changed, outcomes, _ = replay.replay_changes(db, log.filter(~conflicting).select(*commands.LOG_COLUMNS), prior, run.stage)
    refused = log.filter(conflicting).select("seq", "kind", F.lit(False).alias("accepted"), F.col("problem").alias("reason"), F.lit(None).cast("long").alias("loan_id"))
    outcomes = run.write(outcomes.unionByName(refused), "outcomes")

    def write(table: str) -> None:
        changes = storage.changed_rows(changed[table])
        if earlier:
            changes = storage.overlaid(table, storage.read_changes(spark, earlier[-1], table), run.stage(changes, f"changed_{table}"))
        run.write_changes(table, changes)

    with ThreadPoolExecutor() as pool:  # the tables don't depend on each other, so Spark may write them side by side
        list(pool.map(write, CHANGED))
    run.publish()
    counts = outcomes.agg(F.count(F.when(F.col("accepted"), 1)).alias("accepted"), F.count(F.when(~F.col("accepted"), 1)).alias("rejected"))
    now = standing(storage.open_run(spark, run.dir, source), month, others)
    storage.written(counts.join(now).select(date_lit(month).alias("month"), "*"), run.dir, "standing")
    spark.range(1).select(date_lit(month).alias("month"), F.lit(run.dir).alias("run")).coalesce(1).write.mode("append").json(f"{root}/closes")
    return run.dir


def circulation_month_closes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Close every month of the log in order; returns where loans and fines stood after each.

    With the ``root`` of an earlier, broken call, finished months are kept and
    the closes go on from the last of them.
    """
    root = storage.new_run_dir(spark, "month-closes") if root is None else root.rstrip("/")
    screened = commands.screen_commands(read_table(spark, tables_dir, "circulation_log"))
    staged = storage.new_run_dir(spark, "screened", root)
    log = storage.written(screened.withColumn("month", F.trunc(utc_date(F.col("ts")), "month").cast("date")), staged, "log")
    closed = closed_months(spark, root)
    runs = [folder for _, folder in closed]
    months = [row["month"] for row in log.select("month").distinct().orderBy("month").collect() if row["month"] not in dict(closed)]
    if months:
        db = load_library(spark, tables_dir)
        moving = storage.written(moving_loans(db, log), staged, "moving_loans")
        still = db["loans"].join(moving.select("loan_id"), "loan_id", "left_anti")
        others = storage.written(out_by_due_date(still), staged, "other_loans_out")
    for month in months:
        runs.append(close_month(spark, tables_dir, log.filter(F.col("month") == month), month, root, runs, moving, others))
    schema_ = "month date, accepted bigint, rejected bigint, open_loans bigint, overdue_loans bigint, unpaid_fines bigint, unpaid_amount decimal(20,2)"
    return spark.read.schema(schema_).parquet(*[f"{folder}/standing" for folder in runs]) if runs else spark.createDataFrame([], schema_)
