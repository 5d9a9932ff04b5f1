"""Where jobs write, and how a set of tables is published atomically.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh folder, so a retried or
concurrent run never overwrites a path that another plan is reading. A run is
published by writing a ``_published`` marker only after every table of the
run has been written; readers ignore runs without it.

A run that changes few rows of a table writes only those. They are laid over the
table that the run started from, by primary key, when the run is opened.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import schema
from lendwise.sources.tables import Library, load_library, read_table, table_path


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session without the setting gets a folder of its
    own; on a cluster the setting is required, because a machine-local
    folder is invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="lendwise-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    base = shared_root(spark) if base is None else base.rstrip("/")
    return f"{base}/{job}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, root: str, table: str) -> str:
    path = table_path(root, table)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_library(db: Library, root: str, tables=None) -> Library:
    """Write tables (parents first, in the given order) and return them re-read."""
    spark = db.spark
    names = list(db) if tables is None else list(tables)
    for t in names:
        write_table(db[t], root, t)
    return Library({t: read_table(spark, root, t) for t in names})


def changed_rows(rows: DataFrame) -> DataFrame:
    """New and changed rows of a table, to lay over it."""
    return rows.withColumn("deleted", F.lit(False))


def deleted_rows(table: str, keys: DataFrame) -> DataFrame:
    """The keys of rows that left ``table``, to lay over it."""
    columns = [F.col(f.name) if f.name in schema.PRIMARY_KEYS[table] else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.SCHEMAS[table]]
    return keys.select(*schema.PRIMARY_KEYS[table]).distinct().select(*columns, F.lit(True).alias("deleted"))


def overlaid(table: str, rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` with ``changes`` in place of all rows that have the same key."""
    key = schema.PRIMARY_KEYS[table]
    kept = rows.join(changes.select(*key).distinct(), key, "left_anti").select(*rows.columns)
    if "deleted" not in rows.columns:
        changes = changes.filter(~F.col("deleted"))
    return kept.unionByName(changes.select(*rows.columns))


def publish(spark: SparkSession, run_dir: str, tables: list[str]) -> None:
    """Mark a run complete; called only after all its writes succeeded."""
    marker = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    marker.coalesce(1).write.mode("errorifexists").json(f"{run_dir}/_published")


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """``read()``, or None if its path does not exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def published_tables(spark: SparkSession, run_dir: str) -> list[str] | None:
    """The tables of a published run, or None if the run was never published."""
    marker = read_if_present(lambda: spark.read.schema("table_name string").json(f"{run_dir}/_published"))
    return None if marker is None else [row.table_name for row in marker.collect()]


def is_published(spark: SparkSession, run_dir: str) -> bool:
    return published_tables(spark, run_dir) is not None


def read_changes(spark: SparkSession, run_dir: str, table: str) -> DataFrame:
    """The rows that a run lays over ``table``, with ``deleted`` set for keys it removed."""
    columns = T.StructType([*schema.SCHEMAS[table].fields, T.StructField("deleted", T.BooleanType())])
    return spark.read.schema(columns).parquet(f"{run_dir}/changes/{table}")


def open_run(spark: SparkSession, run_dir: str, source: str | Library) -> Library:
    """The library as a published run left it: the tables of ``source`` with what the run wrote in their place or over them."""
    names = published_tables(spark, run_dir)
    if names is None:
        raise ValueError(f"{run_dir} has not been published")
    db = load_library(spark, source) if isinstance(source, str) else source
    whole = {t: spark.read.schema(schema.SCHEMAS[t]).parquet(f"{run_dir}/tables/{t}") for t in names if t in schema.SCHEMAS}
    over = [name.removeprefix("changes/") for name in names if name.startswith("changes/")]
    return db.replace(**whole, **{t: overlaid(t, db[t], read_changes(spark, run_dir, t)) for t in over})


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, root: str, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as ``name`` under ``root`` and return it read back.

    ``compression`` is a Parquet codec; by default the session's applies.

    The read-back frame has a short lineage and is safe to reuse: losing an
    executor re-reads files instead of recomputing the whole upstream plan.
    """
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_library(db: Library, tables=None) -> Library:
    """Checkpoint tables of a library so chained writes keep short plans."""
    names = list(db) if tables is None else list(tables)
    return db.replace(**{t: checkpointed(db[t]) for t in names})
