"""Reading the lending tables with their declared types.

A ``Library`` is an immutable mapping from table name to DataFrame. Jobs take a
``Library`` and return new DataFrames; nothing is mutated in place.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import schema


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table or log with its declared schema (never inferred)."""
    return spark.read.schema(schema.schema_of(table)).parquet(table_path(root, table))


class Library(Mapping):
    """The ten lending tables (and optionally the two logs), lazily read."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def replace(self, **tables: DataFrame) -> "Library":
        merged = dict(self._tables)
        merged.update(tables)
        return Library(merged)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self._tables.values())).sparkSession


def load_library(spark: SparkSession, root: str, tables=None) -> Library:
    """Lazily read ``tables`` (default: the ten lending tables) under ``root``."""
    names = schema.TABLE_ORDER if tables is None else tables
    return Library({t: read_table(spark, root, t) for t in names})


def distinct_loans(loans: DataFrame) -> DataFrame:
    """Loans with exact repeats counted once.

    A full-row distinct over the columns the caller selected: every column is
    a grouping key, so filters applied afterwards are pushed below the
    de-duplication into the Parquet scan, and only the rows that survive them
    are shuffled. (De-duplicating by ``loan_id`` alone would keep the other
    columns behind ``first()`` and block that pushdown.)
    """
    return loans.distinct()


def distinct_commands(log: DataFrame) -> DataFrame:
    """Circulation commands, one row per ``seq`` (redelivered copies once)."""
    return log.dropDuplicates(["seq"])


def checkout_commands(log: DataFrame) -> DataFrame:
    return distinct_commands(log.filter(F.col("kind") == "checkout"))


def return_commands(log: DataFrame) -> DataFrame:
    return distinct_commands(log.filter(F.col("kind") == "return"))


def table_glob(root: str, table: str) -> str:
    """A glob matching exactly one table's file or folder, for file streams,
    which take a folder or a pattern but not a single file."""
    return f"{root.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"
