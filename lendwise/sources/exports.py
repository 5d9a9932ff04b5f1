"""CSV export that survives a round trip, and clustered table layouts.

The CSV writer keeps leading and trailing blanks, quotes fields holding a
comma, quote or line break with doubled inner quotes, writes a null as an
empty unquoted field and an empty string as a quoted empty field. Reading it
back with ``read_csv_export`` restores nulls, empty strings and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import schema
from lendwise.sources.tables import Library

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# A token no field holds: on reading, unquoted empty fields become it and then null,
# while quoted empty fields stay empty strings.
_NULL_TOKEN = "\u0000null\u0000"


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header, keeping its row order across part files."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema_: T.StructType) -> DataFrame:
    """Read a CSV written by ``export_csv`` back with the given types."""
    return (
        spark.read.schema(schema_)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", _NULL_TOKEN)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


# Lookups by these columns cannot use the sort order; Bloom filters skip row groups for them.
LOOKUP_COLUMNS = {
    "books": ["book_id", "isbn"],
    "authors": ["author_id"],
    "readers": ["reader_id", "email"],
    "loans": ["loan_id", "book_id"],
    "penalties": ["penalty_id", "loan_id"],
}


def with_lookups(writer: DataFrameWriter, table: str) -> DataFrameWriter:
    """Have Parquet store a Bloom filter, as large as its values need, for each lookup column of ``table``."""
    columns = LOOKUP_COLUMNS.get(table, [])
    if columns:
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for column in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    return writer


def write_clustered(db: Library, root: str) -> DataFrame:
    """Store the tables laid out for their common lookups.

    Books are range-partitioned and sorted by title, authors and readers by
    last name, so Parquet min/max statistics skip files on those columns.
    Loans are split into folders by stored status, grouped by reader and
    sorted by book inside each group, and fines are split by ``paid``.
    Other tables are written as they are. Lookups by id go through Bloom
    filters (``LOOKUP_COLUMNS``). Returns ``table_name, row_count``
    counted from the written files.
    """
    spark = db.spark
    counts = []
    for table in schema.TABLE_ORDER:
        df = db[table]
        path = f"{root.rstrip('/')}/{table}"
        writer = None
        if table == "books":
            writer = df.repartitionByRange(F.col("title").asc_nulls_last()).sortWithinPartitions(F.col("title").asc_nulls_last()).write
        elif table in ("authors", "readers"):
            writer = df.repartitionByRange(F.col("last_name").asc_nulls_last()).sortWithinPartitions(
                F.col("last_name").asc_nulls_last()
            ).write
        elif table == "loans":
            # Range partitioning on (reader, book) keeps each reader's loans
            # together and in book order, yet splits a very active reader
            # across several files instead of one oversized bucket.
            writer = (
                df.repartitionByRange("reader_id", "book_id")
                .sortWithinPartitions("status", "reader_id", "book_id")
                .write.partitionBy("status")
            )
        elif table == "penalties":
            writer = df.sortWithinPartitions("paid").write.partitionBy("paid")
        else:
            writer = df.write
        with_lookups(writer, table).mode("errorifexists").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_clustered(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table written by ``write_clustered`` with its declared column order."""
    cols = [f.name for f in schema.SCHEMAS[table].fields]
    return spark.read.schema(schema.SCHEMAS[table]).parquet(f"{root.rstrip('/')}/{table}").select(*cols)


WRITE_CLUSTERED_LAYOUT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in schema.TABLE_ORDER
)
