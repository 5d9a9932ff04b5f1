"""Loading raw extracts into typed tables, quarantining rows that break their
own table's rules.

Each table is read once with its declared schema, exact repeats are removed,
values longer than their limit only through trailing spaces are cut to the
limit, and every row is screened in the same scan against the not-null, row
check and length rules. Keys, uniqueness and references span rows or tables;
``load_library_tables`` leaves them to the integrity audit, and
``load_consistent_library`` enforces them too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise import schema
from lendwise.functions.columns import key_text
from lendwise.operators.integrity import broken_rules, row_rules
from lendwise.sources.storage import written
from lendwise.sources.tables import read_table


def trim_to_limits(df: DataFrame, table: str) -> DataFrame:
    """Cut values that exceed a length limit only by trailing spaces."""
    limits = schema.LENGTH_LIMITS.get(table, {})
    cols = []
    for c in df.columns:
        if c in limits:
            n = limits[c]
            fits_trimmed = F.char_length(F.rtrim(F.col(c))) <= F.lit(n)
            cols.append(
                F.when((F.char_length(F.col(c)) > F.lit(n)) & fits_trimmed, F.substring(F.col(c), 1, n))
                .otherwise(F.col(c))
                .alias(c)
            )
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def load_table(spark: SparkSession, src: str, table: str, stage_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``(raw, loaded, quarantined)`` for one table.

    ``quarantined`` carries the table's columns plus ``rules``, the names of
    the rules each row breaks. The screened rows are written once under
    ``stage_dir``, in the shared run folder, and both outputs read them there.
    """
    raw = read_table(spark, src, table)
    distinct = raw.dropDuplicates()
    screened = written(distinct.withColumn("rules", broken_rules(row_rules(table))), stage_dir, table)
    loaded = trim_to_limits(screened.filter(F.size("rules") == 0).drop("rules"), table)
    quarantined = screened.filter(F.size("rules") > 0)
    return raw, loaded, quarantined


def load_library_tables(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Load the ten tables from ``src`` into ``out`` (parents first).

    Writes ``out/tables/<table>.parquet`` and ``out/quarantine/<table>``, and
    returns per-table counts: rows read, distinct rows, rows loaded and rows
    quarantined, taken from the written files.
    """
    counts = []
    for table in schema.TABLE_ORDER:
        raw, loaded, quarantined = load_table(spark, src, table, f"{out}/_stage")
        loaded.write.mode("errorifexists").parquet(f"{out}/tables/{table}.parquet")
        quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine/{table}")
        tag = F.lit(table).alias("table_name")
        zero = F.lit(0).cast("long")
        n = F.count(F.lit(1)).cast("long")
        counts += [
            raw.agg(n.alias("r")).select(tag, "r", zero.alias("n"), zero.alias("q")),
            spark.read.parquet(f"{out}/tables/{table}.parquet").agg(n.alias("n")).select(
                tag, zero.alias("r"), "n", zero.alias("q")
            ),
            spark.read.parquet(f"{out}/quarantine/{table}").agg(n.alias("q")).select(
                tag, zero.alias("r"), zero.alias("n"), "q"
            ),
        ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.groupBy("table_name").agg(
        F.sum("r").alias("rows_read"),
        (F.sum("n") + F.sum("q")).alias("rows_distinct"),
        F.sum("n").alias("rows_loaded"),
        F.sum("q").alias("rows_quarantined"),
    )


def without_repeats(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Refuse, as ``not_unique``, all but the first by key of the rows that hold the same value in ``columns``.

    Rows refused before take no value, and a value with a null part never collides.
    """
    key = schema.PRIMARY_KEYS[table]
    order = key + [name for name in schema.SCHEMAS[table].names if name not in key]
    place = F.row_number().over(Window.partitionBy(F.col("refusal").isNull(), *columns).orderBy(*order))
    whole = reduce(Column.__and__, [F.col(name).isNotNull() for name in columns])
    ranked = rows.withColumn("repeat", whole & (place > 1))
    return ranked.withColumn("refusal", F.coalesce("refusal", F.when(F.col("repeat"), "not_unique"))).drop("repeat")


def admit_rows(rows: DataFrame, table: str, admitted: dict[str, DataFrame]) -> DataFrame:
    """Add ``refusal``: why the rest of the library refuses a row (null: it does not).

    ``admitted`` holds the admitted rows of every table that ``table`` refers to.
    """
    missing = F.lit(False)
    for child, column, parent, parent_key, _ in schema.REFERENCES:
        if child == table:
            known = f"known_{column}"
            parents = admitted[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(known))
            rows = rows.join(parents, column, "left")
            missing = missing | (F.col(column).isNotNull() & F.col(known).isNull())
    rows = rows.withColumn("refusal", F.when(missing, "missing_parent")).select(*schema.SCHEMAS[table].names, "refusal")
    if table in schema.SERIAL_KEYS:  # the others are all key, and repeated rows are gone
        rows = without_repeats(rows, table, schema.PRIMARY_KEYS[table])
    for owner, columns in schema.UNIQUE_KEYS:
        if owner == table:
            rows = without_repeats(rows, table, columns)
    return rows


def load_consistent_library(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Load the ten tables so that all declared rules hold across them.

    A row is refused for the first reason that applies: ``own_rule`` (it breaks a
    rule of its own table), ``missing_parent`` (it refers to no admitted row) or
    ``not_unique`` (an admitted row with a lower key holds the same value). Parents
    are settled before their children, so one pass over each table is enough.

    Writes ``out/tables/<table>.parquet`` and, with the reason as ``refusal``,
    ``out/refused/<table>``. Returns ``table_name``, ``key`` and ``reason`` of every
    refused row.
    """
    admitted, refused = {}, []
    for table in schema.TABLE_ORDER:
        _, loaded, quarantined = load_table(spark, src, table, f"{out}/_stage")
        judged = written(admit_rows(loaded, table, admitted), f"{out}/_stage", f"{table}_judged")
        admitted[table] = written(judged.where("refusal is null").drop("refusal"), f"{out}/tables", f"{table}.parquet")
        own = quarantined.drop("rules").withColumn("refusal", F.lit("own_rule"))
        rows = written(own.unionByName(judged.where("refusal is not null")), f"{out}/refused", table)
        refused.append(rows.select(F.lit(table).alias("table_name"), key_text(schema.PRIMARY_KEYS[table]).alias("key"), F.col("refusal").alias("reason")))
    return reduce(DataFrame.unionByName, refused)


def _load_counts_sql() -> str:
    from lendwise.operators.integrity import _sql_row_rules

    selects = []
    for table in schema.TABLE_ORDER:
        tests = [test for _, test in _sql_row_rules(table, ("not_null", "check", "bounds"))]
        bad = " OR ".join(f"({t})" for t in tests) or "false"
        selects.append(
            f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, "
            f"count(*) AS rows_distinct, count(*) FILTER (WHERE NOT ({bad})) AS rows_loaded, "
            f"count(*) FILTER (WHERE {bad}) AS rows_quarantined FROM (SELECT DISTINCT * FROM {table}) t"
        )
    return "\nUNION ALL\n".join(selects)


LOAD_LIBRARY_TABLES_SQL = _load_counts_sql()
