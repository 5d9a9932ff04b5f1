"""Data-quality audits of the declared rules.

Parquet tables enforce neither keys nor checks, so every declared rule is an
audit job. All audits return ``violations(table_name, rule, key, rows)``: one
row per table, rule and offending key, ``rows`` counting the raw rows
concerned (exact repeats included).

Row-level rules (not null, row checks, length limits) are evaluated in one
scan per table: each row yields the array of rules it breaks, the array is
exploded, and a group-by counts rows per rule and key. The group-by combines
map-side, so the shuffle carries one row per distinct violation per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise import schema
from lendwise.functions.columns import char_length_trimmed, email_shape_ok, key_text, value_text
from lendwise.sources.tables import Library

VIOLATION_COLUMNS = ["table_name", "rule", "key", "rows"]


def _fails(test: Column) -> Column:
    """A row fails a check only if the test is false; null passes."""
    return ~F.coalesce(test, F.lit(True))


def not_null_rules(table: str) -> list[tuple[str, Column]]:
    return [(f"not_null.{c}", F.col(c).isNull()) for c in schema.not_null_columns(table)]


def row_check_rules(table: str) -> list[tuple[str, Column]]:
    c = F.col
    rules = {
        "books": [
            ("check.publication_year_positive", _fails(c("publication_year") > 0)),
            ("check.available_nonnegative", _fails(c("available_copies") >= 0)),
            ("check.total_positive", _fails(c("total_copies") > 0)),
            ("check.available_le_total", _fails(c("available_copies") <= c("total_copies"))),
        ],
        "readers": [("check.email_format", _fails(email_shape_ok(c("email"))))],
        "employees": [("check.email_format", _fails(email_shape_ok(c("email"))))],
        "loans": [
            ("check.due_after_loan", _fails(c("due_date") >= c("loan_date"))),
            ("check.return_after_loan", _fails(c("return_date") >= c("loan_date"))),
            ("check.status_valid", _fails(c("status").isin(schema.LOAN_STATUSES))),
        ],
        "penalties": [("check.amount_nonnegative", _fails(c("amount") >= 0))],
    }
    return rules.get(table, [])


def type_bound_rules(table: str) -> list[tuple[str, Column]]:
    rules = [
        (f"length.{col}", F.coalesce(char_length_trimmed(F.col(col)) > F.lit(limit), F.lit(False)))
        for col, limit in schema.LENGTH_LIMITS.get(table, {}).items()
    ]
    if table == "penalties":
        amount = F.col("amount").cast("decimal(38,2)")
        limit = F.lit(schema.AMOUNT_LIMIT).cast("decimal(38,2)")
        rules.append(("range.amount", F.coalesce(F.abs(amount) > limit, F.lit(False))))
    return rules


def row_rules(table: str, kinds=("not_null", "check", "bounds")) -> list[tuple[str, Column]]:
    rules = []
    if "not_null" in kinds:
        rules += not_null_rules(table)
    if "check" in kinds:
        rules += row_check_rules(table)
    if "bounds" in kinds:
        rules += type_bound_rules(table)
    return rules


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks (empty if none)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in rules]), lambda x: x.isNotNull()
    )


def _row_rule_violations(db: Library, kinds, tables=None) -> DataFrame:
    parts = []
    for table in tables or schema.TABLE_ORDER:
        rules = row_rules(table, kinds)
        if not rules or table not in db:
            continue
        parts.append(
            db[table]
            .select(
                F.lit(table).alias("table_name"),
                key_text(schema.PRIMARY_KEYS[table]).alias("key"),
                F.explode(broken_rules(rules)).alias("rule"),
            )
            .groupBy("table_name", "rule", "key")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return _union(db, parts)


def _empty(db: Library) -> DataFrame:
    return db.spark.createDataFrame([], "table_name string, rule string, key string, rows bigint")


def _union(db: Library, parts: list[DataFrame]) -> DataFrame:
    if not parts:
        return _empty(db)
    return reduce(DataFrame.unionByName, parts).select(*VIOLATION_COLUMNS)


def check_not_null(db: Library) -> DataFrame:
    """Nulls in columns the schema declares NOT NULL."""
    return _row_rule_violations(db, ("not_null",))


def check_row_rules(db: Library) -> DataFrame:
    """Rows breaking a declared CHECK (counts, year, e-mail shape, dates, status, amount)."""
    return _row_rule_violations(db, ("check",))


def check_type_bounds(db: Library) -> DataFrame:
    """Text longer than its declared length and amounts outside NUMERIC(10,2)."""
    return _row_rule_violations(db, ("bounds",))


def check_primary_keys(db: Library) -> DataFrame:
    """Key values held by more than one raw row; keys with a null part are skipped."""
    parts = []
    for table in schema.TABLE_ORDER:
        key = schema.PRIMARY_KEYS[table]
        parts.append(
            db[table]
            .select(*key)
            .dropna(subset=key)
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(
                F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                key_text(key).alias("key"), "rows",
            )
        )
    return _union(db, parts)


def check_unique(db: Library) -> DataFrame:
    """Values of declared natural keys held by more than one raw row.

    A value with a null part never collides; comparison is exact text.
    """
    parts = []
    for table, cols in schema.UNIQUE_KEYS:
        parts.append(
            db[table]
            .select(*cols)
            .dropna(subset=cols)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(
                F.lit(table).alias("table_name"), F.lit("unique." + "+".join(cols)).alias("rule"),
                value_text(cols).alias("key"), "rows",
            )
        )
    return _union(db, parts)


def check_foreign_keys(db: Library) -> DataFrame:
    """Rows whose non-null reference has no parent row."""
    parts = []
    for child, col, parent, parent_col, _ in schema.REFERENCES:
        parents = db[parent].select(F.col(parent_col).alias(col)).distinct()
        key = schema.PRIMARY_KEYS[child]
        parts.append(
            db[child]
            .select(*set(key + [col]))
            .filter(F.col(col).isNotNull())
            .join(parents, col, "left_anti")
            .groupBy(key_text(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(child).alias("table_name"), F.lit(f"foreign_key.{col}").alias("rule"), "key", "rows"
            )
        )
    return _union(db, parts)


def audit_library_integrity(db: Library) -> DataFrame:
    """Every declared rule over all ten tables, one row per table, rule and key."""
    return reduce(
        DataFrame.unionByName,
        [
            _row_rule_violations(db, ("not_null", "check", "bounds")),
            check_primary_keys(db),
            check_unique(db),
            check_foreign_keys(db),
        ],
    )


# The audits as SQL, written out per rule from the declarations, for checking the Spark plans.


def _sql_key(cols: list[str]) -> str:
    parts = [f"COALESCE(CAST({c} AS VARCHAR), '')" for c in cols]
    return " || '|' || ".join(parts)


def _sql_row_rules(table: str, kinds) -> list[tuple[str, str]]:
    rules = []
    if "not_null" in kinds:
        rules += [(f"not_null.{c}", f"{c} IS NULL") for c in schema.not_null_columns(table)]
    if "check" in kinds:
        checks = {
            "books": [
                ("check.publication_year_positive", "publication_year > 0"),
                ("check.available_nonnegative", "available_copies >= 0"),
                ("check.total_positive", "total_copies > 0"),
                ("check.available_le_total", "available_copies <= total_copies"),
            ],
            "readers": [("check.email_format", "email LIKE '%@%.%'")],
            "employees": [("check.email_format", "email LIKE '%@%.%'")],
            "loans": [
                ("check.due_after_loan", "due_date >= loan_date"),
                ("check.return_after_loan", "return_date >= loan_date"),
                ("check.status_valid", "status IN ('active', 'returned', 'overdue', 'lost')"),
            ],
            "penalties": [("check.amount_nonnegative", "amount >= 0")],
        }.get(table, [])
        rules += [(name, f"NOT COALESCE({test}, true)") for name, test in checks]
    if "bounds" in kinds:
        rules += [
            (f"length.{c}", f"COALESCE(length(rtrim({c}, ' ')) > {n}, false)")
            for c, n in schema.LENGTH_LIMITS.get(table, {}).items()
        ]
        if table == "penalties":
            rules.append(("range.amount", "COALESCE(abs(CAST(amount AS DECIMAL(38,2))) > 99999999.99, false)"))
    return rules


def _sql_row_violations(kinds) -> str:
    selects = []
    for table in schema.TABLE_ORDER:
        key = _sql_key(schema.PRIMARY_KEYS[table])
        for name, test in _sql_row_rules(table, kinds):
            selects.append(
                f"SELECT '{table}' AS table_name, '{name}' AS rule, {key} AS key, count(*) AS rows "
                f"FROM {table} WHERE {test} GROUP BY 3"
            )
    return "\nUNION ALL\n".join(selects)


def _sql_primary_keys() -> str:
    selects = []
    for table in schema.TABLE_ORDER:
        key = schema.PRIMARY_KEYS[table]
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in key)
        selects.append(
            f"SELECT '{table}' AS table_name, 'primary_key' AS rule, {_sql_key(key)} AS key, count(*) AS rows "
            f"FROM {table} WHERE {notnull} GROUP BY {', '.join(key)} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(selects)


def _sql_unique() -> str:
    selects = []
    for table, cols in schema.UNIQUE_KEYS:
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        selects.append(
            f"SELECT '{table}' AS table_name, 'unique.{'+'.join(cols)}' AS rule, {value} AS key, count(*) AS rows "
            f"FROM {table} WHERE {notnull} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(selects)


def _sql_foreign_keys() -> str:
    selects = []
    for child, col, parent, parent_col, _ in schema.REFERENCES:
        key = _sql_key(schema.PRIMARY_KEYS[child])
        selects.append(
            f"SELECT '{child}' AS table_name, 'foreign_key.{col}' AS rule, {key} AS key, count(*) AS rows "
            f"FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_col} = c.{col}) GROUP BY 3"
        )
    return "\nUNION ALL\n".join(selects)


CHECK_NOT_NULL_SQL = _sql_row_violations(("not_null",))
CHECK_ROW_RULES_SQL = _sql_row_violations(("check",))
CHECK_TYPE_BOUNDS_SQL = _sql_row_violations(("bounds",))
CHECK_PRIMARY_KEYS_SQL = _sql_primary_keys()
CHECK_UNIQUE_SQL = _sql_unique()
CHECK_FOREIGN_KEYS_SQL = _sql_foreign_keys()
AUDIT_LIBRARY_INTEGRITY_SQL = "\nUNION ALL\n".join(
    [
        _sql_row_violations(("not_null", "check", "bounds")),
        CHECK_PRIMARY_KEYS_SQL,
        CHECK_UNIQUE_SQL,
        CHECK_FOREIGN_KEYS_SQL,
    ]
)
