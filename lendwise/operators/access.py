"""Role-scoped data: which tables each role may read, and labelling a request log.

The grant matrix of the three roles is fixed, so it is expressed as column
expressions rather than a joined table: labelling a request is a projection
with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise import schema
from lendwise.functions.columns import sql_name
from lendwise.sources.tables import Library

ADMIN = "library_admin"
LIBRARIAN = "library_librarian"
READER = "library_reader"
ROLES = [ADMIN, LIBRARIAN, READER]

# Tables the librarian may select, insert into and update; publishers is select-only.
LIBRARIAN_WRITABLE = [
    "books", "authors", "book_authors", "genres", "book_genres", "readers", "loans", "penalties",
]
# Catalogue tables the reader role may select; it may also select any table
# created later, that is, any table outside the ten.
READER_READABLE = ["books", "authors", "genres", "publishers"]


def readable_tables(role: str) -> list[str]:
    """Lending tables a role may select."""
    if role == ADMIN:
        return list(schema.TABLE_ORDER)
    if role == LIBRARIAN:
        return [t for t in schema.TABLE_ORDER if t in LIBRARIAN_WRITABLE or t == "publishers"]
    if role == READER:
        return [t for t in schema.TABLE_ORDER if t in READER_READABLE]
    return []


def is_allowed(role: Column, table: Column, action: Column) -> Column:
    """Whether a role may perform an action on a table; deny by default.

    Names are compared as unquoted SQL names: blanks trimmed, lower case.
    """
    r, t, a = sql_name(role), sql_name(table), sql_name(action)
    known = t.isin(schema.TABLE_ORDER)
    admin = (r == ADMIN) & a.isin("select", "insert", "update", "delete")
    librarian = (r == LIBRARIAN) & (
        (a.isin("select", "insert", "update") & t.isin(LIBRARIAN_WRITABLE))
        | ((a == "select") & (t == "publishers"))
    )
    reader = (r == READER) & (a == "select") & (t.isin(READER_READABLE) | ~known)
    return F.coalesce(admin | librarian | reader, F.lit(False))


def authorize_requests(log: DataFrame) -> DataFrame:
    """Each distinct request labelled ``allowed`` under the grant matrix."""
    return log.dropDuplicates(["request_id"]).withColumn(
        "allowed", is_allowed(F.col("session_role"), F.col("table_name"), F.col("action"))
    )


AUTHORIZE_REQUESTS_SQL = """
SELECT DISTINCT request_id, ts, login, session_role, table_name, action,
  COALESCE(
    (lower(trim(session_role)) = 'library_admin' AND lower(trim(action)) IN ('select', 'insert', 'update', 'delete'))
    OR (lower(trim(session_role)) = 'library_librarian' AND (
         (lower(trim(action)) IN ('select', 'insert', 'update') AND lower(trim(table_name)) IN
           ('books', 'authors', 'book_authors', 'genres', 'book_genres', 'readers', 'loans', 'penalties'))
         OR (lower(trim(action)) = 'select' AND lower(trim(table_name)) = 'publishers')))
    OR (lower(trim(session_role)) = 'library_reader' AND lower(trim(action)) = 'select' AND (
         lower(trim(table_name)) IN ('books', 'authors', 'genres', 'publishers')
         OR lower(trim(table_name)) NOT IN ('publishers', 'genres', 'authors', 'books', 'book_authors',
           'book_genres', 'readers', 'employees', 'loans', 'penalties'))),
    false) AS allowed
FROM access_log
"""


def publish_role_extract(db: Library, role: str, root: str) -> DataFrame:
    """Write a copy of every table the role may read under ``root/<table>``.

    Returns the manifest ``role, table_name, row_count``, counted from what
    was written.
    """
    spark = db.spark
    rows = []
    for table in readable_tables(role):
        path = f"{root.rstrip('/')}/{table}"
        db[table].write.mode("errorifexists").parquet(path)
        rows.append(
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(role).alias("role"), F.lit(table).alias("table_name"), "row_count")
        )
    if not rows:
        return spark.createDataFrame([], "role string, table_name string, row_count bigint")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


PUBLISH_ROLE_EXTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{role}' AS role, '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for role in ROLES
    for t in readable_tables(role)
)
