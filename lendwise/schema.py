"""Declared shape of the ten lending tables and the two logs.

Everything a job needs to know about a table lives here as data: column types,
which columns may be null, primary keys, natural keys, length limits, row
checks, references and insert defaults. Jobs read these declarations instead
of repeating them, so one change here reaches every audit and write.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
B = T.BooleanType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _struct(cols, nullable):
    return T.StructType([T.StructField(n, t, n in nullable) for n, t in cols])


# Parents come before children, which is also the order tables are written in.
TABLE_ORDER = [
    "publishers",
    "genres",
    "authors",
    "books",
    "book_authors",
    "book_genres",
    "readers",
    "employees",
    "loans",
    "penalties",
]

_COLUMNS = {
    "publishers": [("publisher_id", L), ("name", S), ("city", S), ("country", S), ("created_at", NTZ)],
    "genres": [("genre_id", L), ("name", S), ("description", S)],
    "authors": [("author_id", L), ("first_name", S), ("last_name", S), ("birth_date", D), ("country", S)],
    "books": [
        ("book_id", L), ("title", S), ("isbn", S), ("publication_year", I),
        ("available_copies", I), ("total_copies", I), ("publisher_id", L), ("created_at", NTZ),
    ],
    "book_authors": [("book_id", L), ("author_id", L)],
    "book_genres": [("book_id", L), ("genre_id", L)],
    "readers": [
        ("reader_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("registration_date", D), ("is_active", B),
    ],
    "employees": [
        ("employee_id", L), ("first_name", S), ("last_name", S), ("email", S), ("hire_date", D),
        ("position", S), ("is_active", B),
    ],
    "loans": [
        ("loan_id", L), ("book_id", L), ("reader_id", L), ("employee_id", L), ("loan_date", D),
        ("due_date", D), ("return_date", D), ("status", S),
    ],
    "penalties": [
        ("penalty_id", L), ("loan_id", L), ("amount", MONEY), ("reason", S), ("paid", B),
        ("created_at", NTZ),
    ],
}

# Columns the declared schema allows to be null; every other column is NOT NULL.
NULLABLE = {
    "publishers": {"city", "country"},
    "genres": {"description"},
    "authors": {"birth_date", "country"},
    "books": {"publication_year", "publisher_id"},
    "book_authors": set(),
    "book_genres": set(),
    "readers": {"phone"},
    "employees": set(),
    "loans": {"return_date"},
    "penalties": set(),
}

SCHEMAS = {t: _struct(_COLUMNS[t], NULLABLE[t]) for t in TABLE_ORDER}

PRIMARY_KEYS = {
    "publishers": ["publisher_id"],
    "genres": ["genre_id"],
    "authors": ["author_id"],
    "books": ["book_id"],
    "book_authors": ["book_id", "author_id"],
    "book_genres": ["book_id", "genre_id"],
    "readers": ["reader_id"],
    "employees": ["employee_id"],
    "loans": ["loan_id"],
    "penalties": ["penalty_id"],
}

# Natural keys declared UNIQUE; a value with a null part never collides.
UNIQUE_KEYS = [
    ("publishers", ["name"]),
    ("genres", ["name"]),
    ("authors", ["first_name", "last_name", "birth_date"]),
    ("books", ["isbn"]),
    ("readers", ["email"]),
    ("employees", ["email"]),
    ("penalties", ["loan_id"]),
]

# Declared VARCHAR(n) limits, in characters (Unicode code points).
LENGTH_LIMITS = {
    "publishers": {"name": 200, "city": 100, "country": 100},
    "genres": {"name": 100},
    "authors": {"first_name": 100, "last_name": 100, "country": 100},
    "books": {"title": 255, "isbn": 20},
    "readers": {"first_name": 100, "last_name": 100, "email": 255, "phone": 20},
    "employees": {"first_name": 100, "last_name": 100, "position": 100, "email": 255},
    "loans": {"status": 20},
}

# Largest magnitude NUMERIC(10,2) can hold.
AMOUNT_LIMIT = "99999999.99"

# child table, child column, parent table, parent column, action on delete.
REFERENCES = [
    ("books", "publisher_id", "publishers", "publisher_id", "set_null"),
    ("book_authors", "book_id", "books", "book_id", "cascade"),
    ("book_authors", "author_id", "authors", "author_id", "restrict"),
    ("book_genres", "book_id", "books", "book_id", "cascade"),
    ("book_genres", "genre_id", "genres", "genre_id", "restrict"),
    ("loans", "book_id", "books", "book_id", "restrict"),
    ("loans", "reader_id", "readers", "reader_id", "restrict"),
    ("loans", "employee_id", "employees", "employee_id", "restrict"),
    ("penalties", "loan_id", "loans", "loan_id", "cascade"),
]

# The four stored loan statuses the CHECK constraint allows.
LOAN_STATUSES = ["active", "returned", "overdue", "lost"]

# Fine per day late and the reason text the automatic fine carries.
LATE_FEE_PER_DAY = "2.50"
LATE_FEE_REASON = "Automatically calculated late return fee."

# Serial keys, which inserts fill from the largest key in use.
SERIAL_KEYS = {
    "publishers": "publisher_id",
    "genres": "genre_id",
    "authors": "author_id",
    "books": "book_id",
    "readers": "reader_id",
    "employees": "employee_id",
    "loans": "loan_id",
    "penalties": "penalty_id",
}

# The circulation command log and the table access log, as delivered.
CIRCULATION_LOG = T.StructType([
    T.StructField("seq", L, False),
    T.StructField("ts", TS, False),
    T.StructField("received_at", TS, False),
    T.StructField("kind", S, False),
    T.StructField("book_id", L, True),
    T.StructField("reader_id", L, True),
    T.StructField("employee_id", L, True),
    T.StructField("due_date", D, True),
    T.StructField("loan_id", L, True),
    T.StructField("checkout_seq", L, True),
])

ACCESS_LOG = T.StructType([
    T.StructField("request_id", L, False),
    T.StructField("ts", TS, False),
    T.StructField("login", S, False),
    T.StructField("session_role", S, True),
    T.StructField("table_name", S, False),
    T.StructField("action", S, False),
])

LOG_SCHEMAS = {"circulation_log": CIRCULATION_LOG, "access_log": ACCESS_LOG}

OUTCOME = T.StructType([
    T.StructField("seq", L, False),
    T.StructField("accepted", B, False),
    T.StructField("reason", S, True),
    T.StructField("loan_id", L, True),
])


def schema_of(table: str) -> T.StructType:
    if table in SCHEMAS:
        return SCHEMAS[table]
    return LOG_SCHEMAS[table]


def not_null_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.name not in NULLABLE[table]]
