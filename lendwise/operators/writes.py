"""Table writes as DataFrame transformations.

Parquet tables accept no UPDATE, DELETE or MERGE, so each write takes the
current tables and returns new ones, plus a frame describing what happened to
each requested row. Updates are left joins with a match flag, because
``coalesce`` cannot assign a null; deletes are anti joins. Nothing here
collects rows to the driver; the only driver values are single aggregates
such as the largest key in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise import schema
from lendwise.functions.columns import date_lit, derived_status, midnight
from lendwise.functions.ranking import dense_rank_by
from lendwise.operators.integrity import row_rules
from lendwise.operators.lifecycle import max_key
from lendwise.sources.tables import Library, distinct_loans

DEFAULT_AS_OF = "2026-06-18"


def column_defaults(table: str, as_of) -> dict[str, Column]:
    """The declared defaults of a table's columns, for a given day."""
    day = date_lit(as_of)
    stamp = midnight(day)
    defaults = {
        "publishers": {"created_at": stamp},
        "books": {"available_copies": F.lit(0), "total_copies": F.lit(1), "created_at": stamp},
        "readers": {"registration_date": day, "is_active": F.lit(True)},
        "employees": {"hire_date": day, "is_active": F.lit(True)},
        "loans": {"loan_date": day, "status": F.lit("active")},
        "penalties": {"paid": F.lit(False), "created_at": stamp},
    }
    return defaults.get(table, {})


def apply_defaults(table: str, rows: DataFrame, as_of=DEFAULT_AS_OF, keep=("seq",)) -> DataFrame:
    """Fill the columns an insert leaves out; a stated value or null is kept.

    Omitted columns without a default become null. Columns in ``keep`` (such
    as a request's ``seq``) are carried in front of the table's columns.
    """
    defaults = column_defaults(table, as_of)
    out = []
    for field in schema.SCHEMAS[table].fields:
        if field.name in rows.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            out.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    carried = [c for c in keep if c in rows.columns]
    return rows.select(*carried, *out)


def assign_ids(rows: DataFrame, start: int, order_by: str = "seq", out: str = "new_id") -> DataFrame:
    """Dense, increasing 64-bit ids from ``start`` in ``order_by`` order.

    Ranks come from slice counts rather than a global window, so the work is
    spread over all tasks and does not depend on how the input is split.
    """
    ranked = dense_rank_by(rows, [], order_by, "_rank")
    return ranked.withColumn(out, (F.lit(start) + F.col("_rank") - 1).cast("long")).drop("_rank")


def insert_if_absent(existing: DataFrame, batch: DataFrame, key: str, order_by: str) -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO NOTHING``: an existing row wins, then
    the first batch row by ``order_by``. Null keys never conflict.

    Returns the resulting table with ``inserted`` marking rows from the batch.
    """
    first = batch.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(order_by).alias(order_by))
    winners = batch.join(first, [key, order_by], "left_semi").join(
        existing.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti"
    )
    nulls = batch.filter(F.col(key).isNull())
    cols = existing.columns
    return existing.withColumn("inserted", F.lit(False)).unionByName(
        winners.unionByName(nulls).select(*cols).withColumn("inserted", F.lit(True))
    )


def adjust_stock(db: Library, deltas: DataFrame, stage=None):
    """Apply one net ``delta`` per book to ``available_copies``.

    A result outside ``0..total_copies`` is refused and leaves the book
    unchanged; unknown books are refused. ``stage(df, name)`` may store the
    outcomes, so that the new table reads them instead of judging again.
    Returns ``(new_db, outcomes)``.
    """
    net = deltas.groupBy("book_id").agg(F.sum("delta").cast("long").alias("delta"))
    books = db["books"].select("book_id", "available_copies", "total_copies", F.lit(True).alias("_found"))
    j = net.join(books, "book_id", "left")
    new = F.col("available_copies") + F.col("delta")
    reason = F.when(F.col("_found").isNull(), F.lit("book_not_found")).when(
        (new < 0) | (new > F.col("total_copies")), F.lit("out_of_range")
    )
    judged = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    outcomes = judged.select(
        "book_id", "delta", "accepted", "reason",
        F.when(F.col("accepted"), new).otherwise(F.col("available_copies")).cast("int").alias("available_copies"),
    )
    outcomes = outcomes if stage is None else stage(outcomes, "judged")
    applied = outcomes.filter(F.col("accepted")).select("book_id", F.col("available_copies").alias("_new"))
    new_books = (
        db["books"]
        .join(applied, "book_id", "left")
        .withColumn("available_copies", F.coalesce(F.col("_new"), F.col("available_copies")))
        .select(*db["books"].columns)
    )
    return db.replace(books=new_books), outcomes


def pay_penalties(db: Library, penalty_ids: DataFrame):
    """Mark fines paid; repeats and unknown ids change nothing."""
    wanted = penalty_ids.select("penalty_id").distinct().withColumn("_req", F.lit(True))
    marked = db["penalties"].join(wanted, "penalty_id", "left")
    requested = F.coalesce(F.col("_req"), F.lit(False))
    outcome = marked.select(
        "*",
        F.when(requested, F.lit(True)).otherwise(F.col("paid")).alias("_paid"),
        (requested & ~F.coalesce(F.col("paid"), F.lit(False))).alias("changed"),
    )
    new_penalties = outcome.withColumn("paid", F.col("_paid")).select(*db["penalties"].columns)
    return db.replace(penalties=new_penalties), outcome.select(
        "penalty_id", F.col("_paid").alias("paid"), "changed"
    )


def update_rows(db: Library, table: str, changes: DataFrame, key: str, as_of=DEFAULT_AS_OF):
    """General UPDATE: ``changes`` holds ``key`` and new values for some columns.

    A matched row takes the new values (nulls included); on ``loans`` the
    write trigger re-derives the status of every touched row. Returns
    ``(new_db, touched_rows)``.
    """
    set_cols = [c for c in changes.columns if c != key]
    renamed = changes.select(
        key, *[F.col(c).alias(f"_new_{c}") for c in set_cols], F.lit(True).alias("_touched")
    )
    base = distinct_loans(db[table]) if table == "loans" else db[table]
    j = base.join(renamed, key, "left")
    touched = F.coalesce(F.col("_touched"), F.lit(False))
    for c in set_cols:
        j = j.withColumn(c, F.when(touched, F.col(f"_new_{c}")).otherwise(F.col(c)))
    if table == "loans":
        j = j.withColumn(
            "status",
            F.when(touched, derived_status(F.col("return_date"), F.col("due_date"), as_of)).otherwise(
                F.col("status")
            ),
        )
    new_table = j.select(*db[table].columns)
    rows = j.filter(touched).select(*db[table].columns)
    return db.replace(**{table: new_table}), rows


def update_key_cascade(db: Library, table: str, mapping: DataFrame, as_of=DEFAULT_AS_OF):
    """Change parent keys (``old``, ``new``) and carry them into every child.

    A mapping whose new key is already in use, or is wanted for several old
    keys, is refused. Rewritten loans get
    their status re-derived. Returns ``(new_db, accepted_mapping, rewritten_loans)``.
    """
    key = schema.PRIMARY_KEYS[table][0]
    in_use = db[table].select(F.col(key).alias("new")).distinct()
    wanted = mapping.select("old", "new").dropDuplicates(["old"])
    shared = wanted.groupBy("new").count().filter("count > 1").select("new")
    accepted = wanted.join(in_use.unionByName(shared), "new", "left_anti")
    tables = {table: _remap(db[table], key, accepted)}
    rewritten = None
    for child, col, parent, _, _ in schema.REFERENCES:
        if parent != table:
            continue
        source = tables.get(child, distinct_loans(db[child]) if child == "loans" else db[child])
        m = accepted.select(F.col("old").alias(col), F.col("new").alias("_new"), F.lit(True).alias("_hit"))
        j = source.join(m, col, "left").withColumn(col, F.coalesce(F.col("_new"), F.col(col)))
        if child == "loans":
            j = j.withColumn(
                "status",
                F.when(F.col("_hit"), derived_status(F.col("return_date"), F.col("due_date"), as_of)).otherwise(
                    F.col("status")
                ),
            )
            rewritten = j.filter(F.col("_hit")).select("loan_id", col, "status")
        tables[child] = j.select(*db[child].columns)
    return db.replace(**tables), accepted, rewritten


def _remap(df: DataFrame, key: str, accepted: DataFrame) -> DataFrame:
    m = accepted.select(F.col("old").alias(key), F.col("new").alias("_new"))
    return df.join(m, key, "left").withColumn(key, F.coalesce(F.col("_new"), F.col(key))).select(*df.columns)


def purge_inactive_readers(db: Library, stage=None):
    """Delete inactive readers with no loan at all. Returns ``(new_db, deleted)``.

    ``stage(df, name)`` may store the deleted readers before they are taken out.
    """
    deleted = (
        db["readers"]
        .filter(~F.col("is_active"))
        .join(db["loans"].select("reader_id").distinct(), "reader_id", "left_anti")
        .select("reader_id", "first_name", "last_name", "email")
    )
    deleted = deleted if stage is None else stage(deleted, "deleted")
    remaining = db["readers"].join(deleted.select("reader_id"), "reader_id", "left_anti")
    return db.replace(readers=remaining), deleted


PURGE_INACTIVE_READERS_SQL = """
SELECT reader_id, first_name, last_name, email FROM readers r
WHERE NOT is_active AND NOT EXISTS (SELECT 1 FROM loans l WHERE l.reader_id = r.reader_id)
"""


def restricting_children(table: str) -> list[tuple[str, str, str]]:
    """(child, child column, parent column) for references that restrict deletes."""
    return [(c, col, pcol) for c, col, p, pcol, action in schema.REFERENCES if p == table and action == "restrict"]


def delete_rows(db: Library, table: str, keys: DataFrame, stage=None):
    """DELETE by key with the declared referential actions.

    A key still referenced by a restricting child is refused with
    ``referenced_by_<child>``. Deleting the others removes cascading children
    (bridge rows of a book, fines of a loan) and clears set-null references.
    ``stage(df, name)`` may store the outcomes, which every new table reads.
    Returns ``(new_db, outcomes, removed)`` where ``removed`` maps each
    cascading child table to the rows it lost (with the parent key).
    """
    key = schema.PRIMARY_KEYS[table][0]
    requested = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    reason = F.lit(None).cast("string")
    flagged = requested
    for child, col, pcol in restricting_children(table):
        refs = db[child].select(F.col(col).alias(key)).filter(F.col(key).isNotNull()).distinct()
        tag = f"_ref_{child}"
        flagged = flagged.join(refs.withColumn(tag, F.lit(True)), key, "left")
        reason = F.coalesce(reason, F.when(F.col(tag), F.lit(f"referenced_by_{child}")))
    outcomes = flagged.select(key, reason.alias("reason")).withColumn("deleted", F.col("reason").isNull())
    outcomes = outcomes if stage is None else stage(outcomes, "judged")
    gone = outcomes.filter(F.col("deleted")).select(key)
    tables = {table: db[table].join(gone, key, "left_anti")}
    removed = {}
    for child, col, parent, pcol, action in schema.REFERENCES:
        if parent != table:
            continue
        hit = gone.select(F.col(key).alias(col))
        if action == "cascade":
            removed[child] = db[child].join(hit, col, "left_semi")
            tables[child] = db[child].join(hit, col, "left_anti")
        elif action == "set_null":
            m = hit.withColumn("_clear", F.lit(True))
            j = db[child].join(m, col, "left")
            removed[child] = j.filter(F.col("_clear"))
            tables[child] = j.withColumn(
                col, F.when(F.col("_clear"), F.lit(None).cast(db[child].schema[col].dataType)).otherwise(F.col(col))
            ).select(*db[child].columns)
    return db.replace(**tables), outcomes.select(key, "deleted", "reason"), removed


DELETE_RESTRICT_SQL = """
SELECT a.author_id,
       NOT EXISTS (SELECT 1 FROM book_authors ba WHERE ba.author_id = a.author_id) AS deleted,
       CASE WHEN EXISTS (SELECT 1 FROM book_authors ba WHERE ba.author_id = a.author_id)
            THEN 'referenced_by_book_authors' END AS reason
FROM (SELECT DISTINCT author_id FROM authors WHERE birth_date IS NULL) a
"""

DELETE_CASCADE_SQL = """
WITH req AS (SELECT DISTINCT book_id FROM books WHERE total_copies <= 0),
j AS (SELECT book_id, EXISTS (SELECT 1 FROM loans l WHERE l.book_id = req.book_id) AS blocked FROM req)
SELECT book_id, NOT blocked AS deleted, CASE WHEN blocked THEN 'referenced_by_loans' END AS reason,
       CASE WHEN blocked THEN 0 ELSE (SELECT count(*) FROM book_authors x WHERE x.book_id = j.book_id) END
         AS authors_removed,
       CASE WHEN blocked THEN 0 ELSE (SELECT count(*) FROM book_genres x WHERE x.book_id = j.book_id) END
         AS genres_removed
FROM j
"""

DELETE_SET_NULL_SQL = """
WITH gone AS (
  SELECT p.publisher_id FROM publishers p
  WHERE EXISTS (SELECT 1 FROM publishers q WHERE q.name = p.name AND q.publisher_id < p.publisher_id))
SELECT b.book_id, b.publisher_id AS former_publisher_id FROM books b
WHERE b.publisher_id IN (SELECT publisher_id FROM gone)
"""


def next_key(db: Library, table: str) -> int:
    return max_key(db[table], schema.SERIAL_KEYS[table]) + 1


ADJUST_STOCK_SQL = """
WITH d AS (
  SELECT book_id, -1 AS d FROM (SELECT DISTINCT seq, book_id FROM circulation_log
                                WHERE kind = 'checkout' AND book_id IS NOT NULL)
  UNION ALL
  SELECT l.book_id, 1 FROM (SELECT DISTINCT seq, loan_id FROM circulation_log WHERE kind = 'return') r
  JOIN (SELECT DISTINCT loan_id, book_id FROM loans) l ON l.loan_id = r.loan_id),
n AS (SELECT book_id, CAST(sum(d) AS BIGINT) AS delta FROM d GROUP BY book_id)
SELECT n.book_id, n.delta,
  b.book_id IS NOT NULL AND b.available_copies + n.delta BETWEEN 0 AND b.total_copies AS accepted,
  CASE WHEN b.book_id IS NULL THEN 'book_not_found'
       WHEN b.available_copies + n.delta NOT BETWEEN 0 AND b.total_copies THEN 'out_of_range' END AS reason,
  CAST(CASE WHEN b.book_id IS NULL THEN NULL
       WHEN b.available_copies + n.delta BETWEEN 0 AND b.total_copies THEN b.available_copies + n.delta
       ELSE b.available_copies END AS INTEGER) AS available_copies
FROM n LEFT JOIN books b ON b.book_id = n.book_id
"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT seq, book_id, reader_id, employee_id, DATE '2026-06-18' AS loan_date, due_date,
       CAST(NULL AS DATE) AS return_date, 'active' AS status
FROM circulation_log WHERE kind = 'checkout'
"""

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT max(loan_id) FROM loans) + row_number() OVER (ORDER BY seq) AS new_id
FROM (SELECT DISTINCT seq FROM circulation_log)
"""

INSERT_IF_ABSENT_SQL = """
WITH existing AS (SELECT * FROM penalties WHERE paid),
batch AS (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY penalty_id) AS rk
          FROM penalties WHERE NOT paid)
SELECT penalty_id, loan_id, amount, reason, paid, created_at, false AS inserted FROM existing
UNION ALL
SELECT penalty_id, loan_id, amount, reason, paid, created_at, true AS inserted FROM batch
WHERE rk = 1 AND loan_id NOT IN (SELECT loan_id FROM existing)
"""

PAY_PENALTIES_SQL = """
WITH req AS (SELECT DISTINCT p.penalty_id FROM penalties p
             WHERE p.loan_id IN (SELECT loan_id FROM circulation_log WHERE kind = 'return'))
SELECT p.penalty_id, CASE WHEN r.penalty_id IS NOT NULL THEN true ELSE p.paid END AS paid,
       r.penalty_id IS NOT NULL AND NOT p.paid AS changed
FROM penalties p LEFT JOIN req r ON r.penalty_id = p.penalty_id
"""

UPDATE_ROWS_SQL = """
SELECT DISTINCT loan_id, 1 AS employee_id,
  CASE WHEN return_date IS NOT NULL THEN 'returned'
       WHEN due_date < DATE '2026-06-18' THEN 'overdue' ELSE 'active' END AS status
FROM loans WHERE employee_id IS NULL
"""

UPDATE_KEY_CASCADE_SQL = """
SELECT DISTINCT l.loan_id, l.reader_id + 1000000000000000 AS reader_id,
  CASE WHEN l.return_date IS NOT NULL THEN 'returned'
       WHEN l.due_date < DATE '2026-06-18' THEN 'overdue' ELSE 'active' END AS status
FROM loans l WHERE l.reader_id IN (SELECT reader_id FROM readers)
"""


def insert_rows(db: Library, table: str, rows: DataFrame, as_of=DEFAULT_AS_OF, order_by: str = "seq"):
    """INSERT into any table, screened by its declared rules.

    Omitted columns take their defaults; a serial key that is not given is
    assigned after the largest in use, in ``order_by`` order, over accepted
    rows. A row is refused with the first rule it breaks: a row rule
    (not null, check, length), then a missing parent, then a primary or
    natural key already in use or repeated earlier in the batch. Inserted
    loans get their status derived; stock and fines are left alone.
    Returns ``(new_db, outcomes)`` with ``order_by``, ``accepted``, ``reason``
    and the row's key.
    """
    serial = schema.SERIAL_KEYS.get(table)
    assign = serial is not None and serial not in rows.columns
    filled = apply_defaults(table, rows, as_of, keep=(order_by,))
    if table == "loans":
        filled = filled.withColumn("status", derived_status(F.col("return_date"), F.col("due_date"), as_of))
    rules = [(name, test) for name, test in row_rules(table) if not (assign and name == f"not_null.{serial}")]
    reason = F.lit(None).cast("string")
    for name, test in rules:
        reason = F.coalesce(reason, F.when(test, F.lit(name)))
    judged = filled.withColumn("reason", reason)
    for child, col, parent, pcol, _ in schema.REFERENCES:
        if child != table:
            continue
        ids = db[parent].select(F.col(pcol).alias(col)).distinct().withColumn(f"_has_{col}", F.lit(True))
        judged = judged.join(ids, col, "left").withColumn(
            "reason",
            F.coalesce(
                F.col("reason"),
                F.when(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull(), F.lit(f"foreign_key.{col}")),
            ),
        ).drop(f"_has_{col}")
    keys = [] if assign else [("primary_key", schema.PRIMARY_KEYS[table])]
    keys += [("unique." + "+".join(cols), cols) for t, cols in schema.UNIQUE_KEYS if t == table]
    for i, (name, cols) in enumerate(keys):
        taken = db[table].select(*cols).dropna().distinct().withColumn(f"_taken{i}", F.lit(True))
        firsts = (
            judged.filter(F.col("reason").isNull()).dropna(subset=cols)
            .groupBy(*cols).agg(F.min(order_by).alias(f"_first{i}"))
        )
        judged = judged.join(taken, cols, "left").join(firsts, cols, "left").withColumn(
            "reason",
            F.coalesce(
                F.col("reason"),
                F.when(F.col(f"_taken{i}") | (F.col(order_by) != F.col(f"_first{i}")), F.lit(name)),
            ),
        ).drop(f"_taken{i}", f"_first{i}")
    judged = judged.withColumn("accepted", F.col("reason").isNull())
    if assign:
        start = next_key(db, table)
        judged = dense_rank_by(judged, [], order_by, "_rank", F.col("accepted"))
        judged = judged.withColumn(
            serial, F.when(F.col("accepted"), F.lit(start) + F.col("_rank") - 1).cast("long")
        ).drop("_rank")
    key_cols = schema.PRIMARY_KEYS[table]
    outcomes = judged.select(order_by, "accepted", "reason", *key_cols)
    added = judged.filter(F.col("accepted")).select(*db[table].columns)
    base = distinct_loans(db[table]) if table == "loans" else db[table]
    return db.replace(**{table: base.unionByName(added)}), outcomes
