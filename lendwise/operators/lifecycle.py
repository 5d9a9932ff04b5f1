"""The loan lifecycle: availability, overdue counts, status, fines, checkouts
and returns, each over a whole batch of requests.

A batch gives the result of making the calls one at a time in ``seq`` order,
each in its own transaction. Rejected requests carry a ``reason`` instead of
aborting the batch; ``strict=True`` raises if any request was rejected.

Checkouts and returns compete for stock per book. Instead of a per-book
sequential loop, the number of earlier admitted requests of the same book is
a running count computed in slices (``lendwise.functions.ranking``), so one
very popular book does not serialise the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise import schema
from lendwise.functions.columns import date_lit, derived_status, late_fee, midnight
from lendwise.functions.ranking import column_bounds, dense_rank_by, running_count
from lendwise.sources.storage import checkpointed
from lendwise.sources.tables import Library, distinct_loans

DEFAULT_AS_OF = "2026-06-18"


class RejectedRequests(Exception):
    pass


def _raise_if_rejected(outcomes: DataFrame, strict: bool) -> None:
    if strict:
        bad = outcomes.filter(~F.col("accepted")).select("seq", "reason").limit(5).collect()
        if bad:
            raise RejectedRequests(", ".join(f"{r['seq']}: {r['reason']}" for r in bad))


def _materialize(df: DataFrame, stage, name: str) -> DataFrame:
    """Write ``df`` once before it feeds a ranking, which reads its input twice.

    Uses the caller's ``stage`` (a run folder) or a reliable checkpoint.
    """
    return stage(df, name) if stage is not None else checkpointed(df)


def max_key(df: DataFrame, col: str) -> int:
    """Largest key in use, 0 for an empty table (one partially aggregated scan)."""
    value = df.agg(F.max(col).alias("m")).first()["m"]
    return 0 if value is None else int(value)


def book_availability(db: Library, ids: DataFrame) -> DataFrame:
    """Whether each requested book has a free copy; unknown or null ids are errors."""
    books = db["books"].select("book_id", "available_copies", F.lit(True).alias("_found"))
    return (
        ids.select("book_id")
        .distinct()
        .join(books, "book_id", "left")
        .select(
            "book_id",
            F.when(F.col("_found"), F.col("available_copies") > 0).alias("is_available"),
            F.when(F.col("_found").isNull(), F.lit("book_not_found")).alias("reason"),
        )
    )


BOOK_AVAILABILITY_SQL = """
SELECT q.book_id,
       CASE WHEN b.book_id IS NOT NULL THEN b.available_copies > 0 END AS is_available,
       CASE WHEN b.book_id IS NULL THEN 'book_not_found' END AS reason
FROM (SELECT DISTINCT book_id FROM circulation_log WHERE kind = 'checkout') q
LEFT JOIN books b ON b.book_id = q.book_id
"""


def overdue_counts(db: Library, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unreturned loans past due per reader, by dates; readers without any absent."""
    day = date_lit(as_of)
    return (
        distinct_loans(db["loans"].select("loan_id", "reader_id", "due_date", "return_date"))
        .filter(F.col("return_date").isNull() & (F.col("due_date") < day))
        .groupBy("reader_id")
        .agg(F.count(F.lit(1)).alias("overdue_loans"))
    )


def reader_overdue_counts(db: Library, ids: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Overdue loan count for each requested reader; unknown readers get 0."""
    return (
        ids.select("reader_id")
        .filter(F.col("reader_id").isNotNull())
        .distinct()
        .join(overdue_counts(db, as_of), "reader_id", "left")
        .select("reader_id", F.coalesce(F.col("overdue_loans"), F.lit(0)).cast("int").alias("overdue_loans"))
    )


READER_OVERDUE_COUNTS_SQL = """
WITH ids AS (SELECT reader_id FROM readers
             UNION SELECT reader_id FROM circulation_log WHERE kind = 'checkout' AND reader_id IS NOT NULL)
SELECT ids.reader_id, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM loans) l
  WHERE l.reader_id = ids.reader_id AND l.return_date IS NULL AND l.due_date < DATE '2026-06-18') AS INTEGER)
  AS overdue_loans
FROM ids
"""


def derive_loan_status(loans: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every loan with the status its dates give on ``as_of``."""
    return distinct_loans(loans).withColumn(
        "status", derived_status(F.col("return_date"), F.col("due_date"), as_of)
    )


DERIVE_LOAN_STATUS_SQL = """
SELECT DISTINCT loan_id, book_id, reader_id, employee_id, loan_date, due_date, return_date,
  CASE WHEN return_date IS NOT NULL THEN 'returned'
       WHEN due_date < DATE '2026-06-18' THEN 'overdue' ELSE 'active' END AS status
FROM loans
"""


def new_late_fines(returned: DataFrame, penalties: DataFrame, created_at, stage=None) -> DataFrame:
    """Automatic fines for late returns of loans that have no fine yet.

    ``returned`` has ``loan_id``, ``due_date`` and ``return_date`` (one row per
    loan); ``created_at`` is a column of it or a date. Ids follow the largest
    penalty id in use, ranked by ``loan_id``.
    """
    candidates = returned.filter(F.col("return_date") > F.col("due_date"))
    bounds = column_bounds(candidates, "loan_id")
    late = _materialize(candidates.join(penalties.select("loan_id"), "loan_id", "left_anti"), stage, "late")
    start = max_key(penalties, "penalty_id")
    stamp = created_at if not isinstance(created_at, str) else midnight(date_lit(created_at))
    ranked = dense_rank_by(late, [], "loan_id", "_rank", bounds=bounds)
    return ranked.select(
        (F.lit(start) + F.col("_rank")).cast("long").alias("penalty_id"),
        "loan_id",
        late_fee(F.col("return_date"), F.col("due_date")).alias("amount"),
        F.lit(schema.LATE_FEE_REASON).alias("reason"),
        F.lit(False).alias("paid"),
        stamp.alias("created_at"),
    )


def assess_late_penalties(db: Library, as_of=DEFAULT_AS_OF) -> tuple[Library, DataFrame]:
    """Add the automatic fine to every late-returned loan that has none yet."""
    loans = distinct_loans(db["loans"].select("loan_id", "due_date", "return_date"))
    fines = new_late_fines(loans, db["penalties"], midnight(date_lit(as_of)))
    return db.replace(penalties=db["penalties"].unionByName(fines)), fines


ASSESS_LATE_PENALTIES_SQL = """
WITH late AS (
  SELECT DISTINCT loan_id, due_date, return_date FROM loans
  WHERE return_date > due_date AND loan_id NOT IN (SELECT loan_id FROM penalties))
SELECT (SELECT max(penalty_id) FROM penalties) + row_number() OVER (ORDER BY loan_id) AS penalty_id,
       loan_id, CAST((return_date - due_date) * 2.50 AS DECIMAL(10,2)) AS amount,
       'Automatically calculated late return fee.' AS reason, false AS paid,
       TIMESTAMP '2026-06-18 00:00:00' AS created_at
FROM late
"""


def _flag_found(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    ids = parent.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(ids, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def judge_checkouts(db: Library, requests: DataFrame, stage=None) -> DataFrame:
    """Outcome of each checkout request (``seq``, ``book_id``, ``reader_id``,
    ``employee_id``, ``due_date``, ``loan_date``) against stored stock.

    A request that fails a constraint takes no copy; ``taken`` counts the
    earlier constraint-passing requests of the same book.
    """
    bounds = column_bounds(requests, "seq")
    books = db["books"].select("book_id", "available_copies", F.lit(True).alias("_book"))
    req = requests.join(books, "book_id", "left").withColumn(
        "_book", F.coalesce(F.col("_book"), F.lit(False))
    )
    req = _flag_found(req, db["readers"], "reader_id", "_reader")
    req = _flag_found(req, db["employees"], "employee_id", "_employee")
    has_nulls = F.col("reader_id").isNull() | F.col("employee_id").isNull() | F.col("due_date").isNull()
    early = F.col("due_date") < F.col("loan_date")
    valid = ~has_nulls & ~early & F.col("_reader") & F.col("_employee")
    req = _materialize(req.withColumn("_valid", valid), stage, "validated")
    req = running_count(req, ["book_id"], "seq", F.col("_valid"), "_taken", bounds=bounds)
    reason = (
        F.when(~F.col("_book"), F.lit("book_not_found"))
        .when(F.col("_taken") >= F.col("available_copies"), F.lit("book_unavailable"))
        .when(has_nulls, F.lit("null_value"))
        .when(early, F.lit("due_before_loan"))
        .when(~F.col("_reader"), F.lit("reader_not_found"))
        .when(~F.col("_employee"), F.lit("employee_not_found"))
    )
    return req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def process_checkouts(db: Library, requests: DataFrame, strict: bool = False, stage=None):
    """Apply checkout requests in ``seq`` order.

    Returns ``(new_db, outcomes)``: new loans get ids after the largest in use,
    dense over accepted requests in ``seq`` order, and stock drops by one per
    accepted request.
    """
    bounds = column_bounds(requests, "seq")
    judged = _materialize(judge_checkouts(db, requests, stage), stage, "reasons")
    start = max_key(db["loans"], "loan_id")
    judged = dense_rank_by(judged, [], "seq", "_rank", F.col("accepted"), bounds=bounds)
    judged = judged.withColumn(
        "loan_id", F.when(F.col("accepted"), F.lit(start) + F.col("_rank")).cast("long")
    ).select("seq", "book_id", "reader_id", "employee_id", "due_date", "loan_date", "accepted", "reason", "loan_id")
    judged = stage(judged, "judged") if stage is not None else checkpointed(judged)
    outcomes = judged.select("seq", "accepted", "reason", "loan_id")
    _raise_if_rejected(outcomes, strict)
    accepted = judged.filter(F.col("accepted"))
    new_loans = accepted.select(
        "loan_id", "book_id", "reader_id", "employee_id", "loan_date", "due_date",
        F.lit(None).cast("date").alias("return_date"), F.lit("active").alias("status"),
    )
    taken = accepted.groupBy("book_id").agg(F.count(F.lit(1)).alias("_delta"))
    books = _apply_stock_delta(db["books"], taken, negative=True)
    loans = distinct_loans(db["loans"]).unionByName(new_loans)
    return db.replace(loans=loans, books=books), outcomes, judged


def _apply_stock_delta(books: DataFrame, deltas: DataFrame, negative: bool) -> DataFrame:
    d = F.coalesce(F.col("_delta"), F.lit(0)).cast("int")
    change = -d if negative else d
    return (
        books.join(deltas.select("book_id", "_delta"), "book_id", "left")
        .withColumn("available_copies", (F.col("available_copies") + change).cast("int"))
        .select(*books.columns)
    )


def judge_returns(db: Library, requests: DataFrame, stage=None) -> DataFrame:
    """Outcome of each return request (``seq``, ``loan_id``, ``return_date``).

    The first request per loan is judged; survivors are ranked per book and
    those beyond the book's copies out overflow stock. Repeats get
    ``already_returned`` if the first was accepted, else the first's reason.
    """
    loans = distinct_loans(
        db["loans"].select("loan_id", "book_id", "status", "loan_date", "due_date")
    ).select(
        "loan_id", "book_id", F.col("status").alias("_status"), "loan_date", "due_date",
        F.lit(True).alias("_loan"),
    )
    firsts = requests.filter(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.min("seq").alias("seq")
    )
    first = (
        requests.join(firsts, ["loan_id", "seq"], "left_semi")
        .join(loans, "loan_id", "left")
        .withColumn("_loan", F.coalesce(F.col("_loan"), F.lit(False)))
    )
    early_reason = (
        F.when(~F.col("_loan"), F.lit("loan_not_found"))
        .when(F.col("_status") == F.lit("returned"), F.lit("already_returned"))
        .when(F.col("return_date") < F.col("loan_date"), F.lit("return_before_loan"))
    )
    first = first.withColumn("_early", early_reason)
    books = db["books"].select(
        "book_id", (F.col("total_copies") - F.col("available_copies")).alias("_headroom")
    )
    first = _materialize(first, stage, "first_requests")
    survivors = first.filter(F.col("_early").isNull())
    survivors = running_count(survivors, ["book_id"], "seq", None, "_before").join(
        books, "book_id", "left"
    )
    survivors = survivors.withColumn(
        "_overflow", F.col("_headroom").isNotNull() & (F.col("_before") + 1 > F.col("_headroom"))
    ).select("seq", "_overflow")
    first = first.join(survivors, "seq", "left").withColumn(
        "first_reason",
        F.coalesce(
            F.col("_early"), F.when(F.col("_overflow"), F.lit("stock_overflow"))
        ),
    )
    verdict = first.select(
        "loan_id", F.col("seq").alias("first_seq"), "first_reason", "book_id", "due_date"
    )
    judged = requests.join(verdict, "loan_id", "left").withColumn(
        "reason",
        F.when(F.col("loan_id").isNull(), F.lit("loan_not_found"))
        .when(F.col("seq") == F.col("first_seq"), F.col("first_reason"))
        .when(F.col("first_reason").isNull(), F.lit("already_returned"))
        .otherwise(F.col("first_reason")),
    )
    return judged.withColumn("accepted", F.col("reason").isNull())


def process_returns(db: Library, requests: DataFrame, strict: bool = False, stage=None):
    """Apply return requests: date the return, restock, and fine late returns.

    Returns ``(new_db, outcomes, judged)``. Fines are dated the return date.
    """
    judged = judge_returns(db, requests, stage).select(
        "seq", "loan_id", "return_date", "book_id", "due_date", "accepted", "reason"
    )
    judged = stage(judged, "judged") if stage is not None else checkpointed(judged)
    outcomes = judged.select("seq", "accepted", "reason", "loan_id")
    _raise_if_rejected(outcomes, strict)
    accepted = judged.filter(F.col("accepted")).select(
        "loan_id", "book_id", "due_date", F.col("return_date").alias("_returned")
    )
    loans = (
        distinct_loans(db["loans"])
        .join(accepted.select("loan_id", "_returned"), "loan_id", "left")
        .withColumn("return_date", F.coalesce(F.col("_returned"), F.col("return_date")))
        .withColumn(
            "status", F.when(F.col("_returned").isNotNull(), F.lit("returned")).otherwise(F.col("status"))
        )
        .select(*db["loans"].columns)
    )
    restocked = accepted.groupBy("book_id").agg(F.count(F.lit(1)).alias("_delta"))
    books = _apply_stock_delta(db["books"], restocked, negative=False)
    fines = new_late_fines(
        accepted.select("loan_id", "due_date", F.col("_returned").alias("return_date")),
        db["penalties"],
        midnight(F.col("return_date")),
    )
    penalties = db["penalties"].unionByName(fines)
    return db.replace(loans=loans, books=books, penalties=penalties), outcomes, judged


def insert_loans(db: Library, rows: DataFrame, as_of=DEFAULT_AS_OF, strict: bool = False, stage=None):
    """Insert loan rows directly, screened by the table's rules.

    Status is derived on insert; stock is neither checked nor changed, and no
    fine is made. ``rows`` has ``seq`` and the loan columns but no ``loan_id``.
    """
    req = _flag_found(rows, db["books"], "book_id", "_book")
    req = _flag_found(req, db["readers"], "reader_id", "_reader")
    req = _flag_found(req, db["employees"], "employee_id", "_employee")
    nulls = (
        F.col("book_id").isNull() | F.col("reader_id").isNull() | F.col("employee_id").isNull()
        | F.col("due_date").isNull() | F.col("loan_date").isNull()
    )
    reason = (
        F.when(nulls, F.lit("null_value"))
        .when(F.col("due_date") < F.col("loan_date"), F.lit("due_before_loan"))
        .when(~F.col("_book"), F.lit("book_not_found"))
        .when(~F.col("_reader"), F.lit("reader_not_found"))
        .when(~F.col("_employee"), F.lit("employee_not_found"))
    )
    req = req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    start = max_key(db["loans"], "loan_id")
    bounds = column_bounds(rows, "seq")
    req = _materialize(req, stage, "screened")
    req = dense_rank_by(req, [], "seq", "_rank", F.col("accepted"), bounds=bounds)
    req = req.withColumn(
        "loan_id", F.when(F.col("accepted"), F.lit(start) + F.col("_rank")).cast("long")
    ).withColumn(
        "status",
        F.when(F.col("accepted"), derived_status(F.lit(None).cast("date"), F.col("due_date"), as_of)),
    )
    req = _materialize(req.select(*rows.columns, "accepted", "reason", "loan_id", "status"), stage, "judged")
    outcomes = req.select("seq", "accepted", "reason", "loan_id", "status")
    _raise_if_rejected(outcomes, strict)
    new_loans = req.filter(F.col("accepted")).select(
        "loan_id", "book_id", "reader_id", "employee_id", "loan_date", "due_date",
        F.lit(None).cast("date").alias("return_date"), "status",
    )
    return db.replace(loans=distinct_loans(db["loans"]).unionByName(new_loans)), outcomes


def update_loans(db: Library, changes: DataFrame, as_of=DEFAULT_AS_OF, stage=None):
    """Set return dates directly (``loan_id``, ``return_date`` per row).

    Status is re-derived on every touched row, and assigning a return date
    fines a late loan that has no fine yet, even if the date is unchanged.
    Stock is left alone. The judged changes are materialised once; the
    per-change result and the fines come from them, and only the new loans
    table joins the full loans.
    """
    loans = distinct_loans(db["loans"])
    found = changes.join(
        loans.select(
            "loan_id", "loan_date", "due_date", F.col("return_date").alias("_old_return"),
            F.col("status").alias("_old_status"), F.lit(True).alias("_loan"),
        ),
        "loan_id",
        "left",
    )
    reason = F.when(F.col("_loan").isNull(), F.lit("loan_not_found")).when(
        F.col("return_date") < F.col("loan_date"), F.lit("return_before_loan")
    )
    judged = _materialize(
        found.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()), stage, "changes"
    )
    ok = judged.filter(F.col("accepted"))
    fines = new_late_fines(
        ok.select("loan_id", "due_date", "return_date"), db["penalties"], midnight(date_lit(as_of)), stage
    )
    touched = ok.select("loan_id", F.col("return_date").alias("_new_return"), F.lit(True).alias("_touched"))
    new_loans = (
        loans.join(touched, "loan_id", "left")
        .withColumn("return_date", F.when(F.col("_touched"), F.col("_new_return")).otherwise(F.col("return_date")))
        .withColumn(
            "status",
            F.when(F.col("_touched"), derived_status(F.col("return_date"), F.col("due_date"), as_of)).otherwise(
                F.col("status")
            ),
        )
        .select(*db["loans"].columns)
    )
    result = judged.join(fines.select("loan_id", F.col("amount").alias("fine_amount")), "loan_id", "left").select(
        "loan_id", "accepted", "reason",
        F.when(F.col("accepted"), F.col("return_date")).otherwise(F.col("_old_return")).alias("return_date"),
        F.when(F.col("accepted"), derived_status(F.col("return_date"), F.col("due_date"), as_of))
        .otherwise(F.col("_old_status"))
        .alias("status"),
        "fine_amount",
    )
    new_db = db.replace(loans=new_loans, penalties=db["penalties"].unionByName(fines))
    return new_db, result


_CHECKOUT_REQUESTS_SQL = """
SELECT DISTINCT seq, book_id, reader_id, employee_id, due_date, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS loan_date
FROM circulation_log WHERE kind = 'checkout'
"""

PROCESS_CHECKOUTS_SQL = f"""
WITH req AS ({_CHECKOUT_REQUESTS_SQL}),
j AS (
  SELECT req.*, b.book_id IS NOT NULL AS book_ok, b.available_copies,
         (req.reader_id IS NULL OR req.employee_id IS NULL OR req.due_date IS NULL) AS has_null,
         EXISTS (SELECT 1 FROM readers r WHERE r.reader_id = req.reader_id) AS reader_ok,
         EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = req.employee_id) AS emp_ok
  FROM req LEFT JOIN books b ON b.book_id = req.book_id),
v AS (SELECT *, COALESCE(NOT has_null AND due_date >= loan_date AND reader_ok AND emp_ok, false) AS valid FROM j),
t AS (SELECT *, COALESCE(sum(CASE WHEN valid THEN 1 ELSE 0 END) OVER (
        PARTITION BY book_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken FROM v),
r AS (SELECT seq, CASE WHEN NOT book_ok THEN 'book_not_found'
                       WHEN taken >= available_copies THEN 'book_unavailable'
                       WHEN has_null THEN 'null_value'
                       WHEN due_date < loan_date THEN 'due_before_loan'
                       WHEN NOT reader_ok THEN 'reader_not_found'
                       WHEN NOT emp_ok THEN 'employee_not_found' END AS reason FROM t)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(loan_id) FROM loans)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS loan_id
FROM r
"""

PROCESS_RETURNS_SQL = """
WITH req AS (
  SELECT DISTINCT seq, loan_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS return_date
  FROM circulation_log WHERE kind = 'return' AND checkout_seq IS NULL),
l AS (SELECT DISTINCT * FROM loans),
firsts AS (SELECT loan_id, min(seq) AS seq FROM req WHERE loan_id IS NOT NULL GROUP BY loan_id),
f AS (
  SELECT req.seq, req.loan_id, l.book_id,
    CASE WHEN l.loan_id IS NULL THEN 'loan_not_found'
         WHEN l.status = 'returned' THEN 'already_returned'
         WHEN req.return_date < l.loan_date THEN 'return_before_loan' END AS early
  FROM req JOIN firsts USING (loan_id, seq) LEFT JOIN l ON l.loan_id = req.loan_id),
s AS (
  SELECT f.seq, row_number() OVER (PARTITION BY f.book_id ORDER BY f.seq) AS rk,
         b.total_copies - b.available_copies AS headroom
  FROM f LEFT JOIN books b ON b.book_id = f.book_id WHERE f.early IS NULL),
verdict AS (
  SELECT f.loan_id, f.seq AS first_seq,
    COALESCE(f.early, CASE WHEN s.headroom IS NOT NULL AND s.rk > s.headroom THEN 'stock_overflow' END) AS first_reason
  FROM f LEFT JOIN s ON s.seq = f.seq),
out AS (
  SELECT req.seq, req.loan_id,
    CASE WHEN req.loan_id IS NULL THEN 'loan_not_found'
         WHEN req.seq = v.first_seq THEN v.first_reason
         WHEN v.first_reason IS NULL THEN 'already_returned'
         ELSE v.first_reason END AS reason
  FROM req LEFT JOIN verdict v ON v.loan_id = req.loan_id)
SELECT seq, reason IS NULL AS accepted, reason, loan_id FROM out
"""

INSERT_LOANS_SQL = f"""
WITH req AS ({_CHECKOUT_REQUESTS_SQL}),
r AS (
  SELECT req.*, CASE
    WHEN book_id IS NULL OR reader_id IS NULL OR employee_id IS NULL OR due_date IS NULL THEN 'null_value'
    WHEN due_date < loan_date THEN 'due_before_loan'
    WHEN NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = req.book_id) THEN 'book_not_found'
    WHEN NOT EXISTS (SELECT 1 FROM readers x WHERE x.reader_id = req.reader_id) THEN 'reader_not_found'
    WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = req.employee_id) THEN 'employee_not_found'
  END AS reason FROM req)
SELECT seq, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN (SELECT max(loan_id) FROM loans)
       + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS loan_id,
  CASE WHEN reason IS NULL THEN CASE WHEN due_date < DATE '2026-06-18' THEN 'overdue' ELSE 'active' END END AS status
FROM r
"""

UPDATE_LOANS_SQL = """
WITH c AS (
  SELECT loan_id, CAST(arg_min(ts, seq) AT TIME ZONE 'UTC' AS DATE) AS return_date
  FROM circulation_log WHERE kind = 'return' AND loan_id IS NOT NULL GROUP BY loan_id),
l AS (SELECT DISTINCT * FROM loans),
j AS (
  SELECT c.loan_id, c.return_date AS new_return, l.loan_id IS NOT NULL AS found, l.loan_date, l.due_date,
         l.return_date AS old_return, l.status AS old_status,
         CASE WHEN l.loan_id IS NULL THEN 'loan_not_found'
              WHEN c.return_date < l.loan_date THEN 'return_before_loan' END AS reason
  FROM c LEFT JOIN l ON l.loan_id = c.loan_id),
fines AS (
  SELECT loan_id, CAST((new_return - due_date) * 2.50 AS DECIMAL(10,2)) AS fine_amount FROM j
  WHERE reason IS NULL AND new_return > due_date AND loan_id NOT IN (SELECT loan_id FROM penalties))
SELECT j.loan_id, j.reason IS NULL AS accepted, j.reason,
  CASE WHEN j.reason IS NULL THEN j.new_return WHEN found THEN old_return END AS return_date,
  CASE WHEN j.reason IS NULL THEN 'returned' WHEN found THEN old_status END AS status,
  fines.fine_amount
FROM j LEFT JOIN fines ON fines.loan_id = j.loan_id
"""
