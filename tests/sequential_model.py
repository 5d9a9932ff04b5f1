"""A one-command-at-a-time model of the circulation procedures, in plain Python.

It applies checkouts and returns exactly as the stored procedures would, one
call per command in seq order, and serves as the expected result the Spark
replay is tested against. It is deliberately naive and only suitable for small data.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

FEE = Decimal("2.50")
REASON = "Automatically calculated late return fee."


def utc_day(ts) -> dt.date:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def replay_model(books, readers, employees, loans, penalties, log):
    """All inputs are lists of dicts; returns (outcomes, loans, books, penalties)."""
    books = {b["book_id"]: dict(b) for b in books}
    reader_ids = {r["reader_id"] for r in readers}
    employee_ids = {e["employee_id"] for e in employees}
    loans = {l["loan_id"]: dict(l) for l in loans}
    fined = {p["loan_id"] for p in penalties}
    penalties = [dict(p) for p in penalties]
    next_loan = max(loans) if loans else 0
    next_fine = max((p["penalty_id"] for p in penalties), default=0)
    made = {}
    outcomes = {}
    seen = set()
    for c in sorted(log, key=lambda r: r["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        day = utc_day(c["ts"])
        kind = c["kind"]
        if kind == "checkout":
            b = books.get(c["book_id"])
            if b is None:
                reason = "book_not_found"
            elif b["available_copies"] <= 0:
                reason = "book_unavailable"
            elif c["reader_id"] is None or c["employee_id"] is None or c["due_date"] is None:
                reason = "null_value"
            elif c["due_date"] < day:
                reason = "due_before_loan"
            elif c["reader_id"] not in reader_ids:
                reason = "reader_not_found"
            elif c["employee_id"] not in employee_ids:
                reason = "employee_not_found"
            else:
                reason = None
            loan_id = None
            if reason is None:
                next_loan += 1
                loan_id = next_loan
                loans[loan_id] = {
                    "loan_id": loan_id, "book_id": c["book_id"], "reader_id": c["reader_id"],
                    "employee_id": c["employee_id"], "loan_date": day, "due_date": c["due_date"],
                    "return_date": None, "status": "active",
                }
                b["available_copies"] -= 1
                made[c["seq"]] = loan_id
            outcomes[c["seq"]] = (c["seq"], kind, reason is None, reason, loan_id)
        elif kind == "return":
            if c["loan_id"] is not None:
                target = c["loan_id"]
            elif c["checkout_seq"] is not None:
                target = made.get(c["checkout_seq"])
            else:
                target = None
            loan = loans.get(target) if target is not None else None
            if loan is None:
                outcomes[c["seq"]] = (c["seq"], kind, False, "loan_not_found", None)
                continue
            b = books.get(loan["book_id"])
            if loan["status"] == "returned":
                reason = "already_returned"
            elif day < loan["loan_date"]:
                reason = "return_before_loan"
            elif b is not None and b["available_copies"] + 1 > b["total_copies"]:
                reason = "stock_overflow"
            else:
                reason = None
                loan["return_date"] = day
                loan["status"] = "returned"
                if b is not None:
                    b["available_copies"] += 1
                if day > loan["due_date"] and loan["loan_id"] not in fined:
                    fined.add(loan["loan_id"])
                    next_fine += 1
                    penalties.append({
                        "penalty_id": None, "loan_id": loan["loan_id"],
                        "amount": ((day - loan["due_date"]).days * FEE).quantize(Decimal("0.01")),
                        "reason": REASON, "paid": False,
                        "created_at": dt.datetime.combine(day, dt.time()),
                    })
            outcomes[c["seq"]] = (c["seq"], kind, reason is None, reason, loan["loan_id"])
        else:
            outcomes[c["seq"]] = (c["seq"], kind, False, "unknown_kind", None)
    # Fines created by the replay are numbered by loan id after the existing ones.
    start = max((p["penalty_id"] for p in penalties if p["penalty_id"] is not None), default=0)
    new = sorted((p for p in penalties if p["penalty_id"] is None), key=lambda p: p["loan_id"])
    for i, p in enumerate(new, 1):
        p["penalty_id"] = start + i
    return list(outcomes.values()), list(loans.values()), list(books.values()), penalties
