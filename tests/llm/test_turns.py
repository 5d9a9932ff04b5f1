"""Repairs against an exhaustive search, and whole tables against a plain version."""

import hashlib
import random
import re
from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from lendwise.llm.turns import cheapest_edits, repair_conversations, summarise_repairs

COST = {"D": 2, "I": 5, "K": 0, "R": 1}


def search(codes):
    """The least (cost, edits, speakers) over every way to edit, with up to three inserts in a row."""

    @cache
    def rest(i, said, inserts):
        found = []
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", said):
            found.append((0, "", said))
        if i < len(codes):
            code = codes[i]
            options = [("D", "")] + ([] if code == "x" else [("K", code.lower()), ("R", "u"), ("R", "a")])
            for edit, speaker in options:
                if re.fullmatch("s?(ua)*u?", said + speaker):
                    cost, edits, whole = rest(i + 1, said + speaker, 0)
                    found.append((COST[edit] + 5 * (edit != "D" and code.isupper()) + cost, edit + edits, whole))
        for speaker in "ua" if inserts < 3 else "":
            if re.fullmatch("s?(ua)*u?", said + speaker):
                cost, edits, whole = rest(i, said + speaker, inserts + 1)
                found.append((5 + cost, "I" + edits, whole))
        return min(found, default=(10**9, "", ""))

    return rest(0, "", 0)


@given(st.text(alphabet="suaoSUAOx", max_size=9))
def test_edits_equal_an_exhaustive_search(codes):
    edits = cheapest_edits(codes)
    _, want, speakers = search(codes)
    assert "".join(edit for edit, _, _ in edits) == want
    assert "".join((role or codes[row].lower())[0] for edit, row, role in edits if edit != "D") == speakers


def plain(rows):
    """Turns, faults and repairs of one conversation, by the search above."""
    rows = sorted(((turn is not None, turn or 0, role or "", text or "") for turn, role, text in rows))
    seen, codes, faults = set(), "", []
    for _, _, role, text in rows:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        initial = role[:1] if role[:1] in tuple("sua") else "o"
        codes += "x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, audit, speakers = search(codes)
    left, lines, names = iter(rows), [], iter(speakers)
    for edit in audit:
        row = next(left) if edit != "I" else None
        if edit != "D":
            name = {"u": "user", "a": "assistant"}.get(next(names))
            lines.append(f"{row[2] if edit == 'K' else name}:{row[3] if row else ''}")
    turns = {turn for known, turn, *_ in rows if known}
    initials = [role[:1] for _, _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *[faults.count(name) for name in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_tables_equal_the_plain_version(spark):
    # Made-up turns, many of them blank, repeated, cut off or out of order.
    pick = random.Random(4)
    roles, texts = ["system", "user", "assistant", "assistant", "user", "tool", None, ""], ["Yes.", "No!", "é 🐈?", "Well", " \n", "", None, "A. \t", "B", "C.", "D.", "E."]
    rows = [
        (conv, pick.choice([None, *range(8)]), pick.choice(roles), pick.choice(texts))
        for conv in [*range(150), None, 1 << 60 | 1]
        for _ in range(pick.randint(1, 8))
    ]
    table = spark.createDataFrame([(*row, 0, "x") for row in rows], "conv_id long, turn long, role string, text string, step int, fault string")
    got = {row.conv_id: tuple(row)[1:] for row in summarise_repairs(repair_conversations(table.repartition(4))).collect()}
    assert got == {conv: plain([row[1:] for row in rows if row[0] == conv]) for conv in {row[0] for row in rows}}
    assert summarise_repairs(repair_conversations(table.limit(0))).count() == 0


def test_a_long_conversation(spark):
    """Every other turn is the user's; one in the middle is missing."""
    turns = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(40_001) if i != 20_001]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = summarise_repairs(repair_conversations(table)).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 4) and row.audit.count("D") == 2 and len(row.audit) == 40_000
