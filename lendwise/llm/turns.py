"""Repairing conversations: the cheapest edits that make the speakers alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Blank turns and turns said before must go, and
texts that break off are costly to keep.

Which edits are cheapest depends on the rest of the conversation. So costs are
worked out backwards, for each of the four states that a conversation can be in.
Only the costs at every square root of its length are kept; the edits are then
chosen forwards, while the costs of one stretch at a time are worked out again.
Texts stay in the JVM: a task sees one letter for each turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.sources.storage import new_run_dir, written

DELETE, INSERT, KEEP, RELABEL = "DIKR"
DELETE_COST, INSERT_COST, RELABEL_COST, BROKEN_COST = 2, 5, 1, 5
#: States: nothing said yet, a system turn, a user's turn, an assistant's turn.
STATES = range(4)
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The only state that an inserted or relabelled turn can lead to, and its speaker.
NEXT = [2, 2, 3, 2]
SPEAKER = {2: "user", 3: "assistant"}
#: What it costs to end in each state.
END = (0, 2 * INSERT_COST, INSERT_COST, 0)


def choices(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up a turn, in ASCII order, with their costs and the states they lead to.

    ``code`` is the initial of the turn's role, a capital if its text breaks
    off, or ``x`` if the turn must go.
    """
    found = [(DELETE, DELETE_COST, state)]
    if code != "x":
        broken = BROKEN_COST * code.isupper()
        if (state, code.lower()) in FOLLOWS:
            found.append((KEEP, broken, FOLLOWS[state, code.lower()]))
        found.append((RELABEL, RELABEL_COST + broken, NEXT[state]))
    return found


CHOICES = {code: [choices(code, state) for state in STATES] for code in "suaoSUAOx"}


def costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """For each state before a turn: what the turn and all that follows cost, given the costs after it."""
    costs = [min(cost + after[then] for _, cost, then in options) for options in CHOICES[code]]
    for _ in range(2):
        costs = [min(costs[state], INSERT_COST + costs[NEXT[state]]) for state in STATES]
    return tuple(costs)


def cheapest_edits(codes: str) -> list[tuple[str, int | None, str | None]]:
    """The edits that cost least in all, the first in ASCII order among several.

    Each comes with the turn it uses up (None for inserts) and the speaker that
    it sets (None if the turn keeps its own or goes).
    """
    stretch = max(1, isqrt(len(codes)))
    kept, costs = {len(codes): END}, END
    for i in range(len(codes) - 1, -1, -1):
        costs = costs_before(codes[i], costs)
        if i % stretch == 0:
            kept[i] = costs
    edits, state = [], 0

    def inserted(costs: tuple[int, ...]) -> bool:
        return costs[state] == INSERT_COST + costs[NEXT[state]]

    for first in range(0, len(codes), stretch):
        last = min(first + stretch, len(codes))
        costs = [kept[last]]
        for i in range(last - 1, first - 1, -1):
            costs.append(costs_before(codes[i], costs[-1]))
        for i in range(first, last):
            now, after = costs.pop(), costs[-1]
            while True:
                tight = [option for option in CHOICES[codes[i]][state] if now[state] == option[1] + after[option[2]]]
                if inserted(now) and (not tight or tight[0][0] > INSERT):
                    state = NEXT[state]
                    edits.append((INSERT, None, SPEAKER[state]))
                    continue
                edit, _, state = tight[0]
                edits.append((edit, i, SPEAKER[state] if edit == RELABEL else None))
                break
    while inserted(END):
        state = NEXT[state]
        edits.append((INSERT, None, SPEAKER[state]))
    return edits


def judge_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``place`` within the turn, ``role``, ``text`` and ``fault`` of every row.

    The fault is ``blank`` (nothing but white space), ``duplicate`` (role and
    text stand earlier in the conversation), ``truncated`` (no mark ends the
    last sentence) or null. Rows of one turn go by role and text.
    """
    empty, white = F.lit(""), F.lit(" \t\n\x0b\x0c\r")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    place = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text", "again"))
    said = F.rtrim(F.col("text"), white)
    fault = (
        F.when(said == "", "blank")
        .when(F.col("again"), "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("again", again).withColumn("place", place).select("conv_id", "turn", "place", "role", "text", fault.alias("fault"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn with its edit, and the turns that were put in.

    ``step`` orders the edits of a conversation from 0. ``edit`` is ``K`` (kept),
    ``R`` (``new_role`` replaces ``role``), ``D`` (deleted) or ``I`` (an empty
    turn put in for ``new_role``). The rows whose edit is not ``D`` are the
    repaired conversation.

    Turns go by ``turn``, nulls first. Null roles and texts count as empty, and a
    role that is none of system, user and assistant can only be replaced. Rows
    without a ``conv_id`` are one conversation. An empty table gives an empty
    result, and other columns are not read.
    """
    run = new_run_dir(conversations.sparkSession, "repaired-conversations")
    judged = written(judge_turns(conversations), run, "judged")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNotNull(), F.upper(letter)).otherwise(letter)
    whole = judged.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "place", code.alias("code")))).alias("rows"))
    kinds = dict(judged.dtypes)

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (codes, turns, places) in enumerate(zip(*(batch.column(name) for name in ("codes", "turns", "places")))):
                edits, rows, roles = zip(*cheapest_edits(codes.as_py()))
                at = pa.array(rows, pa.int32())
                columns = [
                    batch.column("conv_id").take(pa.array([i] * len(edits))), pa.array(range(len(edits)), pa.int32()), pa.array(edits),
                    pa.array(roles, pa.string()), turns.values.take(at), places.values.take(at),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "step", "edit", "new_role", "turn", "place"])

    codes = whole.select("conv_id", F.array_join("rows.code", "").alias("codes"), F.col("rows.turn").alias("turns"), F.col("rows.place").alias("places"))
    schema = f"conv_id {kinds['conv_id']}, step int, edit string, new_role string, turn {kinds['turn']}, place int"
    steps = codes.mapInArrow(planned, schema).alias("steps")
    own = judged.alias("own")
    same = [F.col(f"steps.{name}").eqNullSafe(F.col(f"own.{name}")) for name in ("conv_id", "turn", "place")]
    return steps.join(own, same, "left").select("steps.conv_id", "step", "edit", "steps.turn", "role", "new_role", "text", "fault")


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, what the edits cost, their initials, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not
    follow each other. The digest covers ``role:text`` of each turn that the
    repaired conversation has, joined by line feeds.
    """
    counted = lambda condition: F.count(F.when(condition, 1)).alias
    edit, fault = F.col("edit"), F.col("fault")
    cost = F.when(edit == DELETE, DELETE_COST).when(edit == INSERT, INSERT_COST).when(edit == RELABEL, RELABEL_COST).otherwise(0)
    broken = F.when((fault == "truncated") & (edit != DELETE), BROKEN_COST).otherwise(0)
    line = F.when(edit != DELETE, F.concat(F.coalesce("new_role", "role"), F.lit(":"), F.coalesce("text", F.lit(""))))
    step = F.struct("step", "edit", "turn", F.substring("role", 1, 1).alias("initial"), line.alias("line"))
    whole = repaired.groupBy("conv_id").agg(
        *[counted(fault == name)(name) for name in ("blank", "duplicate", "truncated")],
        F.sum(cost + broken).alias("cost"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
        F.sort_array(F.collect_list(step)).alias("steps"),
    )
    speakers = F.filter(F.col("steps.initial"), lambda initial: initial.isNotNull())
    pairs = F.zip_with(speakers, F.slice(speakers, 2, F.greatest(F.size(speakers) - 1, F.lit(0))), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au")))
    turns = F.size(F.array_distinct(F.array_compact("steps.turn")))
    return whole.select(
        "conv_id", F.coalesce(F.col("span") - turns, F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
        illegal.cast("long").alias("illegal"), "cost", F.array_join("steps.edit", "").alias("audit"),
        F.sha2(F.array_join("steps.line", "\n").cast("binary"), 256).alias("repaired_sha256"),
    )
