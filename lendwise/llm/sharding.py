"""Sharding by a k-d tree over document metadata.

The tree halves the corpus again and again at the weighted median of its widest
metadata dimension, so shards hold similar documents and nearly equal bytes. A
median is found without sorting: bytes are summed over the bins of a histogram,
the bin that holds the median is split into finer bins, and so on.

Coordinates are 62-bit integers: 20 bits of the metadata value, then 21 bits of
the text's hash and 21 of the document id's. So one hot value, or one text with
a third of all copies, can still be divided where the bytes demand it, while
the copies of a text otherwise lie side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.sources.storage import checkpointed

DIMENSIONS = ["by_source", "by_lang", "by_length"]
TOP = 1 << 62
BIN_BITS = 12
#: Bytes of text that are numbered together.
SLICE_BYTES = 64 << 20


@dataclass(frozen=True)
class Split:
    """Rows of the node that starts at shard ``node`` move on to ``right`` from ``cut`` upwards."""

    node: int
    dimension: str
    cut: int
    right: int


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes plus one for the line end; a null text has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _coordinate(value: Column) -> Column:
    """``value`` from 0 up to 1 in the leading bits, told apart by text and id below them."""
    low = lambda column, bits: F.shiftrightunsigned(F.xxhash64(column), 64 - bits)
    tail = F.shiftleft(low(F.col("text"), 21), 21).bitwiseOR(low(F.col("doc_id"), 21))
    return F.shiftleft(F.floor(value * (1 << 20)).cast("long"), 42).bitwiseOR(tail)


def metadata(documents: DataFrame) -> list[Column]:
    """The coordinates of each document: categories at a hashed place, lengths by their logarithm."""
    place = lambda column: F.shiftrightunsigned(F.xxhash64(column), 44) / float(1 << 20)
    length = F.least(F.log2(text_bytes().cast("double")) / 40, F.lit(0.999999))
    values = {"by_source": place("source"), "by_lang": place("lang"), "by_length": length}
    return [_coordinate(values[name]).alias(name) for name in DIMENSIONS]


def literal_rows(session: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows of plain values as a table that needs no Python to be read."""
    values = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return session.range(1).select(F.inline(values.cast(f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))


def grow_tree(rows: DataFrame, shards: int, slack: float = 0.001) -> list[list[Split]]:
    """The splits of each level, from ``size`` and the coordinates of every row.

    A node splits its shards in two halves and its bytes in the same ratio, to
    within ``slack`` of a shard's bytes. Only one row per node comes back to
    the driver at a time.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    tolerance = slack * total / shards
    levels: list[list[Split]] = []
    nodes = {0: shards}
    while any(count > 1 for count in nodes.values()):
        placed = descend(rows, levels)
        spread = [f(name).alias(f"{f.__name__}_{name}") for name in DIMENSIONS for f in (F.min, F.max)]
        found = {row["node"]: row for row in placed.groupBy("node").agg(F.sum("size").alias("bytes"), *spread).collect()}
        level = []
        for node, count in nodes.items():
            if count > 1 and node in found:
                widest = max(DIMENSIONS, key=lambda name: found[node][f"max_{name}"] - found[node][f"min_{name}"])
                level.append((node, widest, found[node]["bytes"] * (count // 2) / count))
        if not level:
            break
        cuts = _weighted_cuts(placed, level, tolerance)
        levels.append([Split(node, widest, cuts[node], node + nodes[node] // 2) for node, widest, _ in level])
        halves = [((node, count // 2), (node + count // 2, count - count // 2)) for node, count in nodes.items()]
        nodes = {node: count for pair in halves for node, count in pair if count}
    return levels


def _weighted_cuts(placed: DataFrame, level: list[tuple[int, str, float]], tolerance: float) -> dict[int, int]:
    """For each (node, dimension, wanted bytes): the coordinate below which about that many bytes lie."""
    session = placed.sparkSession
    chosen = F.coalesce(*[F.when(F.col("dimension") == name, F.col(name)) for name in DIMENSIONS])
    state = {node: (0, 62, wanted) for node, _, wanted in level}  # start and width (as bits) of the open bin
    dimension = {node: name for node, name, _ in level}
    cuts: dict[int, int] = {}
    while state:
        open_bins = literal_rows(
            session,
            [(node, dimension[node], start, max(0, bits - BIN_BITS), bits, float(wanted)) for node, (start, bits, wanted) in state.items()],
            "node bigint, dimension string, start bigint, step bigint, bits bigint, wanted double",
        )
        inside = placed.join(F.broadcast(open_bins), "node").withColumn("offset", chosen - F.col("start"))
        bins = (
            inside.where("offset >= 0 and shiftrightunsigned(offset, cast(bits as int)) = 0")
            .groupBy("node", "start", "step", "wanted", F.expr("shiftrightunsigned(offset, cast(step as int))").alias("bin"))
            .agg(F.sum("size").alias("bytes"))
        )
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        holds = F.struct("bin", "bytes", (F.col("upto") - F.col("bytes")).alias("before"))
        reached = bins.withColumn("upto", upto).where("upto >= wanted").groupBy("node").agg(F.min(holds).alias("at"))
        found = {row["node"]: row["at"] for row in reached.collect()}
        following = {}
        for node, (start, bits, wanted) in state.items():
            step, at = max(0, bits - BIN_BITS), found[node]
            low, short = start + (at["bin"] << step), wanted - at["before"]
            if step == 0 or at["bytes"] <= tolerance:
                cuts[node] = low if 2 * short < at["bytes"] else low + (1 << step)
            else:
                following[node] = (low, step, short)
        state = following
    return cuts


def descend(rows: DataFrame, levels: list[list[Split]]) -> DataFrame:
    """Add ``node``: where each row lies below the given levels of splits."""
    rows = rows.withColumn("node", F.lit(0).cast("long"))
    for level in levels:
        splits = literal_rows(
            rows.sparkSession,
            [(s.node, s.dimension, s.cut, s.right) for s in level],
            "node bigint, dimension string, cut bigint, right_node bigint",
        )
        value = F.coalesce(*[F.when(F.col("dimension") == name, F.col(name)) for name in DIMENSIONS])
        moved = F.when(value >= F.col("cut"), F.col("right_node")).otherwise(F.col("node"))
        rows = rows.join(F.broadcast(splits), "node", "left").withColumn("node", moved).drop("dimension", "cut", "right_node")
    return rows


def slices_per_shard(rows: DataFrame, shards: int) -> int:
    """How many slices of about ``SLICE_BYTES`` a shard of ``rows`` has."""
    return (rows.agg(F.sum("size")).first()[0] or 0) // (shards * SLICE_BYTES) + 1


def number_slots(placed: DataFrame, slices: int) -> DataFrame:
    """Add ``slot``, gapless from 0 within each ``shard``, in a hashed order of documents.

    Shards are numbered slice by slice, so no task sorts a whole shard. The
    number of ``slices`` grows with the bytes.
    """
    sliced = placed.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(slices)))
    counts = sliced.groupBy("shard", "slice").count()
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "size")
    ranked = sliced.withColumn("rank", F.row_number().over(within))
    return ranked.join(starts, ["shard", "slice"]).withColumn("slot", (F.col("first_slot") + F.col("rank") - 1).cast("long"))


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``document`` (the whole row), ``doc_id``, ``size``, ``shard`` and ``slot`` of every row.

    Repeated rows are placed like any others. Null metadata lies at one place
    of its dimension. An empty table gives an empty result.
    """
    measured = documents.select(F.struct("*").alias("document"), "doc_id", text_bytes().alias("size"), *metadata(documents))
    slim = checkpointed(measured.drop("document", "doc_id"))
    levels = grow_tree(slim, shards)
    placed = descend(measured, levels).withColumn("shard", F.col("node").cast("int")).drop("node", *DIMENSIONS)
    return number_slots(placed, slices_per_shard(slim, shards)).select("document", "doc_id", "size", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    slim = checkpointed(documents.select("doc_id", crc, text_bytes().alias("size"), *metadata(documents)))
    placed = descend(slim, grow_tree(slim, 8)).withColumn("shard", F.col("node").cast("int"))
    return number_slots(placed, slices_per_shard(slim, 8)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
