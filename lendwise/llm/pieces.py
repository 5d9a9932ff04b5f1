"""SentencePiece encoding that knows which bytes of the text each piece stands for.

A text is normalised first: at every place the longest prefix that the model's
compiled character map knows is replaced, and each byte of the result remembers
where it came from. The pieces of the normalised text are then projected back,
so that their spans tile the original text without gaps.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as protocol

SPACE = "▁"
USER_DEFINED, BYTE = 4, 6
#: Characters of text whose pieces go back to Spark at a time.
SLICE_CHARS = 2_000_000


class CharacterMap:
    """Longest-prefix replacement by a compiled character map.

    The map is a double-array trie over UTF-8 bytes, followed by the
    replacements, each closed by a zero byte. ``kept`` are strings that no
    replacement may touch.
    """

    def __init__(self, compiled: bytes, kept: list[str]):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]
        starts = {byte for byte in range(1, 256) if self.units and self._step(self._below(0), byte)}
        strings = sorted((text.encode() for text in kept), key=len, reverse=True)
        self.kept = re.compile(b"|".join(map(re.escape, strings))) if strings else None
        starts |= {text[0] for text in strings}
        self.start = re.compile(b"[" + b"".join(b"\\x%02x" % byte for byte in sorted(starts)) + b"]") if starts else None

    def _below(self, at: int) -> int:
        """Where the children of the unit ``at`` are placed."""
        unit = self.units[at]
        return at ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, below: int, byte: int) -> int | None:
        """The child for ``byte``, if there is one."""
        at = below ^ byte
        return at if at < len(self.units) and self.units[at] & 0x800000FF == byte else None

    def longest(self, data: bytes, start: int) -> tuple[int, bytes]:
        """Length and replacement of the longest known prefix at ``start``; length 0 if there is none."""
        length, found = 0, b""
        below = self._below(0) if self.units else 0
        for i in range(start, len(data) if self.units else start):
            at = self._step(below, data[i])
            if at is None:
                break
            below = self._below(at)
            if self.units[at] & 0x100:
                first = self.units[below] & 0x7FFFFFFF
                length, found = i + 1 - start, self.replacements[first : self.replacements.index(b"\0", first)]
        return length, found

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The replaced text, and for each of its bytes the byte of ``data`` it came from, with the end at last."""
        parts, origins, copied, at = [], [], 0, 0
        while self.start and (match := self.start.search(data, at)):
            at = match.start()
            if self.kept and (kept := self.kept.match(data, at)):
                at = kept.end()
                continue
            length, text = self.longest(data, at)
            if length:
                parts += [data[copied:at], text]
                origins += [np.arange(copied, at), np.full(len(text), at)]
                copied = at + length
            at += length or 1
        return b"".join([*parts, data[copied:]]), np.concatenate([*origins, np.arange(copied, len(data) + 1)])


def without_normaliser(model: bytes) -> bytes:
    """The same model, for texts that are normalised already."""
    proto = protocol.ModelProto.FromString(model)
    proto.normalizer_spec.precompiled_charsmap = b""
    for option in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
        setattr(proto.normalizer_spec, option, False)
    return proto.SerializeToString()


class Encoder:
    """Encodes texts with a SentencePiece model."""

    def __init__(self, model: bytes):
        proto = protocol.ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must fall back to bytes and mark the start of words")
        self.options = proto.normalizer_spec
        self.map = CharacterMap(self.options.precompiled_charsmap, [p.piece for p in proto.pieces if p.type == USER_DEFINED])
        self.plain = SentencePieceProcessor(model_proto=without_normaliser(model))
        self.length = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.begin, self.end = ([i] for i in (self.plain.bos_id(), self.plain.eos_id()))

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the byte of ``text`` that each of its bytes came from, with the end at last."""
        data, origin = self.map.apply(text.encode())
        space = np.frombuffer(data, dtype=np.uint8) == 0x20
        if self.options.remove_extra_whitespaces:
            stays = ~(space & np.concatenate(([True], space))[:-1])
            data = np.frombuffer(data, dtype=np.uint8)[stays].tobytes()
            origin, space = origin[np.append(stays, True)], space[stays]
        if not text:
            return "", origin
        plain = data.decode()
        mark = SPACE if self.options.escape_whitespaces else " "
        width = len(mark.encode())
        plain, origin = plain.replace(" ", mark), np.repeat(origin, np.append(np.where(space, width, 1), 1))
        if self.options.add_dummy_prefix:
            plain, origin = mark + plain, np.concatenate([np.full(width, origin[0]), origin])
        if self.options.remove_extra_whitespaces:
            plain = plain.rstrip(mark)
            origin = origin[: len(plain.encode()) + 1]
        return plain, origin

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids between the begin and end ids, and the bytes of ``text`` where each piece starts and ends."""
        plain, origin = self.normalise(text)
        ids = self.plain.encode_as_numpy(plain)
        edges = origin[np.concatenate(([0], self.length[ids].cumsum())).astype(np.int64)]
        size = [len(text.encode())]
        return (
            np.concatenate((self.begin, ids, self.end)),
            np.concatenate(([0], edges[:-1], size)),
            np.concatenate(([0], edges[1:], size)),
        )


def read_model(model_file: str | None = None) -> bytes:
    """A model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of about ``SLICE_CHARS`` characters."""
    first = chars = 0
    for i, text in enumerate(texts, start=1):
        chars += len(text)
        if chars >= SLICE_CHARS or i == len(texts):
            yield first, i
            first, chars = i, 0


def lists(arrays: list[np.ndarray]) -> pa.Array:
    """One list of 32-bit integers for each array."""
    offsets = np.concatenate(([0], np.cumsum([len(array) for array in arrays])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays).astype(np.int32)))


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids``, ``starts`` and ``ends`` of every row.

    ``ids`` open with the model's begin id and close with its end id. Piece
    ``i`` stands for the bytes of the text from ``starts[i]`` up to ``ends[i]``;
    marks that the text does not hold have empty spans. Null and empty texts
    give the begin and end ids alone, repeated rows give repeated results, and
    an empty table gives an empty one. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for first, last in slices(texts):
                columns = zip(*map(encoder.encode, texts[first:last]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], *map(lists, columns)], ["doc_id", "ids", "starts", "ends"]
                )

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` packed as little-endian 32-bit integers, and the decoded ``text`` of every row."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            ids = [np.asarray(row.values, dtype="<u4") for row in batch.column("ids")]
            texts = [processor.decode(row.tolist()) for row in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([row.tobytes() for row in ids], pa.binary()), pa.array(texts, pa.string())],
                ["doc_id", "ids", "text"],
            )

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids binary, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode them again, and give digests of both."""
    model = read_model()
    decoded = decode_pieces(encode_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), model), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
