"""Chat formatting with a loss mask that is aligned to tokens by their offsets.

A conversation is rendered as a whole and encoded once. Three control strings
mark turns; they are single tokens, so no token ever spans a turn's edge. The
spans of the assistant's texts and of the tokens are both sorted, and a binary
search finds the tokens of each text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

TURN, SAYS, END = CONTROL = ["<|turn|>", "<|says|>", "<|end|>"]
#: Formatted text to hand over at a time. Tokens and offsets take many times the text's memory.
CHARS_AT_ONCE = 1 << 20
SCHEMA = (
    "conv_id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
)


def escape(text: str) -> str:
    """Put one more backslash between "<" and "|", so that no control string can appear in a text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the sorted spans of the assistant's escaped texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation: the inverse of ``render``."""
    turns = [turn.split(SAYS, 1) for turn in formatted.removeprefix(TURN).removesuffix(END).split(END + TURN)] if formatted else []
    return [(unescape(role), unescape(text)) for role, text in turns]


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for each token that overlaps one of the sorted ``spans``."""
    mask = np.zeros(len(starts), dtype=bool)
    for first, last in spans:
        if first < last:
            mask[np.searchsorted(ends, first, side="right") : np.searchsorted(starts, last, side="left")] = True
    return mask


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer with the control strings as tokens, and offsets that keep white space."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens(CONTROL)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def format_batches(batches: Iterator[pd.DataFrame], tokenizer: Tokenizer) -> Iterator[pd.DataFrame]:
    """Format conversations, and pass them on whenever their text reaches ``CHARS_AT_ONCE``."""
    columns = ["conv_id", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"]
    for batch in batches:
        rows, chars = [], 0
        for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
            text, spans = render([(turn["role"], turn["text"]) for turn in turns])
            encoded = tokenizer.encode(text, add_special_tokens=False)
            starts, ends = np.array(encoded.offsets, dtype=np.int32).reshape(-1, 2).T
            rows.append((conv_id, text, np.array(encoded.ids, dtype=np.int32), starts, ends, mask_tokens(starts, ends, spans)))
            chars += len(text)
            if chars >= CHARS_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows, chars = [], 0
        yield pd.DataFrame(rows, columns=columns)


def format_conversations(conversations: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per ``conv_id``: the formatted text, its tokens with their offsets, and the loss mask.

    Rows go by ``turn``; rows that share a turn all stay, ordered by role and
    text. Null roles and texts count as empty, and rows without a ``conv_id``
    form a conversation of their own. ``tokenizer_file`` is a byte-level
    tokenizer's JSON file, by default the one in the folder that TOKENIZER_DIR
    names; only the caller reads it.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = conversations.sparkSession.sparkContext.broadcast(file.read())

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return format_batches(batches, load_tokenizer(definition.value))

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInPandas(formatted, SCHEMA)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns from the text, the loss text from the mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the mask.
    """

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, starts, ends, mask in batch.itertuples(index=False):
                turns = parse(text)
                edges = np.flatnonzero(np.diff(np.concatenate(([0], np.asarray(mask, dtype=np.int8), [0]))))
                loss = "".join(unescape(text[starts[a] : ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2]))
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv_id, len(turns), sha(every), len(loss), sha(loss), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "token_starts", "token_ends", "loss_mask").mapInPandas(digested, schema)
