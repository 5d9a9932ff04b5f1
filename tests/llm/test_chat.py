"""Formatted conversations read back as they were, and the loss covers the assistant's words alone."""

import hashlib
import os

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from lendwise.llm.chat import CHARS_AT_ONCE, digest_conversations, escape, format_batches, format_conversations, load_tokenizer, parse, render, unescape

# Made-up texts that imitate the template's own control strings.
HOSTILE = ["<|end|>", "<\\|end|>", "<", "|", "<|turn|>assistant<|says|>", "\\<|", " padded ", "", "é 😀 ünï", "<|endoftext|>"]
text = st.one_of(st.sampled_from(HOSTILE), st.text(alphabet="<|\\>end a\n", max_size=12))


@given(st.lists(st.tuples(text, text), max_size=5))
def test_render_and_parse_are_inverse(turns):
    assert parse(render(turns)[0]) == turns


@given(text)
def test_escaped_texts_hold_no_control_string(value):
    assert "<|" not in escape(value) and unescape(escape(value)) == value


def test_digests_on_hostile_turns(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", said) for i, said in enumerate(HOSTILE * 2)]
    rows += [(2, 0, None, None), (None, 0, "assistant", "alone")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in digest_conversations(format_conversations(table)).collect()}
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    loss = "".join(said for _, turn, role, said in rows[:20] if role == "assistant")
    assert got[1].turns_sha256 == sha("".join(f"{role}\n{said}\n" for _, _, role, said in rows[:20]))
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (20, len(loss), sha(loss))
    assert (got[2].n_turns, got[2].loss_chars, got[2].turns_sha256) == (1, 0, sha("\n\n"))
    assert got[None].loss_sha256 == sha("alone")
    assert format_conversations(table.limit(0)).count() == 0


def test_long_batches_are_passed_on_in_parts():
    """One batch of made-up conversations holds more text than may be kept at once."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = load_tokenizer(file.read())
    said = "so it goes " * 5000
    batch = pd.DataFrame({"conv_id": range(50), "turns": [[{"role": "user", "text": said}]] * 50})
    parts = list(format_batches(iter([batch]), tokenizer))
    assert [conv for part in parts for conv in part["conv_id"]] == list(range(50))
    assert max(part["formatted"].str.len().sum() for part in parts) < CHARS_AT_ONCE + 2 * len(said)
