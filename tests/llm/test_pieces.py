"""Encoding equals the library's own, pieces tile the text, and the character map is followed to the longest prefix."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as protocol

from lendwise.llm.pieces import Encoder, decode_pieces, encode_pieces, read_model

MODEL = read_model()
# Made-up replacements with shared beginnings, one of them to nothing.
RULES = {"ﬁ": "fi", "a": "A", "ab": "<ab>", "abcd": "z", "　": " ", "​": "", "é": "é", "\t": " "}
ODD = ["", " ", "  two  blanks ", "▁", "a▁▁b", "line\nline\n\n", "\0", "ﬁ é😀 abcabcd", "１２ 34", "<s> </s> <0x41>", "x" * 300, "m². and m²", "​"]
texts = st.one_of(st.sampled_from(ODD), st.text(alphabet="abcd ▁\n\té😀ﬁ　​.1", max_size=40), st.text(max_size=20))


def compiled_map(rules):
    """A double-array trie over ``rules`` in which every node's children have a block of their own."""
    replacements, places = b"", {}
    for key, value in rules.items():
        places[key.encode()] = len(replacements)
        replacements += value.encode() + b"\0"
    nodes = sorted({key[:i] for key in places for i in range(len(key) + 1)})
    base = {node: 256 * (k + 1) for k, node in enumerate(nodes)}
    units = [0] * (256 * (len(nodes) + 1))
    units[0] = base[b""] << 10
    for node in nodes[1:]:
        at = base[node[:-1]] ^ node[-1]
        units[at] = node[-1] | (node in places) << 8 | (at ^ base[node]) << 10
    for key, place in places.items():
        units[base[key]] = place | 1 << 31
    trie = np.array(units, dtype="<u4").tobytes()
    return len(trie).to_bytes(4, "little") + trie + replacements


def variant(**options):
    proto = protocol.ModelProto.FromString(MODEL)
    for name, value in options.items():
        setattr(proto.normalizer_spec, name, value)
    return proto.SerializeToString()


MODELS = [MODEL, variant(precompiled_charsmap=compiled_map(RULES)), variant(remove_extra_whitespaces=True, precompiled_charsmap=compiled_map(RULES))]
PAIRS = [(Encoder(model), SentencePieceProcessor(model_proto=model)) for model in MODELS]


@settings(max_examples=400, deadline=None)
@given(texts)
def test_ids_equal_the_library_and_spans_tile_the_text(text):
    for encoder, library in PAIRS:
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert (starts[0], ends[0], starts[-1], ends[-1]) == (0, 0, len(text.encode()), len(text.encode()))
        assert (starts[2:-1] == ends[1:-2]).all() and (starts <= ends).all()


def test_spans_lead_back_to_the_words():
    text = "Uno ﬁn, dos abcd"
    ids, starts, ends = PAIRS[1][0].encode(text)
    pieces = {PAIRS[1][1].id_to_piece(int(i)): text.encode()[a:b].decode() for i, a, b in zip(ids, starts, ends)}
    assert pieces["▁z"] == " abcd" and "".join(pieces.values()) == text


def test_tables(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("aeinorst", k=pick.randint(1, 9))) for _ in range(500)]
    long = " ".join(pick.choices(words, k=100_000))
    rows = [(i, text, -1) for i, text in enumerate([*ODD, long, "x" * 50_000, None])] + [(None, "no id", 1), (1 << 60 | 1, "twice", 1), (1 << 60 | 1, "twice", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    encoded = encode_pieces(table, MODEL)
    library = SentencePieceProcessor(model_proto=MODEL)
    want = sorted(repr((i, library.encode(text or "", add_bos=True, add_eos=True))) for i, text, _ in rows)
    assert sorted(repr((r.doc_id, r.ids)) for r in encoded.collect()) == want
    for row in decode_pieces(encoded, MODEL).where("doc_id is not null").collect():
        text = next(text or "" for i, text, _ in rows if i == row.doc_id)
        assert row.text == library.decode(library.encode(text)) and len(row.ids) % 4 == 0
    assert encode_pieces(table.limit(0), MODEL).count() == 0
