"""Secret scanning through a trigram index.

A trigram query is derived from every rule's regular expression: which
three-letter strings must a text hold, and which are alternatives, for the rule
to match at all. Each batch of texts gets an inverted index of just those
trigrams; intersecting and uniting its postings gives the few texts that the
expression then runs over. A rule without a mandatory trigram reads every text.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import cached_property
from re import _constants as ops
from re import _parser as parser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A query is True (no condition), a trigram, or ("all" | "any", queries).
Query = bool | str | tuple


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; a match stays if ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    shortest: int = 1

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, self.flags)

    @cached_property
    def query(self) -> Query:
        return trigram_query(self.pattern, self.flags)

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.compiled.finditer(text) if m.end(self.group) - m.start(self.group) >= self.shortest]


BASE_RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20),
    # Only whole runs of hex digits can match, so the shortest allowed length may stand in the pattern.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
]
#: Further formats of credentials, as their issuers publish them.
FORMAT_RULES = [
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"(?:sk|rk)_live_[A-Za-z0-9]{16,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{0,30}://[^\s/:@]+:[^\s/:@]+@"),
]


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """The trigrams that every match of ``pattern`` holds, in lower case.

    Letters next to each other form strings; alternatives give "any", parts in
    sequence give "all". Whatever may be absent adds no condition.
    """

    def walk(nodes) -> Query:
        parts, run = [], ""
        for op, value in [*nodes, (None, None)]:
            if op is ops.LITERAL:
                run += chr(value).lower()
                continue
            parts += [run[i : i + 3] for i in range(len(run) - 2)]
            run = ""
            if op is ops.SUBPATTERN:
                parts.append(walk(value[3]))
            elif op is ops.BRANCH:
                parts.append(combine("any", [walk(branch) for branch in value[1]]))
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] > 0:
                parts.append(walk(value[2]))
        return combine("all", parts)

    return walk(parser.parse(pattern, flags))


def combine(how: str, queries: list[Query]) -> Query:
    """An "all" leaves out parts without a condition; an "any" with one has none itself."""
    if how == "any" and True in queries:
        return True
    rest = list(dict.fromkeys(query for query in queries if query is not True))
    return True if not rest else rest[0] if len(rest) == 1 else (how, *rest)


def trigrams_of(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(trigrams_of, query[1:]))
    return set() if query is True else {query}


class TrigramIndex:
    """Postings of the wanted trigrams over a batch of texts, made as queries ask for them."""

    def __init__(self, texts: list[str]):
        self.texts = [text.lower() for text in texts]
        self.every = frozenset(range(len(texts)))
        self.postings: dict[str, frozenset[int]] = {}

    def candidates(self, query: Query, among: frozenset[int] | None = None) -> frozenset[int]:
        """The texts that satisfy ``query``; an "all" reads only what its earlier parts left."""
        among = self.every if among is None else among
        if query is True:
            return among
        if isinstance(query, str):
            if query not in self.postings and len(among) < len(self.every):
                return frozenset(i for i in among if query in self.texts[i])
            if query not in self.postings:
                self.postings[query] = frozenset(i for i, text in enumerate(self.texts) if query in text)
            return self.postings[query] & among
        if query[0] == "any":
            return frozenset().union(*[self.candidates(part, among) for part in query[1:]])
        for part in query[1:]:
            among = self.candidates(part, among)
        return among


def find_secrets(texts: list[str], rules: list[Rule]) -> list[list[tuple[str, int, int]]]:
    """``(kind, start, end)`` of every match in each text, by start and then in the rules' order."""
    index = TrigramIndex(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for order, rule in enumerate(rules):
        for i in index.candidates(rule.query):
            found[i] += [(start, order, end) for start, end in rule.spans(texts[i])]
    return [[(rules[order].kind, start, end) for start, order, end in sorted(spans)] for spans in found]


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(documents: DataFrame, rules: list[Rule] | None = None, batch_chars: int = 4_000_000) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all ``spans`` of every row.

    ``rules`` come on top of the base rules. Positions count code points. Null
    texts count as empty. Texts are indexed in batches of about ``batch_chars``
    characters, so memory does not grow with the rows that Spark hands over.
    """
    further = FORMAT_RULES if rules is None else rules
    base = [rule.kind for rule in BASE_RULES]

    counts = ", ".join(f"n_{kind} long" for kind in base)

    @F.pandas_udf(f"{counts}, base_sha256 string, spans string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        found = []
        for _, some in texts.groupby(texts.str.len().cumsum() // batch_chars):
            found += find_secrets(some.tolist(), BASE_RULES + further)
        own = [[span for span in spans if span[0] in base] for spans in found]
        return pd.DataFrame(
            {f"n_{kind}": [sum(span[0] == kind for span in spans) for spans in own] for kind in base}
            | {"base_sha256": [hashlib.sha256(joined(spans).encode()).hexdigest() for spans in own], "spans": list(map(joined, found))}
        )

    return documents.select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents with all rules."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
