"""Secrets in texts: a trigram index finds the documents in which a rule can match, then the rule runs there.

For each rule a Boolean query over trigrams is derived from its regular expression: every match must contain
these trigrams. Each block of documents gets an inverted index of the trigrams that rules ask for; postings
are intersected and united as the query says, and only candidates are searched. A rule without a mandatory
trigram searches every document. Blocks are indexed where they are read, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import LOWER, text_slices
from marketlake.llm.stored import bounded_batches, text_rows


@dataclass(frozen=True)
class Rule:
    """A match of the pattern counts if the group has at least so many characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),  # as [0-9a-f]+ with 32 characters or more: a match always ends where its run ends
)
#: From the BEGIN line through the next END line, whatever lies between but another BEGIN line. Without an END line, the header
#: lines of an encrypted key and the characters of a key, with line breaks and slashes also as JSON escapes them.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) [A-Z ]*PRIVATE KEY-----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:Proc-Type|DEK-Info):[^\\\r\n]*+|\\++[nrt/]|[A-Za-z0-9+/=\s])*+)"
)
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{0,20}://[^\s:/@]+:[^\s:/@]+@[^\s/]+"),
)

#: A query is a list of clauses that must all hold; a clause is a set of alternatives, each a set of trigrams.
Query = list[frozenset[frozenset[bytes]]]


def _clause(strings: set[str]) -> Query:
    """What a text must contain if it contains one of the strings; nothing if one of them is too short."""
    found = [frozenset(raw[i : i + 3] for i in range(len(raw) - 2)) for raw in (x.lower().encode() for x in strings)]
    return [frozenset(found)] if found and all(found) else []


def _read(items: Iterable, most: int = 64) -> tuple[set[str] | None, Query]:
    """(all strings that the parsed expression matches if they are few, clauses for any match)."""
    strings: set[str] = {""}
    whole, query = True, []
    for kind, value in items:
        inner: set[str] | None = None
        clauses: Query = []
        if kind is op.LITERAL:
            inner = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            inner = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            inner, clauses = _read(value[3])
        elif kind is op.BRANCH:
            ways = [_read(x) for x in value[1]]
            if all(x is not None for x, _ in ways):
                inner = set().union(*(x for x, _ in ways))
        elif kind is op.MAX_REPEAT:
            least, greatest, repeated = value
            inner, clauses = _read(repeated)
            if (least, greatest) == (0, 1) and inner is not None:
                inner = inner | {""}
            elif (least, greatest) != (1, 1):
                clauses = (clauses or _clause(inner or set())) if least else []
                inner = None
        elif kind is op.AT:
            inner = {""}
        query += clauses
        if inner is not None and len(inner) * len(strings) <= most:
            strings = {a + b for a, b in product(strings, inner)}
        else:
            query += _clause(strings) + _clause(inner or set())
            strings, whole = {""}, False
    return (strings, query) if whole else (None, query + _clause(strings))


def trigram_query(pattern: str, flags: int = 0) -> Query:
    """Clauses of lower-case trigrams that hold for every text with a match; empty if there is no such clause."""
    strings, query = _read(_parser.parse(pattern, flags))
    return query + (_clause(strings) if strings is not None else [])


class TrigramIndex:
    """Postings of the wanted trigrams over the texts of one block."""

    def __init__(self, wanted: Iterable[bytes]):
        codes = sorted({int.from_bytes(x) for x in wanted})
        self.codes = {x.to_bytes(3): i for i, x in enumerate(codes)}
        self.place = np.zeros(1 << 24, np.uint16)
        self.place[codes] = np.arange(1, len(codes) + 1)
        self.postings: list[np.ndarray] = []

    def read(self, data: np.ndarray, offsets: np.ndarray) -> None:
        data = LOWER[data].astype(np.uint32)
        places = self.place[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]] if len(data) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(places)
        rows = np.searchsorted(offsets, at, "right") - 1
        within = at + 2 < offsets[rows + 1]
        pairs = np.unique(places[at][within].astype(np.int64) << 32 | rows[within])
        bounds = np.searchsorted(pairs, np.arange(1, len(self.codes) + 2) << 32)
        self.postings = [pairs[a:b] & 0xFFFFFFFF for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.rows = np.arange(len(offsets) - 1)

    def candidates(self, query: Query) -> np.ndarray:
        found = self.rows
        for clause in query:
            united = []
            for trigrams in clause:
                rows = self.rows
                for x in trigrams:
                    rows = np.intersect1d(rows, self.postings[self.codes[x]], assume_unique=True)
                united.append(rows)
            found = np.intersect1d(found, np.concatenate(united))
        return found


def _scanned(batches: Iterable[pa.RecordBatch], rules: tuple[Rule, ...], column: int | str = "text") -> Iterator[tuple[pa.RecordBatch, list[str], list[list[tuple[int, int, int]]]]]:
    """Rows of the batches, their texts, and the (start, rule, end) of each text's matches in order."""
    queries = [trigram_query(rule.pattern, rule.flags) for rule in rules]
    patterns = [re.compile(rule.pattern, rule.flags) for rule in rules]
    index = TrigramIndex(x for query in queries for clause in query for way in clause for x in way)
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(column)):
            index.read(data, offsets)
            texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for k, (rule, query, pattern) in enumerate(zip(rules, queries, patterns, strict=True)):
                for row in index.candidates(query):
                    found[row] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[row]) if m.end(rule.group) - m.start(rule.group) >= rule.least]
            yield batch.slice(first, len(texts)), texts, [sorted(x) for x in found]


SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The id and secrets of every row: an array of (kind, start, end) in code points.

    Matches of a rule are leftmost and don't overlap; those of different rules may. They are ordered by start,
    then as the rules are listed. A null or empty text has none. Every row is judged by itself.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, found in _scanned(batches, rules):
            secrets = [[{"kind": rules[k].kind, "start": start, "end": end} for start, k, end in x] for x in found]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(secrets, kind)], ["id", "secrets"])

    columns = text_rows(documents, id_column, text_column)
    return columns.mapInArrow(scan, f"id long, secrets {SPANS}").withColumnRenamed("id", id_column)


def redact_secrets(documents: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, mask: str = "[SECRET]") -> DataFrame:
    """The documents with all their columns, each secret in the text replaced by the mask; overlapping ones by one mask."""

    def redact(text: str, found: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, _, end in found:
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    place = documents.columns.index(text_column)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, found in _scanned(batches, rules, place):
            masked = pa.array([bool(x) for x in found])
            clean = pa.array([redact(text, x) for text, x in zip(texts, found, strict=True) if x], rows.schema.types[place])
            yield rows.set_column(place, rows.schema.field(place), pc.replace_with_mask(rows.column(place), masked, clean))

    bounded_batches(documents)
    return documents.mapInArrow(scan, documents.schema)
