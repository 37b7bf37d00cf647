"""Token counts by finite-state machines, without encoding anything.

Two deterministic transducers are compiled from a tokenizer file with a byte-level vocabulary that marks word ends:

- The splitter finds where pieces (words, numbers, contractions, runs of other characters) begin. It has few states, so
  texts are cut into chunks that run side by side from every state; each chunk then maps the state before it to the one
  after it, a parallel prefix scan composes these maps, and a second run from the true states marks the pieces.
- The word transducer reads a piece byte by byte, and each transition carries the change in the number of tokens. Its
  state is what later merges can depend on: the last bytes, as many as the longest token has, with the token that ends
  at each. Pair merges are local: a token follows another one if no earlier merge joins them across their border.

States and transitions of the word transducer are compiled when a new piece needs them; a piece met before is looked up.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count
from math import inf
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.arrays import span_hashes, text_slices
from marketlake.llm.stored import text_rows

CHUNK = 128
#: Classes of characters. Letters that occur in contractions ('s 't 'm 'd 're 've 'll) have classes of their own.
SPACE, LETTER, NUMBER, OTHER, QUOTE, ENDING, R, V, L, E, INSIDE = range(11)
#: States: at a border, in letters, in other characters, after a quote that begins a piece, and after 'r 'v 'l.
BORDER, WORD, SIGNS, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(7)
#: What a transition reports: a piece begins at this byte, or one began at the byte before.
BEGINS, BEGAN = 1, 2


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and report for each state and class."""
    follow, report = np.zeros((2, 7, 11), np.uint8)
    plain = {SPACE: (BORDER, 0), NUMBER: (BORDER, BEGINS), OTHER: (SIGNS, BEGINS), QUOTE: (QUOTED, BEGINS)}
    letters = (LETTER, ENDING, R, V, L, E)
    for state in range(7):
        ways = plain | dict.fromkeys(letters, (WORD, BEGINS))
        if state == WORD:
            ways |= dict.fromkeys(letters, (WORD, 0))
        if state in (SIGNS, QUOTED):
            ways |= dict.fromkeys((OTHER, QUOTE), (SIGNS, 0))
        if state == QUOTED:
            ways |= {ENDING: (BORDER, 0), R: (QUOTED_R, 0), V: (QUOTED_V, 0), L: (QUOTED_L, 0)}
        if state in (QUOTED_R, QUOTED_V, QUOTED_L):
            ways = {kind: (to, told | BEGAN) for kind, (to, told) in ways.items()} | dict.fromkeys(letters, (WORD, BEGAN))
            ways[L if state == QUOTED_L else E] = (BORDER, 0)
        for kind, (to, told) in ways.items():
            follow[state, kind], report[state, kind] = to, told
        follow[state, INSIDE] = state  # the further bytes of a character
    return follow, report


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    groups = {"L": LETTER, "N": NUMBER}
    kinds = np.array([groups.get(unicodedata.category(chr(x))[0], OTHER) for x in range(0x110000)], np.uint8)
    kinds[[x for x in range(0x3001) if chr(x).isspace() and not 0x1C <= x <= 0x1F]] = SPACE
    for kind, letters in ((QUOTE, "'"), (ENDING, "stmd"), (R, "r"), (V, "v"), (L, "l"), (E, "e")):
        kinds[[ord(x) for x in letters]] = kind
    return kinds


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that begins at each byte of UTF-8; INSIDE for its further bytes."""
    kinds = character_classes()
    out = kinds[data]
    wide = np.flatnonzero(data >= 0x80)
    if len(wide):
        out[wide] = INSIDE
        first = wide[data[wide] >= 0xC0]
        lead = data[first].astype(np.uint32)
        code = np.where(lead < 0xE0, lead & 0x1F, np.where(lead < 0xF0, lead & 0x0F, lead & 0x07))
        for k, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
            more = lead >= least
            code[more] = code[more] << 6 | data[first[more] + k] & 0x3F
        out[first] = kinds[code]
    return out


def composed(maps: np.ndarray) -> np.ndarray:
    """For each chunk the map from the first state of all to the state after it: a prefix scan by doubling."""
    apart = 1
    while apart < len(maps):
        maps = np.concatenate([maps[:apart], np.take_along_axis(maps[apart:], maps[:-apart], 1)])
        apart *= 2
    return maps


def pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces begin and end in texts of which each is followed by a blank."""
    follow, report = splitter()
    kinds = byte_classes(data)
    chunks = np.pad(kinds, (0, -len(kinds) % CHUNK), constant_values=SPACE).reshape(-1, CHUNK).T.copy()
    maps = np.repeat(np.arange(len(follow), dtype=np.uint8)[None], chunks.shape[1], 0)
    flat = follow.T.ravel()
    for kind in chunks:
        maps = flat[kind[:, None] * np.int16(len(follow)) + maps]
    state = np.concatenate([[BORDER], composed(maps.astype(np.int64))[:-1, BORDER]]).astype(np.uint8)
    told = np.empty(chunks.shape, np.uint8)
    for row, kind in zip(told, chunks, strict=True):
        row[:] = report[state, kind]
        state = follow[state, kind]
    told = told.T.ravel()[: len(kinds)]
    begins = (told & BEGINS).astype(bool)
    begins[:-1] |= (told[1:] & BEGAN).astype(bool)
    starts = np.flatnonzero(begins)
    spaces = np.flatnonzero(kinds == SPACE)
    return starts, np.minimum(np.append(starts[1:], len(data)), spaces[np.searchsorted(spaces, starts)] if len(starts) else starts)


def byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = count(0x100)
    return [chr(x) if x in printable else chr(next(spare)) for x in range(256)]


class WordTransducer:
    """Counts the tokens of a piece; transitions are keyed by state and byte and give the next state and the change."""

    def __init__(self, vocabulary: Iterable[str], merges: list[tuple[str, str]], suffix: str, most: int = 250_000):
        self.rank = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.suffix, self.most = suffix, most
        self.vocabulary = frozenset(vocabulary)
        self.longest = max(len(x.removesuffix(suffix)) for x in self.vocabulary)
        self.letters = byte_letters()
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.tokens_known = self.whole_tokens()
        self.forget()

    def forget(self) -> None:
        self.moves: dict[int, tuple[int, int]] = {}
        self.states: list[tuple[str, tuple[str, ...], tuple[int, ...], bool]] = [("", (), (), True)]
        self.numbers: dict[tuple, int] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that lie at this side of the token while it is being merged, each with the merge that ends it."""
        known = self.edges.get((token, side))
        if known is None:
            known, until = [], inf
            part = token
            while True:
                known.append((part, until))
                if part not in self.parts:
                    break
                a, b = self.parts[part]
                part, until = (a, b)[side], self.rank[a, b]
            known.reverse()
            self.edges[token, side] = known
        return known

    def stay_apart(self, left: str, right: str, before: float = inf) -> bool:
        """Whether no merge ranked below this one joins the two across their border."""
        ones, others = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ones[i], others[j]
            merge = self.rank.get((a, b), inf)
            if merge < before and merge < a_until and merge <= b_until:  # of equal merges the left one comes first
                return False
            if a_until == b_until == inf:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def whole_tokens(self) -> frozenset[str]:
        """The tokens whose own letters merge to the token; others never occur."""
        found = {x for x in self.vocabulary if len(x.removesuffix(self.suffix)) == 1}
        for (a, b), rank in self.rank.items():
            if a in found and b in found and a + b in self.vocabulary and self.stay_apart(a, b, rank):
                found.add(a + b)
        return frozenset(found)

    def last_token(self, state: int, letter: str) -> tuple[str, int]:
        """The token that ends with the letter read in this state, and the change in the number of tokens."""
        tail, lasts, counts, from_start = self.states[state]
        now = counts[-1] if counts else 0
        text = tail + letter
        if from_start and text in self.tokens_known:
            return text, 1 - now
        for first in range(1, len(tail) + 1):
            token = text[first:]
            if token in self.tokens_known:
                pair = lasts[first - 1], token
                apart = self.follows.get(pair)
                if apart is None:
                    apart = self.follows[pair] = self.stay_apart(*pair)
                if apart:
                    return token, counts[first - 1] + 1 - now
        return letter, 1

    def move(self, state: int, byte: int) -> tuple[int, int]:
        letter = self.letters[byte]
        token, change = self.last_token(state, letter)
        tail, lasts, counts, from_start = self.states[state]
        total = (counts[-1] if counts else 0) + change
        following = (tail + letter, (*lasts, token), (*counts, total), from_start)
        number = len(self.states)
        if len(tail) >= self.longest:  # what came before the longest possible token no longer matters
            following = (following[0][1:], following[1][1:], tuple(x - total for x in following[2][1:]), False)
            number = self.numbers.setdefault(following, number)
        if number == len(self.states):
            self.states.append(following)
        self.moves[state << 8 | byte] = number, change
        return number, change

    def tokens(self, piece: bytes) -> int:
        if len(self.states) > self.most:
            self.forget()
        state = total = 0
        for byte in piece[:-1]:
            state, change = self.moves.get(state << 8 | byte) or self.move(state, byte)
            total += change
        return total + self.last_token(state, self.letters[piece[-1]] + self.suffix)[1]


class TokenCounter:
    """Counts tokens of many texts at once and keeps the counts of pieces it has met."""

    def __init__(self, tokenizer: str, most: int = 2_000_000):
        """tokenizer is the text of a JSON tokenizer file."""
        told = json.loads(tokenizer)
        model = told["model"]
        self.words = WordTransducer(model["vocab"], [tuple(x) for x in model["merges"]], model["end_of_word_suffix"])
        special = [re.escape(x["content"].encode()) for x in told["added_tokens"]]
        self.special = re.compile(b"|".join(sorted(special, key=len, reverse=True)) or b"(?!)")
        self.most = most
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def normal(self, text: bytes) -> tuple[bytes, int]:
        """The text composed and in lower case, without special tokens, and how many of these it has."""
        text, found = self.special.subn(b" ", text)
        if text.isascii():
            return text.lower(), found
        # character by character: the final form of sigma is not used
        return unicodedata.normalize("NFC", text.decode("utf-8", "replace")).replace("Σ", "σ").lower().encode(), found

    def count(self, texts: list[bytes]) -> np.ndarray:
        clean = [self.normal(x) for x in texts]
        raw = b" ".join([*(x for x, _ in clean), b""])
        data = np.frombuffer(raw, np.uint8)
        starts, ends = pieces(data) if len(data) else np.zeros((2, 0), np.int64)
        hashes, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > self.most:
            self.known, self.counts = self.known[:0], self.counts[:0]
        fresh = ~np.isin(hashes, self.known, assume_unique=True)
        learnt = [self.words.tokens(raw[a:b]) for a, b in zip(starts[first[fresh]].tolist(), ends[first[fresh]].tolist(), strict=True)]
        at = np.searchsorted(self.known, hashes[fresh])
        self.known, self.counts = np.insert(self.known, at, hashes[fresh]), np.insert(self.counts, at, np.array(learnt, np.int64))
        total = np.concatenate([[0], np.cumsum(self.counts[np.searchsorted(self.known, hashes)][inverse])])
        bounds = np.cumsum([0, *(len(x) + 1 for x, _ in clean)])
        return np.diff(total[np.searchsorted(starts, bounds)]) + np.array([found for _, found in clean], np.int64)


@lru_cache(1)
def _between_tasks(call: str) -> dict[str, TokenCounter]:
    """What a Python worker keeps from task to task of one call."""
    return {}


def token_counts(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_bytes (UTF-8) and n_tokens of the whole text, as encoding it would give them.

    tokenizer is the text of a JSON tokenizer file. Its special tokens count as one token each where their strings occur
    in a text; none are added. A null text is empty. Every row is counted by itself.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    call = uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = _between_tasks(call)
        if "counter" not in kept:
            kept["counter"] = TokenCounter(shared.value)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                raw = data.tobytes()
                tokens = kept["counter"].count([raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)])
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(tokens)), pa.array(np.diff(offsets)), pa.array(tokens)], ["id", "n_bytes", "n_tokens"])

    return text_rows(documents, id_column, text_column).mapInArrow(run, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
