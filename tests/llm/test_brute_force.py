"""Text operators against plain loops over every word, line and match."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm.mixing import mix
from marketlake.llm.packing import best_fit
from marketlake.llm.quality import quality
from marketlake.llm.secret_scan import find_secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Least length of a match's secret part, by kind.
SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def invented_texts(count: int) -> list[str | None]:
    """Made-up texts, some with made-up credentials, that mix what the operators look for."""
    draw = random.Random(5)
    pieces = ["ä", "word", "語", "\n", "\n", "\t", " ", " ", " ", "#", "<|>", "$5", "password", "Token", "api_key", "apikey", '"', "'", ":", "=", "  = ", "AKIA", "A" * 12, "Z9" * 7,
              "deadbeef" * 4, "0123456789abcdef", "x=y", "secret: abc", "a b c d e ", "the same line\n", "K"]
    return [None, "", " \n"] + ["".join(draw.choices(pieces, k=draw.randint(1, 120))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    return invented_texts(400)


@pytest.fixture(scope="module")
def table(spark, texts):
    rows = [(i, x, ("b", None, "a", "ä")[i % 4], "own") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string").repartition(3)


def test_secrets_equal_plain_matching(table, texts):
    got = {r.doc_id: r.secrets for r in find_secrets(table).collect()}
    total = 0
    for i, text in enumerate(texts):
        want = []
        for order, (kind, (pattern, group, least)) in enumerate(SECRETS.items()):
            want += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
        found = [(x.start, x.kind, x.end) for x in got[i] if x.kind in SECRETS]
        assert found == [(start, kind, end) for start, _, kind, end in sorted(want)], text
        total += len(want)
    assert total > 200
    assert find_secrets(table.limit(0)).count() == 0


def test_quality_counts_equal_plain_counts(spark, table, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality(table.drop("kept"), labels).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_mix_equals_targets_shared_by_hand(table, texts):
    """Sources a, b, ä and null weigh 1, 2, 3 and 1; none gets more than three times its size."""
    sizes = Counter()
    for i, text in enumerate(texts):
        sizes[("b", None, "a", "ä")[i % 4]] += len(WORD.findall(text or ""))
    weights = {"a": 1, "b": 2, "ä": 3, None: 1}
    targets, left, free = {}, sum(sizes.values()), set(sizes)
    while free:
        share = {x: left * weights[x] / sum(weights[y] for y in free) for x in free}
        over = {x for x in free if share[x] > 3 * sizes[x]}
        targets |= {x: 3 * sizes[x] for x in over} if over else share
        left -= sum(3 * sizes[x] for x in over)
        free = free - over if over else set()
    got = mix(table.drop("kept")).collect()
    largest = max(r["size"] for r in got)
    for source, target in targets.items():
        rows = [r for r in got if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * target and r.taken <= 3 * r["size"] for r in rows)
        assert abs(sum(r.taken for r in rows) - target) <= 3 * largest


def test_best_fit_equals_a_plain_search():
    draw = np.random.default_rng(2)
    for capacity in (7, 64, 100):
        sizes = draw.integers(1, capacity + 1, 300)
        room: list[int] = []
        for size in sorted(sizes.tolist(), reverse=True):
            fitting = [x for x in room if x >= size]
            if fitting:
                room.remove(min(fitting))
            else:
                fitting = [capacity]
            room.append(min(fitting) - size)
        bins = np.bincount(best_fit(sizes, capacity), weights=sizes)
        assert sorted(capacity - bins[bins > 0]) == sorted(room)
