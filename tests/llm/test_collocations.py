"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from marketlake.llm.collocations import Collocations, Summary, collocations

random.seed(8)
WORDS = ["the", "of", "New", "york", "san", "José", "語", "<a>", "x-y", "it's", *(f"w{i}" for i in range(60))]


def text(length):
    words = random.choices(WORDS, [40, 30, 5, 5, 5, 5, 5, 5, 5, 5, *[1] * 60], k=length)
    return "".join(w + random.choice([" "] * 12 + ["\t", "  ", ". ", "\n", ",", ": "]) for w in words)


ROWS = [(i, text(random.randint(0, 60)), random.choice(["en", "de", None])) for i in range(400)]
ROWS += [(900, None, "en"), (901, "", "fr"), (902, "san josé " * 200, "de"), (903, "new york city " * 30, "und"), (904, ROWS[0][1], ROWS[0][2])]


def plain(rows, least=10, longest=3, percent=50, most=2000):
    found = {}
    for _, body, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), body or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts = found.setdefault(lang or "und", Counter())
            for n in range(longest + 1):
                counts.update(tuple(words[i : i + n]) for i in range(len(words) - max(n, 1) + 1))
    out = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside.get(p[i : i + n], 0), a)
        rated = []
        for p, a in phrases.items():
            if 100 * inside.get(p, 0) < percent * a:
                score, _, left, right = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, counts[()], -score))
    return sorted(out)


@pytest.mark.parametrize("settings", [Collocations(), Collocations(most=7, part_bytes=5000, block=3000), Collocations(filter_bits=8), Collocations(least=4, longest=4)])
def test_equal_to_plain_counting(spark, settings):
    table = spark.createDataFrame(ROWS, "phrase long, text string, lang string").repartition(5)
    want = plain(ROWS, settings.least, settings.longest, settings.percent, settings.most)
    assert len(want) > 20 and sorted(map(tuple, collocations(table, settings=settings).collect())) == want


def test_long_patterned_words_are_told_apart(spark):
    """Words like abbabaab..., made up for this test, whose sums of powers agree modulo 2 to the 64."""
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    rows = [(1, f"x {one} ; x {other} . " * 12, "en")]
    table = spark.createDataFrame(rows, "phrase long, text string, lang string")
    assert sorted(map(tuple, collocations(table).collect())) == plain(rows)


def test_without_words_there_are_no_phrases(spark):
    table = spark.createDataFrame([(None, "en"), ("", None), (" .", "en")], "text string, lang string")
    assert collocations(table).count() == 0 and collocations(table.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    """Each key that occurs ten times or more among very many rare ones."""
    numbers = np.random.default_rng(3)
    frequent = np.repeat(np.arange(3000), 10)
    rare = numbers.integers(10_000, 2**31, 2_000_000)
    keys = numbers.permutation(np.concatenate([frequent, rare])).astype(np.uint32)
    summary = Summary(len(keys) // 10 + 1)
    for part in np.array_split(keys, 200):
        summary.add(*np.unique(part, return_counts=True))
    kept, counts = summary.merge()
    assert len(kept) <= len(keys) // 10 + 1 and 0 < summary.missed < 10
    assert set(range(3000)) <= set(kept[counts + summary.missed >= 10].tolist())
