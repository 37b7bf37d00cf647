"""Quality rules: counted statistics of each text, hard limits, and an isolation forest on the statistics.

Random splits isolate unusual rows after few steps, so a short mean path over many random trees marks an
anomalous document. Trees are grown on a bounded sample of the labelled documents; the path length below
which a document is rejected is chosen from the scores of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import SEPARATOR, mix, per_text, span_hashes, spans, text_slices
from marketlake.llm.arrays import window_hashes
from marketlake.llm.stored import bounded_batches, stored, text_rows

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_digits"]
STATISTICS = ", ".join(f"{name} long" for name in COUNTS)
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]] = True  # a letter beyond ASCII counts by its first byte
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True


@dataclass(frozen=True)
class ForestSettings:
    """trees * sample labelled documents at most are used to grow the trees.

    lost_good is the share of good labelled documents that the threshold may reject.
    """

    trees: int = 100
    sample: int = 256
    lost_good: float = 0.005
    seed: int = 5


def _repeats(words: np.ndarray, width: int = 5) -> int:
    """Words that lie in a window of so many words found twice or more."""
    if len(words) <= width:
        return 0
    windows = window_hashes(words, width)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    first = np.flatnonzero(twice)
    np.add.at(change, first, 1)
    np.add.at(change, first + width, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    blank = SEPARATOR[data]
    starts, ends = spans(~blank, offsets)
    words = span_hashes(data, starts, ends)
    whole = (data & 0xC0) != 0x80  # the first byte of each code point

    def total(flags: np.ndarray) -> np.ndarray:
        return per_text(np.flatnonzero(flags), offsets)

    line_starts, line_ends = spans(data != 0x0A, offsets)
    lines = span_hashes(data, line_starts, line_ends)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines, line_starts = lines[worded], line_starts[worded]
    word_bounds, line_bounds = np.searchsorted(starts, offsets), np.searchsorted(line_starts, offsets)
    rows = []
    for a, b, c, d in zip(word_bounds[:-1], word_bounds[1:], line_bounds[:-1], line_bounds[1:], strict=True):
        repeated = d - c - len(np.unique(lines[c:d])) if d - c > 1 else 0
        rows.append((repeated, _repeats(words[a:b])))
    repeated, covered = np.array(rows, np.int64).reshape(-1, 2).T
    return np.stack([np.diff(word_bounds), total(whole & ~blank), total(SYMBOL[data]), repeated, covered, total(LETTER[data]), total(DIGIT[data])])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            counts = _statistics(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, counts.shape[1]), *map(pa.array, counts)], ["id", *COUNTS])


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of every whole text, in one pass without a shuffle; a null text counts as empty."""
    return text_rows(documents, id_column, text_column).mapInArrow(_count, f"id long, {STATISTICS}")


def features(counts: np.ndarray, usual: int = 200) -> np.ndarray:
    """Ratios that don't depend on the length of a text; a row per document.

    Ratios of short texts vary by chance, so each is drawn towards the usual one as if the text had some
    more ordinary words. Repetition is left to the fixed rules: good documents quote shared passages.
    """
    words, chars, symbols, _, _, letters, digits = counts.astype(float)
    more = words + usual
    return np.stack([(letters + 5 * usual) / more, np.log1p(100 * symbols / more), np.log1p(100 * (chars - letters - digits) / more)], axis=1)


def expected_path(size: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random binary tree of so many rows."""
    size = np.asarray(size, float)
    below = np.maximum(size - 1, 1)
    return np.where(size > 2, 2 * (np.log(below) + np.euler_gamma) - 2 * below / np.maximum(size, 1), np.where(size == 2, 1.0, 0.0))


class IsolationForest:
    """Random trees as arrays: the node i has the children 2i + 1 and 2i + 2; a leaf has the feature -1."""

    def __init__(self, rows: np.ndarray, settings: ForestSettings = ForestSettings()):
        random = np.random.default_rng(settings.seed)
        sample = min(settings.sample, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.full((settings.trees, nodes), -1, np.int16)
        self.cut = np.zeros((settings.trees, nodes))
        self.path = np.zeros((settings.trees, nodes))
        self.usual = max(float(expected_path(sample)), 1e-9)
        for tree in range(settings.trees):
            held = {0: rows[random.choice(len(rows), sample, replace=False)]}
            for node in range(nodes):
                if (part := held.pop(node, None)) is None:
                    continue
                level = (node + 1).bit_length() - 1
                low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(1), np.zeros(1))
                wide = np.flatnonzero(high > low)
                if level == self.depth or not len(wide):
                    self.path[tree, node] = level + expected_path(len(part))
                    continue
                feature = random.choice(wide)
                cut = random.uniform(low[feature], high[feature])
                self.feature[tree, node], self.cut[tree, node] = feature, cut
                held[2 * node + 1], held[2 * node + 2] = part[part[:, feature] <= cut], part[part[:, feature] > cut]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores between 0 and 1; the shorter the mean path, the higher."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                split = feature[node]
                node = np.where(split >= 0, 2 * node + 1 + (rows[each, split] > cut[node]), node)
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def anomaly_scores(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    """The statistics with the column anomaly."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(name).to_numpy() for name in COUNTS])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ["id", *COUNTS]), pa.array(forest.scores(features(counts)))], ["id", *COUNTS, "anomaly"])

    return statistics.select("id", *COUNTS).mapInArrow(score, f"id long, {STATISTICS}, anomaly double")


def base_failure() -> F.Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def threshold(scored: DataFrame, settings: ForestSettings) -> float:
    """The score above which documents are rejected, from the columns anomaly and good of all labelled rows.

    Among the thresholds that reject at most the allowed share of good rows, the one that separates bad from good
    rows best. Scores are counted in steps of 1/1000, so only that many sums reach the driver.
    """
    steps = scored.groupBy(F.ceil(F.col("anomaly") * 1000).alias("step")).agg(F.sum(F.col("good").cast("int")).alias("good"), F.count("*").alias("rows")).collect()
    good, bad = np.zeros(1002), np.zeros(1002)
    for step, fine, rows in steps:
        good[step], bad[step] = fine, rows - fine
    if not good.sum() or not bad.sum():
        return 1.0
    lost = good[::-1].cumsum()[::-1] / good.sum()
    caught = bad[::-1].cumsum()[::-1] / bad.sum()
    gain = np.where(lost <= settings.lost_good, caught - lost, -1.0)
    best = np.flatnonzero(gain == gain.max())  # in the middle of equally good ones, both sides have some room
    return (int(best[len(best) // 2]) - 1) / 1000 if gain.max() > 0 else 1.0


@dataclass(frozen=True)
class Rules:
    """The fixed rules, and a forest with the score above which it rejects; without a forest only the fixed rules reject."""

    forest: IsolationForest | None = None
    limit: float = 1.0

    def scored(self, statistics: DataFrame) -> DataFrame:
        return anomaly_scores(statistics, self.forest) if self.forest else statistics.withColumn("anomaly", F.lit(0.0))

    def keep(self, counts: np.ndarray) -> np.ndarray:
        """Which texts stay, from their statistics (a row for each count)."""
        words, repeated = counts[COUNTS.index("n_words")], counts[COUNTS.index("n_repeat_words")]
        good = (words >= 10) & (100 * repeated <= 20 * words)
        if self.forest:
            good[good] = self.forest.scores(features(counts[:, good])) <= self.limit
        return good


def fit_rules(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id", settings: ForestSettings = ForestSettings()) -> Rules:
    """Rules from the stored statistics of the labelled documents; statistics of others are ignored.

    labels has the id column and quality (1 good, 0 bad); rows with a null in either are left out. Without good or without
    bad labelled documents, only the fixed rules reject. Documents that fail the fixed rules take no part in growing trees
    or choosing the threshold.
    """
    known = labels.select(F.col(id_column).cast("long").alias("id"), (F.col("quality") == 1).alias("good")).dropna().distinct()
    labelled = statistics.filter(~base_failure()).join(known, "id")
    most, rows = settings.trees * settings.sample, labelled.count()
    order = F.xxhash64("id", F.lit(settings.seed))
    share = min(1.0, 1.5 * most / max(rows, 1))  # few more than wanted, so that no partition sends its own full sample
    drawn = labelled.filter(order < int(-(2**63) + share * (2**64 - 2**11)))
    sample = drawn.select("id", *COUNTS).distinct().orderBy(order, *COUNTS).limit(most).drop("id").toPandas()
    if len(sample) < 2:
        return Rules()
    forest = IsolationForest(features(sample.to_numpy().T), settings)
    return Rules(forest, threshold(anomaly_scores(labelled, forest).join(known, "id"), settings))


def quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", settings: ForestSettings = ForestSettings()) -> DataFrame:
    """One row per document: id, the counts, anomaly, base_failed and kept; fit_rules says what labels does.

    Repeated rows are judged alike.
    """
    statistics = stored(text_statistics(documents, id_column, text_column))
    rules = fit_rules(statistics, labels, id_column, settings)
    judged = rules.scored(statistics).withColumnRenamed("id", id_column).withColumn("base_failed", base_failure())
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= rules.limit))


def good_texts(documents: DataFrame, rules: Rules, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text the rules keep; each is judged where it is read."""
    place = documents.columns.index(text_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(place)):
                kept = rules.keep(_statistics(data, offsets))
                yield batch.slice(row, len(kept)).filter(pa.array(kept))

    bounded_batches(documents)
    return documents.mapInArrow(run, documents.schema)
