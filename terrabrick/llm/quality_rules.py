"""Quality rules: base limits and gradient-boosted trees over document statistics.

Statistics such as the share of symbols or of repeated words describe each
text.  Base rules reject texts that are too short or repeat themselves too
much; boosted trees, learned from labelled texts, judge the rest.  On chosen
statistics the trees are monotonic: more symbols never make a text better.
The trees are flattened into numpy arrays of nodes, so that a batch of texts
walks down each tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text as tx

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Shares for the trees, with the way a larger value may move the verdict: -1 down, 0 either way.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
            "capitals": -1, "digits": 0, "stutters": -1, "marks": 0, "line_words": 0}
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_MARK = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])


def statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``COUNTS`` and the ``FEATURES`` of each text of a block, one row a text."""
    n = len(offsets) - 1
    starts, ends, document = tx.spans(data, offsets, tx.WHITE_SPACE)
    words = tx.hashes(data, starts, ends)
    of_byte = np.repeat(np.arange(n), np.diff(offsets))

    def bytes_that(are: np.ndarray) -> np.ndarray:
        return np.bincount(of_byte[are], minlength=n)

    n_words = np.bincount(document, minlength=n)
    characters = bytes_that(~tx.WHITE_SPACE[data] & ((data & 0xC0) != 0x80))
    symbols = bytes_that(_SYMBOL[data])
    repeated = np.bincount(document[tx.repeated_windows(words, document, WINDOW_WORDS)], minlength=n)

    lines = tx.spans(data, offsets, np.arange(256) == 10)
    filled = np.searchsorted(starts, lines[1]) > np.searchsorted(starts, lines[0])
    line_starts, line_ends, line_document = (x[filled] for x in lines)
    lines_of = np.bincount(line_document, minlength=n)
    keys = tx.hashes(data, line_starts, line_ends) ^ tx.mixed(line_document.astype(np.uint64) + np.uint64(9))
    _, first = np.unique(keys, return_index=True)
    same_lines = lines_of - np.bincount(line_document[first], minlength=n)

    stutters = np.bincount(document[1:][(words[1:] == words[:-1]) & (document[1:] == document[:-1])], minlength=n)
    w, c = np.maximum(n_words, 1), np.maximum(characters, 1)
    features = [np.log1p(n_words), characters / w, symbols / c, same_lines / np.maximum(lines_of, 1), repeated / w,
                bytes_that((data >= 65) & (data <= 90)) / c, bytes_that((data >= 48) & (data <= 57)) / c,
                stutters / w, bytes_that(_MARK[data]) / w, n_words / np.maximum(lines_of, 1)]
    return (np.stack([n_words, characters, symbols, same_lines, repeated], axis=1),
            np.stack(features, axis=1).astype(np.float64))


@dataclass
class Trees:
    """All nodes of all trees; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    below: np.ndarray  # next node where the feature is at most the limit
    above: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def margin(self, x: np.ndarray) -> np.ndarray:
        """The summed leaf values of each row, the log odds of a good text."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            at = np.full(len(x), root)
            for _ in range(self.depth):
                at = np.where(x[rows, self.feature[at]] <= self.limit[at], self.below[at], self.above[at])
            total += self.value[at]
        return total


def boost(x: np.ndarray, y: np.ndarray, monotonic: list[int], trees: int = 60, depth: int = 3,
          rate: float = 0.2, bins: int = 64, least_weight: float = 2.0, penalty: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1 by second-order boosting of the logistic loss.

    A split on a monotonic feature must order its two leaf values that way,
    and the leaves below it stay on their side of the middle between them.
    """
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(u, column) for u, column in zip(limits, x.T)], axis=1)
    nodes: list[list[float]] = []  # feature, limit, below, above, value
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score, roots = np.full(len(y), base), []

    def grow(rows: np.ndarray, left: int, low: float, high: float) -> int:
        g, h = gradient[rows], curve[rows]
        value = float(np.clip(g.sum() / (h.sum() + penalty), low, high))
        k = len(nodes)
        nodes.append([0, 0.0, k, k, rate * value])
        best = (1e-6, None)
        for f, way in enumerate(monotonic) if left else ():
            n = len(limits[f]) + 1
            gl = np.cumsum(np.bincount(binned[rows, f], g, n))[:-1]
            hl = np.cumsum(np.bincount(binned[rows, f], h, n))[:-1]
            gr, hr = g.sum() - gl, h.sum() - hl
            gain = gl**2 / (hl + penalty) + gr**2 / (hr + penalty) - g.sum()**2 / (h.sum() + penalty)
            vl, vr = np.clip(gl / (hl + penalty), low, high), np.clip(gr / (hr + penalty), low, high)
            gain[(hl < least_weight) | (hr < least_weight) | ((vr - vl) * way < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                at = int(gain.argmax())
                best = (gain[at], (f, at, way, float(vl[at] + vr[at]) / 2))
        if best[1]:
            f, at, way, middle = best[1]
            goes = binned[rows, f] <= at
            sides = [(low, high), (low, high)]
            if way:
                sides = [(low, middle), (middle, high)][::way]
            nodes[k][:4] = [f, limits[f][at], grow(rows[goes], left - 1, *sides[0]), grow(rows[~goes], left - 1, *sides[1])]
        else:
            score[rows] += rate * value
        return k

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(y)), depth, -np.inf, np.inf))
    feature, limit, below, above, value = (np.array(c) for c in zip(*nodes))
    return Trees(np.array(roots), feature.astype(int), limit, below.astype(int), above.astype(int), value, base, depth)


def fit_rules(examples: DataFrame) -> Trees | None:
    """Learn the trees from ``examples`` (doc_id, text, label 0/1), a bounded sample.

    Without examples of both labels there are no trees, and the base rules decide alone.
    """
    def compute(texts):
        return (list(np.concatenate([statistics(*b)[1] for b in tx.blocks(texts)])),)

    # Ten numbers for each example, so the driver holds a bounded table.
    found = tx.map_texts(examples, F.col("text"), "x array<double>", compute, ["doc_id", "label"]).toArrow()
    found = found.sort_by("doc_id")
    y = found["label"].to_numpy()
    if len(set(y)) < 2:
        return None
    return boost(np.stack(found["x"].to_numpy()), y, list(FEATURES.values()))


def judge_quality(documents: DataFrame, trees: Trees | None, keep: list[str], text: str = "text",
                  least_chance: float = 0.3) -> DataFrame:
    """The columns ``keep``, the ``COUNTS``, base_failed, score and kept for every document.

    Words are parted by ASCII white space.  ``n_repeat_words`` counts words in
    windows of eight that the text has twice or more, ``n_dup_lines`` lines
    with a word that equal an earlier one.  Null and empty texts have no
    words and fail the base rules.
    """
    sent = documents.sparkSession.sparkContext.broadcast(trees)

    def compute(texts):
        counts, features = (np.concatenate(x) for x in zip(*(statistics(*b) for b in tx.blocks(texts))))
        failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
        score = np.ones(len(counts))
        if sent.value:
            score = 1 / (1 + np.exp(-sent.value.margin(features)))
        return [*counts.T, failed, score, ~failed & (score >= least_chance)]

    return tx.map_texts(documents, F.col(f"`{text}`"), ", ".join(f"{c} bigint" for c in COUNTS)
                        + ", base_failed boolean, score double, kept boolean", compute, keep)
