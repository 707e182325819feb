"""Quality score: a support vector machine on n-grams scaled by Naive Bayes log-count ratios.

A text's features say which n-grams it has.  Each is scaled by the log of
how much likelier it is in good texts than in poor ones, and a linear model
with hinge loss is fitted to the scaled features by dual coordinate descent.

N-grams run over words and over word shapes.  A shape tells whether a word
has capitals, small letters, digits or symbols, how long it is and whether
it repeats the word before it, so that layout, shouting and stuttering are
seen in any vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text as tx

SLOTS = 1 << 18
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_CLASS = np.select([_UPPER, _LOWER, _DIGIT, _BYTES >= 128], [1, 2, 4, 0], 8).astype(np.uint8)


@dataclass
class QualityModel:
    products: np.ndarray  # weight times ratio, by slot
    squares: np.ndarray  # squared ratio, by slot
    bias: float
    slope: float
    offset: float

    def margins(self, document: np.ndarray, slot: np.ndarray, n: int) -> np.ndarray:
        """The model's value for each of ``n`` documents, given their distinct slots."""
        length = np.sqrt(tx.sums(self.squares[slot], document, n))
        return tx.sums(self.products[slot], document, n) / np.maximum(length, 1e-9) + self.bias


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and slot of each distinct n-gram in a block of texts, in order."""
    starts, ends, document = tx.spans(data, offsets, tx.WHITE_SPACE)
    document = document.astype(np.int64)
    if not len(starts):
        return document, document
    words = tx.hashes(data, starts, ends)
    kinds = np.bitwise_or.reduceat(np.append(_CLASS[data], np.uint8(0)),
                                   np.stack([starts, ends], axis=1).ravel())[::2]
    length = np.searchsorted([2, 4, 8, 16], ends - starts)
    same = np.append(False, (words[1:] == words[:-1]) & (document[1:] == document[:-1]))
    shapes = tx.mixed((kinds.astype(np.uint64) << np.uint64(8)) + (length * 2 + same).astype(np.uint64)
                      + np.uint64(1))
    found = []
    for units, longest in ((words, 2), (shapes, 3)):
        h = units
        for n in range(longest):
            if n:
                h = tx.mixed(h[:-1] * np.uint64(3) + units[n:])
            own = document[:len(h)] == document[n:]
            found.append((document[:len(h)] * SLOTS + (h % np.uint64(SLOTS)).astype(np.int64))[own])
    keys = np.sort(np.concatenate(found))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys // SLOTS, keys % SLOTS


def _term_lists(texts: list[bytes | None]) -> tuple[list[np.ndarray]]:
    lists: list[np.ndarray] = []
    for data, offsets in tx.blocks(texts):
        document, slot = _terms(data, offsets)
        lists += np.split(slot.astype(np.int32), np.searchsorted(document, np.arange(1, len(offsets) - 1)))
    return (lists,)


def log_count_ratios(examples: list[np.ndarray], labels: np.ndarray, smoothing: float) -> np.ndarray:
    """For each slot, the log of its share among good texts' terms over that among poor ones'.

    Slots that no example has get 0.
    """
    counts = np.zeros((2, SLOTS))
    for x, y in zip(examples, labels, strict=True):
        counts[int(y)][x] += 1
    good, poor = counts[1] + smoothing, counts[0] + smoothing
    return np.where(counts.sum(axis=0) > 0, np.log(good / good.sum()) - np.log(poor / poor.sum()), 0.0)


def dual_coordinate_descent(examples: list[np.ndarray], values: np.ndarray, signs: np.ndarray,
                            costs: np.ndarray, passes: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model with least hinge loss.

    An example has ``values[slot]`` at each of its slots, scaled to length
    one, and a constant 1 for the bias.  ``costs`` bounds each dual variable.
    """
    order = np.random.Generator(np.random.PCG64(3))
    w, bias = np.zeros(SLOTS), 0.0
    rows = [(values[x] / max(1e-9, np.linalg.norm(values[x]))).astype(np.float32) for x in examples]
    duals = np.zeros(len(rows))
    for _ in range(passes):
        moved = 0.0
        for k in order.permutation(len(rows)):
            x, v, y = examples[k], rows[k], signs[k]
            gradient = y * (w[x] @ v + bias) - 1
            new = min(max(duals[k] - gradient / 2, 0.0), costs[k])  # the row's squared length is 2
            step = (new - duals[k]) * y
            if step:
                w[x] += step * v
                bias += step
                duals[k] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return w, bias


def calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to chances, by Newton's method."""
    # Targets a little inside 0 and 1 keep the curve finite where the classes separate.
    good, poor = (labels == 1).sum(), (labels == 0).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (poor + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    c = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ c, -35, 35)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-6
        step = np.linalg.solve(curve, x.T @ (target - p))
        c += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(c[0]), float(c[1])


def fit_quality(examples: DataFrame, smoothing: float = 1.0, cost: float = 1.0,
                passes: int = 20) -> QualityModel:
    """Learn from ``examples`` (doc_id, text, label 0/1), a bounded sample of documents.

    One in five examples is kept from the fit to calibrate the chances.
    Without examples of both labels every text scores 0.5.
    """
    def fit(x, y):
        spare = np.arange(len(y)) % 5 == 4
        fitted, own = [t for t, s in zip(x, spare) if not s], y[~spare]
        if len(set(own)) < 2:
            return [SLOTS], [0.0], [0.0]
        ratios = log_count_ratios(fitted, own, smoothing)
        # The rarer label's examples may weigh more, so that both labels weigh the same.
        costs = cost * len(own) / (2 * np.where(own == 1, (own == 1).sum(), (own == 0).sum()))
        w, bias = dual_coordinate_descent(fitted, ratios, np.where(own == 1, 1, -1), costs, passes)
        model = QualityModel(w * ratios, ratios**2, bias, 4.0, 0.0)
        if len(set(y[spare])) == 2:
            checked = [t for t, s in zip(x, spare) if s]
            of = np.repeat(np.arange(len(checked)), [len(t) for t in checked])
            model.slope, model.offset = calibrated(
                model.margins(of, np.concatenate(checked), len(checked)), y[spare])
        used = np.flatnonzero(ratios)
        return (np.append(used, [SLOTS, SLOTS + 1]), np.append(model.products[used], [bias, model.slope]),
                np.append(model.squares[used], [0.0, model.offset]))

    terms = tx.map_texts(examples, F.col("text"), "terms array<int>", _term_lists, ["doc_id", "label"])
    found = tx.fit_in_one_task(terms, fit, "slot int, product double, square double")
    products, squares = np.zeros(SLOTS + 2), np.zeros(SLOTS + 2)
    if found.num_rows:
        slots = found["slot"].to_numpy()
        products[slots], squares[slots] = found["product"].to_numpy(), found["square"].to_numpy()
    return QualityModel(products[:SLOTS].astype(np.float32), squares[:SLOTS].astype(np.float32),
                        products[SLOTS], products[SLOTS + 1], squares[SLOTS + 1])


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and ``score``, the chance that it is a good one.

    Whole texts count.  Null and empty texts, which have no n-grams, get the
    chance that goes with the model's bias.  Repeated rows stay repeated.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        m = sent.value

        def block(data, offsets):
            margin = m.margins(*_terms(data, offsets), len(offsets) - 1)
            return (1 / (1 + np.exp(-np.clip(m.slope * margin + m.offset, -35, 35))),)

        return tx.by_block(texts, block)

    return tx.map_texts(documents, F.col(f"`{text}`"), "score double", compute, keep)
