"""Toxicity score: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Terms are words (lower case, cut at ASCII punctuation), pairs of neighbours
and pairs with one word between them, hashed into a fixed number of slots.
FTRL-proximal gives each slot its own learning rate, and its L1 term leaves
most weights at zero, so the model is a short list of slots that every task
can hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text as tx

SLOTS = 1 << 20


@dataclass
class ToxicityModel:
    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of each document of a block: document and slot of each, in order."""
    starts, ends, document = tx.spans(data, offsets, tx.NOT_ALPHANUMERIC)
    words = tx.hashes(data, starts, ends)
    found = [(document.astype(np.int64) * SLOTS) + (words % np.uint64(SLOTS)).astype(np.int64)]
    for gap in (1, 2):
        pair = tx.mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
        same = document[:-gap] == document[gap:]
        found.append((document[:-gap][same].astype(np.int64) * SLOTS)
                     + (pair[same] % np.uint64(SLOTS)).astype(np.int64))
    keys = np.sort(np.concatenate(found))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys // SLOTS, keys % SLOTS


def _term_lists(texts: list[bytes | None]) -> tuple[list[np.ndarray]]:
    lists: list[np.ndarray] = []
    for data, offsets in tx.blocks(texts):
        document, slot = _terms(data, offsets)
        cuts = np.searchsorted(document, np.arange(1, len(offsets) - 1))
        lists += np.split(slot.astype(np.int32), cuts)
    return (lists,)


def ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float, beta: float, l1: float,
         l2: float, passes: int) -> tuple[np.ndarray, float]:
    """Weights and bias after ``passes`` over the examples (arrays of distinct slots).

    The bias is slot ``SLOTS``, which every example has and L1 spares.
    """
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    order = np.random.Generator(np.random.PCG64(1))

    def weights(zi, ni, cost):
        return np.where(np.abs(zi) <= cost, 0.0,
                        (np.sign(zi) * cost - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    def learn(i, w, g):
        grown = n[i] + g * g
        z[i] += g - (np.sqrt(grown) - np.sqrt(n[i])) / alpha * w
        n[i] = grown

    for _ in range(passes):
        for k in order.permutation(len(examples)):
            i = examples[k]
            w, bias = weights(z[i], n[i], l1), weights(z[SLOTS], n[SLOTS], 0.0)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - labels[k]
            learn(i, w, g)
            learn(SLOTS, bias, g)
    return weights(z[:SLOTS], n[:SLOTS], l1), float(weights(z[SLOTS], n[SLOTS], 0.0))


def fit_toxicity(examples: DataFrame, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0,
                 l2: float = 0.1, passes: int = 3) -> ToxicityModel:
    """Learn from ``examples`` (doc_id, text, label 0/1), a bounded sample of documents.

    Without examples every text scores 0.5.
    """
    def fit(examples, labels):
        w, bias = ftrl(examples, labels, alpha, beta, l1, l2, passes)
        used = np.flatnonzero(w)
        return np.append(used, SLOTS), np.append(w[used], bias)

    terms = tx.map_texts(examples, F.lower("text"), "terms array<int>", _term_lists, ["doc_id", "label"])
    model = tx.fit_in_one_task(terms, fit, "slot int, weight double")
    if not model.num_rows:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    slots, w = model["slot"].to_numpy(), model["weight"].to_numpy()
    return ToxicityModel(slots[:-1], w[:-1], float(w[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str],
                   text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and ``score``, the chance that it is toxic.

    Whole texts count; null and empty texts, which have no terms, get the
    score of the bias alone.  Rows are kept as they are, repeated ones too.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        m = sent.value
        dense = np.zeros(SLOTS)
        dense[m.slots] = m.weights

        def block(data, offsets):
            document, slot = _terms(data, offsets)
            total = tx.sums(dense[slot], document, len(offsets) - 1) + m.bias
            return (1 / (1 + np.exp(-np.clip(total, -35, 35))),)

        return tx.by_block(texts, block)

    return tx.map_texts(documents, F.lower(F.col(f"`{text}`")), "score double", compute, keep)
