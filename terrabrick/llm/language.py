"""Language of a text by hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones.  A run of three
letters is bound into one vector by multiplying its letters' vectors, each
rotated by its place in the run; a text's vector is the sum over its runs.
A language's prototype is the same sum over texts known to be in it, and a
text belongs to the language whose prototype has the highest cosine with it.

A text's vector is never built: its product with a prototype is the sum of
the products of its runs, which each task works out once for each distinct
run.  Random vectors are nearly orthogonal, so the squared length of a
text's vector is taken as ``size`` times the sum of the squared run counts.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text as tx

SIZE = 4096
# Letters are numbered by their code point modulo this prime, 0 being a gap between words.
# Letters of one script rarely meet in a number; those that do share a vector.
LETTERS = 191
UNKNOWN = "und"


def _letter_numbers() -> np.ndarray:
    """For every code point, its letter's number, or 0 where it is no letter."""
    points = np.arange(0x110000)
    letters = np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in points), bool, len(points))
    return np.where(letters, points % LETTERS + 1, 0).astype(np.uint8)


_TABLES: dict[str, np.ndarray] = {}


def _numbers() -> np.ndarray:
    if "letters" not in _TABLES:
        _TABLES["letters"] = _letter_numbers()
    return _TABLES["letters"]


def _letter_vectors() -> np.ndarray:
    """Vectors by place in a run and letter."""
    if "vectors" not in _TABLES:
        r = np.random.Generator(np.random.PCG64(11))
        v = r.integers(0, 2, (LETTERS + 1, SIZE), dtype=np.int8) * np.int8(2) - np.int8(1)
        _TABLES["vectors"] = np.stack([np.roll(v, 2, axis=1), np.roll(v, 1, axis=1), v])
    return _TABLES["vectors"]


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """The bound vector of each run of three letters, given by its number."""
    v, n = _letter_vectors(), LETTERS + 1
    return v[0][runs // (n * n)] * v[1][runs // n % n] * v[2][runs % n]


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, run and count of each distinct run of three letters in a block of texts.

    Whatever lies between two words counts as one gap; a word's edges are gaps too.
    """
    head = (data & 0xC0) != 0x80
    at = np.append(0, np.cumsum(head))[offsets]
    letters = _numbers()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    # Each text starts with a gap, which closes the text before it; another gap follows the last.
    document = np.append(np.repeat(np.arange(len(at) - 1), np.diff(at) + 1), len(at) - 1)
    letters = np.append(np.insert(letters, at[:-1], 0), np.uint8(0))
    first = np.append(True, document[1:] != document[:-1])
    keep = (letters > 0) | first | np.append(True, letters[:-1] > 0)
    letters, document = letters[keep].astype(np.int64), document[keep]
    n = LETTERS + 1
    runs = (letters[:-2] * n + letters[1:-1]) * n + letters[2:]
    same = (document[:-2] == document[1:-1]) & ((document[1:-1] == document[2:]) | (letters[2:] == 0))
    keys = np.sort(document[1:-1][same] * n**3 + runs[same])
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first] // n**3, keys[first] % n**3, np.diff(np.append(first, len(keys)))


@dataclass
class LanguageModel:
    names: list[str]
    prototypes: np.ndarray  # one row of length 1 for each name
    known: dict = field(default_factory=dict, repr=False)

    def products(self, runs: np.ndarray) -> np.ndarray:
        """The product of each run's vector with every prototype."""
        if not self.known:
            self.known.update(place=np.full((LETTERS + 1) ** 3, -1, np.int32),
                              rows=np.zeros((0, len(self.names)), np.float32))
        place, rows = self.known["place"], self.known["rows"]
        new = np.unique(runs[place[runs] < 0])
        if len(new):
            place[new] = len(rows) + np.arange(len(new))
            turned = self.prototypes.T.astype(np.float32)
            rows = np.concatenate([rows] + [run_vectors(new[i:i + 512]).astype(np.float32) @ turned
                                            for i in range(0, len(new), 512)])
            self.known["rows"] = rows
        return rows[place[runs]]


def fit_languages(documents: DataFrame, most_per_language: int = 1000, language: str = "lang") -> LanguageModel:
    """Prototypes of the languages named in column ``language`` of ``documents`` (doc_id, text).

    Learns from about ``most_per_language`` texts of each language, drawn
    by a hash of doc_id.  Rows with a null language or text teach nothing.
    """
    known = documents.where(F.col(language).isNotNull())
    counts = known.groupBy(language).agg(F.count(F.lit(1)).alias("_n"))
    drawn = (known.select("doc_id", F.lower("text").alias("text"), F.col(language).alias("_language"))
             .join(F.broadcast(counts.withColumnRenamed(language, "_language")), "_language")
             .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("_n")
                    < most_per_language * 1_000_000))

    def compute(texts):
        lists = []
        for data, offsets in tx.blocks(texts):
            document, run, count = letter_runs(data, offsets)
            cuts = np.searchsorted(document, np.arange(1, len(offsets) - 1))
            lists += zip(np.split(run, cuts), np.split(count, cuts))
        return [x[0] for x in lists], [x[1] for x in lists]

    runs = tx.map_texts(drawn, F.col("text"), "runs array<bigint>, counts array<bigint>", compute, ["_language"])
    total = (runs.select("_language", F.explode(F.arrays_zip("runs", "counts")).alias("x"))
             .groupBy("_language", F.col("x.runs").alias("run")).agg(F.sum("x.counts").alias("n")))

    # There are at most (LETTERS + 1) ** 3 different runs for a language, however many texts.
    found = total.toArrow()
    names = sorted(set(found["_language"].to_pylist()))
    language_of = np.array([names.index(x) for x in found["_language"].to_pylist()], int)
    run, n = found["run"].to_numpy(), found["n"].to_numpy()
    prototypes = np.zeros((len(names), SIZE))
    for k in range(len(names)):
        own = np.flatnonzero(language_of == k)
        for i in range(0, len(own), 512):
            prototypes[k] += n[own[i:i + 512]].astype(float) @ run_vectors(run[own[i:i + 512]])
        prototypes[k] /= max(1e-9, np.linalg.norm(prototypes[k]))
    return LanguageModel(names, prototypes)


def identify_language(documents: DataFrame, model: LanguageModel, keep: list[str],
                      text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, ``lang_pred`` and ``score``.

    ``score`` is the cosine with the chosen language's prototype, 0 to 1.
    A text that is null or has no letter, and every text if the model knows
    no language, is ``und`` with score 0.  Equal cosines go to the language
    that sorts first.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        m = sent.value

        def block(data, offsets):
            n = len(offsets) - 1
            document, run, count = letter_runs(data, offsets)
            if not m.names or not len(run):
                return np.full(n, -1), np.zeros(n)
            product = m.products(run) * count[:, None]
            cosine = np.stack([tx.sums(product[:, k], document, n) for k in range(len(m.names))], axis=1)
            length = np.sqrt(SIZE * tx.sums(count.astype(float) ** 2, document, n))
            best = np.where(length > 0, cosine.argmax(axis=1), -1)
            return best, np.clip(cosine.max(axis=1) / np.maximum(length, 1e-9), 0, 1)

        best, score = tx.by_block(texts, block)
        names = np.array([*m.names, UNKNOWN], object)
        return names[best], score

    return tx.map_texts(documents, F.lower(F.col(f"`{text}`")), "lang_pred string, score double", compute, keep)
