"""Vectorised text statistics and fingerprints against plain loops."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from terrabrick.llm import near_duplicates, quality_rules, text as tx

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, n: int = 300) -> list[str]:
    r = random.Random(seed)
    words = ["the", "Über", "a", "b", "x|", "#tag", "fin.", "日本", "É", "\x1f", " "]
    gaps = [" ", " ", " ", "\n", "\t", "  ", "\n\n", " \r\n"]
    texts = ["", " ", "\n", "one", "a\na\na", "x" * 5000]
    for _ in range(n):
        own = r.sample(words, r.randint(1, 4))
        texts.append("".join(r.choice(own) + r.choice(gaps) for _ in range(r.choice([1, 3, 12, 60, 200]))))
    return texts


def plain_counts(text: str) -> list[int]:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in lines
            lines.add(line)
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)]


@pytest.mark.parametrize("seed", range(4))
def test_counts_match_a_plain_count(seed):
    texts = made_up_texts(seed)
    found = np.concatenate([quality_rules.statistics(*b)[0] for b in tx.blocks([t.encode() for t in texts])])
    assert found.tolist() == [plain_counts(t) for t in texts]


def test_blocks_do_not_change_a_text_s_numbers(monkeypatch):
    texts = [t.encode() for t in made_up_texts(9, 60)]
    together = np.concatenate([quality_rules.statistics(*b)[1] for b in tx.blocks(texts)])
    monkeypatch.setattr(tx, "BLOCK_BYTES", 1)
    assert np.array_equal(together, np.concatenate([quality_rules.statistics(*b)[1] for b in tx.blocks(texts)]))


def plain_fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count_of_bits():
    for t in made_up_texts(5, 120):
        assert near_duplicates.fingerprint(t.encode()) % 2**64 == plain_fingerprint(t)
    assert near_duplicates.fingerprint(None) == 0
