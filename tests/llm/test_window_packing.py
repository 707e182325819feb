"""Window packing: the rule against a plain sum of squares, and round trips of all ids."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from terrabrick.llm.window_packing import PLAIN, WindowPacker, WordIds, best_level, pack_windows

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizers")


def test_best_level_has_the_least_sum_of_squares():
    r = random.Random(1)
    for _ in range(2000):
        window = r.randint(2, 16)
        counts = [0, *[r.choice((0, 0, 1, 2, 5)) for _ in range(window - 1)]]
        size = r.randint(1, window - 1)
        tried = []
        for level in [0, *[k for k in range(1, window - size + 1) if k < window and counts[k]]]:
            after = [*counts, 0]
            after[level] -= level > 0
            after[level + size] += 1
            tried.append((sum(x * x for x in after[1:window]), -level))
        assert best_level(np.array(counts), size) == -min(tried)[1]


def windows_of(sizes, window, most_open=4096):
    made = []
    packer = WindowPacker(window, most_open, made.append)
    for doc, n in enumerate(sizes):
        packer.add(doc, np.arange(n, dtype="<u4").tobytes())
    packer.settle()
    return made


@pytest.mark.parametrize("sizes", [[], [1], [33] * 500, [64, 128, 1, 1000], [35, 30] * 40, None])
def test_every_token_is_in_one_full_window(sizes):
    r = random.Random(2)
    sizes = [int(r.lognormvariate(3, 1)) + 1 for _ in range(3000)] if sizes is None else sizes
    made = windows_of(sizes, 64, most_open=50)
    parts = defaultdict(dict)
    for window in made:
        length = sum(len(p[3]) // 4 for p in window)
        assert length <= 64 and length & (length - 1) == 0
        for doc, n, start, ids in window:
            assert n == sizes[doc] and start not in parts[doc]
            parts[doc][start] = np.frombuffer(ids, "<u4").tolist()
    for doc, n in enumerate(sizes):
        assert sum((parts[doc][s] for s in sorted(parts[doc])), []) == list(range(n))
    # Nearly all windows are full, and few documents are cut.
    assert sum(sizes) <= 64 * len(made) <= sum(sizes) + 64 * 6 * (1 + len(sizes) // 50)


def test_few_documents_are_cut():
    r = random.Random(4)
    sizes = [r.randint(1, 700) for _ in range(20_000)]
    assert sum(map(len, windows_of(sizes, 2048))) < 1.03 * len(sizes)


@needs_tokenizer
def test_packs_documents_whole(spark):
    texts = ["Hello, World's end!", None, "", "a\tb c　d\x01e \x1c f  <|endoftext|> G<|startoftext|>",
             "人工智能" * 3000, "é ́ İΣΣ Σ", "x" * 20_000, "word " * 9000, "Hello, World's end!"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, length long")
    rows = pack_windows(docs, open(TOKENIZER, "rb").read()).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, t in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 and end <= 2048
    assert pack_windows(docs.limit(0), open(TOKENIZER, "rb").read()).count() == 0


@needs_tokenizer
def test_reads_invalid_utf8_and_empties_its_table(spark, monkeypatch):
    tokenizer = open(TOKENIZER, "rb").read()
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'41ff42' AS string) AS text")
    (row,) = pack_windows(docs, tokenizer).collect()
    ids = Tokenizer.from_file(TOKENIZER).encode("A�B", add_special_tokens=False).ids
    assert np.frombuffer(bytes(row.ids), "<u4").tolist() == [*ids, 1]
    monkeypatch.setattr("terrabrick.llm.window_packing.TABLE_BYTES", 1000)
    table = WordIds(tokenizer)
    for i in range(20):
        table.encode([" ".join(f"w{i}x{k}" for k in range(50))])
        assert len(table.table) < 60


@needs_tokenizer
def test_words_that_differ_by_capitals_and_signs_are_encoded_once():
    table = WordIds(open(TOKENIZER, "rb").read())
    text = "The (the) THE, the. Été, été 12 21"
    assert np.frombuffer(table.encode([text])[0], "<u4").tolist() == table.tokenizer.encode(text).ids
    assert set(table.table) == {"", "the", "été", "(", ")", ",", ".", "1", "2"}


@needs_tokenizer
def test_ids_are_those_of_whole_texts():
    table = WordIds(open(TOKENIZER, "rb").read())
    plain = [c for c in map(chr, range(0x3000)) if re.fullmatch(f"[{PLAIN}]", c)]
    r = random.Random(5)
    signs = ["'", "'s", "'RE", "’", "“", "…", "\u0301", "\u0338", "İ", "Σ", "ª", "²", "٣", "\t", "\x01", "\xa0", "語", "  ", "\n",
             "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = ["", *[f"a{c}a {c} {c}{c}1{c}" for c in plain]]
    texts += ["".join(r.choice((r.choice(plain), r.choice(signs), r.choice("ab ,.1"))) for _ in range(60)) for _ in range(3000)]
    expected = [e.ids for e in table.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in table.encode(texts)] == expected
    # The same without the table of parts.
    table = WordIds(open(TOKENIZER, "rb").read())
    table.has_parts = False
    assert [np.frombuffer(x, "<u4").tolist() for x in table.encode(texts)] == expected
    assert table.encode(["", ""]) == [b"", b""]
