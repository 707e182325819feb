"""The corpus operators on small made-up tables: brute force, round trips, odd rows, empty tables."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from terrabrick.llm import (components, extraction, fingerprints, language, near_duplicates, packing, quality,
                            quality_rules, tokens, toxicity, urls)

DOCUMENTS = "doc_id bigint, text string, score string, row string"


def documents(spark, rows):
    """Documents with columns named like those that operators add."""
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], DOCUMENTS)


def odd_rows():
    text = "The quick brown fox jumps over the lazy dog. It runs on and on, " * 3
    return [(1, text), (1, text), (2, None), (3, ""), (None, text), (None, None), (4, "word " * 40_000), (5, "\n \t"),
            (6, text.upper()), (7, "é"), (2, "another text with the same id")]


def examples(spark, good, poor, n=60):
    r = random.Random(1)
    rows = [(i, " ".join(r.choices(good if i % 2 else poor, k=30)), i % 2) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int")


def test_linear_models_learn_and_score_odd_rows(spark):
    calm, rude = ["sun", "sea", "wind", "tree", "leaf"], ["sun", "sea", "wind", "fool", "leaf"]
    learned = examples(spark, rude, calm)
    held_out = documents(spark, [(1, "wind fool sea fool " * 5), (2, "wind tree sea tree " * 5)])
    for fit, score, options in ((toxicity.fit_toxicity, toxicity.score_toxicity, {"l1": 0.5}),
                                (quality.fit_quality, quality.score_quality, {})):
        model = fit(learned, **options)
        found = {r.doc_id: r.score for r in score(held_out, model, ["doc_id"]).collect()}
        assert found[1] > 0.5 > found[2]
        scored = score(documents(spark, odd_rows()), model, ["doc_id"]).collect()
        assert len(scored) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scored)
        untaught = fit(learned.limit(0))
        assert {r.score for r in score(held_out, untaught, ["doc_id"]).collect()} == {0.5}
        assert score(held_out.limit(0), model, ["doc_id"]).count() == 0


def test_language_cosines_match_vectors_built_in_full(spark):
    texts = {"aa": "banana papaya cabana", "bb": "twist grip wild mint"}
    known = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(texts.items())],
                                  "doc_id bigint, text string, lang string")
    model = language.fit_languages(known)

    def vector(text):
        data = np.frombuffer(text.encode(), np.uint8)
        _, run, count = language.letter_runs(data, np.array([0, len(data)]))
        return count @ language.run_vectors(run).astype(float)

    for text, right in (("a papaya and banana", "aa"), ("the wild mint", "bb")):
        row = language.identify_language(documents(spark, [(1, text)]), model, ["doc_id"]).first()
        v = vector(text)
        full = {k: v @ vector(t) / np.linalg.norm(v) / np.linalg.norm(vector(t)) for k, t in texts.items()}
        assert row.lang_pred == right == max(full, key=full.get)
        assert row.score == pytest.approx(full[right], abs=0.05)
    odd = language.identify_language(documents(spark, odd_rows()), model, ["doc_id", "text"]).collect()
    assert len(odd) == len(odd_rows())
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in odd)


def plain_components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


@pytest.mark.parametrize("paired_off", [2, 16])
def test_fingerprint_links_join_the_same_sets_as_all_pairs(spark, paired_off):
    r = random.Random(paired_off)
    centres = [r.getrandbits(64) for _ in range(6)] + [0]
    prints = set()
    for c in centres:
        for _ in range(12):
            c ^= sum({1 << r.randrange(64) for _ in range(r.randint(1, 3))})
            prints.add(c - (1 << 64) if c >> 63 else c)
    edges = near_duplicates.linked_fingerprints(
        spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), paired_off)
    found = {x.node: x.component for x in components.least_reachable(edges).collect()}
    want = plain_components(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert {p: found.get(p, p) for p in prints} == want


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in components.least_reachable(links).collect()} == {0}


def test_near_duplicates_keep_one_row_of_each_group(spark):
    kept = near_duplicates.without_near_duplicates(documents(spark, odd_rows()))
    assert kept.columns == ["doc_id", "text", "score", "row"]
    groups = near_duplicates.near_duplicate_groups(documents(spark, odd_rows())).collect()
    assert len(groups) == len(odd_rows())
    # Two texts have id 2 and name a group each.
    assert kept.count() == len({g.component_id for g in groups}) + 1
    assert {r.doc_id for r in kept.collect()} == {g.component_id for g in groups}
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_packing_keeps_every_byte_and_overfills_no_sequence(spark):
    rows = odd_rows()
    packed = packing.pack_documents(documents(spark, rows)).collect()
    assert sum(r.n_bytes for r in packed) == sum(len((t or "").encode()) for _, t in rows)
    assert b"".join(bytes(r.piece) for r in sorted((r for r in packed if r.doc_id == 4), key=lambda r: r.start)
                    ) == b"word " * 40_000
    sequences = {}
    for r in packed:
        sequences.setdefault((r.sequence_id, r.sequence_length), []).append((r.position, r.n_bytes))
    for (_, length), parts in sequences.items():
        parts.sort()
        assert all(a + n <= b for (a, n), (b, _) in zip(parts, parts[1:]))
        assert sum(n for _, n in parts) <= length
        assert length == min(x for x in packing.LENGTHS if x >= sum(n for _, n in parts))


def test_packing_places_each_item_where_it_fits_best():
    place, offset, made = packing.pack([6, 3, 4, 2], [8, 16], cost=lambda c: c + c * c)
    assert place == [0, 1, 1, 0] and made == [8, 8] and offset == [0, 4, 0, 6]


def test_packing_opens_the_length_that_costs_least_for_what_is_left():
    for n, lengths in ((70, [8192] * 10), (73, [8192] * 10 + [4096])):
        place, offset, made = packing.pack([1100] * n)
        assert made == lengths and len(set(zip(place, offset))) == n
    # A few short texts beside many of the same size do not make the shortest length pay for all.
    assert sum(map(packing.training_cost, packing.pack([1100] * 700 + [900] * 7)[2])) < 1600 * 707


def test_token_digests_equal_the_library_s(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    sp, codec = sentencepiece.SentencePieceProcessor(model_proto=model), tokens.ChunkCodec(model)
    assert codec.separable
    r = random.Random(2)
    texts = ["", " ", "  a  b ", "▁", "x▁ ▁y", "<s> </s>", "tab\there\n\nand  there ", "日本　語 é \U0001f600"]
    texts += ["".join(r.choices(" ab▁\n\té日\x00,.1", k=r.randrange(14))) for _ in range(400)]
    for t, (n, ids, back) in zip(texts, codec.digests(texts), strict=True):
        want = sp.encode(t, add_eos=True)
        assert (n, ids, back) == (len(want), " ".join(map(str, want)), sp.decode(want))
    encoded = tokens.encode_documents(documents(spark, [(1, "a b  c"), (2, None)]), model, ["doc_id"])
    back = tokens.decode_documents(encoded, model, ["doc_id"]).collect()
    assert {x.doc_id: x.decoded for x in back} == {1: "a b  c", 2: ""}


def test_trees_keep_their_monotonic_direction(spark):
    r = np.random.Generator(np.random.PCG64(0))
    x = r.random((800, 2))
    y = ((x[:, 0] < 0.5) ^ (r.random(800) < 0.1)).astype(int)
    trees = quality_rules.boost(x, y, [-1, 0], trees=20)
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], axis=1)
    assert (np.diff(trees.margin(line)) <= 1e-12).all()
    assert ((trees.margin(x) > 0) == (x[:, 0] < 0.5)).mean() > 0.95
    judged = quality_rules.judge_quality(documents(spark, odd_rows()), None, ["doc_id"]).collect()
    assert len(judged) == len(odd_rows()) and all(j.kept != j.base_failed for j in judged)


def test_fingerprint_likeness_follows_the_weighted_jaccard_similarity(spark):
    r = random.Random(4)
    # Half of a text's words are those of the next one, so each pair has passages of its own.
    texts = [" ".join(r.choices([f"w{j}." for j in range(10 * i, 10 * i + 20)], k=100)) for i in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(20, texts[19]), (None, None), (21, "")]
    found = fingerprints.fingerprint_documents(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {x.doc_id: x for x in found}
    assert by_id[20].near_next == 1.0 and by_id[20].fingerprint == by_id[19].fingerprint
    passages = {t: x for t, x in documents(spark, rows[:20]).select(
        "text", fingerprints.passages(F.col("text"))).collect()}
    errors = []
    for i in range(1, 20):
        a, b = ({p: len(p) * x.count(p) for p in x} for x in (passages[texts[i]], passages[texts[i - 1]]))
        both = [(a.get(p, 0), b.get(p, 0)) for p in a.keys() | b.keys()]
        errors.append(by_id[i].near_next - sum(map(min, both)) / sum(map(max, both)))
    assert abs(np.mean(errors)) < 0.05 and np.abs(errors).max() < 0.3


def test_an_edit_changes_few_passages_of_a_text_without_spaces(spark):
    r = random.Random(5)
    for letters in ([chr(c) for c in range(0x4E00, 0x9FA5)], [chr(c) for c in range(0x0E01, 0x0E2F)] + ["\u0e32"] * 5,
                    [chr(c) for c in range(0x3042, 0x3094)], list("abcdefghijklmnopqrstuvwxyz0123456789")):
        text = "".join(r.choices(letters, k=1500))
        edited = text[:700] + "xy" + text[701:]
        other = text[:1000] + "".join(r.choices(letters, k=500))
        rows = documents(spark, [(1, text), (2, edited), (3, other), (4, f"Two words {text} and more. \n")])
        found = {x.doc_id: (x.text, x.p) for x in rows.select("doc_id", "text", fingerprints.passages(F.col("text")).alias("p")).collect()}
        assert all("".join(p) == t for t, p in found.values())
        first = set(found[1][1])

        def shared(k):
            return sum(map(len, first & set(found[k][1]))) / sum(map(len, first | set(found[k][1])))
        assert shared(2) > 0.85 and 0.4 < shared(3) < 0.6


def test_url_rules_and_models(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("ok.bad.com", "/x/", "allow")]
    rows = [(1, "http://A.com/x"), (2, "https://bad.com/x/1?q"), (3, "http://ok.bad.com/x/1"), (4, "http://a.com"),
            (5, None), (6, "no url"), (1, "http://A.com/x"), (7, "http://notbad.com/x/1")]
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules, ["page_id"]).collect()
    assert len(found) == len(rows)
    got = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in found}
    assert got[1] == ("a.com", "/x", "com/", "allow") and got[2] == ("bad.com", "/x/1", "bad.com/x/", "block")
    assert got[3][2:] == ("ok.bad.com/x/", "allow") and got[7][2:] == ("com/", "allow")
    assert got[4][:3] == ("a.com", "", None) and got[5][:3] == got[6][:3] == ("", "", None)


def test_main_text_of_pages_with_and_without_an_article(spark):
    article = ("<html><nav><li>Home</nav><article class='big'><h1>Title &amp; all</h1><p>One<br>two <b>three</b><p>Four"
               "<div class='reader-comments'>No</div></article><footer>Foot</footer>")
    # Made-up pages of one host that share a notice, have a linked list and no article.
    plain = "<div><p>Same on all</p></div><table><td>Own words {0} here</td></table><ol><a href='#'>links {0}</a></ol>"
    rows = [(1, "http://a.org/1", article), (2, None, None), (3, "http://a.org/2", "")]
    rows += [(10 + i, f"http://b.org/{i}", plain.format(i)) for i in range(4)]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"),
                                         ["page_id", "url"]).collect()
    got = {x.page_id: x.text for x in found}
    assert got[1] == "Title & all\n\nOne two three\n\nFour" and got[2] == got[3] == ""
    assert [got[10 + i] for i in range(4)] == [f"Own words {i} here" for i in range(4)]


def main_texts(spark, pages):
    """The main text of each page, given as host and markup."""
    rows = [(i, f"http://{host}/{i}", page) for i, (host, page) in enumerate(pages)]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), ["page_id"])
    return [x.text for x in sorted(found.collect())]


def test_a_host_s_pages_tell_main_text_from_what_they_share(spark):
    # Made-up pages: articles with the same linked list, and pages whose date has a class word but whose text has none.
    article = "<article><h1>Title {0}</h1><p>Words of page {0}</p><ul><li><a href='/'>Home</a></ul></article>"
    dated = '<div class="post-meta">{0} May</div><div class="body"><p>Long text of page {0}</p></div>'
    got = main_texts(spark, [("a.org", article.format(i)) for i in range(5)] + [("b.org", dated.format(i)) for i in range(5)])
    assert got[:5] == [f"Title {i}\n\nWords of page {i}" for i in range(5)]
    assert got[5:] == [f"{i} May\n\nLong text of page {i}" for i in range(5)]


def test_a_class_word_does_not_drop_the_container_of_the_text(spark):
    text = "<p>The text of the page</p>"
    pages = [f'<article class="post has-sidebar">{text}</article>',
             f'<div class="page with-sidebar"><article>{text}</article><div class="sidebar">Other</div></div>',
             f'<div class="page with-sidebar"><div class="sidebar">Other</div><div>{text}</div></div>',
             f'<form id="form1"><div>{text}</div></form><div class="ad">Buy</div>',
             f'<article>{text}</article><div class="comments"><article class="comment">No</article></div>',
             '<article></article><div class="ad">Buy</div>']
    assert main_texts(spark, [(f"h{i}.org", p) for i, p in enumerate(pages)]) == ["The text of the page"] * 5 + [""]


def test_copies_of_a_page_do_not_make_its_text_a_shared_one(spark):
    copies = ["<div>One paragraph.</div>"] * 4
    # These copies differ in a notice only.
    noticed = [f'<div class="ad">Notice {i}</div><article>One paragraph.</article>' for i in range(4)]
    got = main_texts(spark, [("a.org", p) for p in copies] + [("b.org", p) for p in noticed])
    assert got == ["One paragraph."] * 8
