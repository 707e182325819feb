"""Main text of web pages by wrappers that are inferred for each host.

A page is reduced to its skeleton: nested containers and, between them,
slots for blocks of text.  Neighbours of the same kind fold into one
repeated group.  A host's wrapper starts as one skeleton and is aligned with
the others, one by one: what only one side has becomes optional, what either
side repeats becomes repeated.  So a wrapper is a regular expression without
alternatives, and every text of every page of the host has a slot in it.

The wrapper tells how much text of its own each slot holds on the host's
pages.  Tags and class words are evidence that this must bear out: an article
is the main text unless nearly all text lies elsewhere, a class word such as
content only if nearly all lies there, and a word such as sidebar excludes a
container only if most text lies outside.  Slots that always hold the same
text are left out if they are made of links or if neither tag nor word leads;
a text that pages share stays where it is part of an article.

Wrappers are made from distinct skeletons, which are few for each host, and
merged in two steps, so no task gathers a host's pages.  Aligning two of them
takes time by how much they differ, and elements nested very deeply count as
part of the one around them, so that no page can hold up a task.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text as tx
from ..operators.sizing import broadcast_if_small, materialize, skew_safe_join
from .urls import url_host

# Elements that hold no main text, and words in class, id or role that hint at such elements.
ASIDE = "nav header footer aside menu dialog button select option label".split()
ASIDE_WORDS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies
    footer form header menu nav navbar navigation newsletter notice notices pagination popup promo promoted related
    reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
ARTICLE_WORDS = {"article", "main", "content", "post", "story"}
# Elements inside a line of text, and those that part blocks but are often left open; others are containers.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr
    math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt
    mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())
PARTING = set("p li dt dd tr td th h1 h2 h3 h4 h5 h6 hr html body meta link base input".split())
# A comment or tag that is never closed reaches to the end of the page, as in browsers.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|template|noscript|svg|object|iframe|canvas|audio|video|textarea|title|annotation|annotation-xml)\b"
    r"[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_MARKS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Different pages of a host that must have a text before it can count as always the same.
LEAST_PAGES = 3
# Levels of plain elements that are told apart, and of all elements.
PLAIN_DEPTH, MOST_DEPTH = 60, 120
# Edits between two lists of nodes up to which they are aligned with as few as possible.
MOST_EDITS = 200
# Least share of a page's own text in an article, a main element or a container with an article word that leads.
LEADS = {3: 0.2, 2: 0.2, 1: 0.8}

# A node is [kind and tag, whether it repeats, nodes inside]; a text slot is ["#", ...].  The kinds are
# "!" for something else than main text, "-" for a word that hints at it, "1" for an article word, "0" for the rest.
Node = list


def kind(tag: str, attributes: str) -> str:
    """What a container's tag and its class, id and role say that it holds."""
    words = {w for m in _MARKS.finditer(attributes) for w in re.split(r"[^a-z]+", "".join(m.groups("")).lower())}
    if tag in ASIDE:
        return "!"
    return "-" if tag == "form" or words & ASIDE_WORDS else "1" if words & ARTICLE_WORDS else "0"


def rank(container: Node) -> int:
    """How surely a container is an article: 3 by its tag, 2 for a main element, 1 by a word, else 0."""
    return {"article": 3, "main": 2}.get(container[0][1:], int(container[0][0] == "1"))


def parse(page: str) -> tuple[Node, list[tuple[str, int]]]:
    """A page as a node whose slots are numbered in their third place, and each text with its linked characters.

    An unclosed container closes with the one around it.  White space in a
    text becomes one space; character references are decoded.  Elements
    deeper than ``PLAIN_DEPTH``, if they are plain, or ``MOST_DEPTH`` make no
    node of their own.
    """
    root: Node = ["0", False, []]
    texts: list[tuple[str, int]] = []
    opened, tags, depths, tag_counts = [root], [""], [0], Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            opened[-1][2].append(["#", False, [len(texts)]])
            texts.append((text, min(linked, len(text))))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        parts.append(page[at:m.start()])
        linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
            parts.append(" " if tag == "br" else "")
        elif tag:
            end_block()
            if m[2]:
                while tag_counts[tag]:
                    tag_counts[tags[-1]] -= 1
                    opened.pop()
                    depths.pop()
                    if tags.pop() == tag:
                        break
            elif tag not in PARTING:
                found, depth = kind(tag, m[4]), depths[-1]
                if depth < (PLAIN_DEPTH if found == "0" else MOST_DEPTH):
                    opened.append([found + tag, False, []])
                    opened[-2][2].append(opened[-1])
                    depth += 1
                else:
                    opened.append(opened[-1])
                tags.append(tag)
                depths.append(depth)
                tag_counts[tag] += 1
    parts.append(page[at:])
    end_block()
    return root, texts


def fold(nodes: list[Node]) -> list[Node]:
    """Turn neighbours of the same kind and tag into one repeated node that fits all of them.

    The slots of a folded node list all the texts that they stand for.
    """
    folded: list[Node] = []
    for name, repeats, inside in nodes:
        inside = [*inside] if name == "#" else fold(inside)
        if folded and folded[-1][0] == name:
            before = folded[-1]
            before[1] = True
            if name == "#":
                before[2] += inside
            else:
                before[2] = align(before[2], inside)
        else:
            folded.append([name, repeats, inside])
    return folded


def _least_edits(a: list[str], b: list[str]) -> list[tuple[int, int]] | None:
    """Pairs of equal items in order, as many as there can be, or None beyond ``MOST_EDITS`` items without a partner.

    Follows the furthest reaching paths for each number of edits, so the time
    grows with the differences and not with the product of the lengths.
    """
    reach, history = {1: 0}, []
    for edits in range(MOST_EDITS + 1):
        history.append(dict(reach))
        for k in range(-edits, edits + 1, 2):
            down = k == -edits or (k != edits and reach[k - 1] < reach[k + 1])
            x = reach[k + 1] if down else reach[k - 1] + 1
            while x < len(a) and x - k < len(b) and a[x] == b[x - k]:
                x += 1
            reach[k] = x
            if x >= len(a) and x - k >= len(b):
                pairs, y = [], x - k
                for step in range(edits, -1, -1):
                    reach, k = history[step], x - y
                    down = k == -step or (k != step and reach[k - 1] < reach[k + 1])
                    before = reach[k + 1] if down else reach[k - 1]
                    start = before if down else before + 1
                    pairs += [(i, i - k) for i in range(x - 1, start - 1, -1)]
                    x, y = before, before - (k + 1 if down else k - 1)
                return pairs[::-1]
    return None


def _next_partners(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal items in order: each item of ``b`` with the next one in ``a``, if that is near."""
    places: dict[str, list[int]] = {}
    for i, name in enumerate(a):
        places.setdefault(name, []).append(i)
    pairs, i = [], 0
    for j, name in enumerate(b):
        found = places.get(name, [])
        at = bisect_left(found, i)
        if at < len(found) and found[at] - i <= MOST_EDITS:
            pairs.append((found[at], j))
            i = found[at] + 1
    return pairs


def partners(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal items in order; equal beginnings and ends pair off first."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    x, y = a[start:len(a) - end], b[start:len(b) - end]
    found = [] if not (x and y) else _least_edits(x, y)
    if found is None:
        found = _next_partners(x, y)
    return [*((i, i) for i in range(start)), *((start + i, start + j) for i, j in found),
            *((len(a) - i, len(b) - i) for i in range(end, 0, -1))]


def align(a: list[Node], b: list[Node]) -> list[Node]:
    """One list of nodes that fits both ``a`` and ``b``: nodes of the same name pair off in order.

    Nodes without a partner stay as optional ones.  What slots hold is joined.
    """
    made, i, j = [], 0, 0
    for x, y in partners([n[0] for n in a], [n[0] for n in b]):
        inside = a[x][2] + b[y][2] if a[x][0] == "#" else align(a[x][2], b[y][2])
        made += a[i:x] + b[j:y]
        made.append([a[x][0], a[x][1] or b[y][1], inside])
        i, j = x + 1, y + 1
    return made + a[i:] + b[j:]


def slots(nodes: list[Node], around: tuple[Node, ...] = ()) -> Iterator[tuple[Node, tuple[Node, ...]]]:
    """Every slot in order, with the containers around it."""
    for node in nodes:
        if node[0] == "#":
            yield node, around
        else:
            yield from slots(node[2], (*around, node))


def has_article(nodes: list[Node]) -> bool:
    """Whether there is an article or main element, even an empty one, outside menus and the like."""
    return any(rank(n) > 1 or has_article(n[2]) for n in nodes if n[0][0] not in "#!")


def skeleton(page: str) -> tuple[str, list[int], list[tuple[str, int]], list[int]]:
    """A page's skeleton with its slots numbered, the slot of each text, the texts, and how likely each slot is main text."""
    root, texts = parse(page)
    nodes = fold(root[2])
    slot_of, likely = [0] * len(texts), []
    for k, (node, around) in enumerate(slots(nodes)):
        for i in node[2]:
            slot_of[i] = k
        node[2] = [k]
        marks = {c[0][0] for c in around}
        likely.append(0 if marks & {"!", "-"} else 2 if any(rank(c) > 1 for c in around) else 1)
    return json.dumps(nodes, separators=(",", ":")), slot_of, texts, likely


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def page_facts(page: str) -> tuple[str, int, list[dict], list[dict]]:
    """A page's skeleton, a hash that copies of it share, facts on each slot and the texts.

    Copies may differ in menus and notices, so the hash is that of the texts
    most likely to be main text.
    """
    shape, slot_of, texts, likely = skeleton(page)
    hashes = [_hash(t) for t, _ in texts]
    best = max((likely[k] for k in slot_of), default=0)
    own = hash(tuple(h for h, k in zip(hashes, slot_of) if likely[k] == best))
    facts: dict[int, list[int]] = {}
    for k, h, (t, linked) in zip(slot_of, hashes, texts):
        low, high, links, size = facts.get(k, [h, h, 0, 0])
        facts[k] = [min(low, h), max(high, h), links + linked, size + len(t)]
    return (shape, own, [dict(zip(("slot", "low", "high", "linked", "size"), (k, *f))) for k, f in facts.items()],
            [{"slot": k, "text": t} for k, (t, _) in zip(slot_of, texts)])


# What is known of a slot's texts: least and greatest hash, linked characters, characters, pages, and bits that
# different pages set, one each.
def _joined_facts(facts: list[list[int]]) -> list[int]:
    low, high, linked, size, pages, bits = zip(*facts)
    return [min(low), max(high), sum(linked), sum(size), sum(pages), reduce(or_, bits)]


def merge_wrappers(wrappers: list[str]) -> str:
    """Align wrappers, or skeletons whose slots hold facts, into one."""
    merged: list[Node] = []
    for w in sorted(wrappers):
        merged = align(merged, json.loads(w))
        for node, _ in slots(merged):
            node[2] = [_joined_facts(node[2])]
    return json.dumps(merged, separators=(",", ":"))


def main_slots(page: str, wrapper: str) -> list[int]:
    """The slots of a skeleton that hold main text, by the wrapper of its host."""
    nodes = json.loads(page)
    around = {node[2][0]: c for node, c in slots(nodes) if all(x[0][0] != "!" for x in c)}
    # Aligned with the page, a wrapper's slot holds its facts and the page's slot number.
    facts = dict.fromkeys(around, [0, 1, 0, 1, 1, 0])
    for node, _ in slots(align(json.loads(wrapper), nodes)):
        own = [x for x in node[2] if isinstance(x, list)]
        facts |= {x: own[0] for x in node[2] if own and not isinstance(x, list) and x in around}
    same = {k for k, (low, high, *_, bits) in facts.items() if low == high and bits.bit_count() >= LEAST_PAGES}
    size = {k: f[3] / f[4] for k, f in facts.items()}
    prose = {k: 0 if k in same else (f[3] - f[2]) / f[4] for k, f in facts.items()}

    # A container with a word such as sidebar counts if it holds most of the articles, or without any most of the text.
    weight = {k: size[k] * any(rank(c) > 1 for c in around[k]) for k in around} if has_article(nodes) else prose
    held: dict[int, float] = {}
    for k, containers in around.items():
        for c in containers:
            held[id(c)] = held.get(id(c), 0) + weight[k]
    half = sum(weight.values()) / 2
    kept = [k for k in around if all(c[0][0] != "-" or held[id(c)] > half for c in around[k])]

    total = sum(prose[k] for k in kept)
    for level, share in LEADS.items():
        part = [k for k in kept if any(rank(c) == level for c in around[k])]
        if part and sum(prose[k] for k in part) >= share * total:
            return [k for k in part if k not in same or 2 * facts[k][2] < facts[k][3]]
    return [k for k in kept if k not in same and 2 * facts[k][2] < facts[k][3]]


def _with_facts(page: str, facts: list) -> str:
    nodes = json.loads(page)
    for node, _ in slots(nodes):
        node[2] = [[int(x) for x in facts[node[2][0]]]]
    return json.dumps(nodes, separators=(",", ":"))


def host_wrappers(skeletons: DataFrame) -> DataFrame:
    """host and wrapper, from distinct skeletons (host, wrapper) whose slots hold facts.

    A host's skeletons are merged in parts first and the parts' wrappers then,
    so that a host with many of them keeps several tasks busy.
    """
    def merged(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [merge_wrappers(list(group["wrapper"]))]})

    parts = int(skeletons.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = (skeletons.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(parts)))
             .applyInPandas(lambda group: merged(group), "host string, wrapper string"))
    return first.groupBy("host").applyInPandas(lambda group: merged(group), "host string, wrapper string")


def extract_main_text(pages: DataFrame, keep: list[str], url: str = "url", page: str = "html") -> DataFrame:
    """The columns ``keep`` of every page and ``text``, its main text.

    Blocks are joined by an empty line.  A null or empty page, or one
    without main text, has an empty text.  Pages whose URL is null or has no
    host share one wrapper.  Repeated rows stay repeated.  Invalid UTF-8 is
    read as replacement characters.
    """
    def compute(found):
        return list(zip(*[page_facts((t or b"").decode(errors="replace")) for t in found]))

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                        url_host(F.col(f"`{url}`")).alias("host"), F.col(f"`{page}`").alias("page"))
    parsed = tx.map_texts(rows, F.col("page"), "skeleton string, own bigint, "
                          "slots array<struct<slot: int, low: bigint, high: bigint, linked: int, size: int>>, "
                          "blocks array<struct<slot: int, text: string>>",
                          compute, ["row", "host"])
    known = materialize(parsed.select("host", "skeleton", F.xxhash64("skeleton").alias("shape"), "own", "slots"))
    bit = F.expr("shiftleft(1L, cast(pmod(own, 63) as int))")
    facts = (known.select("host", "shape", bit.alias("bit"), F.explode("slots").alias("s"))
             .groupBy("host", "shape", F.col("s.slot").alias("slot"))
             .agg(F.min("s.low").alias("low"), F.max("s.high").alias("high"), F.sum("s.linked").alias("linked"),
                  F.sum("s.size").alias("size"), F.count(F.lit(1)).alias("pages"), F.bit_or("bit").alias("bits"))
             .groupBy("host", "shape").agg(F.sort_array(F.collect_list(
                 F.struct("slot", "low", "high", "linked", "size", "pages", "bits"))).alias("facts")))
    shapes = materialize(known.groupBy("host", "shape").agg(F.first("skeleton").alias("skeleton"))
                         .join(facts, ["host", "shape"]))

    @F.pandas_udf("string")
    def with_facts(skeletons: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_with_facts(s, [list(x.values())[1:] for x in f]) for s, f in zip(skeletons, found)])

    @F.pandas_udf("array<boolean>")
    def chosen(skeletons: pd.Series, wrappers: pd.Series) -> pd.Series:
        found = [set(main_slots(s, w)) for s, w in zip(skeletons, wrappers)]
        return pd.Series([[k in main for k in range(max(main, default=-1) + 1)] for main in found])

    wrappers = materialize(host_wrappers(shapes.select("host", with_facts("skeleton", "facts").alias("wrapper"))))
    main = materialize(skew_safe_join(shapes, wrappers, "host")
                       .select("host", "shape", chosen("skeleton", "wrapper").alias("main")))
    kept = F.filter("blocks", lambda b: F.get("main", b["slot"]))
    return (parsed.withColumn("shape", F.xxhash64("skeleton"))
            .join(broadcast_if_small(main, 200_000), ["host", "shape"], "left")
            .select("row.*", F.coalesce(F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n"), F.lit("")).alias("text")))
