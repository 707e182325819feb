"""Main text of unusual pages: shared headings, formulas, broken bytes, deep nesting and endless tags."""

import random
import time

from terrabrick.llm.extraction import extract_main_text, merge_wrappers, page_facts, partners


def texts(spark, pages):
    rows = [(i, f"http://{host}/{i}", page, "x") for i, (host, page) in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), ["page_id"])
    return [r.text for r in found.orderBy("page_id").collect()]


def test_headings_that_all_articles_share_stay(spark):
    # Made-up recipes.
    page = ("<nav><a href='/'>Home</a></nav><article><h1>Dish {0}</h1><section><h2>Ingredients</h2></section>"
            "<ul><li>{0} eggs</ul><h2>Method</h2><p>Cook for {0} minutes.</p></article>")
    for n in (2, 8):
        assert texts(spark, [("food.org", page.format(i)) for i in range(n)]) == [
            f"Dish {i}\n\nIngredients\n\n{i} eggs\n\nMethod\n\nCook for {i} minutes." for i in range(n)]


def test_formulas_stay_in_their_line(spark):
    page = "<article><p>So <math><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></math> holds.</p></article>"
    assert texts(spark, [("a.org", page)]) == ["So a=b2 holds."]


def test_invalid_bytes_become_replacement_characters(spark):
    pages = spark.sql("SELECT 1L AS page_id, 'http://a.org/' AS url, "
                      "cast(concat(cast('<article>' AS binary), X'41ff42') AS string) AS html")
    assert extract_main_text(pages, ["page_id"]).first().text == "A\ufffdB"


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(empty, ["page_id"]).count() == 0


def test_deep_endless_and_alternating_pages_end_soon(spark):
    deep = "<div>" * 3000 + "<article>Deep text</article>" + "</div>" * 3000
    endless = "<article>Before</article>" + "<a " * 350_000
    quoted = "<article>Before</article>" + "<a \">\"" * 150_000
    blocks = "<article>" + "<p>One</p><div>two</div>" * 10_000 + "</article>"
    shifted = "<article><table>First</table>" + "<div>two</div><p>One</p>" * 10_000 + "</article>"
    began = time.time()
    found = texts(spark, [("a.org", deep), ("b.org", endless), ("b.org", quoted), ("c.org", blocks), ("c.org", shifted)])
    assert found[:3] == ["Deep text", "Before", "Before"]
    assert found[3].split() == ["One", "two"] * 10_000 and found[4].split() == ["First", *["two", "One"] * 10_000]
    assert time.time() - began < 60


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
        row = new
    return row[-1]


def test_as_many_partners_as_there_can_be():
    r = random.Random(2)
    for _ in range(1500):
        a, b = ([r.choice("abc") for _ in range(r.randint(0, 9))] for _ in range(2))
        found = partners(a, b)
        assert len(found) == longest(a, b) and all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:]))


def test_very_different_lists_still_pair_off_in_order():
    r, n = random.Random(3), 10_000
    a, b = ([r.choice("abcdef") for _ in range(n)] for _ in range(2))
    found = partners(a, b)
    assert len(found) > n / 10 and all(a[i] == b[j] for i, j in found)
    assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:]))


def test_a_wrapper_repeats_and_leaves_out():
    def skeleton(page):
        return page_facts(page)[0].replace("[0]", "[[0,0,0,1,1,1]]").replace("[1]", "[[0,0,0,1,1,2]]")

    wrapper = merge_wrappers([skeleton("<ul>a</ul>"), skeleton("<ul>a</ul><ul>b</ul><ol>c</ol>")])
    assert wrapper.startswith('[["0ul",true,[["#",') and '"0ol",false' in wrapper
