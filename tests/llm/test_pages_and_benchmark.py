import random

import pytest

from sparkloom.llm.decontamination import ItemIndex, benchmark_matches, best_alignment, without_benchmark_items
from sparkloom.llm.html_text import NAMES_ONLY, extract_main_text, fit_node_model, main_text
from sparkloom.llm.url_rules import judge_urls, pattern_rules, site_rules

PAGE = """<html><head><title>T</title><script>var t = "</p>";</script></head><body><nav><ul><li><a href="/a">Menu</a></li>
</ul></nav><div class="ad">Buy now.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>text,
two lines.<br><p>Second.{inner}</article><footer>&copy; site</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(i, PAGE.format(inner=f"<p>More of page {i}. It goes on.</p>"), "old") for i in range(20)]
                                  + [(100, None, "old"), (101, "", "old"), (102, "<article><p>Cut &am", "old")],
                                  "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(pages, fit_node_model(pages)).collect()}
    assert got[3] == "A & B First boldtext, two lines. Second. More of page 3. It goes on."
    assert got[100] == got[101] == "" and got[102] == "Cut &am"
    assert fit_node_model(pages.limit(0)) == NAMES_ONLY


def test_comments_inside_an_article_are_left_out():
    page = PAGE.format(inner='<div class="comments"><p>First!</p></div><form><p>Write one</p></form>')
    assert main_text(page, NAMES_ONLY) == "A & B First boldtext, two lines. Second."


@pytest.mark.parametrize("inner, text", [
    ("<datalist><option value=a><option value=b></datalist><p>Third.", " Third."),
    ("<select><option>a<option>b</select><p>Third.", " Third."),
    ("<div><button><div>Buy</div> now</div><p>Third.", " Third."),
    ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.", " So a=2 holds.")])
def test_only_unseen_elements_are_skipped(inner, text):
    assert main_text(PAGE.format(inner=inner), NAMES_ONLY) == "A & B First boldtext, two lines. Second." + text


def slow_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_alignment_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(500):
        item, text = ("".join(rng.choices("abc", k=rng.randint(low, 12))) for low in (1, 0))
        assert best_alignment(item, text)[0] == slow_edits(item, text)


def test_every_item_within_its_edits_is_found():
    rng = random.Random(3)
    letters = "abcdefgh "
    for _ in range(100):
        item = " ".join("".join(rng.choices(letters, k=90)).split())
        copy = list(item)
        for _ in range(len(item) // 20):
            copy[rng.randrange(len(copy))] = rng.choice("xyz")
        text = "".join(rng.choices(letters, k=50)) + " " + "".join(copy) + " tail"
        assert [found[0] for found in ItemIndex([(9, item)]).find(text)] == [9]


@pytest.mark.parametrize("body, text", [
    ("Text.<br>More.", "Text. More."),
    ("Loose text.<nav>Menu</nav><p>And a paragraph.</p>Tail.", "Loose text. And a paragraph. Tail."),
    ('<div class="layout has-sidebar"><article><p>Main words.</p></article><div class="sidebar">Links</div></div>', "Main words."),
    ('<div id="with_menu"><main>Main <b>words</b>.</main></div><div role="navigation">Menu</div>', "Main words.")])
def test_page_layouts(body, text):
    assert main_text(f"<html><body>{body}</body></html>", NAMES_ONLY) == text


def test_benchmark_tables(spark):
    item = "The quick brown fox jumps over the lazy dog near the river"
    items = spark.createDataFrame([(1, item), (1, item), (2, "Fox!"), (3, None), (4, "--")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Well: {item.upper()}!"), (2, "A fox."), (3, None), (None, item), (5, ""), (6, "Foxes, outfox. Fo x")],
                                 "doc_id long, text string")
    assert sorted(((r.doc_id, r.item_id, r.edits) for r in benchmark_matches(docs, items).collect()), key=str) == [
        (1, 1, 0), (1, 2, 0), (2, 2, 0), (None, 1, 0), (None, 2, 0)]
    assert [(r.doc_id, r.end) for r in benchmark_matches(docs.where("doc_id = 2"), items).collect()] == [(2, 5)]
    assert sorted(r.doc_id for r in without_benchmark_items(docs, items).collect()) == [3, 5, 6]
    assert benchmark_matches(docs, items.limit(0)).count() == 0
    assert without_benchmark_items(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://Blog.Example.com/en/1?q", "blog.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://a.net/es/#x", "a.net", "/es/", "net/es/", "block"),
    ("http://big-casino.org/com/", "big-casino.org", "/com/", None, "block"),
    ("http://big-casino.com/", "big-casino.com", "/", "com/", "allow"),
    ("http://casinos.org/casino", "casinos.org", "/casino", None, "allow"),
    ("example.com/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")])
def test_url_rules(spark, url, host, path, rule, verdict):
    rules = site_rules(spark, [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                               ("block", "net/es/")]).union(pattern_rules(spark, ["casino"]))
    pages = spark.createDataFrame([(1, url, "x"), (1, url, "x")], "page_id long, url string, host string")
    assert [tuple(r) for r in judge_urls(pages, rules).collect()] == [(1, host, path, rule, verdict)] * 2
