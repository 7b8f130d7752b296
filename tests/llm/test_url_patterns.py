import random

import pytest

from sparkloom.llm.url_rules import judge_urls, pattern_rules, site_rules


@pytest.mark.parametrize("rule, blocked, allowed", [
    ("big-casino", ["big-casino.org", "my.big-casino.org/x"], ["big.casino.org", "bigger-big-casinos.org", "a.org/big-casino"]),
    ("/tag/*/page/", ["a.org/tag/red/page/2", "a.org/x/tag/page/page/"], ["a.org/tag/page", "tag.org/page/"]),
    ("bet*", ["better.org", "my-bet.org"], ["alphabet.org", "a.org/bet"]),
    ("free*now", ["free-films-now.org", "freenow.org"], ["free.org/now", "freenowhere.org"]),
    ("*--*", ["a--b.org"], ["a-b.org", "a.org/--"]),
    ("/*$$*", ["a.org/x$$y"], ["a.org/x$y"]),
    ("/a.b", ["a.org/a.b", "a.org/x/a.b/c"], ["a.org/a-b", "a.org/a.bc"])])
def test_what_a_pattern_fits(spark, rule, blocked, allowed):
    pages = spark.createDataFrame([(1, f"http://{place}") for place in blocked] + [(0, f"http://{place}") for place in allowed],
                                  "page_id int, url string")
    for row in judge_urls(pages, pattern_rules(spark, [rule])).collect():
        assert (row.verdict == "block") == bool(row.page_id), row


def fits(pattern, text):
    """Whether ``pattern`` with * for any characters is all of ``text``."""
    if not pattern:
        return not text
    if pattern[0] == "*":
        return any(fits(pattern[1:], text[i:]) for i in range(len(text) + 1))
    return text[:1] == pattern[0] and fits(pattern[1:], text[1:])


def found(rule, host, path):
    text = host + path if "/" in rule else host
    after = text + (path if "/" not in rule else "")
    return any(fits(rule, text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1)
               if not (rule[0].isalnum() and i and text[i - 1].isalnum())
               and not (rule[-1].isalnum() and after[j:j + 1].isalnum()))


def test_filed_rules_equal_all_rules_on_all_urls(spark):
    rng = random.Random(5)
    sites = [("allow", "b/"), ("block", "a.b/a"), ("allow", "b.a/b-"), ("block", "a/")]
    patterns = sorted({"".join(rng.choices("aab-*/.é", k=rng.randint(1, 5))) for _ in range(12)})
    places = [("".join(rng.choices("ab-.é", k=rng.randint(1, 6))), "/" + "".join(rng.choices("ab-./é", k=rng.randint(0, 5))))
              for _ in range(150)]
    pages = spark.createDataFrame([(i, f"http://{host}{path}?q") for i, (host, path) in enumerate(places)], "page_id int, url string")
    rules = site_rules(spark, sites).union(pattern_rules(spark, patterns))
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    for i, (host, path) in enumerate(places):
        named = [(len(site), verdict == "block", site, verdict) for verdict, site in sites
                 if (host == site.split("/")[0] or host.endswith("." + site.split("/")[0]))
                 and path.startswith(site[site.index("/"):])]
        want = max(named)[2:] if named else (None, "block" if any(found(p, host, path) for p in patterns) else "allow")
        assert got[i] == want, (host, path, patterns)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id int, url string")
    none = pattern_rules(spark, [])
    assert [r.verdict for r in judge_urls(pages, none).collect()] == ["allow"] * 2
    assert judge_urls(pages.limit(0), pattern_rules(spark, ["a"])).count() == 0
