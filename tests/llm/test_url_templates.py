import random
import re
from collections import defaultdict
from math import floor, sqrt

from pyspark.sql import functions as F

from claimlens.llm.queries import URL_RULES
from claimlens.llm.url_templates import Rule, judge

ODD_URLS = [
    (None, ("", "")), ("", ("", "")), ("no scheme/en/", ("", "")), ("http://", ("", "")), ("HTTP://Ex.COM", ("ex.com", "")),
    ("http://ÄB.com/x?y#z", ("Äb.com", "/x")), ("http://a.b?x/y", ("a.b", "")), ("http://a.b#x", ("a.b", "")),
    ("x://a//b://c/\n?", ("a", "//b://c/\n")),
]


def judged(spark, urls, rules=URL_RULES, **settings):
    pages = spark.createDataFrame([(k, url, "clash") for k, url in enumerate(urls)], "page_id bigint, url string, host string")
    return judge(pages, rules, **settings).orderBy("page_id").collect()


def test_host_and_path(spark):
    rows = judged(spark, [url for url, _ in ODD_URLS])
    assert [(row.host, row.path) for row in rows] == [expected for _, expected in ODD_URLS]


def test_longest_rule_wins(spark):
    urls = {
        "http://a.com/x": ("com/", "allow"), "http://example.com/en/1": ("example.com/en/", "block"),
        "http://m.example.com/en/1": ("example.com/en/", "block"), "http://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://myexample.com/en/1": ("com/", "allow"), "http://a.net/es/1": ("net/es/", "block"), "http://a.net/es": (None, "allow"),
        "http://a.com": (None, "allow"), "http://net/fr/": ("net/fr/", "block"),
    }
    assert [(row.rule, row.verdict) for row in judged(spark, urls)] == [*urls.values()]


def test_segments_without_labels_are_judged_apart(spark):
    """Rules decide all labelled URLs of each part alike; of the segment 1 they say nothing."""
    urls = [f"http://site.org/{part}/{k % 2}/{k}" for part in ("ads", "news") for k in range(200)]
    rules = [Rule("block", "site.org", "/ads/0/"), Rule("allow", "site.org", "/news/0/")]
    rows = judged(spark, urls, rules)
    assert {row.template for row in rows} == {f"/{part}/{k}/?" for part in ("ads", "news") for k in (0, 1)}
    assert {(row.path[:6], row.verdict) for row in rows if row.rule is None} == {("/ads/1", "allow"), ("/news/", "allow")}


def test_rare_segments_become_wildcards(spark):
    rows = judged(spark, [f"http://site.org/{k}/page" for k in range(50)], [])
    assert {row.template for row in rows} == {"/?/page"}


def test_similar_branches_share_a_template_and_different_ones_do_not(spark):
    urls = [f"http://s.org/{part}/{k}.{kind}" for part in ("a", "b", "c") for kind in ("old", "new") for k in range(60)]
    rules = [Rule("block", "s.org", f"/{part}/{k}.") for part in "ab" for k in range(50)]
    rules += [Rule("allow", "s.org", f"/c/{k}.") for k in range(50)]
    rows = judged(spark, urls, rules)
    templates = {row.path[1]: row.template for row in rows}
    assert templates == {"a": "/?100%/?", "b": "/?100%/?", "c": "/c/?"}
    assert {row.verdict for row in rows if row.path[1] in "ab"} == {"block"}
    assert {row.verdict for row in rows if row.path[1] == "c"} == {"allow"}


def judged_plainly(urls, rules, min_urls=10, differs=3.0):
    """{url: (template, purity)} by walking the tree of each host from the top."""
    label = {}
    for url in urls:
        host, path = url.split("://")[1].split("/", 1)
        fitting = [r for r in rules if host == r.host and f"/{path}".startswith(r.path)]
        label[url] = max(fitting, key=lambda r: len(r.path)).verdict if fitting else None
    found = {}

    def walk(place, template, level):
        branches = defaultdict(list)
        for url in place:
            parts = url.split("://")[1].split("/")
            if level == len(parts):
                found[url] = template
            else:
                branches[parts[level]].append(url)
        groups, rare = [], [url for own in branches.values() if len(own) < min_urls for url in own]
        named = {name: own for name, own in branches.items() if len(own) >= min_urls} | ({"?": rare} if rare else {})
        shares = defaultdict(list)
        for name, own in named.items():
            counts = [sum(label[url] == verdict for url in own) for verdict in ("block", "allow")]
            if sum(counts):
                shares[floor(100 * counts[0] / sum(counts) + 0.5)].append((name, *counts))
            else:
                walk(own, f"{template}/{name}", level + 1)
        for percent, members in sorted(shares.items()):
            names, blocked, allowed = [m[0] for m in members], sum(m[1] for m in members), sum(m[2] for m in members)
            if groups:
                last = groups[-1]
                n, m = last[2] + last[3], blocked + allowed
                p = (last[2] + blocked) / (n + m)
                if abs(last[2] / n - blocked / m) <= differs * sqrt(p * (1 - p) * (1 / n + 1 / m)):
                    groups[-1] = (last[0], last[1] + names, last[2] + blocked, last[3] + allowed)
                    continue
            groups.append((percent, names, blocked, allowed))
        for percent, names, _, _ in groups:
            shown = names[0] if len(names) == 1 else "?" if "?" in names else f"?{percent}%"
            walk([url for name in names for url in named[name]], f"{template}/{shown}", level + 1)

    for host in {url.split("/")[2] for url in urls}:
        walk([url for url in urls if url.split("/")[2] == host], "", 1)
    keys = {url: (url.split("/")[2], re.sub(r"(/\?)+$", "/?", template)) for url, template in found.items()}
    purity = {}
    for key in set(keys.values()):
        labels = [label[url] for url in urls if keys[url] == key and label[url]]
        purity[key] = (labels.count("block") + 5) / (len(labels) + 10)
    return {url: (key[1], round(purity[key], 9)) for url, key in keys.items()}


def test_templates_equal_walking_each_tree(spark):
    pick = random.Random(4)
    urls = {f"http://{pick.choice('ab')}.org/" + "/".join(pick.choice(("x", "y", "z", "w", str(pick.randrange(99)))) for _ in range(pick.randrange(1, 7)))
            for _ in range(3000)}
    urls = sorted(urls)
    rules = [Rule(pick.choice(("block", "block", "allow")), pick.choice(("a.org", "b.org")), "/" + "/".join(pick.choices("xyzw", k=pick.randrange(2, 4))) + "/")
             for _ in range(40)]
    rules = list({(r.host, r.path): r for r in rules}.values())
    expected = judged_plainly(urls, rules)
    found = {f"http://{r.host}{r.path}": (r.template, round(r.purity, 9)) for r in judged(spark, urls, rules)}
    assert found == expected
    assert len({template for template, _ in found.values()}) > 30


def test_a_section_is_judged_alike_on_hosts_of_any_size(spark):
    for sections in (40, 60):
        urls = [f"http://s.org/p{part}/{k:02}" for part in range(sections) for k in range(100)]
        rules = [Rule("block", "s.org", f"/p0/{k:02}") for k in range(88)]
        rules += [Rule("allow", "s.org", f"/p{part}/") for part in range(1, sections)]
        rows = judged(spark, urls, rules)
        assert {row.verdict for row in rows if row.path.startswith("/p0/")} == {"block"}


def test_deep_sections_are_told_apart(spark):
    urls = [f"http://s.org/a/b/c/d/{part}/{k}" for part in ("bad", "good") for k in range(60)]
    rules = [Rule(verdict, "s.org", f"/a/b/c/d/{part}/{k}") for part, verdict in (("bad", "block"), ("good", "allow")) for k in range(1, 6)]
    rows = judged(spark, urls, rules)
    assert {(row.path[9:12], row.verdict) for row in rows} == {("bad", "block"), ("goo", "allow")}


def test_small_branches_are_judged_together(spark):
    """Ten blocked URLs are too few for a verdict on each section, twenty are enough."""
    urls = [f"http://s.org/{part}/{k}" for part in ("one", "two", "fine") for k in range(10, 30)]
    rules = [Rule("block", "s.org", f"/{part}/1") for part in ("one", "two")] + [Rule("allow", "s.org", "/fine/1")]
    verdicts = {(row.path[1:4], row.verdict, round(row.purity, 2)) for row in judged(spark, urls, rules)}
    assert verdicts == {("one", "block", 0.83), ("two", "block", 0.83), ("fin", "allow", 0.25)}


def test_null_and_repeated_rows(spark):
    rows = judged(spark, [None, None, "http://s.org/a", "http://s.org/a"], [])
    assert [(row.host, row.path, row.verdict) for row in rows] == [("", "", "allow")] * 2 + [("s.org", "/a", "allow")] * 2


def test_plan_has_no_python_and_empty_table(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string")
    result = judge(pages, URL_RULES)
    assert result.count() == 0
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
