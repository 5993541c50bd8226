"""URL rules against a plain reading of them, and templates learnt from them."""

from __future__ import annotations

import random
import re

from nightjar.llm import url_templates as u

ODD = [None, "", "nothing", "http://", "HTTP://WWW.Example.ORG/ES/1", "http://example.org", "https://a.example.org/es/5", "http://badexample.org/es/x",
       "x://y.com/fr/1?q=://z.org/", "http://é.COM/de/é?x", "http://com/de/", "http://shop.com/fr?/", "http://example.org/en/1", "http://b.example.org/en/25#a",
       "http://example.org?x", "http://user@a.org:80/p", "http://a.com/" + "deep/" * 5000, "http://a.net/a\nb/c"]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]), m[2]) if m else ("", "")
    fits = [(len(r), r, v) for v, r in u.RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_templates(spark):
    made = [f"http://mixed.com/{lang}/{i}" for lang in ("fr", "de") for i in range(60)]
    rules = (*u.RULES, ("block", "forum.net/thread/1"), ("allow", "forum.net/help/"))
    made += [f"http://forum.net/thread/{i}" for i in range(1, 400)] + [f"http://forum.net/help/{i}" for i in range(100)] + ["http://forum.net/new/1"]
    pages = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, *made])] + [(None, ODD[6], "x")] * 2, "page_id long, url string, depth string")
    rows = u.judge_urls(pages).collect()
    assert len(rows) == pages.count()
    for r in rows:
        host, path, rule, verdict = plain(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    found = {r.url: r for r in u.judge_urls(pages, rules).collect()}
    assert found["http://forum.net/thread/2"].verdict == "block" and found["http://forum.net/thread/2"].template == "forum.net/thread/*"
    assert found["http://mixed.com/fr/3"].template == "mixed.com/fr/*"
    assert u.judge_urls(pages.limit(0)).count() == 0


def test_a_template_is_judged_by_the_pages_it_covers(spark):
    urls = [f"http://busy.com/{lang}/{i}" for lang, n in (("de", 60), ("fr", 30), ("en", 3)) for i in range(n)]
    urls += [f"http://calm.com/fr/{i}" for i in range(100)]
    found = {r.url: r for r in u.judge_urls(spark.createDataFrame([(t,) for t in urls], "url string")).collect()}
    assert found["http://busy.com/de/1"].template == "busy.com/de/*" and found["http://busy.com/de/1"].blocked > 0.9
    new = found["http://busy.com/en/1"]
    assert (new.template, new.verdict) == ("busy.com/*", "allow") and abs(new.blocked - 60 / 190) < 1e-9


def plain_tree(labels: list[tuple[str, list[str], bool | None]]) -> dict[tuple[str, ...], tuple[str, float]]:
    """Template and share of every (host, *segments), by going through all pages."""
    known = [x for x in labels if x[2] is not None]
    prior = sum(x[2] for x in known) / len(known)

    def smooth(own, usual):
        own = [b for *_, b in own]
        return (sum(own) + u.SMOOTHING * usual) / (len(own) + u.SMOOTHING)

    def everywhere(node):
        return [x for x in known if x[1][:len(node)] == node]

    def usual(node):
        return smooth(everywhere(node), smooth(everywhere(node[:-1]), prior) if node else prior)

    def rate(host, node):
        return smooth([x for x in everywhere(node) if x[0] == host], usual(node))

    def own(host, node):
        above, seen = rate(host, node[:-1]), len(everywhere(node))
        return not node or (seen and abs(rate(host, node) - above) > u.DEVIATIONS * (above * (1 - above) / seen) ** 0.5)

    ends = {(h, *s): max((s[:i] for i in range(len(s) + 1) if own(h, s[:i])), key=len) for h, s, _ in labels}
    return {page: ("/".join([page[0], *node, "*"]), smooth([x for x in known if x[0] == page[0] and ends[(x[0], *x[1])] == node], usual(node)))
            for page, node in ends.items()}


def test_templates_equal_those_of_a_plain_search(spark):
    rng = random.Random(7)
    rules = (("block", "a.com/x/"), ("allow", "a.com/y/"), ("block", "b.com/x/n"), ("allow", "b.com/x/m"), ("allow", "c.com/"))
    pages = [(rng.choice(["a.com", "a.com", "b.com", "c.com", "d.com"]), [rng.choice("xyz"), *rng.choices("nmk", k=rng.randrange(3))]) for _ in range(600)]
    found = u.judge_urls(spark.createDataFrame([("http://" + "/".join([h, *s]),) for h, s in pages], "url string"), rules).collect()
    expected = plain_tree([(h, s, None if r.rule is None else r.verdict == "block") for (h, s), r in zip(pages, found) for r in [next(x for x in found if x.url == "http://" + "/".join([h, *s]))]])
    for r in found:
        template, blocked = expected[(r.host, *r.path.split("/")[1:])]
        assert r.template == template and abs(r.blocked - blocked) < 1e-9
    undecided = {(r.host, r.verdict) for r in found if r.rule is None}
    assert {("d.com", "allow"), ("d.com", "block")} <= undecided
