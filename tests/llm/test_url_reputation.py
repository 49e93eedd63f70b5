"""Rule matching against plain Python, and shrinkage on made-up hosts."""

from colisten.llm.queries import URL_RULES
from colisten.llm.url_reputation import judge_urls, junk_page, reputations

URLS = [None, "", "no scheme.com/x", "http://A.Example.COM/en/1?q=1", "https://www.example.com/en/", "https://x.net/es/a",
        "https://net/fr/", "http://example.com", "http://example.com?x=/en/", "http://notexample.com/en/9#z",
        "http://a.www.example.com/en/b", "x://y://z.com/a", "http://É.org/ß", "http://x.org/es/", "http://fr.net/frx"]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    tail = rest[cut:]
    path = tail[:min([tail.index(c) for c in "?#" if c in tail] or [len(tail)])]
    best = None
    for rule, verdict in URL_RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            best = max(best or (0, "", ""), (len(rule), rule, verdict))
    return host, path, best and best[1], best and best[2]


def test_rules_match_plain_python(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)] + [(None, URLS[3])], "page_id long, url string")
    rows = judge_urls(pages, URL_RULES).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        host, path, rule, verdict = plain(URLS[3 if r["page_id"] is None else r["page_id"]])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_small_hosts_follow_their_domain(spark):
    hosts = [(f"h{i}.bad.org", 40, 38) for i in range(5)] + [(f"h{i}.good.org", 40, 1) for i in range(5)]
    hosts += [("new.bad.org", 0, 0), ("new.good.org", 0, 0), ("fine.bad.org", 60, 0), ("a.co.uk", 1, 1), ("", 0, 0)]
    got = {r["host"]: r for r in reputations(spark.createDataFrame(hosts, "host string, n long, blocked long")).collect()}
    assert len(got) == len(hosts)
    assert got["new.bad.org"]["mean"] > 0.6 > 0.2 > got["new.good.org"]["mean"]
    assert got["fine.bad.org"]["mean"] < 0.2
    assert all(r["bound"] <= r["mean"] for r in got.values())


def test_hosts_are_judged_by_their_pages(spark):
    # Pages made up for the test: readable ones, and junk of one phrase or of symbols.
    fine = "<p>" + " ".join(f"word{i}" for i in range(80)) + "</p><script>" + "x | " * 99 + "</script>"
    junk = ["<p>" + "buy this now " * 40 + "</p>", "<p>" + " | ".join(f"w{i}" for i in range(80)) + "</p>"]
    rows = [(f"http://good.fine{i % 9}.org/{i}", fine) for i in range(90)]
    rows += [(f"http://www.junk.org/{i}", junk[i % 2]) for i in range(40)]
    rows += [(f"http://a.net/es/{i}", fine) for i in range(40)] + [("http://a.net/1", fine)]
    rows += [("http://new.org/", None), ("http://new.junk.org/", " "), ("http://new.info/", None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = judge_urls(pages, URL_RULES, bad=junk_page("html")).collect()
    assert {r["host"] for r in got if r["verdict"] == "block" and r["rule"] is None} == {"www.junk.org"}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).collect() == []
