from urllib.parse import urlsplit

from staylens.llm.url_filter import judge_urls

RULES = [("allow", "org/"), ("block", "bad.org/x/"), ("block", "bad.org/x/1"), ("block", "com/de/"), ("allow", "com/fr/")]


def rule_of(host, path):
    fits = [
        (len(r), len(r.split("/")[0]), a, r)
        for a, r in RULES
        if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])
    ]
    return max(fits)[2:] if fits else (None, None)


def test_parts_and_rules(spark):
    urls = ["http://A.Bad.org/x/17?q#f", "https://bad.org/x/2", "ftp://notbad.org/x/2", "http://bad.org", "http://bad.org/?/x/", "x.com/de/"]
    urls += ["http://ÉCOLE.com/de/É", "http://u:p@a.com:80/fr/#/de/", "http://com/de/1", None, "", "://", "http://a.com/FR/1\n2"]
    rows = [(i, u, "x", "y") for i, u in enumerate(urls)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string, template string"), RULES).collect()}
    assert len(got) == len(urls)
    for i, url, *_ in rows:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        action, rule = rule_of(host, path)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == (action or got[i].verdict)
    assert urlsplit(urls[0]).path == got[0].path


def test_templates_like_blocked_ones_are_rejected(spark):
    rules = [("block", f"shop.net/item/{d}") for d in range(1, 9)] + [("allow", "shop.net/help/"), ("allow", "news.net/a")]
    urls = [f"http://shop.net/item/{n}" for n in range(1000, 9999, 30)] + [f"http://shop.net/help/{n}" for n in range(300)]
    urls += [f"http://news.net/{w}/{n}" for w in ("a", "b") for n in range(50)]
    urls += [f"http://wide.net/{chr(97 + n % 26)}{chr(97 + n // 26)}/x" for n in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = judge_urls(pages, rules).collect()
    judged = {(r.host, r.template, r.verdict) for r in got if r.rule is None}
    assert judged == {("shop.net", "/item/*", "block"), ("news.net", "/b/*", "allow"), ("wide.net", "/*/x", "allow")}
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_only_labelled_templates_are_rejected(spark):
    rules = [("block", "a.com/de/"), ("block", "a.com/x/p/1"), ("allow", "a.com/x/q/1"), ("allow", "a.com/fr/")]
    rules += [("block", f"b.com/{w}/{d}") for w in ("k", "l", "m") for d in range(1, 9)] + [("allow", "b.com/n/1")]
    urls = [f"http://a.com/{w}/{n}" for w in ("de", "en") for n in range(60)]
    urls += [f"http://a.com/x/{w}/{d}{n}" for w in "pqr" for d in (1, 2) for n in range(30)]
    # Eight labelled URLs are too few on their own, but three alike siblings have 24.
    urls += [f"http://b.com/{w}/{n}" for w in "klmn" for n in range(1, 10)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    judged = {(r.host, r.template, r.verdict) for r in judge_urls(pages, rules).collect() if r.rule is None}
    blocked = {("a.com", "/x/p/*"), ("b.com", "/k/*"), ("b.com", "/l/*"), ("b.com", "/m/*")}
    allowed = {("a.com", "/en/*"), ("a.com", "/x/q/*"), ("a.com", "/x/r/*"), ("b.com", "/n/*")}
    assert judged == {(*t, "block") for t in blocked} | {(*t, "allow") for t in allowed}


def test_crowded_branches_leave_their_neighbours_alone(spark):
    names = [f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    urls = [f"http://a.com/user/{w}/{v}" for w in names for v in (w + "x", w + "y")] + ["http://a.com/help/me/now"]
    urls.append("http://a.com/" + "/".join("abcdefghijklmnop"))
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), []).collect()
    assert {r.template for r in got} == {"/user/*/*", "/help/me/now", "/" + "/".join("abcdefghijklmnop")}
