"""URL parts, listed rules and learnt rules."""

from itertools import combinations

from pyspark.sql import functions as F

from keyedflow.llm.urlrules import blocked_urls, host, judge_urls, learn_rules, listed_rule, path, url_tokens

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_parts_and_listed_rules(spark):
    cases = {
        "http://Blog.Example.NET/en/1?x=/de/#t": ("blog.example.net", "/en/1", "example.net/en/"),
        "https://example.net/En/1": ("example.net", "/En/1", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.network/en/": ("example.network", "/en/", None),
        "http://a.org?q=/fr/": ("a.org", "", None),
        "http://a.org/fr/x://b.net/": ("a.org", "/fr/x://b.net/", "org/fr/"),
        "http://net/": ("net", "/", "net/"),
        "net/en": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    got = urls.select("url", host("url").alias("host"), path("url").alias("path")).select(
        "*", listed_rule("host", "path", RULES).alias("rule")).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in got} == cases


def test_tokens(spark):
    row = spark.createDataFrame([("http://a.b/En/7-x?q=1&r#z",)], "url string").select(url_tokens("url")).first()[0]
    assert sorted(row) == ["host a", "host b", "path 7", "path en", "path x", "query q", "query r"]


def brute_force(labelled: dict[str, str], tokens: dict[str, set], min_urls: int, confidence: float) -> set[str]:
    """URLs that hold a combination of tokens which enough labelled URLs share and nearly all
    of those are blocked."""
    found = set()
    every = {c for url in labelled for n in range(1, len(tokens[url]) + 1) for c in combinations(sorted(tokens[url]), n)}
    for one in map(set, every):
        fits = [url for url in labelled if one <= tokens[url]]
        if len(fits) >= min_urls and sum(labelled[u] == "block" for u in fits) >= confidence * len(fits):
            found |= {url for url in tokens if one <= tokens[url]}
    return found


def test_learnt_rules_match_a_search_through_all_combinations(spark):
    # Made-up hosts: shops under "pills" are blocked except for their help pages.
    labelled = {f"http://{h}.pills/{p}/{i}": "allow" if p == "help" else "block"
                for h in ("a", "b") for p in ("buy", "help", "cart") for i in range(12)}
    labelled |= {f"http://{h}.books/{p}/{i}": "allow" for h in ("a", "b") for p in ("buy", "help") for i in range(12)}
    new = ["http://c.pills/buy/99", "http://c.pills/help/99", "http://c.books/cart/1", "http://x.y/z", "none"]
    rows = spark.createDataFrame([*labelled.items(), *labelled.items(), (None, "block"), ("http://a.pills/", None)],
                                 "url string, label string")
    urls = spark.createDataFrame([(u,) for u in [*labelled, *new, None]], "url string")
    tokens = {r.url: set(r.t) for r in urls.select("url", url_tokens("url").alias("t")).collect() if r.url is not None}
    rules = learn_rules(rows, min_support=0.1, min_confidence=0.9)
    got = {r.url for r in blocked_urls(urls, rules).collect()}
    assert got == brute_force(labelled, tokens, 20, 0.9)
    assert got & set(new) == {"http://c.pills/buy/99", "http://c.books/cart/1"}


def test_long_shared_paths_are_one_item(spark):
    deep = "/".join(f"d{i}" for i in range(60))
    rows = spark.range(100).select(F.concat(F.lit(f"http://h.x/{deep}/"), "id").alias("url"), F.lit("block").alias("label"))
    assert learn_rules(rows).count() == 1


def test_judged_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", 5), (1, "http://a.net/x", 5), (2, None, 6), (3, "http://a.org/fr/", 7)],
                                  "rule long, url string, bad long")
    got = judge_urls(pages, RULES).select("rule", "url", "bad", "judged.rule", "judged.verdict").collect()
    assert sorted(tuple(r) for r in got if r.url) == [
        (1, "http://a.net/x", 5, "net/", "block"), (1, "http://a.net/x", 5, "net/", "block"),
        (3, "http://a.org/fr/", 7, "org/fr/", "allow")]
    assert [tuple(r) for r in got if not r.url] == [(2, None, 6, None, "allow")]
    assert judge_urls(pages.limit(0), RULES).count() == 0
