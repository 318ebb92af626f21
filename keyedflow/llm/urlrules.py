"""URL filters: a list of host and path rules, and rules learnt from labelled URLs.

A listed rule such as ``example.com/de/`` fits its host, all subdomains and every
path that begins like its own; the longest one that fits decides.

What no listed rule decides is judged by association.  A URL's host labels, path
words and query names are its tokens.  FP-growth finds the token combinations that
occur in enough labelled URLs, and those that nearly always come with the label
``block`` become rules.  Each is filed under its rarest token in an inverted index,
so a URL meets only rules that share a token with it, and then needs all of theirs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import prepare, small

MIN_SUPPORT = 0.002
MIN_URLS = 20
MIN_CONFIDENCE = 0.8
BLOCK, ALLOW = "block", "allow"
_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
_QUERY = r"(?s)^.*?://[^?#]*\?([^#]*)"


def _part(url: str | Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z made
    small; empty for null and for texts without ``://``."""
    return F.translate(_part(url, _HOST), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return _part(url, _PATH)


def listed_rule(host: str | Column, path: str | Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (written ``host/path``) that fits, or null."""
    host, path = (F.col(c) if isinstance(c, str) else c for c in (host, path))
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: str | Column) -> Column:
    """The different tokens of a URL: ``host x``, ``path x`` and ``query x``, in no fixed order."""
    def named(kind: str, words: Column) -> Column:
        return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(f"{kind} "), w))

    return F.array_distinct(F.concat(
        named("host", F.split(host(url), r"\.")), named("path", F.split(F.lower(path(url)), r"[^\p{L}\p{Nd}]+")),
        named("query", F.split(F.regexp_replace(_part(url, _QUERY), r"=[^&]*", ""), "&"))))


def learn_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
                min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mean ``block``: (tokens, anchor, support, confidence).

    ``labelled`` has (url, label).  A combination must occur in a share of at least
    ``min_support`` of the URLs, and in ``MIN_URLS`` of them, and a share of
    ``min_confidence`` of those must be blocked.  Copies of a URL count once; null URLs and labels don't count.  Tokens
    that never occur without each other are mined as one, so a long path shared by
    many URLs is one item, not a combination of many.  Without labels there are no rules.
    """
    prepare(labelled.sparkSession)
    urls = labelled.select("url", "label").dropna().distinct().withColumn("tokens", url_tokens("url")).checkpoint()
    least = max(min_support * (number := urls.count()), MIN_URLS)
    each = urls.select("url", "label", F.explode("tokens").alias("token"))
    # At most (tokens per URL / min_support) tokens are frequent, whatever the number of URLs.
    frequent = (each.groupBy("token").agg(F.count("*").alias("urls"), F.bit_xor(F.xxhash64("url", "label")).alias("where"))
                .where(F.col("urls") >= least).groupBy("urls", "where")
                .agg(F.sort_array(F.collect_list("token")).alias("together"))
                .select("urls", "together", F.col("together")[0].alias("item")).checkpoint())
    items = (each.join(small(frequent.select("item")), F.col("token") == F.col("item"))
             .groupBy("url", "label").agg(F.collect_list("item").alias("items")))
    baskets = items.select(F.concat("items", F.array(F.concat(F.lit("label "), "label"))).alias("items")).checkpoint()
    if number < least or baskets.isEmpty():
        return labelled.sparkSession.createDataFrame(
            [], "tokens array<string>, anchor string, support double, confidence double")
    found = FPGrowth(minSupport=least / number, minConfidence=min_confidence).fit(baskets).associationRules
    blocking = (found.where(F.col("consequent")[0] == f"label {BLOCK}")
                .select(F.monotonically_increasing_id().alias("rule"), "antecedent", "support", "confidence").checkpoint())
    return (blocking.withColumn("one", F.explode("antecedent")).join(small(frequent), F.col("one") == F.col("item"))
            .groupBy("rule", "support", "confidence")
            .agg(F.flatten(F.collect_list("together")).alias("tokens"), F.min_by("item", "urls").alias("anchor"))
            .select("tokens", "anchor", "support", "confidence"))


def blocked_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The different values of ``url`` that hold all tokens of one of the ``rules``."""
    different = urls.select("url").distinct().withColumn("all", url_tokens("url"))
    index = small(rules.select("anchor", "tokens").checkpoint())
    return (different.withColumn("token", F.explode("all")).join(index, F.col("token") == F.col("anchor"))
            .where(F.size(F.array_except("tokens", "all")) == 0).select("url").distinct())


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url: str = "url",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``pages`` with a struct ``judged``: ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``.  Their verdicts are the
    labels from which rules for the other URLs are learnt.  URLs that no rule lists
    count as allowed there: what most of them share is no sign of a blocked one.  A null
    URL and one without ``://`` has an empty host and path, and is allowed.  Repeated
    rows are judged alike; an empty table gives an empty result; other columns stay.
    """
    prepare(pages.sparkSession)
    kept = pages.select(F.struct(*pages.columns).alias("row"), F.col(url).alias("url"))
    parts = kept.select("row", "url", host("url").alias("host"), path("url").alias("path"))
    listed = parts.withColumn("rule", listed_rule("host", "path", rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    listed = listed.withColumn("label", verdict)
    learnt = learn_rules(listed.select("url", F.coalesce("label", F.lit(ALLOW)).alias("label")), min_support, min_confidence)
    blocked = blocked_urls(listed.where("label IS NULL"), learnt).select(F.col("url").alias("bad"))
    judged = listed.join(blocked, F.col("url") == F.col("bad"), "left")
    verdict = F.coalesce("label", F.when(F.col("bad").isNotNull(), F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return judged.select("row.*", F.struct("host", "path", "rule", verdict.alias("verdict")).alias("judged"))
