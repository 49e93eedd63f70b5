"""Judge urls by rules, and by host reputation where no rule fits.

A page's outcome is read off its html: whether the text a reader sees is junk.
Outcomes are counted per host, registered domain and public suffix.  Each
level's bad share is shrunk towards the level above it by a beta-binomial
prior, whose strength is estimated from how far the level's shares scatter and
which is as uncertain as the level above.  A host with few pages thus speaks
for its domain, and one with many for itself.  A url is blocked when its host
has outcomes and the lower bound of its posterior exceeds the threshold.

Everything is a column expression, an aggregation or a join on the host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colisten.session import materialize

# Public suffixes of two labels; every other suffix is the last label alone.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br",
                      "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk", "net.au", "org.au", "org.uk")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: str, group: int) -> Column:
    """Host (1) or path (2) of a url; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest ``(rule, verdict)`` that fits ``host`` and ``path``, as a struct or null.

    A rule such as ``example.com/en/`` fits its host and all subdomains where
    the path starts with the rule's.
    """
    chosen = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(slash + path))
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, value) if chosen is None else chosen.when(fits, value)
    return F.lit(None).cast("struct<rule: string, verdict: string>") if chosen is None else chosen


def junk_page(html: str) -> Column:
    """Whether the visible text of ``html`` is junk; null where there is no html.

    Junk has under 50 words, mostly phrases of three words that occurred
    before, a symbol for every ten words, words of under 2 or over 20
    characters on average, or mostly upper-case words.
    """
    hidden = r"(?is)<(script|style|head|nav|header|footer|aside)\b.*?</\1\s*>|<!--.*?-->"
    seen = F.regexp_replace(F.regexp_replace(html, hidden, " "), r"<[/!a-zA-Z][^>]*>", " ")
    text = F.trim(F.regexp_replace(F.regexp_replace(seen, r"&#?\w+;", "_"), r"\s+", " "))

    def judge(page: Column) -> Column:
        text, words = page["text"], page["words"]
        n = F.size(words)
        letters = F.length(text) - n + 1
        symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
        shouted = F.size(F.filter(words, lambda w: (w == F.upper(w)) & (w != F.lower(w))))
        phrases = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.concat_ws(" ", F.slice(words, i, 3)))
        return (F.when(n < 50, True)
                .otherwise((10 * symbols > n) | (letters < 2 * n) | (letters > 20 * n) | (2 * shouted > n)
                           | (2 * F.size(F.array_distinct(phrases)) < n - 2)))

    # A lambda's variable is worked out once, however often it is used.
    texts = F.transform(F.array(text), lambda t: F.struct(t.alias("text"), F.split(t, " ").alias("words")))
    return F.when(F.trim(html) != "", F.transform(texts, judge)[0])


def _domain() -> tuple[Column, Column]:
    two = F.substring_index("host", ".", -2)
    long_suffix = two.isin(*TWO_LABEL_SUFFIXES)
    suffix = F.when(long_suffix, two).otherwise(F.substring_index("host", ".", -1))
    return suffix, F.when(long_suffix, F.substring_index("host", ".", -3)).otherwise(two)


def _strength(level: DataFrame) -> float:
    """Prior strength from the scatter of ``blocked`` of ``n`` around the expected ``mean``.

    One more group, all good or all bad, stands for those not seen yet, so a
    few groups that agree by chance never make a strong prior.
    """
    expected, n = F.col("n") * F.col("mean"), F.col("n")
    spread = F.col("mean") * (1 - F.col("mean"))
    seen, chance, scale, groups = level.agg(
        F.sum((F.col("blocked") - expected) ** 2), F.sum(n * spread), F.sum(n * (n - 1) * spread),
        F.count_if(n > 1)).first()
    overlap = max((seen - chance) / scale, 0) if scale else 0
    overlap = min((overlap * groups + 1) / (groups + 1), 0.999)
    return 1 / overlap - 1


def _posterior(level: DataFrame) -> tuple[Column, Column]:
    """Mean and variance of each row's bad share, given those of the level above it."""
    mean, variance = F.col("mean"), F.col("variance")
    spread = mean * (1 - mean)
    prior_variance = variance + (spread - variance) / (_strength(level) + 1)
    strength = spread / prior_variance - 1
    total = F.col("n") + strength
    updated = (F.col("blocked") + strength * mean) / total
    return updated, updated * (1 - updated) / (total + 1)


def reputations(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """``(host, n, blocked, mean, bound)`` for rows ``(host, n, blocked)``, one per host.

    ``n`` counts a host's pages with a known outcome and may be 0; ``blocked``
    counts the bad ones.  ``mean`` is the posterior bad share and ``bound`` its
    lower bound at ``z`` standard deviations, which is 0 for a host without
    outcomes of its own.
    """
    suffix, domain = _domain()
    hosts = outcomes.select("*", suffix.alias("suffix"), domain.alias("domain"))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    n, blocked = (x or 0 for x in suffixes.agg(F.sum("n"), F.sum("blocked")).first())
    overall = (blocked + 1) / (n + 2)
    above = suffixes.withColumns({"mean": F.lit(overall), "variance": F.lit(overall * (1 - overall) / (n + 3))})
    for level, key in ((domains, "suffix"), (hosts.drop("suffix"), "domain")):
        mean, variance = _posterior(above)
        above = level.join(above.select(key, mean.alias("mean"), variance.alias("variance")), key)
    mean, variance = _posterior(above)
    return above.select("host", "n", "blocked", mean.alias("mean"),
                        F.when(F.col("n") > 0, F.greatest(mean - z * F.sqrt(variance), F.lit(0.0)))
                        .otherwise(0.0).alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], threshold: float = 0.5,
               bad: Column | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bound)`` for every row of ``pages``.

    ``bad`` tells each page's outcome, which reputation learns from, and is null
    where it is unknown; without it no outcome is known.  The rules' verdicts
    are no outcomes, since they speak of paths and suffixes, not of hosts.
    Urls without a host are allowed.  Rows are judged one by one, so repeated
    rows and null ids each keep theirs; besides ``page_id`` and ``url`` only the
    columns of ``bad`` are read.
    """
    host = F.translate(url_part("url", 1), _UPPER, _LOWER).alias("host")
    parts = pages.select("page_id", host, url_part("url", 2).alias("path"))
    judged = parts.withColumn("by_rule", fitting_rule(rules))
    known = pages.select(host, (F.lit(None).cast("boolean") if bad is None else bad).alias("bad"))
    outcomes = known.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("blocked"))
    outcomes, _ = materialize(outcomes, "url-outcomes")
    bounds = reputations(outcomes).select("host", "bound")
    by_reputation = F.when((F.col("host") != "") & (F.col("bound") > threshold), "block").otherwise("allow")
    return (judged.join(bounds, "host", "left")
            .select("page_id", "host", "path", "by_rule.rule",
                    F.coalesce("by_rule.verdict", by_reputation).alias("verdict"), "bound"))
