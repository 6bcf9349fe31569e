"""Filters web pages by their url: fixed rules first, then the reputation of the host.

Reputation is learned from pages whose outcome (bad or not) is known.  Few labelled pages say
little about a host, so its rate of bad pages is drawn towards that of its registered domain,
the domain's towards its suffix's, and the suffix's towards the rate of all pages.  Each level
has a beta prior whose weight comes from how much that level's members really differ.  A host
is blocked when even the lower bound of its posterior rate is above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm.texts import quoted

#: Suffixes of two labels under which the public registers names.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.nz", "co.jp", "co.in", "com.br", "com.mx", "co.za")
_LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits the url, or null.

    A rule fits its host and all subdomains, where the url's path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_owners(hosts: DataFrame) -> DataFrame:
    last_two = F.substring_index("host", ".", -2)
    long_suffix = last_two.isin(*TWO_LABEL_SUFFIXES)
    return hosts.withColumns({
        "suffix": F.when(long_suffix, last_two).otherwise(F.substring_index("host", ".", -1)),
        "domain": F.when(long_suffix, F.substring_index("host", ".", -3)).otherwise(last_two),
    })


def _prior_weight(members: DataFrame) -> DataFrame:
    """One row: the weight of the prior ``mean`` in pages, by the method of moments.

    If members differed from their owners by chance alone, the squared deviations would sum
    to the binomial variance; what is above that gives the correlation within a member.
    """
    m = F.col("mean") * (1 - F.col("mean"))
    n = F.col("n")
    known = members.where("n > 0")
    s = known.agg(
        F.sum((F.col("bad") - n * F.col("mean")) ** 2 / n).alias("seen"), F.sum(m).alias("chance"), F.sum(m * (n - 1)).alias("extra"))
    shared = F.greatest(F.lit(0.001), F.least(F.lit(0.5), F.coalesce((F.col("seen") - F.col("chance")) / F.nullif(F.col("extra"), F.lit(0.0)), F.lit(0.1))))
    return s.select((1 / shared - 1).alias("weight"))


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """Posterior rate of bad pages by host: ``host``, ``n``, ``bad``, ``mean``, ``least``.

    ``outcomes`` has one row per page: ``host`` and ``bad`` (boolean, null if unknown).  Pages
    are counted per host before anything else.  A host without labelled pages gets what its
    domain suggests; ``least`` is the mean less ``z`` posterior standard deviations.
    """
    hosts = _with_owners(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count(F.when(F.col("bad"), 1)).alias("bad"))).checkpoint()
    totals = hosts.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("mean"))
    above, key = totals, None
    for level in _LEVELS:
        members = hosts.groupBy(*_LEVELS[:_LEVELS.index(level) + 1]).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        members = members.join(above, key) if key else members.crossJoin(above)
        alpha = F.col("weight") * F.col("mean") + F.col("bad")
        size = F.col("weight") + F.col("n")
        rated = members.crossJoin(_prior_weight(members)).withColumns({"mean": alpha / size, "size": size})
        key = list(_LEVELS[:_LEVELS.index(level) + 1])
        above = rated.select(*key, "mean")
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("size") + 1))
    return rated.select("host", "n", "bad", "mean", F.greatest(F.lit(0.0), F.col("mean") - z * spread).alias("least"))


def judge_urls(
    pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url", bad: str = "bad", max_bad: float = 0.5,
) -> DataFrame:
    """A verdict (``allow`` or ``block``) for every page: the longest fitting rule's, else its host's.

    Returns ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``least``, the lower bound of
    the host's rate of bad pages.  A url that is null or has no ``://`` has an empty host, which
    is rated like any other.  ``bad`` is the known outcome of a page, null if there is none.
    """
    judged = pages.select(F.col(quoted(key)), url_host(F.col(quoted(url))).alias("host"), url_path(F.col(quoted(url))).alias("path"), F.col(quoted(bad)).alias("bad"))
    rated = judged.join(host_reputation(judged).select("host", "least"), "host")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None)
    by_host = F.when(F.col("least") > max_bad, "block").otherwise("allow")
    return rated.withColumn("rule", rule).select(key, "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "least")
