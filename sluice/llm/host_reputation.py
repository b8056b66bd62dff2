"""Judge pages by address: fixed rules first, then the reputation of their host.

A host's reputation is the share of its labelled pages that were bad, shrunk
towards its registered domain's, which is shrunk towards its suffix's, which is
shrunk towards the overall share. Each prior is a beta distribution whose
strength comes from how much the shares at that level differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two labels under which anyone can register a name.
DOUBLE_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")
STRONGEST, WEAKEST = 10_000.0, 1.0


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits: its host or a subdomain of it, and a path that starts so."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        below = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(below & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def prior_strength(groups: DataFrame) -> float:
    """How many labelled pages a level's prior weighs, from the spread of its groups' shares (``bad`` of ``n``).

    The intraclass correlation ``r`` of a one-way analysis of variance gives
    ``1 / r - 1``: large when all groups have the same share.
    """
    share = F.col("bad") / F.col("n")
    row = groups.where("n > 0").agg(
        F.count("*").alias("k"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("n2"),
        F.sum("bad").alias("bad"),
        F.sum(F.col("bad") * share).alias("between"),
    ).first()
    if row.k < 2 or row.n == row.k:
        return STRONGEST
    between = (row.between - row.bad**2 / row.n) / (row.k - 1)
    within = (row.bad - row.between) / (row.n - row.k)
    size = (row.n - row.n2 / row.n) / (row.k - 1)
    total = between + (size - 1) * within
    correlation = (between - within) / total if total > 0 else 0
    return min(STRONGEST, max(WEAKEST, 1 / correlation - 1)) if correlation > 0 else STRONGEST


def host_reputations(outcomes: DataFrame, sureness: float = 1.64) -> DataFrame:
    """Posterior share of bad pages of every host in ``outcomes`` (``host``; ``bad``: 0, 1 or null for unlabelled).

    Returns ``host``, ``labelled``, ``bad_share`` and ``least_bad_share``, a
    lower bound ``sureness`` standard deviations below it.
    """
    name = F.regexp_replace("host", r":\d*$", "")
    double = "|".join(s.replace(".", r"\.") for s in DOUBLE_SUFFIXES)
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", F.regexp_extract(name, rf"(?s)((?:[^.]*\.)?(?:{double}|[^.]*))$", 1))
        .withColumn("suffix", F.regexp_extract(name, rf"(?s)(?:^|\.)({double}|[^.]*)$", 1))
    )
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    overall = ((total.bad or 0) + 0.5) / ((total.n or 0) + 1)
    level = lambda groups, prior: (F.col("bad") + prior * F.lit(s := prior_strength(groups))) / (F.col("n") + s)
    suffixes = suffixes.select("suffix", level(suffixes, F.lit(overall)).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("domain", "suffix", level(domains, F.col("suffix_share")).alias("domain_share"))
    strength = prior_strength(hosts)
    share = (F.col("bad") + strength * F.col("domain_share")) / (F.col("n") + strength)
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + strength + 1))
    return (
        hosts.join(domains, ["domain", "suffix"])
        .withColumn("bad_share", share)
        .select("host", F.col("n").alias("labelled"), "bad_share", (F.col("bad_share") - sureness * deviation).alias("least_bad_share"))
    )


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], row_id: str = "page_id", url: str = "url", most_bad: float = 0.5
) -> DataFrame:
    """Allow or block every page by its address.

    ``outcomes`` has ``row_id`` and ``bad`` (0 or 1) of labelled pages; null
    ids and values count for nothing, and an id that repeats counts as bad if
    any of its rows is. ``rules`` maps ``host/path`` to ``allow`` or ``block``;
    the longest that fits decides. Otherwise a page is blocked if its host's
    share of bad pages surely exceeds ``most_bad``. Returns ``row_id``,
    ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``, one row per row
    of ``pages``. Addresses that are null or have no ``://`` have an empty host
    and path, and share one reputation.
    """
    addresses = pages.select(
        row_id, url_host(F.col(url).cast("string")).alias("host"), url_path(F.col(url).cast("string")).alias("path")
    )
    labels = outcomes.where(F.col(row_id).isNotNull()).groupBy(row_id).agg(F.max("bad").cast("long").alias("bad"))
    reputations = host_reputations(addresses.join(labels, row_id, "left").select("host", "bad"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    named = F.coalesce(*(F.when(F.col("rule") == k, F.lit(v)) for k, v in rules.items()), F.lit(None).cast("string"))
    earned = F.when(F.col("least_bad_share") > most_bad, "block").otherwise("allow")
    return (
        addresses.join(reputations, "host", "left")
        .withColumn("rule", rule)
        .select(row_id, "host", "path", "rule", F.coalesce(named, earned).alias("verdict"), "bad_share")
    )
