"""URL filter: explicit rules, then the reputation of the host.

Labelled pages give every host a count of good and bad outcomes.  Counts are
shrunk through beta-binomial priors: the whole corpus is the prior of a suffix,
the suffix of a registered domain, the domain of a host.  How strongly a level
leans on its prior is estimated from how much its members really differ.  A
host is blocked when the lower bound of its posterior is under ``LEAST_GOOD``.

Defined cases: a null url, or one without ``://``, has an empty host and path
and is judged by the prior; unlabelled hosts get their domain's estimate; with
no labels at all the prior is even, and everything is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.workspace import materialize

LEVELS = ("suffix", "domain", "host")
LEAST_GOOD = 0.5
DEVIATIONS = 1.64
#: Countries under which sites register a third label, and the second labels they do it under.
SHARED = {
    "ac co gov ltd me net nhs org plc police sch": "uk",
    "asn com edu gov id net org": "au",
    "ac ad co ed go gr lg ne or": "jp",
    "ac co geek gen govt iwi kiwi maori net org school": "nz",
    "ac co edu gov law net nom org school web": "za",
    "ac co edu firm gen gov ind net nic org res": "in",
    "ac co go ne or pe re": "kr",
    "ac co gov k12 muni net org": "il",
    "ac co go in mi net or": "th",
    "ac co desa go my net or sch web": "id",
    "ac co go info me mobi ne or sc": "ke",
    "ac co go ne or": "tz ug",
    "ac com edu gov net org": "cn",
    "adv art blog com eco edu eng gov ind inf jus leg med mil net org": "br",
    "av bel biz com dr edu gen gov info k12 name net org pol tel web": "tr",
    "com edu gob net org": "ar bo ec gt mx pe sv uy ve",
    "com edu gov idv net org": "hk tw",
    "com edu gov net org": "bd bh co cy eg gh kw lb mt my ng np om ph pk pl pt py qa ro sa sg ua vn",
}
SUFFIXES = sorted({f"{second}.{country}" for seconds, countries in SHARED.items() for second in seconds.split() for country in countries.split()})


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, written host/path, that fits the host or a parent of it and the start of the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_levels(pages: DataFrame) -> DataFrame:
    """Add the public suffix of ``host``, one label or two, and the registered domain, which has one label more."""
    last = lambda n: F.substring_index("host", ".", -n)
    shared = last(2).isin(SUFFIXES)
    return pages.withColumn("domain", F.when(shared, last(3)).otherwise(last(2))).withColumn("suffix", F.when(shared, last(2)).otherwise(last(1)))


def reputations(outcomes: DataFrame) -> DataFrame:
    """(level, name, mean, strength) from rows of (host, good boolean).

    ``mean`` is the posterior share of good pages, ``strength`` the number of
    pages, real and prior, behind it.  The prior's strength s comes from the
    spread of the members: their shares vary by m(1-m)(1 + (n-1)/(s+1))/n.
    """
    spark = outcomes.sparkSession
    hosts = with_levels(outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good")))
    n, good = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    parent = spark.createDataFrame([("all", "", (good + 1) / (n + 2), float(n))], "level string, name string, mean double, strength double")
    levels, up = [parent], F.lit("")
    for level in LEVELS:
        counts = hosts.groupBy(F.col(level).alias("name"), up.alias("parent")).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        members = counts.join(parent.select(F.col("name").alias("parent"), F.col("mean").alias("prior")), "parent")
        even = F.col("prior") * (1 - F.col("prior"))
        spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), F.lit(2.0)))
        excess = members.agg(F.try_divide(spread - F.sum(even), F.sum(even * (F.col("n") - 1)))).first()[0]
        lean = 1 / min(max(excess or 0.0, 0.001), 0.5)  # priors worth 2 to 1000 pages
        strength = F.col("n") + lean
        parent = members.select(F.lit(level).alias("level"), "name", ((F.col("good") + lean * F.col("prior")) / strength).alias("mean"), strength.alias("strength"))
        levels.append(parent)
        up = F.col(level)
    found = levels[0]
    for more in levels[1:]:
        found = found.union(more)
    return found


def judge(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``good_share``, ``good_bound`` and ``reputable`` from the closest known level of each page's host."""
    known = materialize(known, "reputations")
    hosts = with_levels(pages.select("host").distinct())
    for level in LEVELS:
        own = known.where(F.col("level") == level).select(F.col("name").alias(level), F.struct("mean", "strength").alias(f"of_{level}"))
        hosts = hosts.join(own, level, "left")
    whole = known.where("level = 'all'").select("mean", "strength").first()
    closest = F.coalesce("of_host", "of_domain", "of_suffix", F.struct(F.lit(whole["mean"]).alias("mean"), F.lit(whole["strength"]).alias("strength")))
    sure = F.sqrt(closest["mean"] * (1 - closest["mean"]) / (closest["strength"] + 1))
    bound = F.greatest(closest["mean"] - DEVIATIONS * sure, F.lit(0.0))
    judged = hosts.select(F.col("host").alias("_host"), closest["mean"].alias("good_share"), bound.alias("good_bound"))
    judged = materialize(judged, "host-verdicts")
    return pages.join(judged, pages["host"] == judged["_host"]).withColumn("reputable", F.lit(whole["strength"] == 0) | (F.col("good_bound") >= LEAST_GOOD)).drop("_host")
