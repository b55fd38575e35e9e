"""Judging URLs by curated rules and, where none applies, by the reputation of their host.

Some pages have a known outcome, good or bad. A host with few of them tells
little, so its rate of good pages is shrunk towards that of its registered
domain, which is shrunk towards that of its suffix, and that towards the rate
of all pages. Each level's rate is the mean of a beta distribution that the
level above provides as the prior. How much a prior counts is estimated from
the outcomes themselves: the less the groups of a level differ from what is
above them, the more. A URL is blocked if even the upper bound of its host's
rate is below a threshold, so hosts that little is known of stay allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.texts import saved

#: (verdict, host and beginning of the path). A rule covers its host with all subdomains; the longest one counts.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Below a country's code, these are suffixes of their own: a domain is registered in front of ``co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")

#: Hosts are blocked if their rate of good pages is below this, by this many standard deviations.
LEAST_GOOD = 0.5
DEVIATIONS = 2.0

#: A key is common if it has at least one in so many rows. There are no more common keys than that.
COMMON = 1000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as (verdict, rule), or NULL."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def domain_of(host: Column) -> Column:
    """The registered domain of a host; the host itself if it is an address or has no dot."""
    name = F.regexp_replace(host, r"^.*@|:\d*$", "")
    own_suffix = name.rlike(rf"\.(?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}$")
    short, long = F.substring_index(name, ".", -2), F.substring_index(name, ".", -3)
    return F.when(_is_address(name), name).when(own_suffix, long).otherwise(short)


def suffix_of(domain: Column) -> Column:
    """What follows the first dot of a registered domain, or nothing."""
    return F.when(_is_address(domain), F.lit("")).otherwise(F.regexp_replace(domain, r"^[^.]*\.?", ""))


def _is_address(name: Column) -> Column:
    return name.rlike(r"^[\d.]+$|^\[")


def with_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``facts`` has for their key, however many rows a key has.

    ``facts`` has one row per key and counts its rows in ``rows``. Common keys
    are few by definition, so they are sent to the rows; only rows with
    another key move to meet their facts.
    """
    total = facts.agg(F.sum("rows")).first()[0] or 0
    common, rest = facts.where(F.col("rows") * COMMON >= total).drop("rows"), facts.where(F.col("rows") * COMMON < total).drop("rows")
    near = rows.join(F.broadcast(common), key)
    return near.unionByName(rows.join(F.broadcast(common.select(key)), key, "left_anti").join(rest, key))


def prior_weight(groups: DataFrame) -> float:
    """How many outcomes the prior of a level is worth, from the spread of its groups (seen, good, prior).

    Under a beta prior, counts vary more than single draws from the prior's
    rate would: the surplus is compared with the greatest one possible.
    """
    rate, n = F.col("prior"), F.col("seen").cast("double")
    plain = n * rate * (1 - rate)
    surplus, possible = groups.agg(F.sum((F.col("good") - n * rate) ** 2 - plain), F.sum(plain * (n - 1))).first()
    alike = min(max((surplus or 0.0) / possible, 0.001), 0.999) if possible else 0.5
    return 1 / alike - 1


def shrunk(groups: DataFrame, weight: float) -> Column:
    """The mean of each group's rate after its outcomes."""
    return (F.col("good") + weight * F.col("prior")) / (F.col("seen") + weight)


def reputation(hosts: DataFrame) -> DataFrame:
    """(host, rows, rate, bound) of hosts (host, rows, seen, good): the rate of good pages and its upper bound.

    ``seen`` counts the pages with a known outcome, ``good`` the good ones.
    """
    hosts = hosts.withColumn("domain", domain_of(F.col("host")))
    sums = [F.count("*").alias("rows"), F.sum("seen").alias("seen"), F.sum("good").alias("good")]
    domains = saved(hosts.groupBy("domain").agg(*sums).withColumn("suffix", suffix_of(F.col("domain"))), "domains")
    suffixes = saved(domains.groupBy("suffix").agg(*sums), "suffixes")
    seen, good = suffixes.agg(F.sum("seen"), F.sum("good")).first()
    level = suffixes.withColumn("prior", F.lit(((good or 0) + 1) / ((seen or 0) + 2)))
    for groups, key in ((domains, "suffix"), (hosts, "domain")):
        above = level.select(key, "rows", shrunk(level, prior_weight(level)).alias("prior"))
        level = saved(with_facts(groups, above, key), "reputation")
    weight = prior_weight(level)
    rate = shrunk(level, weight)
    deviation = F.sqrt(rate * (1 - rate) / (F.col("seen") + weight + 1))
    return level.select("host", "rows", rate.alias("rate"), (rate + DEVIATIONS * deviation).alias("bound"))


def judge(pages: DataFrame, outcomes: DataFrame | None = None, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, rate, bound) for every row of ``pages``.

    ``outcomes`` (url, good) are pages known to be good or not. Without them,
    the pages that a rule decides are taken as known: what the rules say of
    some pages of a host then tells about its others. A URL that is NULL or
    has no ``://`` has an empty host, whose rate is that of all pages where
    nothing else is known. Repeated rows stay.
    """
    def parsed(url: Column) -> list[Column]:
        return [host_of(url).alias("host"), path_of(url).alias("path")]

    url = F.col("url").cast("string")
    rows = pages.select("page_id", *parsed(url)).withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    known = F.col("found").isNotNull()
    hosts = rows.groupBy("host").agg(
        F.count("*").alias("rows"), F.count_if(known).alias("seen"), F.count_if(known & (F.col("found.verdict") == "allow")).alias("good")
    )
    if outcomes is not None:
        told = outcomes.where("good is not null").groupBy(host_of(F.col("url")).alias("host")).agg(
            F.count("*").alias("seen"), F.count_if(F.col("good").cast("boolean")).alias("good")
        )
        counts = [hosts.select("host", "rows", F.lit(0).alias("seen"), F.lit(0).alias("good")), told.select("host", F.lit(0).alias("rows"), "seen", "good")]
        hosts = reduce(DataFrame.union, counts).groupBy("host").agg(*[F.sum(c).alias(c) for c in ("rows", "seen", "good")])
    judged = with_facts(rows, saved(reputation(saved(hosts, "hosts")), "host-rates"), "host")
    method = F.when(F.col("bound") < LEAST_GOOD, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", method).alias("verdict"), "rate", "bound"
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the ``pages`` table."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
