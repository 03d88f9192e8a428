"""Allowing and blocking urls, by rules and by what is known of their hosts.

Labelled pages give each host a number of good and bad outcomes.  A host with
few of them borrows from its registered domain, and that from its suffix:
beta-binomial priors, whose strength is estimated from how much the groups
differ, shrink each rate towards the one above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.sources.tables import kept


#: Suffixes of two labels under which anyone can register a name, by country.
SECOND_LEVEL = {
    "ac co gov ltd me net nhs org plc police sch": "uk",
    "asn com edu gov id net org": "au",
    "ac co geek gen govt iwi maori net org school": "nz",
    "ac ad co ed go gr lg ne or": "jp",
    "ac co go ne or pe re": "kr",
    "ac co edu firm gen gov ind net nic org res": "in",
    "ac co edu gov law net nom org school web": "za",
    "ac co gov k12 muni net org": "il",
    "ac co go in mi net or": "th",
    "ac co desa go mil my net or sch web": "id",
    "ac co go me mobi ne or sc": "ke tz ug",
    "ac co gv or": "at",
    "ac co ed fi go or sa": "cr",
    "adv art blog com edu eng gov ind inf jus leg mil net org tv": "br",
    "asso com gouv nom prm tm": "fr",
    "av bel com edu gen gov info k12 net org web": "tr",
    "com edu gob net org": "ar bo ec es gt hn mx ni pa pe py sv uy ve",
    "com edu gov idv net org": "bd bh cn co cy do eg gh gr hk jo kw lb lk ly mm mt my ng np om ph pk pl pt qa ro ru sa sg tw ua vn",
}
SUFFIX = "(?:" + "".join(f"(?:{'|'.join(names.split())})[.](?:{'|'.join(countries.split())})|" for names, countries in SECOND_LEVEL.items()) + "[^.:]+)"


def host_suffix(host: Column, labels: int = 0) -> Column:
    """Public suffix of ``host`` with up to ``labels`` labels before it, without a port; ``host`` itself if it has none."""
    found = F.regexp_extract(host, rf"(?:^|[.])((?:[^.:]+[.]){{0,{labels}}}{SUFFIX})[.]?(?::\d*)?$", 1)
    return F.when(found == "", host).otherwise(found)


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; null if none does.

    A rule is ``host/path``: it fits the host and its subdomains where the
    url's path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for name, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, start = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def prior_strength(groups: DataFrame, above: str) -> float:
    """Strength of the beta prior around ``above``, by the method of moments over ``n`` outcomes, ``good`` of them good."""
    spread = F.pow(F.col("good") - F.col("n") * F.col(above), 2)  # expected: n m (1-m) (1 + (n-1) / (strength+1))
    chance = F.col("n") * F.col(above) * (1 - F.col(above))
    found, base, extra = groups.agg(F.sum(spread), F.sum(chance), F.sum(chance * (F.col("n") - 1))).first()
    if not extra:
        return 10.0
    share = min(max((found - base) / extra, 0.001), 0.9)
    return 1 / share - 1


def host_reputation(outcomes: DataFrame, hosts: DataFrame, confidence: float = 1.64) -> DataFrame:
    """Expected rate of good pages per host of ``hosts``, with its bounds.

    ``outcomes`` has a row per labelled page: ``host`` and ``good`` (boolean).
    Hosts without outcomes get what their domain or suffix suggests.  Without
    any outcome, all rates are 1/2.  Columns: ``host``, ``n``, ``rate``,
    ``low``, ``high``, and ``overall``, the rate of all hosts together.
    """
    counted = outcomes.where("good IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("good").cast("int")).alias("good"))
    level = kept(hosts.select("host").distinct().join(counted, "host", "full").na.fill(0, ["n", "good"])
                 .withColumns({"domain": host_suffix(F.col("host"), 1), "suffix": host_suffix(F.col("host"))}))
    n, good = level.agg(F.sum("n"), F.sum("good")).first()
    overall = ((good or 0) + 1) / ((n or 0) + 2)
    level = level.withColumn("m", F.lit(overall))
    for group in ("suffix", "domain", "host"):
        groups = level.groupBy(group, "m").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        strength = prior_strength(groups, "m")
        a, b = F.col("good") + F.col("m") * strength, F.col("n") - F.col("good") + (1 - F.col("m")) * strength
        groups = groups.select(group, F.col("n").alias("group_n"), (a / (a + b)).alias("rate"),
                               F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1))).alias("error"))
        level = kept(level.drop("m", "error", "group_n").join(groups, group).withColumnRenamed("rate", "m"))
    return level.select("host", "n", F.col("m").alias("rate"), (F.col("m") - confidence * F.col("error")).alias("low"),
                        (F.col("m") + confidence * F.col("error")).alias("high"), F.lit(overall).alias("overall"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]], *, page_id: str = "page_id",
               url: str = "url", least_rate: float | None = None) -> DataFrame:
    """Verdict (``allow`` or ``block``) for each page's url.

    The longest fitting rule decides.  Without one, a host is blocked if even
    the upper bound of its expected rate of good pages is below
    ``least_rate``, by default half the rate of all hosts together.  One row per page: the id, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict``, ``rate``.  A null url, or one without a
    scheme, has an empty host and path, and its host's reputation is that of
    other such urls.  Rows that repeat an id are judged each.
    """
    located = pages.select(F.col(page_id).alias(page_id), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    known = host_reputation(outcomes, located)
    limit = F.col("overall") / 2 if least_rate is None else F.lit(least_rate)
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    return located.join(known, "host", "left").select(
        page_id, "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("high") < limit, "block").otherwise("allow")).alias("verdict"), "rate")
