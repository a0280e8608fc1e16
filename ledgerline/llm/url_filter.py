"""URL filters: host rules first, then trust spread over the links between hosts.

Allowed and blocked hosts seed two personalised PageRanks: trust flows along links from
allowed hosts, distrust flows against links from blocked hosts (who links to a bad host
is suspect). A host counts as blocked as far as its blocked pages outnumber its others, so a
rule on one path doesn't condemn the rest. One allowed and one blocked host start with the same
weight, however many there are of each, so the ranks can be compared. Pages without a rule are blocked when their host's
distrust exceeds its trust."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import read

# (verdict, host/path-prefix): a rule covers its host and all subdomains.
POLICY = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
DAMPING = 0.85
TOLERANCE = 1e-4        # ranks are settled when a pass changes them by less than this in total
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Text between the first `://` and the next `/`, `?` or `#`, A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, policy: Sequence[tuple[str, str]] = POLICY) -> Column:
    """Struct (rule, verdict) of the longest rule that covers the host and path, else NULL."""
    def pick(rest: Column, rule: tuple[str, str]) -> Column:
        verdict, text = rule
        site, slash, prefix = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + prefix)
        return F.when(fits, F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rest)

    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(pick, sorted(policy, key=lambda r: len(r[1])), none)


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (src, dst) between different hosts, from the anchors of all pages."""
    links = pages.select(url_host(F.col("url")).alias("src"),
                         F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("to"))
    return links.select("src", _lower(F.col("to")).alias("dst")).filter("src != '' and src != dst").distinct()


def host_reputation(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust per host: `host`, `trust`, `distrust`.

    `links` has src, dst; `seeds` has host and the weights `allow` and `block`, which are
    divided by the sum of both over all hosts. Both ranks run through the same joins: a link carries
    trust forwards and distrust backwards. Passes repeat until the ranks are settled; lineage
    is cut at each."""
    both = (links.select(F.lit("trust").alias("kind"), "src", "dst")
            .union(links.select(F.lit("distrust"), F.col("dst"), F.col("src"))))
    degree = both.groupBy("kind", "src").agg(F.count("*").alias("degree"))
    edges = both.join(degree, ["kind", "src"]).checkpoint()
    start = (seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("allow").cast("double"),
                                                         F.lit("distrust"), F.col("block").cast("double")))
                          .alias("kind", "weight")).filter("weight > 0"))
    start = start.select("kind", "host", (F.col("weight") / start.agg(F.sum("weight")).scalar()).alias("start")).checkpoint()
    rank = start.withColumnRenamed("start", "rank")
    if not edges.isEmpty():
        change = tolerance
        while change >= tolerance:
            passed = (edges.join(rank, (edges.kind == rank.kind) & (edges.src == rank.host))
                      .select(edges.kind, F.col("dst").alias("host"), (DAMPING * F.col("rank") / F.col("degree")).alias("part")))
            restart = start.select("kind", "host", ((1 - DAMPING) * F.col("start")).alias("part"))
            before = rank.select("kind", "host", F.lit(0.0).alias("part"), F.col("rank").alias("old"))
            rank = (passed.union(restart).withColumn("old", F.lit(0.0)).union(before).groupBy("kind", "host")
                    .agg(F.sum("part").alias("rank"), F.sum("old").alias("old")).checkpoint())
            change = rank.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0] or 0.0
    part = {k: F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")}
    return rank.groupBy("host").agg(part["trust"], part["distrust"])


def filter_urls(pages: DataFrame, policy: Sequence[tuple[str, str]] = POLICY) -> DataFrame:
    """Adds `host`, `path`, `rule`, `verdict`, `trust` and `distrust` to every page.

    Reads `url` and `html`. The longest fitting rule decides; without a rule the host's
    ranks do, and a host that neither rank reaches is allowed. Ties favour `allow`. NULL
    urls and urls without `://` have an empty host and path and are allowed; NULL html has
    no links. Repeated rows are judged alike; columns named like an added one are replaced."""
    fit = matching_rule(F.col("host"), F.col("path"), policy)
    judged = (pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
              .withColumn("_fit", fit))
    blocked = F.count_if(F.col("_fit.verdict") == "block")
    seeds = judged.groupBy("host").agg((F.count_if(F.col("_fit.verdict") == "allow") / F.count("*")).alias("allow"),
                                       (F.greatest(2 * blocked - F.count("*"), F.lit(0)) / F.count("*")).alias("block"))
    reputation = host_reputation(host_links(pages), seeds)
    known = [c for c in judged.columns if c not in ("rule", "verdict", "trust", "distrust")]
    ranked = judged.select(known).join(reputation, "host", "left").na.fill(0.0, ["trust", "distrust"])
    by_rank = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return (ranked.withColumn("rule", F.col("_fit.rule"))
            .withColumn("verdict", F.coalesce("_fit.verdict", by_rank)).drop("_fit"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every crawled page, with the rule or the ranks behind it."""
    return filter_urls(read(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")
