"""URL filtering by host rules and by trust spread over the link graph.

Rules name hosts and path beginnings to allow or block. Urls that no rule
covers are judged by their host's neighbourhood in the link graph. Each host
starts with the shares of its pages that the rules allow, block and say
nothing about. What is allowed spreads as trust and follows links forward:
good hosts tend to link to good ones. What is blocked spreads as distrust and
follows links backward: those who link to bad hosts are suspect. Both are
personalised PageRanks, computed side by side as joins over host edges. Pages
without a rule stay with their host as a counterweight, so one blocked page
doesn't condemn a large host. A host is blocked if distrust outweighs the rest.

Edges are the links between hosts found in the pages, and a link in each
direction between a host and the domain above it.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.session import materialize
from wayfare.sources.tables import table_path

# Host, beginning of the path, and what happens to the urls below them.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DAMPING = 0.85
_CHECKPOINT_EVERY = 5
# A host with more than one in this many pages is large, so there are never more large hosts than this.
_LARGE_HOSTS = 1000


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest rule for a url, or null.

    A rule covers its host and all subdomains, where the path begins with the
    rule's.
    """
    found = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(covers, F.struct(F.lit(name + start).alias("rule"),
                                        F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``(source, target)`` for every pair of different hosts that a link joins."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), 1)
    links = pages.select(url_host(F.col("url")).alias("source"),
                         F.explode(F.array_distinct(targets)).alias("target"))
    links = links.select("source", _lower(F.col("target")).alias("target")).distinct()
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct()
    above = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    domains = hosts.select("host", above.alias("domain")).where("domain != ''")
    return (links.union(domains).union(domains.select("domain", "host"))
            .where("source != '' and target != '' and source != target").distinct())


def spread_trust(edges: DataFrame, seeds: DataFrame, rounds: int = 15) -> DataFrame:
    """``(host, trust, distrust)`` after ``rounds`` steps from the seeds.

    ``seeds`` holds ``host``, ``kind`` and ``weight``, with one row per host
    and kind. The kind ``allow`` spreads along the links as trust, and
    ``block`` against them as distrust.
    """
    start = materialize(seeds.select("kind", "host", F.col("weight").cast("double").alias("rank")))
    steps = (edges.select(F.lit("allow").alias("kind"), F.col("source").alias("host"),
                          F.col("target").alias("next"))
             .union(edges.select(F.lit("block"), "target", "source")))
    fan = steps.groupBy("kind", "host").agg(F.count("*").alias("fan"))
    steps = materialize(steps.join(fan, ["kind", "host"]))
    ranks = start
    for n in range(1, rounds + 1):
        moved = (ranks.join(steps, ["kind", "host"])
                 .select("kind", F.col("next").alias("host"), (DAMPING * F.col("rank") / F.col("fan")).alias("rank")))
        ranks = (moved.union(start.select("kind", "host", (1 - DAMPING) * F.col("rank")))
                 .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        if n % _CHECKPOINT_EVERY == 0:
            ranks = materialize(ranks)

    def of(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))

    return ranks.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               max_distrust: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, distrust)`` for every row of ``pages``.

    The longest matching rule decides. Without one, the url is blocked if
    distrust makes up more than ``max_distrust`` of its host's trust, distrust and
    pages without a rule.
    A null url, or one without ``://``, has an empty host and is allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)))
    verdict = F.col("match.verdict")
    shares = materialize(judged.groupBy("host").agg(
        F.count("*").alias("pages"), *(F.avg((F.coalesce(verdict, F.lit("none")) == kind).cast("int")).alias(kind)
          for kind in ("allow", "block", "none"))))
    seeds = shares.unpivot("host", ["allow", "block"], "kind", "weight").where("weight > 0")
    ranks = shares.join(spread_trust(materialize(host_edges(pages)), seeds), "host", "left").fillna(0.0)
    rest = F.col("trust") + (1 - DAMPING) * F.col("none")
    total = shares.agg(F.sum("pages")).first()[0] or 0
    part = materialize(ranks.select("host", (F.col("distrust") / (F.col("distrust") + rest)).alias("distrust"),
                                    (F.col("pages") * _LARGE_HOSTS > total).alias("large")))
    # Pages of large hosts stay where they are, so no task gets all pages of such a host.
    large = F.broadcast(part.where("large").drop("large"))
    scored = judged.join(large, "host").union(
        judged.join(large, "host", "left_anti").join(part.where("not large").drop("large"), "host"))
    return scored.select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce(verdict, F.when(F.col("distrust") > max_distrust, "block").otherwise("allow")).alias("verdict"),
        "distrust")


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every stored page."""
    return judge_urls(spark.read.parquet(table_path(root, "pages")))
