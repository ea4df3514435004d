"""URL filter: a tree of path templates per host, judged by labelled purity.

Paths are read segment by segment, to their end.  Below each node, segments
whose labels do not differ from their siblings' become a wildcard, and so do
those of a single url.  Each url ends in one template.  A
template is rejected if the smoothed share of bad urls among its labelled ones
is high; without labels it stays below any threshold, so unknown urls are kept.

A rule list supplies the labels: the urls it blocks are bad, those it allows
good.  Its own verdicts always hold.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.text import folded, read_table
from seqforge.session import staged

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The lower-cased host; empty for null and for urls without ``://``."""
    return F.coalesce(folded(F.regexp_extract(url, _URL, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # later ones take precedence
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_templates(urls: DataFrame, least: int = 2, z: float = 3.0) -> DataFrame:
    """Add ``template`` to ``urls(host, path, bad, ...)``; ``bad`` is 1, 0 or null (not labelled).

    A segment stays literal if at least ``least`` urls hold it and its labels
    differ from its siblings' by ``z`` standard errors, however small its share.
    Paths are followed to their end. A url leaves the descent early where all
    urls of its node are labelled alike: nothing below can differ.
    """
    segments = F.split("path", "/")
    done, rest, level = [], urls.withColumn("template", F.lit("")), 0
    while level == 0 or not rest.isEmpty():
        level += 1
        rest = rest.withColumn("_segment", F.get(segments, F.lit(level)))
        branches = (rest.groupBy("host", "template", "_segment")
                    .agg(F.count("*").alias("n"), F.count_if(F.col("bad") == 1).alias("n_bad"),
                         F.count_if(F.col("bad") == 0).alias("n_good")).where("_segment IS NOT NULL"))
        parents = branches.groupBy("host", "template").agg(
            F.sum("n").alias("all"), F.sum("n_bad").alias("all_bad"), F.sum("n_good").alias("all_good"))

        def differs(part: str, whole: str) -> Column:
            others = F.col("all") - F.col("n")
            pooled = F.col(whole) / F.col("all")
            error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / others))
            apart = F.abs(F.col(part) / F.col("n") - (F.col(whole) - F.col(part)) / others)
            return (others > 0) & (apart > z * error)

        literal = (branches.join(parents, ["host", "template"])
                   .where((F.col("n") >= least) & (differs("n_bad", "all_bad") | differs("n_good", "all_good")))
                   .select("host", "template", "_segment", F.col("_segment").alias("_literal")))
        step = F.when(F.col("_segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("_literal", F.lit("*"))))
        stepped = staged(rest.join(literal, ["host", "template", "_segment"], "left")
                         .withColumn("template", F.concat("template", step)).drop("_segment", "_literal"), "url-level")
        n, n_bad, n_good = F.count("*"), F.count_if(F.col("bad") == 1), F.count_if(F.col("bad") == 0)
        mixed = (stepped.where(F.size(segments) > level + 1).groupBy("host", "template")
                 .agg((~(n_bad.isin(0, n) & n_good.isin(0, n))).alias("_mixed")).where("_mixed"))
        going_on = F.col("_mixed").isNotNull() & (F.size(segments) > level + 1)
        split = stepped.join(mixed, ["host", "template"], "left")
        below = F.repeat(F.lit("/*"), F.greatest(F.size(segments) - level - 1, F.lit(0)))
        done.append(split.where(~going_on).withColumn("template", F.concat("template", below)).drop("_mixed"))
        rest = split.where(going_on).drop("_mixed")
    return reduce(DataFrame.unionByName, done)


def rejected_templates(templated: DataFrame, purity: float = 0.8, smoothing: float = 2.0) -> DataFrame:
    """``host, template, purity`` of the templates to reject. The smoothed purity
    counts ``smoothing`` bad and as many good urls beside the labelled ones."""
    bad = (F.sum("bad") + smoothing) / (F.count("bad") + 2 * smoothing)
    return (templated.where("bad IS NOT NULL").groupBy("host", "template").agg(bad.alias("purity"))
            .where(F.col("purity") >= purity))


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every row of ``pages(page_id, url)``.

    Null urls, and those without a scheme, have an empty host and path and are
    allowed; repeated rows are judged alike.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = [r for r, verdict in rules.items() if verdict == "block"]
    labelled = ruled.withColumn("bad", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked).cast("int")))
    templated = staged(with_templates(staged(labelled, "urls")), "url-templates")
    learnt = F.when(F.col("purity").isNotNull(), "block").otherwise("allow")
    return (templated.join(rejected_templates(templated), ["host", "template"], "left")
            .select("page_id", "host", "path", "rule",
                    F.when(F.col("bad") == 1, "block").when(F.col("bad") == 0, "allow").otherwise(learnt).alias("verdict"),
                    "template"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which crawled pages to keep by their url alone."""
    return judge_urls(read_table(spark, base_dir, "pages"))
