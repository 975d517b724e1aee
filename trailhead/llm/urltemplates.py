"""Judge URLs by labelled path templates, under explicit rules for hosts and paths.

Every host has a tree of path segments.  A segment that varies, because it
holds digits or because too few URLs share it, becomes a wildcard; sibling
branches whose labels do not differ beyond chance are merged.  What is left
are templates such as ``/news/*``, and a template whose labelled pages are bad
too often is rejected.  Shares are smoothed towards the host's own share and
that towards the overall one, so a few labels decide nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.session import stored

MIN_SHARE = 0.02
MIN_URLS = 5
PRIOR = 10.0
MIN_PURITY = 0.5
MERGE_Z = 2.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (host and path to verdict) that fits, and its verdict; null where none does.

    A rule's host fits itself and all its subdomains, its path every path that starts with it.
    """
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = name.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(rules[name])).otherwise(verdict)
    return rule, verdict


def path_shape(path: Column) -> Column:
    """The path's segments with runs of digits as ``*``."""
    return F.filter(F.split(F.regexp_replace(path, r"\d+", "*"), "/"), lambda s: s != "")


def path_templates(urls: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn the templates: host, shape, template, purity and rejected for every shape of path seen.

    ``urls`` has url_id, host and shape; ``labels`` has url_id and good (1 or
    0) for some of them.  URLs are counted by host and shape before anything
    else; the tree is built from those counts, level by level.  A branch that
    nothing can split any more is completed at once, so a single very long path
    costs no further levels.
    """
    labelled = labels.groupBy("url_id").agg(F.avg("good").alias("good"))
    shapes = stored(
        urls.join(labelled, "url_id", "left").groupBy("host", "shape")
        .agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0.0)).alias("good")),
        "path-shapes")
    totals = shapes.agg(F.sum("good"), F.sum("labelled")).first()
    overall = ((totals[0] or 0) + 1) / ((totals[1] or 0) + 2)
    hosts = shapes.groupBy("host").agg(
        F.sum("n").alias("host_n"),
        ((F.sum("good") + PRIOR * overall) / (F.sum("labelled") + PRIOR)).alias("host_purity"))

    tree = shapes.join(hosts, "host").withColumn("template", F.array().cast("array<string>"))
    done, level = [], 0
    while (_depth(tree) or 0) > level:
        level += 1
        grown = stored(_generalised(tree, level), "path-tree")
        done.append(grown.filter("settled").drop("settled"))
        tree = grown.filter(~F.col("settled")).drop("settled")
    tree = reduce(DataFrame.unionByName, done, tree)
    templates = tree.groupBy("host", "template").agg(
        ((F.sum("good") + PRIOR * F.first("host_purity")) / (F.sum("labelled") + PRIOR)).alias("purity"))
    return (tree.select("host", "shape", "template").join(templates, ["host", "template"])
            .select("host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity",
                    (F.col("purity") < MIN_PURITY).alias("rejected")))


def _depth(tree: DataFrame) -> int | None:
    return tree.agg(F.max(F.size("shape"))).first()[0]


def _generalised(tree: DataFrame, level: int) -> DataFrame:
    """Extend each template by its segment on ``level``, or by a wildcard.

    A segment stays if enough URLs share it and its labels set it apart from
    its siblings; all others under one parent become one branch.  A branch is
    settled when it holds one shape only or too few URLs for any segment to
    stay: the same answer then holds for all of its remaining segments, and
    they are added together.  So is a path that ended above ``level``.
    """
    branches = tree.withColumn("segment", F.coalesce(F.get("shape", F.lit(level - 1)), F.lit("")))
    own = branches.groupBy("host", "template", "segment").agg(
        F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("good").alias("good"),
        F.first("host_purity").alias("host_purity"), F.count(F.lit(1)).alias("shapes"))
    parents = own.groupBy("host", "template").agg(F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"),
                                                  F.sum("good").alias("all_good"), F.sum("shapes").alias("all_shapes"))
    rest = F.col("all_labelled") - F.col("labelled")
    share = (F.col("good") + F.col("host_purity")) / (F.col("labelled") + 1)
    others = (F.col("all_good") - F.col("good") + F.col("host_purity")) / (rest + 1)
    pooled = (F.col("all_good") + F.col("host_purity")) / (F.col("all_labelled") + 1)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / (F.col("labelled") + 1) + 1 / (rest + 1))) + 1e-9
    frequent = (F.col("n") >= MIN_URLS) & (F.col("n") >= MIN_SHARE * F.col("all_n"))
    kept = own.join(parents, ["host", "template"]).select(
        "host", "template", "segment", (frequent & (F.abs(share - others) / spread > MERGE_Z)).alias("stays"),
        ((F.col("segment") == "") | (F.col("all_shapes") == 1) | (F.col("all_n") < MIN_URLS)).alias("settled"))
    rest_of_path = F.slice("shape", F.lit(level), F.when(F.col("settled"), F.size("shape")).otherwise(F.lit(1)))
    step = F.when(F.col("stays"), rest_of_path).otherwise(F.transform(rest_of_path, lambda s: F.lit("*")))
    return (branches.join(kept, ["host", "template", "segment"])
            .select("host", "shape", "n", "labelled", "good", "host_n", "host_purity",
                    F.concat("template", step).alias("template"), "settled"))


def judge_urls(urls: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every URL by the longest rule that fits its host and path, or else by its path template.

    ``urls`` has url_id and url; returns url_id, host, path, rule, verdict
    (``allow`` or ``block``), template and purity.  A null URL and one without
    ``://`` have an empty host and path.  Repeated rows are judged alike, and
    other columns are not read.
    """
    parts = urls.select("url_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumn("shape", path_shape(F.col("path")))
    templates = stored(path_templates(parts, labels), "path-templates")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    return (parts.join(templates, ["host", "shape"]).withColumn("rule", rule)
            .select("url_id", "host", "path", "rule",
                    F.coalesce(verdict, F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
                    "template", "purity"))
