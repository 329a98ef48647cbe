"""URL filter: a list of host and path rules, and a path-template tree for all other URLs.

A rule such as ``example.org/es/`` fits its host and all subdomains when the URL's path starts
with the rule's path; the longest fitting rule decides, between equally long ones the one with
the longer host.

URLs without a rule are judged by what the rules say about the same part of their site. Each host
gets a tree of path templates, built from the first path segment downwards: segments with digits,
and segments below a branch with many different ones, become wildcards. URLs that a rule decides
are the labelled ones. Sibling branches whose labelled URLs are nearly all blocked are merged and
share their evidence, and so are their parents as long as the same is true of them.

A template is rejected when it has labelled URLs of its own, nearly all of them are blocked, and
they and the merged ones are enough evidence. Templates without labelled URLs are allowed, however
many pages they have and whatever happens elsewhere on the host.

Rules for odd rows: a NULL URL, or one without ``://``, has an empty host and path and is judged
like any other URL without a rule. With no labelled URL at all everything is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import write_stage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host in lower case, path) of a URL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(action, rule) of the longest rule that fits, else NULL; ``rules`` is a short fixed list."""
    ordered = sorted(rules, key=lambda r: (-len(r[1]), -len(r[1].partition("/")[0]), r[1]))
    found = F.lit(None).cast("struct<action:string,rule:string>")
    for action, rule in reversed(ordered):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _with_templates(shapes: DataFrame, max_values: int, levels: int) -> DataFrame:
    """Add the steps of each path from the host downwards, the variable ones as ``*``.

    A branch is known by the steps above it, so a crowded one doesn't affect its neighbours. What
    lies below the last level is one step.
    """
    shapes = shapes.withColumn("steps", F.split("shape", "/", levels + 1))
    deepest = shapes.agg(F.max(F.size("steps"))).first()[0] or 0
    for at in range(1, deepest):
        shapes = shapes.withColumn("parent", F.array_join(F.slice("steps", 1, at), "/"))
        crowded = write_stage(
            shapes.where(F.size("steps") > at)
            .select("host", "parent", F.get("steps", F.lit(at)).alias("value"))
            .distinct()
            .groupBy("host", "parent")
            .count()
            .where(F.col("count") > max_values)
            .select("host", "parent", F.lit(True).alias("crowded")),
            "crowded-branches",
        )
        if not crowded.isEmpty():
            wild = F.concat(F.slice("steps", 1, at), F.array(F.lit("*")), F.slice("steps", at + 2, levels + 1))
            variable = F.col("crowded") & (F.size("steps") > at)
            shapes = shapes.join(crowded, ["host", "parent"], "left")
            shapes = shapes.withColumn("steps", F.when(variable, wild).otherwise(F.col("steps"))).drop("crowded")
    return shapes.drop("parent")


def _blocked_shares(shapes: DataFrame, prior_weight: float, reject_share: float) -> DataFrame:
    """(host, steps, blocked_share) of the templates with labelled URLs.

    Shares are shrunk towards zero as if ``prior_weight`` more URLs were allowed.
    """
    counts = F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    share = F.col("blocked") / (F.col("labelled") + prior_weight)
    templates = write_stage(shapes.where("labelled > 0").groupBy("host", "steps").agg(*counts), "labelled-templates")
    above = templates.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("steps")))).withColumn(
        "branch", F.slice("steps", F.lit(1), F.col("depth"))
    )
    branches = above.groupBy("host", "branch").agg(*counts)
    branches = branches.withColumn("parent", F.slice("branch", F.lit(1), F.size("branch") - 1))
    branches = write_stage(branches.withColumn("bad", F.col("blocked") >= reject_share * F.col("labelled")), "url-branches")
    merged = branches.where("bad").groupBy("host", "parent").agg(*counts).select("host", "parent", share.alias("merged_share"))
    evidence = branches.select("host", "parent", "branch", "bad").join(merged, ["host", "parent"], "left")
    found = (
        above.join(evidence, ["host", "branch"])
        .groupBy("host", "steps")
        .agg(
            F.first(share).alias("own_share"),
            F.coalesce(F.max(F.when(~F.col("bad"), F.col("depth"))), F.lit(0)).alias("mixed"),
            F.collect_list(F.struct("depth", "merged_share")).alias("levels"),
        )
    )
    # Branches count up to the first one that also has allowed URLs.
    usable = F.filter("levels", lambda x: x["depth"] > F.col("mixed"))
    best = F.array_max(F.transform(usable, lambda x: x["merged_share"]))
    return found.select("host", "steps", F.coalesce(best, "own_share").alias("blocked_share"))


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    max_values: int = 50,
    prior_weight: float = 5.0,
    reject_share: float = 0.8,
    levels: int = 10,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template, blocked_share.

    ``rules`` holds pairs of ``allow`` or ``block`` and a host with a path. blocked_share is NULL
    for templates without labelled URLs.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    decided = urls.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    segments = F.transform(F.split("path", "/"), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    decided = decided.select(
        "page_id", "host", "path", "found.rule", "found.action", F.array_join(segments, "/").alias("shape")
    )
    counts = F.count("rule").alias("labelled"), F.count_if(F.col("action") == "block").alias("blocked")
    shapes = write_stage(decided.groupBy("host", "shape").agg(*counts), "url-shapes")
    shapes = write_stage(_with_templates(shapes, max_values, levels), "url-steps")
    shares = _blocked_shares(shapes, prior_weight, reject_share)
    templates = write_stage(
        shapes.join(shares, ["host", "steps"], "left").select(
            "host", "shape", F.array_join("steps", "/").alias("template"), "blocked_share"
        ),
        "url-templates",
    )
    learned = F.when(F.col("blocked_share") >= reject_share, "block").otherwise("allow")
    return decided.join(templates, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", learned).alias("verdict"), "template", "blocked_share"
    )
