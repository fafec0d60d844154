"""Judging URLs by rules and, where none fits, by the templates of their paths.

The paths of each host form a tree.  Variable segments, such as numbers, become
wildcards; branches that are labelled alike within what chance allows are
merged.  A template is rejected if the smoothed share of good labels among its
pages is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rule (host/path) and verdict.  A rule holds for a host and its subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A template's share of good pages counts as if it had so many more pages,
#: shared like its parent's.
SMOOTHING = 5.0
MIN_PURITY = 0.5
#: Branches merge if their shares differ by fewer standard errors than this.
SIMILAR = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z
    lowered; and from there up to `?`, `#` or the end.  Both are empty for null
    URLs and those without `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null; of equal lengths, the first."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        found = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule).otherwise(found)
    return found


def template(path: Column) -> Column:
    """The segments of a path, with `*` for those that hold a digit or are very long."""
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    return F.transform(parts, lambda part: F.when(part.rlike("[0-9]") | (F.length(part) > 40), "*").otherwise(part))


def nodes(paths: DataFrame) -> DataFrame:
    """`paths` (with `host` and `template`) once for each node of the tree from
    the host down to the template, with its `level` and `node`, a hash of the
    way to it."""
    levels = paths.withColumn("level", F.explode(F.sequence(F.lit(0), F.size("template"))))
    return levels.withColumn("node", F.xxhash64("host", F.slice("template", F.lit(1), F.col("level"))))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, labels: DataFrame | None = None,
               url_col: str = "url") -> DataFrame:
    """`pages` with `host`, `path`, `rule` (null if none fits) and `verdict`.

    labels: `url` and `good` (boolean) of known pages.  Without it the rules'
    own verdicts are the labels, so that pages laid out like blocked ones of
    the same host are blocked.  A rule's verdicts speak for the branch that it
    names, not for the host's other pages; labels speak for the branches below
    the root.  Pages of hosts or branches without labels are allowed.
    Columns of these names are replaced; other columns and repeated rows stay.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col(url_col))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    own = pages.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    own = own.withColumns({"rule": rule_for(F.col("host"), F.col("path"), rules), "template": template(F.col("path"))})
    of_rule, branch = F.lit(None).cast("string"), F.lit(0)
    for rule, verdict in rules.items():
        of_rule = F.when(F.col("rule") == rule, verdict).otherwise(of_rule)
        named = [part for part in rule.partition("/")[2].split("/") if part]
        branch = F.when(F.col("rule") == rule, len(named)).otherwise(branch)
    if labels is None:
        known = own.filter("rule is not null").select("host", "template", (of_rule == "allow").alias("good"), branch.alias("branch"))
    else:
        host, path = host_and_path(F.col("url"))
        known = labels.filter("good is not null").select(host.alias("host"), template(path).alias("template"), "good", F.lit(1).alias("branch"))
    judged = own.join(rejected_templates(own.select("host", "template").distinct(), known), ["host", "template"], "left")
    verdict = F.coalesce(of_rule, F.when(F.col("reject"), "block").otherwise("allow"))
    return judged.select(*[F.col("row").getField(c).alias(c) for c in kept], "host", "path", "rule", verdict.alias("verdict"))


def rejected_templates(templates: DataFrame, known: DataFrame) -> DataFrame:
    """`templates` (`host`, `template`) that share a node with labelled ones, and
    whether to `reject` each.

    A label counts from level `branch` of its path on.  The share of good labels
    is followed from the host down to the deepest labelled node, however deep:
    each node's is smoothed towards its parent's, and one that is like the
    parent's is merged with its siblings of that kind and takes the parent's.
    Nodes above all labels have no share and reject nothing.
    """
    counts = known.groupBy("host", "template", F.least("branch", F.size("template")).alias("branch")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("good").cast("long")).alias("k"))
    counted = F.col("level") >= F.col("branch")
    labelled = nodes(counts).groupBy("node", "level").agg(
        *[F.sum(F.when(counted, F.col(c)).otherwise(0)).alias(c) for c in ("n", "k")])
    chains = nodes(templates).join(labelled, ["node", "level"]).groupBy("host", "template").agg(
        F.array_sort(F.collect_list(F.struct("level", "n", "k"))).alias("chain"))

    def share(above: Column, node: Column) -> Column:
        n, k = node["n"], node["k"]
        error = F.sqrt(F.try_divide(above * (1 - above), n))
        alike = F.abs(F.try_divide(k, n) - above) < SIMILAR * error
        return F.when(alike | (n == 0), above).otherwise((k + SMOOTHING * F.coalesce(above, F.lit(0.5))) / (n + SMOOTHING))

    purity = F.aggregate("chain", F.lit(None).cast("double"), share)
    return chains.select("host", "template", F.coalesce(purity < MIN_PURITY, F.lit(False)).alias("reject"))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of each page's URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
