"""URL filtering by rules, and by a tree of path templates where no rule decides.

Each host's paths form a tree of segments.  Segments that vary (numbers, ids,
or too many different values under one node) become the wildcard ``*``, and
branches whose labels do not differ more than chance explains are merged into
one.  URLs decided by a rule label the tree; a template is rejected if the
smoothed share of blocked URLs among its labelled ones is too high.  A template
that a host has few labels for leans on the same template of all hosts.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize

#: A node with more distinct children than this, on average fewer than two URLs each, has a variable segment.
MANY_CHILDREN = 20
#: Labelled URLs that the estimate of a wider level counts as.
SMOOTHING = 4.0
#: Blocked share from which a template is rejected.
REJECT = 0.5

_VARIABLE = r"^([0-9]+|[0-9a-f]{8,}|[0-9a-f]{8}-[0-9a-f-]{27}|[0-9]{4}-[0-9]{2}-[0-9]{2})(\.[a-z0-9]{1,5})?$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(verdict, rule)`` of the longest rule that fits, or null.

    ``rules`` are pairs of a verdict and a host with a path, such as
    ``("block", "example.com/en/")``.  A rule fits its host and all its
    subdomains if the path starts with the rule's.  Of two equally long rules
    the one with the longer host wins.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        own, start = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """All segments, with obvious variables as ``*``."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(F.lower(s).rlike(_VARIABLE), "*").otherwise(s))


def _at_next_branch(urls: DataFrame) -> DataFrame:
    """Move ``level`` on to where the paths below each node next part; paths that end before are left out.

    A node with one child stays as it is, so chains of them need no steps of
    their own.  The last path of a node, in order, stands for its chain: others
    either part from it or are a beginning of it.
    """
    node = ["host", "parent"]
    urls = urls.withColumn("parent", F.array_join(F.slice("template", F.lit(1), F.col("level")), "/"))
    urls = urls.join(urls.groupBy(*node).agg(F.max("template").alias("last")), node)
    differs = F.array_position(F.zip_with("template", "last", lambda a, b: F.coalesce(a == b, F.lit(False))), F.lit(False))
    urls = urls.withColumn("_parts", F.when(differs.between(1, F.size("template")), differs - 1).cast("int")).drop("last")
    branches = urls.groupBy(*node).agg(F.min("_parts").alias("_next")).filter("_next is not null")
    return urls.join(branches, node, "left").withColumn("level", F.col("_next")).drop("parent", "_parts", "_next")


def _generalised(urls: DataFrame) -> DataFrame:
    """Replace the segment at ``level`` by ``*`` below nodes where it varies or makes no difference.

    Its children make no difference if a chi-square test finds their blocked
    shares alike; a node without at least two labelled children is left as it
    is.  Rows move on to the next level.
    """
    node = ["host", "parent"]
    level = F.col("level")
    urls = urls.withColumn("parent", F.array_join(F.slice("template", F.lit(1), level), "/")).withColumn("child", F.get("template", level))
    children = urls.filter("child is not null").groupBy(*node, "child").agg(
        F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    )
    totals = children.groupBy(*node).agg(
        F.count("*").alias("children"),
        F.sum("n").alias("n"),
        F.sum("labelled").alias("labelled"),
        F.sum("blocked").alias("blocked"),
        F.count_if(F.col("labelled") > 0).alias("with_labels"),
        F.sum(F.when(F.col("labelled") > 0, F.col("blocked") * F.col("blocked") / F.col("labelled"))).alias("squares"),
    )
    share = F.col("blocked") / F.col("labelled")
    # Sum over children of labelled * (share - common share)^2 / variance.
    statistic = (F.col("squares") - F.col("blocked") * share) / (share * (1 - share))
    freedom = F.col("with_labels") - 1
    # The 95 % point of the chi-square distribution, by the Wilson-Hilferty approximation.
    limit = freedom * F.pow(1 - 2 / (9 * freedom) + 1.645 * F.sqrt(2 / (9 * freedom)), F.lit(3))
    alike = (F.col("with_labels") > 1) & (F.col("with_labels") == F.col("children")) & ((F.col("blocked") == 0) | (F.col("blocked") == F.col("labelled")) | (statistic <= limit))
    varies = (F.col("children") > MANY_CHILDREN) & (F.col("n") < 2 * F.col("children"))
    known = materialize(totals.filter(varies | alike).select(*node, F.lit(True).alias("wild")), "wild-nodes")
    changed = F.transform("template", lambda s, i: F.when(i == level, "*").otherwise(s))
    urls = urls.join(known, node, "left").withColumn("template", F.when(F.col("wild"), changed).otherwise(F.col("template")))
    return urls.withColumn("level", level + 1).drop("parent", "child", "wild")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge the ``url`` of every row of ``pages(page_id, url)``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest rule that
    fits, or null), ``verdict`` (``allow`` or ``block``: the rule's, else the
    template's), ``template`` and ``blocked_share`` (the template's smoothed
    estimate).  Null URLs and those without ``://`` have an empty host and
    path and are judged like all others.  Without any labelled URL every
    template is allowed.  Other columns are ignored; repeated rows stay.
    """
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", _segments(F.col("path")))
    # The tree is built over distinct paths, so a host with most of the URLs is no larger than its variety.
    blocked = F.count_if(F.col("found.verdict") == "block")
    shapes = judged.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count("found").alias("labelled"), blocked.alias("blocked"))
    growing, done = shapes.withColumn("template", F.col("shape")).withColumn("level", F.lit(0)), []
    while True:
        growing = materialize(_at_next_branch(materialize(growing, "path-templates")), "path-branches")
        ended = F.col("level").isNull() | (F.size("template") <= F.col("level"))
        done.append(growing.filter(ended))
        growing = growing.filter(~ended)
        if growing.isEmpty():
            break
        growing = _generalised(growing)
    tree = materialize(reduce(DataFrame.unionByName, done), "path-tree")
    own = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    common = tree.groupBy("template").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    prior = tree.agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("prior"))
    wide = (F.col("all_blocked") + SMOOTHING * F.coalesce("prior", F.lit(0.0))) / (F.col("all_labelled") + SMOOTHING)
    share = (F.col("blocked") + SMOOTHING * wide) / (F.col("labelled") + SMOOTHING)
    shares = own.join(common, "template").join(F.broadcast(prior)).select("host", "template", share.alias("blocked_share"))
    shares = materialize(tree.select("host", "shape", "template").join(shares, ["host", "template"]), "template-shares")
    return judged.join(shares, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked_share") >= REJECT, "block").otherwise("allow")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "blocked_share",
    )
