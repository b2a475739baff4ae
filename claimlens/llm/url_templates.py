"""URL verdicts from rules and from path templates learnt for each host.

The paths of a host form a tree of segments.  Segments with few URLs at their
place are variable and become one wildcard.  Branches of a place whose labelled
URLs are blocked about as often as each other's are merged.  A template, that
is a host and what is left of its segments, is rejected when the smoothed share
of its labelled URLs that are blocked is high.

In a template ``?``, which no path can hold, stands for the rare segments of a
place, and ``?80%`` for merged ones of which 80 % or more were blocked.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.session import materialize

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        own = (host == self.host) | host.endswith(f".{self.host}")
        return own & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null and for URLs without ``://``."""
    host = F.coalesce(F.regexp_extract(url, URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def ruled(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    found = [
        F.when(rule.fits(host, path), F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in longest_first
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge(
    pages: DataFrame,
    rules: list[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    min_urls: int = 10,
    differs: float = 3.0,
    strength: float = 10.0,
    reject_from: float = 0.8,
) -> DataFrame:
    """(id, host, path, rule, verdict, template, purity) for every URL.

    URLs that a rule decides are the labelled ones; the rest get their
    template's verdict.  A segment keeps its name where it holds at least
    ``min_urls`` URLs, unless its branch is merged: branches are taken by
    rising blocked share, in whole percent, and join those before them that
    are less than ``differs`` standard errors away.  One without labelled URLs
    stays apart, as nothing says that it is like the others.  What follows the
    last segment that is not rare is one wildcard.  ``purity`` counts ``strength`` URLs of an even
    mix besides the labelled ones, so a template without labels is allowed.

    A null URL has an empty host and path.  Repeated rows count and are judged
    each on its own.  There is a pass for every segment of the deepest paths
    that ``min_urls`` URLs of a host share.
    """
    urls = pages.select(
        F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    )
    rows = materialize(
        urls.select("*", ruled(F.col("host"), F.col("path"), rules).alias("ruling"), F.lit("").alias("template")), "urls"
    )
    parts = F.split("path", "/")
    finished = []
    for level in range(1, _levels(rows, F.size(parts) - 1, min_urls) + 1):
        segment = F.get(parts, F.lit(level))
        finished.append(rows.where(segment.isNull()))
        longer = rows.where(segment.isNotNull()).withColumn("segment", segment)
        named = materialize(_branch_names(longer, min_urls, differs), "branches")
        placed = longer.join(named, ["host", "template", "segment"], "left")
        template = F.concat_ws("/", "template", F.coalesce("name", F.lit("?")))
        rows = materialize(placed.withColumn("template", template).select(*rows.columns), "urls")
    deeper = F.size(parts) - 1 > len(finished)
    rows = rows.withColumn("template", F.when(deeper, F.concat("template", F.lit("/?"))).otherwise(F.col("template")))
    for more in finished:
        rows = rows.unionByName(more)
    rows = rows.withColumn("template", F.regexp_replace("template", r"(/\?)+$", "/?"))
    counts = rows.groupBy("host", "template").agg(*_labels())
    purity = (F.col("n_blocked") + strength / 2) / (F.col("n_labelled") + strength)
    templates = materialize(counts.select("host", "template", purity.alias("purity")), "templates")
    judged = rows.join(templates, ["host", "template"])
    learnt = F.when(F.col("purity") >= reject_from, "block").otherwise("allow")
    return judged.select(
        id_col, "host", "path", "ruling.rule", F.coalesce("ruling.verdict", learnt).alias("verdict"), "template", "purity"
    )


def _labels() -> list[Column]:
    return [F.count("ruling").alias("n_labelled"), F.count_if(F.col("ruling.verdict") == "block").alias("n_blocked")]


def _levels(rows: DataFrame, depth: Column, min_urls: int) -> int:
    """The most segments that ``min_urls`` paths of one host have; no segment beyond can be frequent."""
    depths = rows.groupBy("host", depth.alias("depth")).agg(F.count("*").alias("n"))
    deepest_first = Window.partitionBy("host").orderBy(F.desc("depth"))
    reached = depths.withColumn("n", F.sum("n").over(deepest_first)).where(F.col("n") >= min_urls)
    return reached.agg(F.max("depth")).first()[0] or 0


def _branch_names(rows: DataFrame, min_urls: int, differs: float) -> DataFrame:
    """(host, template, segment, name) of the frequent segments at each place."""
    place = ["host", "template"]
    segments = rows.groupBy(*place, "segment").agg(F.count("*").alias("n"), *_labels())
    frequent = F.when(F.col("n") >= min_urls, F.col("segment"))
    branches = segments.groupBy(*place, frequent.alias("segment")).agg(
        F.sum("n_labelled").alias("n_labelled"), F.sum("n_blocked").alias("n_blocked")
    )
    percent = F.round(100 * F.try_divide("n_blocked", "n_labelled")).cast("int")
    branches = materialize(branches.withColumn("percent", percent), "branches")
    # A place has at most 101 different percentages, however many branches it has.
    shares = branches.where("percent is not null").groupBy(*place, "percent").agg(
        F.sum("n_labelled").alias("labelled"),
        F.sum("n_blocked").alias("blocked"),
        F.count("*").alias("members"),
        F.bool_or(F.col("segment").isNull()).alias("has_rare"),
    )
    share = F.struct("percent", F.col("percent").alias("last"), "labelled", "blocked", "members", "has_rare")
    groups = shares.groupBy(*place).agg(F.array_sort(F.collect_list(share)).alias("shares"))
    merged = groups.select(*place, F.explode(_merged(float(differs))).alias("like"))
    merged = merged.select(*place, "like.*").withColumnRenamed("percent", "first")
    name = F.when(F.col("has_rare"), "?").otherwise(F.concat(F.lit("?"), "first", F.lit("%")))
    merged = merged.where("members > 1").select(
        *place, F.explode(F.sequence("first", "last")).alias("percent"), name.alias("shared_name")
    )
    named = branches.where("segment is not null").join(materialize(merged, "merged-branches"), [*place, "percent"], "left")
    return named.select(*place, "segment", F.coalesce("shared_name", "segment").alias("name"))


def _merged(differs: float) -> Column:
    """The ``shares`` in rising order, each added to the group before it if a test of two proportions finds them alike."""
    last = "get(groups, size(groups) - 1)"
    together = f"(({last}.blocked + next.blocked) / ({last}.labelled + next.labelled))"
    return F.expr(
        f"""aggregate(shares, slice(shares, 1, 0), (groups, next) -> if(
            abs({last}.blocked / {last}.labelled - next.blocked / next.labelled)
                <= {differs} * sqrt({together} * (1 - {together}) * (1 / {last}.labelled + 1 / next.labelled)),
            concat(slice(groups, 1, size(groups) - 1), array(named_struct(
                'percent', {last}.percent,
                'last', next.percent,
                'labelled', {last}.labelled + next.labelled,
                'blocked', {last}.blocked + next.blocked,
                'members', {last}.members + next.members,
                'has_rare', {last}.has_rare or next.has_rare))),
            concat(groups, array(next))))"""
    )
