"""Allow or block web addresses by rules and by what the rules say of a site.

Rules decide the addresses they fit. For all others, the paths of each host
form a tree of templates, in which segments that vary become wildcards. Every
page counts for its template, blocked or not; a branch whose blocked share
does not differ from that of the tree above it is judged together with it. An
address is blocked where the smoothed share of blocked pages is high.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from feedloom.llm.tables import read, saved

# Path segments that a template tells apart; what lies deeper counts as one.
DEPTH = 4
ANY = "*"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    block: bool
    host: str
    path: str


RULES = (
    Rule(False, "com", "/"),
    Rule(True, "example.com", "/en/"),
    Rule(False, "www.example.com", "/en/"),
    Rule(True, "net", "/es/"),
    Rule(True, "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z only), and the path up to ``?`` or ``#``.
    Both are empty for a null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part("^([^/?#]*)"), ascii_uppercase, ascii_lowercase), part("^[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, block) of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.block).alias("block"))) for r in ordered]
    return F.coalesce(*found)


def _segments(path: Column) -> Column:
    """Path segments, with a wildcard for each that has a digit, an escape or
    many characters, and one for everything below ``DEPTH``."""
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    parts = F.transform(parts, lambda x: F.when(x.rlike("[0-9%]") | (F.length(x) > 40), F.lit(ANY)).otherwise(x))
    return F.when(F.size(parts) > DEPTH, F.concat(F.slice(parts, 1, DEPTH), F.array(F.lit(ANY)))).otherwise(parts)


def _generalised(paths: DataFrame, rare: float) -> DataFrame:
    """From (host, segments, n), level by level, turn segments with less than
    ``rare`` of the pages at their node into wildcards: the new ``template``."""
    out = paths.withColumn("template", F.array().cast("array<string>"))
    for level in range(DEPTH):
        out = out.withColumn("_here", F.get("segments", F.lit(level)))
        nodes = out.groupBy("host", "template").agg(F.sum("n").alias("_all"))
        branches = out.groupBy("host", "template", "_here").agg(F.sum("n").alias("_own"))
        kept = (
            branches.join(nodes, ["host", "template"])
            .where(F.col("_own") >= F.greatest(F.lit(2), rare * F.col("_all")))
            .select("host", "template", "_here", F.lit(True).alias("_kept"))
        )
        step = F.when(F.col("_kept"), F.col("_here")).otherwise(ANY)
        added = F.when(F.col("_here").isNull(), F.col("template")).otherwise(F.concat("template", F.array(step)))
        out = out.join(kept, ["host", "template", "_here"], "left").withColumn("template", added).drop("_here", "_kept")
    return out


def template_verdicts(pages: DataFrame, rare: float = 0.01, purity: float = 0.8) -> DataFrame:
    """(host, segments, block) for every host and path shape of ``pages``
    (host, segments, blocked: boolean)."""
    counted = pages.groupBy("host", "segments").agg(F.count("*").alias("n"), F.count_if("blocked").alias("bad"))
    shapes = saved(_generalised(saved(counted), rare))
    smoothed = lambda n, bad: (bad + 1) / (n + 2)
    judged = shapes
    for depth in range(DEPTH + 1):  # from the host down to the full template
        prefix = F.slice("template", 1, depth) if depth else F.array().cast("array<string>")
        tree = shapes.groupBy("host", prefix.alias("_at")).agg(F.sum("n").alias("_n"), F.sum("bad").alias("_bad"))
        judged = judged.withColumn("_at", prefix).join(tree, ["host", "_at"])
        own = smoothed(F.col("_n"), F.col("_bad"))
        if depth:
            error = F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("_n"))
            own = F.when(F.abs(own - F.col("share")) > 2 * error, own).otherwise(F.col("share"))
        judged = judged.withColumn("share", own).drop("_at", "_n", "_bad")
    return judged.select("host", "segments", (F.col("share") >= purity).alias("block"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add host, path, rule (null if none fits) and verdict (allow or block) to
    ``pages``, replacing columns of those names. Needs page_id and url."""
    host, path = host_and_path(F.col("url"))
    names = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    split = pages.select(*names, host.alias("host"), path.alias("path"))
    split = split.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("_shape", _segments(F.col("path")))
    labelled = split.select("host", F.col("_shape").alias("segments"), F.coalesce("_rule.block", F.lit(False)).alias("blocked"))
    verdicts = template_verdicts(labelled).withColumnsRenamed({"host": "_host", "segments": "_segments"})
    on = (F.col("host") == F.col("_host")) & (F.col("_shape") == F.col("_segments"))
    block = F.coalesce("_rule.block", "block", F.lit(False))
    return split.join(verdicts, on, "left").select(
        *names, "host", "path", F.col("_rule.rule").alias("rule"), F.when(block, "block").otherwise("allow").alias("verdict")
    )


def url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return filter_urls(read(spark, base_dir, "pages").select("page_id", "url"))
