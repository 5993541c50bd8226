"""Which pages to keep, judged by their URLs.

Hand-written rules decide where they fit; they also label the pages they decide.
For all other pages each host has a tree of path templates.  A segment with a
digit is a wildcard.  How often a branch is blocked is told by its labelled pages,
smoothed towards those with the same path on all hosts, so a branch without labels
is judged like its namesakes.  One that is blocked about as often as the branch above
is no branch of its own: it merges into that one and its segment becomes a wildcard
too.  A template covers the pages that no longer template fits, and is rejected if
the share of blocked pages among those it covers, smoothed in the same way, reaches
``MAX_BLOCKED``.

The tree is a table of path prefixes with sums per prefix, so a large host is no
large task; everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.sources.tables import read_table

# (verdict, rule): host, then the start of the path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
MAX_DEPTH = 32
SMOOTHING = 5.0
MAX_BLOCKED = 0.5
DEVIATIONS = 2.0


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds host (A-Z lower-cased) and path; both are empty without ``://``."""
    start = F.locate("://", "url")
    rest = F.when(start > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return pages.withColumn("host", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).withColumn(
        "path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule (a struct of verdict and rule) for a host or its
    subdomains whose path starts the page's; null if none fits."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def _smoothed(labelled: Column, blocked: Column, usual: Column) -> Column:
    return (blocked + SMOOTHING * usual) / (labelled + SMOOTHING)


def template_tree(paths: DataFrame) -> DataFrame:
    """For every (host, shape) of paths (n pages, labelled, blocked): the
    ``template`` it ends in and that template's smoothed share ``blocked``."""
    total = paths.agg(F.sum("labelled"), F.sum("blocked")).first()
    prior = F.lit((total[1] or 0) / (total[0] or 1))
    segments = F.slice(F.split("shape", "/"), 2, MAX_DEPTH)
    nodes = paths.withColumn("_s", F.when(F.col("shape") == "", F.array().cast("array<string>")).otherwise(segments)).select(
        "host", "shape", "labelled", "blocked", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.size("_s")), lambda i: F.concat(F.array_join(F.slice("_s", 1, i), "/"), F.when(i > 0, "/").otherwise("")))).alias("depth", "node"))
    sums = nodes.groupBy("host", "depth", "node").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    parent = F.regexp_replace("node", "[^/]*/$", "").alias("parent")

    # the same path on all hosts, smoothed towards the path above
    paths_everywhere = sums.groupBy("depth", "node").agg(F.sum("labelled").alias("seen"), F.sum("blocked").alias("_b"))
    paths_above = paths_everywhere.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), _smoothed(F.col("seen"), F.col("_b"), prior).alias("_p"))
    elsewhere = (paths_everywhere.select("*", parent).join(paths_above, ["depth", "parent"], "left")
                 .select("depth", "node", "seen", _smoothed(F.col("seen"), F.col("_b"), F.coalesce("_p", prior)).alias("elsewhere")))

    rated = (sums.join(elsewhere, ["depth", "node"])
             .withColumn("rate", _smoothed(F.col("labelled"), F.col("blocked"), F.col("elsewhere"))))
    above = rated.select("host", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("rate").alias("usual"))
    spread = F.sqrt(F.col("usual") * (1 - F.col("usual")) / F.greatest("seen", F.lit(1)))
    own = (rated.select("*", parent).join(above, ["host", "depth", "parent"], "left")
           .filter((F.col("depth") == 0) | ((F.col("seen") > 0) & (F.abs(F.col("rate") - F.col("usual")) > spread * DEVIATIONS)))
           .select("host", "depth", "node", "elsewhere"))
    covered = (nodes.join(own, ["host", "depth", "node"])
               .groupBy("host", "shape").agg(F.max(F.struct("depth", "node", "elsewhere", "labelled", "blocked")).alias("_t"))
               .select("host", "shape", F.concat("host", F.lit("/"), "_t.node", F.lit("*")).alias("template"), "_t.elsewhere", "_t.labelled", "_t.blocked"))
    rates = covered.groupBy("template").agg(_smoothed(F.sum("labelled"), F.sum("blocked"), F.max("elsewhere")).alias("blocked"))
    return covered.select("host", "shape", "template").join(rates, "template")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Adds host, path, the ``rule`` that fits (else null), the ``template`` of the
    URL, its smoothed share ``blocked`` and the ``verdict``, allow or block.

    Every row is judged.  Null URLs and those without ``://`` share the template of
    the empty host.  Segments beyond ``MAX_DEPTH`` belong to the one before them.  The
    new columns take the place of those of the same name; all others stay.
    """
    names, new = pages.columns, ["host", "path", "rule", "template", "blocked", "verdict"]
    kept = pages.select("url", *(F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(names)))
    parsed = (with_host_and_path(kept).withColumn("_rule", fitting_rule(rules))
              .withColumn("shape", F.regexp_replace("path", "[^/]*[0-9][^/]*", "*")))
    blocked = (F.col("_rule.verdict") == "block").cast("long")
    paths = parsed.groupBy("host", "shape").agg(F.count(blocked).alias("labelled"), F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked"))
    return (parsed.join(template_tree(paths), ["host", "shape"], "left")
            .withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", F.when(F.col("blocked") >= MAX_BLOCKED, "block").otherwise("allow")))
            .select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(names) if c.lower() not in new), *new))


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on the URL of every page of ``pages``."""
    return judge_urls(read_table(spark, tables, "pages").select("page_id", "url")).drop("url")
