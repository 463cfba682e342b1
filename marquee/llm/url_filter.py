"""Allow or block URLs by rules, and judge the rest by templates of their paths.

Rules name a host, with all its subdomains, and a path prefix; the longest match decides.
URLs that a rule decides are labelled examples for the others. The paths of a host form a
tree. Segments with digits, and positions at which most segments differ, become wildcards,
so pages of one kind share a template. Branches of a host whose paths go on in the same
proportions are merged, so labels on one speak for the others. A template is rejected when
nearly all labelled URLs on it are blocked, smoothed so that few labels decide nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import materialize

# A position with more distinct segments than this share of its URLs is variable.
VARIABLE_SHARE = 0.5
# Shares of URLs are compared in steps of this size when branches are merged.
ALIKE = 0.1
# Each template starts with this many labels, half of them blocked.
SMOOTHING = 5.0
REJECT_PURITY = 0.9


def host(url: Column) -> Column:
    """After the first ://, up to / ? # or the end, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(found, upper, lower), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ? # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule(rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest matching rule, or null.

    Each rule is (verdict, host, path without its leading slash).
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, prefix in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith("/" + prefix)
        out = F.when(fits, F.struct(F.lit(f"{name}/{prefix}").alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def templates(urls: DataFrame) -> DataFrame:
    """(host, raw, purity): the smoothed share of blocked URLs on the template of each path.

    ``urls`` has host, raw (path segments, see ``segments``) and blocked (1, 0 or null). A
    template without labels has purity 0.5.
    """
    tree = urls.groupBy("host", "raw").agg(F.count("*").alias("n"), F.count("blocked").alias("told"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    tree = materialize(tree.withColumn("seg", F.col("raw")), "tree")
    # From the root down: below one parent, segments that hardly repeat become a wildcard. A
    # parent with two URLs or fewer is never divided, so the descent ends where no other is left.
    i = 0
    while True:
        up, here, beyond = F.slice("seg", 1, i), F.get("seg", F.lit(i)), F.slice("seg", i + 2, F.size("seg"))
        level = tree.filter(F.size("seg") > i).groupBy("host", up.alias("up"), here.alias("s")).agg(F.sum("n").alias("n"))
        spread = level.groupBy("host", "up").agg(F.count("*").alias("kinds"), F.sum("n").alias("of")).filter("of > 2")
        spread = materialize(spread, "level")
        if spread.isEmpty():
            break
        variable = spread.filter(F.col("kinds") > VARIABLE_SHARE * F.col("of")).select("host", "up", F.lit(True).alias("variable"))
        joined = tree.withColumn("up", up).join(variable, ["host", "up"], "left")
        general = F.when(F.col("variable") & (F.size("seg") > i), F.concat("up", F.array(F.lit("*")), beyond)).otherwise(F.col("seg"))
        tree = materialize(joined.select("host", "raw", "n", "told", "bad", general.alias("seg")), "tree")
        i += 1
    sums = [F.sum(c).alias(c) for c in ("n", "told", "bad")]
    # Branches of a host whose URLs go on in the same proportions merge.
    first, rest = F.get("seg", F.lit(0)), F.slice("seg", 2, F.size("seg"))
    leaf = tree.groupBy("host", first.alias("branch"), rest.alias("rest")).agg(*sums)
    whole = leaf.groupBy("host", "branch").agg(F.sum("n").alias("of"))
    share = F.round(F.col("n") / F.col("of") / ALIKE).cast("int")
    alike = leaf.join(whole, ["host", "branch"]).groupBy("host", "branch").agg(F.bit_xor(F.xxhash64("rest", share)).alias("likeness"))
    pooled = leaf.join(alike, ["host", "branch"]).groupBy("host", "likeness", "rest").agg(*sums)
    purity = (F.col("bad") + SMOOTHING / 2) / (F.col("told") + SMOOTHING)
    judged = pooled.select("host", "likeness", "rest", purity.alias("purity")).join(alike, ["host", "likeness"])
    leaves = tree.select("host", "raw", first.alias("branch"), rest.alias("rest"))
    return leaves.join(judged, ["host", "branch", "rest"]).select("host", "raw", "purity")


def segments(path: Column) -> Column:
    """The path's segments; those with digits are wildcards."""
    parts = F.split(F.regexp_replace(path, "^/|/$", ""), "/")
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """page_id, host, path, the rule that decided (or null), and the verdict.

    URLs without :// have an empty host and path, and are allowed like all on a template
    that is not nearly always blocked.
    """
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", rule(rules)).withColumn("raw", segments(F.col("path")))
    seen = urls.withColumn("blocked", F.when(F.col("rule.verdict") == "block", 1).when(F.col("rule.verdict") == "allow", 0))
    judged = urls.join(templates(seen), ["host", "raw"], "left")
    other = F.when(F.col("purity") >= REJECT_PURITY, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("rule.rule").alias("rule"), F.coalesce("rule.verdict", other).alias("verdict"))
