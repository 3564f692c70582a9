"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host, which covers all its subdomains, and a path prefix. Within
one host, a path prefix covers an interval of the sorted paths, and intervals
either nest or are apart. Sorting rules and URL paths together therefore turns
matching into one sweep: the rules still open at a URL are the last rule that
started before it and the rules around that one. Each rule carries this stack,
so a URL looks at one rule's stack and takes the innermost entry that covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowmart.operators.joins import sized_broadcast

# A host's URLs are spread over this many sweeps; its rules are copied to each.
SWEEPS = 32


def host_of(url: Column) -> Column:
    """The lower-cased host: from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_host(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www``, so that a domain sorts with its subdomains."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def domains_of(host: Column) -> Column:
    """The host and every domain above it, as reversed keys: ``org``, ``org.example``, ..."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per domain and path prefix, the rules open from there on: itself and those around it, innermost first.

    ``rules`` has host, path and verdict. Of rules for the same host and path,
    ``block`` wins. Rows with a NULL are left out.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
    own = (
        rules.groupBy(reversed_host(F.lower("host")).alias("domain"), F.col("path").alias("prefix"))
        .agg(F.max("verdict").alias("verdict"), F.min(F.concat(F.lower("host"), "path")).alias("rule"))
    )
    around = own.select("domain", F.col("prefix").alias("outer"), F.struct(F.length("prefix").alias("size"), F.col("prefix").alias("prefix"), "rule", "verdict").alias("entry"))
    starts = own.select("domain", "prefix", F.explode(F.transform(F.sequence(F.lit(0), F.length("prefix")), lambda n: F.substring("prefix", F.lit(1), n))).alias("outer"))
    return starts.join(around, ["domain", "outer"]).groupBy("domain", "prefix").agg(F.sort_array(F.collect_list("entry"), asc=False).alias("stack"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (any columns, ``url``) with host, path, rule and verdict.

    The rule with the most characters among those that fit wins; of equally long
    ones the one for the longer host. URLs without a fitting rule, NULL and
    malformed ones included, have a NULL rule and the ``default`` verdict.
    Repeated rows get equal results; columns of ``pages`` that share an added
    name are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    stacks = rule_stacks(rules)

    urls = pages.select("host", "path").distinct().select("host", "path", F.explode(domains_of(F.col("host"))).alias("domain"))
    urls = urls.join(sized_broadcast(stacks.select("domain").distinct()), "domain", "left_semi")
    sweep = F.pmod(F.xxhash64("host", "path"), F.lit(SWEEPS)).cast("int")
    events = (
        urls.select("domain", sweep.alias("sweep"), F.col("path").alias("at"), F.lit(1).alias("is_url"), "host", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"))
        .unionByName(stacks.select(
            "domain", F.explode(F.sequence(F.lit(0), F.lit(SWEEPS - 1))).alias("sweep"), F.col("prefix").alias("at"),
            F.lit(0).alias("is_url"), F.lit(None).cast("string").alias("host"), "stack"))
    )
    order = Window.partitionBy("domain", "sweep").orderBy("at", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_rules = F.last("stack", ignorenulls=True).over(order)
    matched = (
        events.withColumn("stack", open_rules).where("is_url = 1 AND stack IS NOT NULL")
        .select("host", F.col("at").alias("path"), "domain", F.get(F.filter("stack", lambda e: F.startswith(F.col("at"), e["prefix"])), F.lit(0)).alias("entry"))
        .where("entry IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("entry.rule").alias("size"), F.length("domain").alias("host_size"), F.col("entry.rule").alias("rule"), F.col("entry.verdict").alias("verdict"))).alias("best"))
    )
    return pages.join(matched, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
