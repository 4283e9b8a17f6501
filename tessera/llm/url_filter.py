"""Allow and block rules for URLs, looked up by hash.

A URL is expanded into every pair of a host suffix and a path prefix that ends
in a slash. Rules are stored under the same kind of pair, so one equi-join on a
short hash prefix finds all candidates; the full digest and the rule's whole
path then confirm a match. All of it is native column work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

#: Hex digits of a digest that the join compares (32 bits).
PREFIX_DIGITS = 8

#: (action, host, path) of the default list.
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), *_LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, most: int) -> Column:
    """The host and its parent domains of at most ``most`` labels: ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(host, r"\.", -1)
    first = F.greatest(F.size(labels) - (most - 1), F.lit(1))
    return F.transform(
        F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def path_prefixes(path: Column, most: int) -> Column:
    """The empty path and its prefixes that end in one of the first ``most`` slashes: ``""``, ``/``, ``/a/``."""
    parts = F.split(path, "/", most + 1)
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))),
    )


def digest(host: Column, path: Column) -> Column:
    """Digest of a host and path pair; no host holds a slash, so pairs stay apart."""
    return F.sha2(F.concat(host, F.lit("/"), path), 256)


def match_rules(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (replacing columns of these names).

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule fits
    its host and all subdomains if the URL's path starts with the rule's. The
    longest host and path wins; on equal length the longer host, then a block.
    URLs without a fitting rule, null ones included, get the ``default`` verdict
    and a null rule. Rules with a null field are ignored.

    Each distinct host and path is looked up once, and expanded only as deep as the
    deepest rule, so that a URL of very many labels or slashes costs no more. Spark broadcasts a side of
    the joins only if its measured size allows, and splits hot URLs otherwise.
    """
    placed = urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    stored = (
        rules.select("action", F.translate("host", *_LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
        .dropna()
        .withColumn("rule_digest", digest(F.col("rule_host"), F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)))
        .withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS))
    )
    labels, slashes = stored.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)
    ).first()
    places = placed.select("host", "path").filter("host != '' or path != ''").distinct()
    looked_up = (
        places.withColumn("suffix", F.explode(host_suffixes(F.col("host"), labels or 1)))
        .withColumn("prefix", F.explode(path_prefixes(F.col("path"), slashes or 0)))
        .withColumn("full", digest(F.col("suffix"), F.col("prefix")))
        .select("host", "path", "full", F.substring("full", 1, PREFIX_DIGITS).alias("short"))
    )
    rank = F.struct(
        F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("action") == "block", "rule_path"
    )
    best = (
        looked_up.join(stored, "short")
        .filter((F.col("full") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "action"), rank).alias("_best"))
    )
    kept = [c for c in placed.columns if c not in ("rule", "verdict")]
    return placed.select(*kept).join(best, ["host", "path"], "left").select(
        *kept, F.col("_best.rule").alias("rule"), F.coalesce("_best.action", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(DEFAULT_RULES, "action string, host string, path string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return match_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")
