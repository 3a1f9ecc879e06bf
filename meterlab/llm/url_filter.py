"""Judge URLs by rules and, where none fits, by logistic regression on character n-grams.

The n-grams of host and path are hashed into a fixed number of buckets. The model is trained from
a small labelled URL table; its weights become a literal array, so judging is one expression.
Only built-in functions are used.

Null URLs and those without ``://`` have an empty host and path; the model judges them by its
intercept. Extra columns pass through. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm.text import let

BUCKETS = 2048
LENGTHS = (3, 4, 5)
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> Column:
    """Struct of ``host`` (A-Z in lower case) and ``path``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, CAPITALS.lower())
    return F.struct(F.coalesce(host, F.lit("")).alias("host"), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))


def buckets(site: Column) -> Column:
    """Distinct hash buckets of the n-grams of ``site.host`` and ``site.path``, from 1."""
    def grams(text: Column, kind: str) -> list[Column]:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        return [
            F.when(F.length(marked) < n, F.array().cast("array<bigint>")).otherwise(F.transform(
                F.sequence(F.lit(1), F.length(marked) - (n - 1)),
                lambda i: F.pmod(F.xxhash64(F.lit(kind), F.substr(marked, i, F.lit(n))), F.lit(BUCKETS)) + 1))
            for n in LENGTHS
        ]

    return F.array_distinct(F.concat(*grams(site["host"], "host"), *grams(site["path"], "path")))


def trained(labelled: DataFrame, regularisation: float = 0.01) -> tuple[list[float], float]:
    """Weights by bucket and the intercept, from rows of ``url`` and ``label`` (1: block)."""
    seen = labelled.select(F.col("label").cast("double").alias("label"), buckets(host_and_path(F.col("url"))).alias("b"))
    dense = let(F.col("b"), lambda b: F.transform(F.sequence(F.lit(1), F.lit(BUCKETS)), lambda i: F.array_contains(b, i.cast("long")).cast("double")))
    model = LogisticRegression(regParam=regularisation, standardization=False).fit(seen.select("label", array_to_vector(dense).alias("features")))
    return [float(x) for x in model.coefficients], float(model.intercept)


def judged(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, block_score``. Columns of these names are replaced.

    ``rules`` are pairs such as ``("block", "example.org/es/")``. A rule holds for its host and all
    subdomains of it where the path begins as the rule's; of those that fit, the longest decides.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "block_score")
    weights, intercept = trained(labelled)
    by_bucket = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
    out = pages.withColumn("_site", host_and_path(F.col("url")))
    host, path = F.col("_site.host"), F.col("_site.path")
    total = F.aggregate(buckets(F.col("_site")), F.lit(intercept), lambda a, b: a + F.element_at(by_bucket, b.cast("int")))
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    for decision, pattern in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = pattern.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return out.withColumn("block_score", 1 / (1 + F.exp(-total))).select(
        *pages.columns, host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("verdict"), "block_score")
