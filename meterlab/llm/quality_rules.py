"""Quality rules whose limits follow the data instead of being fixed.

Each document gets a few rates (symbols, capitals, repeated lines). Mergeable quantile sketches
summarise each rate per language and source; a document is rejected when a rate lies far above
what is usual for its language and source. Groups with few documents borrow the merged sketch
of their language, so that a handful of bad documents can't set their own limit.

Only built-in functions are used. Null language or source is a group of its own; null text has
no words. Extra columns pass through. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm.joins import saved, small_side
from meterlab.llm.text import SPACES, WORD, let

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
#: A rate may exceed the group's median by this much, whatever the spread of the group.
SLACK = {"symbol_rate": 0.02, "capital_rate": 0.15, "dup_line_rate": 0.35}
SPREADS = 6.0
FEW_DOCUMENTS = 200


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Words covered by 5-word windows that are found twice or more in the same array."""
    n = F.size(words)

    def covered(hashes: Column) -> Column:
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def of_sorted(s: Column) -> Column:
            same = lambda i, j: F.get(s, i)["h"] == F.get(s, j)["h"]
            again = F.filter(s, lambda x, k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)))
            starts = F.array_sort(F.transform(again, lambda x: x["i"]))
            return let(starts, lambda p: F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
                F.lit(0), lambda a, x: a + x))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(places, of_sorted))

    windows = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]))
    return F.when(n < WINDOW, F.lit(0)).otherwise(let(windows, covered))


def measured(docs: DataFrame, into: str = "measures") -> DataFrame:
    """``docs`` with one struct column of counts and rates of the whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    chars = F.length(F.translate(text, SPACES, ""))
    rate = lambda a, b: a / F.greatest(b, F.lit(1))
    fields = {
        "n_words": let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("r"))),
        "word_chars": chars.cast("long"),
        "n_symbols": _count_of(text, SYMBOLS).cast("long"),
        "lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))),
        "n_capitals": _count_of(text, CAPITALS).cast("long"),
    }
    return docs.withColumn(into, F.struct(*[c.alias(k) for k, c in fields.items()])).withColumn(into, F.struct(
        F.col(f"{into}.n_words.n").cast("long").alias("n_words"),
        F.col(f"{into}.word_chars").alias("word_chars"),
        F.col(f"{into}.n_symbols").alias("n_symbols"),
        F.col(f"{into}.lines.dup").cast("long").alias("n_dup_lines"),
        F.col(f"{into}.n_words.r").cast("long").alias("n_repeat_words"),
        rate(F.col(f"{into}.n_symbols"), F.col(f"{into}.word_chars")).alias("symbol_rate"),
        rate(F.col(f"{into}.n_capitals"), F.col(f"{into}.word_chars")).alias("capital_rate"),
        rate(F.col(f"{into}.lines.dup"), F.col(f"{into}.lines.n")).alias("dup_line_rate"),
    ))


def _rates(docs: DataFrame) -> DataFrame:
    """Language, source and the three rates of every document, without the costlier counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.greatest(F.length(F.translate(text, SPACES, "")), F.lit(1))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    return docs.select(
        "lang", "source",
        (_count_of(text, SYMBOLS) / chars).alias("symbol_rate"),
        (_count_of(text, CAPITALS) / chars).alias("capital_rate"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))) / F.greatest(F.size(x), F.lit(1))).alias("dup_line_rate"),
    )


def limits(docs: DataFrame, few: int = FEW_DOCUMENTS, spreads: float = SPREADS) -> DataFrame:
    """One row per language and source with the highest rate that each rule accepts.

    A limit is the median plus a slack plus ``spreads`` times the distance from the median to
    the upper quartile. Both quantiles are means of the group's own and its language's, weighed as if
    ``few`` documents of the language belonged to the group: the larger it is, the more it decides itself.
    """
    groups = saved(_rates(docs).groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in SLACK]))
    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(*[F.kll_merge_agg_double(r).alias(f"all_{r}") for r in SLACK])
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))

    def limit(rate: str) -> Column:
        quantile = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        at = lambda q: (F.col("n") * quantile(rate, q) + few * quantile(f"all_{rate}", q)) / (F.col("n") + few)
        return at(0.5) + SLACK[rate] + spreads * (at(0.75) - at(0.5))

    return joined.select("lang", "source", *[limit(r).alias(f"max_{r}") for r in SLACK])


def judged(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``. Columns of these names are replaced.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent
    of the words in repeated 5-word windows. ``kept``: not ``base_failed``, and no rate above the
    limit of the document's language and source.
    """
    most = small_side(limits(docs)).select(F.col("lang").alias("_l"), F.col("source").alias("_s"), *[F.col(f"max_{r}").alias(f"_max_{r}") for r in SLACK])
    failed = lambda m: (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])

    def usual(m: Column) -> Column:
        within = [m[r] <= F.col(f"_max_{r}") for r in SLACK]
        return within[0] & within[1] & within[2]

    both = measured(docs).join(most, F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s")))
    return both.withColumns({
        "base_failed": failed(F.col("measures")), "kept": let(F.col("measures"), lambda m: ~failed(m) & usual(m))}).drop("_l", "_s", *[f"_max_{r}" for r in SLACK])


def passing(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns of ``docs``."""
    rows = docs.select(F.struct("*").alias("_doc"), "text", "lang", "source")
    return judged(rows).filter("kept").select("_doc.*")
