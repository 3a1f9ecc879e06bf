"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.llm import (
    decontamination,
    minhash_dedup,
    mixing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    suffix_array_dedup,
    toxicity,
    warc,
    whitening,
)
from meterlab.llm.repeats import LAST_ID, text_keys
from meterlab.llm.samples import labelled_texts
from meterlab.sources.storage import checkpoint_root

SHARDS = 24
#: Labelled documents of each class that a classifier is fitted on, at most.
TRAINING_ROWS = 1000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judged(docs).select("doc_id", "measures.*", "base_failed", "kept")


def mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    m = F.col("mix")
    return mixing.mixed(_table(spark, folder, "documents")).select(
        "doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"), m["target"].alias("target"),
        (m["size"] * m["copies"]).alias("taken"), "source", m["copies"].alias("copies"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of every document; shards are nearly equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = sharding.sharded(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + sharding.OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "shard")
    return sharding.slots(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _held_out() -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, by a network trained on labelled documents."""
    docs = _table(spark, folder, "documents")
    texts, labels = labelled_texts(docs, _table(spark, folder, "labels").filter(~_held_out()), "quality", TRAINING_ROWS)
    rows = quality_classifier.scored(docs.select("doc_id", "text"), quality_classifier.trained(texts, labels))
    return rows.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, by a lexicon learned from labelled documents."""
    docs = _table(spark, folder, "documents")
    texts, labels = labelled_texts(docs, _table(spark, folder, "labels").filter(~_held_out()), "toxic", TRAINING_ROWS)
    rows = toxicity.scored(docs.select("doc_id", "text"), toxicity.learned(texts, labels))
    return rows.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document."""
    rows = minhash_dedup.grouped(_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how alike the passage is."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _by_text(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Every document's id with the result of its text."""
    return docs.select("doc_id", *text_keys(docs["text"])).join(results, ["key", "key2"])


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long byte strings that occur elsewhere."""
    docs = _table(spark, folder, "documents")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    texts = suffix_array_dedup.repeated(docs).select(
        "key", "key2", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    return _by_text(docs, texts).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word sequences that an earlier one has."""
    docs = _table(spark, folder, "documents")
    texts = substring_dedup.repeated(docs).select("key", "key2", "first", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    copy = (F.coalesce("doc_id", F.lit(LAST_ID)) > F.col("first")) & (F.col("n_words") >= substring_dedup.WINDOW)
    return _by_text(docs, texts).select(
        "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and what the archives then say of each: its digest, and which page holds its payload."""
    index = warc.write_archive(_table(spark, folder, "pages"), f"{checkpoint_root(spark)}/pages-{uuid.uuid4().hex}")
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the longest one, and digests of all runs and of the words left."""
    rows = periodic_runs.with_runs(docs.select("doc_id", "text"), "found").select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    rows = rows.select("doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return rows.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256", "n_words")


def whitened_components(rows: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector and main component. ``rows`` has ``vec_id`` and ``vector``, an array of whole numbers.

    ``deviation`` is the squared distance from the mean times the squared number of vectors, which is
    a whole number; null if it needs more than 64 bits.
    """
    fit = whitening.fitted(rows, "vector", components)
    sums = F.array(*[F.lit(s) for s in fit.sums]).cast("array<long>")
    squares = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(fit.n).cast("long"), x), s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = whitening.whitened(rows.select("vec_id", "vector", deviation.alias("deviation")), fit, "vector")
    explained = F.array(*[F.lit(float(x)) for x in fit.explained()]).cast("array<double>")
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(fit.identity_error()).alias("identity_error"))
