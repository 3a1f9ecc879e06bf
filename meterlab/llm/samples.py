"""Labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``per_class`` labelled documents of each class.

    ``labels`` has ``doc_id`` and the column ``label`` of 0, 1 or null. The sample is fixed by a
    hash of the id. Its size is bounded, so it is broadcast to the documents and gathered here.
    """
    chosen = None
    for value in (0, 1):
        rows = labels.filter(F.col(label) == value).select(F.col("doc_id").alias("_id"), F.lit(value).alias("_label")).distinct()
        rows = rows.orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        chosen = rows if chosen is None else chosen.union(rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).dropDuplicates(["doc_id"]).select("text", "_label", "doc_id").collect()
    rows.sort(key=lambda r: r["doc_id"])
    return [r["text"] or "" for r in rows], [r["_label"] for r in rows]
