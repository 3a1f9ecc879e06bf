"""Periodic runs against a plain search for them. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from meterlab.llm import queries
from meterlab.llm.periodic_runs import runs_of, with_runs


def _plain(words):
    """Begin, length and smallest period of every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            begin = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at + period - begin
            if at > begin and length >= max(6, 4 * period):
                found.setdefault((begin, length), period)
            at += 1
    return sorted((b, n, p) for (b, n), p in found.items())


def test_runs_match_a_search_over_all_periods():
    r = random.Random(4)
    for _ in range(300):
        texts = []
        for _ in range(r.randrange(6)):
            text = [r.randrange(r.choice([1, 2, 3, 6])) for _ in range(r.choice([0, 1, 5, 30, 70]))]
            at, period = r.randrange(len(text) + 1), r.randrange(1, 6)
            texts.append(text[:at] + [text[min(at + i % period, len(text) - 1)] for i in range(len(text) - at)])
        first = np.cumsum([0, *map(len, texts)])
        got = [(b, e - b, p) for b, e, p in runs_of(np.array(sum(texts, []), np.int64), first).tolist()]
        assert sorted(got) == [(b + first[i], n, p) for i, x in enumerate(texts) for b, n, p in _plain(x)]


def test_texts_lose_all_but_the_first_period(spark):
    loop = "to be or not " * 2500
    rows = [(1, None), (2, ""), (3, " \n "), (4, "so\tit goes"), (5, "ha  ha\nha ha ha"), (6, "x ha ha ha ha ha ha y"),
            (7, loop), (8, "é é " * 6), (None, "a b a b a b a b c"), (None, "a b a b a b a b c")]
    docs = spark.createDataFrame([(*x, "kept", 1) for x in rows], "doc_id long, text string, Repetition string, runs int")
    got = with_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "repetition"]
    found = sorted(((r["doc_id"] or 99, r["repetition"]["n_words"], [tuple(x) for x in r["repetition"]["runs"]], r["repetition"]["collapsed"]) for r in got.collect()), key=lambda x: x[0])
    assert found == [
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 3, [], "so it goes"), (5, 5, [], "ha ha ha ha ha"),
        (6, 8, [(1, 6, 1)], "x ha y"), (7, 10000, [(0, 10000, 4)], "to be or not"), (8, 6, [(0, 6, 1)], "é é"),
        (99, 9, [(0, 8, 2)], "a b c"), (99, 9, [(0, 8, 2)], "a b c")]
    assert with_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_and_earliest_run(spark):
    text = "a a a a a a . b c b c b c b c . d e d e d e d e"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in queries.text_runs(docs).withColumn("same", F.col("runs_sha256") == F.sha2(F.lit("0,6,1\n7,8,2\n16,8,2\n"), 256)).collect()}
    assert got[1]["same"] and tuple(got[1])[1:6] == (3, 7, 8, 2, 4000)
    assert got[1]["collapsed_sha256"] == spark.range(1).select(F.sha2(F.lit("a . b c . d e"), 256)).first()[0]
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
