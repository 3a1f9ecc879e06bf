"""The pipeline on a small corpus. All texts are made up for the test."""

import random

import corpus_pipeline

WORDS = "river stone cloud lamp tree house garden winter summer morning letter window road music bread water".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _corpus(spark, folder, rows, item):
    table = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, tmp_path):
    r = random.Random(12)
    text = lambda n: " ".join(r.choice(WORDS) + r.choice(["", "s", "like", "less"]) for _ in range(n)).capitalize() + "."
    item, base = text(40), text(120)
    near = base.split()
    near[60] = "changed"
    clean = [(i, text(r.randrange(60, 200)), "a") for i in range(60)]
    rows = [*clean, (100, base, "a"), (101, base, "b"), (102, " ".join(near), "b"), (103, f"{text(20)} {item} {text(20)}", "a"),
            (104, "too short", "a"), (105, "# $ % & " * 60, "a"), (106, None, "a"), (107, "", None)]
    got = _corpus(spark, tmp_path, rows, item)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    found = got.collect()
    assert {x["doc_id"] for x in found} & set(range(100, 108)) == {100}
    # The mix takes documents to meet its targets; with one source left that is nearly all of them.
    assert len({x["doc_id"] for x in found} & set(range(60))) >= 58
    texts = {i: t for i, t, _ in rows}
    assert all(x["text"] == texts[x["doc_id"]] and 0 <= x["shard"] < corpus_pipeline.SHARDS for x in found)


def test_an_empty_corpus_gives_no_shards(spark, tmp_path):
    assert _corpus(spark, tmp_path, [], "some item of the benchmark with words enough").count() == 0
