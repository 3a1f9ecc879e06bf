"""Extra columns may have any name, also one that an operator uses. All texts are made up for the tests."""

import pytest

from meterlab.llm import decontamination, minhash_dedup, mixing, quality_classifier, quality_rules, sharding, toxicity, url_filter

NAMES = ["shard", "mix", "measures", "base_failed", "kept", "max_symbol_rate", "score", "host", "path", "rule", "verdict", "block_score", "size", "place", "row", "node", "label", "key"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(f"w{(i * 7 + k) % 97}" for k in range(30)), "en", "a", f"https://site{i}.test/x", *["own"] * len(NAMES)) for i in range(12)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "lang string", "source string", "url string", *[f"{n} string" for n in NAMES]]))


def _check(got, docs, new, without=()):
    """All columns are there, and those that the operator does not replace are as they were."""
    assert sorted(got.columns) == sorted((set(docs.columns) | set(new)) - set(without))
    rows = got.collect()
    assert len(rows) == 12 and all(r[n] == "own" for r in rows for n in set(NAMES) - set(new))


def test_operators_keep_columns_they_do_not_replace(spark, docs):
    _check(sharding.sharded(docs, 3), docs, ["shard"])
    _check(mixing.mixed(docs), docs, ["mix"])
    _check(quality_rules.judged(docs), docs, ["measures", "base_failed", "kept"])
    labelled = spark.createDataFrame([(f"https://{'bad' if i % 2 else 'good'}{i}.test/", i % 2) for i in range(20)], "url string, label int")
    _check(url_filter.judged(docs, labelled), docs, ["host", "path", "rule", "verdict", "block_score"])
    _check(toxicity.scored(docs, toxicity.learned(["bad word", "fine"] * 9, [1, 0] * 9)), docs, ["score"], ["text"])
    _check(quality_classifier.scored(docs, quality_classifier.trained([], [])), docs, ["score"], ["text"])


def test_stages_return_the_columns_they_were_given(spark, docs):
    items = spark.createDataFrame([(1, "never seen here")], "item_id long, text string")
    for kept in (quality_rules.passing(docs), minhash_dedup.deduplicated(docs), decontamination.clean(docs, items), mixing.mixture(docs)):
        assert kept.columns == docs.columns and kept.count() > 0
