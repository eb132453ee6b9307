"""The steps from raw documents to packed sequences, one after the other, over small made-up tables."""

import numpy as np
import pytest

from hubcast.llm import mixing, packing, quality, secrets, simhash

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"


def steps(docs, labels):
    kept = simhash.one_of_each(quality.keep_good(docs, labels), shingle=4, max_bits=4)
    return mixing.mixed(secrets.without_secrets(kept))


def test_two_runs_over_the_same_documents_agree(spark, tmp_path):
    """Also with shuffled joins and rows in other files, as large tables have."""
    draw = np.random.default_rng(4)
    words = ["".join(draw.choice(list("abcdefghij"), 5)) for _ in range(400)]
    texts = [" ".join(draw.choice(words, 30)) if i % 4 else "BUY !!! " * 20 for i in range(240)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)] + [(900, texts[1], "en", "a", 1), (901, None, None, None, None)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(240)], LABELS)
    results = []
    before = {name: spark.conf.get(name) for name in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for parts in (2, 5):
            path = str(tmp_path / str(parts))
            spark.createDataFrame(rows, DOCS).repartition(parts).write.parquet(path)
            results.append(sorted(map(repr, steps(spark.read.parquet(path), labels).collect())))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert results[0] == results[1] and len(results[0]) > 100
    assert not any("BUY" in row for row in results[0])


@pytest.mark.parametrize("labelled", [0, 3])
def test_no_documents_give_no_sequences(spark, labelled):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(labelled)], LABELS)
    docs = steps(spark.createDataFrame([], DOCS), labels)
    assert docs.count() == packing.pack(docs, packing.default_tokenizer()).count() == 0
