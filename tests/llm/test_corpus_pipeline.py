"""The whole pipeline, on small texts made up for the tests."""

import os
import random

import pytest

import corpus_pipeline


def test_a_corpus_without_language_labels_is_kept(spark, workdir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(30)]
    rows = [(i, text, None) for i, text in enumerate([*texts, texts[0], None, "", "12 !?"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, workdir).collect()} == set(range(30)) - {5}
