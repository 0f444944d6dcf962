"""The stages of the corpus pipeline keep clean documents and the user's columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def made_up_language(seed: int) -> list[str]:
    """Words of a made-up language: each has letters of its own."""
    rng = np.random.default_rng(seed)
    letters = [chr(0x4E00 + 40 * seed + i) for i in range(40)]
    return ["".join(rng.choice(letters, rng.integers(2, 8))) for _ in range(400)]


def test_many_languages_stay(spark, documents):
    rng = np.random.default_rng(1)
    rows = [(100 * k + i, " ".join(rng.choice(words, 80)), f"l{k:02}", "a")
            for k in range(30) for words in [made_up_language(k)] for i in range(12)]
    kept = corpus_pipeline.drop_without_language(spark, documents(rows + [(9999, "12 34 !", None, "a")]), "")
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows}


def test_further_columns_and_repeated_ids_lose_nothing(spark, documents, tmp_path):
    text = "the same long line of several plain words stands here once more and ends"
    rows = [(1, text, "en", "a"), (2, text, "en", "b"), (3, text, "en", "c"), (3, "another text without a copy", "en", "c")]
    docs = documents(rows)
    for name in ("score", "predicted", "n_removed", "doc", "fit", "component_id", "count"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert all(r["n_removed"] == f"n_removed{r.doc_id}" and r["doc"] == f"doc{r.doc_id}" for r in found)
        assert {r.doc_id for r in found} >= {1, 3} and "another text without a copy" in {r.text for r in found}
