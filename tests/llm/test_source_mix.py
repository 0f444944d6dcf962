"""Mixes of sources against targets found by hand."""

from __future__ import annotations

from collections import Counter

from velocast.llm.source_mix import mix

WEIGHTS = "source string, weight double"


def taken_by_source(rows) -> Counter:
    out = Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        out[r.source] += r.taken
    return out


def test_sources_reach_their_targets(spark, documents):
    docs = documents([(i, "word " * n, "en", s) for i, (n, s) in enumerate(
        [(100, "a")] * 10 + [(7, "b")] * 100 + [(3000, "c")] + [(5, None)] * 4 + [(0, "a"), (50, "unweighted")])])
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", 2.0), (None, 1.0), ("absent", 9.0)], WEIGHTS)
    rows = mix(docs, weights, 0.5).collect()
    # 2385 of 4770 words. The 4 short documents are full at 40 words; the others share 2345 by weight.
    wanted = {"a": 2345 / 2, "b": 2345 / 6, "c": 2345 / 3, None: 40, "unweighted": 0}
    assert len(rows) == 117 and {r.source for r in rows} == set(wanted)
    taken = taken_by_source(rows)
    assert sum(taken.values()) == 2385
    for r in rows:
        assert abs(r.target - wanted[r.source]) < 1e-6
    assert all(abs(taken[s] - t) <= len(wanted) for s, t in wanted.items())


def test_reruns_agree_and_equal_rows_count_one_by_one(spark, documents):
    docs = documents([(i % 7, "some words of a text", "en", f"s{i % 3}") for i in range(60)])
    weights = spark.createDataFrame([(f"s{i}", i + 1.0) for i in range(3)], WEIGHTS)
    first, again = (sorted(map(tuple, mix(d, weights, 1.2).collect())) for d in (docs, docs.repartition(5)))
    assert len(first) == 60 and first == again


def test_everything_is_taken_when_the_budget_allows_it(spark, documents):
    docs = documents(["one two three", "four", None, ""])
    weights = spark.createDataFrame([("site0", 1.0), ("site1", 5.0), ("site2", 1.0)], WEIGHTS)
    assert sorted(r.taken for r in mix(docs, weights, 9.0).collect()) == [0, 0, 2, 6]


def test_no_documents_and_no_words(spark, documents):
    weights = spark.createDataFrame([("site0", 1.0)], WEIGHTS)
    assert mix(documents([]), weights).count() == 0
    assert [(r.size, r.taken) for r in mix(documents([None, " "]), weights).collect()] == [(0, 0)] * 2
    assert [r.taken for r in mix(documents(["a b"]), weights.where("false")).collect()] == [0]
