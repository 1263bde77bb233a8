"""Exact search and source mixing on small tables made up for the tests."""

import numpy as np
import pytest

from tumbletally.llm.ball_tree import top_inner_products
from tumbletally.llm.mixture import mix_sources


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, (700, 8))
    x[5] = x[6] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 6), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = top_inner_products(vectors, vectors.where("vec_id % 50 = 5 or vec_id >= 900"), shard_rows=150, query_rows=6).collect()
    q = np.floor(256 * x)
    for own in range(5, 700, 50):
        wanted = sorted((-int(s), i) for i, s in enumerate(q @ q[own]) if i != own)[:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == own)
        assert mine == [(k + 1, i, -s) for k, (s, i) in enumerate(wanted)]
    assert {r["query_id"] for r in got} == set(range(5, 700, 50))
    assert top_inner_products(vectors.limit(0), vectors).count() == 0


def test_repeated_rows_take_one_place(spark):
    """A vector stored six times, also as a query, leaves room for the other neighbours."""
    rows = [(1, [9.0, 0.0])] * 6 + [(i, [float(i % 7), 1.0]) for i in range(2, 40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    wanted = {own: sorted({(-int(65536 * np.dot(v, dict(rows)[own])), i) for i, v in rows if i != own})[:5] for own in (1, 2)}
    for shard_rows in (100, 12):
        got = top_inner_products(vectors, vectors.where("vec_id <= 2"), shard_rows=shard_rows).collect()
        assert {own: sorted((-r["score"], r["vec_id"]) for r in got if r["query_id"] == own) for own in (1, 2)} == wanted


def test_mixture_meets_its_targets(spark):
    sizes = {"a": 3000, "b": 40, "c": 2000, None: 900, "d": 0}
    rows = [(f"{s}{i}", "w " * (n // 10), s) for s, n in sizes.items() for i in range(10)] + [("x", None, "a")]
    documents = spark.createDataFrame([(i, t, s) for i, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string")
    got = mix_sources(documents).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert by["target"].sum() == pytest.approx(sum(sizes.values()))
    assert (abs(by["target"] - by["taken"]) <= 3).all()
    again = mix_sources(documents).toPandas()
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert mix_sources(documents.limit(0)).count() == 0
