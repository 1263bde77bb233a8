"""Exact top-k search by inner product over ball trees.

Vectors are cut into shards, each with a ball tree of its own. A query visits
nodes in order of the largest inner product their ball allows and stops when
that bound falls below the k-th best score found so far. The k-th score of the
first shard goes along with the query to all others, so that they prune from
the start.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbletally.llm.common import stored

LEAF = 64


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None = None
    children: tuple[Node, Node] | None = None


def build(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A ball tree over the rows of ``vectors``, split between two far points."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows].astype(float)
    centre = own.mean(axis=0)
    gaps = np.linalg.norm(own - centre, axis=1)
    node = Node(centre, float(gaps.max()))
    if len(rows) <= LEAF or node.radius == 0:
        node.rows = rows
        return node
    one = own[gaps.argmax()]
    other = own[np.linalg.norm(own - one, axis=1).argmax()]
    side = own @ (other - one)
    order = np.argsort(side, kind="stable")
    half = len(rows) // 2
    node.children = (build(vectors, rows[order[:half]]), build(vectors, rows[order[half:]]))
    return node


def search(tree: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
           least: float = -np.inf) -> list[tuple[int, int]]:
    """The tree's best rows that score ``least`` or more: at most ``k`` sorted pairs ``(-score, id)``, each once."""
    best: list[tuple[int, int]] = []
    size = float(np.linalg.norm(query))
    bound = lambda node: float(query @ node.centre) + size * node.radius
    waiting = [(bound(tree), tree)]
    while waiting:
        top, node = waiting.pop()
        # The margin covers rounding of the bound; equal scores must still be seen for the tie rule.
        if top + 1e-6 * (1 + abs(top)) < least:
            continue
        if node.children:
            waiting += sorted(((bound(c), c) for c in node.children), key=lambda x: x[0])
            continue
        scores = vectors[node.rows] @ query
        found = [(-int(scores[j]), int(ids[node.rows[j]])) for j in np.flatnonzero(scores >= least)
                 if ids[node.rows[j]] != own]
        best = sorted({*best, *found})[:k]
        if len(best) == k:
            least = max(least, -best[-1][0])
    return best


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       shard_rows: int = 20_000, query_rows: int = 2_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Components are quantised to
    ``floor(scale * x)``, so scores are exact integers. A query never finds its
    own id; ties go to the smaller id; fewer rows come back when there are
    fewer candidates. Vectors that are null, empty or hold a null or non-finite
    component take no part, and only vectors of equal length are compared.
    Queries are stated in blocks, and every block meets every shard.
    """

    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
                .where("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null"
                       " and not isnan(x) and abs(x) < double('infinity'))")
                .withColumn("n", F.size("embedding")))

    rows, asked = usable(vectors), usable(queries)
    parts = (rows.groupBy("n").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
             .join(asked.groupBy("n").agg(F.ceil(F.count("*") / query_rows).alias("blocks")), "n"))
    rows = (rows.join(parts, "n").withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards"))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    asked = stored(asked.join(parts, "n").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")))

    def find(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(wanted):
            x = np.floor(scale * np.stack(candidates["embedding"].to_numpy()))
            ids = candidates["vec_id"].to_numpy()
            tree = build(x)
            for own, vector, least in zip(wanted["vec_id"], wanted["embedding"], wanted["least"], strict=True):
                best = search(tree, x, ids, np.floor(scale * vector), own, k, -np.inf if np.isnan(least) else least)
                out += [(own, i, -s) for s, i in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")

    def searched(candidates: DataFrame, wanted: DataFrame) -> DataFrame:
        keys = ["n", "shard", "block"]
        return (candidates.select(*keys, "vec_id", "embedding").groupBy(*keys)
                .cogroup(wanted.select(*keys, "vec_id", "embedding", "least").groupBy(*keys))
                .applyInPandas(find, "query_id long, vec_id long, score long"))

    first = stored(searched(rows.where("shard = 0"), asked.withColumn("shard", F.lit(0).cast("long"))
                            .withColumn("least", F.lit(None).cast("double"))))
    reached = first.groupBy("query_id").agg(
        F.when(F.count_distinct("vec_id", "score") >= k, F.min("score")).cast("double").alias("least")).withColumnRenamed("query_id", "vec_id")
    others = (asked.where("shards > 1").join(reached, "vec_id", "left")
              .withColumn("shard", F.explode(F.sequence(F.lit(1).cast("long"), F.col("shards") - 1))))
    found = first.union(searched(rows.where("shard > 0"), others)).distinct()
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("vec_id").alias("v")))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.v").alias("vec_id"),
                    (-F.col("hit.s")).alias("score")))
