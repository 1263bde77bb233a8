"""A Merkle manifest: digests of all documents in one tree per language, and proofs for each document.

Leaves stand in the order of their ids, but are never sorted. Bitmaps of the ids,
kept as their non-empty 64-bit words, are merged across tasks. With the number
of ids before each word, the place of a leaf is a lookup and a count of bits.
Leaves then go into slots of blocks, each block is reduced to one digest, and the
digests of blocks are the leaves of the next, smaller table.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbletally.llm.common import stored

#: Levels of the tree that a task reduces at once; a block has up to 2 ** LEVELS nodes.
LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each ``-`` if null, else its byte count, ``:`` and its value.

    A keyword replaces the field of its name.
    """
    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(f) for f in FIELDS]), 256)


def tree_name(lang: str = "lang") -> Column:
    """The tree of a language; the name of the null language sorts first."""
    return F.coalesce(F.concat(F.lit("="), lang), F.lit(""))


def places(ids: DataFrame) -> DataFrame:
    """Bitmap words ``(tree, word, bits, before, nodes)`` of ``ids (tree, id)``.

    ``before`` counts the tree's ids in earlier words, and ``nodes`` all its
    ids. The counts are summed in four steps, by groups of 4,096 neighbours
    and then groups of groups, so that no window grows with the table: an id
    has 64 bits, of which the last step leaves 22.
    """
    words = ids.groupBy("tree", F.shiftright("id", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("bits"))
    steps = [words.select("tree", F.col("word").alias("key"), F.bit_count("bits").cast("long").alias("n"))]
    for _ in range(3):
        steps.append(steps[-1].groupBy("tree", F.shiftright("key", 12).alias("key")).agg(F.sum("n").alias("n")))
    earlier = "coalesce(sum(n) over (partition by {0} order by key rows between unbounded preceding and 1 preceding), 0L)"
    above = steps[-1].selectExpr("tree", "key as parent", earlier.format("tree") + " as base",
                                 "sum(n) over (partition by tree) as nodes")
    for step in reversed(steps[:-1]):
        inner = step.withColumn("parent", F.shiftright("key", 12)).selectExpr(
            "tree", "key", "parent", earlier.format("tree, parent") + " as inside")
        above = inner.join(above, ["tree", "parent"]).select(
            "tree", F.col("key").alias("parent"), (F.col("base") + F.col("inside")).alias("base"), "nodes")
    return words.join(above.withColumnsRenamed({"parent": "word", "base": "before"}), ["tree", "word"])


def place(id: str = "id") -> Column:
    """Place of an id in its tree, from 0, given its bitmap word."""
    return F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.expr(f"~shiftleft(-1L, int({id} & 63))")))


def reduce_block(digests: list[str], height: int) -> list[list[str]]:
    """All levels over a block's nodes up to ``height``; a node without a partner is hashed alone."""
    levels = [digests]
    for _ in range(height):
        last = levels[-1]
        levels.append([sha256("".join(last[i:i + 2]).encode()).hexdigest() for i in range(0, len(last), 2)])
    return levels


def siblings(levels: list[list[str]], slot: int) -> list[str]:
    """The partner of a slot's node on each level: ``<`` and its digest on the left, ``>`` on the right, or nothing."""
    path = []
    for height, level in enumerate(levels[:-1]):
        own = slot >> height
        path.append((">" if own % 2 == 0 else "<") + level[own ^ 1] if own ^ 1 < len(level) else "")
    return path


def _slots(block: pd.DataFrame) -> list[list[str]]:
    """The levels over a block; rows in one slot leave it to the smallest digest."""
    nodes = int(block["nodes"].iloc[0])
    height = min(LEVELS, (nodes - 1).bit_length())
    return reduce_block(block.groupby("place")["digest"].min().sort_index().tolist(), height)


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, then the table of their blocks, and so on until each tree has one node."""
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        above = (int(block["nodes"].iloc[0]) - 1 >> LEVELS) + 1
        return pd.DataFrame([(key[0], key[1], _slots(block)[-1][0], above)], columns=["tree", "place", "digest", "nodes"])

    tables, most = [leaves], leaves.agg(F.max("nodes")).first()[0] or 1
    while len(tables) == 1 or most > 1:
        tables.append(stored(tables[-1].select("tree", "place", "digest", "nodes").groupBy(
            "tree", F.shiftright("place", LEVELS)).applyInPandas(run, "tree string, place long, digest string, nodes long")))
        most = (most - 1 >> LEVELS) + 1
    return tables


def _descend(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the path to the root, given the path of each tree's last node; other columns of ``above`` stay."""
    passed = [c for c in above.columns if c not in ("tree", "place", "path")]

    def run(block: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        levels, first = _slots(block), int(block["place"].min())
        paths = {place: siblings(levels, place - first) + list(top["path"].iloc[0]) for place in block["place"].unique()}
        return block.assign(path=block["place"].map(paths), **{c: top[c].iloc[0] for c in passed})

    for nodes in reversed(tables[:-1]):
        kinds = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema]
                          + ["path array<string>", *[f"{c} string" for c in passed]])
        above = nodes.groupBy("tree", F.shiftright("place", LEVELS)).cogroup(
            above.select("tree", "place", "path", *passed).groupBy("tree", "place")).applyInPandas(run, kinds)
    return above


def merkle_manifest(documents: DataFrame, **kept: Column) -> DataFrame:
    """``doc_id, leaf, subroot, root`` and the ``path`` from leaf to root for every document.

    A tree joins the leaves of one language in the order of their ids, and a
    last tree the roots of all languages, of which there are few. ``kept`` adds
    string columns computed from a document. An id stands once in a tree: rows
    that repeat it with other content keep their own leaf but share the place
    of the one with the smallest digest, so only that one folds to the root. A
    null id counts as the smallest number.
    """
    leaves = stored(documents.select(
        tree_name().alias("tree"), F.col("doc_id").cast("string").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"), leaf_digest().alias("digest"),
        *[c.alias(name) for name, c in kept.items()]))
    placed = stored(leaves.withColumn("word", F.shiftright("id", 6)).join(places(leaves), ["tree", "word"]).select(
        "tree", place().alias("place"), "digest", "nodes", "doc_id", *kept))
    tables = _climb(placed)
    languages = tables[-1].select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"), "digest",
        F.count("*").over(Window.partitionBy()).alias("nodes"), F.col("tree").alias("language"))
    top = _climb(stored(languages))
    rooted = _descend(top, top[-1].select("tree", "place", F.array().cast("array<string>").alias("path"),
                                          F.col("digest").alias("root")))
    found = _descend(tables, rooted.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                                           F.col("digest").alias("subroot"), "root"))
    return found.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType), F.col("digest").alias("leaf"),
                        "subroot", "root", "path", *kept)


def fold(leaf: str, path: str = "path") -> Column:
    """The root that a leaf and the partners on its path give."""
    def step(node: Column, partner: Column) -> Column:
        digest = F.substring(partner, 2, 64)
        return F.sha2(F.when(partner.startswith("<"), F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(path, F.col(leaf), step)


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of the partners' digests, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.substring(p, 2, 64)), ""), 256)
