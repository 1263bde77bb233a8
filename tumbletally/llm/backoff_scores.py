"""Language-model scores of documents by stupid backoff.

The model is a set of counts over the whole corpus. A word scores the share of
its predecessor's occurrences that it follows; where the pair is seen fewer
than twice, it scores its own frequency times 0.4. Documents are dealt into
blocks of bounded size. Each block asks for the corpus counts of what occurs in
it, once however often it occurs, and scores its documents with the answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbletally.llm.common import stored

BACKOFF = 0.4
LEAST_PAIRS = 2
#: Bytes of text in a block, on average.
BLOCK_BYTES = 1 << 23
#: An odd factor spreads keys evenly over 64 bits and keeps different ones apart.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def word_blocks(documents: DataFrame, blocks: int) -> DataFrame:
    """``(block, doc_id, words)`` for each text with words; ``words`` are 32-bit hashes in order."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return documents.where(text.rlike(r"[\p{L}\p{N}]")).select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).alias("block"), "doc_id", F.transform(words, lambda w: F.hash(w)).alias("words"))


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with all first bytes first, then all second ones and so on; small numbers compress well so."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _keys(texts: pa.Table) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Where each text starts, and for every word the keys of its pair, of its predecessor and of itself.

    The predecessor of a first word is the start mark, 0.
    """
    lists = texts["words"].combine_chunks()
    words = lists.flatten().to_numpy().view(np.uint32).astype(np.uint64)
    starts = np.cumsum([0, *lists.value_lengths().to_numpy()[:-1]])
    before = np.roll(words, 1)
    before[starts] = 0
    return starts, (key * SPREAD for key in (before << np.uint64(32) | words, before, words))


def corpus_counts(texts: DataFrame, ranges: int) -> DataFrame:
    """``(block, part, n)``: how often the corpus has each different key of the block, in ascending order of the keys.

    The keys of each kind are split into ``ranges``, and one ``part`` counts one range for all blocks.
    """
    edges = np.array([k * 2**64 // ranges for k in range(1, ranges)], dtype=np.uint64)

    def ask(texts: pa.Table) -> pa.Table:
        rows = []
        for kind, keys in enumerate(_keys(texts)[1]):
            known, n = np.unique(keys, return_counts=True)
            bounds = [0, *np.searchsorted(known, edges), len(known)]
            rows += [{"block": texts["block"][0].as_py(), "part": kind * ranges + k, "n": _packed(n[a:b]),
                      "keys": _packed(np.diff(known[a:b], prepend=np.uint64(0)))}
                     for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if a < b]
        return pa.Table.from_pylist(rows, pa.schema({"block": pa.int64(), "part": pa.int64(), "keys": pa.binary(), "n": pa.binary()}))

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in asked["keys"]]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(at, np.concatenate([_unpacked(n) for n in asked["n"]]))[at]
        found = np.split(n, np.cumsum([len(k) for k in keys])[:-1])
        return asked.select(["block", "part"]).append_column("n", pa.array([_packed(x) for x in found], pa.binary()))

    return (texts.groupBy("block").applyInArrow(ask, "block long, part long, keys binary, n binary")
            .groupBy("part").applyInArrow(answer, "block long, part long, n binary"))


def text_scores(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_backed, log_score)`` of each text with words.

    ``n_backed`` words were scored by their own count. Their scores still have to be divided by the size of the corpus.
    """
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    ranges = 1 + blocks // 2
    texts = word_blocks(documents, blocks)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("part")
        kinds = counts["part"].to_numpy() // ranges
        starts, keys = _keys(texts)
        pair, before, word = (
            np.concatenate([_unpacked(n) for n in counts.filter(pa.array(kinds == kind))["n"]])[np.unique(k, return_inverse=True)[1]]
            for kind, k in enumerate(keys))
        backed = pair < LEAST_PAIRS
        scores = np.log(np.where(backed, BACKOFF * word, pair / before))
        sums = [np.diff([*starts, len(backed)]), np.add.reduceat(backed.astype(np.int64), starts), np.add.reduceat(scores, starts)]
        return pa.table([texts["doc_id"], *sums], ["doc_id", "n_words", "n_backed", "log_score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (texts.groupBy("block").cogroup(corpus_counts(texts, ranges).groupBy("block"))
            .applyInArrow(score, f"doc_id {kind}, n_words long, n_backed long, log_score double"))


def backoff_scores(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, log_score, perplexity)`` for every document.

    ``log_score`` is the sum over all words. A text without words has no words,
    score 0 and no perplexity. Rows that share a ``doc_id`` are scored together.
    """
    scored = stored(text_scores(documents))
    total = scored.agg(F.sum("n_words")).first()[0] or 1
    summed = scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"),
                                          F.sum(F.col("log_score") - F.col("n_backed") * F.log(F.lit(total))).alias("log_score"))
    return (documents.select("doc_id").distinct().join(summed, "doc_id", "left")
            .select("doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("log_score", F.lit(0.0)).alias("log_score"),
                    F.exp(-F.col("log_score") / F.col("n_words")).alias("perplexity")))
