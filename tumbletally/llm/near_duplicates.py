"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document is the weighted set of its five-word shingles, a shingle weighing
as often as it occurs. Every shingle sends arrivals of a Poisson process, with
its weight as the rate, to random registers; a register keeps the shingle that
arrived first. Once all registers are taken, shingles whose next arrival comes
after the latest of them stop early. Two documents agree in a register with
the probability Jaccard similarity of their weighted sets, so bands of
registers bring similar documents together. Candidates are then verified on
the shingles themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbletally.llm.common import WordCodes, stored
from tumbletally.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REGISTERS = 80
BAND_ROWS = 4
#: Four standard errors of the estimate below the threshold: nothing similar is estimated lower.
LEAST_ESTIMATE = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5
#: Most members of a bucket that meet in one task are twice this number.
BLOCK = 500
WORD = re.compile(r"\w+")


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit keys (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, codes: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word codes of a text, its distinct shingles and how often each occurs.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = np.array([codes[w] for w in WORD.findall((text or "").lower())], dtype=np.uint64)
    if not len(words):
        return words, words, words.astype(float)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    hashed = np.zeros(n, dtype=np.uint64)
    for j in range(min(SHINGLE_WORDS, len(words))):
        hashed = mixed(hashed + words[j:j + n] + np.uint64(0x9E3779B97F4A7C15))
    distinct, counts = np.unique(hashed, return_counts=True)
    return words, distinct, counts.astype(float)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash signatures (32 bits a register) of weighted sets ``(elements, weights)``.

    All sets advance together, one arrival of every active element a turn.
    Empty sets keep zeros.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    out = np.zeros(len(sets) * registers, dtype=np.uint32)
    if not len(owner):
        return out.reshape(-1, registers)
    element = np.concatenate([s for s, _ in sets])
    weight = np.concatenate([w for _, w in sets])
    time = np.zeros(len(element))
    first = np.full(len(out), np.inf)
    turn = 0
    while len(element):
        turn += 1
        draw = mixed(element + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
        at = owner * registers + (mixed(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        out[at[won]] = (element[won] >> np.uint64(32)).astype(np.uint32)
        last = first.reshape(-1, registers).max(axis=1)
        active = time < last[owner]
        element, weight, time, owner = element[active], weight[active], time[active], owner[active]
    return out.reshape(-1, registers)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets (1 for two empty ones).

    It is the sum, over shared elements i, of 1 / sum_j max(a_j / a_i, b_j / b_i).
    With equal weights it is the plain Jaccard similarity.
    """
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    union, at = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    x, y = np.zeros(len(union)), np.zeros(len(union))
    x[at[:len(a[0])]], y[at[len(a[0]):]] = a[1], b[1]
    pairs, counts = np.unique(np.stack([x, y]), axis=1, return_counts=True)
    shared = (pairs[0] > 0) & (pairs[1] > 0)
    total = 0.0
    for p, q, n in zip(*pairs[:, shared], counts[shared], strict=True):
        total += n / np.sum(counts * np.maximum(pairs[0] / p, pairs[1] / q))
    return total


def similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether two weighted sets of sorted elements reach the wanted similarity."""
    if a[1].max(initial=1) == b[1].max(initial=1) == 1 and len(a[0]) and len(b[0]):
        if min(len(a[0]), len(b[0])) < SIMILARITY * max(len(a[0]), len(b[0])):
            return False
        at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
        shared = np.count_nonzero(a[0][at] == b[0])
        return shared >= SIMILARITY * (len(a[0]) + len(b[0]) - shared) - 1e-9
    return probability_jaccard(a, b) >= SIMILARITY - 1e-9


def document_signatures(documents: DataFrame) -> DataFrame:
    """``(doc_id, key, signature)``; documents with equal word sequences have equal keys."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                keys, sets = [], []
                for text in part["text"]:
                    words, distinct, counts = shingles(text, codes)
                    sets.append((distinct, counts))
                    seen = words.tobytes() if len(words) else b"-" + (text or "").encode("utf-8", "surrogatepass")
                    keys.append(hashlib.md5(seen).digest())
                yield pd.DataFrame({"doc_id": part["doc_id"], "key": keys,
                                    "signature": list(signatures(sets).view(np.int32))})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        sign, "doc_id long, key binary, signature array<int>")


def _buckets(texts: DataFrame) -> DataFrame:
    """``(bucket, node)``: the bands of each signature."""
    bands = F.array(*(F.xxhash64(F.lit(i), *(F.col("signature")[i * BAND_ROWS + j] for j in range(BAND_ROWS)))
                      for i in range(REGISTERS // BAND_ROWS)))
    return texts.select("node", F.posexplode(bands).alias("band", "bucket"))


def _agreement(a: str, b: str):
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x) / REGISTERS


def _leader_pairs(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's leader, where the signatures agree enough.

    The leader is the least node under a different order for every band, so a
    member of a large group meets many others without anyone listing pairs.
    """
    order = F.xxhash64(F.lit(17), "band").bitwiseAND(F.lit(2**62 - 1))
    leaders = (buckets.groupBy("band", "bucket")
               .agg(F.min(F.col("node").bitwiseXOR(order)).alias("least"), F.count("*").alias("size"))
               .where("size > 1").select("band", "bucket", F.col("least").bitwiseXOR(order).alias("leader")))
    pairs = (buckets.join(leaders, ["band", "bucket"]).where("node != leader")
             .select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct())
    signed = texts.select("node", "signature")
    return (pairs.join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b")
            .select("a", "b", _agreement("sa", "sb").alias("estimate")).where(F.col("estimate") >= LEAST_ESTIMATE))


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose shingle sets have at least the wanted similarity."""

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for frame in frames:
            keep = [similar(shingles(x, codes)[1:], shingles(y, codes)[1:])
                    for x, y in zip(frame["ta"], frame["tb"], strict=True)]
            yield frame.loc[keep, ["a", "b"]]

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (pairs.select("a", "b").join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
            .mapInPandas(verify, "a long, b long"))


def _apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose ends are in different classes so far."""
    named = [classes.select(F.col("node").alias(c), F.col("component").alias("c" + c)) for c in "ab"]
    return (pairs.join(named[0], "a", "left").join(named[1], "b", "left")
            .where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select(*pairs.columns))


def links_in_block(frame: pd.DataFrame) -> pd.DataFrame:
    """Links that join the classes of a block's members, tested where members share no earlier band."""
    codes = WordCodes()
    band = int(frame["band"].iloc[0])
    signed = np.stack(frame["signature"].to_numpy())
    rows = signed.view(np.uint32).astype(np.uint64).reshape(len(frame), -1, BAND_ROWS)
    bands = mixed(mixed(rows[:, :, 0] << np.uint64(32) | rows[:, :, 1]) + (rows[:, :, 2] << np.uint64(32) | rows[:, :, 3]))
    node, block = frame["node"].to_numpy(), frame["own"].to_numpy()
    component = frame["component"].to_numpy()
    across = frame["high"].iloc[0] != frame["low"].iloc[0]
    _, group, sizes = np.unique(component, return_inverse=True, return_counts=True)
    largest = group == sizes.argmax()  # its members only answer, they never ask
    sets = [shingles(text, codes)[1:] for text in frame["text"]]
    count, total = (np.array([f(x) for x in sets]) for f in (lambda x: len(x[0]), lambda x: x[1].sum()))
    plain = count == total  # every shingle occurs once
    owner = np.repeat(np.arange(len(sets)), count)
    known, element = np.unique(np.concatenate([x[0] for x in sets]), return_inverse=True)
    share = np.concatenate([x[1] for x in sets]) / total[owner]
    found = []
    for k in np.flatnonzero(~largest):
        other = group != group[k]
        other[:k] &= largest[:k]
        if across:
            other &= block != block[k]
        rest = np.flatnonzero(other)
        rest = rest[(bands[rest] == bands[k]).argmax(axis=1) == band]
        rest = rest[(signed[rest] == signed[k]).mean(axis=1) >= LEAST_ESTIMATE]
        if not len(rest):
            continue
        # What two texts have in common of their shares bounds their similarity from above, and
        # gives the number of common shingles where each occurs once.
        own = np.zeros(len(known))
        own[element[owner == k]] = share[owner == k]
        common = np.bincount(owner, np.minimum(own[element], share), len(sets))[rest]
        shared = common * np.maximum(count[rest], count[k])
        both_plain = plain[rest] & plain[k]
        likely = np.where(both_plain, shared / (count[rest] + count[k] - shared), common) >= SIMILARITY - 1e-9
        for j in rest[likely]:
            if group[j] != group[k] and similar(sets[k], sets[j]):  # else joined by an earlier link
                group[group == group[j]] = group[k]
                found.append((max(node[k], node[j]), min(node[k], node[j])))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _remaining_links(buckets: DataFrame, texts: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links within buckets that still span several classes.

    A leader has met all members, so only buckets of three and more can hide a
    link. Their members meet in blocks of bounded size. A pair is compared in
    the first band it shares. A link joins two classes for the rest of the
    block, so a block returns fewer links than it has members, and texts are
    compared only while their classes are apart.
    """
    held = buckets.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spans = (held.groupBy("band", "bucket")
             .agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("size > 2 and low != high").select("band", "bucket", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    whole = documents.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string"))
    members = (held.join(spans, ["band", "bucket"]).join(texts.select("node", "signature"), "node")
               .join(whole, "node")
               .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("band", "bucket", "node", "component", "signature", "text", "own",
                       F.greatest("own", "other").alias("high"), F.least("own", "other").alias("low")))

    return members.groupBy("band", "bucket", "high", "low").applyInPandas(links_in_block, "a long, b long").distinct()


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``(doc_id, class_id, copies)`` for every document.

    A class is a connected component of links between texts whose similarity
    is at least 0.8; it is named by its least ``doc_id``, and ``copies`` is the
    number of its documents. Documents with the same words in the same order
    are always in one class. A text without words belongs with equal texts
    only; null counts as empty. A repeated ``doc_id`` gives a row each time.
    Rows with a null ``doc_id`` are left out.
    """
    documents = documents.where("doc_id is not null")
    signed = stored(document_signatures(documents))
    firsts = signed.groupBy("key").agg(F.min("doc_id").alias("node"))
    members = stored(signed.select("doc_id", "key").join(firsts, "key").select("doc_id", "node"))
    texts = stored(signed.join(members.where("doc_id = node").select("doc_id").distinct(), "doc_id")
                   .select(F.col("doc_id").alias("node"), "signature").dropDuplicates(["node"])
                   .where(F.exists("signature", lambda x: x != 0)))
    buckets = _buckets(texts)
    candidates = stored(_leader_pairs(buckets, texts))

    # One partner for each text joins most classes; what is then still apart is verified in full.
    best = candidates.groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
    links = stored(_verified(best, documents))
    classes = stored(connected_components(links))
    links = stored(links.union(_verified(_apart(candidates.join(best, ["a", "b"], "left_anti"), classes), documents)))
    classes = stored(connected_components(links))
    more = stored(_remaining_links(buckets, texts, classes, documents))
    if not more.isEmpty():
        classes = stored(connected_components(links.union(more)))

    named = members.join(classes, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("class_id"))
    return named.join(named.groupBy("class_id").agg(F.count("*").alias("copies")), "class_id").select(
        "doc_id", "class_id", "copies")


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, the one with the least ``doc_id``; columns unchanged."""
    firsts = near_duplicate_classes(documents).where("doc_id = class_id").select("doc_id").distinct()
    return documents.join(firsts, "doc_id", "left_semi").select(*documents.columns)
