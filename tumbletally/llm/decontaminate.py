"""Benchmark passages inside documents, found by the q-gram lemma.

A passage of m characters that occurs with at most e edits shares at least
m - q + 1 - q * e of its q-grams with the document, all within e + 1
neighbouring diagonals (document position minus passage position). Shared
q-grams are counted in overlapping bands of diagonals; bands that reach the
bound are verified by banded alignment. Short passages use shorter q-grams, so
that the bound is one or more for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
EDIT_RATE = 0.1
_TABLE_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def folded(text: str | None) -> np.ndarray:
    """One byte a character: A-Z in lower case, white space as a space, other characters folded."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    out = (codes ^ (codes >> 8)).astype(np.uint8)
    out[(codes >= 65) & (codes <= 90)] += 32
    out[(codes >= 9) & (codes <= 13)] = 32
    return out


def grams(chars: np.ndarray, q: int = Q) -> np.ndarray:
    """The q-gram at each position as a 64-bit number, for ``q`` up to eight."""
    if len(chars) < q:
        return np.zeros(0, dtype="<u8")
    padded = np.concatenate([chars, np.zeros(Q - q, dtype=np.uint8)])
    whole = np.ndarray((len(chars) - q + 1,), dtype="<u8", buffer=padded, strides=(1,))
    return whole if q == Q else whole & np.uint64(2 ** (8 * q) - 1)


def gram_length(size: int, edit_rate: float) -> int:
    """The longest q-gram, up to eight, that a passage of ``size`` characters keeps through all its edits."""
    return min(Q, max(1, size // (int(edit_rate * size) + 1))) if size >= Q else Q


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a part of the text, and where that part ends.

    Only diagonals from ``low`` to ``high`` are followed. Where more than
    ``most`` edits are needed, some number above ``most`` comes back.
    """
    steps = np.arange(high - low + 1)
    padded = np.full(len(passage) + len(steps) + 1, 256, dtype=np.int64)
    first, last = max(0, low), min(len(text), low + len(padded))
    if last > first:
        padded[first - low:last - low] = text[first:last]
    cost = np.where(steps + low >= 0, 0, -(steps + low))
    for i, c in enumerate(passage):
        moved = cost + (padded[i:i + len(steps)] != c)
        moved[:-1] = np.minimum(moved[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(moved - steps) + steps
        if i % 8 == 7 and cost.min() > most:  # further characters never lower the least cost
            break
    best = int(cost.argmin())
    return int(cost[best]), len(passage) + low + best


class PassageIndex:
    """q-grams of a block of passages, given by ``folded``, with their positions."""

    def __init__(self, ids: list[int], passages: list[np.ndarray], edit_rate: float = EDIT_RATE, q: int = Q) -> None:
        self.ids = ids
        self.chars = passages
        self.q = q
        self.edits = np.array([int(edit_rate * len(c)) for c in self.chars], dtype=np.int64)
        sizes = np.array([len(c) for c in self.chars], dtype=np.int64)
        self.least = np.maximum(1, sizes - q + 1 - q * self.edits)
        every = [grams(c, q) for c in self.chars]
        keys = np.concatenate([*every, np.zeros(0, dtype="<u8")])
        order = np.argsort(keys, kind="stable")
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(ids)), [len(g) for g in every])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in every] + [np.zeros(0, dtype=np.int64)])[order].astype(np.int64)
        self.table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.table[(self.keys * _SPREAD) >> np.uint64(64 - _TABLE_BITS)] = True
        self.short = [(k, c.tobytes()) for k, c in enumerate(self.chars) if 0 < len(c) < Q]

    def find(self, chars: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(passage id, start, end, edits)`` of each passage in a folded text, at its best place."""
        found = []
        if self.short:
            raw = chars.tobytes()
            found = [(self.ids[k], raw.find(c), raw.find(c) + len(c), 0) for k, c in self.short if c in raw]
        own = grams(chars, self.q)
        if not len(own) or not len(self.keys):
            return found
        where = np.flatnonzero(self.table[(own * _SPREAD) >> np.uint64(64 - _TABLE_BITS)])
        slot = np.minimum(np.searchsorted(self.keys, own[where]), len(self.keys) - 1)
        real = self.keys[slot] == own[where]
        where, slot = where[real], slot[real]
        if not len(where):
            return found
        n = self.count[slot]
        entry = np.repeat(self.first[slot] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        item, diagonal = self.item[entry], np.repeat(where, n) - self.at[entry]
        # Bands are 2 (e + 1) wide and start every e + 1 diagonals, so each q-gram counts in two.
        band = diagonal // (self.edits[item] + 1)
        keys = np.concatenate([item * 2**40 + band + 2**39, item * 2**40 + band - 1 + 2**39])
        keys, counts = np.unique(keys, return_counts=True)
        best: dict[int, tuple[int, int, int]] = {}
        for key in keys[counts >= self.least[keys >> 40]]:
            k, band_no = int(key >> 40), int(key % 2**40 - 2**39)
            width, passage = int(self.edits[k]) + 1, self.chars[k]
            low = band_no * width
            edits, end = align(passage, chars, low, low + 2 * width - 1, width - 1)
            if edits < width and (k not in best or edits < best[k][0]):
                back, length = align(passage[::-1], chars[:end][::-1], 0, width, edits)
                best[k] = (edits, end - length if back == edits else end - len(passage), end)
        return found + [(self.ids[k], max(0, s), e, d) for k, (d, s, e) in sorted(best.items())]


def find_passages(documents: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE,
                  block_chars: int = 20_000_000) -> DataFrame:
    """``(doc_id, item_id, start, end, edits, similarity)`` for every document that holds a passage.

    ``benchmark`` has ``item_id`` and ``text``. Its passages are stated in
    blocks of about ``block_chars`` characters, and every block meets all
    documents. Case and the kind of white space are ignored. Passages of fewer
    than eight characters must occur unchanged; empty or null ones occur
    nowhere. ``start`` and ``end`` are characters of the document.
    """
    wanted = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "item_id is not null and length(text) > 0")
    total = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_chars
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id long, start long, end long, " \
             "edits int, similarity double"
    texts = documents.select("doc_id", F.col("text").cast("string"))
    out = documents.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas().sort_values(["item_id", "text"])
        groups: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, chars in zip(part["item_id"].tolist(), map(folded, part["text"]), strict=True):
            groups.setdefault(gram_length(len(chars), edit_rate), []).append((item, chars))
        indexes = [PassageIndex([i for i, _ in g], [c for _, c in g], edit_rate, q) for q, g in groups.items()]

        def find(frames: Iterator[pd.DataFrame], indexes: list[PassageIndex] = indexes) -> Iterator[pd.DataFrame]:
            for frame in frames:
                hits = [(d, i, s, e, n, 1 - n / max(1, e - s)) for d, t in zip(frame["doc_id"], frame["text"], strict=True)
                        for chars in [folded(t)] for index in indexes for i, s, e, n in index.find(chars)]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "start", "end", "edits", "similarity"])

        out = texts.mapInPandas(find, schema) if blocks == 1 else out.union(texts.mapInPandas(find, schema))
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    hit = find_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti").select(*documents.columns)
