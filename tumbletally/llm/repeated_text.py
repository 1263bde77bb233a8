"""Removal of text that an earlier document already holds, by suffix sorting.

Every string of 50 bytes is told by its minimizer, the 16 bytes in it with the
least hash. Strings with one minimizer lie in a row and are cut out together as
a piece. Only pieces whose minimizer occurs in several documents can hold a
repeated string. They meet by minimizer, and each task sorts the suffixes of
its pieces with the difference-cover algorithm and compares neighbours. So the
text is spread by content, and no task sees more than its share. The pieces of
a phrase too common to be sorted at once are compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tumbletally.llm.common import stored
from tumbletally.llm.near_duplicates import mixed
from tumbletally.llm.suffix_order import suffix_order

LENGTH = 50
GRAM = 16
SEGMENT = 1 << 22
#: Bytes whose suffixes are sorted together, unless one minimizer has more.
SORTED_BYTES = 1 << 21


def words_at(raw: np.ndarray, offset: int, count: int) -> np.ndarray:
    """The eight bytes from each of ``count`` positions on, as numbers."""
    return np.ndarray((count,), dtype="<u8", buffer=raw, offset=offset, strides=(1,))


def pieces(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimizer, its place, and the first and one past the last string start of each piece of a text."""
    out = []
    for begin in range(0, len(raw) - LENGTH + 1, SEGMENT):
        part = np.frombuffer(raw[begin:begin + SEGMENT + LENGTH - 1], dtype=np.uint8)
        count = len(part) - GRAM + 1
        hashed = mixed(words_at(part, 0, count) * np.uint64(0x9E3779B97F4A7C15) + words_at(part, 8, count))
        least = hashed & np.uint64(~(2 * SEGMENT - 1) % 2**64) | np.arange(count, dtype=np.uint64)
        width, span = LENGTH - GRAM + 1, 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least & np.uint64(2 * SEGMENT - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        out.append((hashed[at[first]].view(np.int64), at[first] + begin, first + begin, np.append(first[1:], len(at)) + begin))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, dtype=np.int64),) * 4


def may_share(frame: pd.DataFrame) -> np.ndarray:
    """Which pieces ``(minimizer, place, content)`` can share a string with another one of their minimizer.

    A string of 50 bytes reaches at least 17 bytes beyond its minimizer on one
    side, so two pieces that share one have the same 17 bytes there.
    """
    reach = (LENGTH - GRAM) // 2
    ends = [(c[p - reach:p] if p >= reach else None, c[p + GRAM:p + GRAM + reach] if p + GRAM + reach <= len(c) else None)
            for c, p in zip(frame["content"], frame["place"], strict=True)]
    sides = pd.DataFrame(ends, columns=["left", "right"], dtype=object).assign(minimizer=frame["minimizer"].to_numpy())
    left, right = (sides.duplicated(["minimizer", c], keep=False) & sides[c].notna() for c in ("left", "right"))
    return (left | right).to_numpy()


def earlier_ranges(owners: np.ndarray, texts: list[bytes]) -> list[tuple[int, int, int]]:
    """``(text number, first, past last)`` of string starts that also occur in a text of a smaller owner."""
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    flat = np.zeros(sizes.sum() + len(texts), dtype=np.int64)
    raw = np.frombuffer(b"\0".join(texts) + b"\0" + bytes(LENGTH), dtype=np.uint8)
    flat[:] = raw[:len(flat)]
    flat[starts + sizes] = 256 + np.arange(len(texts))  # every text ends in a symbol of its own
    number = np.repeat(np.arange(len(texts)), sizes + 1)
    order = suffix_order(flat)
    order = order[order + LENGTH <= (starts + sizes)[number[order]]]
    differs = np.zeros(len(order), dtype=bool)
    differs[0] = True
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = words_at(raw, offset, len(flat))[order]
        differs[1:] |= word[1:] != word[:-1]
    group = np.flatnonzero(differs)
    least = np.minimum.reduceat(owners[number[order]], group)
    least = np.repeat(least, np.diff(np.append(group, len(order))))
    found = np.sort(order[least < owners[number[order]]])
    if not len(found):
        return []
    cut = np.flatnonzero(np.diff(found) != 1)
    low, high = found[np.concatenate([[0], cut + 1])], found[np.append(cut, len(found) - 1)] + 1
    base = starts[number[low]]
    return list(zip(number[low].tolist(), (low - base).tolist(), (high - base).tolist(), strict=True))


def _as_bytes(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("raw"))


def _shared_pieces(texts: DataFrame) -> DataFrame:
    """``(doc_id, start, strings, minimizer, place, piece, content)`` where several documents have the minimizer."""

    def list_minimizers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), 200):
                part = frame.iloc[k:k + 200]
                own = [np.unique(pieces(raw)[0]) for raw in part["raw"]]
                yield pd.DataFrame({"minimizer": np.concatenate(own),
                                    "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(x) for x in own])})

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent: set[bytes] = set()
        columns = ["doc_id", "start", "strings", "minimizer", "place", "piece", "content"]
        rows: list[tuple] = []
        for frame in frames:
            for doc_id, raw, shared in zip(frame["doc_id"], frame["raw"], frame["shared"], strict=True):
                minimizer, at, low, high = pieces(raw)
                keep = np.isin(minimizer, shared)
                content: list[bytes | None] = [raw[a:b + LENGTH - 1] for a, b in zip(low[keep], high[keep], strict=True)]
                piece = [hashlib.blake2b(c, digest_size=16).digest() for c in content]
                for k, digest in enumerate(piece):  # a task sends the bytes of a common piece once
                    if digest in sent:
                        content[k] = None
                    sent.add(digest)
                if len(sent) > 500_000:
                    sent.clear()
                numbers = (x[keep].tolist() for x in (low, high - low, minimizer, at - low))
                # Half the digest tells pieces of one minimizer apart.
                short = np.frombuffer(b"".join(piece), dtype=np.int64)[::2].tolist()
                rows.extend(zip(repeat(doc_id), *numbers, short, content))
                if len(rows) >= 20_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    by_minimizer = Window.partitionBy("minimizer").orderBy("doc_id")
    shared = (texts.mapInPandas(list_minimizers, "minimizer long, doc_id long")
              .withColumn("other", F.coalesce(F.lag("doc_id").over(by_minimizer), F.lead("doc_id").over(by_minimizer)))
              .where("other is not null").groupBy("doc_id").agg(F.collect_list("minimizer").alias("shared")))
    return texts.join(shared, "doc_id").mapInPandas(
        cut, "doc_id long, start long, strings long, minimizer long, place long, piece long, content binary")


def _first_of_each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each piece of a batch, with its least document, so that a common piece is not sent for every copy."""
    for frame in frames:
        grouped = frame.groupby(["minimizer", "piece"], sort=False, as_index=False)
        yield grouped.agg({"place": "first", "doc_id": "min", "content": "first"})


def crowded_ranges(owners: np.ndarray, places: np.ndarray, texts: list[bytes]) -> list[tuple[int, int, int]]:
    """The same as :func:`earlier_ranges` for the pieces of one minimizer, in little more memory than the pieces take.

    Equal strings have their minimizer at the same place. So the strings are
    compared one such place at a time, one string of each piece.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    strings = np.ndarray((len(raw) - LENGTH + 1,), dtype=f"S{LENGTH}", buffer=raw, strides=(1,))
    out = []
    for before in range(LENGTH - GRAM + 1):
        start = places - before
        held = np.flatnonzero((start >= 0) & (start + LENGTH <= sizes))
        if len(held):
            _, group = np.unique(strings[(starts + start)[held]], return_inverse=True)
            least = np.full(group.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, group, owners[held])
            found = held[least[group] < owners[held]]
            out.extend(zip(found.tolist(), start[found].tolist(), (start[found] + 1).tolist(), strict=True))
    return out


def _sorted_ranges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Suffix-sort rows that come ordered by minimizer, in runs of whole minimizers.

    The pieces of a minimizer that alone has more than ``SORTED_BYTES`` are compared string by string.
    """

    def ranges(frame: pd.DataFrame) -> pd.DataFrame:
        several = np.flatnonzero(frame["minimizer"].duplicated(keep=False))
        several = several[may_share(frame.iloc[several])]
        earlier: list[list[dict[str, int]]] = [[] for _ in range(len(frame))]
        owners, places, content = frame["owner"].to_numpy(), frame["place"].to_numpy(), frame["content"].to_numpy()
        minimizer = frame["minimizer"].iloc[several]
        crowded = frame["content"].iloc[several].str.len().groupby(minimizer.to_numpy()).transform("sum").to_numpy() > SORTED_BYTES
        found = []
        if not crowded.all():
            rows = several[~crowded]
            found.append((rows, earlier_ranges(owners[rows], content[rows].tolist())))
        for m in minimizer[crowded].unique():
            rows = several[(minimizer == m).to_numpy()]
            found.append((rows, crowded_ranges(owners[rows], places[rows], content[rows].tolist())))
        for rows, spans in found:
            for k, low, high in spans:
                earlier[rows[k]].append({"low": low, "high": high})
        return frame[["minimizer", "piece", "owner"]].assign(earlier=earlier)

    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += int(frame["content"].str.len().sum())
        if size >= SORTED_BYTES and held[0]["minimizer"].iloc[0] != frame["minimizer"].iloc[-1]:
            every = pd.concat(held)
            last = every["minimizer"] == every["minimizer"].iloc[-1]
            yield ranges(every[~last])
            held = [every[last]]
            size = int(held[0]["content"].str.len().sum())
    if held:
        yield ranges(pd.concat(held))


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document; ``kept`` is what remains, as bytes.

    A byte is removed if it lies in a string of 50 bytes that also occurs in a
    document with a smaller ``doc_id``. Texts count as UTF-8, null as empty,
    and are judged as they came in. Rows with a null ``doc_id`` are left out;
    rows that share a ``doc_id`` are not compared with each other.
    """
    texts = _as_bytes(documents.where("doc_id is not null"))
    keyed = stored(texts.select("doc_id", F.sha2("raw", 256).alias("key")).distinct())
    firsts = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))
    copies = stored(keyed.join(firsts, "key").select("doc_id", "key", (F.col("doc_id") > F.col("first")).alias("copy")))
    alone = texts.join(copies.where("not copy").select("doc_id").distinct(), "doc_id", "left_semi").where(F.length("raw") >= LENGTH)
    found = stored(_shared_pieces(alone))

    # One shuffle brings the copies of a piece together and all pieces of a minimizer into one task.
    heads = (found.select("minimizer", "piece", "place", "doc_id", "content")
             .mapInPandas(_first_of_each, "minimizer long, piece long, place long, doc_id long, content binary")
             .repartition("minimizer").groupBy("minimizer", "piece")
             .agg(F.first("place").alias("place"), F.min("doc_id").alias("owner"),
                  F.first("content", ignorenulls=True).alias("content")))
    known = (heads.sortWithinPartitions("minimizer")
             .mapInPandas(_sorted_ranges, "minimizer long, piece long, owner long, earlier array<struct<low:long,high:long>>"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.col("strings").alias("high")))
    spans = (found.select("doc_id", "start", "strings", "minimizer", "piece").join(known, ["minimizer", "piece"])
             .select("doc_id", "start", F.explode(F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("earlier"))).alias("s"))
             .select("doc_id", (F.col("start") + F.col("s.low")).alias("start"), (F.col("start") + F.col("s.high")).alias("end")))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # All that is known of a document is stored first. Its text is then moved once, when the shuffles of the search are gone.
    marks = stored(copies.groupBy("doc_id").agg(F.collect_set(F.when(F.col("copy"), F.col("key"))).alias("copied"))
                   .join(spans, "doc_id", "left"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, raw, copy, own in zip(frame["doc_id"], frame["raw"], frame["copy"], frame["spans"], strict=True):
                change = np.zeros(len(raw) + 1, dtype=np.int64)
                if copy and len(raw) >= LENGTH:
                    change[[0, -1]] = 1, -1
                elif own is not None:
                    np.add.at(change, [s["start"] for s in own], 1)
                    np.add.at(change, [s["end"] + LENGTH - 1 for s in own], -1)
                gone = np.cumsum(change)[:-1] > 0
                runs = np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]])) if len(raw) else 0
                kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(raw), len(raw) - len(kept), runs, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(marks, "doc_id")
            .select("doc_id", "raw", F.expr("size(copied) > 0 and array_contains(copied, sha2(raw, 256))").alias("copy"), "spans")
            .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
