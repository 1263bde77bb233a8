"""Words that differ by one edit, and the frequent form behind each rare variant.

Two words differ by one inserted, deleted or replaced character exactly when
their common prefix and common suffix together reach the longer length minus
one. The edit lies in one of a few parts of the shorter word, so both words
share all characters outside that part. Words are dealt into tiles by what they
share, and a tile compares blocks of a padded matrix of code points.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbletally.llm.common import stored

#: Parts of a word; more parts give smaller tiles and more rows.
PARTS = 4
#: Words that stand in one tile; more words that share a key are dealt into pairs of blocks.
TILE = 1024
#: Word pairs compared at once.
PAIRS_AT_ONCE = 1 << 18


#: A word is a run of Latin letters; only A to Z are lower-cased.
LETTERS = re.compile("[a-z\u00C0-\u00FF]+")


def lower_ascii(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """``word, n``: how often each word of ``min_length`` characters or more stands in the whole texts.

    Words are counted in each task before they are shuffled. Null texts hold none.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: Counter[str] = Counter()
            for text in frame["text"].dropna():
                counts.update(LETTERS.findall(lower_ascii(text)))
            kept = [(w, n) for w, n in counts.items() if len(w) >= min_length]
            yield pd.DataFrame(kept, columns=["word", "n"])

    counted = documents.select(F.col("text").cast("string").alias("text")).mapInPandas(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def shared_keys(words: DataFrame) -> DataFrame:
    """``words`` once for each part that may hold the edit and each possible length of the shorter word.

    ``low`` and ``high`` bound the part, and ``shared`` holds the characters before and after it.
    """
    length, shorter, part = F.char_length("word"), F.col("at.shorter"), F.col("at.part")
    both = F.explode(F.expr(f"flatten(transform(array(length(word) - 1, length(word)), m -> "
                            f"transform(sequence(0, {PARTS - 1}), p -> struct(m as shorter, p as part))))"))
    low, high = (F.floor((part + k) * shorter / PARTS).cast("int") for k in (0, 1))
    return words.select("*", both.alias("at")).select(
        "word", "n", shorter.alias("shorter"), low.alias("low"), high.alias("high")).where("low < high").withColumn(
        "shared", F.concat(F.expr("left(word, low)"), F.lit("\0"), F.expr("right(word, shorter - high)"))).withColumn(
        "length", length)


KEY = ["shorter", "low", "shared"]


def tiles(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed`` with the pair of blocks ``(one, other)`` they are compared in.

    Up to ``TILE`` words under a key are one block. More are split by hash into
    blocks, and each pair of blocks is a tile of its own, so a hot key is spread.
    """
    large = keyed.groupBy(*KEY).agg(F.count("*").alias("words")).where(F.col("words") > TILE)
    split = keyed.join(large, KEY, "left").withColumn("blocks", F.ceil(F.coalesce("words", F.lit(1)) / TILE))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).alias("own")
    return split.select("*", own).withColumn("b", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        *keyed.columns, "own", F.least("own", "b").alias("one"), F.greatest("own", "b").alias("other"))


def code_points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Matrices of code points, one row a word: aligned left and, reversed, aligned right."""
    padded = np.array([w.ljust(width, "\0") for w in words], dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
    turned = np.array([w[::-1].ljust(width, "\0") for w in words], dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
    return padded, turned


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def near_pairs(tile: pd.DataFrame, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs one edit apart; ``first`` tells where each row's tile begins.

    Rows are compared with those at a fixed distance below them, in blocks, as long as both lie in one tile.
    """
    words = tile["word"].tolist()
    length, low, high, shorter, own = (tile[c].to_numpy() for c in ("length", "low", "high", "shorter", "own"))
    crossing = (tile["one"] != tile["other"]).to_numpy()
    ahead, behind = code_points(words, int(length.max()) + 1)
    found, rows, distance = [], np.arange(len(tile)), 1
    while len(rows := rows[rows + distance < len(tile)]) and len(rows := rows[first[rows] == first[rows + distance]]):
        # A pair is met only where its shorter word has this tile's length, and between blocks, not within one.
        fit = (np.minimum(length[rows], length[rows + distance]) == shorter[rows]) & (
            ~crossing[rows] | (own[rows] != own[rows + distance]))
        for a in np.array_split(rows[fit], fit.sum() // PAIRS_AT_ONCE + 1):
            b = a + distance
            longer, prefix = np.maximum(length[a], length[b]), _common(ahead[a], ahead[b])
            # The first difference falls into one part only, so a pair counts in one tile only.
            place = np.minimum(prefix, shorter[a] - 1)
            near = (prefix < longer) & (low[a] <= place) & (place < high[a])
            a, b, longer, prefix = a[near], b[near], longer[near], prefix[near]
            near = prefix + _common(behind[a], behind[b]) >= longer - 1
            found.append((a[near], b[near]))
        distance += 1
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _best(frame: pd.DataFrame) -> pd.DataFrame:
    """For each word of a frame of whole tiles the number of near words, and the most frequent of them."""
    new = (frame[[*KEY, "one", "other"]] != frame[[*KEY, "one", "other"]].shift()).any(axis=1).to_numpy()
    a, b = near_pairs(frame, np.maximum.accumulate(np.where(new, np.arange(len(frame)), 0)))
    word, n = frame["word"].to_numpy(), frame["n"].to_numpy()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    pairs = pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]}).sort_values(
        ["near_n", "near"], ascending=[False, True])
    return pairs.groupby("word", as_index=False).agg(n_near=("near", "size"), near=("near", "first"), near_n=("near_n", "first"))


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the tiles of a sorted partition; the last tile of a batch waits for the rest of it."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = (frame[[*KEY, "one", "other"]] == frame[[*KEY, "one", "other"]].iloc[-1]).all(axis=1).to_numpy()
        cut = len(frame) - int(last[::-1].argmin() if not last.all() else len(frame))
        rest = frame.iloc[cut:].reset_index(drop=True)
        if cut:
            yield _best(frame.iloc[:cut].reset_index(drop=True))
    if rest is not None:
        yield _best(rest)


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``words (word, n)``, each of them given once.

    ``n_near`` counts the words one edit away. The most frequent of these (the
    smallest in code-point order among equals) is a word's form if it is at
    least ``ratio`` (2 or more) times as frequent, and ``root`` follows the forms to the
    last. Null and empty words are left out.
    """
    words = stored(words.where("word != ''").select("word", F.col("n").cast("long").alias("n")))
    dealt = tiles(stored(shared_keys(words)))
    order = [*KEY, "one", "other"]
    near = dealt.repartition(*order).sortWithinPartitions(*order).mapInPandas(
        _compare, "word string, n_near long, near string, near_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(
        (-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best"))
    known = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= F.lit(ratio) * F.col("n"), F.col("best")).alias("best")).select(
        "word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    # Each step along the forms multiplies the frequency, so a chain is short. Every round doubles the steps taken.
    most = known.agg(F.max("n")).first()[0] or 1
    last = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1)) + 1 if most > 1 else 0):
        onward = last.select(F.col("word").alias("root"), F.col("root").alias("next"))
        last = stored(last.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return known.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The forms of all words of the corpus that are long and frequent enough; see :func:`spelling_forms`."""
    return spelling_forms(count_words(documents, min_length).where(F.col("n") >= min_count), ratio)
