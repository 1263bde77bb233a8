"""Toxicity scores from a convolutional text classifier.

Each word is the mean of hashed embeddings: one for the word and one for each
of its beginnings, so that unseen inflections of a known stem are recognised.
Filters of several widths slide over the whole text, each keeps its largest
response, and a logistic layer turns the responses into a probability. The
model learns from every labelled row: in each epoch all tasks start from the
same weights, learn from their own rows, and the changes are averaged. The
scores are then rescaled per language, so that one decision threshold suits
them all. The language is told from the text's own function words.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbletally.llm.common import stored

THRESHOLD = 0.7
BUCKETS = 1 << 17
BEGINNINGS = (4, 5, 6)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
WORD = re.compile(r"[^\W_]+")
EPOCHS = 4
#: Labelled rows that a task should learn from at least.
TASK_ROWS = 4000
#: Changes are summed as whole multiples of this, so that their order does not matter.
STEP = 2.0**-32

# Function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that it with was for on are this from by be",
    "de": "der die und das ist nicht ein eine den mit von zu sich auf für im dem",
    "fr": "le les des et est une du dans pour que qui sur pas avec au elle",
    "es": "el los las del y que en una por con para su al no se como más",
}
LANGUAGES = tuple(FUNCTION_WORDS)
_VOTES_OF = {w: tuple(int(w in words.split()) for words in FUNCTION_WORDS.values())
             for words in FUNCTION_WORDS.values() for w in words.split()}
_NO_VOTES = (0,) * len(LANGUAGES)


def _row(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


@lru_cache(maxsize=100_000)
def _rows_of_beginnings(start: str) -> tuple[int, ...]:
    return tuple(_row("^" + start[:n]) for n in BEGINNINGS)


class Vocabulary(dict):
    """Number of each word seen, with its embedding rows and the languages it speaks for."""

    def __init__(self) -> None:
        super().__init__()
        self._rows, self._votes = array("i"), array("b")

    def __missing__(self, word: str) -> int:
        self._rows.extend((_row(word), *_rows_of_beginnings(word[:max(BEGINNINGS)])))
        self._votes.extend(_VOTES_OF.get(word, _NO_VOTES))
        number = self[word] = len(self)
        return number

    def rows(self, words: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The embedding rows of the words with these numbers."""
        return np.frombuffer(self._rows, dtype=np.int32).reshape(-1, 1 + len(BEGINNINGS))[words].copy()

    def votes(self, words: np.ndarray) -> np.ndarray:
        """For each word a 1 under the languages it speaks for."""
        return np.frombuffer(self._votes, dtype=np.int8).reshape(-1, len(LANGUAGES))[words].copy()


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


@dataclass
class ToxicityModel:
    """Weights of the classifier and the probability that separates each language's classes."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[int, float] = field(default_factory=dict)

    def packed(self) -> np.ndarray:
        """All weights as rows of ``DIMENSIONS`` numbers, the embeddings first."""
        rest = np.concatenate([x.ravel() for x in (*self.filters.values(), *self.biases.values(), self.weights, np.array([self.bias]))])
        return np.concatenate([self.embeddings, np.resize(rest, (math.ceil(len(rest) / DIMENSIONS), DIMENSIONS))]).astype(np.float64)

    def add(self, change: np.ndarray) -> None:
        """Move all weights by ``change``, in the order of :meth:`packed`."""
        self.embeddings += change[:BUCKETS].astype(np.float32)
        rest, first = change[BUCKETS:].ravel(), 0
        for x in (*self.filters.values(), *self.biases.values(), self.weights):
            x += rest[first:first + x.size].reshape(x.shape).astype(np.float32)
            first += x.size
        self.bias += float(rest[first])

    def embedded(self, rows: np.ndarray) -> np.ndarray:
        """The mean of the embeddings in each row of ``rows``."""
        total = self.embeddings.take(rows[:, 0], axis=0)
        for k in range(1, rows.shape[1]):
            total += self.embeddings.take(rows[:, k], axis=0)
        return total / np.float32(rows.shape[1])

    def probabilities(self, texts: list[str | None], chunk_words: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
        """Raw probability and language number of each text."""
        out, langs = np.zeros(len(texts)), np.full(len(texts), -1)
        vocabulary = Vocabulary()
        docs: list[list[int]] = []
        first = size = 0
        for k, text in enumerate(texts):
            docs.append([vocabulary[w] for w in words_of(text)])
            size += len(docs[-1])
            if size >= chunk_words or k == len(texts) - 1:
                out[first:k + 1], langs[first:k + 1] = self._chunk(docs, vocabulary)
                docs, first, size = [], k + 1, 0
                if len(vocabulary) > 300_000:
                    vocabulary = Vocabulary()
        return out, langs

    def _chunk(self, docs: list[list[int]], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(d) for d in docs])
        pooled = np.zeros((len(docs), FILTERS * len(WIDTHS)), dtype=np.float32)
        langs = np.full(len(docs), -1)
        full = np.flatnonzero(lengths)
        if len(full):
            pad = max(WIDTHS) - 1  # padding keeps a filter from reading into the next text
            blank = len(vocabulary)
            flat = np.array(list(chain.from_iterable((*docs[k], *[blank] * pad) for k in full)), dtype=np.int64)
            starts = np.concatenate([[0], np.cumsum(lengths[full] + pad)[:-1]])
            bounds = np.stack([starts, starts + lengths[full]], axis=1).ravel()
            used = np.zeros(blank + 1, dtype=bool)
            used[flat] = True
            known, flat = np.flatnonzero(used), (np.cumsum(used) - 1)[flat]
            rows = vocabulary.rows(known[:-1])
            x = np.zeros((len(known), DIMENSIONS), dtype=np.float32)
            x[:-1] = self.embedded(rows)
            for n, width in enumerate(WIDTHS):
                response = (x @ self.filters[width][0]).take(flat, axis=0)
                for j in range(1, width):
                    response[:-j] += (x @ self.filters[width][j]).take(flat[j:], axis=0)
                top = np.maximum.reduceat(response, bounds, axis=0)[::2]
                pooled[full, n * FILTERS:(n + 1) * FILTERS] = np.maximum(top + self.biases[width], 0)
            votes = np.zeros((len(known), len(LANGUAGES)), dtype=np.int64)
            votes[:-1] = vocabulary.votes(known[:-1])
            heard = np.add.reduceat(votes.take(flat, axis=0), bounds, axis=0)[::2]
            langs[full] = np.where(heard.max(axis=1) > 0, heard.argmax(axis=1), -1)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30))), langs

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities rescaled so that each language's own threshold lands on ``THRESHOLD``."""
        p, langs = self.probabilities(texts)
        t = np.array([self.thresholds.get(k, self.thresholds[-1]) for k in langs])
        scaled = np.where(p >= t, THRESHOLD + (1 - THRESHOLD) * (p - t) / (1 - t), THRESHOLD * p / t)
        return np.clip(scaled, 0, 1)


def _initial(documents: np.ndarray, seen: np.ndarray, seed: int = 7) -> ToxicityModel:
    """The model before training, from the number of clean and toxic documents, in all and with each hashed feature.

    The first dimension starts as the smoothed log-odds of the feature.
    """
    rng = np.random.default_rng(seed)
    n = np.maximum(documents, 1)
    odds = np.log((seen[1] + 2) / (n[1] + 4)) - np.log((seen[0] + 2 * n[0] / n[1]) / (n[0] + 4 * n[0] / n[1]))
    embeddings = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.clip(odds, -3, 3)
    filters = {w: rng.normal(0, 0.05, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0] += 1 / w
    return ToxicityModel(embeddings, filters, {w: np.zeros(FILTERS, dtype=np.float32) for w in WIDTHS},
                         np.full(FILTERS * len(WIDTHS), 0.1, dtype=np.float32), -2.0)


def _numbered(texts: pd.Series) -> tuple[list[np.ndarray], np.ndarray]:
    """The word numbers of each text, and the embedding rows of each word."""
    vocabulary = Vocabulary()
    docs = [np.array([vocabulary[w] for w in words_of(t)], dtype=np.int32) for t in texts]
    return docs, vocabulary.rows()


def _features(labelled: DataFrame) -> np.ndarray:
    """How many clean and toxic documents have each hashed feature."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        for frame in frames:
            docs, rows = _numbered(frame["text"])
            for doc, toxic in zip(docs, frame["toxic"], strict=True):
                if len(doc):
                    seen[toxic, np.unique(rows[doc])] += 1
        at = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"at": at, "clean": seen[0, at], "toxic": seen[1, at]})

    total = (labelled.mapInPandas(count, "at long, clean long, toxic long").groupBy("at")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow().to_pandas())
    out = np.zeros((2, BUCKETS))
    out[:, total["at"]] = total[["clean", "toxic"]].to_numpy().T
    return out


def _learn(model: ToxicityModel, labelled: DataFrame, rate: float, seed: int) -> None:
    """One epoch over all rows; each weight moves by the mean change of the tasks that moved it."""
    columns = [f"c{k}" for k in range(DIMENSIONS)]

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, rng = model.packed(), np.random.default_rng(seed)
        for frame in frames:
            frame = frame.sort_values(["doc_id", "toxic"])
            docs, rows = _numbered(frame["text"])
            toxic = frame["toxic"].to_numpy(dtype=float)
            for k in rng.permutation(len(docs)):
                _step(model, rows, docs[k], toxic[k], rate)
        change = np.rint((model.packed() - before) / STEP).astype(np.int64)
        at = np.flatnonzero(change.any(axis=1))
        yield pd.DataFrame(change[at], columns=columns).assign(at=at)

    moved = (labelled.mapInPandas(learn, ", ".join(f"{c} long" for c in (*columns, "at"))).groupBy("at")
             .agg(F.count("*").alias("tasks"), *[F.sum(c).alias(c) for c in columns]).toArrow().to_pandas())
    change = np.zeros_like(model.packed())
    change[moved["at"]] = moved[columns].to_numpy() * STEP / moved[["tasks"]].to_numpy()
    model.add(change)


def _calibrate(model: ToxicityModel, labelled: DataFrame) -> None:
    """Set the thresholds by the probabilities of all rows, to four decimals."""

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            p, langs = model.probabilities(frame["text"].tolist())
            yield pd.DataFrame({"lang": langs, "p": np.rint(p * 10_000).astype(np.int64), "toxic": frame["toxic"]})

    found = (labelled.mapInPandas(measure, "lang long, p long, toxic long").groupBy("lang", "p")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toArrow().to_pandas())
    model.thresholds = {-1: _threshold(found)}
    for lang in range(len(LANGUAGES)):
        own = found[found["lang"] == lang]
        if own["toxic"].sum() >= 5 and (own["n"] - own["toxic"]).sum() >= 5:
            model.thresholds[lang] = _threshold(own)


def _step(model: ToxicityModel, rows: np.ndarray, doc: np.ndarray, toxic: float, rate: float) -> None:
    """One gradient step on one text; only the windows that won the pooling move."""
    if not len(doc):
        return
    x = np.zeros((len(doc) + max(WIDTHS) - 1, DIMENSIONS), dtype=np.float32)
    x[:len(doc)] = model.embedded(rows.take(doc, axis=0))
    pooled, best = [], []
    for width in WIDTHS:
        response = sum(x[j:j + len(doc)] @ model.filters[width][j] for j in range(width)) + model.biases[width]
        best.append(response.argmax(axis=0))
        pooled.append(np.maximum(response[best[-1], np.arange(FILTERS)], 0))
    features = np.concatenate(pooled)
    p = 1 / (1 + np.exp(-np.clip(features @ model.weights + model.bias, -30, 30)))
    error = np.float32(p - toxic)
    back = error * model.weights * (features > 0)
    model.weights -= rate * error * features
    model.bias -= rate * error
    for n, width in enumerate(WIDTHS):
        slope = back[n * FILTERS:(n + 1) * FILTERS]
        model.biases[width] -= rate * slope
        for j in range(width):
            at = best[n] + j
            model_filter = model.filters[width][j].copy()
            model.filters[width][j] -= rate * 0.1 * (x[at] * slope[:, None]).T
            inside = at < len(doc)
            moved = rate * (model_filter * slope).T[inside] / rows.shape[1]
            np.subtract.at(model.embeddings, rows[doc[at[inside]]], moved[:, None, :])


def _threshold(found: pd.DataFrame) -> float:
    """The probability with the best F1, halfway to the next lower one."""
    if not found["toxic"].any():
        return 0.7
    by_p = found.groupby("p")[["toxic", "n"]].sum().sort_index(ascending=False)
    f1 = 2 * by_p["toxic"].cumsum() / (by_p["n"].cumsum() + by_p["toxic"].sum())
    k = int(f1.to_numpy().argmax())
    below = by_p.index[k + 1] if k + 1 < len(by_p) else 0
    return float(np.clip((by_p.index[k] + below) / 20_000, 0.02, 0.98))


def labelled_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The text of each labelled document, its label and whether it is kept aside.

    Labels grow with the documents, so they are merged by id and never broadcast; each text is moved once.
    """
    return (documents.select("doc_id", F.col("text").cast("string").alias("text")).join(labels.hint("merge"), "doc_id")
            .withColumn("aside", F.expr("pmod(xxhash64(doc_id), 5) = 0")))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all labelled documents; only weights and counts of features come to the driver.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are ignored.
    A fifth of the documents, told by a hash of the id, is kept aside to
    calibrate the thresholds. With one class only, every text gets that
    class's score, and without any labelled document 0.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    tasks = math.ceil(usable.count() / TASK_ROWS) or 1
    labelled = stored(labelled_rows(documents, usable)).coalesce(tasks)
    learnt = labelled.where("not aside")
    sizes = {(r["aside"], r["toxic"]): r["count"] for r in labelled.groupBy("aside", "toxic").count().collect()}
    kinds = {toxic for _, toxic in sizes}
    if len(kinds) < 2:
        model = _initial(np.zeros(2), np.zeros((2, BUCKETS)))
        model.weights[:] = 0
        model.bias = 30.0 if kinds == {1} else -30.0
        model.thresholds = {-1: 0.7}
        return model
    model = _initial(np.array([sizes.get((False, toxic), 0) for toxic in (0, 1)]), _features(learnt))
    for epoch in range(EPOCHS):
        _learn(model, learnt, 0.05 / (1 + epoch), epoch)
    _calibrate(model, labelled.where("aside"))
    return model


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The score (0 to 1) of the whole text in column ``text``; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return score(F.col(text).cast("string"))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Every document with ``score`` and ``predicted`` (1 from ``threshold`` on, else 0).

    An empty text gets the score of a text without any signal. Columns that
    are already named ``score`` or ``predicted`` are replaced.
    """
    return (documents.withColumn("score", toxicity_score(model))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the classifier trained on ``labels`` does not reject, columns unchanged."""
    return documents.where(toxicity_score(fit_toxicity(documents, labels)) < threshold)
