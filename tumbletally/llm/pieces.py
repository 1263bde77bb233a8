"""SentencePiece encoding that keeps the byte span of every piece, and decoding.

A text is normalised by the character map compiled into the model: at each
place the longest source string that the map knows is replaced. Every character
of the normalised text remembers the byte it comes from, so each piece can be
projected back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Texts encoded before their pieces are handed on; bounds the memory of a task.
TEXTS_AT_ONCE = 256


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def byte_starts(text: str) -> np.ndarray:
    """The UTF-8 byte at which each character of ``text`` begins, then the length in bytes."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))


class Normaliser:
    """Longest-prefix replacement by a model's character map, then its rules for white space."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec, self.suffix = proto.normalizer_spec, proto.trainer_spec.treat_whitespace_as_suffix
        self.map = {}
        if self.spec.precompiled_charsmap:
            self.map = dict(SentencePieceNormalizer(model_proto=model).decompile())
            single = {re.escape(k) for k in self.map if len(k) == 1}
            double = {re.escape(k[0]): set() for k in self.map if len(k) > 1}
            for k in self.map:
                if len(k) > 1:
                    double[re.escape(k[0])].add(re.escape(k[1]))
            self.longest = max(map(len, self.map))
            # Only here can a source string begin.
            self.hint = re.compile(f"[{''.join(sorted(single))}]|[{''.join(sorted(double))}]"
                                   f"(?=[{''.join(sorted(set().union(*double.values())))}])")

    def replaced(self, text: str) -> tuple[str, np.ndarray]:
        """The mapped text, with the source byte of each of its characters and the end of the text."""
        starts = byte_starts(text)
        if not self.map:
            return text, starts
        out, sources, done, at = [], [], 0, self.hint.search(text)
        while at:
            i = at.start()
            n = next((n for n in range(min(self.longest, len(text) - i), 0, -1) if text[i:i + n] in self.map), 0)
            if n:
                new = self.map[text[i:i + n]]
                out += [text[done:i], new]
                sources += [starts[done:i], np.full(len(new), starts[i])]
                done = i + n
            at = self.hint.search(text, i + max(n, 1))
        return "".join([*out, text[done:]]), np.concatenate([*sources, starts[done:]])

    def __call__(self, original: str) -> tuple[str, np.ndarray]:
        """The normalised text and the source byte of each of its characters, then the end of the text."""
        text, source = self.replaced(original)
        strip = self.spec.remove_extra_whitespaces
        if strip:
            space = np.array([c == " " for c in text], dtype=bool)
            kept = np.flatnonzero(~(space & np.append(True, space[:-1])[:len(space)]))
            kept = kept[:-1] if len(kept) and space[kept[-1]] else kept
            text, source = "".join([text[i] for i in kept]), np.append(source[kept], source[-1])
        if self.spec.add_dummy_prefix and (text or original and not strip):
            text, source = (text + " ", np.append(source, source[-1])) if self.suffix else (
                " " + text, np.append(source[0], source))
        return (text.replace(" ", SPACE) if self.spec.escape_whitespaces else text), source


class PieceEncoder:
    """Cuts normalised texts into pieces and projects these back to the bytes of the original."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.normalise = Normaliser(model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(p.type == proto.SentencePiece.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        # The same vocabulary for texts that are normalised already.
        spec = proto.normalizer_spec
        spec.Clear()
        spec.name = "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.unknown = self.library.unk_id()
        # Characters that a piece adds; of one spelt out in bytes, the first byte counts.
        self.width = np.array([len(p.piece) if p.type != proto.SentencePiece.BYTE
                               else int(not 0x80 <= int(p.piece[1:-1], 16) < 0xC0) for p in proto.pieces])

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and the byte at which each begins in it."""
        normal = [self.normalise(t) for t in texts]
        found = self.library.encode([t for t, _ in normal], return_type="numpy", num_threads=1)
        return [(ids, source[self._begins(t, ids)].astype(np.int32)) for ids, (t, source) in zip(found, normal)]

    def _begins(self, text: str, ids: np.ndarray) -> np.ndarray:
        if (ids == self.unknown).any():  # such a piece stands for a run of characters that only the library tells
            return np.searchsorted(byte_starts(text), [p.begin for p in self.library.encode(text, return_type="proto").pieces])
        width = self.width[ids]
        return width.cumsum() - np.maximum(width, 1)


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, the piece ``ids`` of its whole text, where each piece ``starts`` and the text's ``n_bytes``.

    A piece spans the original bytes from its start to the start of the next
    one, or to ``n_bytes``. The bytes of a character outside the vocabulary
    are pieces of their own; they all start with the character, so the last
    one spans it. A null or empty text has no pieces. Rows stay as they are,
    repeated or without an id.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        for frame in frames:
            for i in range(0, len(frame), TEXTS_AT_ONCE):
                some = frame.iloc[i:i + TEXTS_AT_ONCE]
                texts = some["text"].fillna("").tolist()
                pieces = encoder.encode(texts)
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": [p for p, _ in pieces],
                                    "starts": [s for _, s in pieces],
                                    "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts]})

    # An integer column that holds a null loses digits in pandas, so the id travels as text.
    texts = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string").alias("text"))
    pieces = texts.mapInPandas(run, "doc_id string, ids array<int>, starts array<int>, n_bytes long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def piece_spans(encoded: DataFrame) -> DataFrame:
    """One row for each piece: ``doc_id, position, id, start, end``, in bytes of the original text."""
    ends = F.concat(F.slice("starts", 2, F.greatest(F.size("starts") - 1, F.lit(0))), F.array(F.col("n_bytes").cast("int")))
    return encoded.where("size(ids) > 0").select("doc_id", F.posexplode(F.arrays_zip("ids", "starts", ends.alias("ends")))).select(
        "doc_id", F.col("pos").alias("position"), F.col("col.ids").alias("id"), F.col("col.starts").alias("start"),
        F.col("col.ends").alias("end"))


def decode_pieces(ids: str, model: bytes):
    """The text that piece ids stand for, as a column; null stays null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield batch.map(lambda x: None if x is None else library.decode(x.tolist()) if len(x) else "")

    return decoded(ids)
