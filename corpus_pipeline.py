"""The corpus preparation pipeline: stages that each take documents and hand on those they keep."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tumbletally.llm.common import read, stored
from tumbletally.llm.decontaminate import drop_contaminated
from tumbletally.llm.mixture import mix_sources
from tumbletally.llm.near_duplicates import keep_one_per_class
from tumbletally.llm.personal_data import mask_personal_data
from tumbletally.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that a classifier trained on the label table rejects."""
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that hold a benchmark passage."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that reveal it."""
    return mask_personal_data(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each with its size and the words taken of it, repeats included."""
    taken = mix_sources(docs).where("taken > 0").select("doc_id", "size", "source_size", "target", "taken")
    return docs.drop("size", "source_size", "target", "taken").join(taken, "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("source_mixture", source_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each stage's result before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
