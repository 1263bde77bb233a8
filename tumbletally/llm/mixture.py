"""Mixing of sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of equally many words. Blocks go to the sources with
the highest quotients (target / 1, / 3, / 5, ...), then in the same way to the
shards of each source. A shard reads its documents in a seeded order and gives
its quota of blocks from the front, starting again when it is used up.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbletally.llm.common import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SHARD_WORDS = 200_000
BLOCKS_PER_SHARD = 100
LEAST_BLOCKS = 100_000


def apportion(parties: DataFrame, group: list[str], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group dealt to its parties by highest quotients.

    Rounding weight / divisor gives nearly all seats; the few that are missing
    or too many go by the next quotients, so only those are listed.
    """
    own = Window.partitionBy(*group)
    share = F.when(F.sum(weight).over(own) > 0, F.col(weight) / F.sum(weight).over(own)).otherwise(0.0)
    rough = (parties.withColumn("_share", share)
             .withColumn("_base", F.floor(F.col("_share") * F.col(seats) + 0.5))
             .withColumn("_missing", F.when(F.sum(weight).over(own) > 0, F.col(seats) - F.sum("_base").over(own)).otherwise(0))
             .withColumn("_most", F.ceil(F.col("_share") * (F.abs("_missing") + F.count("*").over(own))).cast("int") + 1))
    turn = F.when(F.col("_missing") > 0, F.col("_base") + F.col("_turn")).otherwise(F.col("_base") - 1 - F.col("_turn"))
    order = Window.partitionBy(*group).orderBy(
        F.when(F.col("_missing") > 0, -F.col("_quotient")).otherwise(F.col("_quotient")), "party")
    moved = (rough.where("_missing != 0 and _share > 0")
             .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("_most"))))
             .withColumn("_seat", turn).where("_seat >= 0")
             .withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") + 1))
             .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= F.abs("_missing"))
             .groupBy(*group, "party").agg(F.sum(F.signum("_missing")).cast("long").alias("_moved"))
             .toDF(*(f"_{c}" for c in [*group, "party"]), "_moved"))
    # Null-safe, since a source may be null.
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, "party"]))
    return rough.join(moved, same, "left").select(
        *parties.columns, (F.col("_base") + F.coalesce("_moved", F.lit(0))).alias("quota"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target``, the words wanted from each source ``(source, source_size)``.

    Sources in order of their code points, null last, weigh 5, 2, 1 and so on
    in turn. Targets share all words by weight. None exceeds three times its
    source; the excess is shared again until that holds for all.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = stored(sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1))
                                         .cast("double")).withColumn("most", F.col("source_size") * MOST_REPEATS))
    level, before = 0.0, -1.0
    while level != before:
        full = F.col("most") <= F.col("weight") * level
        total, capped, open_weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most")).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, max(level, (total - capped) / open_weight) if open_weight else level
    return weighted.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * level)).drop("weight", "most")


def word_count(text: str = "text") -> Column:
    """Words between white space; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, seed: int = 11) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every document.

    ``taken`` counts the words that the mix takes of a document, repeats
    included: three times its size at most, and for the last document of a
    quota a part of it. Equal input gives equal output. An empty table gives
    an empty mix.
    """
    sized = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"), word_count().alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = stored(sources.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS))))
    total, shards = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("shards"), F.lit(0))).first()
    blocks = min(total, LEAST_BLOCKS + BLOCKS_PER_SHARD * shards)
    block_words = total / blocks if blocks else 0.0
    quotas = stored(apportion(sources.withColumn("party", F.col("source")).withColumn("all", F.lit(1))
                              .withColumn("blocks", F.lit(blocks)), ["all"], "target", "blocks")
                    .select("source", "source_size", "target", "shards", "quota"))

    quotas = quotas.withColumnRenamed("source", "named")
    dealt = (sized.join(quotas, F.col("source").eqNullSafe(F.col("named")))
             .select("doc_id", "source", "size", "source_size", "target", "shards", F.col("quota").alias("seats"))
             .withColumn("party", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("shards"))))
    parts = (dealt.groupBy("source", "party").agg(F.sum("size").alias("shard_size"), F.first("seats").alias("seats")))
    parts = (apportion(parts, ["source"], "shard_size", "seats")
             .withColumn("words", F.least(F.floor(F.col("quota") * block_words), F.col("shard_size") * MOST_REPEATS))
             .select(F.col("source").alias("s"), F.col("party").alias("p"), "shard_size", "words"))
    order = (Window.partitionBy("source", "party").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rest = F.col("words") % F.col("shard_size") - (F.col("_through") - F.col("size"))
    taken = (F.floor(F.col("words") / F.col("shard_size")) * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
    return (dealt.withColumn("_through", F.sum("size").over(order))
            .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("party") == F.col("p")))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("shard_size") > 0, taken).otherwise(0).cast("long").alias("taken")))
