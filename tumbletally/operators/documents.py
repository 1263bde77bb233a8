"""Result documents: the three kinds, their shapes, and collection maintenance.

One collection holds three kinds of document keyed by window end ``wt``,
device ``di`` and category ``c``. A reader tells them apart by which measure
is present: device-time truth (``sm1_inject_devicetime``), send-time truth
(``sm1_inject_sendtime``) and downstream results (``sm1``). Truth documents
write ``wt`` as ``yyyy-MM-dd HH:mm:ss``; downstream ones as ISO text with
``T`` and ``Z``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbletally.functions.timecols import normalize_window_time, utc_text
from tumbletally.schemas import DOC_COLUMNS, RESULT_DOCS

KINDS = ("devicetime", "sendtime", "downstream")

# The measure whose presence marks each kind, and the measures it carries.
KIND_MARKER = {
    "devicetime": "sm1_inject_devicetime",
    "sendtime": "sm1_inject_sendtime",
    "downstream": "sm1",
}
KIND_MEASURES = {
    "devicetime": ["sm1_inject_devicetime", "sm2_inject_devicetime"],
    "sendtime": ["sm1_inject_sendtime", "sm2_inject_sendtime"],
    "downstream": ["sm1", "sm2", "nbevents"],
}

DOWNSTREAM_WT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def conform(docs: DataFrame) -> DataFrame:
    """The twelve document columns in order and type; absent ones are null."""
    cols = []
    for field in RESULT_DOCS.fields:
        if field.name in docs.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return docs.select(*cols)


def filter_document_kind(docs: DataFrame, kind: str) -> DataFrame:
    """Documents of one kind, found by the presence of its marker measure."""
    return docs.where(F.col(KIND_MARKER[kind]).isNotNull())


def exclusive_kind() -> Column:
    """One kind per document: downstream first, then device time, then send time."""
    return (F.when(F.col("sm1").isNotNull(), F.lit("downstream"))
            .when(F.col("sm1_inject_devicetime").isNotNull(), F.lit("devicetime"))
            .when(F.col("sm1_inject_sendtime").isNotNull(), F.lit("sendtime")))


def filter_by_device(docs: DataFrame, device_id) -> DataFrame:
    """All documents of one device; ``device_id`` is a string or a column."""
    target = F.lit(device_id) if isinstance(device_id, str) else device_id
    return docs.where(F.col("di") == target)


def documents_of_first_device(docs: DataFrame) -> DataFrame:
    """All documents of the device that owns the document with the smallest ``doc_id``.

    The device is found by an aggregate and matched with a semi join against
    that single row, so nothing passes through the Spark driver.
    """
    first = docs.agg(F.min_by("di", "doc_id").alias("di"))
    return docs.join(F.broadcast(first), "di", "left_semi").select(*docs.columns)


def scan_documents(docs: DataFrame, query: str, view: str = "c") -> DataFrame:
    """Run caller-supplied SQL over documents registered as the temporary view ``view``."""
    docs.createOrReplaceTempView(view)
    return docs.sparkSession.sql(query)


def first_document(docs: DataFrame) -> DataFrame:
    """One document, in no stated order; none for an empty collection."""
    return docs.limit(1)


def truth_documents(truth: DataFrame, written_at: Column | None = None) -> DataFrame:
    """Truth sums ``(basis, wt, di, c, sm1, sm2)`` shaped as documents.

    Each basis's sums go to the fields named for it; the other measures stay
    null. Every document gets a new ``doc_id``.
    """
    stamp = written_at if written_at is not None else F.current_timestamp()
    dev = F.col("basis") == "devicetime"
    send = F.col("basis") == "sendtime"
    docs = truth.select(
        F.uuid().alias("doc_id"),
        "wt", "di", "c",
        F.when(dev, F.col("sm1")).alias("sm1_inject_devicetime"),
        F.when(dev, F.col("sm2")).alias("sm2_inject_devicetime"),
        F.when(send, F.col("sm1")).alias("sm1_inject_sendtime"),
        F.when(send, F.col("sm2")).alias("sm2_inject_sendtime"),
        stamp.alias("written_at"),
    )
    return conform(docs)


def truth_rows(docs: DataFrame) -> DataFrame:
    """Truth documents back to ``(basis, wt, di, c, sm1, sm2)``, one row per basis present."""
    frames = []
    for basis in ("devicetime", "sendtime"):
        frames.append(filter_document_kind(docs, basis).select(
            F.lit(basis).alias("basis"), "wt", "di", "c",
            F.col(f"sm1_inject_{basis}").alias("sm1"), F.col(f"sm2_inject_{basis}").alias("sm2")))
    return frames[0].unionByName(frames[1])


def downstream_documents(sums: DataFrame, written_at: Column | None = None) -> DataFrame:
    """Window sums ``(wt timestamp, di, c, sm1, sm2, nbevents)`` shaped as documents.

    ``wt`` becomes ISO text with ``T`` and ``Z``, as a stream processor writes it.
    """
    stamp = written_at if written_at is not None else F.current_timestamp()
    wt_ms = F.unix_millis(F.col("wt"))
    text = utc_text(wt_ms, DOWNSTREAM_WT_FORMAT)
    docs = sums.select(
        F.uuid().alias("doc_id"),
        text.alias("wt"), "di", "c", "sm1", "sm2", "nbevents", stamp.alias("written_at"))
    return conform(docs)


def union_documents(*frames: DataFrame) -> DataFrame:
    """Put differently shaped results into one collection (union by column name)."""
    out = conform(frames[0])
    for frame in frames[1:]:
        out = out.unionByName(conform(frame))
    return out


def latest_per_key(docs: DataFrame) -> DataFrame:
    """Keep the latest document per ``(kind, window instant, di, c)``.

    The latest has the greatest ``written_at``, ties going to the greatest
    ``doc_id``. Documents of no kind or with an unreadable ``wt`` are dropped.
    The choice is a ``max`` over a struct that starts with the ordering
    fields: an aggregate with a partial step in every map task, so a key with
    very many versions does not gather them in one task.
    """
    keyed = docs.select(
        exclusive_kind().alias("_kind"), normalize_window_time("wt").alias("_instant"),
        "di", "c", F.struct(F.col("written_at").alias("_order_written_at"), F.col("doc_id").alias("_order_doc_id"),
                            *[F.col(c) for c in DOC_COLUMNS]).alias("_doc"))
    kept = keyed.where(F.col("_kind").isNotNull() & F.col("_instant").isNotNull())
    latest = kept.groupBy("_kind", "_instant", "di", "c").agg(F.max("_doc").alias("_doc"))
    return latest.select(*[F.col("_doc")[c].alias(c) for c in DOC_COLUMNS])


def merge_truth(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old documents merged with fresh truth documents.

    An old document is dropped when it is of a truth kind (its device-time or
    send-time m1 is present) and a new document of that kind has the same
    window instant, device and category; every other old document stays as it
    is, and each new document appears once.
    """
    keep = conform(old)
    new = conform(new)
    for marker in ("sm1_inject_devicetime", "sm1_inject_sendtime"):
        keys = new.where(F.col(marker).isNotNull()).select(
            normalize_window_time("wt").alias("_instant"), F.col("di").alias("_di"),
            F.col("c").alias("_c")).dropDuplicates()
        cond = ((normalize_window_time(keep["wt"]) == keys["_instant"]) & (keep["di"] == keys["_di"])
                & (keep["c"] == keys["_c"]) & keep[marker].isNotNull())
        keep = keep.join(keys, cond, "left_anti")
    return keep.unionByName(new)


def duplicate_keys(docs: DataFrame) -> DataFrame:
    """Keys holding more than one document of a kind.

    A document belongs to every kind whose marker is present. ``documents``
    counts the documents per ``(kind, window_time, device_id, category)`` and
    ``versions`` their distinct measure values of that kind. Versions are
    counted by first grouping on the values, so no group gathers its values
    in one task.
    """
    per_kind = []
    for kind in KINDS:
        m1, m2, *count = KIND_MEASURES[kind]
        value = F.struct(F.col(m1).alias("m1"), F.col(m2).alias("m2"),
                         (F.col(count[0]) if count else F.lit(None).cast("long")).alias("n"))
        per_kind.append(filter_document_kind(docs, kind).select(
            F.lit(kind).alias("kind"), normalize_window_time("wt").alias("window_time"),
            F.col("di").alias("device_id"), F.col("c").alias("category"), value.alias("_value")))
    rows = per_kind[0].unionByName(per_kind[1]).unionByName(per_kind[2])
    per_value = rows.groupBy("kind", "window_time", "device_id", "category", "_value").agg(
        F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy("kind", "window_time", "device_id", "category").agg(
        F.sum("_n").alias("documents"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("documents") > 1).select(
        "kind", "window_time", "device_id", "category",
        F.col("documents").cast("long").alias("documents"), "versions")
