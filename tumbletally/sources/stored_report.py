"""A stored reconciliation report that is refreshed window by window."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbletally.operators.reconcile import REPORT_COLUMNS, is_exception, reconciliation_report, report_key
from tumbletally.schemas import REPORT_KEY
from tumbletally.sources.batch_table import BatchTable, hours_in

_REPORT = ("window_time timestamp, device_id string, category string, m1_sum_inject_devicetime long, "
           "m2_sum_inject_devicetime double, m1_sum_inject_sendtime long, m2_sum_inject_sendtime double, "
           "m1_sum_downstream long, m2_sum_downstream double, nbevents_downstream long, "
           "delta_m1_sum_injectdevice_downstream long, delta_m2_sum_injectdevice_downstream double")


def outcomes(report: DataFrame, name: str) -> DataFrame:
    """Per window, device and category: ``missing`` downstream, ``mismatch`` if any m1 sums differ, else ``match``."""
    missing = F.bool_and(F.col("m1_sum_downstream").isNull())
    return report.groupBy(*REPORT_KEY).agg(
        F.when(missing, "missing").when(F.bool_or(is_exception()), "mismatch").otherwise("match").alias(name))


class StoredReport:
    """The report over a document collection, kept in a folder.

    Each refresh stores new rows for the windows that it touches. Readers take
    the rows of a window's latest refresh.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchTable(spark, f"{root}/rows", _REPORT, F.unix_millis("window_time"))

    def store(self, docs: DataFrame) -> None:
        """Store the first report, over all of ``docs``."""
        self.table.put(reconciliation_report(docs), 0)

    def read(self) -> DataFrame:
        """The report as of the last refresh, equal to one made anew over all documents."""
        return self._newest(self.table.read())

    def refresh(self, docs: DataFrame, new: DataFrame, number: int | None = None) -> DataFrame:
        """Bring the report up to date with the documents ``new``, which ``docs`` holds as well.

        Only windows of new documents are computed again. Returns each of
        these that has device-time truth, with ``outcome_before`` (null if it had none) and
        ``outcome_after``. A refresh that failed is repeated under its
        ``number``, which by default is the next one.
        """
        if number is None:
            number = self.table.read().agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0] + 1
        keys = new.select(*report_key()).distinct()
        touched = docs.join(keys, reduce(and_, [a == keys[k] for a, k in zip(report_key(), REPORT_KEY)]), "left_semi")
        after = self.table.put(reconciliation_report(touched), number)
        hours = hours_in(after, F.unix_millis("window_time"))
        before = self._newest(self.table.read(hours, before=number)).join(keys, REPORT_KEY, "left_semi")
        return outcomes(after, "outcome_after").join(outcomes(before, "outcome_before"), REPORT_KEY, "left").select(
            *REPORT_KEY, "outcome_before", "outcome_after")

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*REPORT_KEY).agg(F.max("batch").alias("batch"))
        same = reduce(and_, [rows[c].eqNullSafe(last[c]) for c in (*REPORT_KEY, "batch")])
        return rows.join(last, same, "left_semi").select(*REPORT_COLUMNS)
