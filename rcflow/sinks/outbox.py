"""Documents that reach their receiver although it is down for a while.

An outbox stores every document that it tries to deliver, with what became of
it. What a run could not deliver is sent, unchanged and under the same key, by
the next one, before and beside that run's own documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcflow.session import new_work_path
from rcflow.sinks.documents import write_documents
from rcflow.sinks.http import HttpTransport, outcomes
from rcflow.streaming.state import Snapshots



@dataclass(frozen=True)
class Delivery:
    """What one run has delivered, and what is still waiting."""

    run: int
    accepted: int
    refused: int

    @property
    def complete(self) -> bool:
        return self.refused == 0


class Outbox:
    """Keeps the documents of all runs in a folder at ``path``, each run's in one of its own."""

    def __init__(self, path: str, transport=None):
        self.path, self.transport = path, transport or HttpTransport()

    def _runs(self, spark: SparkSession, runs: range) -> DataFrame:
        return spark.read.option("basePath", self.path).option("mergeSchema", "false").parquet(*[f"{self.path}/batch={r}" for r in runs])

    def empty(self, spark: SparkSession) -> bool:
        """Whether nothing waits."""
        return Snapshots(self.path, "").last(spark) is None or self.waiting(spark).isEmpty()

    def deliver(self, docs: DataFrame, look_back: int | None = None, stored: bool = False) -> Delivery:
        """Delivers what is waiting and those of ``docs`` that no run has had.

        ``docs`` have ``url``, ``body`` and ``idempotency_key``, which tells
        documents apart, and may have more columns, the same in every run; repeated keys are one document. Keys are
        compared with those of all runs, or of the last ``look_back`` ones where older
        documents can't come again. ``stored`` says that ``docs`` are read from a table with one row
        for each key, so that they need not be compared or copied before they are sent. A task that is lost while it sends is run again and
        may send documents twice, with the same key.
        """
        spark = docs.sparkSession
        last = Snapshots(self.path, "").last(spark)
        run = 1 if last is None else last + 1
        new = docs if stored else docs.dropDuplicates(["idempotency_key"])
        if last is not None:
            known = self._runs(spark, range(max(1, run - (look_back or run)), run)).select("idempotency_key")
            # The keys of a few runs are small, unlike documents, which then stay where they are.
            new = new.join(F.broadcast(known) if look_back else known, "idempotency_key", "left_anti").select(docs.columns)
            # What a run has refused is in the next run's folder again, so the last one has all that waits.
            new = self._runs(spark, range(last, run)).where("not accepted").select(docs.columns).unionByName(new)
        if not stored:
            ready = new_work_path(spark, "outgoing")  # documents are built once, whatever tasks are lost while they are sent
            write_documents(new, ready)
            new = spark.read.schema(new.schema).parquet(ready)
        write_documents(outcomes(self.transport, new), f"{self.path}/batch={run}")
        counts = self._runs(spark, range(run, run + 1)).agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).first()
        return Delivery(run, *counts)

    def delivered(self, spark: SparkSession) -> DataFrame:
        """Every document that was accepted, with the ``run`` that delivered it and its ``attempts``."""
        return self._all(spark).where("accepted").drop("accepted", "error")

    def waiting(self, spark: SparkSession) -> DataFrame:
        """The documents that the last run could not deliver, with the last ``error`` of each."""
        last = Snapshots(self.path, "").last(spark)
        return self._runs(spark, range(last, last + 1)).withColumnRenamed("batch", "run").where("not accepted").drop("accepted")

    def _all(self, spark: SparkSession) -> DataFrame:
        return self._runs(spark, range(1, Snapshots(self.path, "").last(spark) + 1)).withColumnRenamed("batch", "run")
