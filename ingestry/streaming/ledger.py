"""A table kept right whatever the order in which pulls arrive.

Pulls are numbered as they arrive.  The ledger keeps every row that a pull ever
brought, with the place of that pull in the order of pulls, and the number of the
arrival that ended the row.  The table is what has not ended.  A pull that arrives
late takes its own place: it ends only rows from before it, and its own rows are
ended by the later pulls that would have deleted them.

So pulls that arrive together are applied one after another in one pass over the
ledger, and the table after each of them can be read.  They are one published
version, whose metadata names the micro-batch and its pulls.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.operators import replay as R
from ingestry.plans.estimates import MergeRules
from ingestry.session import work_dir
from ingestry.sinks.versioned import VersionedTable

_ENDED = "__ended"
#: Number of a row's arrival, the last part of its sequence number.
_ARRIVAL = "a"
_FIRST = 0


def _arrival(seq: Column) -> Column:
    return seq[_ARRIVAL]


class PullLedger:
    """The ledger under `root`.  `columns` are the table's own."""

    def __init__(self, spark: SparkSession, root: str, rules: MergeRules, columns: list[str]):
        self.spark, self.rules, self.columns = spark, rules, columns
        self.table = VersionedTable(spark, root)

    def start_from(self, rows: DataFrame) -> None:
        """Publishes the starting table, unless there is a ledger already."""
        if not self.table.exists():
            first = rows.select(*self.columns).withColumns({"spec_name": F.lit(None).cast("string"), _ENDED: F.lit(None).cast("int"),
                R.SEQ: R.initial_seq().withField(_ARRIVAL, F.lit(_FIRST))})
            self._publish(first, {"arrived": _FIRST})

    def _publish(self, rows: DataFrame, meta: dict) -> None:
        # Readers of the table open only the part that has not ended.
        self.table.publish(rows.withColumn("live", F.col(_ENDED).isNull().cast("int")), meta, partition_by=["live"])

    def current(self) -> DataFrame:
        """The table after the pulls applied so far."""
        return self.table.read().where("live = 1").select(*self.columns)

    def after(self, arrivals: int) -> DataFrame:
        """The table as it was after so many pulls with rows had arrived."""
        there = (_arrival(F.col(R.SEQ)) <= arrivals) & (F.col(_ENDED).isNull() | (F.col(_ENDED) > arrivals))
        return self.table.read().where(there).select(*self.columns)

    def late_pulls(self) -> list[int]:
        """Pulls that came after a later one had been applied, in order of arrival."""
        return [pull for v in self.table.versions() for pull in self.table.meta(v).get("late", [])]

    def apply(self, batch: DataFrame, arrived: list[int], meta: dict) -> None:
        """Takes in pulls in the order `arrived`: their rows with ``spec_name`` and
        sequence number.  Pulls without rows change nothing."""
        # Written once: a micro-batch is read and joined anew by each step that uses it.
        path = f"{work_dir(self.spark, 'arrived')}/rows"
        batch.write.parquet(path)
        batch = self.spark.read.parquet(path)
        heads = {r["p"]: r for r in batch.groupBy(f"{R.SEQ}.p").agg(
            F.min(f"{R.SEQ}.t").alias("t"), F.first("spec_name").alias("spec")).collect()}
        arrived = [pull for pull in arrived if pull in heads]
        if not arrived:
            return
        before = self.table.meta()
        last = before.get("last") and (dt.datetime.fromisoformat(before["last"][0]), before["last"][1])
        newest, late = last, []
        for pull in arrived:
            place = (heads[pull]["t"], pull)
            if newest and place < newest:
                late.append(pull)
            newest = max(newest or place, place)
        count = before["arrived"]
        numbers = self.spark.createDataFrame(pa.table({
            "__p": pa.array(arrived, pa.int64()), "__a": pa.array(range(count + 1, count + 1 + len(arrived)), pa.int32())}))
        batch = (batch.withColumn("__p", F.col(R.SEQ)["p"]).join(numbers, "__p")
                 .withColumn(R.SEQ, F.col(R.SEQ).withField(_ARRIVAL, F.col("__a"))).drop("__p", "__a"))
        stored, new = self.table.read().drop("live"), batch
        first = min((heads[pull]["t"], pull) for pull in arrived)
        if last and first < last:
            place = F.struct(F.col(R.SEQ)["t"], F.col(R.SEQ)["p"])
            later = stored.where(place > F.struct(F.lit(str(first[0])).cast("timestamp_ntz"), F.lit(first[1]).cast("bigint"))).drop(_ENDED)
            after = {r["spec_name"] for r in later.select("spec_name").distinct().collect()}
            new = self.rules.only(after).judge(batch, later, of=_arrival).withColumnRenamed(R.DEATH, _ENDED)
        every = stored.unionByName(new, allowMissingColumns=True)
        judged = self.rules.only({heads[pull]["spec"] for pull in arrived}).judge(every, batch, of=_arrival)
        self._publish(judged.withColumn(_ENDED, F.least(_ENDED, R.DEATH)).drop(R.DEATH), meta | {
            "late": late, "arrived": count + len(arrived), "last": [newest[0].isoformat(), newest[1]]})


def apply_pulls(ledger: PullLedger, order_by: list[str], rows_of: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a stream of pulls: applies the whole pulls
    of a micro-batch one after another, in the order of `order_by`.  `rows_of` gives
    the rows to store for the stream's rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        meta = ledger.table.meta()
        if meta.get("batch_id", -1) > batch_id:
            return
        done = meta["done"] if meta.get("batch_id") == batch_id else []
        arrived = batch.select("pull_id", *order_by).distinct().orderBy(*order_by, "pull_id").collect()
        new = [pull for pull in dict.fromkeys(row["pull_id"] for row in arrived) if pull not in set(done)]
        if new:
            ledger.apply(rows_of(batch), new, {"batch_id": batch_id, "done": done + new})

    return run
