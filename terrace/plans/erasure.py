"""Erase all records of persons who asked to be forgotten.

Tables are overwritten in place, because earlier versions would keep the records. An overwrite
can be stopped halfway, so each run keeps a journal: first the ids to erase, then for every table
a complete copy without their rows, and only then is the table overwritten from that copy. The
next run finds an unfinished journal and completes it before anything else; ids are in the
journal, so it finds the remaining records even where the table that led to them is clean.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Tables that hold records of a person, and the id by which their rows go.
PERSONAL_TABLES = {
    "customer_loads": "customer_id",
    "order_loads": "order_id",
    "order_item_loads": "order_id",
    "payment_loads": "order_id",
    "review_loads": "order_id",
    "survey_review_loads": "order_id",
}
_REPORT = "table_name STRING, rows_before BIGINT, rows_erased BIGINT, rows_after BIGINT"


class _Journal:
    """One erasure run: folders of ids and copies, and small files that mark what is complete."""

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(place).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def unfinished(cls, spark: SparkSession, root: str) -> list[_Journal]:
        top = cls(spark, root)
        names = [s.getPath().getName() for s in top._fs.listStatus(top._path(root))] if top._fs.exists(top._path(root)) else []
        runs = [cls(spark, f"{root}/{name}") for name in sorted(names)]
        return [run for run in runs if not run.marked("finished")]

    def marked(self, name: str) -> bool:
        return self._fs.exists(self._path(f"{self.place}/{name}.done"))

    def mark(self, name: str) -> None:
        self._fs.create(self._path(f"{self.place}/{name}.done"), True).close()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.place}/{name}")

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.place}/{name}")

    def remove(self) -> None:
        """Remove the journal; only for one that this run made."""
        self._fs.delete(self._path(self.place), True)


def erase_persons(spark: SparkSession, tables: dict[str, str], persons: DataFrame, journal_root: str) -> DataFrame:
    """Remove every row of ``persons`` (``customer_unique_id``) from the Parquet datasets ``tables``.

    ``tables`` maps the names in ``PERSONAL_TABLES`` to their folders. A person's customer ids are
    all that stand beside them in ``customer_loads``, and their order ids all that ``order_loads``
    has for those. Remaining rows are unchanged. Returns, per table, ``rows_before``,
    ``rows_erased`` and ``rows_after`` of this run. Journals of completed runs are removed; one
    that an earlier, stopped run had left stays, with copies of the cleaned tables but no ids.
    """
    for earlier in _Journal.unfinished(spark, journal_root):
        if earlier.marked("ids"):
            _rewrite(earlier, tables)
        earlier.write("ids", spark.createDataFrame([], "kind STRING, id STRING"))
        earlier.mark("finished")
    journal = _Journal(spark, f"{journal_root}/{uuid.uuid4().hex}")
    customers = (spark.read.parquet(tables["customer_loads"]).join(persons.select("customer_unique_id").distinct(), "customer_unique_id", "left_semi")
                 .select("customer_id").distinct())
    orders = spark.read.parquet(tables["order_loads"]).join(customers, "customer_id", "left_semi").select("order_id").distinct()
    journal.write("ids", customers.select(F.lit("customer_id").alias("kind"), F.col("customer_id").alias("id")).union(
        orders.select(F.lit("order_id"), "order_id")))
    journal.mark("ids")
    report = _rewrite(journal, tables)
    journal.mark("finished")
    journal.remove()
    return spark.createDataFrame(report, _REPORT)


def _rewrite(journal: _Journal, tables: dict[str, str]) -> list[tuple]:
    report = []
    for name, key in PERSONAL_TABLES.items():
        if journal.marked(f"{name}-overwritten"):
            continue
        if not journal.marked(f"{name}-copied"):
            # The table is whole: it is only touched once its copy is complete.
            rows = journal.spark.read.parquet(tables[name])
            ids = journal.read("ids").where(F.col("kind") == key).select(F.col("id").alias(key), F.lit(True).alias("_erased"))
            seen = Observation()
            marked = rows.join(ids, key, "left").observe(seen, F.count(F.lit(1)).alias("before"), F.count("_erased").alias("erased"))
            journal.write(name, marked.where("_erased is null").select(*rows.columns))
            journal.mark(f"{name}-copied")
            before, erased = seen.get["before"], seen.get["erased"]
            report.append((name, before, erased, before - erased))
        journal.read(name).write.mode("overwrite").parquet(tables[name])
        journal.mark(f"{name}-overwritten")
    return report
