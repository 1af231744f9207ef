"""Carry a table's other columns through an operator without name clashes.

Operators see three columns: ``doc_id``, ``text`` and ``rest``, a struct of everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.struct(*others).alias("rest"))


def restored(frame: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns as they were before ``packed``, with ``text`` in place of the old text."""
    return frame.select(*[text.alias("text") if name == "text" else F.col(f"rest.`{name}`") for name in columns])
