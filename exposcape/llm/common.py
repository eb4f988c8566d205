"""Shared helpers: packed input rows, written intermediate tables, batches of rows in Python."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcape.session import scratch_path

#: One word: a run of characters other than ASCII white space.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def packed(docs: DataFrame) -> DataFrame:
    """Every input row as one struct column ``doc``; its fields keep their names and types."""
    return docs.select(F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]).alias("doc"))


def whole_text() -> Column:
    """The text of a packed row; a null text counts as an empty one."""
    return F.coalesce(F.col("doc.text"), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and lets Spark choose joins by
    the table's true size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_batch(df: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work(batches)`` to the Arrow batches of every partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)

    return df.mapInArrow(run, schema)


def crc32_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
