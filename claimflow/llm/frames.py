"""Small helpers shared by the text operators: stored tables, schemas and Arrow columns."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimflow.sources.tables import stored

__all__ = ["documents", "extend", "extended", "stored", "tokenizer_file", "without"]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR of the session's machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def without(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Columns of ``df`` but for ``names``, compared as Spark does, without regard to case."""
    gone = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in gone]


def extended(df: DataFrame, ddl: str, drop: Sequence[str] = ()) -> StructType:
    """The schema of ``df`` plus new fields; a column of the same name as a new field gives way to it."""
    new = StructType.fromDDL(ddl)
    keep = without(df, [*new.names, *drop])
    return StructType([df.schema[c] for c in keep] + new.fields)


def extend(batch: pa.RecordBatch, schema: StructType, new: Mapping[str, pa.Array]) -> pa.RecordBatch:
    """The columns of ``schema``, taken from ``new`` where it has them and from the batch otherwise."""
    return pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in schema.names], schema.names)


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The given columns of the stored documents."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select(*columns)
