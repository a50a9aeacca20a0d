"""Column-level operators: renaming, typed projection and incomplete-row removal."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def safe_name(name: str) -> str:
    """Space and '-' become '_', '?' is removed; case is kept."""
    return name.replace(" ", "_").replace("-", "_").replace("?", "")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to a storage-safe name, keeping order; colliding names are an error."""
    names = [safe_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Select exactly the listed columns, renamed old to new, in list order; the rest are dropped."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in pairs])


def typed_projection(
    df: DataFrame,
    schema: StructType,
    converters: Mapping[str, Callable[[Column], Column]],
    passthrough: Iterable[str] = (),
) -> DataFrame:
    """One select that converts each column of ``schema`` by its type's converter.

    ``converters`` maps a simple type name ('date', 'int', ...) to a function of
    the source column. Columns in ``passthrough`` are kept first, unchanged.
    """
    out = [F.col(c) for c in passthrough]
    for field in schema.fields:
        type_name = field.dataType.simpleString()
        conv = converters.get(type_name)
        source = F.col(field.name)
        out.append((conv(source) if conv else source.cast(field.dataType)).cast(field.dataType).alias(field.name))
    return df.select(*out)


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: its columns, in its order and types; extra columns go."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Remove rows with a NULL (or NaN in a floating column) in any of ``subset`` (default all).

    One condition per column: each can reach the scan, and the optimizer follows each
    through later renames alone. A single condition over all columns would be derived
    again for every combination of old and new names.
    """
    complete = F.lit(True)
    for field in (df.schema[c] for c in (df.columns if subset is None else subset)):
        column = F.col(f"`{field.name}`")
        complete = complete & column.isNotNull()
        if isinstance(field.dataType, (FloatType, DoubleType)):
            complete = complete & ~F.isnan(column)
    return df.where(complete)
