"""Column selection, renaming and schema conformance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.casts import whole_or_fail


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an explicit map; the order of columns is kept."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, order and cast columns to a fixed schema.

    A missing column fails at once; a cast that would lose information (text
    that does not parse, an integer column holding a fraction) fails the job
    when the row is read.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    source = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        src = source[f.name]
        if isinstance(f.dataType, T.LongType) and isinstance(
                src, (T.DoubleType, T.FloatType, T.DecimalType, T.StringType)):
            c = whole_or_fail(c, f.name)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
