"""Give incoming data a declared schema, keeping what does not fit.

Files dropped for loading may miss columns, carry extra ones, or hold a value of the
wrong type. :func:`conform_schema` returns the declared columns in their declared
order and types (missing ones NULL); :func:`conform_with_rescue` also keeps every
value that could not be placed in a ``_rescued_data`` JSON object, so nothing is lost
silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESCUED = "_rescued_data"


def _field_value(df: DataFrame, field: T.StructField) -> Column:
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType)
    source = df.schema[field.name].dataType
    col = F.col(f"`{field.name}`")
    return col if source == field.dataType else col.try_cast(field.dataType)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in order: cast leniently when present, NULL when missing."""
    return df.select(*[_field_value(df, f).alias(f.name) for f in schema.fields])


def conform_with_rescue(df: DataFrame, schema: T.StructType) -> DataFrame:
    """:func:`conform_schema` plus ``_rescued_data``: a JSON object of the values it dropped.

    A key is a declared column whose non-NULL value did not cast to the declared type,
    or a column the schema does not declare; the value is the original, as text. The
    object is NULL when nothing was dropped.
    """
    entries = []
    for f in schema.fields:
        if f.name in df.columns and df.schema[f.name].dataType != f.dataType:
            original = F.col(f"`{f.name}`")
            lost = original.isNotNull() & original.try_cast(f.dataType).isNull()
            entries.append(F.struct(F.lit(f.name).alias("k"), F.when(lost, original.cast("string")).alias("v")))
    declared = {f.name for f in schema.fields}
    for name in df.columns:
        if name not in declared and name != RESCUED:
            entries.append(F.struct(F.lit(name).alias("k"), F.col(f"`{name}`").cast("string").alias("v")))
    if entries:
        kept = F.filter(F.array(*entries), lambda e: e["v"].isNotNull())
        rescued = F.when(F.size(kept) > 0, F.to_json(F.map_from_entries(kept)))
    else:
        rescued = F.lit(None).cast("string")
    return df.select(*[_field_value(df, f).alias(f.name) for f in schema.fields], rescued.alias(RESCUED))
