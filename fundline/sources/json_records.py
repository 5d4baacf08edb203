"""JSON API bodies: one row per element of a record array, nested objects flattened.

Bodies are parsed in the JVM (``from_json``) with a declared schema; the array is
expanded with ``inline`` and nested structs become dotted column names
(``instrument.code``). Everything is a narrow projection of the body's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_columns(schema: T.StructType, prefix: str = "") -> list[Column]:
    """Columns selecting every leaf of nested structs, named with dotted paths."""
    cols: list[Column] = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}" if prefix else f.name
        ref = ".".join(f"`{p}`" for p in path.split("."))
        if isinstance(f.dataType, T.StructType):
            cols += flatten_columns(f.dataType, path)
        else:
            cols.append(F.col(ref).alias(path))
    return cols


def flatten_records(bodies: DataFrame, body_col: str, record_schema: str | T.StructType, record_path: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``record_path`` in each body, nested objects flattened."""
    elem = T._parse_datatype_string(record_schema) if isinstance(record_schema, str) else record_schema
    doc = T.StructType([T.StructField(record_path, T.ArrayType(elem))])
    parsed = bodies.select(*keep, F.from_json(F.col(body_col), doc).alias("_doc"))
    exploded = parsed.select(*keep, F.inline(F.col(f"_doc.{record_path}")))
    return exploded.select(*keep, *flatten_columns(elem))
