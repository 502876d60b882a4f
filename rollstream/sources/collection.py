"""Records given in code, as a DataFrame.

``from_rows`` distributes a list of records (tuples, or single values for a
one-column schema) and numbers them with ``seq``, their position in the
list, so order-dependent operators have an order to follow.  It is for small
inputs written in code; data of any size comes from files or streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: list, schema: str | T.StructType) -> DataFrame:
    st = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if len(st.fields) == 1:
        rows = [r if isinstance(r, tuple) else (r,) for r in rows]
    numbered = [(i, *r) for i, r in enumerate(rows)]
    full = T.StructType([T.StructField("seq", T.LongType(), False), *st.fields])
    return spark.createDataFrame(numbered, full)
