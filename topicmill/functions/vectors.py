"""Conversions between Spark ML sparse vectors and plain array columns.

Feature tables are stored as two aligned arrays, ``bucket_ids`` (ascending)
and ``weights``, so that any engine can read them.  Spark ML estimators want
a ``VectorUDT`` column.  A vector's SQL shape is
``struct<type, size, indices, values>``; going through JSON lets the JVM do
both conversions without a Python UDF.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AS_VECTOR = T.StructType([T.StructField("v", VectorUDT())])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_parts(vector) -> Column:
    """``struct(indices array<int>, values array<double>)`` of a sparse vector."""
    parts = F.unwrap_udt(_col(vector))
    return F.struct(parts["indices"].alias("indices"), parts["values"].alias("values"))


def vector_entries(vector) -> Column:
    """As :func:`vector_parts`, also for dense vectors, whose entries are all listed."""
    parts = F.unwrap_udt(_col(vector))
    ids = F.coalesce(parts["indices"], F.transform(parts["values"], lambda _, i: i))
    return F.struct(ids.alias("indices"), parts["values"].alias("values"))


def arrays_to_vector(bucket_ids, weights, width: int) -> Column:
    """Sparse vector of ``width`` from aligned ascending ids and their weights."""
    sparse = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(int(width)).alias("size"),
        _col(bucket_ids).alias("indices"),
        _col(weights).alias("values"),
    )
    return F.from_json(F.to_json(F.struct(sparse.alias("v"))), _AS_VECTOR)["v"]


def squared_norm(weights) -> Column:
    """Sum of squared entries of a weight array."""
    return F.aggregate(_col(weights), F.lit(0.0), lambda acc, w: acc + w * w)
