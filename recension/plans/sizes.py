"""DataFrame size estimation and size-based planning helpers."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SMALL_BYTES_SETTING = "spark.recension.smallBytes"
_DEFAULT_SMALL_BYTES = 8 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size in bytes according to Spark's plan statistics, which derive from input file sizes.

    Unknown sizes are treated as very large, and filters are assumed to keep every row. Only an explode is
    underestimated, by its fan-out factor.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= int(
        df.sparkSession.conf.get(SMALL_BYTES_SETTING, str(_DEFAULT_SMALL_BYTES))
    )


def has_shuffle(df: DataFrame) -> bool:
    return bool(
        re.search(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString())
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged."""
    return F.broadcast(df) if is_small(df) else df


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows via Arrow, so it has a known size and needs no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), struct_type.names),
        struct_type,
    )
