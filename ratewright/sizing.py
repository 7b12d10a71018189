"""Size limits for tasks, broadcasts and output files, set through Spark configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

SLICE_ROWS = "spark.ratewright.sliceRows"
BROADCAST_BYTES = "spark.ratewright.broadcastBytes"
FILE_ROWS = "spark.ratewright.fileRows"

_DEFAULTS = {
    SLICE_ROWS: 50_000,
    BROADCAST_BYTES: 64 * 1024 * 1024,
    FILE_ROWS: 1_000_000,
}
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def _get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single group."""
    return _get_int_setting(spark, SLICE_ROWS)


def get_file_rows(spark: SparkSession) -> int:
    """Return the maximum rows per output file, which also caps the rows one correction rewrites."""
    return _get_int_setting(spark, FILE_ROWS)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated uncompressed size is within the broadcast threshold."""
    row_bytes = F.lit(8 * (len(df.columns) + 2)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= _get_int_setting(df.sparkSession, BROADCAST_BYTES)
