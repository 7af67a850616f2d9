"""Staging for the corpus operators' intermediate tables, which are often as large as the corpus itself."""

from pyspark.sql import DataFrame

from patloom.storage.scratch import Scratch, new_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can hold megabytes, so row groups are kept small and their size is checked from the first row on.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def stage(df: DataFrame, label: str, scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and read it back, so it survives executor loss.

    The table is retained for the lifetime of ``scratch`` if given, otherwise of the application. Its upstream shuffle
    files are never read again, so Spark is configured to delete them immediately rather than at garbage collection.
    """
    spark = df.sparkSession
    path = scratch.new_folder(label) if scratch else new_folder(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
