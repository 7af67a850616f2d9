"""Readers for raw extracts stored as Parquet tables at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from patloom.schemas import RAW_SCHEMAS
from patloom.storage import files

# Raw table name for each source.
SOURCE_TABLES = {
    "patents": "raw_patents",
    "abstracts": "raw_abstracts",
    "inventors": "raw_inventors",
    "companies": "raw_assignees",
    "locations": "raw_locations",
}

# Approximate micro-batch size per core when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream with a bounded micro-batch size."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The default maxFileAge would silently skip a late-arriving file with an old modification time.
    reader = reader.option("maxFileAge", "36500d")
    # The braces make the path a glob pattern, which matches either a single file or a directory.
    return reader.parquet(files.join(data_dir, f"{{{name}.parquet}}"))
