"""Readers for data directories, where each table is a ``<table>.parquet`` file or directory with a declared schema.

An inbox may also be ``<table>.json`` (JSON Lines, one delivery per line), which is easiest for producers to write.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TABLE_SCHEMAS

# A malformed JSON line has no delivery ID to quarantine it under, so fail the job rather than drop it silently.
FORMAT_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


def get_table_path(data_dir: str, name: str, file_format: str = "parquet") -> str:
    return f"{data_dir}/{name}.{file_format}"


def read_table(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table, selecting only the columns in its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.load(
        get_table_path(data_dir, name, file_format),
        file_format,
        schema,
        **FORMAT_OPTIONS[file_format],
    )
    return df.selectExpr(*schema.names)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table as a stream: existing files, oldest first, followed by new files as they arrive."""
    # The default maxFileAge would silently skip files that arrive with a modification time over a week old.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **FORMAT_OPTIONS[file_format]
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.load(
        get_table_path(data_dir, f"{{{name}}}", file_format),
        file_format,
        TABLE_SCHEMAS[name],
    )
