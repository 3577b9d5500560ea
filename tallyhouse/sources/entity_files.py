"""Read and write entity files: UTF-8 CSV with a header, one file or directory per table.

Empty fields and numeric NaN values are treated as null.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.schemas import DOUBLE, ENTITY_SCHEMAS, STRING
from tallyhouse.sources.exports import replace_export
from tallyhouse.sources.folders import Folder

ROWS_PER_FILE = 1_000_000

# RFC 4180: a quote is escaped by doubling it, and spaces are part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Set charToEscapeQuoteEscaping explicitly; otherwise the reader defaults it to NUL and strips NUL from values.
_CSV_READ_OPTIONS = {
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class CsvLayout:
    """The file name pattern for a CSV directory, and whether quoted values may contain line breaks.

    Multiline files are not splittable, so each is read by a single task. Other files can be split across tasks.
    """

    file_name: str = "{table}.csv"
    quoted_line_breaks: bool = True


def get_entity_path(folder: str, name: str, layout: CsvLayout = CsvLayout()) -> str:
    return f"{folder}/{layout.file_name.format(table=name)}"


def read_entity_csv(
    spark: SparkSession, path: str, name: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read the entity table ``name`` from a CSV file or a directory of CSV files with the same header.

    Columns are matched by name and extra columns are ignored. A missing column or a value of the wrong type
    fails the job instead of being read as null.
    """
    schema = ENTITY_SCHEMAS[name]
    reader = spark.read.options(
        **_CSV_OPTIONS, **_CSV_READ_OPTIONS, multiLine=layout.quoted_line_breaks
    )
    header = reader.csv(path).columns
    if missing := [column for column in schema.names if column not in header]:
        raise ValueError(f"{path} has no column {', '.join(missing)}.")
    fields = [
        schema[column] if column in schema.names else StructField(column, STRING)
        for column in header
    ]
    return replace_blanks_with_null(
        reader.schema(StructType(fields)).csv(path).select(*schema.names)
    )


def read_entity_file(
    spark: SparkSession, folder: str, name: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read the entity table ``name`` from ``folder``, using the layout's file name pattern."""
    return read_entity_csv(spark, get_entity_path(folder, name, layout), name, layout)


def write_entity_file(df: DataFrame, folder: str, name: str) -> None:
    """Export the entity table ``name`` to its default path in ``folder``."""
    write_entity_csv(df, get_entity_path(folder, name), name)


def write_entity_csv(df: DataFrame, path: str, name: str) -> None:
    """Export the entity table ``name`` as CSV files in the directory ``path``, replacing the previous export."""
    if name not in ENTITY_SCHEMAS or df.columns != ENTITY_SCHEMAS[name].names:
        raise ValueError(f"{name} with columns {df.columns} is not an entity table.")
    writer = replace_blanks_with_null(df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    replace_export(Folder(df.sparkSession, path), writer.csv)


def replace_blanks_with_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN values with null, following the entity file convention."""
    converters = {DOUBLE: nan_to_null, STRING: lambda name: F.nullif(name, F.lit(""))}
    return df.withColumns(
        {
            f.name: converters[f.dataType](f.name)
            for f in df.schema
            if f.dataType in converters
        }
    )
