"""Helpers that keep a long job's peak disk usage close to that of its largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.shipping import distribute_library
from tallyhouse.session import materialize, create_work_folder, self_contained_step

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame step to run eagerly and persist only its result, as a table in the shared folder.

    Intermediate tables and shuffle files are cleaned up. Losing an executor requires recomputing at most this step.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = f"{create_work_folder(df.sparkSession)}/rows"
        return write_step(df, lambda input_df: step(input_df, *args, **kwargs), path)

    return wrapper


def write_step(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Write ``step(df)`` to a new folder as Parquet, clean up intermediate data, and read the result back."""
    spark = df.sparkSession
    distribute_library(spark)
    with self_contained_step(), _shuffle_cleanup_enabled(spark):
        result = step(df)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize each row as a ``row`` struct with a ``row_id`` that is unique even for duplicate rows.

    Results can then be computed on a few narrow columns and joined back, so that wide rows are shuffled only once.
    """
    return materialize(
        df.select(
            F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")
        )
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session or an outer step has already configured it."""
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
