from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession

from firmfold.columns import COUNTRY, ID, NAME
from firmfold.functions.rows import create_local_dataframe


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_records_df(
    spark: SparkSession, rows: Iterable[tuple], id_type: str = "bigint"
) -> DataFrame:
    """Create a DataFrame from (id, name, country) tuples."""
    return create_local_dataframe(
        spark, list(rows), f"{ID} {id_type}, {NAME} string, {COUNTRY} string"
    )


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
