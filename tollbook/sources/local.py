"""Small DataFrames built from Python values, such as file listings, schedules and run reports."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow.

    The rows are embedded in the query plan, so Spark knows their size and starts no Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
