"""Storage jobs: appends, partition-path appends, overwrites, filters, previews and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadro import session as S
from quadro.operators.state import PARTNERS, current_state
from quadro.schemas import LOAD_MONTH, PARTNER_SILVER_SCHEMA, with_metadata
from quadro.sources import storage
from quadro.sources.storage import input_table


def month_filter(df: DataFrame, month: str) -> DataFrame:
    """Rows of one load month; on a table partitioned by month only that partition is read."""
    return df.where(F.col(LOAD_MONTH) == F.lit(month))


def preview(df: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` rows, any of them: Spark stops reading once it has them."""
    return df.limit(n)


APPEND_SPLIT_MONTH = "2024-07"


def partitioned_append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows appended to a fresh month-partitioned table in two batches, read back."""
    raw = input_table(spark, data_dir, "companies_raw")
    path = f"{S.new_run_dir(spark, 'partitioned-append')}/companies"
    storage.partitioned_append(raw.where(F.col(LOAD_MONTH) < APPEND_SPLIT_MONTH), path)
    storage.partitioned_append(raw.where(~(F.col(LOAD_MONTH) < APPEND_SPLIT_MONTH)), path)
    return spark.read.parquet(path)


def partition_path_append_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's partner rows appended straight into its partition folder, then the table read back.

    The month filter reaches the scan, so each append reads little beyond its own month.
    """
    raw = input_table(spark, data_dir, "partners_raw")
    root = f"{S.new_run_dir(spark, 'partition-path-append')}/partners"
    months = [r[0] for r in raw.select(LOAD_MONTH).distinct().collect()]
    if None in months:
        raise ValueError("rows without a load month cannot be placed in a partition")
    for month in months:
        storage.partition_path_append(raw.where(F.col(LOAD_MONTH) == month), root, month)
    return spark.read.parquet(root)


OVERWRITE_FIRST_MONTH = "2024-05"
OVERWRITE_SECOND_MONTH = "2025-09"


def table_overwrite_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unpartitioned table written with one month, then replaced with another; read back."""
    raw = input_table(spark, data_dir, "companies_raw")
    root = f"{S.new_run_dir(spark, 'table-overwrite')}/companies"
    storage.table_overwrite(month_filter(raw, OVERWRITE_FIRST_MONTH), root)
    location = storage.table_overwrite(month_filter(raw, OVERWRITE_SECOND_MONTH), root)
    return storage.read_table(spark, location)


FILTER_MONTH = "2024-05"
PREVIEW_MONTH = "2025-09"
PREVIEW_ROWS = 20


def month_filter_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw partner rows of one load month."""
    return month_filter(input_table(spark, data_dir, "partners_raw"), FILTER_MONTH)


def preview_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20-row look at one month's raw company rows."""
    return preview(month_filter(input_table(spark, data_dir, "companies_raw"), PREVIEW_MONTH), PREVIEW_ROWS)


SAMPLE_ROWS = 500
# Reading the sample back: NUL never occurs in the data, so an unquoted empty
# field is NULL and a quoted empty one the empty string.
CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\u0000"}


def read_sample(spark: SparkSession, file_path: str, schema: T.StructType) -> DataFrame:
    """Read a sample written by ``single_csv_sample`` back with its schema, empty strings and NULLs kept apart."""
    return spark.read.options(**CSV_READ_OPTIONS).option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).schema(schema).csv(file_path)


def silver_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 rows of the current partner state written as one CSV file with a header; read back."""
    state = current_state(input_table(spark, data_dir, "partners_raw"), PARTNERS)
    folder = f"{S.new_run_dir(spark, 'sample')}/partners_sample"
    file_path = storage.single_csv_sample(state, folder, SAMPLE_ROWS)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in with_metadata(PARTNER_SILVER_SCHEMA).fields])
    return read_sample(spark, file_path, schema)
