"""I/O for tables outside the store: plain Parquet directories and external systems with a Spark connector."""

from pyspark.sql import DataFrame, SparkSession

from marquee.tables import Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) using the table's declared schema."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_collection(
    spark: SparkSession, table: Table, connector: str, options: dict[str, str]
) -> DataFrame:
    """Read a table from an external system, such as a document database, using its declared schema."""
    return spark.read.format(connector).schema(table.schema).options(**options).load()


def write_collection(df: DataFrame, connector: str, options: dict[str, str]) -> None:
    """Append rows to an external collection or search index without deleting existing data."""
    df.write.format(connector).options(**options).mode("append").save()
