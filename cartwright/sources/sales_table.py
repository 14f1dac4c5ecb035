"""The product sales table: create, append, scan, and a delimited-text copy.

The table has four columns and no key: equal rows are separate sales.  It is a plain
table without partitions that other tools can read and append to.  Creation
keeps existing rows, and each batch of a writer lands once, however often it is
repeated (see ``plain_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.schemas import PRODUCT_SALE, ddl
from cartwright.sources.files import exists
from cartwright.sources.hive_text import read_text, write_text
from cartwright.sources.plain_table import append_once

SALES_COLUMNS = [f.name for f in PRODUCT_SALE.fields]
BATCH_COLUMNS = ["writer_id", "batch_id"]


def create_sales_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the sales table if it is absent; an existing table keeps its rows and format.

    With Hive support in the session it is a Hive table in Parquet, which Hive and
    others read too; without, a Parquet table of the session's own catalog.
    """
    hive = spark.conf.get("spark.sql.catalogImplementation") == "hive"
    using = "hive OPTIONS (fileFormat 'parquet')" if hive else "parquet"
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(PRODUCT_SALE)}) USING {using}{place}")


def append_sales(sales: DataFrame, name: str, writer_id: str, batch_id: int) -> str | None:
    """Append ``sales`` as batch ``batch_id`` of ``writer_id``, unless that batch has landed before.

    Returns the batch's staging folder if this call made it (see ``append_once``).
    Tables partitioned by writer and batch, as this library used to create them,
    get the batch as a partition, which a repeated batch replaces.
    """
    if not writer_id.replace("-", "").replace("_", "").isalnum():
        raise ValueError(f"writer id must be alphanumeric: {writer_id!r}")
    spark = sales.sparkSession
    if set(BATCH_COLUMNS) <= set(spark.table(name).columns):
        partition = f"PARTITION (writer_id = '{writer_id}', batch_id = {int(batch_id)})"
        spark.sql(f"INSERT OVERWRITE TABLE {name} {partition} SELECT {', '.join(SALES_COLUMNS)} FROM {{sales}}", sales=sales)
        return None
    return append_once(sales.select(*SALES_COLUMNS), name, writer_id, int(batch_id))


def scan_sales(spark: SparkSession, name: str) -> DataFrame:
    """Every sales row landed so far, read by table name through the catalog."""
    spark.catalog.refreshTable(name)  # others may have added files
    return spark.table(name).select(*SALES_COLUMNS)


def register_sales_view(spark: SparkSession, name: str, path: str) -> None:
    """Expose a Parquet dump of sales rows under ``name`` in the session catalog."""
    spark.read.parquet(path).select(*SALES_COLUMNS).createOrReplaceTempView(name)


def write_sales_text(sales: DataFrame, path: str) -> None:
    """Store sales rows as text files in the new folder ``path``, in Hive's default layout.

    A string with a newline or 0x01 fails the write.  Carriage returns are kept, as
    :func:`read_sales_text` ends lines at newlines only.
    """
    if exists(sales.sparkSession, path):
        raise FileExistsError(path)
    write_text(sales.select(*SALES_COLUMNS), path, line_ends=r"\n")


def read_sales_text(spark: SparkSession, path: str) -> DataFrame:
    """Read sales rows back from text files written by :func:`write_sales_text`."""
    return read_text(spark, path, PRODUCT_SALE)
