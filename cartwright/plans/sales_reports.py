"""Reports over the product sales table.

The reports read the table by name through the catalog (``spark.table``);
the ``(spark, data_dir)`` entry points first expose the landed Parquet dump
of the table under the name ``product_sale``.  Categories compare exactly:
case, spaces and accents matter, and a null category is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions.days import day_number, utc_date
from cartwright.operators.sales import category_sales_count
from cartwright.sources.sales_table import register_sales_view, scan_sales
from cartwright.sources.tables import table_path

SALES_TABLE = "product_sale"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    register_sales_view(spark, SALES_TABLE, table_path(data_dir, SALES_TABLE))
    return scan_sales(spark, SALES_TABLE)


def category_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with a product per category, over the sales table."""
    return category_sales_count(_sales(spark, data_dir))


def category_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue per category and issue day."""
    s = _sales(spark, data_dir)
    return s.groupBy("productCategory", "issueTimeStamp").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("totalAmount").alias("revenue")
    ).select("productCategory", "issueTimeStamp", utc_date(F.col("issueTimeStamp")).alias("issue_day"), "lines", "revenue")


def product_revenue_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue within each category.

    Products are first aggregated (partial aggregation combines a hot
    product map-side); the ranking window then sees one row per product.
    """
    s = _sales(spark, data_dir).where("productId IS NOT NULL")
    per_product = s.groupBy("productCategory", "productId").agg(
        F.sum("totalAmount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("productCategory").orderBy(F.col("revenue").desc(), F.col("productId").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("productCategory", "rank", "productId", "revenue", "lines")
    )


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all revenue."""
    per_cat = _sales(spark, data_dir).groupBy("productCategory").agg(F.sum("totalAmount").alias("revenue"))
    total = per_cat.agg(F.sum("revenue")).first()[0]
    share = F.col("revenue") / F.lit(total) if total else F.lit(None).cast("double")
    return per_cat.select("productCategory", "revenue", share.alias("share"))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _sales(spark, data_dir)
        .groupBy("productCategory", "issueTimeStamp")
        .agg(F.sum("totalAmount").alias("day_revenue"))
    )


def running_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per category, day by day."""
    w = Window.partitionBy("productCategory").orderBy("issueTimeStamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _daily(spark, data_dir).withColumn("running_revenue", F.sum("day_revenue").over(w))


def revenue_moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day moving average of daily revenue per category.

    A range frame over the issue day's number covers the day and the six
    before it; days without sales add nothing to the sum, and the sum is
    divided by 7 regardless.
    """
    w = Window.partitionBy("productCategory").orderBy(day_number(F.col("issueTimeStamp"))).rangeBetween(-6, 0)
    return _daily(spark, data_dir).select(
        "productCategory", "issueTimeStamp", (F.sum("day_revenue").over(w) / 7.0).alias("avg_7d")
    )


# Reference SQL (DuckDB dialect) stating what the reports above return, over
# the sales table registered as ``product_sale``.
CATEGORY_SALES_REPORT_SQL = """
SELECT count(productId) AS salesCount, productCategory
FROM product_sale GROUP BY productCategory
"""

CATEGORY_REVENUE_DAILY_SQL = """
SELECT productCategory, issueTimeStamp,
       CAST(to_timestamp(issueTimeStamp) AT TIME ZONE 'UTC' AS DATE) AS issue_day,
       count(*) AS lines, sum(totalAmount) AS revenue
FROM product_sale GROUP BY productCategory, issueTimeStamp
"""

PRODUCT_REVENUE_TOPK_SQL = """
SELECT productCategory, CAST(rank AS INTEGER) AS rank, productId, revenue, lines FROM (
  SELECT productCategory, productId, revenue, lines,
         row_number() OVER (PARTITION BY productCategory
                            ORDER BY revenue DESC, productId COLLATE "binary" ASC) AS rank
  FROM (SELECT productCategory, productId, sum(totalAmount) AS revenue, count(*) AS lines
        FROM product_sale WHERE productId IS NOT NULL GROUP BY productCategory, productId))
WHERE rank <= 10
"""

CATEGORY_REVENUE_SHARE_SQL = """
SELECT productCategory, revenue,
       CASE WHEN total <> 0 THEN revenue / total END AS share
FROM (SELECT productCategory, sum(totalAmount) AS revenue FROM product_sale GROUP BY productCategory)
CROSS JOIN (SELECT sum(totalAmount) AS total FROM product_sale)
"""

RUNNING_REVENUE_BY_CATEGORY_SQL = """
SELECT productCategory, issueTimeStamp, day_revenue,
       sum(day_revenue) OVER (PARTITION BY productCategory ORDER BY issueTimeStamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM (SELECT productCategory, issueTimeStamp, sum(totalAmount) AS day_revenue
      FROM product_sale GROUP BY productCategory, issueTimeStamp)
"""

REVENUE_MOVING_AVERAGE_7D_SQL = """
SELECT productCategory, issueTimeStamp,
       sum(day_revenue) OVER (PARTITION BY productCategory ORDER BY issueTimeStamp
                              RANGE BETWEEN 518400 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM (SELECT productCategory, issueTimeStamp, sum(totalAmount) AS day_revenue
      FROM product_sale GROUP BY productCategory, issueTimeStamp)
"""


def sales_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales table as 0x01-delimited text files and read them back.

    The files go to a fresh folder under the session's checkpoint root; the
    result is what a reader gets from those files by path, without a catalog.
    """
    from cartwright.sources.sales_table import read_sales_text, write_sales_text
    from cartwright.sources.scratch import scratch_folder

    folder = scratch_folder(spark, "sales-text")
    write_sales_text(_sales(spark, data_dir), folder)
    return read_sales_text(spark, folder)
