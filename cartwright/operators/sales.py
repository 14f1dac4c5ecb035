"""Aggregations over product sales rows (productId, productCategory,
totalAmount, issueTimeStamp).  Sales rows have no key: equal rows are
separate sales and are never merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_sales_count(sales: DataFrame) -> DataFrame:
    """Sales lines with a product per category: ``salesCount, productCategory``.

    ``count(productId)`` skips null products, so a category can show 0; a
    null category is its own group.  Plans as a partial aggregate before the
    shuffle and a final one after it, so a hot category is combined map-side.
    """
    return sales.groupBy("productCategory").agg(F.count("productId").alias("salesCount")).select(
        "salesCount", "productCategory"
    )
