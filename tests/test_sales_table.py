"""Sales table semantics and the delimited text export."""

import os
import uuid
from collections import Counter

import pytest

from cartwright.sources.sales_table import (
    append_sales,
    create_sales_table,
    read_sales_text,
    scan_sales,
    write_sales_text,
)

SCHEMA = "productId STRING, productCategory STRING, totalAmount DOUBLE, issueTimeStamp BIGINT"


# Sales rows in these tests are made up for the test.


def test_create_twice_and_idempotent_batches(spark, scratch_dir):
    name = "sales_" + uuid.uuid4().hex[:8]
    loc = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([("a", "x", 1.5, 0), ("a", "x", 1.5, 0)], SCHEMA)
    create_sales_table(spark, name, loc)
    append_sales(rows, name, "w1", 0)
    create_sales_table(spark, name, loc)
    assert scan_sales(spark, name).count() == 2
    append_sales(rows, name, "w1", 0)  # a replay of the same batch
    assert scan_sales(spark, name).count() == 2
    append_sales(rows, name, "w1", 1)
    append_sales(rows, name, "w2", 0)
    spark.sql(f"INSERT INTO {name} VALUES (NULL, '', 2.5, 1)")  # another tool, with default settings
    append_sales(rows, name, "w2", 0)
    assert scan_sales(spark, name).count() == 7
    assert spark.table(name).columns == scan_sales(spark, name).columns
    assert scan_sales(spark, name).columns == ["productId", "productCategory", "totalAmount", "issueTimeStamp"]


def test_text_round_trip(spark, scratch_dir):
    rows = [(None, "", 1.0, 1), ("p", "c", 0.1 + 0.2, -5), ("p", "c", 0.1 + 0.2, -5), ("ü", "ß", 1e300, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(scratch_dir, "txt")
    write_sales_text(df, path)
    lines = spark.read.text(path).collect()
    assert sorted(r.value for r in lines)[0].split("\x01")[:2] == ["\\N", ""]
    back = Counter(tuple(r) for r in read_sales_text(spark, path).collect())
    assert back == Counter(rows)


def test_tables_partitioned_by_batch_still_take_batches(spark, scratch_dir):
    name = "sales_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE TABLE {name} ({SCHEMA}, writer_id STRING, batch_id BIGINT) USING parquet PARTITIONED BY (writer_id, batch_id)")
    rows = spark.createDataFrame([("a", "x", 1.5, 0)], SCHEMA)
    for batch in (0, 0, 1):
        append_sales(rows, name, "w1", batch)
    assert scan_sales(spark, name).count() == 2


def test_carriage_returns_survive_the_export(spark, scratch_dir):
    rows = [("a\rb", "\r\r", 1.0, 0), ("\r", None, 2.0, 0)]
    path = os.path.join(scratch_dir, "txt")
    write_sales_text(spark.createDataFrame(rows, SCHEMA), path)
    assert Counter(tuple(r) for r in read_sales_text(spark, path).collect()) == Counter(rows)


@pytest.mark.parametrize("bad", ["a\nb", "a\x01b", "\\N"])
def test_text_rejects_unstorable_values(spark, scratch_dir, bad):
    df = spark.createDataFrame([(bad, "c", 1.0, 0)], SCHEMA)
    with pytest.raises(Exception, match="cannot be stored"):
        write_sales_text(df, os.path.join(scratch_dir, "bad"))
