"""Quarantined carts whose numbers are merely written in another form, brought back.

Producers in other languages send ``"2"`` or ``2.0`` where a whole number belongs.  The
ingest quarantines such carts.  A redrive judges them again by looser rules for
numbers, appends the sales of those that pass to the sales table, and takes them out of
the quarantine.

Each redrive first writes its finds as a numbered set beside the quarantine and then
appends them as the batch of that number, which lands once.  A record of any set no
longer counts as quarantined.  So a run that broke off is finished by the next one, and
no sale is lost or added twice.  One redrive of a quarantine runs at a time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions.json_codec import decodable_carts
from cartwright.operators.carts import RECORD_KEY, line_total
from cartwright.sources.files import exists, folders
from cartwright.sources.sales_table import append_sales

QUARANTINED = "topic STRING, partition INT, offset BIGINT, value STRING"
RECOVERED = (
    "topic STRING, partition INT, offset BIGINT, "
    "lines ARRAY<STRUCT<productId: STRING, productCategory: STRING, totalAmount: DOUBLE, issueTimeStamp: BIGINT>>"
)


def _sets(spark: SparkSession, quarantine: str) -> list[str]:
    return [s for s in folders(spark, f"{quarantine.rstrip('/')}/_recovered") if exists(spark, f"{s}/_SUCCESS")]


def _recovered(spark: SparkSession, quarantine: str) -> DataFrame:
    sets = _sets(spark, quarantine)
    return spark.read.schema(RECOVERED).parquet(*sets) if sets else spark.createDataFrame([], RECOVERED)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Every record still in quarantine once: topic, partition, offset and its raw value."""
    records = spark.read.schema(QUARANTINED).option("recursiveFileLookup", "true").parquet(quarantine).distinct()
    return records.join(_recovered(spark, quarantine).select(*RECORD_KEY), RECORD_KEY, "left_anti")


def recovered_sales(spark: SparkSession, quarantine: str) -> DataFrame:
    """The sales of all records that redrives have taken out of the quarantine, by record and line."""
    lines = _recovered(spark, quarantine).select("partition", "offset", F.posexplode("lines").alias("line_index", "line"))
    return lines.select("partition", "offset", "line_index", "line.*")


def redrive_quarantine(spark: SparkSession, quarantine: str, table: str) -> None:
    """Append the sales of recoverable records to ``table`` and take these records out of the quarantine."""
    root = f"{quarantine.rstrip('/')}/_recovered"
    writer = "redrive-" + hashlib.sha256(root.encode()).hexdigest()[:16]

    def land(number: int, found: str) -> None:
        append_sales(spark.read.schema(RECOVERED).parquet(found).select(F.inline("lines")), table, writer, number)

    done = _sets(spark, quarantine)
    if done:
        land(len(done) - 1, done[-1])  # in case the last run broke off before its sales had landed
    carts = decodable_carts(read_quarantine(spark, quarantine), keep=RECORD_KEY, loose=True)
    lines = F.transform(
        "orders",
        lambda o: F.struct(
            o["productId"].alias("productId"),
            o["productCategory"].alias("productCategory"),
            line_total(o["amount"], o["price"]).alias("totalAmount"),
            F.col("issuedTimestamp").alias("issueTimeStamp"),
        ),
    )
    found = f"{root}/{len(done):08d}-{uuid.uuid4().hex}"
    carts.select(*RECORD_KEY, lines.alias("lines")).write.parquet(found)
    land(len(done), found)
