"""The published sample: two carts give seven sales rows and four categories."""

from collections import Counter

from cartwright.operators.carts import sales_lines
from cartwright.operators.sales import category_sales_count

# Made-up carts whose sales rows reproduce the seven published sample rows.
CARTS = [
    '{"cardId":"c1","userId":"u1","issuedTimestamp":1561852800,"deliveredOn":1562112000,"orders":['
    '{"orderId":"o1","productId":"HP Pavilion","productCategory":"HP Laptop","price":338.0,"amount":2},'
    '{"orderId":"o2","productId":"Galaxy S9 Plus","productCategory":"Samsung S","price":799.0,"amount":3},'
    '{"orderId":"o3","productId":"2019 HP Flagship","productCategory":"HP Laptop","price":422.0,"amount":3},'
    '{"orderId":"o4","productId":"HP Pavilion","productCategory":"HP Laptop","price":338.0,"amount":4},'
    '{"orderId":"o5","productId":"Galaxy Note 8","productCategory":"Samsung Note","price":499.0,"amount":2}]}',
    '{"cardId":"c2","userId":"u2","issuedTimestamp":1562371200,"deliveredOn":1562630400,"orders":['
    '{"orderId":"o6","productId":"Apple Mac Pro 2018","productCategory":"Apple Mac","price":879.0,"amount":3},'
    '{"orderId":"o7","productId":"HP Touchscreen","productCategory":"HP Laptop","price":522.0,"amount":4}]}',
]

EXPECTED = [
    ("HP Pavilion", "HP Laptop", 676.0, 1561852800),
    ("Galaxy S9 Plus", "Samsung S", 2397.0, 1561852800),
    ("2019 HP Flagship", "HP Laptop", 1266.0, 1561852800),
    ("HP Pavilion", "HP Laptop", 1352.0, 1561852800),
    ("Galaxy Note 8", "Samsung Note", 998.0, 1561852800),
    ("Apple Mac Pro 2018", "Apple Mac", 2637.0, 1562371200),
    ("HP Touchscreen", "HP Laptop", 2088.0, 1562371200),
]


def _messages(spark, values):
    rows = [("cart-topic", 0, i, f"c{i}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, key STRING, value STRING")


def test_golden_sales_rows(spark):
    got = Counter(tuple(r) for r in sales_lines(_messages(spark, CARTS)).collect())
    assert got == Counter(EXPECTED)


def test_golden_report(spark):
    report = category_sales_count(sales_lines(_messages(spark, CARTS)))
    assert {r.productCategory: r.salesCount for r in report.collect()} == {
        "HP Laptop": 4, "Samsung S": 1, "Samsung Note": 1, "Apple Mac": 1,
    }


def test_copies_once_resends_again(spark):
    m = _messages(spark, CARTS[:1])
    copy = m  # the same record listed twice
    resend = m.selectExpr("topic", "partition", "offset + 100 AS offset", "key", "value")
    got = sales_lines(m.unionByName(copy).unionByName(resend)).count()
    assert got == 10


def test_report_counts_lines_with_product(spark):
    # Made-up sales rows with null products and a null category.
    df = spark.createDataFrame(
        [("a", "x", 1.0, 0), (None, "x", 1.0, 0), (None, "y", 1.0, 0), ("b", None, 1.0, 0)],
        "productId STRING, productCategory STRING, totalAmount DOUBLE, issueTimeStamp BIGINT",
    )
    got = {r.productCategory: r.salesCount for r in category_sales_count(df).collect()}
    assert got == {"x": 1, "y": 0, None: 1}


def test_repeated_lines_stay_separate(spark):
    v = ('{"cardId":"c","orders":[{"productId":"p","productCategory":"k","price":1.5,"amount":2},'
         '{"productId":"p","productCategory":"k","price":1.5,"amount":2}]}')
    assert sales_lines(_messages(spark, [v])).count() == 2
