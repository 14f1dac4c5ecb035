"""The audit of filter orders against running every order document by document."""

from itertools import permutations

import pytest

from cartwright.llm import audit, queries
from tests.conftest import data_root
from tests.llm.rows import documents, empty
from tests.llm.test_copies import WORD

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
FAILS = ["short", "repetitive", "shouting", "symbols", "copy"]


def failures(rows):
    """Failed filters per row of (doc_id, text)."""
    least, out = {}, []
    for doc_id, text in rows:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    for doc_id, text in rows:
        text = text or ""
        words = WORD.findall(text)
        found = [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            any(c in "#$%&*|" for c in text), doc_id is not None and doc_id > least[text],
        ]
        out.append("".join(f for f, failed in zip("ABCDE", found, strict=True) if failed))
    return out


def every_order(rows):
    """{(part, order, step): figures} from rows of (part, failed filters, good, toxic)."""
    out, taken = {}, {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                taken[part, f] = taken.get((part, f), 0) + len(gone)
                failing = [r for r in own if f in r[1]]
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(r[1] == f for r in failing), sum(r[2] for r in gone), sum(r[3] for r in gone)
                ]
    return {key: (*v, taken[key[0], key[1][key[2] - 1]]) for key, v in out.items()}


def found(df):
    return {(r["part"], r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_query(spark, folder):
    d = f"{data_root()}/{folder}"
    docs = [tuple(r) for r in spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text", "lang").collect()]
    label = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in spark.read.parquet(f"{d}/labels.parquet").collect()}
    failed = failures([r[:2] for r in docs])
    rows = [(lang or "", f, *label.get(i, (False, False))) for (i, _, lang), f in zip(docs, failed, strict=True)]
    assert found(queries.filter_orders(spark, d)) == every_order(rows)


def test_odd_rows(spark):
    df = documents(spark)
    rows = [(r.doc_id, r.text) for r in df.collect()]
    rows += [(0, rows[0][1]), (None, rows[0][1]), (None, None)]
    doubled = spark.createDataFrame(rows, "doc_id long, text string")
    names = lambda r: "".join(letter for letter, f in zip("ABCDE", FAILS, strict=True) if r[f])
    judged = audit.text_failures(doubled)
    assert sorted((r.doc_id is None, r.doc_id or 0, names(r)) for r in judged.collect()) == sorted(
        (i is None, i or 0, f) for (i, _), f in zip(rows, failures(rows), strict=True)
    )
    assert audit.audit_orders(audit.text_failures(empty(spark), keep=["kept"]).selectExpr("*", "true g"), "kept", FAILS, "g", "g").count() == 0
