"""Small made-up corpora with odd rows, shared by the corpus tests."""

import random

SCHEMA = "doc_id long, text string, kept string, removed int"
WORDS = "river stone amber quiet lantern meadow copper violet thunder saddle harbor winter pepper marble candle forest".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", ".", ",", "é"]) for _ in range(n))


def documents(spark):
    """Copies, near copies, shared passages, nulls, empty, tiny and long texts, and clashing column names."""
    base = [prose(k, 60) for k in range(6)]
    shared = prose(99, 20)
    texts = [
        *base, base[0], base[0], base[1] + " end", "new " + base[2], base[3] + " " + shared, shared + "\n" + base[4],
        shared, None, None, "", "   \n\t", "one", "one two three", "one two three", "ONE two three", "日本語 テキスト " * 8,
        "a" * 300, "a" * 300 + "b", prose(7, 3000), "x\n\nx\n\nx",
    ]
    return spark.createDataFrame([(k, t, "clash", k) for k, t in enumerate(texts)], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
