"""Similar documents and repeated passages against brute-force versions."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cartwright.llm import repeats, similar, tables
from tests.llm.rows import documents, empty

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups(rows):
    """Shingle count and smallest linked id of each row, from all pairs."""
    sets = {}
    for i, t in rows:
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
    label = {i: i for i in sets}

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                label[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_groups_of_odd_rows(spark):
    df = documents(spark)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(df).collect()}
    assert got == groups([(r.doc_id, r.text) for r in df.collect()])
    kept = similar.one_of_each(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in got.items() if i == c}


def test_groups_near_the_threshold(spark):
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefghij") + draw.choice("abcdefghij")
    texts = []
    for _ in range(600):
        words = [word() for _ in range(draw.choice([1, 3, 5, 7, 9, 11, 12, 13, 14, 16, 25, 40, 70]))]
        if texts and draw.random() < 0.75:
            words = draw.choice(texts).split(" ")
            for _ in range(draw.choice([0, 1, 1, 2])):
                at = draw.choice([0, len(words) - 1, draw.randrange(len(words))])
                words = words[:at] + [[word()], [word(), words[at]], []][draw.randrange(3)] + words[at + 1 :] or [word()]
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(df).collect()}
    assert got == groups(list(enumerate(texts)))


def test_edited_copies_just_too_far_apart_are_not_paired(spark, monkeypatch):
    words = [f"w{i}" for i in range(210)]
    edited = lambda places: " ".join(f"x{i}" if i % 10 == 5 and i // 10 in places else w for i, w in enumerate(words))
    near = [{i, j} for i in range(10) for j in range(i + 1)]
    # Any two of these sets have two places in common, and none is among those above.
    far = [{10 + (i + r) % 11 for r in (1, 3, 4, 5, 9)} for i in range(11)]
    texts = list(enumerate(map(edited, [set(), *near, *far])))
    compared, crossing = [], similar._crossing

    def counted(*args):
        pairs = crossing(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(similar, "_crossing", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == groups(texts)
    assert len({c for _, c in got.values()}) == 1 + len(far)
    assert compared[0] < len(near)


def test_members_meet_only_clusters_that_can_hold_a_similar_set(spark):
    draw = np.random.default_rng(3)
    fresh = lambda n: draw.integers(0, 1 << 64, n, np.uint64)
    shared = fresh(70)
    sets = [np.append(shared, fresh(30)) for _ in range(10)]
    for k, changed in ((0, 2), (5, 4), (11, 2)):
        sets.append(np.append(sets[k][changed:], fresh(changed)))
    parities = similar._parities(np.concatenate(sets), np.repeat(np.arange(13), 100), 13).tolist()
    centre = [*range(11), 5, 12]
    placed = [(1, centre[i], i, 100, 200, 400, True, True, parities[i]) for i in range(13)]
    placed = spark.createDataFrame(placed, "flock long, centre long, id long, size int, reach long, most int, probes boolean, found boolean, odd array<long>")
    close = [(1, a, b, 200, 0) for a in set(centre) for b in set(centre) - {a}]
    close = spark.createDataFrame(close, "flock long, centre long, other_centre long, other_reach long, apart long")
    assert {(r.a, r.other_centre) for r in similar._reaching(placed, close).collect()} == {(0, 10), (10, 0), (5, 12), (11, 12), (12, 5)}


def cut(rows, width):
    """Text left of each row, removing strings of ``width`` bytes that a smaller id has."""
    first = {}
    for i, t in rows:
        for k in range(len(t) - width + 1):
            s = t[k : k + width]
            first[s] = min(i, first.get(s, i))
    out = {}
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - width + 1):
            if first[t[k : k + width]] < i:
                gone[k : k + width] = True
        out[i] = np.frombuffer(t, np.uint8)[~gone].tobytes()
    return out


def test_suffixes_are_sorted_no_further_than_they_are_alike(monkeypatch):
    sorted_at_once, sort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorted_at_once.append(len(keys[0])) or sort(keys))
    text = "".join(f"{k:08d}" for k in range(500)) + "the same long phrase" * 2
    starts = np.array([*range(0, 3200, 8), 4000, 4020])
    owners = repeats.suffix_owners(np.frombuffer(text.encode(), np.uint8), starts, np.arange(402)[::-1].copy(), 20)
    assert owners.tolist() == [*range(401, 1, -1), 0, 0]
    assert sorted_at_once == [402, 2, 2]


@pytest.mark.parametrize("hot", [repeats.HOT_BLOCKS, 2])
@pytest.mark.parametrize("width", [12, 50])
def test_repeats(spark, monkeypatch, hot, width):
    monkeypatch.setattr(repeats, "HOT_BLOCKS", hot)
    df = documents(spark)
    found = repeats.remove_repeats(df, width)
    kept = found.columns[-2]
    assert kept == "_kept"
    got = {r.doc_id: (bytes(r[kept]), r.text) for r in found.collect()}
    rows = [(r.doc_id, (r.text or "").encode()) for r in df.collect()]
    assert {i: k for i, (k, _) in got.items()} == cut(rows, width)
    assert {i: t for i, (_, t) in got.items()} == {r.doc_id: r.text for r in df.collect()}


def test_null_ids_and_empty_tables(spark):
    text = "the same long sentence stands in both of these two rows, word for word"
    df = spark.createDataFrame([(None, text), (5, text), (None, None)], "doc_id long, text string")
    assert sorted(str(r.text) for r in repeats.without_repeats(df).collect()) == ["None", text]
    assert {(r.doc_id, r.component_id) for r in similar.similar_groups(df).collect()} == {(None, None), (5, 5)}
    for fn in (repeats.without_repeats, similar.one_of_each, similar.similar_groups):
        assert fn(empty(spark)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    texts = spark.range(0, 400, 1, 1).selectExpr("repeat(cast(id % 10 as string), 100000) AS text")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    largest = max(r.n for r in tables.written(texts.mapInArrow(sizes, "n long"), "batch-sizes").collect())
    assert largest <= 1.1 * tables.BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
