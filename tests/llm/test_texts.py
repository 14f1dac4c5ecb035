"""Quality, toxicity, leaks, pieces and language scores on small made-up texts."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from cartwright.llm import backoff, leaks, pieces, quality, toxicity
from cartwright.llm.queries import piece_model
from cartwright.llm.tables import with_text_struct
from cartwright.llm.vectors import Slice
from tests.llm.rows import documents, empty, prose
from tests.llm.test_copies import LOWER, WORD


def test_counts(spark):
    df = documents(spark)
    for r in with_text_struct(df, "text", "c", quality.COUNTS, quality.text_counts).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k + j for k, w in enumerate(windows) if w in twice for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(r.c)[:5] == want, r.doc_id


def test_quality_keeps_prose_and_drops_junk(spark):
    good = [(k, ". ".join(prose(k * 9 + j, 12) for j in range(8)) + ".") for k in range(60)]
    junk = [(100 + k, " ".join(f"{w}%%%" for w in prose(k, 80).split())) for k in range(6)]
    df = spark.createDataFrame(good + junk + [(200, None), (201, "word " * 90)], "doc_id long, text string")
    assert {r.doc_id for r in quality.keep_good(df).collect()} == set(range(60))
    assert quality.keep_good(empty(spark)).count() == 0


def test_toxicity_sees_through_disguises(spark):
    # Made-up insults: no real word is needed to test the method.
    rows = [(f"{prose(k, 30)} {'grumblefoot' if k % 3 == 0 else 'a'} {prose(k + 500, 20)}", int(k % 3 == 0)) for k in range(150)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"), exceptions=("grumblefoot cheese",))
    texts = ["you grumblefoot!", "you GRUMBLEF00T", "you grumblеfoot", "we like grumblefoot cheese", "plain words", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.toxicity(df, model).collect()}
    assert min(score[k] for k in (0, 1, 2)) > 0.7 > 0.3 > max(score[k] for k in (3, 4, 5, 6))


def test_leaks_with_edits(spark):
    item = prose(1, 40)
    edited = item[:60] + "XY" + item[63:120] + item[121:]
    texts = [f"{prose(2, 50)} {item} {prose(3, 9)}", f"é {edited.upper()}", prose(4, 300), item[: len(item) // 2], None, "", item]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short"), (7, item)], "item_id int, text string")
    found = {r.doc_id: r for r in leaks.find_leaks(df, items).collect()}
    assert set(found) == {0, 1, 6} and all(r.item_id == 7 for r in found.values())
    assert texts[0].encode()[found[0].start : found[0].end].decode() == item
    assert (found[0].edits, found[6].edits) == (0, 0) and 0 < found[1].edits <= 5
    assert {r.doc_id for r in leaks.drop_leaked(df, items).collect()} == {2, 3, 4, 5}
    assert leaks.find_leaks(df, items.limit(0)).count() == leaks.find_leaks(df.limit(0), items).count() == 0


def test_alignment_equals_edit_distance():
    draw = np.random.default_rng(1)
    for _ in range(60):
        a = draw.integers(0, 3, 20).astype(np.uint8)
        b = draw.integers(0, 3, 24).astype(np.uint8)
        table = np.zeros((21, 25), int)
        table[:, 0] = range(21)
        for i in range(1, 21):
            for j in range(1, 25):
                table[i, j] = min(table[i - 1, j - 1] + (a[i - 1] != b[j - 1]), table[i - 1, j] + 1, table[i, j - 1] + 1)
        assert leaks.align(a, b, 24)[0] == table[20].min()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_pieces_round_trip_and_least_weight(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = piece_model()
    df = documents(spark)
    encoded = pieces.encode(df, model)
    back = {r.doc_id: r._text if "_text" in encoded.columns else r[-1] for r in pieces.decode(encoded.drop("text"), model).collect()}
    assert back == {r.doc_id: r.text or "" for r in df.collect()}
    # The library finds the same least weight when it runs the same weights as a unigram model.
    t = pieces.compile_model(model)
    proto = pieces.sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    proto.trainer_spec.model_type = 1
    for p, w in zip(proto.pieces, t.weights, strict=True):
        p.score = -w if np.isfinite(w) else 0
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for r in encoded.collect():
        weight = lambda ids: sum(t.weights[i] for i in ids)
        assert abs(weight(r.tokens) - weight(library.encode(r.text or ""))) < 1e-3 * (1 + len(r.tokens))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff(spark, order):
    df = documents(spark)
    texts = {r.doc_id: WORD.findall((r.text or "").translate(LOWER)) for r in df.collect()}
    count = Counter(tuple(w[k : k + n]) for w in texts.values() for n in range(1, order + 1) for k in range(len(w) - n + 1))
    total = sum(map(len, texts.values()))

    def score(w, k):
        for n in range(min(order, k + 1), 1, -1):
            gram = tuple(w[k - n + 1 : k + 1])
            if count[gram] >= 2:
                return math.log(0.4 ** (order - n) * count[gram] / count[gram[:-1]])
        return math.log(0.4 ** (order - 1) * count[w[k],] / total)

    for r in backoff.backoff_scores(df, order).collect():
        w = texts[r.doc_id]
        assert r.n_words == len(w) and abs(r.log_score - sum(score(w, k) for k in range(len(w)))) < 1e-6 * (1 + len(w))
        assert (r.mean_log_score is None) == (not w)
    assert backoff.backoff_scores(empty(spark)).count() == 0


def test_each_ngram_is_looked_up_once_and_in_order(monkeypatch):
    searched, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v: searched.append(v) or search(a, v))
    missing = ~np.uint64(0)
    counts = backoff._counts(np.array([7, 3, missing, 7, 3, 9], np.uint64), np.array([0, 3, 7, 9], np.uint64), np.array([50, 20, 30, 1]))
    assert counts.tolist() == [30, 20, 0, 30, 20, 1]
    assert [v.tolist() for v in searched] == [[3, 7, 9, int(missing)]]


def test_keys_are_as_wide_as_the_corpus_asks():
    for n in (60_000_000, 400_000_000, 2_000_000_000):
        width = 2 ** backoff._key_bits(n)
        assert n * n / 2 / 4 <= width <= n * n
    assert backoff._key_bits(0) == 48


def places(item: bytes, text: bytes, most: int) -> bool:
    """Whether a stretch of ``text`` turns into ``item`` with at most ``most`` edits, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row) <= most


def test_leaks_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    # Few letters and runs of dashes make chance matches and repeated q-grams likely.
    line = lambda n: "".join(draw.choice(list("abcd"), n)) if draw.random() < 0.7 else "-" * n
    items = [line(int(n)) + line(int(n) // 2) for n in draw.integers(4, 60, 25)] + ["abcde", "abcd", "-" * 60]
    texts = []
    for _ in range(60):
        inside = list(items[draw.integers(len(items))])
        for _ in range(draw.integers(0, 1 + len(inside) // 8)):
            inside[draw.integers(len(inside))] = ["", "x", "xy"][draw.integers(3)]
        texts.append(line(20) + "".join(inside) + line(30))
    texts += ["-" * 900 + items[0] + "-" * 700, "-" * 40, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks.find_leaks(df, spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    want = {(d, i) for d, t in enumerate(texts) for i, x in enumerate(items) if len(x) >= 5 and places(x.encode(), t.encode(), len(x) // 10)}
    assert got == want


def test_long_runs_and_many_phrases_are_quick():
    item = "-" * 120
    items = leaks.Items([0], [np.frombuffer(item.encode(), np.uint8)])
    text = np.frombuffer(b"x" + b"-" * 3_000_000 + b"y", np.uint8)
    found = leaks.find(Slice(np.array([0]), text, np.array([0, len(text)])), items)
    assert found and all(text[a:b].tobytes().strip(b"-") in (b"", b"x", b"y") for _, _, a, b, _ in found)
    automaton = toxicity.ToxicityModel({"trash": 1.0}).automaton()
    assert toxicity.hits("trash can, trash " * 100_000, automaton) == 100_000
