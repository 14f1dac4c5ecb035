"""Toxicity scores from a weighted lexicon, matched after undoing disguises.

Texts are lower-cased, and look-alike letters and digits become the letters
they stand for, one character for one, so positions stay.  An Aho-Corasick
automaton then finds all lexicon words in one pass.  A hit counts when it is a
whole word of the text as written and lies in no exception phrase.  The weights
of the hits, taken whole and per word of text, give the score by logistic
regression.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Cyrillic and Greek letters that look like Latin ones, then digits and signs used as letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝвнкмтαειοκνρτυχ", "aeopcyxijsdhqwbhkmtaeioknptux", strict=True))
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i"}
_FOLD = str.maketrans(LOOK_ALIKES | DIGITS)

# Everyday phrases in which a lexicon word insults nobody.
EXCEPTIONS = ("trash can", "trash bin", "pond scum", "clown fish", "sore loser award", "idiot proof", "oxy moron")

MAX_LABELLED = 20_000
STEM_LENGTHS = range(4, 9)


def fold(text: str) -> str:
    """Lower case with look-alikes and digits as letters; as many characters as before."""
    return text.replace("İ", "I").lower().translate(_FOLD)


@dataclass
class ToxicityModel:
    """Lexicon weights and the logistic curve over (1, hits, hits per word).

    A lexicon entry that ends in ``*`` is a stem: it matches the beginning of a word.
    """

    weights: dict[str, float]
    curve: list[float] = field(default_factory=lambda: [-3.0, 1.0, 0.0])
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            stem = word.removesuffix("*")
            found.add_word(stem, (len(stem), word != stem, weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), False, None))
        found.make_automaton()
        return found


def hits(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the lexicon words of a text that no exception phrase covers."""
    if not len(automaton):
        return 0.0
    matches, excused = [], []
    for last, (length, stem, weight) in automaton.iter(fold(text)):
        start, end = last - length + 1, last + 1
        if (start and text[start - 1].isalnum()) or (not stem and end < len(text) and text[end].isalnum()):
            continue
        (excused if weight is None else matches).append((start, end, weight))
    # A phrase covers a hit if, of those that start no later than it, one ends no earlier.
    excused.sort()
    starts, ends = [x for x, _, _ in excused], [0, *accumulate((y for _, y, _ in excused), max)]
    return sum(w for a, b, w in matches if ends[bisect_right(starts, a)] < b)


def features(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float, float]:
    total = hits(text, automaton)
    return (1.0, math.log1p(total), 100 * total / (100 + len(text) / 6)) if total else (1.0, 0.0, 0.0)


def _stem_counts(batches):
    """How many texts of each class have a word or stem, after folding."""
    for batch in batches:
        counts = Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            found = {fold(w) for w in set(re.findall(r"[^\W_]+", text or ""))}
            stems = {f"{w[:k]}*" for w in found for k in STEM_LENGTHS if k < len(w)}
            for word in found | stems:
                counts[word, toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.int32()), pa.array(counts.values(), pa.int64())],
            ["word", "toxic", "n"],
        )


def _plainest(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Of words and stems that begin alike, those that say the same with the least doubt.

    A longer entry with nearly the support of a shorter one replaces it; if it has
    clearly less support, the shorter one stands for it.
    """
    kept = {}
    for word in sorted(found, key=lambda w: (len(w.removesuffix("*")), not w.endswith("*"))):
        bad, weight = found[word]
        root = word.removesuffix("*")
        shorter = next((s for k in range(len(root), 0, -1) if (s := f"{root[:k]}*") in kept and s != word), None)
        if shorter:
            if bad < 0.98 * found[shorter][0]:
                continue
            del kept[shorter]
        kept[word] = weight
    return kept


def fit_toxicity(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn a model from rows (text, toxic 0 or 1); the caller bounds their number.

    A word, or a stem of a word, enters the lexicon when toxic texts have it far
    more often than others (the log ratio less two standard errors is above one)
    and at least one toxic text in a hundred has it, so there are at most a hundred times
    as many entries as a toxic text has words and stems on average.  Without both classes the
    lexicon is empty.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic IS NOT NULL").persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if len(sizes) < 2:
            return ToxicityModel({}, [-3.0, 0.0, 0.0], exceptions)
        share = lambda t: F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0))
        a, b = F.col("bad") + 0.5, F.col("fine") + 0.5
        found = (
            rows.mapInArrow(_stem_counts, "word string, toxic int, n long")
            .groupBy("word").agg(share(1).alias("bad"), share(0).alias("fine"))
            .where(F.col("bad") >= max(3, sizes[1] / 100))
            .withColumn("weight", F.log(a / sizes[1]) - F.log(b / sizes[0]))
            .where(F.col("weight") - 2 * F.sqrt(1 / a + 1 / b) > 1)
            .collect()
        )
        model = ToxicityModel(_plainest({r["word"]: (r["bad"], float(r["weight"])) for r in found}), exceptions=exceptions)

        def measure(batches):
            automaton = model.automaton()
            for batch in batches:
                x = np.array([features(t or "", automaton) for t in batch.column("text").to_pylist()]).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(x[:, 1]), pa.array(x[:, 2])], ["toxic", "total", "density"])

        data = np.array([tuple(r) for r in rows.mapInArrow(measure, "toxic int, total double, density double").collect()], float)
    finally:
        rows.unpersist()
    y, x = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    model.curve = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> list[float]:
    """Newton's method with a small penalty, so that separable classes give finite weights."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - ridge * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)), slope)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta.tolist()


def toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id and score between 0 and 1; a null text counts as empty and gets the lowest score."""
    kind = documents.schema[id_column]

    def run(batches):
        automaton = model.automaton()
        curve = np.array(model.curve)
        for batch in batches:
            x = np.array([features(t or "", automaton) for t in batch.column(1).to_pylist()]).reshape(-1, 3)
            score = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], [id_column, "score"])

    return documents.select(id_column, text).mapInArrow(run, StructType([kind, StructField("score", DoubleType())]))
