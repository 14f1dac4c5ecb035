"""Credentials in texts: known patterns, and strings that look random.

Known patterns are assignments to names like ``password``, access key ids and long
hexadecimal runs.  Beyond these, every run of 16 or more letters, digits and ``+/_-``
is put through a battery of randomness tests in the smallest alphabet that holds it:
are its characters evenly spread (chi-squared), do low and high ones alternate as
chance has it (runs), and is each independent of the one before (serial correlation)?
The largest departure, in standard deviations, is the run's score.

A random string has a low score, but a short piece of plain text may have one too.
How often it does is measured on the corpus: its own words, run together and cut to
size, are scored in every alphabet and length.  From that follows the share of false
finds under any limit, and each alphabet and length gets the highest limit that keeps
the share low.  Where length or alphabet give too little evidence, nothing is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.packed import ragged
from cartwright.llm.tables import with_text_struct
from cartwright.llm.vectors import Slice, batch_slices, words

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings from the smallest alphabet to the largest, with characters in the order of their values.
ALPHABETS = [
    DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER,
    UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_",
]
SIZES = np.array([len(a) for a in ALPHABETS])
# Shortest length of each band.
BANDS = np.array([16, 20, 24, 32, 40, 56, 80])
# Scores are kept in steps of a quarter; a truly random string rarely departs by more than three.
STEP, MOST, CAP = 0.25, 3.0, 10.0
FALSE_SHARE = 0.05
_AT_ONCE = 1 << 14


def _member(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_FITS = sum((_member(a).astype(np.uint8) << i for i, a in enumerate(ALPHABETS)), np.zeros(256, np.uint8))
_RUN, _HEX, _LETTER = _member(UPPER + LOWER + DIGITS + "+/-_"), _member(DIGITS + "abcdef"), _member(UPPER + LOWER)


def _values(alphabet: str) -> np.ndarray:
    """Value of each byte; a letter that the alphabet lacks takes the value of its place in a-z, modulo the alphabet's size."""
    table = np.zeros(256, np.int64)
    for case in (LOWER, UPPER):
        for i, letter in enumerate(case):
            other = letter.swapcase()
            table[ord(letter)] = alphabet.index(other) if other in alphabet and LOWER[-1] in alphabet.lower() else i % len(alphabet)
    for i, character in enumerate(alphabet):
        table[ord(character)] = i
    return table


_VALUE = np.array([_values(a) for a in ALPHABETS])


def departures(data: np.ndarray, start: np.ndarray, size: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Each run's largest departure from randomness in standard deviations, at most ``CAP``."""
    scores = [np.zeros(0)]
    for at in range(0, len(start), _AT_ONCE):
        s, n, a = start[at : at + _AT_ONCE], size[at : at + _AT_ONCE], alphabet[at : at + _AT_ONCE]
        run = np.repeat(np.arange(len(s)), n)
        value = _VALUE[a[run], data[ragged(s, n)]]
        k, first = SIZES[a], np.cumsum(n) - n
        inner = np.ones(len(run), bool)
        inner[first] = False
        inner = np.flatnonzero(inner)
        with np.errstate(divide="ignore", invalid="ignore"):
            # Chi-squared of the character counts, as a normal deviate by its cube root.
            seen = np.bincount(run * 64 + value, minlength=len(s) * 64).reshape(len(s), 64)
            chi = k / n * (seen**2).sum(1) - n
            spread = 2 / (9 * (k - 1))
            evenness = (np.cbrt(chi / (k - 1)) - 1 + spread) / np.sqrt(spread)
            # Runs of values in the lower and the upper half of the alphabet.
            high = value >= k[run] // 2
            above = np.bincount(run, weights=high, minlength=len(s))
            runs = 1 + np.bincount(run[inner], weights=high[inner] != high[inner - 1], minlength=len(s))
            expected = 2 * above * (n - above) / n + 1
            turns = (runs - expected) / np.sqrt((expected - 1) * (expected - 2) / (n - 1))
            # Correlation of each value with the one before.
            off = value - (np.bincount(run, weights=value, minlength=len(s)) / n)[run]
            product = np.bincount(run[inner], weights=off[inner] * off[inner - 1], minlength=len(s))
            serial = (product / np.bincount(run, weights=off**2, minlength=len(s)) + 1 / n) * np.sqrt(n)
        worst = np.abs([evenness, turns, serial])
        scores.append(np.minimum(np.where(np.isfinite(worst), worst, CAP).max(0), CAP))
    return np.concatenate(scores)


def _only(s: Slice, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text index of the longest runs of the characters in ``member``."""
    return words(Slice(s.ids, np.where(member[s.data], s.data, 32).astype(np.uint8), s.offsets))


def long_runs(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, text index, alphabet and score of every run that one alphabet holds."""
    start, end, owner = _only(s, _RUN)
    long = end - start >= BANDS[0]
    start, end, owner = start[long], end[long], owner[long]
    if not len(start):
        return start, end, owner, start, np.zeros(0)
    edges = np.column_stack([start, end]).ravel()
    fits = np.bitwise_and.reduceat(np.append(_FITS[s.data], np.uint8(0)), edges)[::2]
    some = fits > 0
    start, end, owner, fits = start[some], end[some], owner[some], fits[some].astype(np.int64)
    alphabet = np.log2(fits & -fits).astype(np.int64)  # the lowest bit set
    return start, end, owner, alphabet, departures(s.data, start, end - start, alphabet)


def _cell(alphabet: np.ndarray, size: np.ndarray, score: np.ndarray) -> np.ndarray:
    band = np.searchsorted(BANDS, size, side="right") - 1
    return np.stack([alphabet * len(BANDS) + band, (score / STEP).astype(np.int64)])


def _plain_text(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the texts run together and cut up, for each alphabet and length in turn, with their scores."""
    letters = s.data[_LETTER[s.data]]
    kinds = len(ALPHABETS) * len(BANDS)
    number = np.arange(len(letters) // BANDS[0] + 1)
    alphabet, size = number % kinds // len(BANDS), BANDS[number % len(BANDS)]
    end = np.cumsum(size)
    fit = end <= len(letters)
    alphabet, size, end = alphabet[fit], size[fit], end[fit]
    return _cell(alphabet, size, departures(letters, end - size, size, alphabet))


def fit_limits(documents: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> np.ndarray:
    """The highest score to report, per alphabet and band of lengths; negative where none is safe.

    Counts cover all texts.  Only a table of alphabets, bands and scores reaches the driver.
    """
    shape = (2, len(ALPHABETS) * len(BANDS), int(CAP / STEP) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(shape, np.int64)
        for batch in batches:
            for s in batch_slices(batch, "text"):
                start, end, _, alphabet, score = long_runs(s)
                np.add.at(count[0], tuple(_cell(alphabet, end - start, score)), 1)
                np.add.at(count[1], tuple(_plain_text(s)), 1)
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(count.ravel()[at])], ["cell", "n"])

    total = np.zeros(shape, np.int64)
    found = documents.select(documents[text].alias("text")).mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for r in found.collect():
        total.ravel()[r.cell] = r.n
    runs, plain = np.cumsum(total, axis=2)
    # If every run were plain text, so many would score this low; that is at most the number of false finds.
    false = (plain + 1) / (plain[:, -1:] + 1) * runs[:, -1:]
    safe = (false <= false_share * np.maximum(runs, 1)) & (np.arange(shape[2]) < MOST / STEP)
    return np.where(safe.any(1), shape[2] - 1 - np.argmax(safe[:, ::-1], axis=1), -1)


# The patterns run on texts whose A-Z are lower-cased, where only names and values of assignments are concerned.
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
KINDS = ["assign", "access", "hex", "random"]


def find_credentials(documents: DataFrame, limits: np.ndarray, text: str = "text", name: str = "found", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and a struct ``name`` of what each whole text holds.

    Fields: the number of spans of each kind, ``known`` (spans of known patterns) and
    ``spans`` (all).  A span is ``kind:start:end`` in code points, the end exclusive;
    spans are ordered by start, then kind, and joined by commas.  Spans of one kind
    never overlap, and ``random`` ones overlap no other.  A null text counts as empty.
    """

    def compute(s: Slice) -> list[np.ndarray]:
        raw, lowered = s.data.tobytes(), s.data.tobytes().lower()
        spans: list[list[tuple[int, int, int]]] = [[] for _ in s.ids]
        has_access = b"AKIA" in raw
        for own, low, high in zip(spans, s.offsets[:-1].tolist(), s.offsets[1:].tolist(), strict=True):
            own += [(*m.span(), 0) for m in _ASSIGN.finditer(lowered, low, high) if len(m[1]) >= 6]
            if has_access:
                own += [(*m.span(), 1) for m in _ACCESS.finditer(raw, low, high) if len(m[0]) >= 20]
        start, end, owner = _only(s, _HEX)
        for i in np.flatnonzero(end - start >= 24):
            spans[owner[i]].append((int(start[i]), int(end[i]), 2))
        for own in spans:
            own.sort(key=lambda span: (span[0], span[2]))
        known = [list(own) for own in spans]
        start, end, owner, alphabet, score = long_runs(s)
        cell, step = _cell(alphabet, end - start, score)
        random = np.flatnonzero(step <= limits[cell])
        taken = np.zeros(len(s.data) + 1, np.int32)
        for own in known:
            for low, high, _ in own:
                taken[low] += 1
                taken[high] -= 1
        free = np.concatenate([[0], np.cumsum(np.cumsum(taken[:-1]) > 0)]) if len(random) else taken
        for i in random:
            if free[end[i]] == free[start[i]]:
                spans[owner[i]].append((int(start[i]), int(end[i]), 3))
        points = np.concatenate([[0], np.cumsum((s.data & 0xC0) != 0x80)])
        base = points[s.offsets[:-1]]

        def written(found: list[list[tuple[int, int, int]]]) -> np.ndarray:
            out = [",".join(f"{KINDS[k]}:{points[a] - b}:{points[z] - b}" for a, z, k in own) for own, b in zip(found, base, strict=True)]
            return np.array(out, object)

        every = [sorted(own, key=lambda span: (span[0], span[2])) for own in spans]
        counts = [np.array([sum(span[2] == k for span in own) for own in every], np.int64) for k in range(len(KINDS))]
        return [*counts, written(known), written(every)]

    fields = ", ".join([*(f"n_{k} long" for k in KINDS), "known string", "spans string"])
    return with_text_struct(documents, text, name, fields, compute, keep)
