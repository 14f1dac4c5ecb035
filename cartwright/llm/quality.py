"""Text quality by weak supervision: rules vote, a label model weighs the votes.

Each rule looks at a few counts of a text and votes good, bad or abstains.  No
rule decides alone: expectation-maximisation estimates from the votes of the
whole corpus how often each rule is right, and a text is kept when the
posterior probability of being good reaches one half.

Only the number of texts per vote pattern reaches the driver, at most
``3 ** 8`` rows whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import free_name, with_text_struct
from cartwright.llm.vectors import Rolling, Slice, grams, mix, words

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_letters long, n_capitals long, n_shouts long, n_stops long"
)
WINDOW = 5


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _table(b"#*$%&|<>")
_CAPITAL = _table(bytes(range(65, 91)))
_LETTER = _table(bytes([*range(65, 91), *range(97, 123)]))


def text_counts(s: Slice) -> list[np.ndarray]:
    """The fields of ``COUNTS`` for every text of a slice."""
    n = len(s.ids)
    first, end, owner = words(s)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[s.offsets[1:]] - sums[s.offsets[:-1]]

    code_points = np.concatenate([[0], np.cumsum((s.data & 0xC0) != 0x80)])
    in_words = np.bincount(owner, weights=code_points[end] - code_points[first], minlength=n).astype(np.int64)

    rolling = Rolling(s.data)
    newline = np.flatnonzero(s.data == 10)
    line_start = np.union1d(s.offsets[:-1][s.lengths > 0], newline + 1)
    line_start = line_start[line_start < len(s.data)]
    line_owner = s.owner(line_start)
    following = np.append(line_start[1:], len(s.data))
    line_end = np.where(s.data[following - 1] == 10, following - 1, following) if len(line_start) else line_start
    has_word = np.searchsorted(first, line_end) > np.searchsorted(first, line_start)
    line_start, line_end, line_owner = line_start[has_word], line_end[has_word], line_owner[has_word]
    keys = mix(rolling.between(line_start, line_end) ^ mix(line_owner + 1))
    lines = np.bincount(line_owner, minlength=n)
    _, one_each = np.unique(keys, return_index=True)
    dup_lines = lines - np.bincount(line_owner[one_each], minlength=n)

    windows, at = grams(rolling.between(first, end), owner, WINDOW)
    keys = mix(windows ^ mix(owner[at] + 1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    change = np.zeros(len(first) + 1, np.int64)
    np.add.at(change, at[repeated], 1)
    np.add.at(change, at[repeated] + WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0

    return [
        np.bincount(owner, minlength=n),
        in_words,
        total(_SYMBOL[s.data]),
        dup_lines,
        np.bincount(owner[covered], minlength=n),
        lines,
        total(_LETTER[s.data]),
        total(_CAPITAL[s.data]),
        total(s.data == ord("!")),
        total(s.data == ord(".")),
    ]


def votes(c: Column) -> Column:
    """One character per rule: 1 good, 0 bad, - abstains.

    Rules that look for a defect abstain when they find none, since a text free of
    one defect may have another.  Only the rules on length and prose vote good.
    """
    n = F.greatest(c["n_words"], F.lit(1))
    capitals = c["n_capitals"] / F.greatest(c["n_letters"], F.lit(1))
    mean_length = c["word_chars"] / n
    prose = (c["n_symbols"] <= 0.02 * n) & (c["n_stops"] >= 0.02 * n) & (capitals <= 0.2) & (c["n_repeat_words"] <= 0.2 * n)
    bad = lambda condition: F.when(condition, "0").otherwise("-")
    return F.concat(
        F.when(c["n_words"] < 10, "0").when(c["n_words"] >= 50, "1").otherwise("-"),
        F.when(prose & (c["n_words"] > 0), "1").otherwise("-"),
        bad(c["n_symbols"] >= 0.2 * n),
        bad(c["n_repeat_words"] >= 0.2 * n),
        bad(c["n_dup_lines"] >= 0.5 * F.greatest(c["n_lines"], F.lit(1))),
        bad(capitals >= 0.6),
        bad(c["n_shouts"] >= 0.4 * n),
        bad(~mean_length.between(2, 20)),
    )


def label_model(patterns: dict[str, int], rounds: int = 200, tolerance: float = 1e-9) -> dict[str, float]:
    """Posterior probability of good for each vote pattern, by expectation-maximisation.

    Given the unknown class, rules vote independently; each has its own
    chance of every vote in either class.  The start trusts a bad vote more than
    a good one, as defects are rare and plain to see.  Smoothing keeps rules that
    never vote from deciding.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    weight = np.array([patterns[p] for p in names], float)
    ballot = np.array([["01-".index(v) for v in p] for p in names])
    one_hot = np.eye(3)[ballot]
    good = 1 / (1 + 4.0 ** ((ballot == 0).sum(1) * 3.0 - (ballot == 1).sum(1)))
    for _ in range(rounds):
        log_odds = np.zeros(len(names))
        for belief, sign in ((good, 1), (1 - good, -1)):
            mass = (weight * belief)[:, None, None] * one_hot
            chance = (mass.sum(0) + 0.1) / (mass.sum(0).sum(1, keepdims=True) + 0.3)
            log_odds += sign * (np.log((weight * belief).sum() + 1) + (one_hot * np.log(chance)).sum((1, 2)))
        new = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        done = np.abs(new - good).max() < tolerance
        good = new
        if done:
            break
    return dict(zip(names, good.tolist(), strict=True))


def fit_quality(counts: DataFrame, column: str) -> dict[str, float]:
    """The label model of a corpus whose texts have the counts struct ``column``."""
    found = counts.groupBy(votes(counts[column]).alias("pattern")).count().collect()
    return label_model({r["pattern"]: r["count"] for r in found})


def quality(c: Column, model: dict[str, float]) -> Column:
    """Posterior probability of good; a pattern that the model has not seen gets null."""
    entries = [F.lit(x) for pattern, p in model.items() for x in (pattern, p)]
    return F.element_at(F.create_map(*entries), votes(c)) if entries else F.lit(None).cast("double")


def base_failed(c: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated five-word windows."""
    return (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])


def keep_good(documents: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose text passes the base rules and is probably good, with their columns unchanged.

    A null text counts as empty and goes.  Repeated rows are judged alike.  The
    texts are read twice, once for the model and once for the verdict; nothing
    is shuffled but vote counts.
    """
    name = free_name(documents, "quality_counts")
    model = fit_quality(with_text_struct(documents, text, name, COUNTS, text_counts, keep=[]), name)
    judged = with_text_struct(documents, text, name, COUNTS, text_counts)
    c = judged[name]
    return judged.where(~base_failed(c) & (quality(c, model) >= least)).drop(name)
