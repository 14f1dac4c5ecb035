"""URL filter: host rules first, then a pair of character models for all other URLs.

Two smoothed Markov models of variable order, one of accepted and one of rejected
URLs, say how likely each character is after the two before it; where such a
context is rare they lean on one character, then on none.  A URL is rejected when
its mean log-likelihood under the rejected model exceeds that under the accepted
one by more than a threshold, which is calibrated on URLs that the models have not
seen.  The models read the whole URL, with its query and fragment; rules read only
host and path.

All steps are built-in column functions.  Characters fall into 32 classes, so a
model has at most 32 ** 3 entries, whatever the number of URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Class 0 is the start, 1 to 26 are letters, 27 to 30 a digit and . / -, 31 is all else.
_CLASSES = "abcdefghijklmnopqrstuvwxyz0./-"
SIZE = 32
STRENGTH = 4.0
CALIBRATION_SHARE = 5
BINS = 400


@dataclass(frozen=True)
class HostRule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit(f".{self.host}"))) & F.startswith(path, F.lit(self.path))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        found = F.when(rule.fits(host, path), F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _unruled(url: Column, rules: list[HostRule]) -> Column:
    """``url`` less its host and any rule's path, so that models trained on verdicts do not just learn the rules."""
    paths = "|".join(rf"\Q{path}\E" for path in sorted({r.path for r in rules}, key=len, reverse=True))
    return F.regexp_replace(url, rf"(?s)^(.*?://)[^/?#]*(?:{paths})?", "$1")


def _codes(url: Column) -> Column:
    """A code of three character classes for each character of a URL, in order."""
    folded = F.regexp_replace(F.regexp_replace(F.lower(url), "[0-9]", "0"), r"[^a-z0./-]", "_")
    classes = F.transform(F.filter(F.split(folded, ""), lambda c: c != ""), _class)
    n = F.size(classes)
    pairs = F.zip_with(
        F.slice(F.concat(F.array(F.lit(0), F.lit(0)), classes), 1, n),
        F.slice(F.concat(F.array(F.lit(0)), classes), 1, n),
        lambda a, b: a * SIZE + b,
    )
    return F.zip_with(pairs, classes, lambda ab, c: ab * SIZE + c)


def _class(c: Column) -> Column:
    position = F.instr(F.lit(_CLASSES), c)
    return F.when(position == 0, SIZE - 1).otherwise(position)


def _ratios(counts: DataFrame) -> DataFrame:
    """Per code, log P(character | context) of the rejected model less that of the accepted one."""
    grid = counts.sparkSession.range(SIZE**3).withColumnRenamed("id", "code").join(F.broadcast(counts), "code", "left").fillna(0)
    last, pair = F.col("code") % SIZE, F.col("code") % SIZE**2
    before, middle = F.floor(F.col("code") / SIZE), F.floor(F.col("code") / SIZE) % SIZE

    def chance(n: str) -> Column:
        total = lambda *by: F.sum(n).over(Window.partitionBy(*by))
        single = (total(last) + 0.5) / (total(F.lit(0)) + 0.5 * SIZE)
        double = (total(pair) + STRENGTH * single) / (total(middle) + STRENGTH)
        return F.log((F.col(n) + STRENGTH * double) / (total(before) + STRENGTH))

    return grid.select("code", (chance("rejected") - chance("accepted")).cast("float").alias("ratio"))


@dataclass(frozen=True)
class UrlModel:
    """Log-likelihood ratio of every code, and the threshold of the mean ratio."""

    ratios: tuple[float, ...]
    threshold: float

    def score(self, url: Column) -> Column:
        """Mean log-likelihood ratio per character; 0 for an empty URL."""
        table = F.split(F.lit(",".join(f"{x:.5g}" for x in self.ratios)), ",").cast("array<float>")
        codes = _codes(url)
        total = F.aggregate(codes, F.lit(0.0), lambda s, code: s + F.get(table, code))
        return total / F.greatest(F.size(codes), F.lit(1))


def fit_urls(labelled: DataFrame) -> UrlModel:
    """Learn from all rows (url, accepted); a fifth of the URLs, drawn by hash, only calibrates.

    The threshold is the one with the least sum of both classes' error rates.
    Rows with a null are left out.  If a class is missing, or the
    models cannot tell the classes of the unseen URLs apart, nothing is rejected.
    """
    rows = labelled.where("url IS NOT NULL AND accepted IS NOT NULL")
    held = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    counts = (
        rows.where(~held).select("accepted", F.explode(_codes(F.col("url"))).alias("code"))
        .groupBy("code").agg(F.count_if(F.col("accepted")).alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    )
    ratios = tuple(r["ratio"] for r in sorted(_ratios(counts).collect(), key=lambda r: r["code"]))
    score = UrlModel(ratios, 0.0).score(F.col("url"))
    bins = (
        rows.where(held).groupBy(F.round(F.greatest(F.least(score, F.lit(2.0)), F.lit(-2.0)) * (BINS / 4)).alias("bin"))
        .agg(F.count_if(F.col("accepted")).alias("good"), F.count_if(~F.col("accepted")).alias("bad")).collect()
    )
    good, bad = sum(b["good"] for b in bins), sum(b["bad"] for b in bins)
    if not good or not bad:
        return UrlModel(ratios, float("inf"))
    errors = lambda t: sum(b["good"] for b in bins if b["bin"] > t) / good + sum(b["bad"] for b in bins if b["bin"] <= t) / bad
    best = min((b["bin"] for b in bins), key=lambda t: (errors(t), t))
    # By chance alone, both rates add up to about one; three standard errors tell a real difference.
    if errors(best) > 1 - 3 * (0.25 / good + 0.25 / bad) ** 0.5:
        return UrlModel(ratios, float("inf"))
    return UrlModel(ratios, (best + 0.5) * 4 / BINS)


def judge_urls(pages: DataFrame, rules: list[HostRule], id_column: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, fitting rule, verdict and model score of every URL.

    The URLs that a rule decides teach the models, which then decide the rest.  They
    learn without the part of a URL that rules read.
    A URL without ``://`` has an empty host and path, so only the models judge it.
    A null URL has too, and scores 0.
    """
    text = F.coalesce(F.col(url), F.lit("")).alias("url")
    parts = pages.select(F.col(id_column), text, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = parts.withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules))
    model = fit_urls(judged.where("hit IS NOT NULL").select(_unruled(F.col("url"), rules).alias("url"), (F.col("hit.verdict") == "allow").alias("accepted")))
    scored = judged.withColumn("score", model.score(F.col("url")))
    by_model = F.when(F.col("score") > model.threshold, "block").otherwise("allow")
    return scored.select(
        id_column, "host", "path", F.col("hit.rule").alias("rule"), F.coalesce(F.col("hit.verdict"), by_model).alias("verdict"), "score"
    )
