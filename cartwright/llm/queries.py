"""Corpus jobs over a folder of tables, each ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm import captures as A
from cartwright.llm import audit, backoff, centroids, credentials, leaks, pieces
from cartwright.llm import quality as Q
from cartwright.llm import repeats as R
from cartwright.llm import similar as S
from cartwright.llm import toxicity as X
from cartwright.llm import urls as U
from cartwright.llm.tables import with_text_struct, written
from cartwright.sources.scratch import scratch_folder
from cartwright.sources.tables import read_table


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and index every capture in global order.

    Pages carry no capture time.  Their ids rise as the crawl went on, so an id
    counts as seconds.
    """
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("capture_id"), "url", F.timestamp_seconds("page_id").alias("captured_at"), F.col("html").alias("payload")
    )
    index = A.archive_index(pages, scratch_folder(spark, "archives"))
    return index.select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", F.element_at(F.split("archive", "/"), -1).alias("archive"), "offset",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document's words fit the counts of the whole corpus."""
    return backoff.backoff_scores(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, whole or with small edits."""
    return leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's whole text as SentencePiece ids, proven to decode to the same text."""
    encoded = pieces.encode(read_table(spark, data_dir, "documents"), piece_model(), keep=["doc_id"])
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that an earlier one has are cut out."""
    found = R.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + size).cast("long").alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the group of near copies it belongs to."""
    return S.similar_groups(read_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's whole text and whether it is good enough to keep."""
    documents = read_table(spark, data_dir, "documents")
    counts = written(with_text_struct(documents, "text", "c", Q.COUNTS, Q.text_counts, keep=["doc_id"]), "quality-counts")
    c = counts["c"]
    posterior = Q.quality(c, Q.fit_quality(counts, "c"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counts.select(
        "doc_id",
        *(c[f].alias(f) for f in fields),
        Q.base_failed(c).alias("base_failed"),
        (~Q.base_failed(c) & (posterior >= 0.5)).alias("kept"),
        posterior.alias("quality"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    Rows whose id's checksum leaves remainder 1 on division by 3 are held out, so
    the scores of these rows measure the model.  At most ``MAX_LABELLED`` labelled
    rows, in an order drawn by hash, fit it.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = lambda c: F.pmod(F.crc32(F.col(c).cast("string").cast("binary")), F.lit(3)) == 1
    chosen = (
        read_table(spark, data_dir, "labels").where(~held_out("doc_id") & F.col("toxic").isNotNull())
        .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(X.MAX_LABELLED)
    )
    model = X.fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    scores = X.toxicity(documents, model)
    return scores.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


URL_RULES = [
    U.HostRule("allow", "com", "/"),
    U.HostRule("block", "example.com", "/en/"),
    U.HostRule("allow", "www.example.com", "/en/"),
    U.HostRule("block", "net", "/es/"),
    U.HostRule("block", "net", "/fr/"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by host rule, or else by the character models."""
    return U.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order that they can run in.

    A document is lost as good or toxic if any of its labels says so.
    """
    says = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c)
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(says("quality"), says("toxic"))
    documents = read_table(spark, data_dir, "documents").withColumn("part", F.coalesce("lang", F.lit("")))
    judged = audit.text_failures(documents, keep=["part"]).join(labels, "doc_id", "left")
    return audit.audit_orders(judged, "part", ["short", "repetitive", "shouting", "symbols", "copy"], "quality", "toxic")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials: by known patterns, and strings that pass for random."""
    documents = read_table(spark, data_dir, "documents")
    found = credentials.find_credentials(documents, credentials.fit_limits(documents), keep=["doc_id"])
    return found.select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex", F.sha2("found.known", 256).alias("base_sha256"), "found.spans", "found.n_random"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the table ``embeddings`` after three rounds of k-means."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))
