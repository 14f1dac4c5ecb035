"""Language-model scores of documents by stupid backoff, from counts over all documents.

The score of a word is the share of its n-gram among the occurrences of the words
before it.  If that n-gram is rarer than ``least``, a shorter one stands in, at
``discount`` per step; a single word always counts.  With ``least`` at 2, an n-gram
that only the scored place has does not vouch for itself.

The count table is partitioned by the hash of the n-gram.  Each block of documents
sends every n-gram once with its count there, so a common phrase costs one entry a
block.  Each partition adds the counts up and answers the blocks, which join the
totals to their n-grams and sum the scores of each document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cartwright.llm.packed import batch_of, dealt_out, pack, unpack
from cartwright.llm.vectors import Rolling, grams, lower_ascii, slices, words

BLOCK_BYTES = 8 << 20
# All words of the corpus are counted under this key.
ANY_WORD = np.uint64(0)


def _key_bits(n_grams: int) -> int:
    """Bits of a key.  Up to 63, they are enough for at most four pairs of ``n_grams`` n-grams to share a key, on average."""
    return min(63, max(48, 2 * n_grams.bit_length() - 3))


def _block_grams(texts: pa.ChunkedArray, order: int, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams that end at each word, one row per order (all ones where the text is too short), and each word's text."""
    keys, owners, row = [], [], 0
    for chunk in texts.chunks:
        rows = pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(chunk))), chunk], ["i", "text"])
        row += len(chunk)
        for s in slices([rows], "i", "text", 1 << 19):
            first, end, owner = words(s)
            hashes = Rolling(lower_ascii(s.data)).between(first, end)
            found = np.full((order, len(first)), ~np.uint64(0))
            for n in range(1, order + 1):
                gram, at = grams(hashes, owner, n)
                found[n - 1, at + n - 1] = (gram >> np.uint64(64 - key_bits)) + np.uint64(1)
            keys.append(found)
            owners.append(s.ids[owner])
    empty = np.zeros((order, 0), np.uint64)
    return np.concatenate([empty, *keys], axis=1), np.concatenate([np.zeros(0, np.int64), *owners])


def _table(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct keys in ascending order, their buckets and counts; the first entry counts all words."""
    found, count = np.unique(keys[keys != ~np.uint64(0)], return_counts=True)
    found, count = np.append(ANY_WORD, found), np.append(keys.shape[1], count)
    # In the smallest type that holds them, since numpy sorts 16-bit numbers in linear time.
    return found, (found % np.uint64(buckets)).astype(np.min_scalar_type(buckets)), count


def _counts(keys: np.ndarray, found: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The total of each key, given all keys in ascending order; 0 where a text is too short.

    Each distinct key is looked up once and in order: a search for every word at random would take several times as long.
    """
    distinct, which = np.unique(keys, return_inverse=True)
    slot = np.minimum(np.searchsorted(found, distinct), len(found) - 1)
    return np.where(distinct == ~np.uint64(0), 0, totals[slot])[which]


_REQUESTS = "bucket int, block int, gaps binary, counts binary"


def _request(buckets: int, order: int, key_bits: int):
    def run(documents: pa.Table) -> pa.Table:
        keys, _ = _block_grams(documents["text"], order, key_bits)
        found, bucket, count = _table(keys, buckets)
        block = documents["block"][0].as_py()
        # A bucket's keys leave one remainder, so their quotients tell them apart; these ascend, so their gaps need fewer bytes.
        found = found // np.uint64(buckets)
        rows = [(b, block, pack(np.diff(found[i], prepend=np.uint64(0))), pack(count[i].astype(np.int32))) for b, i in dealt_out(bucket)]
        return pa.Table.from_batches([batch_of(rows, ["bucket", "block", "gaps", "counts"], [pa.int32(), pa.int32(), pa.binary(), pa.binary()])])

    return run


def _totals(table: pa.Table) -> pa.Table:
    """Add up a bucket's counts over all blocks and answer each block in the order it asked."""
    gaps = [unpack([x], np.uint64) for x in table["gaps"]]
    keys = np.concatenate([np.cumsum(g, dtype=np.uint64) for g in gaps])
    _, which = np.unique(keys, return_inverse=True)
    total = np.bincount(which, weights=unpack(table["counts"], np.int32)).astype(np.int64)[which]
    parts = np.split(total, np.cumsum([len(g) for g in gaps])[:-1])
    rows = [(block, bucket, pack(part)) for block, bucket, part in zip(table["block"].to_pylist(), table["bucket"].to_pylist(), parts, strict=True)]
    return pa.Table.from_batches([batch_of(rows, ["block", "bucket", "totals"], [pa.int32(), pa.int32(), pa.binary()])])


def backoff_scores(
    documents: DataFrame, order: int = 3, least: int = 2, discount: float = 0.4, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each row's id, number of words, summed log score and ``mean_log_score`` per word.

    Words are what stands between white space, with A-Z lower-cased.  A text without
    words, or a null, has a sum of 0 and a null mean.  Repeated rows count each time.
    """
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // BLOCK_BYTES)
    key_bits = _key_bits(order * total // 4)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")).repartition(blocks, "block")
    requests = dealt.groupBy("block").applyInArrow(_request(blocks, order, key_bits), _REQUESTS)
    answers = requests.groupBy("bucket").applyInArrow(_totals, "block int, bucket int, totals binary")

    schema = T.StructType([documents.schema[id_column], *T.StructType.fromDDL("n_words long, log_score double, mean_log_score double")])
    types = to_arrow_schema(schema).types

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        keys, owner = _block_grams(block["text"], order, key_bits)
        found, bucket, _ = _table(keys, blocks)
        # Answers come by bucket, and within a bucket by key.
        totals = np.empty(len(found), np.int64)
        totals[np.concatenate([i for _, i in dealt_out(bucket)])] = unpack(answer.sort_by("bucket")["totals"], np.int64)
        count = [_counts(k, found, totals) for k in keys]
        value = np.log(np.maximum(count[0], 1) / max(1, totals[0])) + (order - 1) * np.log(discount)
        for n in range(2, order + 1):
            before = np.append(1, count[n - 2][:-1])[: len(value)]
            known = count[n - 1] >= least
            value = np.where(known, np.log(np.maximum(count[n - 1], 1) / np.maximum(before, 1)) + (order - n) * np.log(discount), value)
        n_words = np.bincount(owner, minlength=block.num_rows)
        summed = np.bincount(owner, weights=value, minlength=block.num_rows)
        mean = pa.array(summed / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table([block["id"], pa.array(n_words, types[1]), pa.array(summed), mean], names=schema.names)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
