"""Helpers shared by the corpus operators: written steps and text columns in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cartwright.llm.vectors import Slice, slices
from cartwright.sources.scratch import scratch_folder


BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Arrow batches of about ``BATCH_BYTES`` for Python functions, unless the session sets a size itself.

    An executor holds a batch several times for each running task.  Whole texts would
    fill batches up to Spark's default of 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the shared scratch folder.

    Later steps read the table instead of computing ``df`` again, and a lost
    executor costs only the tasks that it was running.
    """
    path = scratch_folder(df.sparkSession, purpose)
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_text_struct(
    df: DataFrame, text: str, name: str, fields: str, compute: Callable[[Slice], Sequence[np.ndarray]], keep: Sequence[str] | None = None
) -> DataFrame:
    """The columns ``keep`` (all by default) and a struct ``name`` computed from whole texts.

    ``compute`` gets a slice of texts and returns one array per field of the DDL
    string ``fields``, with one value for each text.  A null text counts as empty.
    """
    keep = list(df.columns if keep is None else keep)
    struct = T.StructType.fromDDL(fields)
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(name, struct, False)])
    inner = to_arrow_schema(struct)
    source = free_name(df, "text_in")

    def run(batches):
        for batch in batches:
            ids = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(source)], ["i", "text"])
            parts = [compute(s) for s in slices([ids], "i", "text")]
            arrays = [
                pa.array(np.concatenate([p[k] for p in parts]) if parts else [], type=f.type) for k, f in enumerate(inner)
            ]
            column = pa.StructArray.from_arrays(arrays, fields=list(inner))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), column], [*keep, name])

    return df.select(*keep, df[text].alias(source)).mapInArrow(run, schema)
