"""Chat transcripts as training text, proven to read back.

Turns are written between control strings::

    <|im_start|>role
    text<|im_end|>

Before a turn is written as it is, it is rendered and parsed alone.  If the parser
does not give back the very same role and text, the turn is written escaped: a
backslash enters every ``<|`` (and joins the backslashes already there), which the
parser takes out again.  Finally each whole conversation is parsed and compared
with its source, and a difference stops the job.

All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _escape(c: Column) -> Column:
    return F.regexp_replace(c, r"<(\\*)\|", r"<\\$1|")


def _unescape(c: Column) -> Column:
    return F.regexp_replace(c, r"<\\(\\*)\|", r"<$1|")


def _escape_role(c: Column) -> Column:
    return F.replace(F.replace(_escape(c), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(c: Column) -> Column:
    # A doubled backslash is set aside first, so that "\\n" does not turn into a line break.
    parts = F.transform(F.split(c, r"\\\\", -1), lambda p: F.replace(p, F.lit("\\n"), F.lit("\n")))
    return _unescape(F.array_join(parts, "\\"))


def parse(text: Column) -> Column:
    """Turns of a formatted text, as an array of (role, text).

    A turn's role goes up to the first line break and its text up to the first
    end mark.  Anything but a line break behind the end mark is kept in the text,
    so that such a turn never equals its source.
    """

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substr(part, F.length(head) + 2)
        inside = F.substring_index(body, END, 1)
        whole = body == F.concat(inside, F.lit(f"{END}\n"))
        return F.struct(_unescape_role(head).alias("role"), F.when(whole, _unescape(inside)).otherwise(body).alias("text"))

    return F.transform(F.filter(F.split(text, rf"\Q{START}\E", -1), lambda part, i: i > 0), turn)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``text`` and its loss mask ``segments``.

    ``segments`` cuts the text into pieces in order, each with a flag ``loss``: true
    for what an assistant says, false for all other text and all marks.

    Rows are ordered by turn, then role and text, nulls first.  A null role or text
    counts as empty, repeated rows are turns of their own, and rows with a null
    conversation form one conversation.  Other columns are ignored.
    """
    r, t = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    source = turns.select(F.col(conversation).alias("c"), F.col(turn).alias("n"), r.alias("r"), t.alias("t"))
    plain = parse(_render(F.col("r"), F.col("t"))) == F.array(F.struct(F.col("r").alias("role"), F.col("t").alias("text")))
    written = source.withColumn("plain", plain).select(
        "c",
        F.struct(
            "n", "r",
            F.when(F.col("plain"), F.col("t")).otherwise(_escape(F.col("t"))).alias("said"),
            F.when(F.col("plain"), F.col("r")).otherwise(_escape_role(F.col("r"))).alias("by"),
            F.xxhash64("r", "t").alias("origin"),
        ).alias("turn"),
    )
    grouped = written.groupBy("c").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda x: F.array(
                F.struct(F.concat(F.lit(START), x["by"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(x["said"].alias("text"), (x["r"] == "assistant").alias("loss")),
                F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    formatted = grouped.withColumn("segments", pieces).withColumn("text", F.array_join("segments.text", ""))
    read_back = F.transform(parse(F.col("text")), lambda x: F.xxhash64(x["role"], x["text"]))
    checked = F.when(read_back == F.col("turns.origin"), F.col("text")).otherwise(
        F.raise_error(F.concat(F.lit("does not read back: conversation "), F.coalesce(F.col("c").cast("string"), F.lit("null"))))
    )
    return formatted.select(F.col("c").alias(conversation), checked.alias("text"), "segments")


def read_chats(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Turns, and all text under the loss mask, read from formatted conversations."""
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"]))
    return formatted.select(
        conversation, parse(F.col("text")).alias("turns"), F.array_join(loss, "").alias("loss_text"), F.length("text").alias("chars")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what was read."""
    read = read_chats(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
