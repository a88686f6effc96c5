"""Chat formatting: conversations as one training text each, with the spans
that the loss covers.

The grammar is

    chat = turn*
    turn = "<|im_start|>" role "\n" text "<|im_end|>\n"

Every rendered chat is parsed again and compared with its source. Where the
turns differ, because a text or role holds control strings, the chat's content
is escaped and rendered anew: one backslash goes between `<` and `|` (and one
more where backslashes stand there already), so no control string is left and
reading takes exactly that backslash away. A line break inside a role becomes
`<n|`. A chat that still differs after that stops the job.

Rows of a conversation are ordered by turn; rows with equal turns are all
kept, ordered by role and text. Null roles and texts count as empty, a null
turn comes first. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(role, r"<(\\*)(n?)\|", r"<\\$1$2|"), "\n", "<n|")


def unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(role, r"<n\|", "\n"), r"<\\(\\*)(n?)\|", "<$1$2|")


def _render(turns: Column) -> Column:
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), ""
    )


def parse_chat(formatted: Column) -> Column:
    """The turns of a rendered chat: array of (role, text), unescaped."""
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(
        F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda p: F.struct(
            unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
            unescape_text(
                F.substring_index(F.substring(p, F.instr(p, "\n") + 1, F.length(p)), END, 1)
            ).alias("text"),
        ),
    )


def _loss_spans(turns: Column, role: str) -> Column:
    """(start, length) in code points, from 0, of the texts that `role` says."""
    header = len(START) + 1
    empty = F.struct(
        F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans")
    )

    def step(done, t):
        start = done["at"] + header + F.length(t["role"])
        length = F.length(t["text"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (start + length + len(END) + 1).alias("at"),
            F.when(t["role"] == role, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return F.aggregate(turns, empty, step, lambda done: done["spans"])


def format_chats(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, `n_turns`, `formatted` (the training
    text) and `loss_spans` (start and length, in code points of `formatted`, of
    each text of `loss_role`)."""
    said = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    chats = (
        rows.groupBy(F.col(conversation).alias("conv_id"))
        .agg(F.array_sort(F.collect_list(said)).alias("said"))
        .select(
            "conv_id",
            F.transform("said", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        )
        .withColumn("plain", _render(F.col("turns")))
        .withColumn("clash", parse_chat(F.col("plain")) != F.col("turns"))
        .withColumn(
            "written",
            F.when(
                F.col("clash"),
                F.transform(
                    "turns",
                    lambda t: F.struct(escape_role(t["role"]).alias("role"), escape_text(t["text"]).alias("text")),
                ),
            ).otherwise(F.col("turns")),
        )
        .withColumn("formatted", F.when(F.col("clash"), _render(F.col("written"))).otherwise(F.col("plain")))
    )
    lost = F.col("clash") & (parse_chat(F.col("formatted")) != F.col("turns"))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.when(lost, F.raise_error(F.lit("a formatted chat does not read back as its source")).cast("string"))
        .otherwise(F.col("formatted"))
        .alias("formatted"),
        _loss_spans(F.col("written"), loss_role).alias("loss_spans"),
    )


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss spans."""
    return F.transform(
        loss_spans,
        lambda s: unescape_text(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))),
    )
