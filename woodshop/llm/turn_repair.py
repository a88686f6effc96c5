"""Repair of conversations: finds blank, repeated and cut-off turns and the
cheapest edits after which a conversation is an optional system turn followed by
pairs of user and assistant turns, or empty.

Spark marks each turn's fault and writes a conversation as a string of one letter
a turn, from which `align` works out the edits; the texts never leave the JVM.
`align` is a Wagner-Fischer alignment of the turns with the alternating string
`...uaua`. Its cells count from the end, so one table serves every target length.
Ukkonen's bound keeps the table to a band along the diagonal: a cell that is d
turns off costs at least d deletions or insertions, which a plain repair, found
first, already undercuts. Lengths of equal cost are decided by their audits.

A null role or text counts as one blank. Turns without a number come first; turns
of equal number are ordered by role and text, and equal ones repeat each other.
Extra columns are ignored. A conversation must fit into one task, as its repaired
text does; the table takes a byte for each turn and edit of the plain repair.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5  # costs; CUT_OFF is for each cut-off turn that stays
EDITS = "DIKR"  # delete, insert, keep, give another role
BLANKS = " \t\n\x0b\f\r"
_FAR = 1 << 40


def _plain_repair(turns: str) -> int:
    """The cost of deleting every turn that doesn't fit where it stands."""
    kept, wanted = "", "su"
    for turn in turns:
        if turn in wanted:
            kept += turn
            wanted = "a" if turn == "u" else "u"
    kept = kept.removesuffix("u")
    return DELETE * (len(turns) - len(kept) + (kept == "s"))


@lru_cache(maxsize=10_000)
def align(turns: str) -> tuple[int, str]:
    """Cost and audit (`EDITS` in order) of the cheapest repair; of several, the
    first audit in ASCII order.

    A turn is its role's first letter (`s`, `u`, `a`, else `x`), a capital if it
    is cut off, or `-` if it must go."""
    n = len(turns)
    bound = _plain_repair(turns)
    below, above = bound // DELETE, bound // INSERT
    off = np.arange(-below, above + 1)  # target turns left, less own turns left
    insertions = INSERT * off
    row = np.where(off >= 0, insertions, _FAR)
    moves = np.empty((n + 1, len(off)), np.uint8)
    moves[n] = 1
    starts = []  # for system turns that may come first: total cost, place, length of the target behind
    for i in range(n - 1, -1, -1):
        turn, left = turns[i], n - i + off
        if turn in "sS":
            for k in np.flatnonzero((left >= 3) & (left % 2 == 1)):
                starts.append((DELETE * i + (turn == "S") * CUT_OFF + int(row[k]), i, int(left[k]) - 1))
        deleted = np.append(row[1:], _FAR) + DELETE
        used = np.full(len(off), _FAR)
        kept = np.zeros(len(off), bool)
        if turn != "-":
            kept = left % 2 == (turn in "aA") if turn in "uUaA" else kept
            used = np.where(left > 0, row + np.where(kept, 0, REROLE) + turn.isupper() * CUT_OFF, _FAR)
        best = np.minimum(deleted, used)
        best[left < 0] = _FAR
        row = np.minimum.accumulate(best - insertions) + insertions
        row[left < 0] = _FAR
        inserted = np.append(_FAR, row[:-1]) + INSERT
        moves[i] = np.select([row == deleted, row == inserted, kept], [0, 1, 2], 3)
    left = n + off
    options = [(int(row[k]), 0, int(left[k])) for k in np.flatnonzero((left >= 0) & (left % 2 == 0))]
    cost = min(options + starts)[0]

    def audit(i: int, left: int) -> str:
        out = []
        while i < n or left:
            edit = moves[i, left - (n - i) + below]
            out.append(EDITS[edit])
            i += edit != 1
            left -= edit != 0
        return "".join(out)

    audits = [audit(i, left) for c, i, left in options if c == cost]
    audits += ["D" * i + "K" + audit(i + 1, left) for c, i, left in starts if c == cost]
    return cost, min(audits)


_REPAIR = StructType().add("cost", LongType()).add("audit", StringType()).add("source", ArrayType(IntegerType()))


@F.pandas_udf(_REPAIR)
def _aligned(turns: pd.Series) -> pd.DataFrame:
    """The repair, with the place that each turn of the result had before it,
    from 1; inserted turns have 0."""
    out = []
    for text in turns:
        cost, audit = align(text)
        edits = np.frombuffer(audit.encode(), np.uint8)
        place = np.cumsum(edits != ord("I")) * (edits != ord("I"))
        out.append((cost, audit, place[edits != ord("D")].astype(np.int32)))
    return pd.DataFrame(out, columns=["cost", "audit", "source"])


def _letter(turn: Column) -> Column:
    return F.when(turn["role"].rlike("^[sua]"), F.substring(turn["role"], 1, 1)).otherwise("x")


def _code(turn: Column) -> Column:
    letter = F.when(turn["fault"].isin("blank", "duplicate"), "-").when(turn["fault"].isNotNull(), F.upper(_letter(turn)))
    return letter.otherwise(_letter(turn))


def _count(fault: str) -> Column:
    return F.size(F.filter("rows", lambda r: r["fault"] == fault)).cast("bigint").alias(fault)


def repair(rows: DataFrame, where: Column | None = None) -> DataFrame:
    """For each conversation of `rows` (`conv_id`, `turn`, `role`, `text`):
    `gaps` (missing turn numbers), turns by first fault (`blank`, `duplicate`,
    `truncated`), `illegal` (neighbours whose roles may not follow each other),
    the `cost` and `audit` of the cheapest repair, and the repaired `turns`.

    Rows for which `where` is not true don't count; a conversation of such rows
    alone is empty."""
    counts = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    said = rows.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
        counts.alias("counts"),
    ).repartition("conv_id")
    alike = Window.partitionBy("conv_id", "counts", "role", "text").orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (
        F.when(last == "", "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    chats = (
        said.withColumn("nth", F.row_number().over(alike))
        .withColumn("fault", fault)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.when(F.col("counts"), F.struct("turn", "role", "text", "nth", "fault")))).alias("rows"))
    )

    numbers = F.filter(F.transform("rows", lambda r: r["turn"]), lambda t: t.isNotNull())
    letters = F.array_join(F.transform("rows", _letter), "")
    legal = F.regexp_count(letters, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    marked = (
        chats.withColumn("numbers", numbers)
        .withColumn("repair", _aligned(F.array_join(F.transform("rows", _code), "")))
        .withColumn("system", F.size("repair.source") % 2)
    )

    def turn(source: Column, place: Column) -> Column:
        wanted = F.when(place < F.col("system"), "system").when((place - F.col("system")) % 2 == 0, "user").otherwise("assistant")
        before = F.get("rows", source - 1)
        fits = F.substring(before["role"], 1, 1) == F.substring(wanted, 1, 1)
        return F.struct(F.when(fits, before["role"]).otherwise(wanted).alias("role"), F.coalesce(before["text"], F.lit("")).alias("text"))

    missing = F.array_max("numbers") - F.array_min("numbers") + 1 - F.size(F.array_distinct("numbers"))
    return marked.select(
        "conv_id",
        F.coalesce(missing, F.lit(0)).cast("bigint").alias("gaps"),
        *(_count(fault) for fault in ("blank", "duplicate", "truncated")),
        (F.greatest(F.size("rows") - 1, F.lit(0)) - legal).cast("bigint").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.source", turn).alias("turns"),
    )
