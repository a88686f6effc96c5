"""Periodic runs, benchmark passages and conversation repair against brute
force. All texts and turns are made up for the tests."""

import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from woodshop.llm.contamination import contamination
from woodshop.llm.periodic_runs import without_runs
from woodshop.llm.turn_repair import align, repair


# ---- periodic runs ---------------------------------------------------------------------

def brute_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                inside = [p for s, n, p in found if s <= start and s + n >= start + length and period % p == 0]
                if not inside:
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def loops(rng):
    """Texts of few different words, looped in many ways."""
    out = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b " * 4, "b " + "a\tb\n" * 9 + "c"]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 6)):
            part = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 12))]
            words += part * rng.randint(1, 9)
        out.append(" ".join(words))
    # nested: a loop of loops; and one whose word order never repeats
    out += [("a " * 7 + "b ") * 5, " ".join("ab"[i.bit_count() % 2] for i in range(4096)), " ".join(map(str, range(3000))) + " x" * 50]
    return out


def test_runs_equal_brute_force(spark):
    texts = loops(random.Random(5))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in without_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = brute_runs(words)
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)


# ---- benchmark passages -------------------------------------------------------------------

def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(6)

    def prose(n):
        return " ".join(rng.choice(["Ö", "x1", "the", "of", "B", "c", "łód"]) + rng.choice(["", ",", "!", "-"]) for _ in range(n))

    items = [("q1", prose(30)), ("q2", prose(12)), ("q3", "One, two"), ("q4", None), ("q5", "..."), ("q6", prose(9)), (None, prose(15))]
    items.append(("q7", items[0][1]))
    whole = [t for _, t in items if t]
    docs = [None, "", "one TWO", "one", *whole, *(prose(200) for _ in range(20))]
    docs += [prose(20) + " " + rng.choice(whole).upper() + "; " + prose(20) for _ in range(20)]
    docs += [" ".join(plain_words(whole[0])[3:13]), " ".join(plain_words(whole[0])[3:12]), docs[-1]]
    windows = {}
    for name, text in items:
        words = plain_words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(name)
    tables = (
        spark.createDataFrame([(7, t, "x") for t in docs], "doc_id long, text string, spans string").withColumn("doc_id", F.monotonically_increasing_id()),
        spark.createDataFrame([(*x, "x") for x in items], "item_id string, text string, size string"),
    )
    got = sorted(contamination(*tables).collect(), key=lambda r: r.doc_id)
    assert len(got) == len(docs)
    for row, text in zip(got, docs, strict=True):
        words = plain_words(text)
        hit, names = set(), set()
        for size in range(1, 11):
            for i in range(len(words) - size + 1):
                found = windows.get(tuple(words[i : i + size]))
                if found:
                    hit.update(range(i, i + size))
                    names |= found
        assert row.n_words == len(words)
        assert {k for s in row.spans for k in range(s.start, s.end)} == hit
        assert set(row["items"]) == names - {None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert without_runs(docs.limit(0)).count() == contamination(docs.limit(0), items).count() == repair(turns).count() == 0
    assert contamination(docs, items.limit(0)).first()["spans"] == []


# ---- conversation repair ---------------------------------------------------------------------

def brute_repair(turns):
    """Cheapest cost and first audit by trying every edit, suffix by suffix."""
    wanted = {"start": "u", "system": "u", "user": "a", "pair": "u"}

    @cache
    def best(i, state, inserted):
        options = [(0, "")] if i == len(turns) and state in ("start", "pair") else []
        after = "user" if wanted[state] == "u" else "pair"

        def edit(cost, letter, rest):
            options.append((cost + rest[0], letter + rest[1]))

        if i < len(turns):
            turn, late = turns[i], 5 * turns[i].isupper()
            edit(2, "D", best(i + 1, state, 0))
            if turn != "-":
                if turn.lower() == "s" and state == "start":
                    edit(late, "K", best(i + 1, "system", 0))
                edit(late + (turn.lower() != wanted[state]), "K" if turn.lower() == wanted[state] else "R", best(i + 1, after, 0))
        if inserted < 3:
            edit(5, "I", best(i, after, inserted + 1))
        return min(options, default=(10**6, "~"))

    return best(0, "start", 0)


@pytest.mark.parametrize("letters", ["sua", "suaSUA-x", "UA", "-su", "sSaA"])
def test_alignment_equals_brute_force(letters):
    rng = random.Random(letters)
    for n in [*range(7), 12, 30]:
        for _ in range(60):
            turns = "".join(rng.choice(letters) for _ in range(n))
            assert align(turns) == brute_repair(turns), turns


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 3, "assistant", "So."),
        (1, 6, "user", "And then"), (2, 0, "assistant", "Hello!"), (2, 1, "assistant", "Well."), (3, None, None, None),
        (4, 5, "user", "gone"), (5, None, "user", "First."), (5, 2, "assistant", "Last.  \n"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r.conv_id: r for r in repair(df, F.col("text").isNull() | (F.col("text") != "gone")).collect()}
    numbers = {k: tuple(r)[1:8] for k, r in got.items()}
    assert numbers[1] == (3, 0, 1, 1, 1 + 0, 4, "KKDKD")
    assert [tuple(t) for t in got[1].turns] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]
    assert numbers[2] == (0, 0, 0, 0, 1, 1, "RK") and got[2].turns[0].role == "user"
    assert numbers[3] == (0, 1, 0, 0, 0, 2, "D") and got[3].turns == []
    assert numbers[4] == (0, 0, 0, 0, 0, 0, "") and got[4].turns == []
    assert numbers[5] == (0, 0, 0, 0, 0, 0, "KK")
