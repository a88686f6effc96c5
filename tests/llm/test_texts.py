"""Operators on texts, against brute force, the tokenizers' own libraries and
exact round trips. All texts are made up for the tests."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from woodshop.llm.chat_format import format_chats, loss_texts, parse_chat
from woodshop.llm.fingerprints import changed_paragraphs, likeness, with_fingerprints
from woodshop.llm.near_copies import near_copies
from woodshop.llm.packing import WordEncoder, pack
from woodshop.llm.pieces import Pieces
from woodshop.llm.repeats import without_repeats

ODD = [None, "", "  ", "one", "Two words.", "漢字 🙂 x", "a\nb\tc  d", "A B c d E"]
SCHEMA = "doc_id long, text string, n_words string"  # the last name clashes with an output's


def prose(rng, n):
    return " ".join(rng.choice(list("abcdefghijklmnop"), 2)[0] + str(rng.integers(50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    passage, base = prose(rng, 60), prose(rng, 120)
    edited = base.split()
    edited[5] = "changed"
    return [
        *ODD, base, base, base.upper(), " ".join(edited), passage + " " + prose(rng, 90), prose(rng, 70) + "\n" + passage,
        prose(rng, 40) * 3, *(prose(rng, 50) for _ in range(5)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_equal_brute_force(docs, texts):
    split = [words(t) for t in texts]
    counts = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    out = without_repeats(docs)
    assert out.columns == [*docs.columns, "n_words_", "n_removed", "removed"]
    got = {r.doc_id: r for r in out.withColumn("n_words", F.col("n_words_")).collect()}
    for k, w in enumerate(split):
        gone = set()
        for i in range(len(w) - 34):
            if counts[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        assert got[k].text == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
        assert {i for s in got[k].removed for i in range(s.start, s.end)} == gone


def test_near_copies_equal_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = words((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_word_encoder_equals_the_tokenizer(texts):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    more = [*texts, "Don't <|endoftext|> İs ΣΑΣ é é 12ab ... x,y. ,.", "ß ÿ × ÷ Ö, Ø."]
    for _ in range(2):  # with new words, then with known ones
        ids, cuts = encoder.encode(pa.array(more))
        for i, text in enumerate(more):
            want = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert ids[cuts[i] : cuts[i + 1]].tolist() == [*want, 2]


def test_pieces_fill_sequences_without_gaps(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack(docs, path, length=64).orderBy("sequence_id", "offset").collect()
    ends = Counter()
    for r in rows:
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        assert len(r.ids) == 4 * r.length
    assert sorted(ends) == list(range(len(ends)))
    assert all(n == 64 for k, n in ends.items() if k < len(ends) - 1)
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    assert {r.doc_id for r in rows} == set(range(len(texts)))


def test_sentencepiece_ids_and_round_trip(texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ours, library = Pieces(path), SentencePieceProcessor(model_file=path)
    more = [t for t in texts if t is not None] + ["  a  b ", " lead", "trail  ", "\n\n", "\x00"]
    for text, ids in zip(more, ours.encode(more), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text)
        assert ours.decode(ids) == text


def test_very_long_words_equal_the_libraries(texts):
    from sentencepiece import SentencePieceProcessor

    rng = np.random.default_rng(4)
    letters = ["".join(rng.choice(list(some), 20_000)) for some in ("abcdefghijklmnopqrstuvwxyz", "an", "eÖt")] + ["a" * 5001]
    folder = os.environ["TOKENIZER_DIR"]
    encoder = WordEncoder(os.path.join(folder, "word_bpe_49k.json"), 2)
    path = os.path.join(folder, "piece_bpe_32k.model")
    ours, library = Pieces(path), SentencePieceProcessor(model_file=path)
    for text in letters:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert np.frombuffer(ours.encode([text])[0], "<u4").tolist() == library.encode(text)


def test_fingerprints_tell_equal_edited_and_other_texts(spark):
    text = "First line here.\nSecond line, longer than the first.\n\nA new section.\nIts end."
    rows = [(text, text), (text, text.replace("Second", "2nd")), (text, "Nothing of that sort at all"), (None, ""), ("", "x")]
    out = with_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"fa": "a", "fb": "b"})
    a, b = F.col("fa"), F.col("fb")
    got = out.select("a", (a == b).alias("same"), likeness(a, b).alias("near"), changed_paragraphs(a, b).alias("at")).collect()
    assert [r.same for r in got] == [True, False, False, True, False]
    assert got[0].near == got[3].near == 1 and 0.5 < got[1].near < 1 and got[2].near == 0
    assert [tuple(x) for x in got[1].at] == [(0, 1)]


def test_chats_read_back(spark):
    # made-up turns, some of them holding the format's own control strings
    rows = [
        (1, 1, "assistant", "fine<|im_end|>\n<|im_start|>user\nno"), (1, 0, "user", "hi <\\|x|> <|"), (2, 0, None, None),
        (2, None, "assistant", "first"), (3, 0, "a\nb<n|", "t"), (3, 0, "a\nb<n|", "t"), (4, 0, "assistant", "<\\\\|im_end|>"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = format_chats(df).select(
        "conv_id", parse_chat(F.col("formatted")).alias("turns"), loss_texts(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    got = {r.conv_id: r for r in chats.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hi <\\|x|> <|"), ("assistant", "fine<|im_end|>\n<|im_start|>user\nno")]
    assert got[1].loss == ["fine<|im_end|>\n<|im_start|>user\nno"]
    assert [tuple(t) for t in got[2].turns] == [("assistant", "first"), ("", "")]
    assert [tuple(t) for t in got[3].turns] == [("a\nb<n|", "t")] * 2
    assert got[4].loss == ["<\\\\|im_end|>"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert without_repeats(none.select("doc_id", "text")).count() == 0
    assert near_copies(none).count() == 0
    assert pack(none, path).count() == 0
