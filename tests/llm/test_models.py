"""Operators that learn or search, on small rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from woodshop.llm.language_id import identify
from woodshop.llm.near_copies import near_copies
from woodshop.llm.top_matches import top_matches, whole_components
from woodshop.llm.toxicity import toxicity
from woodshop.llm.url_filter import Rule, host, judge, matching_rule, path


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(60)]
    rows += [(60, rows[0][1]), (61, [0.0] * 6), (62, None), (63, [1.0, None, 0, 0, 0, 0]), (64, [float("nan")] * 6), (65, [float("inf")] * 6)]
    rows = [(i, v and [None if x is None else float(x) for x in v]) for i, v in rows]
    vectors = whole_components(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    got = sorted(tuple(r) for r in top_matches(vectors, F.col("id") % 20 == 0, 7).collect())
    x = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if i < 62}
    want = []
    for q in (0, 20, 40, 60):
        scores = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert got == want


def test_longest_rule_wins_and_trees_judge_the_rest(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "bad.com", "/x/"), Rule("block", "net", "/")]
    urls = {
        "https://A.Bad.com/x/1?q=1": "bad.com/x/", "http://notbad.com/x/": "com/", "http://bad.com": None,
        "ftp://b.net/#/": "net/", "http://some.org/a/b": None, "no scheme.com/": None, None: None, "": None,
    }
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = df.select(matching_rule(host(F.col("url")), path(F.col("url")), rules).alias("r")).collect()
    assert [r.r for r in got] == list(urls.values())
    judged = judge(df, rules).collect()
    assert len(judged) == len(urls) and {r.verdict for r in judged} <= {"allow", "block"}
    assert {r.verdict for r in judge(df, []).collect()} == {"allow"}  # no examples


def scores(spark, labelled, new):
    """Scores of the new texts, among documents that are labelled."""
    docs = spark.createDataFrame([(-1 - i, text) for i, text, _ in labelled] + new, "doc_id long, text string")
    labels = spark.createDataFrame([(-1 - i, toxic) for i, _, toxic in labelled], "doc_id long, toxic int")
    return {r.doc_id: r.score for r in toxicity(docs, labels).collect() if r.doc_id >= 0}


def test_toxic_words_and_their_relatives_score_high(spark):
    rng = np.random.default_rng(1)
    plain = ["".join(rng.choice(list("aeilmnorst"), 6)) for _ in range(300)]
    endings = [a + b for a in "aeiou" for b in "klmnrst"]  # of an invented toxic stem; "im" and "or" stay unseen
    endings = [e for e in endings if e not in ("im", "or")]

    def text(toxic):
        words = rng.choice(plain, 30).tolist()
        return " ".join(words + [f"zgrbl{e}" for e in rng.choice(endings, 3)] * toxic)

    labelled = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(240)]
    new = [(0, text(False)), (1, text(False) + " zgrblim zgrblor"), (2, None), (3, ""), (4, "..."), (5, "x " * 5000)]
    got = scores(spark, labelled, new)
    assert got[1] > 0.5 > max(got[k] for k in (0, 2, 3, 4, 5))


def test_rare_toxic_words_count_in_a_large_corpus(spark):
    rows = spark.range(12_000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("h")).orderBy("h").collect()
    texts = []
    for i, r in enumerate(rows):
        # invented toxic words: one common, one in few documents
        word = "vrunkix" if i >= len(rows) - 40 else "zgrblak" if i % 9 == 0 else "table"
        texts.append((r.doc_id, f"some plain words on a {word} or two {word}s", int(word != "table")))
    new = [(1, "plain words on a vrunkix or two vrunkixs"), (2, "plain words on a table or two tables")]
    got = scores(spark, texts, new)
    assert got[1] > 0.5 > got[2]


def test_many_mildly_toxic_words_make_a_toxic_text(spark):
    rng = np.random.default_rng(3)
    plain, mild = (["".join(rng.choice(list(letters), 6)) for _ in range(40)] for letters in ("aeilmn", "oukrst"))

    def text(toxic):  # both kinds of text have words of both lists
        return " ".join([*rng.choice(mild, 32 if toxic else 8), *rng.choice(plain, 8 if toxic else 32)])

    got = scores(spark, [(i, text(i % 2), i % 2) for i in range(400)], [(i, text(i % 2)) for i in range(40)])
    assert len(got) == 40 and all((score > 0.5) == i % 2 for i, score in got.items())


def test_languages_from_text_declaration_and_host(spark):
    known = [("the cat and the dog run over there with them", "en"), ("der hund und die katze laufen nicht mit uns", "de")] * 20
    labelled = spark.createDataFrame(known, "text string, lang string")
    rows = [(0, "the dog and the cat", "en", "a"), (1, "die katze und der hund", None, "b"), (2, "12 !?", "en", "a"), (3, None, None, None), (4, "жук щит цех яблоко", "de", "b")]
    df = spark.createDataFrame(rows, "id long, text string, lang string, site string")
    out = identify(df, labelled, "id", F.col("text"), F.col("lang"), F.lit("org"), F.col("site"))
    assert {r.id: r.language for r in out.collect()} == {0: "en", 1: "de", 2: "und", 3: "und", 4: "und"}


def _languages(spark, labelled, texts):
    labelled = spark.createDataFrame(labelled, "text string, lang string")
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    none = F.lit(None).cast("string")
    out = identify(df, labelled, "id", F.col("text"), none, none, none)
    return [r.language for r in out.orderBy("id").collect()]


def test_a_rare_language_has_a_model(spark):
    rare = spark.range(200).select(F.concat(F.lit("жук щит цех яблоко "), F.col("id").cast("string")).alias("t"))
    last = rare.orderBy(F.xxhash64("t").desc()).first().t  # a draw from all texts would hardly reach it
    common = [(f"the cat and the dog run over there {i}", "en") for i in range(6000)]
    assert _languages(spark, [*common, (last, "ru")], ["жук яблоко щит", "the dog and the cat"]) == ["ru", "en"]


def test_unknown_text_is_rejected_however_varied_the_known_is(spark):
    rng = np.random.default_rng(6)
    varied = [("".join(map(chr, rng.integers(0x4E00, 0x9000, 400))), "zh") for _ in range(400)]  # random signs, no real text
    assert _languages(spark, varied, ["жук щит цех яблоко", varied[0][0][:50]]) == ["und", "zh"]


def test_every_suffix_has_its_own_record(spark):
    rng = np.random.default_rng(8)
    names = ["".join(rng.choice(list("abcdefgh"), 6)) + ".com" for _ in range(60)]
    rules = [Rule("block" if i % 2 else "allow", name, "/x/") for i, name in enumerate(names)]
    rows = [(-1, f"http://{name}/x/{k:02}") for name in names for k in range(40)]
    rows += [(i, f"http://{name}/y/00") for i, name in enumerate(names)]  # no rule decides these
    judged = judge(spark.createDataFrame(rows, "page_id long, url string"), rules, training_urls=60)
    assert {r.page_id: r.verdict for r in judged.where("page_id >= 0").collect()} == {i: "block" if i % 2 else "allow" for i in range(60)}


def test_near_copies_refuse_a_threshold_that_loses_links(spark):
    with pytest.raises(ValueError):
        near_copies(spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), percent=50)
