"""The toxicity lexicon against a plain search, and learned on made-up texts with made-up insults."""

import random

import pytest
from pyspark.sql import functions as F

from fieldlens.llm.toxicity import Lexicon, find_terms, fold, score_toxicity, train_toxicity


def test_folding_keeps_places_and_finds_disguised_letters():
    assert fold("Grоbfuß") == "grobfuß"  # with a Cyrillic o
    assert fold("gr0bf@ss, 5lurk! ｇrob") == "grobfass  slurk  grob"
    assert fold("100% of $$$money") == "     of    money"
    assert len(fold("İstanbul\n7!")) == len("İstanbul\n7!")


def plain_terms(folded, lexicon):
    """All terms by trying each at each word."""
    padded, out = f" {folded} ", []
    for at in range(len(folded)):
        if padded[at] != " " or padded[at + 1] == " ":
            continue
        fits = [t for t in lexicon.weights if padded.startswith(t, at + 1)]
        excused = any(
            padded.startswith(f" {p} ", b) and b <= at < b + len(p) + 1
            for p in lexicon.exceptions for b in range(max(0, at - len(p)), at + 1)
        )
        if fits and not excused:
            best = max(fits, key=len)
            out.append((at, min(at + len(best), len(folded)), lexicon.weights[best]))
    return out


def test_terms_match_a_plain_search():
    rnd = random.Random(2)

    def word():
        return "".join(rnd.choices("abc", k=rnd.randint(1, 4)))

    for _ in range(300):
        lexicon = Lexicon(
            {word() + rnd.choice(["", " "]): rnd.random() for _ in range(rnd.randint(0, 5))},
            frozenset(" ".join(word() for _ in range(rnd.randint(1, 2))) for _ in range(rnd.randint(0, 5))),
        )
        text = rnd.choice(["", " "]).join(rnd.choice([" ", "  ", " "]) + word() for _ in range(rnd.randint(0, 30)))
        assert find_terms(text, lexicon.automaton()) == plain_terms(text, lexicon)


def made_up_texts(seed, n, first):
    """Toxic texts hold inflected insults, at times disguised; in "garden slurk" the word is harmless."""
    rnd = random.Random(seed)
    syllables = ["ra", "to", "mi", "len", "sha", "vor", "ke", "dal", "po", "ne"]
    rows = []
    for i in range(n):
        words = ["".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(rnd.randint(20, 150))]
        toxic = i % 4 == 0
        for _ in range(3):
            insult = rnd.choice(["grobfus", "slurk", "nidwit"]) + rnd.choice(["", "en", "ish"]) if toxic else "garden slurk"
            if toxic and rnd.random() < 0.2:
                insult = insult.replace("i", "1").replace("o", "0").replace("u", "υ")
            if toxic or i % 8 == 1:
                words.insert(rnd.randrange(len(words)), insult)
        rows.append((first + i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def learned(spark):
    table = spark.createDataFrame(made_up_texts(1, 900, 0), "doc_id bigint, text string, toxic int")
    return train_toxicity(table, table)


def test_unseen_texts_are_told_apart(spark, learned):
    unseen = spark.createDataFrame(made_up_texts(2, 400, 5000), "doc_id bigint, text string, toxic int")
    wrong = score_toxicity(unseen, learned).where((F.col("score") >= 0.5).cast("int") != F.col("toxic")).count()
    assert wrong <= 4
    assert "garden slurk" in learned.lexicon.exceptions


def test_odd_rows_get_a_score(spark, learned):
    rows = [(1, None, 5.0), (1, "", 5.0), (None, "slurk grobfus", 5.0), (2, "slurk " * 50_000, 5.0), (3, "x" * 200_000, 5.0), (3, "x" * 200_000, 5.0)]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string, score double").withColumn("terms", F.lit("clash"))
    found = score_toxicity(odd, learned).collect()
    assert [r.score > 0.5 for r in found] == [False, False, True, True, False, False]
    assert [(t.start, t.end) for t in found[2].terms] == [(0, 5), (6, 13)]
    assert score_toxicity(odd.where("false"), learned).count() == 0


@pytest.mark.parametrize("kind", [None, 0, 1])
def test_labels_of_one_kind_or_none_teach_nothing(spark, kind):
    rows = [(i, f"some text {i}", kind) for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train_toxicity(table, table)
    assert not model.lexicon.weights
    assert score_toxicity(table, model).select("score").distinct().count() == 1
