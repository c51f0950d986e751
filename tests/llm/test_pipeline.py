"""The stages of the corpus pipeline on small made-up rows, with missing and repeated ids among them."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string"


def prose(seed: int, n: int = 120) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(["ra", "to", "mi", "len", "sha", "vor", "ke"], k=rnd.randint(2, 4))) for _ in range(n))


@pytest.fixture()
def root(spark, scratch_dir):
    item, unnamed = (" ".join(prose(n).split()[:30]) for n in (500, 501))
    spark.createDataFrame([(1, item), (None, unnamed), (None, None)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(6)], "doc_id bigint, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def texts(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in df.collect())


def test_one_document_of_each_group_stays(spark, root):
    a, b, c, d = map(prose, range(4))
    rows = [(1, a), (7, a), (None, a), (3, b), (3, b), (3, b), (7, c), (None, d), (None, d), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert kept.columns == docs.columns
    # Id 7 names a copy and a text of its own; only the copy goes.
    assert texts(kept) == sorted([(False, 1, a), (False, 3, b), (False, 7, c), (True, 0, d), (False, 5, "")])


def test_only_texts_with_a_benchmark_item_go(spark, root):
    leak = f"{prose(10)} {' '.join(prose(500).split()[:30])} {prose(11)}"
    rows = [(1, leak), (1, prose(1)), (None, leak), (None, prose(2)), (4, None), (5, ""), (6, prose(501))]
    docs = spark.createDataFrame([(*r, "en") for r in rows], DOCS)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, root)
    assert texts(kept) == sorted([(False, 1, prose(1)), (True, 0, prose(2)), (False, 4, ""), (False, 5, "")])


def test_the_whole_pipeline_packs_what_is_left(spark, root):
    # The key is made up for the test.
    rows = [(i, prose(i), "en") for i in range(8)] + [(20, prose(3), "en"), (21, "too short", "en"), (22, f"{prose(22)} AKIA{'Q7' * 8}", "en")]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    pieces = corpus_pipeline.run(spark, root).collect()
    assert {p.doc_id for p in pieces} == {*range(8), 22}


def test_empty_tables_pass_through(spark, root):
    spark.createDataFrame([], DOCS).write.parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
