"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame. ``run`` writes a
stage's result to the shared work folder and reads it back for the next, so that a lost executor
costs at most the running stage. All but the last stage return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed, read_table, row_key, small, stored
from fieldlens.llm.decontamination import find_leaks
from fieldlens.llm.near_duplicates import near_duplicates
from fieldlens.llm.packing import pack_documents
from fieldlens.llm.quality_rules import quality_rules
from fieldlens.llm.queries import tokenizer_file, trusted_documents
from fieldlens.llm.secrets import mask_secrets


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or don't read like trusted text."""
    # The row travels as one column, as it may have columns named like those that the rules add.
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    return quality_rules(rows, trusted_documents(spark, root)).where("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    A document without an id stays only if no copy has one; of rows equal in id and text one stays.
    """
    keyed = docs.withColumn("_row", row_key())
    groups = checkpointed(near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row"))
    copies = checkpointed(groups.where("_row <> component_id").select("_row").distinct())
    repeated = checkpointed(groups.where("_row = component_id").groupBy("_row").count().where("count > 1").select("_row"))
    firsts = keyed.join(small(copies), "_row", "left_anti")
    single = firsts.join(small(repeated), "_row", "left_anti")
    one_of_many = firsts.join(small(repeated), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(one_of_many).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; neither needs an id."""
    keyed = docs.withColumn("_row", row_key())
    items = read_table(spark, root, "benchmark").select(F.xxhash64("text").alias("item_id"), "text")
    found = find_leaks(keyed.select(F.col("_row").alias("doc_id"), "text"), items)
    leaks = checkpointed(found.select(F.col("doc_id").alias("_row")).distinct())
    return keyed.join(small(leaks), "_row", "left_anti").select(docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mask in place of each secret; every document stays."""
    masked = docs.withColumn("text", mask_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of up to 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_found_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, root), f"stage-{i}")
    return docs
