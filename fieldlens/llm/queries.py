"""One function per corpus job: it reads its tables from a folder and returns the whole result.

The jobs call the operators of this package with their production settings and shape the result
as a flat table with digests instead of texts, so that runs can be compared.
"""

from __future__ import annotations

import os
import posixpath
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.common import new_folder, read_table
from fieldlens.llm.decontamination import find_leaks
from fieldlens.llm.filter_audit import TEXT_FILTERS, audit_filters, judge_texts
from fieldlens.llm.near_duplicates import near_duplicates
from fieldlens.llm.packing import pack_documents
from fieldlens.llm.quality_classifier import score_quality, train_quality
from fieldlens.llm.quality_rules import quality_rules
from fieldlens.llm.secrets import scan_secrets
from fieldlens.llm.sharding import shard_by_bytes
from fieldlens.llm.source_divergence import source_divergence
from fieldlens.llm.surrogates import replace_personal_data
from fieldlens.llm.toxicity import score_toxicity, train_toxicity
from fieldlens.llm.warc import read_warc, write_warc


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the smallest document id that it is linked to."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people marked as good text."""
    return read_table(spark, root, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule counts, its likeness to trusted text, and whether it is kept."""
    judged = quality_rules(read_table(spark, root, "documents"), trusted_documents(spark, root))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place and the similarity."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, of eight that are nearly equal in bytes, and its place there."""
    placed = shard_by_bytes(read_table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts by known format, a digest of those, and all spans."""
    found = scan_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s.kind != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_span_list(known).cast("binary"), 256).alias("base_sha256"), _span_list(F.col("secrets")).alias("spans"),
    )


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in its training sequence of up to 2048 tokens."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page after a round trip through WARC archives: size and digest of its payload, and what it repeats."""
    folder = new_folder(spark, "warc")
    write_warc(read_table(spark, root, "pages"), folder)
    records = read_warc(spark, folder)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


# A text counts as good, or as toxic, from this probability on.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5


def _held_out() -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def learned_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's learned quality score; a fifth of the documents is held out from learning."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = _held_out()
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def learned_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the documents is held out from learning."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = _held_out()
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates for its personal data.

    The key comes from the session's ``spark.fieldlens.surrogateKey``; set a secret one to get the same surrogates
    in every run. Without it each run draws its own, which nobody keeps.
    """
    key = spark.conf.get("spark.fieldlens.surrogateKey", None) or secrets.token_hex(32)
    return replace_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), key)


def filter_cascades(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters, A to E, remove per language in each order of running them, with the good and toxic texts among it."""
    marks = {"good_lost": "quality", "toxic_lost": "toxic"}
    labels = read_table(spark, root, "labels").select("doc_id", *(F.col(c).alias(name) for name, c in marks.items()))
    judged = judge_texts(read_table(spark, root, "documents"), F.col("lang"), labels, list(marks))
    letters = dict(zip((*TEXT_FILTERS, "copied"), "ABCDE"))
    steps = audit_filters(judged.withColumnsRenamed(letters), list(letters.values()), list(marks))
    return steps.select(
        "part", F.array_join("filter_order", "").alias("filter_order"), "step",
        "kept", "removed", "redundant", "unique_fails", *marks, "shapley",
    )


def source_term_use(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's use of terms is from each other source's, and the terms it uses most above its language."""
    return source_divergence(read_table(spark, root, "documents"))
