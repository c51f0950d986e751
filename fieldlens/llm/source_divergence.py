"""How the sources of a language differ in the terms they use.

Terms are counted within each task and then travel as 64-bit digests; their text stays behind in the
table of counts. Only for digests frequent enough to matter are the smallest and the largest text
looked up: if they differ, several terms share the digest, and these are counted again by their text.
The text of other terms is joined back for the rows that are returned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed, small, stored

# A term is kept in a language if at least this many of its documents have it.
LEAST_DOCUMENTS = 30
# Shares are whole numbers, of one in SCALE, after adding PRIOR occurrences to each term.
SCALE = 1_000_000_000
PRIOR = 5
TOP_TERMS = 50
# Terms that a task holds before it hands its counts on.
MOST_HELD = 1_000_000
# Cells (terms times sources) that are compared at once: at least, and at most where there are many sources.
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 22

_COUNTS = "lang string, source string, term string, documents bigint, occurrences bigint"
# Letters in lower case, all that separates terms as a space; bytes of other than ASCII characters stay.
_FOLD = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term by language and source; a null term counts all documents."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (documents, occurrences) in groups.items():
            n = len(documents)
            terms = pa.array(list(documents), pa.binary()).cast(pa.string())
            columns = [
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), terms,
                pa.array(documents.values(), pa.int64()), pa.array([occurrences[t] for t in documents], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "documents", "occurrences"])
        groups.clear()

    for batch in batches:
        lang, source, text = batch.columns
        for group, raw in zip(zip(lang.to_pylist(), source.to_pylist()), text.cast(pa.binary())):
            terms = raw.as_py().translate(_FOLD).split()
            if group not in groups:
                groups[group] = Counter(), Counter()
            documents, occurrences = groups[group]
            held -= len(documents)
            documents.update({None, *terms})
            occurrences.update(terms)
            held += len(documents)
            if held > MOST_HELD:
                yield from counted()
                held = 0
    yield from counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count in whole parts of ``SCALE``, from 1; exact for any size."""
    part = (count + PRIOR).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + PRIOR * terms).cast("decimal(19,0)")
    return F.call_function("div", part, whole) + 1


def _differences(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources over one block of a language's terms.

    A row that is not ``used`` holds a source's share of the terms that it lacks.
    """
    base, used = block[~block["used"]].sort_values("source"), block[block["used"]]
    sources = base["source"].to_numpy()
    terms = used.groupby(["digest", "term"], dropna=False)
    shares = np.tile(base["share"].to_numpy()[:, None], (1, terms.ngroups))
    shares[np.searchsorted(sources, used["source"].to_numpy()), terms.ngroup().to_numpy()] = used["share"].to_numpy()
    out = []
    for i, source in enumerate(sources):
        value = np.abs(shares - shares[i]).sum(axis=1)
        out.append(pd.DataFrame({"lang": key[0], "source": source, "item": np.delete(sources, i), "value": np.delete(value, i)}))
    return pd.concat(out)


def source_divergence(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty. Terms are runs of letters and of
    characters beyond ASCII, A to Z in lower case. A language keeps the terms that at least
    ``least_documents`` of its documents have. A source's share of a kept term is
    1 + floor(1e9 * (count + 5) / (all kept + 5 * number of kept terms)). Returns rows of two parts:
    ``pair``, for each ``source`` and each other one (``item``) of its ``lang``, with the summed difference of
    their shares as ``value`` (0 without kept terms); and ``term``, for each source its ``top_terms`` terms
    with the largest share above that of the whole language. ``rank`` counts from 1, by value and then item.
    ``digest`` gives terms a 64-bit number; terms that share one are still counted apart. Repeated rows are
    documents of their own; an empty table gives no rows.
    """

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    counts = docs.select(filled("lang"), filled("source"), filled("text")).mapInArrow(_count_terms, _COUNTS)
    counts = stored(counts.withColumn("digest", digest(F.col("term"))), "terms")
    terms = counts.where("term is not null")
    lang_sums = F.sum("documents").alias("lang_documents"), F.sum("occurrences").alias("lang_occurrences")

    # Terms that share a digest have at least as many documents together, so none is missed here.
    frequent = stored(terms.groupBy("lang", "digest").agg(*lang_sums).where(F.col("lang_documents") >= least_documents), "frequent")
    digests = checkpointed(frequent.select("digest").distinct())
    texts = terms.join(small(digests), "digest").groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
    texts = stored(texts, "texts")
    shared = checkpointed(texts.where("term < last").select("digest"))

    alone = checkpointed(frequent.join(small(shared), "digest", "left_anti"))
    by_digest = terms.drop("term").join(small(alone), ["lang", "digest"]).withColumn("term", F.lit(None).cast("string"))
    by_text = terms.join(small(shared), "digest")
    of_lang = by_text.groupBy("lang", "digest", "term").agg(*lang_sums).where(F.col("lang_documents") >= least_documents)
    by_text = by_text.join(small(checkpointed(of_lang)), ["lang", "digest", "term"])
    kept = stored(
        by_digest.unionByName(by_text).groupBy("lang", "source", "digest", "term", "lang_occurrences").agg(F.sum("occurrences").alias("occurrences")),
        "kept",
    )

    # Sources and languages with their totals; all of them, whether they use a kept term or not.
    sources = counts.where("term is null").select("lang", "source").distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    vocabulary = kept.groupBy("lang").agg(F.countDistinct("digest", F.coalesce("term", F.lit(""))).alias("terms"), F.sum("occurrences").alias("lang_total"))
    per_lang = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(vocabulary, "lang", "left")
    sources = checkpointed(sources.join(totals, ["lang", "source"], "left").join(per_lang, "lang").fillna(0))

    share = _share(F.col("occurrences"), F.col("total"), F.col("terms"))
    lang_share = _share(F.col("lang_occurrences"), F.col("lang_total"), F.col("terms"))
    shares = kept.join(small(sources), ["lang", "source"]).withColumn("share", share)

    # Pairs: a language's terms are dealt into blocks, in each of which all sources meet. A block gives a row per
    # pair, so it should hold several times as many cells.
    cells = F.least(F.lit(MOST_CELLS), F.greatest(F.lit(LEAST_CELLS), 16 * F.col("sources") * F.col("sources")))
    blocks = F.ceil(F.col("terms") * F.col("sources") / cells)
    present = shares.select(
        "lang", "source", "share", F.lit(True).alias("used"), "digest", "term", F.pmod(F.xxhash64("digest", "term"), blocks).alias("block")
    )
    lacking = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    bases = sources.select(
        "lang", "source", lacking.alias("share"), F.lit(False).alias("used"), F.lit(0).cast("bigint").alias("digest"), F.lit(None).cast("string").alias("term"),
        F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)).alias("block"),
    )
    compared = present.unionByName(bases).groupBy("lang", "block").applyInPandas(_differences, "lang string, source string, item string, value bigint")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    # Terms: ties with the last rank stay until their text decides.
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    above = shares.withColumn("value", F.col("share") - lang_share).where("value > 0")
    above = checkpointed(above.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top_terms).select("lang", "source", "digest", "term", "value"))
    named = above.where("term is not null").select("lang", "source", F.col("term").alias("item"), "value").unionByName(
        texts.join(small(above.where("term is null").drop("term")), "digest").select("lang", "source", F.col("term").alias("item"), "value")
    )

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(named, "term").where(F.col("rank") <= top_terms))
