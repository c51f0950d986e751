"""Toxicity by a weighted lexicon: terms at the start of words, found by an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters of other scripts, and digits or signs in place of
letters, match the plain term. Terms and their weights come from labelled documents, and so do
exceptions: phrases in which a term is harmless. A text is judged by the weight that its terms add up
to, in all and for its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed

# Labelled documents to learn from, and the terms and exceptions taken from them: all that is held in one place.
TRAINING_DOCUMENTS = 20_000
MOST_TERMS = 5_000
# Letters that make a term, the end of a word not counted.
SHORTEST, LONGEST = 3, 12
# A weight is the log-odds of a toxic text, less this many standard errors, and at least the second number.
CAUTION, LEAST_WEIGHT = 3.0, 0.5
# Clean texts that a phrase must stand in to be an exception.
LEAST_CLEAN = 5
# Terms that a task counts before it hands its counts on.
MOST_HELD = 1_000_000

# Letters of other scripts that look like Latin ones, in the order of those; then what stands in for a letter.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁԛԝɡαβεικνορτυχ", "abekmhopctyxijsdqwgabeikvoptux"))
LOOK_ALIKES |= {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
GAPS = "“”„‘’«»…–—¡¿ "

_LOOK_ALIKES, _STAND_INS = str.maketrans(LOOK_ALIKES), str.maketrans(STAND_INS)
# One or two stand-ins in front of a letter, but not the end of a longer run of signs.
_STANDING_IN = re.compile(r"(?<![0-9@$!])[013457@$!]{1,2}(?=[^\W\d_])")
_GAPS = str.maketrans({c: " " for c in [*map(chr, range(128)), *GAPS] if not c.isalpha()})


def fold(text: str) -> str:
    """The text as terms are matched: small plain letters, and a space for any other sign; as long as the text."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    if not low.isascii():
        low = low.translate(_LOOK_ALIKES)
    return _STANDING_IN.sub(lambda m: m[0].translate(_STAND_INS), low).translate(_GAPS)


@dataclass(frozen=True)
class Lexicon:
    """Folded terms with their weights, and phrases in which they don't count.

    A term matches at the start of a word; one that ends in a space matches whole words only. The longest
    term of a word counts. An exception is one or more whole words, separated by single spaces.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        found.make_automaton()
        return found


def find_terms(folded: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, float]]:
    """Terms of a folded text as (start, end, weight), in order; none of those inside an exception."""
    if not len(automaton):
        return []
    found: dict[int, tuple[int, float]] = {}
    excused: list[tuple[int, int]] = []
    # The space in front of the text makes an end in the padded text the end, exclusive, in the text.
    for end, (length, weight) in automaton.iter(f" {folded} "):
        if weight is None:
            excused.append((end - length, end))
        else:
            found[end - length] = (min(end, len(folded)), weight)
    out, i, until = [], 0, 0
    excused.sort()
    for start, (end, weight) in sorted(found.items()):
        while i < len(excused) and excused[i][0] <= start:
            until, i = max(until, excused[i][1]), i + 1
        if start >= until:
            out.append((start, end, weight))
    return out


def terms_of(text: Column | str, lexicon: Lexicon) -> Column:
    """The number of words of a text and its terms: struct of ``words`` and ``terms`` (start, end, weight).

    Places are code points, ends exclusive. Null and empty texts have neither.
    """

    @F.pandas_udf("struct<words:int,terms:array<struct<start:int,end:int,weight:double>>>")
    def matched(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for series in texts:
            folded = [fold(t or "") for t in series]
            terms = [[dict(zip(("start", "end", "weight"), t)) for t in find_terms(f, automaton)] for f in folded]
            yield pd.DataFrame({"words": [len(f.split()) for f in folded], "terms": terms})

    return matched(text)


def _phrases(folded: str, automaton: ahocorasick.Automaton) -> Iterator[str]:
    """The word of each term, alone and with each neighbour, as exceptions would be written."""
    for start, _, _ in find_terms(folded, automaton):
        end = folded.find(" ", start)
        end = len(folded) if end < 0 else end
        word = folded[start:end]
        yield word
        before, after = folded[max(0, start - 40) : start - 1].split(" ")[-1], folded[end + 1 : end + 41].split(" ")[0]
        yield from (f"{before} {word}" if before else word, f"{word} {after}" if after else word)


def _stems(folded: str) -> Iterator[str]:
    for word in set(folded.split()):
        yield from (word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
        if SHORTEST <= len(word) <= LONGEST:
            yield f"{word} "


def _text_counts(known: DataFrame, lexicon: Lexicon | None) -> DataFrame:
    """Toxic and clean texts by what they contain: stems of words, or phrases around the terms of a lexicon."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton() if lexicon else None
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            keys = list(seen[0] | seen[1])
            columns = [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in seen)]
            for c in seen:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, ["item", "clean", "toxic"])

        for batch in batches:
            for folded, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(set(_phrases(folded, automaton) if lexicon else _stems(folded)))
                if sum(map(len, seen)) > MOST_HELD:
                    yield counted()
        yield counted()

    counts = known.select("folded", "toxic").mapInArrow(count, "item string, clean bigint, toxic bigint")
    return counts.groupBy("item").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _log_odds(clean: int, toxic: int) -> tuple[Column, Column]:
    """How much likelier a text is toxic for containing an item, as log-odds, and the standard error."""
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    return odds, F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))


def _chosen(found: Iterable[tuple[str, int, float]]) -> dict[str, float]:
    """Terms that add something to shorter ones, from (term, toxic texts, weight).

    A term gives way to one that is a letter longer and stands in as many toxic texts, so that what is left
    is the whole common stem; and to a shorter one whose weight is as large.
    """
    known = {term: (toxic, weight) for term, toxic, weight in found}
    longer = {term[:-1] for term, (toxic, _) in known.items() if term[-1] != " " and known.get(term[:-1], (0,))[0] == toxic}
    kept: dict[str, float] = {}
    for term in sorted(known.keys() - longer, key=len):
        weight = known[term][1]
        if weight > max((kept[term[:n]] for n in range(SHORTEST, len(term)) if term[:n] in kept), default=0) + 0.1:
            kept[term] = weight
    return kept


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, and how the weight of a text's terms becomes a probability."""

    lexicon: Lexicon
    intercept: float
    slopes: tuple[float, float]


def _amounts(matched: Column) -> tuple[Column, Column]:
    """What a text's terms add up to, in all and for a hundred words; short texts count as if a bit longer."""
    total = F.aggregate(matched["terms"], F.lit(0.0), lambda a, t: a + t.weight)
    return F.log1p(total), F.log1p(100 * total / (matched["words"] + 20))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn a lexicon with weights and exceptions from labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with anything
    else are ignored). Of more than ``most`` labels about that many are used, by a hash of the id; equal texts
    count once, as toxic if any label says so. Without labels, or with labels of one kind only, the
    lexicon is empty and every text gets the same score.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    folded = F.pandas_udf(lambda texts: texts.map(lambda t: fold(t or "")), "string")
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(folded("text").alias("folded"), "toxic")
    known = checkpointed(known.groupBy("folded").agg(F.max("toxic").alias("toxic")))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)

    odds, error = _log_odds(clean, toxic)
    weight = odds - CAUTION * error
    # The strongest terms by weight and use; their number is bounded, as is that of the exceptions.
    stems = _text_counts(known, None).withColumn("weight", weight).where(F.col("weight") > LEAST_WEIGHT)
    found = stems.orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "item").limit(10 * MOST_TERMS).collect()
    best = _chosen((r["item"], r["toxic"], r["weight"]) for r in found)
    lexicon = Lexicon(dict(sorted(best.items(), key=lambda t: (-t[1], t[0]))[:MOST_TERMS]))
    if lexicon.weights:
        harmless = _text_counts(known, lexicon).where((F.col("clean") >= LEAST_CLEAN) & (odds + error < 0))
        phrases = harmless.orderBy(F.desc("clean"), "item").limit(MOST_TERMS).collect()
        lexicon = Lexicon(lexicon.weights, frozenset(r["item"] for r in phrases))

    matched = checkpointed(known.select(terms_of("folded", lexicon).alias("matched"), F.col("toxic").cast("double").alias("label"), F.lit(1.0).alias("seen")))
    total, dense = _amounts(F.col("matched"))
    # One plain and one full text, so that both kinds are known and weights can't grow without bound.
    fixed = known.sparkSession.createDataFrame([(0.0, 0.0, 0.0, 1.0), (5.0, 5.0, 1.0, 0.1)], "total double, dense double, label double, seen double")
    rows = matched.select(total.alias("total"), dense.alias("dense"), "label", "seen").unionByName(fixed)
    rows = VectorAssembler(inputCols=["total", "dense"], outputCol="amounts").transform(rows).coalesce(4)
    fit = LogisticRegression(featuresCol="amounts", weightCol="seen", regParam=1e-4, maxIter=50).fit(rows)
    return ToxicityModel(lexicon, float(fit.intercept), tuple(map(float, fit.coefficients)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the text is toxic, and ``terms``, what it rests on.

    A text without terms, such as an empty one or null, gets the score of the intercept. Columns of these two
    names are replaced.
    """
    matched = F.col("_matched")
    total, dense = _amounts(matched)
    sum_ = F.lit(model.intercept) + model.slopes[0] * total + model.slopes[1] * dense
    scored = docs.withColumn("_matched", terms_of("text", model.lexicon))
    return scored.withColumns({"score": 1 / (1 + F.exp(-sum_)), "terms": matched["terms"]}).drop("_matched")
