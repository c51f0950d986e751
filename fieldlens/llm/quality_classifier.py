"""A learned quality score: a factorisation machine over hashed words and the shape of a text.

Words are hashed to presence features; shares of symbols, capitals, repeats and the like, and the
length, describe the text's structure. The machine gives each feature a weight and a short vector;
two features that occur together add the product of their vectors. The sum over all pairs is half
of (square of the sum minus sum of the squares), so a score takes time in proportion to the words.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed, words_of

WORD_FEATURES = 1 << 12
FACTORS = 4
STEPS = 30
# Labelled documents to learn from; what is broadcast and trained on stays within this bound.
TRAINING_DOCUMENTS = 10_000


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.least(F.lit(1.0), part / whole)).otherwise(0.0)


def structure(text: Column, words: Column) -> dict[str, Column]:
    """Features of a text's shape, each from 0 to 1; all 0 for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    length, n = F.length(text), F.size(words)
    lines = F.split(text, "\n")
    pairs = F.size(F.filter(words, lambda w, i: w == F.get(words, i + 1)))
    return {
        "symbols": _share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")), length),
        "capitals": _share(F.regexp_count(text, F.lit(r"\p{Lu}")), length),
        "digits": _share(F.regexp_count(text, F.lit(r"[0-9]")), length),
        "doubled_words": _share(pairs, n),
        "distinct_words": _share(F.size(F.array_distinct(words)), n),
        "distinct_lines": _share(F.size(F.array_distinct(lines)), F.size(lines)),
        "word_length": _share(length, n * 20),
        "length": F.least(F.lit(1.0), F.log10(length + 1) / 6),
    }


def features(docs: DataFrame) -> DataFrame:
    """Add the vector ``_features`` of each ``text``."""
    docs = docs.withColumn("_words", words_of("text"))
    shape = structure(F.col("text"), F.col("_words"))
    docs = docs.withColumns({f"_{name}": c.cast("double") for name, c in shape.items()})
    docs = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=WORD_FEATURES, binary=True).transform(docs)
    docs = Normalizer(inputCol="_tf", outputCol="_unit").transform(docs)
    docs = VectorAssembler(inputCols=["_unit", *(f"_{name}" for name in shape)], outputCol="_features").transform(docs)
    return docs.drop("_words", "_tf", "_unit", *(f"_{name}" for name in shape))


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, seed: int = 7) -> FMClassificationModel:
    """Fit the machine on labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1; rows with
    anything else are ignored). Of more than ``most`` labels about that many are used, by a hash of the id.
    With labels of one kind only, every text gets that kind's score; without any, the start weights decide.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    # Every step is a job over these few rows, so they are kept in few partitions.
    known = checkpointed(features(known).select("_features", "label")).coalesce(4)
    machine = FMClassifier(featuresCol="_features", factorSize=FACTORS, maxIter=STEPS, stepSize=0.3, regParam=1e-5, initStd=0.01, seed=seed)
    return machine.fit(known)


def score_quality(docs: DataFrame, model: FMClassificationModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the text is good, to every document.

    Null and empty texts are scored by the intercept alone. A column ``score`` is replaced.
    """
    scored = model.setProbabilityCol("_p").setRawPredictionCol("").setPredictionCol("").transform(features(docs))
    return scored.withColumn("score", vector_to_array("_p")[1]).drop("_p", "_features")
