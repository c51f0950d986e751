"""How likely a planned visit is to bring an order, learned from earlier visits."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What is known of a visit before it takes place.
KNOWN_BEFORE = ("rep", "rep_level", "outlet_id", "outlet_type", "beat", "zone", "region", "weekday")


def _planned(visits: DataFrame) -> DataFrame:
    known = visits.where("visit_date is not null").withColumn("weekday", F.date_format("visit_date", "E"))
    return known.select("order_no", "visit_date", "productive", *KNOWN_BEFORE)


def learn_order_likelihood(visits: DataFrame, before: date, strength: float = 2.0, features: int = 2**18) -> PipelineModel | None:
    """A logistic regression on who visits what, where and on which weekday, from visits before a day.

    None without such visits. Each rep, outlet, beat and so on has a weight, held near 0 until enough of its visits
    speak for another (``strength`` counts as that much evidence, at any table size). Names are hashed to
    ``features`` weights, so that the model has the same size however many there are.
    """
    earlier = _planned(visits).where(F.col("visit_date") < F.lit(before)).withColumn("label", F.col("productive").cast("double"))
    n = earlier.count()
    if not n:
        return None
    hashed = FeatureHasher(inputCols=list(KNOWN_BEFORE), outputCol="features", numFeatures=features)
    return Pipeline(stages=[hashed, LogisticRegression(regParam=strength / n, standardization=False, maxIter=50)]).fit(earlier)


def score_visits(visits: DataFrame, model: PipelineModel | None, since: date) -> DataFrame:
    """The visits from a day on with the chance that they are productive (null without a model) and what happened."""
    later = _planned(visits).where(F.col("visit_date") >= F.lit(since))
    scored = model.transform(later).withColumn("score", vector_to_array("probability")[1]) if model else later.withColumn("score", F.lit(None).cast("double"))
    return scored.select("order_no", "visit_date", "rep", "outlet_id", "score", "productive")
