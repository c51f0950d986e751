"""Scores of later visits against what happened, and against each rep's share of orders so far."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fieldlens.operators.likelihood import learn_order_likelihood, score_visits
from fieldlens.operators.visits import build_visits
from fieldlens.plans.exports import Exports
from tests.oracle import data_dir

SINCE = date(2026, 7, 1)


def outscoring(rows):
    """The chance that a productive visit outscores an unproductive one, ties counting half."""
    ranks, ordered = {}, sorted(s for s, _ in rows)
    for i, s in enumerate(ordered):
        ranks.setdefault(s, [i, i])[1] = i
    good = [sum(ranks[s]) / 2 for s, productive in rows if productive]
    return (sum(good) - len(good) * (len(good) - 1) / 2) / (len(good) * (len(rows) - len(good)))


def test_scores_tell_later_visits_apart(spark, scratch_dir):
    visits = build_visits(Exports(spark, data_dir("sf0.01")).scoped_lines, more=("beat",)).cache()
    model = learn_order_likelihood(visits, SINCE)
    model.save(f"{scratch_dir}/model")
    scored = score_visits(visits, PipelineModel.load(f"{scratch_dir}/model"), SINCE).collect()
    assert len(scored) == visits.where(F.col("visit_date") >= F.lit(SINCE)).count() > 1000
    earlier = visits.where(F.col("visit_date") < F.lit(SINCE))
    overall = earlier.agg(F.avg(F.col("productive").cast("int"))).first()[0]
    plain = dict(earlier.groupBy("rep").agg(F.avg(F.col("productive").cast("int"))).collect())
    by_rep = outscoring([(plain.get(r.rep, overall), r.productive) for r in scored])
    assert outscoring([(r.score, r.productive) for r in scored]) > by_rep
    assert abs(sum(r.score - r.productive for r in scored)) / len(scored) < 0.05


def test_nothing_to_learn_from_and_one_outcome(spark):
    """Made-up visits: none before July, then only unproductive ones."""
    columns = ("order_no bigint, visit_date date, productive boolean, rep string, rep_level string, outlet_id string, "
               "outlet_type string, beat string, zone string, region string")
    visit = lambda n, day, productive=False: (n, day, productive, "Ana", "L1", None, "", "", "North", "")
    later = [visit(1, date(2026, 7, 2), True), visit(2, None)]
    for earlier, score in ([], None), ([visit(3, date(2026, 5, 2)), visit(4, date(2026, 5, 3))], 0.0):
        visits = spark.createDataFrame(later + earlier, columns)
        rows = score_visits(visits, learn_order_likelihood(visits, SINCE), SINCE).collect()
        assert [(r.order_no, r.score) for r in rows] == [(1, score)]
