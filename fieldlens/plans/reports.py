"""One function per report: ``report(spark, root) -> DataFrame``.

``root`` is a folder holding the raw exports (one Parquet dataset per kind).
Each function builds a plan over the cleaned tables. Most run when the caller
acts on the result; those that store tables or rank a growing report run jobs
at once.
"""

from __future__ import annotations

import posixpath
import warnings
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import (
    assortment,
    baskets,
    category,
    cell_audit,
    coverage,
    distributor_history,
    distributors,
    hierarchy,
    intervals,
    likelihood,
    matching,
    monthly,
    nosale,
    people,
    products,
    quality,
    range_gaps,
    reach,
    rfm,
    summaries,
    trend,
)
from fieldlens.operators import similar_outlets as similar
from fieldlens.operators.visits import build_visits as _visits
from fieldlens.operators.visits import export_overlap as _export_overlap
from fieldlens.operators.visits import repeated_orders, split_overlap
from fieldlens.operators.filtering import filter_report as _filter
from fieldlens.plans.exports import Exports
from fieldlens.plans.refresh import GROWING_REPORTS, ONE_ROW_REPORTS, core_reports, full_refresh, materialise
from fieldlens.plans.refresh import enrich_reports as _enrich
from fieldlens.sinks.csv_export import export_csv, read_csv_export
from fieldlens.sinks.document import read_document, write_document
from fieldlens.sources.tables import export_path
from fieldlens.streaming import idle as sidle
from fieldlens.streaming import overlap as soverlap
from fieldlens.streaming import rfm as srfm
from fieldlens.streaming import visits as svisits
from fieldlens.streaming.common import new_run_dir, table_files, work_dir, write_by


def _e(spark: SparkSession, root: str) -> Exports:
    return Exports(spark, root)


# Ingest -------------------------------------------------------------------

def _written(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """``df`` written as a table to a fresh folder of the shared work folder, and read back."""
    path = posixpath.join(new_run_dir(df.sparkSession, "ingest"), name)
    write_by(df, path, *partitions)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def ingest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines, by period; warns of order numbers that stand in several files."""
    lines = _written(_e(spark, root).order_lines, "order_lines", "period")
    repeated = [r.order_no for r in _export_overlap(lines).select("order_no").limit(20).collect()]
    if repeated:
        warnings.warn(f"order numbers in more than one file, such as {repeated}", stacklevel=2)
    return lines


def ingest_outlets(spark: SparkSession, root: str) -> DataFrame:
    return _written(_e(spark, root).outlets, "outlets")


def ingest_staff(spark: SparkSession, root: str) -> DataFrame:
    return _written(_e(spark, root).staff, "staff")


def ingest_beats(spark: SparkSession, root: str) -> DataFrame:
    return _written(_e(spark, root).beats, "beats")


def ingest_productivity(spark: SparkSession, root: str) -> DataFrame:
    return _written(_e(spark, root).productivity, "productivity")


def ingest_beat_coverage(spark: SparkSession, root: str) -> DataFrame:
    return _e(spark, root).beat_coverage


def ingest_upc_report(spark: SparkSession, root: str) -> DataFrame:
    return _written(_e(spark, root).upc, "upc_report")


def ingest_sku_lines(spark: SparkSession, root: str) -> DataFrame:
    return _written(_e(spark, root).sku_lines, "sku_lines")


def export_overlap(spark: SparkSession, root: str) -> DataFrame:
    return _export_overlap(_e(spark, root).order_lines)


def dedupe_order_exports(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that count once: of overlapping exports, the first file's lines of an order.

    The kept and the removed lines are each written as a table; the kept ones are returned.
    """
    lines = _e(spark, root).order_lines
    # Only lines of orders in several files can be removed; those orders are found once, for both tables.
    repeated = _written(repeated_orders(lines), "repeated_orders")
    # Either way the lines themselves need no sorting.
    repeated = repeated.hint("broadcast" if repeated.count() <= 1_000_000 else "shuffle_hash")
    marked = _written(split_overlap(lines, repeated), "marked_lines", "removed")
    _written(marked.where("removed").drop("removed"), "removed_lines")
    return _written(marked.where("not removed").drop("removed"), "kept_lines")


# Visit and product-line grains -------------------------------------------

def build_visits(spark: SparkSession, root: str) -> DataFrame:
    """The visits, written as a table by month for the reports that share them."""
    return _written(_e(spark, root).visits, "visits", "period")


def build_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """The product lines, written as a table by month for the category reports."""
    return _written(_e(spark, root).product_lines, "product_lines", "period")


# Headline and trend -------------------------------------------------------

def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return trend.headline_kpis(e.visits, e.scoped_productivity, e.staff, e.outlets, e.beats)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return trend.monthly_trend(e.visits, e.scoped_productivity, e.periods)


def headcount_arc(spark: SparkSession, root: str) -> DataFrame:
    return trend.headcount_arc(_e(spark, root).scoped_productivity)


def complete_months(spark: SparkSession, root: str) -> DataFrame:
    return trend.complete_months(monthly_trend(spark, root))


def kpi_deltas(spark: SparkSession, root: str) -> DataFrame:
    t = monthly_trend(spark, root)
    return trend.kpi_deltas(t, trend.complete_months(t))


# People -------------------------------------------------------------------

def people_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return people.people_breakdown(_e(spark, root).staff)


def people_status(spark: SparkSession, root: str) -> DataFrame:
    return people.people_status(_e(spark, root).staff)


def joiners_by_month(spark: SparkSession, root: str) -> DataFrame:
    return people.joiners_by_month(_e(spark, root).staff)


def rep_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return people.rep_scorecard(_e(spark, root).rep_figures)


def idle_reps(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return people.idle_reps(e.staff, e.visits)


# No-sale ------------------------------------------------------------------

def no_sale_visits(spark: SparkSession, root: str) -> DataFrame:
    return nosale.no_sale_visits(_e(spark, root).visits)


def no_sale_by_category(spark: SparkSession, root: str) -> DataFrame:
    return nosale.no_sale_by_category(no_sale_visits(spark, root))


def no_sale_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return nosale.no_sale_by_zone(_e(spark, root).visits)


def top_no_sale_reasons(spark: SparkSession, root: str) -> DataFrame:
    return nosale.top_no_sale_reasons(no_sale_visits(spark, root))


def top_reasons_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return nosale.top_reasons_by_zone(no_sale_visits(spark, root))


def conversion_by_outlet_type(spark: SparkSession, root: str) -> DataFrame:
    return nosale.conversion_by_outlet_type(_e(spark, root).visits)


# Outlet coverage ----------------------------------------------------------

def outlet_activity(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return coverage.outlet_activity(e.outlets, e.visits)


def outlet_mix(spark: SparkSession, root: str) -> DataFrame:
    return coverage.outlet_mix(_e(spark, root).outlets)


def zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return coverage.zone_coverage(coverage.outlet_activity(e.outlets, e.visits), e.visits)


def type_coverage(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return coverage.type_coverage(coverage.outlet_activity(e.outlets, e.visits))


def zero_sale_beats(spark: SparkSession, root: str) -> DataFrame:
    return coverage.zero_sale_beats(_e(spark, root).beat_coverage)


# Categories and products --------------------------------------------------

def _zones(e: Exports) -> DataFrame:
    return category.eligible_zones(e.outlets, e.scoped_lines)


def zone_totals(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return category.zone_totals(_zones(e), e.product_lines)


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    return category.category_totals(_e(spark, root).product_lines)


def category_zone_matrix(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return category.category_zone_matrix(e.product_lines, _zones(e))


def category_tail_rollup(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    zones = _zones(e)
    matrix = category.category_zone_matrix(e.product_lines, zones)
    return category.category_tail_rollup(matrix, category.category_totals(e.product_lines), e.product_lines, zones)


def white_space(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    matrix = category.category_zone_matrix(e.product_lines, _zones(e))
    return category.white_space(matrix, category.category_totals(e.product_lines), e.product_lines)


def category_by_outlet_type(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    types = coverage.type_coverage(coverage.outlet_activity(e.outlets, e.visits))
    return category.category_by_outlet_type(e.product_lines, category.category_totals(e.product_lines), types)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return products.product_performance(_e(spark, root).product_lines)


def product_category(spark: SparkSession, root: str) -> DataFrame:
    return products.product_category(_e(spark, root).product_lines)


def sku_liveness(spark: SparkSession, root: str) -> DataFrame:
    return products.sku_liveness(product_performance(spark, root))


def division_sales(spark: SparkSession, root: str) -> DataFrame:
    return products.division_sales(_e(spark, root).product_lines)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return products.top_products(product_performance(spark, root))


def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return products.product_catalogue(
        products.product_performance(e.product_lines), products.product_category(e.product_lines)
    )


def tail_products(spark: SparkSession, root: str) -> DataFrame:
    return products.tail_products(product_performance(spark, root))


# Data quality -------------------------------------------------------------

def data_quality(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return quality.data_quality(
        e.outlets, e.product_lines, e.staff, nosale.no_sale_visits(e.visits), e.beat_coverage, e.channel_summary
    )


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    checks = quality.reconcile_totals(e.order_lines, e.visits, e.scoped_productivity, e.product_lines, e.channel_summary)
    work_dir(spark)
    checks = checks.checkpoint()
    quality.assert_reconciled(checks)
    return checks


# Assortment and managers --------------------------------------------------

def assortment_monthly(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return assortment.assortment_monthly(e.upc, e.periods)


def assortment_full_months(spark: SparkSession, root: str) -> DataFrame:
    return assortment.assortment_full_months(assortment_monthly(spark, root))


def sku_distribution(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return assortment.sku_distribution(e.upc, products.product_category(e.product_lines))


def sku_concentration(spark: SparkSession, root: str) -> DataFrame:
    return assortment.sku_concentration(_e(spark, root).upc)


def sku_movers(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return assortment.sku_movers(e.upc, assortment_full_months(spark, root))


def rep_assortment(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return assortment.rep_assortment(e.upc, assortment_full_months(spark, root))


def rep_managers(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return hierarchy.rep_managers(e.rep_figures, e.upc)


def manager_sku_width(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.manager_sku_width(_e(spark, root).upc)


def manager_scorecard(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    managers = hierarchy.rep_managers(e.rep_figures, e.upc)
    return hierarchy.manager_scorecard(e.rep_figures, managers, hierarchy.manager_sku_width(e.upc))


def manager_coverage(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.manager_coverage(rep_managers(spark, root))


# Outlet churn ---------------------------------------------------------------

def outlet_rfm(spark: SparkSession, root: str) -> DataFrame:
    return rfm.outlet_rfm(_e(spark, root).sku_lines)


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_segments(outlet_rfm(spark, root))


def rfm_by_rep(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_by_rep(outlet_rfm(spark, root))


def rfm_summary(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return rfm.rfm_summary(rfm.outlet_rfm(e.sku_lines), e.sku_lines, e.national_net())


def lapsed_worklist(spark: SparkSession, root: str) -> DataFrame:
    return rfm.lapsed_worklist(outlet_rfm(spark, root))


# Distributors ---------------------------------------------------------------

def distributor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return distributors.distributor_scorecard(_e(spark, root).sku_lines)


def distributor_summary(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return distributors.distributor_summary(e.sku_lines, e.national_net())


def distributor_concentration(spark: SparkSession, root: str) -> DataFrame:
    return distributors.distributor_concentration(distributor_scorecard(spark, root))


def reorder_frequency(spark: SparkSession, root: str) -> DataFrame:
    return distributors.reorder_frequency(_e(spark, root).sku_lines)


def top_beats(spark: SparkSession, root: str) -> DataFrame:
    return distributors.top_beats(_e(spark, root).sku_lines)


def sku_velocity(spark: SparkSession, root: str) -> DataFrame:
    return distributors.sku_velocity(_e(spark, root).sku_lines)


# Month by month -------------------------------------------------------------

def zone_month_trend(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return monthly.zone_month_trend(e.visits, e.scoped_productivity, e.periods)


def rep_month_scorecard(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return monthly.rep_month_scorecard(e.visits, e.scoped_productivity, e.periods)


def reason_trend(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return monthly.reason_trend(nosale.no_sale_visits(e.visits), e.periods)


def segment_moves(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return rfm.segment_moves(e.sku_lines, e.periods)


# Beats, shops and reps across exports ----------------------------------------

def beat_productivity(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return coverage.beat_productivity(_visits(e.scoped_lines, more=("beat",)), e.beats)


def rep_absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    return intervals.rep_absence_streaks(_visits(_e(spark, root).scoped_lines, more=("beat",)))


def reorder_survival(spark: SparkSession, root: str) -> DataFrame:
    return intervals.reorder_survival(_e(spark, root).sku_lines)


def similar_outlets(spark: SparkSession, root: str) -> DataFrame:
    return similar.similar_outlets(_e(spark, root).outlets)


def outlet_range_gaps(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return range_gaps.outlet_range_gaps(e.product_lines, e.outlets)


def match_shops_to_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Shop names of the visit-line export matched to outlet ids, written as a table."""
    e = _e(spark, root)
    return _written(matching.match_shops_to_outlets(e.sku_lines, e.outlets, e.order_lines), "shop_matches")


def rep_export_coverage(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return matching.rep_export_coverage(e.staff, e.visits, e.productivity, e.upc, e.sku_lines)


def distributor_at_visit(spark: SparkSession, root: str) -> DataFrame:
    e = _e(spark, root)
    return distributor_history.distributor_at_visit(_visits(e.scoped_lines, more=("beat",)), e.sku_lines, e.beats)


def order_value_spread(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of order value from summaries that are written as a table by month."""
    return summaries.order_value_spread(_written(summaries.order_value_summaries(_e(spark, root).visits), "order_values", "period"))


def outlet_retention(spark: SparkSession, root: str) -> DataFrame:
    """Outlets billed again, from summaries that are written as a table by month."""
    e = _e(spark, root)
    return summaries.outlet_retention(_written(summaries.billed_outlet_summaries(e.visits), "billed_outlets", "period"), e.periods)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(_e(spark, root).sku_lines)


def order_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Visits from July 2026 on, scored by a model of the earlier ones, which is stored for scoring later visits."""
    since = date(2026, 7, 1)
    visits = _written(_visits(_e(spark, root).scoped_lines, more=("beat",)), "visits")
    model = likelihood.learn_order_likelihood(visits, since)
    if model:
        model.save(posixpath.join(new_run_dir(spark, "order_likelihood"), "model"))
    return likelihood.score_visits(visits, model, since)


def audit_export_cells(spark: SparkSession, root: str) -> DataFrame:
    """Counts of unreadable number and date cells; the cells themselves are written as a table."""
    e = _e(spark, root)
    raw = {kind: e.raw_channel_summary if kind == "channel_summary" else e.raw(kind) for kind in cell_audit.AUDITED_CELLS}
    _written(cell_audit.unreadable_cells(raw), "unreadable_cells", "table_name")
    return cell_audit.audit_cells(raw)


# Approximate reach ----------------------------------------------------------

def approx_zone_month_reach(spark: SparkSession, root: str) -> DataFrame:
    return reach.approx_zone_month_reach(_e(spark, root).visits)


def approx_distributor_reach(spark: SparkSession, root: str) -> DataFrame:
    return reach.approx_distributor_reach(_e(spark, root).sku_lines)


# Streaming ------------------------------------------------------------------
#
# Each run streams the export files of ``root`` (all available now) through a
# fresh checkpoint under the shared work folder, then reads the current result.

def _stream_schema(spark: SparkSession, root: str, kind: str):
    return spark.read.parquet(export_path(root, kind)).schema


def stream_visits(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "stream_visits")
    folder, names = table_files(spark, export_path(root, "order_lines"))
    svisits.run_visits_stream(spark, folder, out, names, schema=_stream_schema(spark, root, "order_lines"))
    return svisits.current_visits(spark, out)


def stream_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "stream_monthly_trend")
    folder, names = table_files(spark, export_path(root, "order_lines"))
    svisits.run_visits_stream(spark, folder, out, names, schema=_stream_schema(spark, root, "order_lines"))
    e = _e(spark, root)
    return svisits.current_trend(spark, out, e.scoped_productivity, e.periods)


def stream_export_overlap(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "stream_export_overlap")
    folder, names = table_files(spark, export_path(root, "order_lines"))
    soverlap.run_overlap_stream(spark, folder, out, names, schema=_stream_schema(spark, root, "order_lines"))
    return soverlap.current_overlap(spark, out)


def stream_outlet_rfm(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "stream_outlet_rfm")
    folder, names = table_files(spark, export_path(root, "sku_lines"))
    schema = _stream_schema(spark, root, "sku_lines")
    srfm.run_rfm_stream(spark, folder, out, names, schema=schema)
    return srfm.current_outlet_rfm(spark, out, schema=schema)


def stream_idle_reps(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "stream_idle_reps")
    folder, names = table_files(spark, export_path(root, "order_lines"))
    sidle.run_idle_stream(spark, folder, out, names, schema=_stream_schema(spark, root, "order_lines"))
    return sidle.current_alerts(spark, out)


# Whole refresh, enrichment, sinks ------------------------------------------

def full_refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole refresh into a fresh folder; returns the manifest of reports written."""
    return full_refresh(spark, root, new_run_dir(spark, "full_refresh"))


def enrich_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the core result, then the blocks of the optional exports beside it.

    Returns block, report, rows and whether the report was added; the core result stays as written.
    """
    run = new_run_dir(spark, "enrich")
    e = materialise(Exports(spark, root), run)
    base = core_reports(e)
    core = write_document(spark, base, posixpath.join(run, "core"), ONE_ROW_REPORTS, GROWING_REPORTS)
    more = {name: block for name, block in _enrich(base, e).items() if name not in base}
    added = write_document(spark, more, posixpath.join(run, "added"), ONE_ROW_REPORTS, GROWING_REPORTS)
    return core.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True))).drop("stored")


def publish_report_json(spark: SparkSession, root: str) -> DataFrame:
    """Write every block as one JSON document and read it back (one row, one string)."""
    run = new_run_dir(spark, "publish")
    e = materialise(Exports(spark, root), run)
    out = posixpath.join(run, "document")
    write_document(spark, _enrich(core_reports(e), e), out, ONE_ROW_REPORTS, GROWING_REPORTS)
    return read_document(spark, out)


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's call list: at-risk shops, highest former value first, capped at the page size."""
    worklist = rfm.lapsed_worklist(rfm.outlet_rfm(_e(spark, root).sku_lines))
    return _filter(worklist, equals={"segment": "At risk"}, sort=[("net_rounded", False), ("shop", True)], limit=500)


def export_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the whole churned-shop list as CSV and read the written files back."""
    worklist = rfm.lapsed_worklist(rfm.outlet_rfm(_e(spark, root).sku_lines))
    churned = _filter(worklist, equals={"segment": "Churned"})
    out = new_run_dir(spark, "export_csv")
    export_csv(churned, out, order=[F.col("rank")])
    return read_csv_export(spark, out, schema=churned.schema)
