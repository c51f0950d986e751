"""The whole refresh: every export read, cleaned and scoped once, every report built, one document written.

The shared grains (visits, product lines, rep figures, de-duplicated visit lines, the long
UPC table) are written once as Parquet under the run folder and read back, so
the many reports over them neither recompute nor carry their lineage, and a
lost executor costs a re-read, not a recomputation from the raw exports.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators import (
    assortment, category, coverage, distributors, hierarchy, nosale, people, products, quality, rfm, trend,
)
from fieldlens.operators.visits import build_visits
from fieldlens.plans.exports import Exports
from fieldlens.sinks.document import write_document
from fieldlens.streaming.common import write_by

# Reports stored as a single object in the document.
ONE_ROW_REPORTS = {
    "headline_kpis", "people_status", "zero_sale_beats", "sku_liveness", "data_quality", "sku_concentration",
    "manager_coverage", "rfm_summary", "distributor_summary", "distributor_concentration", "reorder_frequency",
}

# Reports with a row per person, distributor or shop: written beside the document at any size.
GROWING_REPORTS = {
    "rep_scorecard", "rep_assortment", "rep_managers", "manager_scorecard", "manager_sku_width",
    "distributor_scorecard", "rfm_by_rep", "lapsed_worklist",
}

Blocks = dict[str, dict[str, DataFrame]]


def materialise(e: Exports, run_dir: str) -> Exports:
    """Write the shared grains under ``run_dir`` and serve them from there."""
    spark = e.spark
    e.__dict__["visits"] = build_visits(e.scoped_lines, whole=True)
    for name in ("visits", "product_lines"):
        path = posixpath.join(run_dir, "grains", name)
        write_by(getattr(e, name), path, "period")
        e.__dict__[name] = spark.read.parquet(path)
    for name, has in (("rep_figures", True), ("sku_lines", e.has("sku_lines")), ("upc", e.has("upc_report"))):
        if has:
            path = posixpath.join(run_dir, "grains", name)
            getattr(e, name).write.mode("errorifexists").parquet(path)
            e.__dict__[name] = spark.read.parquet(path)
    return e


def core_reports(e: Exports) -> Blocks:
    """The blocks built from the required exports."""
    v, pl, prod = e.visits, e.product_lines, e.scoped_productivity
    t = trend.monthly_trend(v, prod, e.periods)
    complete = trend.complete_months(t)
    no_sales = nosale.no_sale_visits(v)
    activity = coverage.outlet_activity(e.outlets, v)
    types = coverage.type_coverage(activity)
    zones = category.eligible_zones(e.outlets, e.scoped_lines)
    totals = category.category_totals(pl)
    matrix = category.category_zone_matrix(pl, zones)
    perf = products.product_performance(pl)
    return {
        "kpis": {
            "headline_kpis": trend.headline_kpis(v, prod, e.staff, e.outlets, e.beats),
            "monthly_trend": t,
            "headcount_arc": trend.headcount_arc(prod),
            "complete_months": complete,
            "kpi_deltas": trend.kpi_deltas(t, complete),
        },
        "people": {
            "people_breakdown": people.people_breakdown(e.staff),
            "people_status": people.people_status(e.staff),
            "joiners_by_month": people.joiners_by_month(e.staff),
            "idle_reps": people.idle_reps(e.staff, v),
        },
        "users": {"rep_scorecard": people.rep_scorecard(e.rep_figures)},
        "nosale": {
            "no_sale_by_category": nosale.no_sale_by_category(no_sales),
            "no_sale_by_zone": nosale.no_sale_by_zone(v),
            "conversion_by_outlet_type": nosale.conversion_by_outlet_type(v),
            "top_no_sale_reasons": nosale.top_no_sale_reasons(no_sales),
            "top_reasons_by_zone": nosale.top_reasons_by_zone(no_sales),
        },
        "outlets": {
            "outlet_mix": coverage.outlet_mix(e.outlets),
            "zone_coverage": coverage.zone_coverage(activity, v),
            "type_coverage": types,
            "zero_sale_beats": coverage.zero_sale_beats(e.beat_coverage),
        },
        "category": {
            "zone_totals": category.zone_totals(zones, pl),
            "category_totals": totals,
            "category_zone_matrix": matrix,
            "category_tail_rollup": category.category_tail_rollup(matrix, totals, pl, zones),
            "white_space": category.white_space(matrix, totals, pl),
            "category_by_outlet_type": category.category_by_outlet_type(pl, totals, types),
            "sku_liveness": products.sku_liveness(perf),
            "division_sales": products.division_sales(pl),
            "top_products": products.top_products(perf),
            "product_catalogue": products.product_catalogue(perf, products.product_category(pl)),
            "tail_products": products.tail_products(perf),
        },
        "quality": {
            "data_quality": quality.data_quality(e.outlets, pl, e.staff, no_sales, e.beat_coverage, e.channel_summary),
            "reconcile_totals": quality.reconcile_totals(e.order_lines, v, prod, pl, e.channel_summary),
        },
    }


def enrich_reports(blocks: Blocks, e: Exports) -> Blocks:
    """Add the assortment, manager, distributor and churn blocks the optional exports allow.

    Earlier blocks are kept as they are; the rep list gains its managers only
    through a new block, never by editing the existing one.
    """
    out = dict(blocks)
    if e.has("upc_report"):
        u = e.upc
        monthly = assortment.assortment_monthly(u, e.periods)
        full = assortment.assortment_full_months(monthly)
        managers = hierarchy.rep_managers(e.rep_figures, u)
        width = hierarchy.manager_sku_width(u)
        out["assortment"] = {
            "assortment_monthly": monthly,
            "assortment_full_months": full,
            "sku_distribution": assortment.sku_distribution(u, products.product_category(e.product_lines)),
            "sku_concentration": assortment.sku_concentration(u),
            "sku_movers": assortment.sku_movers(u, full),
            "rep_assortment": assortment.rep_assortment(u, full),
        }
        out["hierarchy"] = {
            "rep_managers": managers,
            "manager_scorecard": hierarchy.manager_scorecard(e.rep_figures, managers, width),
            "manager_coverage": hierarchy.manager_coverage(managers),
            "manager_sku_width": width,
        }
    if e.has("sku_lines"):
        s = e.sku_lines
        national = e.national_net()
        card = distributors.distributor_scorecard(s)
        out["distributors"] = {
            "distributor_scorecard": card,
            "distributor_summary": distributors.distributor_summary(s, national),
            "distributor_concentration": distributors.distributor_concentration(card),
            "reorder_frequency": distributors.reorder_frequency(s),
            "top_beats": distributors.top_beats(s),
            "sku_velocity": distributors.sku_velocity(s),
        }
        shops = rfm.outlet_rfm(s)
        out["rfm"] = {
            "rfm_segments": rfm.rfm_segments(shops),
            "rfm_by_rep": rfm.rfm_by_rep(shops),
            "rfm_summary": rfm.rfm_summary(shops, s, national),
            "lapsed_worklist": rfm.lapsed_worklist(shops),
        }
    return out


def full_refresh(spark: SparkSession, root: str, run_dir: str) -> DataFrame:
    """Read every export under ``root``, build all reports and write ``run_dir/document.json``.

    Returns the manifest: one row per report with its block, storage and rows.
    """
    e = materialise(Exports(spark, root), run_dir)
    blocks = enrich_reports(core_reports(e), e)
    return write_document(spark, blocks, posixpath.join(run_dir, "document"), ONE_ROW_REPORTS, GROWING_REPORTS)
