"""Every report against its check SQL, run by DuckDB over the same exports."""

import pytest

from fieldlens.plans import reports
from fieldlens.operators import assortment_sql
from fieldlens.operators import baskets_sql
from fieldlens.operators import category_sql
from fieldlens.operators import cell_audit_sql
from fieldlens.operators import coverage_sql
from fieldlens.operators import distributor_history_sql
from fieldlens.operators import intervals_sql
from fieldlens.sources import ingest_sql
from fieldlens.operators import nosale_sql
from fieldlens.operators import people_sql
from fieldlens.operators import quality_sql
from fieldlens.operators import rfm_sql
from fieldlens.operators import similar_outlets_sql
from fieldlens.operators import summaries_sql
from fieldlens.operators import trend_sql
from fieldlens.operators import visits_sql
from fieldlens.streaming import idle_sql
from tests.oracle import compare, data_dir

CASES = [
    ("assortment_full_months", reports.assortment_full_months, assortment_sql.ASSORTMENT_FULL_MONTHS_SQL),
    ("assortment_monthly", reports.assortment_monthly, assortment_sql.ASSORTMENT_MONTHLY_SQL),
    ("audit_export_cells", reports.audit_export_cells, cell_audit_sql.AUDIT_EXPORT_CELLS_SQL),
    ("build_product_lines", reports.build_product_lines, visits_sql.BUILD_PRODUCT_LINES_SQL),
    ("build_visits", reports.build_visits, visits_sql.BUILD_VISITS_SQL),
    ("category_by_outlet_type", reports.category_by_outlet_type, category_sql.CATEGORY_BY_OUTLET_TYPE_SQL),
    ("category_tail_rollup", reports.category_tail_rollup, category_sql.CATEGORY_TAIL_ROLLUP_SQL),
    ("category_totals", reports.category_totals, category_sql.CATEGORY_TOTALS_SQL),
    ("category_zone_matrix", reports.category_zone_matrix, category_sql.CATEGORY_ZONE_MATRIX_SQL),
    ("complete_months", reports.complete_months, trend_sql.COMPLETE_MONTHS_SQL),
    ("conversion_by_outlet_type", reports.conversion_by_outlet_type, nosale_sql.CONVERSION_BY_OUTLET_TYPE_SQL),
    ("data_quality", reports.data_quality, quality_sql.DATA_QUALITY_SQL),
    ("distributor_at_visit", reports.distributor_at_visit, distributor_history_sql.DISTRIBUTOR_AT_VISIT_SQL),
    ("distributor_concentration", reports.distributor_concentration, rfm_sql.DISTRIBUTOR_CONCENTRATION_SQL),
    ("distributor_scorecard", reports.distributor_scorecard, rfm_sql.DISTRIBUTOR_SCORECARD_SQL),
    ("distributor_summary", reports.distributor_summary, rfm_sql.DISTRIBUTOR_SUMMARY_SQL),
    ("division_sales", reports.division_sales, category_sql.DIVISION_SALES_SQL),
    ("export_overlap", reports.export_overlap, visits_sql.EXPORT_OVERLAP_SQL),
    ("headcount_arc", reports.headcount_arc, trend_sql.HEADCOUNT_ARC_SQL),
    ("headline_kpis", reports.headline_kpis, trend_sql.HEADLINE_KPIS_SQL),
    ("idle_reps", reports.idle_reps, people_sql.IDLE_REPS_SQL),
    ("ingest_beat_coverage", reports.ingest_beat_coverage, ingest_sql.INGEST_BEAT_COVERAGE_SQL),
    ("ingest_beats", reports.ingest_beats, ingest_sql.INGEST_BEATS_SQL),
    ("ingest_order_lines", reports.ingest_order_lines, ingest_sql.INGEST_ORDER_LINES_SQL),
    ("ingest_outlets", reports.ingest_outlets, ingest_sql.INGEST_OUTLETS_SQL),
    ("ingest_productivity", reports.ingest_productivity, ingest_sql.INGEST_PRODUCTIVITY_SQL),
    ("ingest_sku_lines", reports.ingest_sku_lines, ingest_sql.INGEST_SKU_LINES_SQL),
    ("ingest_staff", reports.ingest_staff, ingest_sql.INGEST_STAFF_SQL),
    ("ingest_upc_report", reports.ingest_upc_report, ingest_sql.INGEST_UPC_REPORT_SQL),
    ("joiners_by_month", reports.joiners_by_month, people_sql.JOINERS_BY_MONTH_SQL),
    ("kpi_deltas", reports.kpi_deltas, trend_sql.KPI_DELTAS_SQL),
    ("lapsed_worklist", reports.lapsed_worklist, rfm_sql.LAPSED_WORKLIST_SQL),
    ("manager_coverage", reports.manager_coverage, assortment_sql.MANAGER_COVERAGE_SQL),
    ("manager_scorecard", reports.manager_scorecard, assortment_sql.MANAGER_SCORECARD_SQL),
    ("manager_sku_width", reports.manager_sku_width, assortment_sql.MANAGER_SKU_WIDTH_SQL),
    ("monthly_trend", reports.monthly_trend, trend_sql.MONTHLY_TREND_SQL),
    ("no_sale_by_category", reports.no_sale_by_category, nosale_sql.NO_SALE_BY_CATEGORY_SQL),
    ("no_sale_by_zone", reports.no_sale_by_zone, nosale_sql.NO_SALE_BY_ZONE_SQL),
    ("no_sale_visits", reports.no_sale_visits, nosale_sql.NO_SALE_VISITS_SQL),
    ("outlet_activity", reports.outlet_activity, coverage_sql.OUTLET_ACTIVITY_SQL),
    ("outlet_mix", reports.outlet_mix, coverage_sql.OUTLET_MIX_SQL),
    ("outlet_rfm", reports.outlet_rfm, rfm_sql.OUTLET_RFM_SQL),
    ("people_breakdown", reports.people_breakdown, people_sql.PEOPLE_BREAKDOWN_SQL),
    ("people_status", reports.people_status, people_sql.PEOPLE_STATUS_SQL),
    ("product_catalogue", reports.product_catalogue, category_sql.PRODUCT_CATALOGUE_SQL),
    ("product_category", reports.product_category, category_sql.PRODUCT_CATEGORY_SQL),
    ("product_performance", reports.product_performance, category_sql.PRODUCT_PERFORMANCE_SQL),
    ("products_bought_together", reports.products_bought_together, baskets_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("reconcile_totals", reports.reconcile_totals, quality_sql.RECONCILE_TOTALS_SQL),
    ("reorder_frequency", reports.reorder_frequency, rfm_sql.REORDER_FREQUENCY_SQL),
    ("outlet_retention", reports.outlet_retention, summaries_sql.OUTLET_RETENTION_SQL),
    ("reorder_survival", reports.reorder_survival, intervals_sql.REORDER_SURVIVAL_SQL),
    ("rep_absence_streaks", reports.rep_absence_streaks, intervals_sql.REP_ABSENCE_STREAKS_SQL),
    ("rep_assortment", reports.rep_assortment, assortment_sql.REP_ASSORTMENT_SQL),
    ("rep_managers", reports.rep_managers, assortment_sql.REP_MANAGERS_SQL),
    ("rep_scorecard", reports.rep_scorecard, people_sql.REP_SCORECARD_SQL),
    ("rfm_by_rep", reports.rfm_by_rep, rfm_sql.RFM_BY_REP_SQL),
    ("rfm_segments", reports.rfm_segments, rfm_sql.RFM_SEGMENTS_SQL),
    ("rfm_summary", reports.rfm_summary, rfm_sql.RFM_SUMMARY_SQL),
    ("similar_outlets", reports.similar_outlets, similar_outlets_sql.SIMILAR_OUTLETS_SQL),
    ("sku_concentration", reports.sku_concentration, assortment_sql.SKU_CONCENTRATION_SQL),
    ("sku_distribution", reports.sku_distribution, assortment_sql.SKU_DISTRIBUTION_SQL),
    ("sku_liveness", reports.sku_liveness, category_sql.SKU_LIVENESS_SQL),
    ("sku_movers", reports.sku_movers, assortment_sql.SKU_MOVERS_SQL),
    ("sku_velocity", reports.sku_velocity, rfm_sql.SKU_VELOCITY_SQL),
    ("stream_idle_reps", reports.stream_idle_reps, idle_sql.STREAM_IDLE_REPS_SQL),
    ("tail_products", reports.tail_products, category_sql.TAIL_PRODUCTS_SQL),
    ("top_beats", reports.top_beats, rfm_sql.TOP_BEATS_SQL),
    ("top_no_sale_reasons", reports.top_no_sale_reasons, nosale_sql.TOP_NO_SALE_REASONS_SQL),
    ("top_products", reports.top_products, category_sql.TOP_PRODUCTS_SQL),
    ("top_reasons_by_zone", reports.top_reasons_by_zone, nosale_sql.TOP_REASONS_BY_ZONE_SQL),
    ("type_coverage", reports.type_coverage, coverage_sql.TYPE_COVERAGE_SQL),
    ("white_space", reports.white_space, category_sql.WHITE_SPACE_SQL),
    ("zero_sale_beats", reports.zero_sale_beats, coverage_sql.ZERO_SALE_BEATS_SQL),
    ("zone_coverage", reports.zone_coverage, coverage_sql.ZONE_COVERAGE_SQL),
    ("zone_totals", reports.zone_totals, category_sql.ZONE_TOTALS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_check_sql(spark, dataset, name, report, sql):
    root = data_dir(dataset)
    problems = compare(report(spark, root), sql, root)
    assert not problems, f"{name} on {dataset}: {problems}"
