"""Every query with an expected-result SQL statement returns exactly that statement's rows."""

from __future__ import annotations

import os

import pytest

from adshard.plans import maintenance, quality, reports, restatement, suggestions
from oracle import assert_same

PAIRS = [
    (reports, "daily_site_totals"), (reports, "campaign_daily_kpis"), (reports, "brand_spend_share_monthly"),
    (reports, "keyword_performance_by_category"), (reports, "top_keywords_by_spend_per_category"),
    (reports, "late_arrivals_by_day"), (reports, "backfill_coverage_by_site_day"), (reports, "campaign_lifetime"),
    (reports, "weekly_spend_change"), (reports, "rolling_7day_ctr_per_campaign"),
    (reports, "spend_anomalies_per_campaign"), (reports, "ad_type_mix_by_site_month"),
    (reports, "brand_site_month_rollup"), (reports, "new_products_first_seen"), (reports, "campaign_site_overlap"),
    (reports, "missing_days_per_site"), (reports, "campaign_list_per_day"), (reports, "day_shard_labels"),
    (quality, "ad_rows_in_date_range"), (quality, "keyword_category_max"), (quality, "listed_campaign_days"),
    (quality, "campaign_rows_in_list"), (quality, "brand_lookup_per_row"), (quality, "unmapped_products"),
    (quality, "brand_mapping_conflicts"), (quality, "keyword_mapping_conflicts"), (quality, "unmapped_keywords"),
    (quality, "duplicate_fact_rows"), (quality, "dedupe_fact_latest_load"),
    (quality, "report_table_reconciliation"), (quality, "delete_impact_preview"), (quality, "delete_list_audit"),
    (quality, "keyword_category_tree_counts"), (quality, "overlapping_report_deliveries"),
    (quality, "report_distinct_days"), (quality, "parse_report_days"), (quality, "validate_product_sheet"),
    (maintenance, "backfill_brand_names"), (maintenance, "backfill_wmp_ad_type"),
    (maintenance, "backfill_keyword_categories"), (maintenance, "delete_site_days"),
    (maintenance, "delete_listed_campaigns"), (maintenance, "mutation_affected_counts"),
    (maintenance, "spend_by_site_category_after_backfill"), (maintenance, "spend_by_brand_after_backfill"),
    (maintenance, "append_product_mappings"), (maintenance, "brand_mapping_upsert"),
    (maintenance, "maintenance_run_all"), (reports, "competing_campaigns"),
    (restatement, "restate_brand_names"), (restatement, "build_dashboard_table"),
    (suggestions, "keywords_to_add_per_product"),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_query_matches_sql(spark, data_dir, module, name, folder):
    root = os.path.join(data_dir, folder)
    df = getattr(module, name)(spark, root)
    assert_same(df, root, getattr(module, name.upper() + "_SQL"))
