"""Physical plans: lookups broadcast, filters reach the scan, Python only where needed."""

import os

import pytest

from mediaspend.plans import campaigns, delivery, exports, search_video


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_is_broadcast_and_columns_pruned(spark, data_root, capsys):
    plan = _plan(delivery.weekly_delivery_totals(spark, os.path.join(data_root, "sf0.01")), capsys)
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<advertiser_id:bigint,report_date:date,product:string,cost:decimal(18,2),impressions:bigint>" in plan


def test_flagship_reads_delivery_once(spark, data_root, capsys):
    d = os.path.join(data_root, "sf0.01")
    plan = _plan(search_video.build_search_video_table(*search_video._inputs(spark, d)), capsys)
    full_scans = [line for line in plan.splitlines()
                  if line.startswith("ReadSchema: struct<advertiser_id:bigint,report_date:date")]
    assert len(full_scans) == 1


@pytest.mark.parametrize("job", [
    delivery.classify_delivery, delivery.unclassified_products, delivery.weekly_delivery_totals,
    delivery.delivery_daily_media_totals, delivery.yearly_media_cost_summary,
    delivery.media_type_weekly_allocation, delivery.late_arrival_report,
    delivery.delivery_duplicate_rows, delivery.export_file_summary, delivery.feed_overlap,
    search_video.search_spend_weekly, search_video.search_video_table_legacy,
    search_video.search_spend_reconciliation, search_video.trend_gaps, search_video.spine_coverage,
    search_video.trend_neutral_sensitivity, search_video.search_video_table_parity,
    campaigns.campaign_iso_weekly_spend, campaigns.campaign_category_table,
    campaigns.campaign_spend_reconciliation, campaigns.booking_reentries,
    
    
    exports.export_line_quarantine, exports.export_file_layouts,
])
def test_no_python_and_no_single_partition(spark, data_root, capsys, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")), capsys)
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_campaign_days_are_summed_before_the_shuffle(spark, data_root, capsys):
    plan = _plan(campaigns.campaign_iso_weekly_spend(spark, os.path.join(data_root, "sf0.01")), capsys)
    head = plan.split("\n\n")[0]
    assert head.index("Exchange") < head.index("Generate")


def test_sensitivity_reads_the_interest_table_once(spark, data_root, capsys):
    plan = _plan(search_video.trend_neutral_sensitivity(spark, os.path.join(data_root, "sf0.01")), capsys)
    scans = [line for line in plan.splitlines()
             if line.startswith("ReadSchema: struct<advertiser_id:bigint,week_start:date,interest:string>")]
    assert len(scans) == 1
