"""Physical plans stay in the JVM, avoid pairwise products and push filters to scans."""

from __future__ import annotations

import pytest

from impactlens.plans import activity, analysis, extract, quality
from impactlens.sources import tables

LAZY_JOBS = [
    analysis.release_comparison, analysis.release_comparison_sum, analysis.reply_release_comparison,
    analysis.monthly_activity, analysis.monthly_samples, analysis.release_month_totals,
    analysis.previous_month_totals_own, analysis.previous_month_totals_pooled, analysis.contingency_table,
    analysis.mann_whitney_monthly, analysis.mann_whitney_two_sided, analysis.mann_whitney_monthly_comment_sum,
    analysis.join_release_month, analysis.join_previous_month, analysis.score_release_comparison,
    activity.distinct_authors_before_after, activity.new_commenters_by_month, activity.release_author_retention,
    activity.shared_author_spillover,
    activity.approx_distinct_authors_monthly, activity.monthly_growth_rates, activity.replies_per_post_monthly,
    activity.trend_counterfactual, activity.interrupted_time_series, activity.activity_changepoint,
    activity.daily_activity_around_release, activity.release_week_activity, activity.daily_window_u_test,
    activity.top_posts_release_month,
    activity.approx_num_comments_quantiles, activity.approx_top_threads, activity.sampled_release_comparison,
    quality.validate_releases, quality.duplicate_versions, quality.late_rows_by_month, quality.orphan_replies,
    quality.reply_count_reconciliation, quality.entity_name_mismatches,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_pairwise_products(spark, data_dir, job):
    plan = physical(job(spark, f"{data_dir}/sf0.01"))
    assert not [node for node in FORBIDDEN if node in plan]


def test_flagship_reads_four_columns_and_broadcasts_calendar(spark, data_dir):
    df = analysis.release_comparison(spark, f"{data_dir}/sf0.01")
    df.collect()
    plan = physical(df)
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<num_comments:bigint,subreddit:string,year:int,month:int>" in plan


def test_extract_pushes_period_and_semi_joins_names(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    names = extract.calendar_names(tables.releases(spark, root))
    kept = extract.keep_rows(tables.posts(spark, root), names, extract.period_filter([2016], 2019, [3, 4, 9, 10]))
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "In(month, [10,3,4,9])" in plan and "GreaterThanOrEqual(year,2019)" in plan
    assert "LeftSemi" in plan and "Broadcast" in plan
