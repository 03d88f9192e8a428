"""Physical-plan properties: no Python in the data path, pruned scans, map-side dedup."""

import pytest

from botsift.plans import posts, profiles, scores, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    (posts, "class_distribution"), (posts, "account_post_summary"), (posts, "hot_accounts"),
    (text, "top_terms_by_class"), (text, "repeated_texts"), (text, "tfidf"), (text, "vocabulary_fit"),
    (profiles, "engagement_by_class"), (scores, "run_evaluation_report"), (scores, "threshold_sweep"),
]


@pytest.mark.parametrize("module,name", REPORTS)
def test_no_python_in_plan(spark, data_root, module, name):
    plan = plan_of(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(posts.hot_accounts(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("text" not in line and "label" not in line for line in scan)


def test_dedup_is_cut_before_the_shuffle(spark, data_root):
    plan = plan_of(posts.latest_tweets(spark, f"{data_root}/sf0.001"))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(tweet_id" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])


def test_label_filter_reaches_profile_scan(spark, data_root):
    plan = plan_of(profiles.creation_weekday(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [In(label, [0,1])" in plan or "label#" in plan and "IN (0,1)" in plan
