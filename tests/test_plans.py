"""Physical plan properties of the jobs that matter at scale."""

import os

import pytest

from strewnfield import jobs

CORE = [
    "count_by_year", "count_by_class", "avg_mass_by_year", "count_valid_heavy", "count_by_year_class",
    "avg_mass_by_fall_year", "avg_lat_by_year_class", "count_heavy_by_type_class", "class_counts_with_total",
    "class_share", "avg_mass_by_class_year", "peak_year_by_class",
]


def plan_of(df) -> str:
    """The final adaptive plan, without the initial plan AQE also prints."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", CORE)
def test_core_questions_stay_in_the_jvm_and_split_once_per_branch(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The field split runs once per branch that reads lines, never again in a filter.
    branches = plan.count("FileScan parquet") + plan.count("ReusedExchange")
    assert 1 <= plan.count("regexp_extract_all") <= branches


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    df = jobs.heaviest_landings_by_class(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_the_needed_columns(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    files_plan = plan_of(jobs.late_export_files(spark, table_dir))
    assert "origin" not in files_plan.split("ReadSchema:")[1].split("\n")[0]
    lines_plan = plan_of(jobs.count_by_class(spark, table_dir))
    schema = lines_plan.split("ReadSchema:")[1].split("\n")[0]
    assert "line:string" in schema and "byte_offset" not in schema and "line_id" not in schema
