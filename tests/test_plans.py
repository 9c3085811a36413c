"""Plan shape: no Python in the hot path, one scan for the unpivot, pruned and pushed-down scans."""

import re

import pytest

from starmart import jobs
from starmart.plans import facts
from starmart.sources.tables import Tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["load_fact_incident", "load_fact_vital", "merge_incident_exports",
                                  "ingest_incident_exports", "qa_flag_summary", "vital_trends"])
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_vital_unpivot_scans_staging_once(spark, sf001):
    text = jobs.load_fact_vital(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("pcr_vitals.parquet") <= 1 or text.count("Relation") <= 2


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.qa_null_versions(spark, sf001)
    df.collect()
    text = plan(df)
    assert "shift" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["load_fact_vital", "merge_vital_exports"])
def test_vital_rows_are_shuffled_and_sorted_while_wide(spark, sf001, name):
    above, unpivot, _ = plan(getattr(jobs, name)(spark, sf001)).partition("Generate")
    assert unpivot and "Exchange hashpartitioning" not in above and "Sort" not in above


@pytest.mark.parametrize("name", ["vital_trends", "first_vitals_per_report", "report_field_changes"])
def test_series_of_a_report_are_not_shuffled_row_by_row(spark, sf001, name):
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan(getattr(jobs, name)(spark, sf001)))
    moved = [k for k in keys if "pcr_number" in k]
    assert moved and not any("vital_type_code" in k or "column_name" in k for k in moved)


def test_handoff_vitals_are_joined_and_shuffled_while_wide(spark, sf001):
    above, unpivot, _ = plan(jobs.vitals_at_handoff(spark, sf001)).partition("Generate")
    assert unpivot and "Exchange hashpartitioning" not in above and "SortMergeJoin" not in above


def test_quality_summary_shares_the_latest_versions(spark, sf001):
    df = jobs.qa_flag_summary(spark, sf001)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert not re.search(r"Exchange hashpartitioning\([^)]*vital_taken_time", final)


def test_versions_are_gathered_in_small_parts_and_sorted_once(spark, sf001):
    above, gathered, below = plan(facts.incident_candidates(Tables(spark, sf001).pcr_incidents)).partition(
        "REPARTITION_BY_NUM")
    assert gathered and "Sort" in above and "Sort" not in below
    for load in (jobs.load_fact_vital, jobs.load_fact_procedure):
        assert "REPARTITION_BY_NUM" in plan(load(spark, sf001))
