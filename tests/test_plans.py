"""Physical plan checks: no Python in the hot path, filters reach the encounter scan, big inputs stay partitioned."""

import compare
from codesync import jobs


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_plans_have_no_python_udfs(spark):
    root = compare.data_dir("sf0.001")
    for fn in (jobs.pm_change_rows, jobs.lab_change_rows, jobs.all_interfaces_change_preview, jobs.current_mappings,
               jobs.encounter_activity_by_run, jobs.orphan_encounters, jobs.load_blockers):
        text = plan(fn(spark, root))
        assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEvalPython" not in text, fn.__name__


def test_window_bounds_reach_the_encounter_scan(spark):
    root = compare.data_dir("sf0.001")
    text = plan(jobs.encounter_activity(spark, root))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "PushedFilters" in scan and "GreaterThanOrEqual(date" in scan and "LessThan(date" in scan
    assert "ReadSchema: struct<doctorid:bigint,facilityid:bigint,date:timestamp_ntz,enctype:int,deleteflag:int,status:string>" in scan


def test_code_scans_are_pruned_to_selected_interfaces(spark):
    root = compare.data_dir("sf0.001")
    text = plan(jobs.pm_provider_status(spark, root))
    scan = [line for line in text.splitlines() if "pmcodes" in line and "Scan" in line][0]
    assert "In(pmid" in scan


def test_latest_version_is_an_aggregate_not_a_global_window(spark):
    root = compare.data_dir("sf0.001")
    text = plan(jobs.current_mappings(spark, root))
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text
    assert "Window [" not in text


def test_command_line_lists_runnable_jobs():
    from codesync.__main__ import available

    names = available()
    assert "load_all_interfaces" in names and "encounter_activity_stream" in names
    assert "validate_runs" not in names
