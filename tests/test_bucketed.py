"""Code tables bucketed by interface and item: the same newest rows, found without a shuffle."""

import uuid

import pytest

import compare
from codesync.plans import detect as D
from codesync.plans import reference_sql as sql
from codesync.plans import reports
from codesync.plans.runset import RunSet
from codesync.sources.bucketed import save_bucketed_codes
from codesync.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_newest_codes_of_bucketed_tables_need_no_shuffle(spark, scratch, scale):
    root = compare.data_dir(scale)
    plain = Tables.at(spark, root, ["pmcodes", "labcodes"])
    database = f"codes_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
    bucketed = save_bucketed_codes(plain, database, 4)
    newest = reports.current_mappings(bucketed["pmcodes"], bucketed["labcodes"])
    assert compare.diff(newest, compare.duck(root), sql.CURRENT_MAPPINGS) is None
    assert "Exchange" not in _plan(newest)
    assert "Exchange" in _plan(reports.current_mappings(plain["pmcodes"], plain["labcodes"]))

    runs = RunSet(((3, 1, None, None), (5, 1, None, None)))
    for find, name in ((D.current_pm_mappings, "pmcodes"), (D.current_lab_codes, "labcodes")):
        got, want = (find(t[name], runs, "D") for t in (bucketed, plain))
        assert "Exchange" not in _plan(got)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    with pytest.raises(Exception, match="already exists"):
        save_bucketed_codes(plain, database, 4)
