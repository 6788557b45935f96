"""Jobs without reference SQL, checked against plain compositions of jobs that have it."""

import datetime as dt

import pytest

import builders
import compare
from codesync.sources import schemas as S


def _queue(spark, t):
    return sorted(spark.read.schema(S.QUEUE).parquet(*t.paths()["interfacemappinglog"]).collect())


def test_approximate_providers_within_five_percent(spark):
    from codesync import jobs

    for scale in ("sf0.01", "odd"):
        root = compare.data_dir(scale)
        con = compare.duck(root)
        exact = dict(con.execute("""
            SELECT facilityid, count(DISTINCT doctorid) FROM enc
            WHERE enctype = 1 AND deleteflag = 0 AND status IS NOT NULL AND lower(rtrim(status, ' ')) <> 'canc'
              AND CAST(date AS DATE) BETWEEN DATE '2026-05-15' AND DATE '2026-07-15' AND facilityid IS NOT NULL
            GROUP BY facilityid""").fetchall())
        got = {r.facilityid: r.providers for r in jobs.approx_active_providers_per_facility(spark, root).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
