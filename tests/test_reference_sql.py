"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from recordqa.functions.reference_sql import reference_sql
from recordqa.plans.marc import marc_completeness_job
from recordqa.plans.store import unresolved_references_job


def _duck(base, sql):
    con = duckdb.connect()
    for t in ["store_documents", "store_entities", "marc_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_unresolved_references(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(tuple(r) for r in unresolved_references_job(spark, base).collect())
    want = sorted(tuple(r) for r in _duck(base, reference_sql("unresolved_references")))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_marc_completeness(spark, folder, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.line_id: (r.record_id, round(r.completeness, 9), list(r.counts))
           for r in marc_completeness_job(spark, base, str(tmp_path)).collect()}
    want = {r[0]: (r[1], round(float(r[2]), 9), list(r[3]))
            for r in _duck(base, reference_sql("marc_completeness"))}
    assert got == want
