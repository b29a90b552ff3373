"""Two versions of a corpus, against a plain comparison of all lines."""

import os
from collections import defaultdict
from datetime import datetime

import pytest

from conftest import data_dir
from recordqa.plans.ingest import record_dimensions_job
from recordqa.plans.scores import completeness_scores_job
from recordqa.plans.versions import record_changes, version_comparison

OLD, NEW = "2026-01-01 00:00", "2027-01-01 00:00"


@pytest.mark.parametrize("folder", ["odd"])
def test_comparison(spark, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip("folder not given")
    base = data_dir(folder)
    lines = {r.line_id: r for r in spark.read.parquet(os.path.join(base, "record_lines.parquet")).collect()}
    places = {r.line_id: (r.record_id, r.dataset_code) for r in record_dimensions_job(spark, base).collect()}
    totals = {r.line_id: r.score for r in completeness_scores_job(spark, base).where("category = 'total'").collect()}

    def at(time):
        best = {}
        for id_, (record, _) in places.items():
            when = lines[id_].loaded_at
            key = (when is not None, when, id_)
            if record is not None and (when is None or when < datetime.fromisoformat(time)) and (record not in best or key > best[record]):
                best[record] = key
        return {record: key[2] for record, key in best.items()}

    old, new = at(OLD), at(NEW)
    expected = defaultdict(lambda: [set(), set(), 0])
    for side, version in enumerate((old, new)):
        for record, id_ in version.items():
            expected[places[id_][1]][side].add(record)
    found = {r.dataset_code: r for r in version_comparison(spark, base, OLD, NEW).collect()}
    assert found.keys() == expected.keys() and sum(r.changed for r in found.values()) > 0
    for code, row in found.items():
        before, after, _ = expected[code]
        changed = sum(lines[old[r]].line != lines[new[r]].line for r in before & after)
        assert (row.old_records, row.new_records, row.added, row.removed, row.changed) == (
            len(before), len(after), len(after - before), len(before - after), changed)
        for mean, version, records in ((row.old_completeness, old, before), (row.new_completeness, new, after)):
            assert (mean is None) == (not records)
            assert not records or abs(mean - sum(totals[version[r]] for r in records) / len(records)) < 1e-9


def test_ties_null_times_and_moves(spark):
    a, b, c = datetime(2025, 1, 1), datetime(2026, 1, 1), datetime(2026, 5, 1)
    rows = [("null first", 1, None, 1, "x", 5), ("null first", 2, a, 1, "y", 6), ("tie", 3, c, 1, "x", 5), ("tie", 4, c, 1, "z", 7),
            ("boundary", 5, b, 2, "x", 5), ("moved", 6, a, 2, "x", 5), ("moved", 7, c, 0, "x", 5), ("same", 8, a, 2, "x", 5),
            ("same", 9, c, 2, "x", 5), (None, 10, a, 2, "x", 5), ("later", 11, datetime(2028, 1, 1), 2, "x", 5)]
    df = spark.createDataFrame(rows, "record_id string, line_id long, loaded_at timestamp_ntz, dataset_code int, digest string, filled int")
    found = sorted(map(str, record_changes(df, OLD, NEW).select("record_id", "dataset_code", "change", "new_filled").toJSON().collect()))
    assert found == sorted([
        '{"record_id":"null first","dataset_code":1,"new_filled":6}', '{"record_id":"tie","dataset_code":1,"change":"added","new_filled":7}',
        '{"record_id":"boundary","dataset_code":2,"change":"added","new_filled":5}', '{"record_id":"moved","dataset_code":2,"change":"removed"}',
        '{"record_id":"moved","dataset_code":0,"change":"added","new_filled":5}', '{"record_id":"same","dataset_code":2,"new_filled":5}'])
