"""Sinks read back exactly, and the streaming ingest survives a restart."""

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordqa.plans.multilinguality import feature_csv_roundtrip
from recordqa.operators.multilinguality import field_multilinguality
from recordqa.plans.corpus import Corpus
from recordqa.plans.scores import chunked_export_job, completeness_scores_job, group_folders_job, report_csv_job
from recordqa.plans.completeness import completeness_statistics
from recordqa.streaming import monitor
from recordqa.streaming.ingest import records_table, run_ingest
from recordqa.streaming.monitor import monitor_table, run_monitor


def test_report_csv_reads_back_in_order(spark, small):
    back = report_csv_job(spark, small, tempfile.mkdtemp(prefix="run-") + "/out")
    report = completeness_statistics(Corpus(spark, small))
    cols = ["facet", "group_id", "field", "count", "sum", "min", "max", "median"]
    assert sorted(back.select(*cols).collect()) == sorted(report.select(*cols).collect())
    nos = [r.line_no for r in back.orderBy("line_no").collect()]
    assert nos == list(range(1, len(nos) + 1))
    keys = [(r.facet, r.group_id) for r in back.orderBy("line_no").collect()]
    assert keys == sorted(keys)


def test_group_folders_hold_their_rows(spark, small):
    folders = group_folders_job(spark, small, tempfile.mkdtemp(prefix="run-") + "/out")
    report = completeness_statistics(Corpus(spark, small))
    expected = {(r.facet, r.group_id): r["count"] for r in
                report.groupBy("facet", "group_id").count().collect()}
    assert {(r.facet, r.group_id): r.rows for r in folders.collect()} == expected


def test_chunks_are_bounded(spark, small):
    files = chunked_export_job(spark, small, rows_per_file=7, out=tempfile.mkdtemp(prefix="run-") + "/out")
    rows = [r.rows for r in files.collect()]
    assert max(rows) <= 7 and sum(rows) == Corpus(spark, small).records.count()


def test_feature_csv_roundtrip_is_exact(spark, small):
    back = feature_csv_roundtrip(spark, small, tempfile.mkdtemp(prefix="run-"))
    fm = field_multilinguality(Corpus(spark, small).records)
    expected = fm.select("line_id", F.inline(F.array(*[
        F.struct(F.concat_ws("/", "side", "field", F.lit(m)).alias("column"),
                 F.col(m).cast("double").alias("value")) for m in ["tagged", "languages", "per_language"]])))
    assert sorted(back.collect()) == sorted(expected.collect())


def _write_batches(spark, small, folder, parts):
    lines = spark.read.parquet(os.path.join(small, "record_lines.parquet"))
    # arrival order differs from line order: batches are taken by a hash of the id
    for k in range(parts):
        (lines.filter(F.abs(F.hash("line_id")) % parts == k).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part={k}")))


def test_ingest_restart_equals_one_run(spark, small):
    landing = tempfile.mkdtemp(prefix="run-")
    _write_batches(spark, small, landing, 3)
    one = tempfile.mkdtemp(prefix="run-")
    run_ingest(spark, os.path.join(landing, "part=*"), one)
    two = tempfile.mkdtemp(prefix="run-")
    run_ingest(spark, os.path.join(landing, "part=0"), two)   # stop after the first files ...
    run_ingest(spark, os.path.join(landing, "part=0"), two)   # ... a restart with nothing new ...
    once = sorted(records_table(spark, one).collect())
    partial = records_table(spark, two).count()
    assert 0 < partial < len(once)
    # ... then all files: the checkpoint skips the ones already read
    run_ingest(spark, os.path.join(landing, "part=*"), two)
    assert sorted(records_table(spark, two).collect()) == once
    rejected = spark.read.parquet(os.path.join(two, "rejected"))
    assert rejected.count() == rejected.select("line_id").distinct().count()
    # latest version: null loaded_at counts as earliest, ties go to the larger line_id
    lines = spark.read.parquet(os.path.join(small, "record_lines.parquet")).collect()
    from reference_model import parse
    best = {}
    for r in lines:
        obj = parse(r.line)
        ident = obj.get("identifier") if obj else None
        if not isinstance(ident, str):
            continue
        rid = ident[1:] if ident.startswith("/") else ident
        key = (r.loaded_at is not None, r.loaded_at, r.line_id)
        if rid not in best or key > best[rid][0]:
            best[rid] = (key, r.line_id)
    assert {r.record_id: r.line_id for r in once} == {k: v[1] for k, v in best.items()}
    assert all(r.loaded_at == next(x.loaded_at for x in lines if x.line_id == r.line_id) for r in once)


def test_monitor_restart_equals_one_run(spark, small):
    landing = tempfile.mkdtemp(prefix="run-")
    _write_batches(spark, small, landing, 3)
    one, two = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    run_monitor(spark, os.path.join(landing, "part=*"), one)
    run_monitor(spark, os.path.join(landing, "part=1"), two)
    # a batch that had finished its write, but not its checkpoint, runs again after a restart
    late = monitor.daily_figures(spark.read.parquet(os.path.join(landing, "part=0")))
    monitor._figures(spark, two).merge(late, 1, monitor._added)
    run_monitor(spark, os.path.join(landing, "part=*"), two, files_per_trigger=1)
    once = sorted(monitor_table(spark, one).collect(), key=str)
    assert sorted(monitor_table(spark, two).collect(), key=str) == once

    from reference_model import parse
    expected = defaultdict(lambda: [0, 0])
    for r in spark.read.parquet(os.path.join(small, "record_lines.parquet")).collect():
        figures = expected[r.file.split("/")[0], r.loaded_at and r.loaded_at.date()]
        figures[0] += 1
        figures[1] += parse(r.line) is None
    assert {(r.dataset, r.day): [r.lines, r.rejected] for r in once} == expected
    totals = {r.line_id: r.score for r in completeness_scores_job(spark, small).where("category = 'total'").collect()}
    valid = sum((r.lines - r.rejected) * (r.completeness or 0) for r in once)
    assert abs(valid - sum(totals.values())) < 1e-9
    assert all((r.completeness is None) == (r.lines == r.rejected) for r in once)
