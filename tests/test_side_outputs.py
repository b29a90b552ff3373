"""Tables that jobs write beside their result, read back from their folders."""

import json

from recordqa.plans.ingest import invalid_lines_job
from recordqa.plans.languages import language_report
from recordqa.plans.scores import completeness_legacy_report_job
from recordqa.plans.vocabulary import vocabulary_entities_job, vocabulary_providers_job


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rejected_lines_are_quarantined(spark, small, tmp_path):
    found = invalid_lines_job(spark, small, str(tmp_path))
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{small}/record_lines.parquet").collect()}

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    wanted = {i: "malformed" if t.strip(" \t\r\n") else "blank" for i, t in lines.items() if not is_object(t)}
    stored = spark.read.parquet(f"{tmp_path}/rejected")
    assert wanted and {r.line_id: r.reason for r in stored.collect()} == wanted and rows(found) == rows(stored)


def test_vocabulary_lists(spark, small, tmp_path):
    out = str(tmp_path / "providers")
    counts = {(r.type, r.vocabulary): r.providers for r in vocabulary_providers_job(spark, small, out).collect()}
    triples = rows(spark.read.parquet(f"{out}/provider_triples"))
    assert len(triples) == len(set(triples)) == sum(counts.values())
    assert all(n == sum(t[:2] == key for t in triples) for key, n in counts.items())

    out = str(tmp_path / "entities")
    entities = rows(vocabulary_entities_job(spark, small, out))
    assert len(entities) == len(set(map(repr, entities)))
    assert rows(spark.read.parquet(f"{out}/entities_without_cardinality")) == sorted((e[:3] for e in entities), key=repr)
    assert rows(spark.read.parquet(f"{out}/entities_without_id")) == sorted((e[:2] + e[3:] for e in entities), key=repr)


def test_completeness_features_with_and_without_record_id(spark, small, tmp_path):
    completeness_legacy_report_job(spark, small, str(tmp_path))
    full = spark.read.parquet(f"{tmp_path}/record_features")
    bare = spark.read.parquet(f"{tmp_path}/features")
    assert full.columns == ["record_id", *bare.columns] and len(full.columns) == 3 + 10 + 125 + 125 + 3
    assert rows(full.drop("record_id")) == rows(bare)


def test_language_documents_are_plain_json(spark, small, tmp_path):
    groups = language_report(spark, small, str(tmp_path)).select("facet", "group_id").distinct().count()
    documents = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/by_group").collect()]
    assert len(documents) == groups and not any("json" in d for d in documents)
