"""Line validation and the canonical record table."""

import json
import os

import pytest

from pyspark.sql import functions as F

from conftest import lines_frame
from recordqa.operators.normalize import normalize
from recordqa.operators.paths import convert_dialect
from recordqa.plans.corpus import Corpus
from recordqa.sources.lines import split_invalid
from reference_model import normalize as model_normalize, parse

# An invented record in the bean dialect (all names and ids are made up for the test).
BEAN_RECORD = {
    "identifier": "/7/a1", "sets": ["7_maps"],
    "aggregations": [{"about": "/agg/a1", "edmDataProvider": ["Town Archive"],
                      "edmProvider": ["Map Hub"], "webResources": [{"about": "http://img.example.org/1"}]}],
    "aggregatorAggregation": {"about": "/eagg/a1", "edmCountry": ["Ruritania"], "edmLanguage": ["en"]},
    "proxies": [
        {"about": "/p/a1", "aggregatorProxy": False, "edmType": "IMAGE",
         "dcTitle": [{"@lang": "en", "#value": "Harbour"}, {"@lang": "en", "#value": "Port"},
                     {"@lang": "de", "#value": "Hafen"}, "Sheet 4"],
         "dcCreator": ["http://people.example.org/1"]},
        {"about": "/e/a1", "aggregatorProxy": True, "dctermsSpatial": ["http://places.example.org/2"]}],
    "agents": [{"about": "http://people.example.org/1", "skosPrefLabel": ["A. Mapper"]}],
    "places": [{"about": "http://places.example.org/2", "dctermsIsPartOf": ["http://places.example.org/3"]},
               {"about": "http://places.example.org/3"}],
    "timespans": [{"about": "#period-9"}],
}

# The same record in the prefixed dialect.
PREFIXED_RECORD = {
    "identifier": "7/a1", "sets": ["7_maps"],
    "ore:Aggregation": [{"@about": "/agg/a1", "edm:dataProvider": ["Town Archive"],
                         "edm:provider": ["Map Hub"]}],
    "edm:WebResource": [{"@about": "http://img.example.org/1"}],
    "edm:AggregatorAggregation": [{"@about": "/eagg/a1", "edm:country": ["Ruritania"],
                                   "edm:language": ["en"]}],
    "ore:Proxy": [
        {"@about": "/p/a1", "edm:aggregatorProxy": ["false"], "edm:type": ["IMAGE"],
         "dc:title": [{"@lang": "en", "#value": "Harbour"}, {"@lang": "en", "#value": "Port"},
                      {"@lang": "de", "#value": "Hafen"}, "Sheet 4"],
         "dc:creator": [{"@resource": "http://people.example.org/1"}]},
        {"@about": "/e/a1", "edm:aggregatorProxy": ["true"],
         "dcterms:spatial": [{"@resource": "http://places.example.org/2"}]}],
    "edm:Agent": [{"@about": "http://people.example.org/1", "skos:prefLabel": ["A. Mapper"]}],
    "edm:Place": [{"@about": "http://places.example.org/2",
                   "dcterms:isPartOf": [{"@resource": "http://places.example.org/3"}]},
                  {"@about": "http://places.example.org/3"}],
    "edm:TimeSpan": [{"@about": "#period-9"}],
}


def _records(spark, texts):
    valid, _ = split_invalid(lines_frame(spark, texts))
    return normalize(valid)


def _plain(entities):
    return [(e.type, e.pos, e.about, e.side,
             {k: [tuple(i) for i in v] for k, v in e.fields.items()}) for e in entities]


def test_invalid_lines_reasons(spark):
    # Made-up broken lines: cut, missing brace, repeated key, byte-order mark, non-objects.
    texts = ['{"identifier": "/1/a"}', ' {"identifier": "/1/b"}\n', "", "   ", "\t\r\n",
             '{"identifier": "/1/c"', '"identifier": "/1/d"}', '{"a": 1, "a": 2}',
             '﻿{"identifier": "/1/e"}', "null", "[1]", '"x"', "17",
             '{"a": {"b": 1, "b": 2}}']
    _, rejected = split_invalid(lines_frame(spark, texts))
    got = {r.line_id: r.reason for r in rejected.collect()}
    assert got == {3: "blank", 4: "blank", 5: "blank", 6: "malformed", 7: "malformed",
                   8: "malformed", 9: "malformed", 10: "malformed", 11: "malformed",
                   12: "malformed", 13: "malformed", 14: "malformed"}


def test_both_dialects_give_equal_entities(spark):
    rows = _records(spark, [json.dumps(BEAN_RECORD), json.dumps(PREFIXED_RECORD)]).orderBy("line_id").collect()
    assert [r.dialect for r in rows] == ["bean", "prefixed"]
    assert rows[0].record_id == rows[1].record_id == "7/a1"
    bean = sorted(_plain(rows[0].entities), key=lambda e: (e[0], e[1]))
    prefixed = sorted(_plain(rows[1].entities), key=lambda e: (e[0], e[1]))
    # the bean flag is a boolean and the type a bare string; both normalize alike
    assert bean == prefixed


def test_mixed_shapes_are_wrapped_and_flattened(spark):
    # Made-up odd shapes: a scalar, an object and a list inside a list.
    rec = {"identifier": "/1/x", "proxies": [{"about": "/p", "aggregatorProxy": False,
                                              "dcTitle": "bare", "dcSubject": ["a", [], ["b", "c"], None],
                                              "dcType": {"@lang": "fr", "#value": "v"}}]}
    row = _records(spark, [json.dumps(rec)]).collect()[0]
    fields = row.entities[0].fields
    assert [tuple(i) for i in fields["dc:title"]] == [("bare", None, None)]
    assert [tuple(i) for i in fields["dc:subject"]] == [("a", None, None), ("b", None, None), ("c", None, None)]
    assert [tuple(i) for i in fields["dc:type"]] == [("v", "fr", None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalization_matches_python_model(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    corpus = Corpus(spark, base)
    spark_rows = {r.line_id: r for r in corpus.records.collect()}
    model = {}
    for r in corpus.table("record_lines").collect():
        obj = parse(r.line)
        if obj is not None:
            model[r.line_id] = model_normalize(obj)
    assert set(spark_rows) == set(model)
    for line_id, (record_id, dialect, ents) in model.items():
        got = spark_rows[line_id]
        assert got.record_id == record_id and got.dialect == dialect
        assert _plain(got.entities) == [(e["type"], e["pos"], e["about"], e["side"], e["fields"])
                                        for e in ents], line_id


def test_rejects_and_records_partition_the_lines(spark, small):
    corpus = Corpus(spark, small)
    assert corpus.rejected.count() + corpus.records.count() == corpus.lines.count()
    assert corpus.records.filter(F.col("entities").isNull()).count() == 0


def test_converted_text_normalizes_to_the_same_entities(spark, small):
    from recordqa.plans.ingest import convert_dialect_job
    converted = convert_dialect_job(spark, small).collect()
    again = _records(spark, [r.json for r in converted])
    by_pos = {i + 1: r.line_id for i, r in enumerate(converted)}
    original = {r.line_id: r for r in Corpus(spark, small).records.collect()}
    for r in again.collect():
        src = original[by_pos[r.line_id]]
        assert r.dialect == "prefixed" and r.record_id == src.record_id
        key = lambda e: (e[0], e[1])
        assert sorted(_plain(r.entities), key=key) == sorted(_plain(src.entities), key=key)


def test_conversion_changes_only_names_and_links(spark):
    # made-up record with shapes that must survive
    bean = {"identifier": "//7/a", "extra": {"x": [1, None]}, "sets": ["s"], "places": [], "agents": None,
            "proxies": [{"about": "http://p", "edmType": "TEXT", "dcDate": 1900, "aggregatorProxy": True, "own": None,
                         "dcTitle": [["a", "http://b"], "http://c", {"@lang": "en", "#value": "d"}, []],
                         "dcType": "https://t", "dcSubject": ["one"], "dc:subject": "two"}],
            "aggregatorAggregation": {"about": "g", "edmCountry": ["x"]},
            "aggregations": [{"about": "a", "webResources": [{"about": "http://w", "dcRights": "r"}]}]}
    expected = {"identifier": "/7/a", "extra": {"x": [1, None]}, "sets": ["s"],
                "ore:Proxy": [{"@about": "http://p", "edm:type": "TEXT", "dc:date": 1900, "edm:aggregatorProxy": ["true"],
                               "own": None, "dc:title": [["a", {"@resource": "http://b"}], {"@resource": "http://c"},
                                                         {"@lang": "en", "#value": "d"}, []],
                               "dc:type": {"@resource": "https://t"}, "dc:subject": ["two", "one"]}],
                "edm:AggregatorAggregation": [{"@about": "g", "edm:country": ["x"]}],
                "ore:Aggregation": [{"@about": "a"}], "edm:WebResource": [{"@about": "http://w", "dc:rights": "r"}]}
    corpus = Corpus(spark, "", lines=lines_frame(spark, [json.dumps(bean)]))
    found = convert_dialect(corpus.valid).first()
    assert json.loads(found.json) == expected
