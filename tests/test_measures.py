"""Per-record measurements on an invented record with hand-worked answers."""

import json

import pytest

from conftest import lines_frame
from recordqa.operators.completeness import side_cardinality, problem_catalog, record_report
from recordqa.operators.entities import (VocabularyRules, classify_ids, disconnected_entities, entity_edges,
                                         unreachable_entities, with_edge_measures)
from recordqa.operators.dimensions import add_codes, dimension_names
from recordqa.operators.languages import language_tags
from recordqa.operators.multilinguality import field_multilinguality, record_multilinguality
from recordqa.operators.normalize import normalize
from recordqa.sources.lines import split_invalid
from test_lines_and_records import BEAN_RECORD


def records_of(spark, objs):
    valid, _ = split_invalid(lines_frame(spark, [json.dumps(o) for o in objs]))
    return normalize(valid)


def coded_of(spark, objs):
    dictionary = spark.createDataFrame([("data_provider", 5, "Town Archive")],
                                       "dimension string, code int, name string")
    return add_codes(dimension_names(records_of(spark, objs)), dictionary)


@pytest.fixture(scope="module")
def record(spark):
    return records_of(spark, [BEAN_RECORD])


def test_language_tags_of_title(record):
    rows = {(r.field, r.tag): r.n for r in language_tags(record).collect()}
    assert rows[("Proxy/dc:title", "en")] == 2
    assert rows[("Proxy/dc:title", "de")] == 1
    assert rows[("Proxy/dc:title", "_0")] == 1
    assert rows[("Proxy/dc:creator", "_2")] == 1
    assert rows[("Proxy/dc:subject", "_1")] == 1


def test_field_multilinguality_of_title(record):
    rows = {(r.side, r.field): r for r in field_multilinguality(record).collect()}
    title = rows[("provider", "dc:title")]
    assert (title.tagged, title.languages, title.per_language) == (3, 2, 1.5)
    enriched = rows[("enriched", "dc:title")]
    assert (enriched.tagged, enriched.languages, enriched.per_language) == (None, None, None)


def test_record_multilinguality(record):
    r = record_multilinguality(record).collect()[0]
    assert r.tagged_literals_provider == 3 and r.distinct_languages_provider == 2
    assert r.languages_per_property_provider == 2.0
    assert r.literals_per_language_provider == 1.5
    assert r.tagged_literals_enriched == 0 and r.literals_per_language_enriched == 0.0


def test_entity_linkage_codes(spark):
    edges = with_edge_measures(entity_edges(coded_of(spark, [BEAN_RECORD])))
    got = {(r.type, r.entity_id): r.linkage for r in edges.collect()}
    assert got == {("Agent", "http://people.example.org/1"): 1,
                   ("Place", "http://places.example.org/2"): 2,
                   ("Place", "http://places.example.org/3"): 0,
                   ("Timespan", "#period-9"): 0}
    provider = {r.provider for r in edges.collect()}
    assert provider == {5}


def test_linkage_first_field_decides(spark):
    both = json.loads(json.dumps(BEAN_RECORD))
    both["proxies"][0]["dcSubject"] = ["http://places.example.org/3"]
    both["proxies"][1]["dcSubject"] = [" http://places.example.org/3\t"]
    first = json.loads(json.dumps(BEAN_RECORD))
    first["proxies"][1]["dcSubject"] = ["http://people.example.org/1"]
    rows = with_edge_measures(entity_edges(coded_of(spark, [both, first]))).collect()
    got = {(r.line_id, r.entity_id): r.linkage for r in rows}
    assert got[(1, "http://places.example.org/3")] == 3
    # provider links in dc:creator, the enrichment in dc:subject: creator is checked first
    assert got[(2, "http://people.example.org/1")] == 1


def test_disconnected_entities(record):
    r = disconnected_entities(record).collect()[0]
    assert (r.entities, r.unlinked, r.unreachable) == (4, 2, 1)


def test_unreachable_entities_list_the_unlinked(record):
    rows = unreachable_entities(record).collect()
    assert len(rows) == 2
    assert sorted(r.reachable for r in rows) == [False, True]
    assert all(r.entity_id and r.type in ("Agent", "Concept", "Place", "Timespan") for r in rows)


def test_side_cardinality_counts_linked_entities(record):
    rows = {(r.side, r.field): r["count"] for r in side_cardinality(record).collect()}
    assert len(rows) == 224
    assert rows[("provider", "Proxy/dc:title")] == 4
    assert rows[("provider", "Agent/rdf:about")] == 1
    assert rows[("provider", "Agent/skos:prefLabel")] == 1
    assert rows[("provider", "Place/rdf:about")] == 0
    assert rows[("enriched", "Place/rdf:about")] == 1
    assert rows[("enriched", "Place/dcterms:isPartOf")] == 1
    assert rows[("enriched", "Timespan/rdf:about")] == 0


def test_vocabulary_rules(spark):
    rules = VocabularyRules(
        names=spark.range(150_000).selectExpr("concat('http://thesaurus.example.net/concept/', id) AS entity_name",
                                              "'Example Thesaurus' AS label"),
        rewrites=[(r"^[Hh][Tt][Tt][Pp][Ss]?://", "[pld]"),
                  (r"^\[pld\]places\.example\.com/loc/", "[pld]places.example.com/"),
                  (r"^\[pld\]data\.example\.edu/([0-9]+)/.*$", "[pld]data.example.edu/$1")],
        protect=["[pld]data.example.edu/"])
    ids = spark.createDataFrame([("http://people.example.org/1",), ("https://places.example.com/loc/5",),
                                 ("http://thesaurus.example.net/concept/0",), ("#local",),
                                 ("http://data.example.edu/12/x/y",)], "entity_id string")
    got = {r.entity_id: (r.vocabulary, r.detected) for r in
           classify_ids(ids, rules).collect()}
    assert got["http://people.example.org/1"] == ("[pld]people.example.org/", True)
    assert got["https://places.example.com/loc/5"] == ("[pld]places.example.com/", True)
    assert got["http://thesaurus.example.net/concept/0"] == ("Example Thesaurus", True)
    assert got["#local"] == ("#local", False)
    assert got["http://data.example.edu/12/x/y"] == ("[pld]data.example.edu/12", True)


def test_problem_catalog_and_record_report(spark):
    # Made-up problem record: a long subject, a title equal to the description, placeholders.
    rec = {"identifier": "/1/p", "proxies": [{"about": "/p", "aggregatorProxy": False,
           "dcTitle": ["Same text", " ??? "], "dcDescription": ["Same text"],
           "dcSubject": ["x" * 51, "\t", "n/a", "http://example.org/s"]}]}
    recs = records_of(spark, [rec])
    p = problem_catalog(recs).collect()[0]
    assert (p.long_subjects, p.title_is_description, p.empty_strings) == (1, 1, 3)
    status = {r.field: (r.status, r.instances) for r in record_report(recs).collect()}
    assert status["rdf:about"] == ("existing", 1)
    assert status["dc:title"] == ("existing", 2)
    assert status["dc:creator"] == ("missing", 0)
