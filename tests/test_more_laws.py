"""Brute-force and law checks for languages, dictionaries, entities and uniqueness."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recordqa.operators.dictionaries import dictionary_refresh
from recordqa.operators.entities import entity_edges, with_edge_measures
from recordqa.operators.languages import language_distribution
from recordqa.operators.uniqueness import field_values, term_weights, value_uniqueness
from recordqa.plans.corpus import Corpus
from recordqa.plans.languages import coded_tags, language_cells_to_long_job, language_tags_job
from recordqa.plans.vocabulary import rules_of, usage_tables, vocabulary_rows
from recordqa.schema import LINKABLE_FIELDS, UNIQUENESS_FIELDS
from reference_model import first, normalize, parse, trim


@pytest.fixture(scope="module")
def corpus(spark, small):
    return Corpus(spark, small)


@pytest.fixture(scope="module")
def model(corpus):
    out = {}
    for r in corpus.table("record_lines").collect():
        obj = parse(r.line)
        if obj is not None:
            out[r.line_id] = normalize(obj)
    return out


def test_language_facets_sum_to_all(corpus):
    dist = language_distribution(coded_tags(corpus)).filter(F.col("facet").isin("all", "c", "d", "p"))
    sums = (dist.groupBy("facet", "field", "tag").agg(F.sum("occurrences").alias("o"), F.sum("records").alias("r"))
            .collect())
    by = defaultdict(dict)
    for r in sums:
        by[(r.field, r.tag)][r.facet] = (r.o, r.r)
    for key, facets in by.items():
        assert len(set(facets.values())) == 1, key


def test_language_all_field(spark):
    # made-up tag rows of one record: title en:2, subject en:1
    rows = [(1, 1, 1, 1, 1, 1, "Proxy/dc:title", "en", 2), (1, 1, 1, 1, 1, 1, "Proxy/dc:subject", "en", 1)]
    tags = spark.createDataFrame(rows, "line_id bigint, dataset_code int, data_provider_code int, "
                                       "provider_code int, country_code int, language_code int, "
                                       "field string, tag string, n bigint")
    r = language_distribution(tags, ["all"]).filter("field = 'all'").collect()[0]
    assert (r.tag, r.occurrences, r.records) == ("en", 3, 2)


def test_language_cells_round_trip(spark, small):
    back = sorted(tuple(r) for r in language_cells_to_long_job(spark, small).collect())
    tags = sorted(tuple(r) for r in language_tags_job(spark, small)
                  .filter(~F.col("field").startswith("Timespan/")).collect())
    assert back == tags


def test_dictionary_refresh_keeps_codes(corpus):
    refreshed = dictionary_refresh(corpus.dictionary, corpus.coded).collect()
    old = {(r.dimension, r.name): r.code for r in corpus.dictionary.collect()}
    seen = defaultdict(set)
    for r in refreshed:
        if not r.is_new:
            assert old[(r.dimension, r.name)] == r.code
        else:
            assert r.code > max(c for (d, _), c in old.items() if d == r.dimension)
        assert r.code not in seen[r.dimension]
        seen[r.dimension].add(r.code)
    assert len(refreshed) == len({(r.dimension, r.name) for r in refreshed})


def test_entity_edges_and_linkage_match_model(corpus, model):
    got = {(r.line_id, r.type, r.pos): (r.entity_id, r.linkage)
           for r in with_edge_measures(entity_edges(corpus.coded)).collect()}
    want = {}
    for line_id, (_, _, ents) in model.items():
        pp, ep = first(ents, "Proxy", "provider"), first(ents, "Proxy", "enriched")
        for e in ents:
            if e["type"] not in ("Agent", "Concept", "Place", "Timespan"):
                continue
            eid = trim(e["about"])
            if not eid:
                continue
            code = 0
            for f in LINKABLE_FIELDS:
                def links(p):
                    return bool(p) and any(trim(i[2]) == eid or trim(i[0]) == eid
                                           for i in p["fields"].get(f, []))
                code = int(links(pp)) + 2 * int(links(ep))
                if code:
                    break
            want[(line_id, e["type"], e["pos"])] = (eid, code)
    assert got == want


def test_vocabulary_usage_counts_every_edge(corpus):
    rows = vocabulary_rows(corpus)
    usage = usage_tables(rows)["usage"].agg(F.sum("count")).first()[0]
    assert usage == entity_edges(corpus.coded).count()
    assert rules_of(corpus).rewrites


def _values(model):
    out = defaultdict(dict)
    for line_id, (_, _, ents) in model.items():
        pp = first(ents, "Proxy", "provider")
        for name, f in UNIQUENESS_FIELDS:
            vals = [i[0] for i in (pp["fields"].get(f, []) if pp else []) if i[0] is not None]
            if vals:
                out[name][line_id] = vals
    return out


def test_value_uniqueness_matches_brute_force(corpus, model):
    got = {(r.line_id, r.field): (r.value_count, r.score)
           for r in value_uniqueness(field_values(corpus.records)).collect()}
    want = {}
    for name, per_line in _values(model).items():
        big_n = len(per_line)
        sharing = Counter(v for vals in per_line.values() for v in set(vals))
        for line_id, vals in per_line.items():
            ns = [sharing[v] for v in set(vals)]
            score = [1.0 if big_n == 1 else 1 - math.log(n) / math.log(big_n) for n in ns]
            want[(line_id, name)] = (sum(ns) / len(ns), sum(score) / len(score))
    assert set(got) == set(want)
    for k, (vc, sc) in want.items():
        assert got[k][0] == pytest.approx(vc) and got[k][1] == pytest.approx(sc), k


def test_term_weights_match_brute_force(corpus, model):
    got = {(r.line_id, r.field, r.term): (r.tf, r.df) for r in term_weights(field_values(corpus.records)).collect()}
    want = {}
    for name, per_line in _values(model).items():
        tfs = {lid: Counter(t for v in vals for t in re.findall(r"[^\W_]+", v.lower()))
               for lid, vals in per_line.items()}
        df = Counter(t for c in tfs.values() for t in c)
        for lid, c in tfs.items():
            for t, n in c.items():
                want[(lid, name, t)] = (n, df[t])
    assert got == want
