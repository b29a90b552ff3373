"""Groups of equal identifiers, against a plain union-find."""

import json
import os
import random
from collections import Counter, defaultdict

import pytest

import reference_model as model
from conftest import data_dir, lines_frame
from recordqa.operators import components
from recordqa.operators.authorities import NAMING_FIELDS, entity_equivalence, link_suggestions
from recordqa.plans.corpus import Corpus

CONTEXTUAL = {"Agent", "Concept", "Place", "Timespan"}


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def occurrences(spark, folder):
    for row in spark.read.parquet(os.path.join(data_dir(folder), "record_lines.parquet")).collect():
        obj = model.parse(row.line)
        if obj is not None:
            for e in model.normalize(obj)[2]:
                if e["type"] in CONTEXTUAL and model.trim(e["about"]):
                    yield row.line_id, e["type"], model.trim(e["about"]), e["fields"]


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_components(spark, monkeypatch, shape):
    rng = random.Random(1)
    names = [f"n{i:04}" for i in range(1200)]
    rng.shuffle(names)
    edges = {"chain": list(zip(names, names[1:])), "star": [(names[0], x) for x in names[1:]],
             "random": [tuple(rng.sample(names, 2)) for _ in range(700)] + [(names[0], names[0]), (None, names[1])],
             "none": []}[shape]
    rounds = []
    larger = components._link_larger
    monkeypatch.setattr(components, "_link_larger", lambda e: rounds.append(1) or larger(e))
    found = components.connected_components(spark.createDataFrame(edges, "x string, y string")).collect()
    assert sorted(map(tuple, found)) == sorted(union_find(edges).items())
    assert len(rounds) <= 12


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_equivalence_of_given_records(spark, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip("folder not given")
    pairs, embedded = [], set()
    for _, _, id_, fields in occurrences(spark, folder):
        embedded.add(id_)
        for name in ("owl:sameAs", "skos:exactMatch"):
            for value, _, resource in fields.get(name, []):
                other = model.trim(value if resource is None else resource)
                if other:
                    pairs.append((id_, other))
    groups = union_find(pairs)
    sizes = {g: list(groups.values()).count(g) for g in set(groups.values())}
    expected = sorted((x, g, sizes[g], x in embedded) for x, g in groups.items())
    found = entity_equivalence(Corpus(spark, data_dir(folder)).records).collect()
    assert expected and sorted(map(tuple, found)) == expected


def test_equivalence_across_records(spark):
    def line(id_, **fields):
        return json.dumps({"identifier": "/1/a", "proxies": [], "concepts": [{"about": id_, **fields}]})

    texts = [line(" c\t", owlSameAs=["http://b"]), line("d", skosExactMatch=[{"@resource": "http://b "}, "", "d"]),
             line("C", owlSameAs=["D"]), line("alone"), line("", owlSameAs=["c"])]
    corpus = Corpus(spark, "", lines=lines_frame(spark, texts * 2))
    assert sorted(map(tuple, entity_equivalence(corpus.records).collect())) == [
        ("C", "C", 2, True), ("D", "C", 2, False), ("c", "c", 3, True), ("d", "c", 3, True), ("http://b", "c", 3, False)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_suggestions_for_given_records(spark, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip("folder not given")
    counts, labels = Counter(), defaultdict(set)
    for _, type_, id_, fields in occurrences(spark, folder):
        counts[type_, id_] += 1
        for name in ("skos:prefLabel", "skos:altLabel"):
            for value, *_ in fields.get(name, []):
                labels[type_, (model.trim(value) or "").lower()].add(id_)
    expected = set()
    for row in spark.read.parquet(os.path.join(data_dir(folder), "record_lines.parquet")).collect():
        obj = model.parse(row.line)
        proxy = obj and model.first(model.normalize(obj)[2], "Proxy", "provider")
        for type_, names in NAMING_FIELDS.items():
            for name in names if proxy else ():
                for value, *_ in proxy["fields"].get(name, []):
                    found = labels.get((type_, (model.trim(value) or "").lower())) if model.trim(value) else None
                    if found:
                        best = min(found, key=lambda x: (-counts[type_, x], x))
                        expected.add((row.line_id, name, value, best, len(found)))
    rows = [tuple(r) for r in link_suggestions(Corpus(spark, data_dir(folder)).records).collect()]
    assert expected and sorted(rows) == sorted(expected)
