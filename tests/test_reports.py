"""Report-level checks: statistics and bins on worked examples, brute-force
comparison on the small corpus, and the laws the reports obey."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordqa.operators.facets import facet_record_counts
from recordqa.operators.stats import binned_histogram, stats_from_histogram
from recordqa.plans.completeness import completeness_statistics, value_histogram
from recordqa.plans.corpus import Corpus
from recordqa.schema import FIELD_CATALOG, LINKABLE_FIELDS, PROXY_FIELDS, SIDE_TYPES, ENTITY_FIELDS
from reference_model import first, normalize, parse, trim


def hist(spark, values, double=False):
    counts = defaultdict(int)
    for v in values:
        if v is not None:
            counts[v] += 1
    typ = "double" if double else "bigint"
    rows = [("all", "all", "f", float(v) if double else v, c) for v, c in sorted(counts.items())]
    return spark.createDataFrame(rows, f"facet string, group_id string, field string, value {typ}, count bigint")


def test_statistics_positive_counts(spark):
    values = [v for v in [0, 0, 1, 2, 3, 4] if v > 0]
    r = stats_from_histogram(hist(spark, values)).collect()[0]
    assert (r["count"], r["sum"], r["median"]) == (4, 10, 2)
    assert r["mean"] == pytest.approx(2.5) and r["stddev"] == pytest.approx(1.290994, abs=1e-6)
    assert r["middle_median"] == pytest.approx(2.5)


def test_statistics_with_zeros_and_missing(spark):
    r = stats_from_histogram(hist(spark, [None, 0, 0, 1, 2, 3, 4], double=True), integral=False).collect()[0]
    assert r["count"] == 6 and r["median"] == 1.0
    assert r["mean"] == pytest.approx(1.666667, abs=1e-6)
    assert r["stddev"] == pytest.approx(1.632993, abs=1e-6)


def _bins(spark, values):
    rows = binned_histogram(hist(spark, values)).orderBy("bin").collect()
    return [f"{r.low:g}-{r.high:g}:{r['count']}" for r in rows]


def test_binned_histogram_examples(spark):
    assert _bins(spark, [0, 0, 5]) == ["0-0:2", "5-5:1"]
    assert _bins(spark, list(range(10)) + [19]) == [
        "0-0:1", "1-2:2", "3-4:2", "5-6:2", "7-8:2", "9-9:1", "11-13:0", "13-15:0", "15-17:0", "19-19:1"]


def _model_side_counts(ents):
    """The 224 side-cardinality counts of one record, computed in plain Python."""
    out = []
    ctx = [e for e in ents if e["type"] in ("Agent", "Concept", "Place", "Timespan")]
    for side in ("provider", "enriched"):
        proxy = first(ents, "Proxy", side)
        fields = proxy["fields"] if proxy else {}
        for f in PROXY_FIELDS:
            out.append((1 if proxy and proxy["about"] is not None else 0) if f == "rdf:about"
                       else len(fields.get(f, [])))
        targets = {trim(x) for f in LINKABLE_FIELDS for i in fields.get(f, [])
                   for x in (i[0], i[2]) if x is not None}
        linked = [e for e in ctx if e["about"] is not None and trim(e["about"]) in targets]
        for t in SIDE_TYPES[1:]:
            for f in ENTITY_FIELDS[t]:
                out.append(sum((1 if f == "rdf:about" else len(e["fields"].get(f, [])))
                               for e in linked if e["type"] == t))
    return out


@pytest.fixture(scope="module")
def corpus(spark, small):
    return Corpus(spark, small)


def test_completeness_statistics_match_brute_force(spark, corpus):
    codes = {r.line_id: r for r in corpus.coded.select("line_id", "dataset_code", "data_provider_code",
                                                       "provider_code", "country_code",
                                                       "language_code").collect()}
    per_group = defaultdict(list)
    for r in corpus.table("record_lines").collect():
        obj = parse(r.line)
        if obj is None:
            continue
        c = codes[r.line_id]
        groups = ["all", f"c-{c.dataset_code}", f"d-{c.data_provider_code}", f"p-{c.provider_code}",
                  f"cn-{c.country_code}", f"l-{c.language_code}",
                  f"cd-{c.dataset_code}-{c.data_provider_code}", f"cp-{c.dataset_code}-{c.provider_code}",
                  f"pd-{c.provider_code}-{c.data_provider_code}",
                  f"cdp-{c.dataset_code}-{c.data_provider_code}-{c.provider_code}"]
        for field, v in zip(FIELD_CATALOG, _model_side_counts(normalize(obj)[2])):
            if v > 0:
                for g in groups:
                    per_group[(g, field)].append(v)
    got = {(r.group_id, r.field): r for r in completeness_statistics(corpus).collect()}
    assert set(got) == set(per_group)
    for key, vals in per_group.items():
        vals.sort()
        r = got[key]
        n = len(vals)
        assert (r["count"], r["sum"], r["min"], r["max"]) == (n, sum(vals), vals[0], vals[-1]), key
        assert r["median"] == vals[math.ceil(n / 2) - 1], key
        assert r["mean"] == pytest.approx(sum(vals) / n)
        if n == 1:
            assert r["stddev"] is None
        else:
            mean = sum(vals) / n
            assert r["stddev"] == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1)))


def test_facets_sum_to_all(corpus):
    counts = facet_record_counts(corpus.coded).collect()
    total = [r.records for r in counts if r.facet == "all"][0]
    per_facet = defaultdict(int)
    for r in counts:
        per_facet[r.facet] += r.records
    assert len(per_facet) == 10 and all(v == total for v in per_facet.values())


def test_value_histogram_sums_to_group_records(corpus):
    h = value_histogram(corpus)
    sums = h.groupBy("facet", "group_id", "field").agg(F.sum("count").alias("n"))
    groups = facet_record_counts(corpus.coded)
    joined = sums.join(groups, ["facet", "group_id"])
    assert joined.filter(F.col("n") != F.col("records")).count() == 0
    assert joined.count() == groups.count() * len(FIELD_CATALOG)
