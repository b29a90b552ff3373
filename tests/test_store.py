"""Resolved store documents, against a plain version over all rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from recordqa.sources.store import REFERENCE_COLUMNS, STORE_COLLECTIONS, resolve_documents, unresolved_references


def plain_export(documents, entities):
    """identifier -> record object, for documents without clashing names."""
    known = {(e.collection, e.id): e for e in entities if e.collection in STORE_COLLECTIONS}

    def resolve(ref):
        entity = known.get((ref.collection, ref.id))
        if entity is None:
            return None
        pairs = [("about", entity.about), *(entity.fields or {}).items()]
        if entity.collection == "Aggregation" and entity.web_resources:
            pairs.append(("web_resources", [resolve(r) for r in entity.web_resources]))
        if len(dict(pairs)) < len(pairs):
            raise KeyError(ref.id)
        return dict(pairs)

    out = {}
    for doc in documents:
        record = {"identifier": doc.about} | ({} if doc.sets is None else {"sets": doc.sets})
        try:
            record |= {c: [resolve(r) for r in doc[c]] for c in REFERENCE_COLUMNS if doc[c]}
        except KeyError:
            continue
        out[doc.about] = record
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_export(spark, folder):
    if not os.path.isdir(data_dir(folder)):
        pytest.skip("folder not given")
    documents, entities = (spark.read.parquet(os.path.join(data_dir(folder), f"store_{t}.parquet"))
                           for t in ("documents", "entities"))
    # a made-up field that takes the name of the id, in one shared entity
    shared = documents.select(F.explode("agents").alias("a")).groupBy("a.id").count().orderBy(F.desc("count"), "id").first().id
    clash = F.map_concat(F.coalesce("fields", F.create_map().cast("map<string,map<string,array<string>>>")),
                         F.create_map(F.lit("about"), F.create_map(F.lit("def"), F.array(F.lit("x")))))
    entities = entities.withColumn("fields", F.when(F.col("id") == shared, clash).otherwise(F.col("fields")))
    expected = plain_export(documents.collect(), entities.collect())
    found = {r.identifier: json.loads(r.line) for r in resolve_documents(documents, entities).collect()}
    assert found == expected and 0 < len(expected) < documents.count()


def test_unresolved_references_of_a_common_id(spark, monkeypatch):
    monkeypatch.setattr("recordqa.functions.joins.COMMON_KEY_ROWS", 5)
    path = data_dir("sf0.001")
    documents, entities = (spark.read.parquet(os.path.join(path, f"store_{t}.parquet")) for t in ("documents", "entities"))
    known = {(e.collection, e.id) for e in entities.collect()}
    expected = sorted((d.about, c, i) for d in documents.collect() for c in REFERENCE_COLUMNS for i, r in enumerate(d[c] or [])
                      if r.collection not in STORE_COLLECTIONS or (r.collection, r.id) not in known)
    rows = unresolved_references(documents, entities).where(F.col("list") != "web_resources").collect()
    assert sorted((r.owner, r.list, r.pos) for r in rows) == expected
