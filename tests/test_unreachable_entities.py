"""The per-entity list of unlinked entities agrees with the per-record counts."""

from collections import Counter

import pytest

from conftest import data_dir
from recordqa.operators.entities import disconnected_entities, unreachable_entities
from recordqa.plans.corpus import Corpus


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_unreachable_rows_match_counts(spark, sf):
    records = Corpus(spark, data_dir(sf)).records
    listed, stranded = Counter(), Counter()
    for r in unreachable_entities(records).collect():
        listed[r.line_id] += 1
        stranded[r.line_id] += not r.reachable
    counts = disconnected_entities(records).collect()
    assert counts
    for r in counts:
        assert listed[r.line_id] == r.unlinked
        assert stranded[r.line_id] == r.unreachable
