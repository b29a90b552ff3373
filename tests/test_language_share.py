"""Language share per dataset, against a brute force over the per-field tag rows."""

import math
from collections import defaultdict

import pytest

from conftest import data_dir
from recordqa.operators.languages import CODE_LABELS, language_share_by_dataset
from recordqa.plans.corpus import Corpus
from recordqa.plans.languages import coded_tags


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_language_share_matches_brute_force(spark, sf):
    corpus = Corpus(spark, data_dir(sf))
    got = {(r["dataset_code"], r["tag"]): (r["records"], r["literals"], r["share"])
           for r in language_share_by_dataset(corpus.coded).collect()}

    lines, literals = defaultdict(set), defaultdict(int)
    for r in coded_tags(corpus).select("line_id", "dataset_code", "tag", "n").collect():
        if r["tag"] in CODE_LABELS:
            continue
        lines[(r["dataset_code"], r["tag"])].add(r["line_id"])
        literals[(r["dataset_code"], r["tag"])] += r["n"]
    totals = defaultdict(int)
    for (dataset, _), n in literals.items():
        totals[dataset] += n
    want = {k: (len(lines[k]), literals[k], literals[k] / totals[k[0]]) for k in literals}

    assert got.keys() == want.keys()
    for k, (records, lits, share) in want.items():
        assert got[k][:2] == (records, lits)
        assert math.isclose(got[k][2], share, rel_tol=1e-12)


def test_language_shares_sum_to_one(spark, small):
    rows = language_share_by_dataset(Corpus(spark, small).coded).collect()
    sums = defaultdict(float)
    for r in rows:
        assert r["tag"] not in CODE_LABELS and r["records"] > 0 and r["literals"] >= r["records"]
        sums[r["dataset_code"]] += r["share"]
    assert sums and all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums.values())
