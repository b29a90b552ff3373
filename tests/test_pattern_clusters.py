"""Pattern clusters against a plain version, in a group with more patterns than are compared."""

import random

from recordqa.operators.dictionaries import dictionary_refresh
from recordqa.schema import DIMENSIONS

SCHEMA = "facet string, group_id string, pattern string, count long"


def plain_clusters(patterns, top_k, threshold=0.8):
    """The definition: follow pointers to better-ranked similar patterns, number the roots."""
    ordered = sorted(patterns, key=lambda p: (-p[1], p[0]))
    sets = [frozenset(filter(None, p.split(";"))) for p, _ in ordered]
    roots, numbers, out = [], {}, {}
    for i, mine in enumerate(sets):
        better = [j for j in range(min(i, top_k)) if mine | sets[j] and len(mine & sets[j]) / len(mine | sets[j]) >= threshold]
        roots.append(roots[better[0]] if better else i)
        numbers.setdefault(roots[i], len(numbers))
        out[ordered[i][0]] = (i + 1, numbers[roots[i]])
    return out


def test_new_names_get_codes_in_order(spark):
    names = [f"name {i:03}" for i in range(300)]
    random.Random(2).shuffle(names)
    dims = spark.createDataFrame([(n, None, "known", None, None) for n in names], ", ".join(f"{d} string" for d in DIMENSIONS))
    old = spark.createDataFrame([(DIMENSIONS[2], 9, "known"), (DIMENSIONS[2], 12, "unused"), (DIMENSIONS[0], 5, "old")],
                                "dimension string, code int, name string")
    found = {(r.dimension, r.name): (r.code, r.is_new, r.used) for r in dictionary_refresh(old, dims).collect()}
    expected = {(DIMENSIONS[0], n): (5 + i, True, True) for i, n in enumerate(sorted(names), 1)}
    expected |= {(DIMENSIONS[2], "known"): (9, False, True), (DIMENSIONS[2], "unused"): (12, False, False),
                 (DIMENSIONS[0], "old"): (5, False, False)}
    assert found == expected
