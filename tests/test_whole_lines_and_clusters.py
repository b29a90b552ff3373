"""Lines that hold more than one object, keys that map to one name, zero shares and late clusters."""

import os

from pyspark.sql import functions as F

from conftest import lines_frame
from recordqa.operators.normalize import normalize
from recordqa.plans import scores
from recordqa.sources.lines import parse_lines, valid_lines


def test_only_one_whole_object_is_valid(spark):
    # deliberately broken lines, made up for the test
    good = ['{"a":1}', ' {"a":{"b":[1]}} \t', "{}"]
    bad = ['{"a":1} {"b":2}', '{"a":1} junk}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}],[{"b":1}', "[1]", "null", "", " ",
           '{"a":1', '﻿{"a":1}', '{"a":1,"a":2}']
    rows = parse_lines(lines_frame(spark, good + bad)).select("line", "valid").collect()
    assert {r.line for r in rows if r.valid} == set(good)


def test_keys_of_one_name_are_merged(spark):
    # made-up record whose proxy has the title under two keys
    line = ('{"identifier":"/7/a","proxies":[{"about":"/p","dcTitle":["one"],"dc:title":["two"],"dcType":["x"]}]}')
    row = normalize(valid_lines(parse_lines(lines_frame(spark, [line])))).select(F.to_json("entities").alias("e")).first()
    assert row.e.count("dc:title") == 1 and '"one"' in row.e and '"two"' in row.e


def test_overall_zero_share_is_the_weighted_mean(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = scores.field_summary_job(spark, base).collect()
    for field in {r.field for r in rows}:
        parts = [r for r in rows if r.field == field]
        overall = max(parts, key=lambda r: r["count"])
        zeros = sum(r["count"] * r.zeros_pct for r in parts if r is not overall)
        assert abs(overall["count"] * overall.zeros_pct - zeros) < 1e-6
