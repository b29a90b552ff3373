"""Harvest folders load with true line numbers, however their files are read."""

import gzip

import pytest

from recordqa.sources.harvest import load_harvest


@pytest.mark.parametrize("block", ["128m", "700b"])
def test_lines_and_numbers(spark, tmp_path, block):
    (tmp_path / "7").mkdir()
    # made-up lines with every separator that must not end a line
    odd = ["﻿one", "", "  ", "a b\u0085c\x0bd\x0ce", "﻿two", "one"]
    (tmp_path / "7" / "a+b %20.json").write_bytes(("﻿" + "\n".join(odd) + "\n").encode())
    (tmp_path / "7" / "mark.json").write_bytes(b"\xef\xbb\xbf\nx")
    (tmp_path / "7" / "ends.json").write_bytes(b"a\r\nb\rc\n\nd")
    (tmp_path / "7" / "empty.json").write_bytes(b"")
    long = [f"line {i}" * (i % 5) for i in range(3000)]
    (tmp_path / "long.json").write_text("\n".join(long))
    with gzip.open(tmp_path / "long.json.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(["packed"] * 3000))
    expected = {("7/a+b %20.json", i, x) for i, x in enumerate(odd, 1)}
    expected |= {("7/mark.json", 1, ""), ("7/mark.json", 2, "x")}
    expected |= {("7/ends.json", i, x) for i, x in enumerate(["a", "b", "c", "", "d"], 1)}
    expected |= {("long.json", i, x) for i, x in enumerate(long, 1)} | {("long.json", i, "packed") for i in range(1, 3001)}

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = load_harvest(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(expected) == len({r.line_id for r in rows})
    assert {(r.file, r.line_no, r.line) for r in rows} == expected
