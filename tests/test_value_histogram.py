"""The value histogram measures every record once."""

from conftest import lines_frame

from recordqa.plans.completeness import value_histogram_job
from recordqa.schema import FIELD_CATALOG


def test_records_are_not_measured_again_for_group_sizes(spark, tmp_path):
    # records made up for the test
    lines = ['{"identifier": "/7/a", "proxies": [{"about": "/p/a", "dcTitle": ["One", "Two"]}]}',
             '{"identifier": "/7/b", "proxies": []}']
    lines_frame(spark, lines).write.parquet(str(tmp_path / "record_lines.parquet"))
    spark.createDataFrame([("dataset", 7, "seven")], "dimension string, code int, name string").write.parquet(
        str(tmp_path / "dimension_codes.parquet"))
    found = value_histogram_job(spark, str(tmp_path))
    assert not [f for f in found.inputFiles() if "record_lines" in f]
    rows = {(r.field, r.value): r["count"] for r in found.where("facet = 'all'").collect()}
    title = next(f for f in FIELD_CATALOG if f.endswith("Proxy/dc:title"))
    assert rows[title, 2] == 1 and rows[title, 0] == 1 and sum(rows.values()) == 2 * len(FIELD_CATALOG)
