"""Reports that use the records in several places read their lines once."""

import pytest

from conftest import lines_frame
from recordqa.plans.corpus import Corpus
from recordqa.plans.languages import language_report_json_job
from recordqa.plans.multilinguality import metric_table
from recordqa.plans.overview import dataset_quality_overview_job


@pytest.fixture
def corpus(spark, tmp_path):
    # records made up for the test
    lines = ['{"identifier": "/7/a", "sets": ["seven"], "proxies": [{"about": "/p/a", "dcTitle": [{"@lang": "en", "#value": "One"}]}]}', "{"]
    lines_frame(spark, lines).write.parquet(str(tmp_path / "record_lines.parquet"))
    spark.createDataFrame([("dataset", 7, "seven")], "dimension string, code int, name string").write.parquet(
        str(tmp_path / "dimension_codes.parquet"))
    return str(tmp_path)


def test_lines_are_not_read_again(spark, corpus):
    overview, languages = dataset_quality_overview_job(spark, corpus), language_report_json_job(spark, corpus)
    assert not [f for df in (overview, languages) for f in df.inputFiles() if "record_lines" in f]
    assert [(r.dataset_code, r.records, r.rejected) for r in overview.collect()] == [(7, 1, 1)]
    assert any('"en"' in str(r) for r in languages.collect())


def test_metric_table_counts_the_whole_corpus_only(spark, corpus):
    table = metric_table(Corpus(spark, corpus))
    assert "cdp" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert {r.field: r["count"] for r in table.collect()}["provider/dc:title/tagged"] == 1
