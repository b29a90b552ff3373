"""Published CSV files keep their order and every character."""

from pyspark.sql import functions as F

from recordqa.plans.patterns import patterns_of
from recordqa.plans.publish import ordered_reports
from recordqa.plans.vocabulary import entity_counts_job
from recordqa.schema import FIELD_METRICS, SIDES
from recordqa.sources.files import read_ordered_csv, write_ordered_csv


def test_any_text_survives_in_order(spark, tmp_path):
    texts = ["", None, " a ", 'q"uo""te"', '"', "\\", 'back\\"slash', "a,b", "line\nbreak", "cr\rlf\r\n", "é\U0001f600", "#x", "\t", "-1", "null"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int").repartition(4)
    path = write_ordered_csv(df, str(tmp_path / "report"), [-F.col("n")])
    rows = read_ordered_csv(spark, path, df.schema).collect()
    assert [(r.text, r.n) for r in sorted(rows, key=lambda r: r.line_no)] == [(t, i) for i, t in enumerate(texts)][::-1]
    assert [r.line_no for r in sorted(rows, key=lambda r: r.n)] == [*range(len(texts), 0, -1)]


def test_reports_in_reading_order(spark, small):
    found = {}
    for r in ordered_reports(spark, small).orderBy("line_no").collect():
        found.setdefault(r.report, []).append((r.line_no, tuple(r.labels), r["count"]))
    assert all([n for n, *_ in rows] == [*range(1, len(rows) + 1)] for rows in found.values())
    rows = {name: [r[1:] for r in part] for name, part in found.items()}
    patterns = [((r.facet, r.group_id, r.pattern), r["count"]) for r in patterns_of(spark, small).collect()]
    assert rows["patterns"] == sorted(patterns, key=lambda r: (*r[0][:2], -r[1], r[0][2]))
    entities = [((r.type, r.entity_id), r["count"]) for r in entity_counts_job(spark, small).collect()]
    assert rows["entities"] == sorted(entities, key=lambda r: (r[0][0], -r[1], r[0][1]))

    def place(label):
        side, field, *metric = label.split("/")
        return (1, label) if side == "record" else (0, field, SIDES.index(side), FIELD_METRICS.index(*metric))

    labels = [r[0][0] for r in rows["multilinguality"]]
    assert labels == sorted(labels, key=place) and labels[-1].startswith("record/")
