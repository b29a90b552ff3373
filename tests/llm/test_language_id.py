"""Language identification: held-out accuracy and odd rows."""

from recordqa.llm import language_id
from recordqa.sources.tables import read_table


def test_held_out_accuracy(spark, small):
    labelled = read_table(spark, small, "documents").where("length(text) > 40").select("doc_id", "lang")
    found = language_id.document_languages(spark, small).where("held_out").join(labelled, "doc_id")
    right, total = found.where("lang = lang_pred").count(), found.count()
    assert total > 20 and right >= 0.95 * total


def test_odd_rows(spark):
    # invented texts in two made-up languages
    docs = spark.createDataFrame(
        [(1, "aba bab abba", "x", 0.0), (2, "cdc dcd cddc", "y", 0.0), (3, None, "x", 0.0), (4, "", "y", 0.0),
         (5, "12 ?!", None, 0.0), (6, "ABBA bab", None, 0.0), (6, "ABBA bab", None, 0.0), (7, "cd " * 50_000, None, 0.0)],
        "doc_id long, text string, lang string, score double")
    rows = language_id.identify_languages(docs, language_id.learn_prototypes(docs)).collect()
    assert [r.lang_pred for r in rows] == ["x", "y", "und", "und", "und", "x", "x", "y"]
    assert all(0 <= r.score <= 1 for r in rows)
    nothing = language_id.learn_prototypes(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
