"""Toxicity: held-out accuracy, the label model and odd rows."""

import numpy as np

from recordqa.llm import toxicity


def test_label_model_corrects_given_labels():
    rng = np.random.default_rng(1)
    truth = rng.random(2000) < 0.2
    good = [np.where(rng.random(2000) < 0.9, truth, False) for _ in range(3)]
    noise = rng.random(2000) < 0.3
    given = np.where(rng.random(2000) < 0.1, ~truth, truth)
    belief = toxicity.posterior_labels(np.column_stack([*good, noise, noise]), given)
    assert np.mean((belief > 0.5) == truth) > np.mean(given == truth)


def test_learns_word_beginnings_and_keeps_clean_texts(spark):
    # invented texts: every word beginning with "zork" stands for an insult
    rows = [(i, f"some plain words w{i % 7} " + (f"zork{'abcde'[i % 5]}x" if i % 4 == 0 else ""), "x") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x"), (902, "ZORKNEW!", "x"), (902, "ZORKNEW!", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (901, None)],
                                   "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    kept = toxicity.remove_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(200) if i % 4} | {900, 901}
    untaught = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.remove_toxic(docs, untaught).count() == docs.count()
    assert toxicity.remove_toxic(docs.limit(0), model).count() == 0
