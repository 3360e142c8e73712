"""Neural sentence classifier: held-out accuracy, scoring by brute force, the posts job."""

from __future__ import annotations

import math

import pytest
from cinelake.operators import sentence_model


@pytest.fixture(scope="module")
def tiny_model(spark):
    # Made-up sentences and classes for the test.
    rows = [
        ("great film", 3.0), ("truly great great", 4.0), ("awful plot", 1.0), ("awful awful acting", 0.0),
        ("a film", 2.0), ("the plot", 2.0), ("great cast", 3.0), ("awful ending", 1.0),
    ]
    training = spark.createDataFrame(rows * 4, "sentence string, label double")
    return sentence_model.fit_sentence_model(training, max_iter=40, features=64, hidden=8)


def test_scores_equal_the_length_weighted_mean_of_sentence_classes(spark, tiny_model):
    # Made-up posts: repeated keys, null and empty text, text with only breaks, accents.
    texts = [
        (1, "Great film. Awful plot!"), (1, "Great film. Awful plot!"), (2, None), (3, ""),
        (4, "...!?\n"), (5, "  a film  \n\nawful awful acting?? Très great"), (6, "the plot"),
    ]
    df = spark.createDataFrame(texts, "post_id bigint, text string")
    got = {r.post_id: r.score for r in sentence_model.score_texts(df, "post_id", "text", tiny_model).collect()}
    per_sentence = sentence_model.sentence_predictions(df.dropDuplicates(["post_id"]), "post_id", "text", tiny_model)
    expected = {}
    for r in per_sentence.collect():
        n, d = expected.get(r.post_id, (0, 0))
        expected[r.post_id] = (n + r.sentence_class * r.length, d + r.length)
    assert set(got) == {1, 2, 3, 4, 5, 6}
    for key in (2, 3, 4):
        assert got[key] is None and key not in expected
    for key, (n, d) in expected.items():
        assert math.isclose(got[key], n / d)
    lengths = {(r.post_id, r.pos): r.length for r in per_sentence.collect()}
    assert lengths[(5, 0)] == len("a film") and lengths[(5, 2)] == len("Très great")
