"""Neural sentence sentiment: a Spark ML network that classifies sentences 0-4.

The word-list classifier (``operators.sentiment``) only knows the words in its
list.  This module scores sentences with a small feed-forward network
instead: hashed word counts feed one hidden layer and a five-way softmax over
the classes 0 (very negative) to 4 (very positive).  A text's score is, as
for the word list, the length-weighted mean class of its sentences.

Any fitted ``PipelineModel`` that reads a ``sentence`` column and writes a
``prediction`` column can be used, e.g. one trained elsewhere and loaded with
``PipelineModel.load``.  Without labelled sentences at hand,
``fit_sentence_model`` trains one by distant supervision: the word-list class
of each distinct sentence is the label, and the network generalises from the
listed words to the words they appear with.

Everything runs as Spark jobs.  Training is Spark ML's L-BFGS, one tree
aggregate of the gradient per iteration over the distinct sentences; scoring
is a narrow ``transform`` followed by one aggregate per text key, which reuses
the partitioning of the de-duplication before it.  The model's size depends
only on ``features`` and ``hidden``, never on the data; training partitions
are sized by row count so each stays near ``ROWS_PER_PARTITION x 8 x
features`` bytes (256 MB at the defaults) once stacked.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.sentiment import WORD, sentences

FEATURES = 1 << 12
HIDDEN = 16
CLASSES = 5
MAX_ITER = 20
SEED = 20240101
ROWS_PER_PARTITION = 8192
TRAINING_SENTENCES = 50_000


def sentence_pipeline(
    features: int = FEATURES, hidden: int = HIDDEN, max_iter: int = MAX_ITER, seed: int = SEED
) -> Pipeline:
    """Unfitted pipeline: ``sentence`` -> word tokens -> hashed counts -> network -> ``prediction``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="sentence", outputCol="tokens", pattern=WORD, gaps=False, toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
            MultilayerPerceptronClassifier(
                layers=[features, hidden, CLASSES],
                labelCol="label",
                featuresCol="features",
                maxIter=max_iter,
                seed=seed,
            ),
        ]
    )


def labelled_sentences(sentence_rows: DataFrame, most: int = TRAINING_SENTENCES) -> DataFrame:
    """(sentence, label): one row per distinct sentence text with its class as a double.

    Repeated sentences (reposts, stock phrases) carry the same class, so one
    copy each keeps heavy repeats from dominating the fit.  At most ``most``
    sentences are returned, chosen by a hash, so the choice is repeatable and
    training does not grow with the posts.
    """
    distinct = sentence_rows.select("sentence", F.col("sentence_class").cast("double").alias("label")).distinct()
    return distinct.orderBy(F.xxhash64("sentence"), "sentence").limit(most)


def fit_sentence_model(
    training: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION, **params
) -> PipelineModel:
    """Fit ``sentence_pipeline(**params)`` on (sentence, label) rows, labels 0-4.

    The network stacks its input into dense blocks of ``8 x features`` bytes
    per row, so training partitions are sized by row count (from one count of
    the training rows), not by the compact on-disk size that adaptive
    coalescing goes by, and there are at least as many as the cluster has
    cores, so every core shares each gradient pass.
    """
    data = training.select("sentence", "label").persist()
    rows = data.count()
    cores = training.sparkSession.sparkContext.defaultParallelism
    parts = max(cores, math.ceil(rows / rows_per_partition))
    model = sentence_pipeline(**params).fit(data.repartition(parts))
    data.unpersist()
    return model


def sentence_predictions(df: DataFrame, key: str, text: str, model: PipelineModel) -> DataFrame:
    """(key, pos, sentence, length, sentence_class): the model's class of every sentence."""
    exploded = df.select(F.col(key), F.posexplode(sentences(text)).alias("pos", "sentence"))
    predicted = model.transform(exploded.withColumn("length", F.length("sentence")))
    return predicted.select(key, "pos", "sentence", "length", F.col("prediction").cast("int").alias("sentence_class"))


def score_texts(df: DataFrame, key: str, text: str, model: PipelineModel) -> DataFrame:
    """(key, score): length-weighted mean model class per key; null for a text with no sentence.

    ``key`` must identify the text; one row per key is kept first, and keys
    whose text yields no sentence are returned with a null score.
    """
    base = df.select(key, text).dropDuplicates([key])
    exploded = base.select(
        F.col(key), F.explode_outer(sentences(text)).alias("sentence")
    ).select(key, F.coalesce("sentence", F.lit("")).alias("sentence"), F.length("sentence").alias("length"))
    predicted = model.transform(exploded)
    return predicted.groupBy(key).agg(
        (F.sum(F.col("prediction") * F.col("length")) / F.sum("length")).alias("score")
    )
