"""Topics of a set of documents, from their term scores.

Documents are grouped by spherical k-means over their scores, so that the
direction of a document counts and not its length. Terms are hashed to a fixed
number of features: the group centres are all that reaches every task, and
their size depends on the number of topics alone. Each topic is then named by
its strongest terms, taken from the terms themselves and not their hashes.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from termweave.functions.scoring import positive
from termweave.operators.ranking import top_k_within
from termweave.session import new_workspace

FEATURES = 1 << 16
SEED = 17


def score_vectors(matrix: DataFrame) -> DataFrame:
    """``doc_id``, ``norm`` (length of the document's scores) and ``features``, a
    sparse vector of its positive scores (``doc_id, term, tfidf``) by hashed term."""
    feature = F.pmod(F.xxhash64("term"), F.lit(FEATURES)).cast("int")
    scores = matrix.filter(positive(F.col("tfidf"))).groupBy("doc_id", feature.alias("feature"))
    summed = scores.agg(F.sum("tfidf").alias("score"), F.sum(F.col("tfidf") * F.col("tfidf")).alias("squares"))
    rows = summed.groupBy("doc_id").agg(F.sqrt(F.sum("squares")).alias("norm"), F.array_sort(F.collect_list(F.struct("feature", "score"))).alias("held"))
    sparse = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(FEATURES).alias("size"), F.col("held.feature").alias("indices"), F.col("held.score").alias("values"))
    # Stored vectors have exactly this form, so reading it back as vectors needs no function in Python.
    path = new_workspace(matrix.sparkSession, "score-vectors")
    rows.select("doc_id", "norm", sparse.alias("features")).write.parquet(path)
    schema = StructType([matrix.schema["doc_id"], StructField("norm", DoubleType()), StructField("features", VectorUDT())])
    return matrix.sparkSession.read.schema(schema).parquet(path)


def group_by_topic(matrix: DataFrame, topics: int = 10, named_terms: int = 10) -> DataFrame:
    """``doc_id, topic, topic_terms``: each document with a positive score, its
    topic, and the terms that weigh most in that topic, the strongest first.

    Topics are numbered from 0. There are fewer than ``topics`` where fewer
    documents differ. Equal weights of terms go by term.
    """
    spark = matrix.sparkSession
    vectors = score_vectors(matrix)
    path = new_workspace(spark, "topics")
    if vectors.isEmpty():
        grouped = vectors.select("doc_id", "norm", F.lit(0).alias("topic"))
    else:
        means = KMeans(k=max(topics, 2), distanceMeasure="cosine", featuresCol="features", predictionCol="topic", seed=SEED)
        grouped = means.fit(vectors).transform(vectors).select("doc_id", "norm", "topic")
    grouped.write.parquet(path)
    grouped = spark.read.parquet(path)

    scores = matrix.filter(positive(F.col("tfidf"))).join(grouped, "doc_id")
    weights = scores.groupBy("topic", "term").agg(F.sum(F.col("tfidf") / F.col("norm")).alias("weight"))
    strongest = top_k_within(weights, ["topic"], [F.round("weight", 6).desc(), F.col("term").asc()], named_terms)
    names = strongest.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term")))["term"].alias("topic_terms"))
    return grouped.join(F.broadcast(names), "topic").select("doc_id", "topic", "topic_terms")
