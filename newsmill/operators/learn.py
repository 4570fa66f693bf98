"""Models learned from rated comments, trained with Spark ML on the executors.

* ``RatingClassifier``: hashed term frequencies with IDF weights and a multinomial logistic
  regression that predicts a comment's rating (-1, 0, 1) from its words. Hashing keeps the
  feature space fixed whatever the vocabulary size, so nothing is collected to build it.
* ``fit_lexicon_weights``: a linear regression of each rated comment's rating on the counts of the
  lexicon's valence terms in it; the coefficients, rescaled to the lexicon's own range, become
  new term weights, and headlines can be rescored with the refitted lexicon.

The classifier's train and held-out rows are split by a hash of the line id: the split is stable
across runs and executors, and no sampling state lives on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsmill.functions.text import keywords
from newsmill.operators.comments import COMMENT_FIELDS
from newsmill.operators.common import landed
from newsmill.session import run_folder

HOLDOUT_TENTHS = 2  # two tenths of the rows, by line-id hash, are held out
NUM_FEATURES = 1 << 16
WEIGHT_LIMIT = 3.9
MAX_ITERATIONS = 1_000  # training ends when the loss no longer improves, well before this
TOLERANCE = 1e-4


def rated_comments(records: DataFrame) -> DataFrame:
    """Lines with a usable rating and a comment field, with the comment's keywords."""
    return records.where(F.col("rating").isNotNull() & (F.col("field_count") >= COMMENT_FIELDS)).select(
        "line_id", "title", "rating", keywords("comment").alias("words")
    )


def is_holdout(line_id: str = "line_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(line_id)), F.lit(10)) < HOLDOUT_TENTHS


@dataclass
class RatingClassifier:
    model: PipelineModel

    @staticmethod
    def fit(train: DataFrame, reg: float = 0.01) -> RatingClassifier:
        data = train.withColumn("label", (F.col("rating") + 1).cast("double"))
        pipeline = Pipeline(
            stages=[
                HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
                IDF(inputCol="tf", outputCol="features", minDocFreq=2),
                LogisticRegression(family="multinomial", regParam=reg, maxIter=MAX_ITERATIONS, tol=TOLERANCE),
            ]
        )
        return RatingClassifier(pipeline.fit(data))

    def predict(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(rows)
        prob = vector_to_array("probability")
        return scored.select(
            "line_id",
            "rating",
            (F.col("prediction") - 1).cast("int").alias("predicted_rating"),
            F.array_max(prob).alias("confidence"),
        )


def comment_rating_predictions(records: DataFrame) -> DataFrame:
    """Held-out comments with their true and predicted ratings, from a model trained on the rest."""
    rated = rated_comments(records)
    model = RatingClassifier.fit(rated.where(~is_holdout()))
    return model.predict(rated.where(is_holdout()))


def fit_lexicon_weights(records: DataFrame, lexicon: DataFrame, reg: float = 0.1) -> DataFrame:
    """The lexicon with refitted valence weights: ``term, kind, weight, fitted_weight, support``.

    Every valence term that occurs in a rated comment is a feature of its own, counted per comment. The
    coefficients are rescaled so the largest one matches the lexicon's largest weight. Terms never seen in
    a comment keep their weight; boosters and negators are unchanged."""
    spark, run = lexicon.sparkSession, run_folder(lexicon.sparkSession, "lexicon-fit")
    valence = lexicon.where(F.col("kind") == "valence").select("term").distinct()
    rated = rated_comments(records).select("line_id", F.col("rating").cast("double").alias("label"), "words")
    used = rated.select("line_id", F.explode("words").alias("term")).join(valence, "term")
    support = used.groupBy("term").agg(F.count(F.lit(1)).alias("support"))
    # One row per lexicon term, as many as the model has coefficients.
    terms = landed(support.withColumn("number", F.row_number().over(Window.orderBy("term")) - 1), "lexicon-terms")

    counted = rated.select("line_id", F.explode("words").alias("term")).join(terms, "term")
    counted = counted.groupBy("line_id", "number").agg(F.count(F.lit(1)).cast("double").alias("n"))
    per_comment = counted.groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("number", "n"))).alias("counts"))
    # Written with the fields of a sparse vector, and read back as one.
    vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(max(1, terms.count())).alias("size"),
        F.coalesce("counts.number", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("counts.n", F.array().cast("array<double>")).alias("values"),
    )
    data = rated.select("line_id", "label").join(per_comment, "line_id", "left").select("label", vector.alias("features"))
    data.write.parquet(f"{run}/features")
    data = spark.read.schema(StructType().add("label", "double").add("features", VectorUDT())).parquet(f"{run}/features")
    regression = LinearRegression(
        regParam=reg, elasticNetParam=0.0, standardization=False, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    weights = regression.fit(data).coefficients.toArray().tolist()
    top = max(map(abs, weights)) or 1.0
    coefs = spark.createDataFrame(list(enumerate(weights)), "number int, coef double")
    coefs = terms.join(coefs, "number").select("term", "support", "coef")
    limit = lexicon.where(F.col("kind") == "valence").agg(F.max(F.abs("weight"))).first()[0] or WEIGHT_LIMIT
    fitted = (
        lexicon.join(coefs, "term", "left")
        .select(
            "term",
            "kind",
            "weight",
            F.when(
                (F.col("kind") == "valence") & (F.coalesce("support", F.lit(0)) > 0),
                F.round(F.col("coef") / F.lit(top) * F.lit(limit), 3),
            )
            .otherwise(F.col("weight"))
            .alias("fitted_weight"),
            F.coalesce(F.col("support"), F.lit(0)).alias("support"),
        )
    )
    return fitted


def as_lexicon(fitted: DataFrame) -> DataFrame:
    """A refitted lexicon in the lexicon table's shape."""
    return fitted.select("term", "kind", F.col("fitted_weight").alias("weight"))

