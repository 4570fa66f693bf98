"""Named learning queries: a comment rating classifier and a lexicon refit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import comments as C
from newsmill.operators import learn as L
from newsmill.operators import messages as M
from newsmill.operators import scoring as SC
from newsmill.sources.tables import comment_lines, news_raw, sentiment_lexicon


def comment_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out comments with true and predicted ratings (-1, 0, 1) and the model's confidence."""
    return L.comment_rating_predictions(C.comment_records(comment_lines(spark, folder)))


def fitted_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return L.fit_lexicon_weights(C.comment_records(comment_lines(spark, folder)), sentiment_lexicon(spark, folder))


def lexicon_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw headline scored with the supplied lexicon and with the refitted one."""
    refit = L.as_lexicon(fitted_lexicon(spark, folder)).cache()
    articles = M.articles(news_raw(spark, folder)).select("partition", "offset", "id", "title")
    before = SC.score(articles, sentiment_lexicon(spark, folder), key_cols=("partition", "offset"))
    before = before.withColumnsRenamed({"sentiment_score": "score_before", "sentiment": "sentiment_before"})
    after = SC.score(before, refit, key_cols=("partition", "offset"))
    return after.select(
        "partition", "offset", "id", "title", "score_before", "sentiment_before",
        F.col("sentiment_score").alias("score_after"), F.col("sentiment").alias("sentiment_after"),
    )
