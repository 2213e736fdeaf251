"""Words that set the messages of unhappy reviewers apart from those of happy ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOW, HIGH = 2, 4


def review_word_contrast(reviews: DataFrame) -> DataFrame:
    """Per word: low and high reviews that contain it, and the odds ratio between them.

    Low reviews score at most 2, high ones at least 4; reviews without a message don't count.
    Words are the longest runs of letters and combining marks of the lower-cased message, and
    count once per review. odds_ratio adds half a review to each of its four counts, and is above 1
    for words typical of low reviews.
    """
    score = F.col("review_score")
    judged = reviews.where(F.col("review_comment_message").isNotNull() & ((score <= LOW) | (score >= HIGH))).select(
        "review_id", "order_id", (score <= LOW).alias("low"), "review_comment_message"
    ).dropDuplicates(["review_id", "order_id"])
    words = F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"[\p{L}\p{M}]+"), 0)
    counts = judged.select("low", F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(
        F.count_if("low").alias("n_low"), F.count_if(~F.col("low")).alias("n_high")
    )
    totals = judged.agg(F.count_if("low").alias("lows"), F.count_if(~F.col("low")).alias("highs"))  # one row

    def odds(n: str, total: str) -> F.Column:
        return (F.col(n) + 0.5) / (F.col(total) - F.col(n) + 0.5)

    return counts.crossJoin(F.broadcast(totals)).select(
        "word", "n_low", "n_high", (odds("n_low", "lows") / odds("n_high", "highs")).alias("odds_ratio")
    )
