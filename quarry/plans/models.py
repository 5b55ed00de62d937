"""Models trained with Spark ML: category classification, topics, delay prediction, ridership forecast.

Held-out rows are chosen by a hash of the row's key, so the split is stable
across runs and partitionings and needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import remove_stopwords, tokens
from quarry.functions.times import seconds_between
from quarry.session import stored


def _held_out(key, percent: int = 20):
    return F.pmod(F.xxhash64(key), F.lit(100)) < percent


def _text_features(df: DataFrame, num_features: int) -> tuple[DataFrame, list]:
    words = df.withColumn("_words", remove_stopwords(F.concat(tokens(F.col("title")), tokens(F.col("abstract")))))
    stages = [
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2),
        Normalizer(inputCol="_tfidf", outputCol="features"),
    ]
    return words, stages


def category_classifier(papers: DataFrame, num_features: int = 1 << 12, max_iter: int = 30) -> DataFrame:
    """Predict a paper's first category from title and abstract, for held-out papers and those without a category.

    TF-IDF of non-stopword tokens into a multinomial logistic regression,
    trained on about 80% of the papers that have a category (by id hash).
    Returns one row per other paper: the true first category, the prediction,
    whether the prediction is among the paper's categories, and its probability.
    The first and third are null for papers without a category.
    """
    words, stages = _text_features(papers.withColumn("label_text", F.get(F.col("categories"), 0)), num_features)
    learnt = F.col("label_text").isNotNull() & ~_held_out(F.col("arxiv_id"))
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    lr = LogisticRegression(maxIter=max_iter, regParam=0.01, family="multinomial")
    model = Pipeline(stages=[indexer, *stages, lr]).fit(words.where(learnt))
    labels = model.stages[0].labels
    names = F.array(*[F.lit(x) for x in labels])
    scored = model.transform(words.where(~learnt))
    predicted = F.get(names, F.col("prediction").cast("int"))
    return scored.select(
        "arxiv_id",
        F.col("label_text").alias("true_category"),
        predicted.alias("predicted_category"),
        F.when(F.col("label_text").isNotNull(), F.array_contains("categories", predicted)).alias("correct"),
        F.get(vector_to_array(F.col("probability")), F.col("prediction").cast("int")).alias("probability"),
    )


def topic_clusters(papers: DataFrame, k: int = 8, num_features: int = 1 << 14, seed: int = 7) -> DataFrame:
    """Group papers into ``k`` topics: k-means on normalized TF-IDF of abstract and title.

    Returns each paper's topic and, per topic, its five most frequent keywords
    as a label.  Words and assigned topics are stored, as training and labels
    read them several times.
    """
    words, stages = _text_features(papers, num_features)
    words = stored(words.select("arxiv_id", "keywords", "_words"), "paper-words")
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic", maxIter=30)
    assigned = Pipeline(stages=[*stages, km]).fit(words).transform(words).select("arxiv_id", "keywords", "topic")
    assigned = stored(assigned, "paper-topics")
    kw = assigned.select("topic", F.explode("keywords").alias("kw")).groupBy("topic", "kw").count()
    w = Window.partitionBy("topic").orderBy(F.desc("count"), F.asc("kw"))
    labels = kw.withColumn("_r", F.row_number().over(w)).where("_r <= 5").groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("_r", "kw"))).alias("_l")
    ).select("topic", F.transform("_l", lambda x: x["kw"]).alias("topic_keywords"))
    return assigned.join(labels, "topic", "left").select("arxiv_id", F.col("topic").cast("int"), "topic_keywords")


def delay_prediction_model(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Predict stop-event delay (seconds) from line, stop, hour and weekday; score held-out events.

    One-hot line and stop plus hour and weekday into a regularized linear
    regression trained on about 80% of events (by trip hash, so a trip is
    wholly in one side).  Returns held-out events with true and predicted delay.
    Events are joined with their trips once and stored, as training reads them
    several times.
    """
    d = (
        events.where(F.col("actual").isNotNull())
        .join(trips.select("trip_id", "line_name"), "trip_id")
        .select(
            "trip_id", "stop_name", "scheduled",
            F.coalesce("line_name", F.lit("(none)")).alias("line"),
            F.hour("scheduled").alias("hour"),
            F.dayofweek("scheduled").alias("weekday"),
            seconds_between(F.col("scheduled"), F.col("actual")).alias("delay_s"),
            _held_out(F.col("trip_id")).alias("_held_out"),
        )
    )
    d = stored(d, "delays", split_by="_held_out")
    stages = [
        StringIndexer(inputCols=["line", "stop_name"], outputCols=["_li", "_si"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_li", "_si", "hour", "weekday"], outputCols=["_lv", "_sv", "_hv", "_wv"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_lv", "_sv", "_hv", "_wv"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="delay_s", regParam=0.1, maxIter=50),
    ]
    train, test = d.where("not _held_out"), d.where("_held_out")
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select(
        "trip_id", "stop_name", "scheduled", "line", "delay_s", F.col("prediction").alias("predicted_delay_s")
    )


def ridership_forecast(trips: DataFrame, events: DataFrame, weeks: int = 4, horizon_days: int = 7) -> DataFrame:
    """Next-week daily boardings per line: the mean of the same weekday over the last ``weeks`` weeks.

    A seasonal-naive forecast computed with window functions; the forecast
    days follow each line's last service day.  Days without events count as 0.
    Boardings are added up by trip before they meet the trips' lines, and the
    daily sums are stored, as they are read three times.
    """
    boarded = events.groupBy("trip_id", F.to_date("scheduled").alias("service_date")).agg(
        F.sum(F.col("passengers_on").cast("bigint")).alias("boardings"))
    of_lines = boarded.join(trips.where(F.col("line_name").isNotNull()).select("trip_id", "line_name"), "trip_id")
    daily = stored(of_lines.groupBy("line_name", "service_date").agg(F.sum("boardings").alias("boardings")), "daily-boardings")
    last = daily.groupBy("line_name").agg(F.max("service_date").alias("_last"))
    ahead = last.select("line_name", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_h")).select(
        "line_name", "_last", F.date_add("_last", F.col("_h")).alias("service_date")
    )
    lags = ahead.select(
        "line_name", "service_date", "_last",
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_w"),
    ).withColumn("_past", F.date_sub("service_date", F.col("_w") * 7))
    past = lags.join(
        daily.select("line_name", F.col("service_date").alias("_past"), "boardings"), ["line_name", "_past"], "left"
    )
    first = daily.groupBy("line_name").agg(F.min("service_date").alias("_first"))
    return (
        past.join(first, "line_name")
        .where(F.col("_past") >= F.col("_first"))
        .groupBy("line_name", "service_date")
        .agg(F.avg(F.coalesce("boardings", F.lit(0))).alias("forecast_boardings"), F.count(F.lit(1)).alias("weeks_used"))
    )
