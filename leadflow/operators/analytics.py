"""Distribution summaries and learned scores over calls and leads.

Quantiles use Spark's approximate percentile sketch (one bounded buffer per
group, merged partially). The models are Spark ML pipelines: features are
hashed so their width does not grow with the vocabulary, and training runs
as distributed tree aggregation over the whole labelled table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.expressions import or_default, utc_date, week_start
from leadflow.functions.ordering import global_row_number


def call_duration_quantiles(interactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per interaction type: calls with a duration, approximate median and 90th percentile.

    With ``accuracy`` a, the returned value's rank is within n / a of the
    exact rank, and it is always one of the group's own durations.
    """
    d = interactions.where(F.col("duration_seconds").isNotNull())
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return (d.groupBy("interaction_type")
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
            .select("interaction_type", "calls", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def _labelled(interactions: DataFrame) -> Column:
    """True for calls the assistant gave a non-blank intent."""
    return F.coalesce(F.trim(F.col("intent_detected")), F.lit("")) != ""


def intent_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Transcript words → hashed TF-IDF → multinomial logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="intent_detected", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01,
                           family="multinomial"),
    ])


def _call_text(interactions: DataFrame) -> DataFrame:
    return interactions.withColumn(
        "text", F.concat_ws("\n", F.coalesce(F.col("transcript"), F.lit("")),
                            F.coalesce(F.col("summary"), F.lit(""))))


def fit_intent_model(interactions: DataFrame) -> PipelineModel:
    """Train the intent model on calls the assistant labelled."""
    train = _call_text(interactions).where(_labelled(interactions))
    return intent_pipeline().fit(train)


def score_intents(model: PipelineModel, interactions: DataFrame) -> DataFrame:
    """(id, labelled, intent_detected, predicted_intent, confidence) for every call."""
    labels = model.stages[0].labelsArray[0]
    # The label indexer is only for training; scoring runs the feature and model stages.
    scorer = PipelineModel(model.stages[1:])
    scored = scorer.transform(_call_text(interactions))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_intent", labels=labels)
    return to_name.transform(scored).select(
        "id", _labelled(interactions).alias("labelled"),
        F.nullif(F.col("intent_detected"), F.lit("")).alias("intent_detected"),
        "predicted_intent",
        F.array_max(vector_to_array("probability")).alias("confidence"))


def intent_classifier(interactions: DataFrame) -> DataFrame:
    """Learn intents from labelled calls and score every call, unlabelled ones included."""
    calls = interactions.select("id", "transcript", "summary", "intent_detected")
    model = fit_intent_model(calls)
    return score_intents(model, calls)


OPEN_EXCLUDED = ["Closed", "Lost"]


def lead_features(leads: DataFrame, interactions: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row per lead: categorical, numeric and activity features plus the closed label."""
    calls = (interactions.where(F.col("lead_id").isNotNull())
             .groupBy(F.col("lead_id").alias("id"), "segment")
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.count_if(F.coalesce(F.col("booking_requested"), F.lit(False))).alias("booking_asks")))
    books = (bookings.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
             .groupBy("phone").agg(F.count(F.lit(1)).alias("bookings")))
    base = leads.select(
        "id", "segment", "phone", "lead_status",
        F.coalesce(F.nullif(F.trim(F.lower(F.col("source"))), F.lit("")), F.lit("unknown")).alias("source_key"),
        F.coalesce(F.col("athlete_age"), F.col("age")).cast("double").alias("age_years"),
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tag_list"),
        F.coalesce(F.col("lead_status") == "Closed", F.lit(False)).cast("double").alias("label"))
    joined = (base.join(calls, ["id", "segment"], "left")
              .join(books, base["phone"] == books["phone"], "left").drop(books["phone"]))
    return joined.select(
        "id", "segment", "lead_status", "source_key", "tag_list", "label",
        F.coalesce(F.col("age_years"), F.lit(-1.0)).alias("age_years"),
        F.col("age_years").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.col("calls"), F.lit(0)).cast("double").alias("calls"),
        F.coalesce(F.col("booking_asks"), F.lit(0)).cast("double").alias("booking_asks"),
        F.coalesce(F.col("bookings"), F.lit(0)).cast("double").alias("bookings"),
        (F.col("segment") == "athlete").cast("double").alias("is_athlete"))


def propensity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="source_words", outputCol="source_vec", numFeatures=1 << 10),
        HashingTF(inputCol="tag_list", outputCol="tag_vec", numFeatures=1 << 10),
        VectorAssembler(inputCols=["source_vec", "tag_vec", "age_years", "age_missing", "calls",
                                   "booking_asks", "bookings", "is_athlete"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def lead_close_propensity(leads: DataFrame, interactions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each open lead's learned chance of closing, ranked highest first.

    The model learns from decided leads, closed against lost; open leads are all
    others, so none of them teaches the model that it will not close. Before any lead is
    decided there is nothing to learn from and every chance is NULL.
    """
    feats = lead_features(leads, interactions, bookings).withColumn(
        "source_words", F.array(F.col("source_key")))
    decided = F.coalesce(F.col("lead_status").isin(OPEN_EXCLUDED), F.lit(False))
    chance = F.lit(None).cast("double")
    scored = feats.where(~decided)
    if not leads.where(decided).isEmpty():
        scored = propensity_pipeline().fit(feats.where(decided)).transform(scored)
        chance = vector_to_array("probability")[1]
    scored = scored.select(F.col("id").alias("lead_id"), "segment", "lead_status", chance.alias("close_probability"))
    ranked = global_row_number(scored, [F.col("close_probability").desc(), F.col("lead_id").asc()], "rank")
    return ranked.select("rank", "lead_id", "segment", "lead_status", "close_probability")


def intent_trend(interactions: DataFrame) -> DataFrame:
    """Calls per UTC Monday-based week, segment and detected intent (blank as 'unknown').

    With how many asked to book and that share, rounded to 4 places.
    """
    calls = interactions.where(F.col("created_at").isNotNull())
    g = (calls.groupBy(week_start(utc_date(F.col("created_at"))).alias("week_start"), "segment",
                       or_default(F.trim(F.col("intent_detected")), "unknown").alias("intent"))
         .agg(F.count(F.lit(1)).alias("calls"),
              F.count_if(F.coalesce(F.col("booking_requested"), F.lit(False))).alias("booking_requests")))
    return g.withColumn("booking_share",
                        F.round(F.col("booking_requests").cast("double") / F.col("calls").cast("double"), 4))
