"""Booking propensity: how likely a search is to end in a booking.

A multinomial Naive Bayes model (Spark ML) over attributes every search has,
all as categories: marketing channel, storefront and its continent, kind of
destination, package and mobile flags, party and room counts, and banded
length of stay and days booked ahead.  Categories are one-hot encoded, with
unseen values in their own slot.  Training is a single aggregation over the
labeled log, so it costs one pass however large the log grows, and scoring is
a per-row expression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTES = [
    "channel",
    "site_name",
    "posa_continent",
    "srch_destination_type_id",
    "is_package",
    "is_mobile",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
]
BANDED = ["stay_band", "ahead_band"]
CATEGORIES = ATTRIBUTES + BANDED

# Upper bounds (inclusive, in days) of the bands for stay length and days booked ahead.
STAY_BANDS = [0, 1, 2, 4, 7, 14]
AHEAD_BANDS = [0, 1, 7, 30, 90, 180]


def _band(days: Column, bounds: list[int]) -> Column:
    band = F.lit(f">{bounds[-1]}")
    for upper in reversed(bounds):
        band = F.when(days <= upper, F.lit(f"<={upper}")).otherwise(band)
    return F.when(days.isNull(), F.lit("unknown")).otherwise(F.when(days < 0, F.lit("negative")).otherwise(band))


def search_features(searches: DataFrame) -> DataFrame:
    """Add one text category column ``<name>_cat`` per model attribute (nulls become ``none``)."""
    stay = F.datediff("srch_co", "srch_ci")
    ahead = F.datediff("srch_ci", F.to_date("date_time"))
    out = searches.withColumn("stay_band", _band(stay, STAY_BANDS)).withColumn("ahead_band", _band(ahead, AHEAD_BANDS))
    for c in CATEGORIES:
        out = out.withColumn(f"{c}_cat", F.coalesce(F.col(c).cast("string"), F.lit("none")))
    return out


def _pipeline() -> Pipeline:
    # One indexer for all categories: their value counts come from a single pass.
    indexer = StringIndexer(
        inputCols=[f"{c}_cat" for c in CATEGORIES],
        outputCols=[f"{c}_idx" for c in CATEGORIES],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORIES],
        outputCols=[f"{c}_vec" for c in CATEGORIES],
        handleInvalid="keep",
        dropLast=False,
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORIES], outputCol="features")
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def _labeled(log: DataFrame) -> DataFrame:
    return search_features(log).withColumn("label", F.when(F.col("is_booking") == 1, 1.0).otherwise(0.0))


def fit_propensity(log: DataFrame) -> PipelineModel:
    """Fit the model on labeled searches: label 1 for ``is_booking = 1``, else 0."""
    return _pipeline().fit(_labeled(log))


def score_propensity(model: PipelineModel, searches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default ``id``) and the booking ``probability`` in [0, 1] for each search."""
    keep = keep or ["id"]
    scored = model.transform(search_features(searches))
    return scored.select(*keep, vector_to_array("probability")[1].cast(T.DoubleType()).alias("probability"))


def evaluate_propensity(log: DataFrame, cutoff: str) -> DataFrame:
    """Train before ``cutoff`` (date_time), score later rows; held-out area under the ROC curve."""
    cut = F.lit(cutoff).cast(T.TimestampNTZType())
    model = fit_propensity(log.filter(F.col("date_time") < cut))
    later = log.filter(F.col("date_time") >= cut).withColumn(
        "label", F.when(F.col("is_booking") == 1, 1.0).otherwise(0.0)
    )
    scored = score_propensity(model, later, keep=["label"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    counts = later.agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("bookings")).first()
    spark = log.sparkSession
    return spark.createDataFrame(
        [(float(auc), int(counts["rows"]), int(counts["bookings"] or 0))],
        "area_under_roc double, held_out_rows long, held_out_bookings long",
    )
