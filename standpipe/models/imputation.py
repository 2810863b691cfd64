"""Impute safely managed coverage where surveys report only basic coverage.

The model predicts the share of people with at least basic service whose service is safely managed,
so an estimate can never exceed basic coverage. It is evaluated on entirely held-out countries.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.functions.arithmetic import clamp_min, clamp, zero_fill
from standpipe.operators.joins import join_on
from standpipe.operators.ordering import SlicedOrder
from standpipe.plans.survey.readings import (
    SURVEY_SERIES_KEYS,
    TOTAL_MEASURES,
    current_readings,
)
from standpipe.sinks.csv_report import publish_listing
from standpipe.sinks.publish import new_edition
from standpipe.sources.tables import read_survey_rows
from standpipe.vocabulary import START_YEAR, WATER
from standpipe.workspace import materialize, resolve_output_folder

MODEL_NAME = "safely_managed_model"
ERROR_REPORT = "safely_managed_error"

# Region is deliberately excluded: it overfits the training countries and doesn't generalize.
FEATURES = ("basic", "basic_squared", "urban_lead", "decades", "is_water")


def build_imputation_features(
    survey_df: DataFrame, holdout_fraction: float = 0.2
) -> DataFrame:
    """Return the current rows that have basic coverage, with model features and a ``held_out`` flag.

    Countries with safely managed values are ranked by a hash of their name, and the first
    ``holdout_fraction`` of them are held out. The split is therefore exact and independent of the
    measured values.
    """
    readings = current_readings(
        survey_df, *TOTAL_MEASURES, "urban_basic", "rural_basic"
    )
    readings = materialize(readings.filter(F.col("total_basic").isNotNull()))

    hash_order = SlicedOrder([], ["ticket", "country"])
    labelled_countries = (
        readings.filter(F.col("total_safe").isNotNull()).select("country").distinct()
    )
    ranked_countries = hash_order.numbered(
        labelled_countries.withColumn("ticket", F.xxhash64("country")), "number"
    )
    is_held_out = F.col("number") <= holdout_fraction * labelled_countries.count()

    basic, urban, rural = (
        clamp(F.col(f"{area}_basic"), 0, 100) / 100
        for area in ("total", "urban", "rural")
    )
    return join_on(readings, ranked_countries, ["country"], "left").select(
        *SURVEY_SERIES_KEYS,
        "year",
        *TOTAL_MEASURES,
        is_held_out.eqNullSafe(True).alias("held_out"),
        basic.alias("basic"),
        (basic * basic).alias("basic_squared"),
        zero_fill(urban - rural).alias("urban_lead"),
        ((F.col("year") - START_YEAR) / 10).alias("decades"),
        (F.col("sheet") == WATER).alias("is_water"),
    )


def train_share_model(features_df: DataFrame) -> PipelineModel | None:
    """Train on the rows that aren't held out. Return None if there are no training examples."""
    share = clamp(F.try_divide("total_safe", "total_basic"), 0, 1)
    train_df = features_df.filter(
        ~F.col("held_out") & (F.col("basic_squared") > 0) & share.isNotNull()
    )
    if train_df.isEmpty():
        return None
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        # An error in the share is multiplied by basic coverage, so weight rows by its square.
        LinearRegression(weightCol="basic_squared", regParam=1e-3, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(train_df.withColumn("label", share))


def estimate_safely_managed(
    features_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Score the output of ``build_imputation_features``. Without a model, every ``estimate`` is 0."""
    scored = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", F.lit(0.0))
    )
    estimate = clamp(F.col("prediction"), 0, 1) * clamp_min(F.col("total_basic"), 0)
    return scored.select(
        *SURVEY_SERIES_KEYS,
        "year",
        *TOTAL_MEASURES,
        "held_out",
        estimate.alias("estimate"),
    )


def compute_held_out_error(estimates: DataFrame) -> DataFrame:
    """Compute the held-out mean absolute error of the model and of a training-mean baseline."""
    labelled_df = estimates.filter(F.col("total_safe").isNotNull())
    baseline = (
        labelled_df.filter(~F.col("held_out")).select(F.avg("total_safe")).scalar()
    )
    holdout_df = labelled_df.filter("held_out").withColumn("guess", baseline)
    return holdout_df.select(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(F.col("estimate") - F.col("total_safe"))).alias("model_error"),
        F.avg(F.abs(F.col("guess") - F.col("total_safe"))).alias("guess_error"),
    )


def run_safely_managed_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the model, score the stored surveys, and publish the held-out error."""
    output_dir = resolve_output_folder(spark, output_dir)
    features_df = materialize(
        build_imputation_features(read_survey_rows(spark, data_dir))
    )
    model = train_share_model(features_df)
    if model:
        with new_edition(spark, output_dir, MODEL_NAME) as model_path:
            model.save(model_path)
        model = PipelineModel.load(filesystem.escape_glob(model_path))
    estimates = estimate_safely_managed(features_df, model)
    publish_listing(compute_held_out_error(estimates), output_dir, ERROR_REPORT)
    return estimates
