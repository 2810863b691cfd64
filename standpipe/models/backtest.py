"""Forecast observed coverage from earlier years and backtest it against later years.

Each series is extrapolated along its own linear trend in log-odds, so growth slows as coverage
nears 100%. A regression pooled over all countries then corrects the extrapolation. It is trained
on a validation period within the known years, using the residuals of trends fitted with an
earlier cutoff.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import clamp, logistic, logit, round_scaled
from standpipe.plans.survey.readings import SURVEY_SERIES_KEYS, get_basic_readings
from standpipe.sinks.csv_files import MAX_FILE_BYTES
from standpipe.sinks.csv_report import Report
from standpipe.sources.tables import read_survey_rows
from standpipe.workspace import materialize, resolve_output_folder

ERROR_REPORT = "backtest_errors"
LAST_KNOWN_YEAR = 2015
VALIDATION_YEARS = 5
MIN_READINGS = 3

# The trend's change since the last reading, that reading's residual, and the years elapsed since.
# These let the regression damp trends, anchor to the last reading, and add a common drift.
FEATURES = ("trend_gain", "last_surprise", "years_since")


def survey_coverage_backtest(
    survey_df: DataFrame, last_known_year: int = LAST_KNOWN_YEAR
) -> DataFrame:
    """Return each reading after ``last_known_year`` with the model's ``predicted`` value.

    ``carried`` is the naive baseline: the last known reading carried forward. Later readings never
    leak into the model.
    """
    readings = materialize(
        get_basic_readings(survey_df).select(*SURVEY_SERIES_KEYS, "year", "total_basic")
    )
    train_df = readings.filter(F.col("year") <= last_known_year)
    correction = _fit_correction(
        _extrapolate_trends(train_df, last_known_year - VALIDATION_YEARS)
    )
    predicted = clamp(100 * logistic(F.col("trend") + correction), 1, 99)
    return _extrapolate_trends(readings, last_known_year).select(
        *SURVEY_SERIES_KEYS,
        "year",
        F.col("total_basic").alias("actual"),
        "carried",
        round_scaled(predicted, 6).alias("predicted"),
    )


def errors_by_years_ahead(
    backtest_df: DataFrame, last_known_year: int = LAST_KNOWN_YEAR
) -> DataFrame:
    """Compute the mean absolute error of the model and the naive baseline by forecast horizon."""
    return backtest_df.groupBy(
        (F.col("year") - last_known_year).alias("years_ahead")
    ).agg(
        F.count("*").alias("readings"),
        *[
            F.avg(F.abs(F.col(forecast) - F.col("actual"))).alias(f"{forecast}_error")
            for forecast in ("predicted", "carried")
        ],
    )


def run_survey_coverage_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the forecast on the stored surveys and publish its errors by forecast horizon."""
    backtest_df = materialize(
        survey_coverage_backtest(read_survey_rows(spark, data_dir))
    )
    errors = errors_by_years_ahead(backtest_df)
    report = Report.plain(ERROR_REPORT, errors, ["years_ahead"])
    report.publish(errors, resolve_output_folder(spark, output_dir), MAX_FILE_BYTES)
    return backtest_df


def _log_odds(percent: Column) -> Column:
    # Surveys report values outside this range as "<1" and ">99".
    return logit(clamp(percent, 1, 99) / 100)


def _extrapolate_trends(readings: DataFrame, cutoff_year: int) -> DataFrame:
    """Fit trends up to ``cutoff_year``; return later readings with ``trend`` and ``FEATURES``."""
    series_window = Window.partitionBy(*SURVEY_SERIES_KEYS)
    horizon = F.col("year") - cutoff_year
    train_offset = F.when(horizon <= 0, horizon)
    observed = _log_odds(F.col("total_basic"))
    intercept = F.col("level")
    slope = F.col("slope")
    last_offset = F.col("last")
    fitted = readings.withColumns(
        {
            "known": F.count(train_offset).over(series_window),
            "level": F.regr_intercept(observed, train_offset).over(series_window),
            "slope": F.regr_slope(observed, train_offset).over(series_window),
            "last": F.max(train_offset).over(series_window),
            "carried": F.max_by("total_basic", train_offset).over(series_window),
        }
    )
    return fitted.filter((horizon > 0) & (F.col("known") >= MIN_READINGS)).withColumns(
        {
            "trend": intercept + slope * horizon,
            "trend_gain": slope * (horizon - last_offset),
            "last_surprise": _log_odds(F.col("carried"))
            - intercept
            - slope * last_offset,
            "years_since": horizon - last_offset,
        }
    )


def _fit_correction(validation_df: DataFrame) -> Column:
    residual = _log_odds(F.col("total_basic")) - F.col("trend")
    examples = materialize(validation_df.select(*FEATURES, residual.alias("label")))
    has_label_variance = examples.agg(F.max("label") > F.min("label")).first()[0]
    if not has_label_variance:
        return F.lit(0.0)
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    model = LinearRegression(fitIntercept=False, regParam=1e-3, solver="normal").fit(
        assembled
    )
    # The last digits depend on summation order, so round to keep runs reproducible.
    weights = model.coefficients.toArray().round(6).tolist()
    return sum(weight * F.col(name) for weight, name in zip(weights, FEATURES))
