"""Estimate the global trend in observed coverage, controlling for which countries report each year.

Readings are modelled with country and year fixed effects. Demeaning by country removes the country
effects and leaves one linear equation per year. The coefficients are sums over countries, so Spark
aggregates them and only a years-by-years system has to be solved.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.operators.series import collect_points
from standpipe.plans.survey.readings import SURVEY_SERIES_KEYS, get_basic_readings
from standpipe.sources.tables import read_survey_rows

# Terms of the normal equations for a pair of years. The last three are per year, on the diagonal.
TERM_COLUMNS = ("overlap", "countries", "total", "surplus")
TERM_SCHEMA = "sheet string, year int, other_year int, " + ", ".join(
    f"{t} double" for t in TERM_COLUMNS
)
EFFECT_SCHEMA = (
    "sheet string, year int, countries bigint, plain_mean double, year_effect double"
)


def estimate_survey_year_effects(survey_df: DataFrame) -> DataFrame:
    """Return the least-squares ``year_effect`` and the unadjusted mean for each sheet and year.

    Two years are connected if a country reports in both. The earliest year in each connected
    component is the reference year and has an effect of 0.
    """
    return (
        get_basic_readings(survey_df)
        .groupBy(*SURVEY_SERIES_KEYS)
        .agg(collect_points("total_basic").alias("path"))
        .select("sheet", "path.year", "path.value")
        .mapInPandas(_compute_partial_terms, TERM_SCHEMA)
        .groupBy("sheet", "year", "other_year")
        .agg(*[F.sum(term).alias(term) for term in TERM_COLUMNS])
        .groupBy("sheet")
        .applyInPandas(_solve_year_effects, EFFECT_SCHEMA)
    )


def run_survey_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the global coverage trend from the stored surveys."""
    return estimate_survey_year_effects(read_survey_rows(spark, data_dir))


def _compute_partial_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for sheet, series in batch.groupby("sheet"):
            lengths = series["year"].map(len).to_numpy()
            years, year_idx = np.unique(
                np.concatenate(series["year"].to_list()), return_inverse=True
            )
            indices = np.repeat(np.arange(len(lengths)), lengths), year_idx
            reported, readings = np.zeros((2, len(lengths), len(years)))
            reported[indices], readings[indices] = 1, np.concatenate(
                series["value"].to_list()
            )

            totals = readings.sum(axis=0)
            terms = {
                "overlap": (reported.T / lengths) @ reported,
                "countries": np.diag(reported.sum(axis=0)),
                "total": np.diag(totals),
                "surplus": np.diag(
                    totals - (readings.sum(axis=1) / lengths) @ reported
                ),
            }
            yield pd.DataFrame(
                {
                    "sheet": sheet,
                    "year": np.repeat(years, len(years)),
                    "other_year": np.tile(years, len(years)),
                    **{name: matrix.ravel() for name, matrix in terms.items()},
                }
            )


def _solve_year_effects(terms: pd.DataFrame) -> pd.DataFrame:
    year_terms = terms[terms["year"] == terms["other_year"]].sort_values("year")
    overlap = (
        terms.pivot(index="year", columns="other_year", values="overlap")
        .fillna(0)
        .to_numpy()
    )

    connected = overlap > 0
    for _ in range(len(year_terms).bit_length()):
        connected = connected @ connected
    free_mask = connected.argmax(axis=1) < np.arange(len(year_terms))

    normal_matrix = np.diag(year_terms["countries"]) - overlap
    effects = np.zeros(len(year_terms))
    effects[free_mask] = np.linalg.solve(
        normal_matrix[np.ix_(free_mask, free_mask)], year_terms["surplus"][free_mask]
    )
    return year_terms[["sheet", "year"]].assign(
        countries=year_terms["countries"].astype("int64"),
        plain_mean=year_terms["total"] / year_terms["countries"],
        year_effect=effects,
    )
