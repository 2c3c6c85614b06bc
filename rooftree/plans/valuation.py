"""Jobs that explain, estimate and forecast prices."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.places import normalise_name
from rooftree.functions.times import SECONDS_PER_DAY, timestamp_literal, seconds_between
from rooftree.operators import cleaning, loading, regression
from rooftree.operators.joins import filter_new_rows
from rooftree.operators.model import Model
from rooftree.operators.model_selection import (
    CANDIDATES,
    Candidate,
    FittedCandidate,
    cross_validate,
)
from rooftree.operators.rows import create_literal_df
from rooftree.operators.valuation import (
    STORED_HOUSE_FEATURES,
    PriceModel,
    median_error,
    feature_columns,
    build_house_features,
)
from rooftree.sources.folders import Folder
from rooftree.sources.schemas import RAW_LISTINGS
from rooftree.sources.scratch import resolve_output_dir, staged
from rooftree.sources.warehouse import Warehouse

PRICE_FACTORS = ("sqft", "bedrooms", "bathrooms")
MAX_PRICE = 99_000_000

ESTIMATE_MODEL_NAME = "price_estimate"
FORECAST_MODEL_NAME = "price_forecast"
BEST_MODEL_NAME = "best_price_model"


def _model(spark: SparkSession, data_dir: str) -> Model:
    return Model(Warehouse(spark, data_dir).read)


def _read_priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = cleaning.clean(Warehouse(spark, data_dir).read_spread(RAW_LISTINGS))
    return listings.filter((F.col("price") > 0) & (F.col("sqft") > 0))


def load_saved_model(
    warehouse: Warehouse, name: str = ESTIMATE_MODEL_NAME
) -> PriceModel:
    """Load the latest model saved by ``estimate_prices`` (default) or ``forecast_house_prices``, chosen by ``name``."""
    return PriceModel.load(
        warehouse.spark,
        Folder(warehouse.spark, f"{warehouse.root}/{name}_model").newest_version().path,
    )


def _train_and_save(
    houses: DataFrame, features: Sequence[str], output: Warehouse, name: str
) -> None:
    with Folder(
        output.spark, f"{output.root}/{name}_model"
    ).next_version().publishing() as staging_path:
        PriceModel.fit(houses, features).save(staging_path)


def _train_and_score(
    houses: DataFrame,
    is_holdout: Column,
    features: Sequence[str],
    output: Warehouse,
    name: str,
) -> DataFrame:
    """Train and save ``<name>_model``, score the holdout set, and write the tables ``<name>s`` and ``<name>_error``."""
    _train_and_save(houses.filter(~is_holdout), features, output, name)
    scored = output.replace(
        f"{name}s",
        load_saved_model(output, name)
        .predict(houses.filter(is_holdout))
        .drop(*features),
    )
    error = median_error(F.col("predicted_price")).alias("median_error")
    output.replace(f"{name}_error", scored.agg(F.count("*").alias("houses"), error))
    return scored


def estimate_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a price model on stored houses and score a 20% holdout set (house ids ending in 0 or 5).

    Saves the model for scoring new houses, and writes the tables ``price_estimates`` and ``price_estimate_error``.
    """
    model = _model(spark, data_dir)
    output = Warehouse.for_output(spark, out_dir)
    is_holdout = F.substring("house_id", -1, 1).isin("0", "5")
    with staged(build_house_features(model.properties, model.details)) as houses:
        scored = _train_and_score(
            houses, is_holdout, STORED_HOUSE_FEATURES, output, ESTIMATE_MODEL_NAME
        )
    return scored.select("house_id", "price", "predicted_price")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Predict prices for new houses in the raw table with the model saved in ``model_dir``, without retraining.

    ``model_dir`` is the output directory of ``estimate_prices`` or ``score_new_listings``. A state or city missing
    from the reporting model gets a null id, and its houses are scored without that feature.
    """
    model = _model(spark, data_dir)
    listings = cleaning.clean(Warehouse(spark, data_dir).read_spread(RAW_LISTINGS))
    new_listings = filter_new_rows(
        listings.filter(F.col("sqft") > 0), model.properties, ["house_id"]
    )
    enriched = loading.with_place_ids(new_listings, model.states, model.cities, "left")
    columns = ("house_id", "state_id", "city_id", "price")
    scored = load_saved_model(Warehouse(spark, model_dir)).predict(
        enriched.select(*columns, *feature_columns())
    )
    return scored.select(*columns, "predicted_price")


def score_new_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a price model on all stored houses, then reload it to score newly scraped houses."""
    model = _model(spark, data_dir)
    output = Warehouse.for_output(spark, out_dir)
    _train_and_save(
        build_house_features(model.properties, model.details),
        STORED_HOUSE_FEATURES,
        output,
        ESTIMATE_MODEL_NAME,
    )
    return score_with_saved_model(spark, data_dir, output.root)


def forecast_house_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2024-10-01",
) -> DataFrame:
    """Train a price model with a time trend on houses first scraped before ``cutoff``, and forecast the rest.

    Saves the model, and writes the tables ``price_forecasts`` and ``price_forecast_error``.
    """
    features = {
        "log_sqft": F.ln("sqft"),
        "bedrooms": F.col("bedrooms"),
        "bathrooms": F.col("bathrooms"),
        "day": seconds_between(timestamp_literal(cutoff), F.col("scraped_at"))
        / SECONDS_PER_DAY,
    }
    location_keys = {"state": normalise_name("state"), "city": normalise_name("city")}
    listings = (
        _read_priced_listings(spark, data_dir)
        .filter(F.col("price") <= MAX_PRICE)
        .withColumns(features | location_keys)
    )
    is_holdout = F.col("scraped_at") >= timestamp_literal(cutoff)
    with staged(
        listings.select("house_id", "scraped_at", "price", *features, *location_keys)
    ) as houses:
        scored = _train_and_score(
            houses,
            is_holdout,
            list(features),
            Warehouse.for_output(spark, out_dir),
            FORECAST_MODEL_NAME,
        )
    return scored.select("house_id", "scraped_at", "price", "predicted_price")


def forecast_state_prices(
    spark: SparkSession, data_dir: str, min_months: int = 6, horizon: int = 3
) -> DataFrame:
    """Forecast each state's price per square foot for the next ``horizon`` months from a log-linear trend."""
    listings = _read_priced_listings(spark, data_dir).withColumns(
        {
            "state_key": normalise_name("state"),
            "log_rate": F.ln(F.col("price") / F.col("sqft")),
        }
    )
    trend = regression.forecast_monthly_trend(
        listings, "state_key", "scraped_at", "log_rate", min_months, horizon
    )
    return trend.select(
        "state_key",
        "month_start",
        F.exp("forecast").alias("price_per_sqft"),
        "months_fitted",
    )


def price_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of price with area, bedrooms and bathrooms per state."""
    model = _model(spark, data_dir)
    correlations = (
        regression.correlation("price", factor).alias(f"corr_{factor}")
        for factor in PRICE_FACTORS
    )
    houses = model.with_state(model.with_rooms(model.properties, "inner"))
    return houses.groupBy("state").agg(F.count("*").alias("listings"), *correlations)


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price on log area, bedrooms and bathrooms with city fixed effects.

    The coefficients are null if the fit has no unique solution.
    """
    model = _model(spark, data_dir)
    terms = ("log_sqft", "bedrooms", "bathrooms")
    valid_houses = model.properties.filter(
        (F.col("price") > 0) & (F.col("sqft") > 0) & F.isnotnull("city_id")
    )
    houses = model.with_rooms(
        valid_houses.withColumns(
            {"log_price": F.ln("price"), "log_sqft": F.ln("sqft")}
        ),
        "inner",
    )
    fit = regression.fit_fixed_effects(
        regression.group_moments(houses, ["city_id"], [*terms, "log_price"]), len(terms)
    )
    rows = [
        (term, slope if fit.unique else None, fit.rows)
        for term, slope in zip(terms, fit.slopes)
    ]
    return create_literal_df(
        spark, rows, "term string, coefficient double, listings bigint"
    )


def compare_price_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = 3,
) -> DataFrame:
    """Rank candidate model types and hyperparameters by cross-validation error, and save the best model.

    The metric is the median absolute relative error, averaged over the folds. The best candidate is refitted on all
    houses and saved under ``best_price_model`` for ``FittedCandidate.load``. If there are too few houses for a
    validation split, errors are null and nothing is saved.
    """
    model = _model(spark, data_dir)
    with staged(build_house_features(model.properties, model.details)) as houses:
        errors_by_fold = cross_validate(houses, candidates, folds)
        errors_by_candidate = [
            [fold[index] for fold in errors_by_fold] for index in range(len(candidates))
        ]
        ranked = sorted(
            zip(candidates, errors_by_candidate), key=lambda result: sum(result[1])
        )
        if errors_by_fold:
            with (
                Folder(spark, resolve_output_dir(spark, out_dir)) / BEST_MODEL_NAME
            ).next_version().publishing() as staging_path:
                FittedCandidate.fit(houses, ranked[0][0]).save(staging_path)
    rows = [
        (
            rank,
            *candidate.describe(),
            len(errors),
            fmean(errors) if errors else None,
            max(errors, default=None),
        )
        for rank, (candidate, errors) in enumerate(ranked, 1)
    ]
    schema = "model_rank int, model_kind string, settings string, folds int, cv_error double, worst_fold_error double"
    is_best = (F.col("model_rank") == 1) & F.isnotnull("cv_error")
    return create_literal_df(spark, rows, schema).withColumn("is_best", is_best)
