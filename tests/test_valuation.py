"""Tests for the price models: agreement with ordinary least squares, holdout accuracy, and no data leakage."""

from math import inf, log
from statistics import median

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from rooftree.operators.model import Model
from rooftree.operators.model_selection import (
    CANDIDATES,
    Candidate,
    FittedCandidate,
    fit_target_encoding,
    apply_target_encoding,
)
from rooftree.operators.valuation import build_house_features
from rooftree.plans import valuation
from rooftree.plans.cleaning_sql import DATED_CLEAN_LISTINGS
from rooftree.sources.schemas import DETAILS, PROPERTIES, RAW_LISTINGS
from rooftree.sources.warehouse import Warehouse
from tests import brute_force
from tests.compare import assert_rows_equal, run_sql
from tests.tables import create_df, make_raw_row, read_rows

FORECAST_LISTINGS = f"""
SELECT house_id, scraped_at, price, scraped_at >= '2024-10-01' AS later
FROM ({DATED_CLEAN_LISTINGS}) WHERE price BETWEEN 1 AND 99000000 AND sqft > 0
"""


def is_held_out(house) -> bool:
    return house.house_id.endswith(("0", "5"))


def median_relative_error(rows: list, prediction: float | None = None) -> float:
    return median(
        abs((prediction or row.predicted_price) - row.price) / row.price for row in rows
    )


def assert_valid_predictions(rows: list, training_prices: list) -> None:
    assert all(0 < row.predicted_price < inf for row in rows)
    if len(training_prices) >= 1000:
        assert median_relative_error(rows) <= 0.55 * median_relative_error(
            rows, median(training_prices)
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_regression_matches_least_squares_with_city_dummies(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = """SELECT city_id, ln(price), ln(sqft), bedrooms, bathrooms FROM model_properties
                   JOIN model_details USING (house_id) WHERE price > 0 AND sqft > 0 AND city_id NOTNULL"""
    rows = np.array(run_sql(statement, data_dir).fetchall())
    design_matrix = np.hstack([rows[:, 2:], rows[:, :1] == np.unique(rows[:, 0])])
    slopes = np.linalg.lstsq(design_matrix, rows[:, 1])[0][:3].tolist()
    expected = [
        (term, slope, len(rows))
        for term, slope in zip(("log_sqft", "bedrooms", "bathrooms"), slopes)
    ]
    assert_rows_equal(valuation.price_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("houses", "area", "bathrooms"),
    [
        (0, lambda n: 500 + n, lambda n: n % 5),
        (3, lambda n: 500 + n, lambda n: n % 5),
        (60, lambda n: 500 + n, lambda n: 2 * (n % 4) + n % 3),
        (60, lambda n: 777 + n % 3, lambda n: n % 5),
    ],
    ids=["no houses", "one house per city", "collinear rooms", "one area per city"],
)
def test_undetermined_coefficients_are_null(spark, make_dir, houses, area, bathrooms):
    input_dir = make_dir(
        model_properties=[
            (str(n), 1e5 + n * n, float(area(n)), 1, n % 3, 1, None)
            for n in range(houses)
        ],
        model_details=[(str(n), n % 4, bathrooms(n)) for n in range(houses)],
    )
    assert_rows_equal(
        valuation.price_regression(spark, input_dir).drop("term"), [(None, houses)] * 3
    )


def test_estimates_cover_holdout_set_and_beat_baseline(spark, data_dir, out):
    valid_houses = [
        house
        for house in read_rows(data_dir, PROPERTIES)
        if house.price > 0 and house.sqft > 0
    ]
    estimates = valuation.estimate_prices(spark, data_dir, out.root).collect()
    assert_rows_equal(
        [row[:2] for row in estimates],
        [house[:2] for house in valid_houses if is_held_out(house)],
    )
    assert_valid_predictions(
        estimates, [house.price for house in valid_houses if not is_held_out(house)]
    )
    assert out.read("price_estimate_error").first().houses == len(estimates)


def test_forecasts_cover_test_period_and_beat_baseline(spark, data_dir, out):
    listings = run_sql(FORECAST_LISTINGS, data_dir).fetchall()
    forecasts = valuation.forecast_house_prices(spark, data_dir, out.root).collect()
    assert_rows_equal(
        [row[:3] for row in forecasts], [row[:3] for row in listings if row[3]]
    )
    assert_valid_predictions(forecasts, [row[2] for row in listings if not row[3]])
    assert out.read("price_forecast_error").first().houses == len(forecasts)


def test_holdout_prices_and_bands_do_not_leak_into_estimates(
    spark, small_dir, make_dir
):
    altered_houses = [
        house._replace(
            price=house.price * 9 if is_held_out(house) else house.price,
            house_type_id=None,
        )
        for house in read_rows(small_dir, PROPERTIES)
    ]
    altered_dir = make_dir(
        model_properties=altered_houses, model_details=read_rows(small_dir, DETAILS)
    )
    assert_rows_equal(
        *(
            valuation.estimate_prices(spark, input_dir).drop("price")
            for input_dir in (small_dir, altered_dir)
        )
    )


def test_future_prices_do_not_leak_into_forecasts(spark, small_dir, make_dir):
    raw = read_rows(small_dir, RAW_LISTINGS)
    input_dirs = (
        make_dir(
            raw_listings=[
                row._replace(price=price) if row.scraped_at.month >= 10 else row
                for row in raw
            ]
        )
        for price in ("$1", "$5,000,000")
    )
    assert_rows_equal(
        *(
            valuation.forecast_house_prices(spark, input_dir).drop("price")
            for input_dir in input_dirs
        )
    )


def test_estimate_is_null_without_training_data(spark, make_dir):
    input_dir = make_dir(model_properties=[("10", 1e5, 900.0, None, None, None, None)])
    assert_rows_equal(valuation.estimate_prices(spark, input_dir), [("10", 1e5, None)])


def test_saved_model_scores_new_houses_and_error_is_reported(spark, sample_dir, out):
    estimates = valuation.estimate_prices(spark, sample_dir, out.root).collect()
    assert out.read("price_estimate_error").first().median_error == pytest.approx(
        median_relative_error(estimates), rel=0.02
    )
    sizes = ((900, 3.0), (3000, 3.0), (1e300, 2e9))
    houses = [
        (log(sqft), bedrooms, 2.0, 0.0, "unseen", "unseen") for sqft, bedrooms in sizes
    ]
    schema = "log_sqft double, bedrooms double, bathrooms double, rooms_unknown double, state string, city string"
    small, large, outlier = sorted(
        valuation.load_saved_model(out)
        .predict(create_df(spark, houses, schema))
        .collect()
    )
    assert (
        0 < small.predicted_price < large.predicted_price
        and 0 < outlier.predicted_price < inf
    )


def test_best_candidate_is_ranked_first_and_saved(spark, sample_dir, tmp_path):
    ranking = valuation.compare_price_models(spark, sample_dir, str(tmp_path)).collect()
    assert sorted(row[1:3] for row in ranking) == sorted(
        candidate.describe() for candidate in CANDIDATES
    )
    assert [row.cv_error for row in ranking] == sorted(row.cv_error for row in ranking)
    assert [row.model_rank for row in ranking if row.is_best] == [1]

    model = Model(Warehouse(spark, sample_dir).read)
    (saved_path,) = (tmp_path / valuation.BEST_MODEL_NAME).iterdir()
    scored_df = FittedCandidate.load(spark, str(saved_path)).predict(
        build_house_features(model.properties, model.details)
    )
    rows = scored_df.select(
        "price", F.exp("predicted_log_price").alias("predicted_price")
    ).collect()
    baseline_error = median_relative_error(rows, median(row.price for row in rows))
    assert median_relative_error(rows) <= ranking[0].cv_error <= 0.55 * baseline_error


@pytest.mark.parametrize(
    ("price", "winner"),
    [
        (lambda sqft: 250.0 * sqft, "LinearRegression"),
        (lambda sqft: 9e5 if 1200 < sqft < 2400 else 2e5, "DecisionTreeRegressor"),
    ],
    ids=["proportional", "stepped"],
)
def test_best_fitting_model_type_is_selected(spark, make_dir, price, winner):
    areas = [500.0 + 300 * (n % 10) for n in range(300)]
    houses = [
        (str(n), price(sqft), sqft, None, n % 7 or None, None, None)
        for n, sqft in enumerate(areas)
    ]
    input_dir = make_dir(
        model_properties=[
            *houses,
            ("free", 0.0, 900.0, 1, 1, 1, None),
            ("lot", 1e5, 0.0, 1, 1, 1, None),
        ],
        model_details=[(None, 1, 1), *[(str(n), 3, 2) for n in range(200)] * 2],
    )
    candidates = [
        Candidate(LinearRegression, {"regParam": 0.001}),
        Candidate(DecisionTreeRegressor, {"maxDepth": 2}),
    ]
    best = (
        valuation.compare_price_models(spark, input_dir, candidates=candidates, folds=2)
        .filter("is_best")
        .first()
    )
    assert best.model_kind == winner and best.cv_error < 0.01


def test_no_model_is_selected_with_too_few_houses(spark, make_dir):
    ranking_df = valuation.compare_price_models(
        spark, make_dir(model_properties=[("1", 1e5, 900.0, 1, 1, 1, None)])
    )
    assert_rows_equal(
        ranking_df.select("folds", "cv_error", "is_best").distinct(), [(0, None, False)]
    )


def test_target_encoding_keeps_cities_distinct_at_high_cardinality(spark):
    num_cities = 2**18 + 1
    houses_df = spark.range(num_cities).selectExpr(
        "'QA' AS state", "string(id) AS city", "double(id) AS log_price"
    )
    unseen_df = spark.range(1).selectExpr(
        "'ZZ' AS state", "'unseen' AS city", f"double({num_cities // 2}) AS log_price"
    )
    encoded_df = apply_target_encoding(
        houses_df.union(unseen_df), fit_target_encoding(houses_df)
    )
    assert (
        encoded_df.filter(
            f"city_level = (log_price - {num_cities // 2}) / 4 AND state_level = 0"
        ).count()
        == num_cities + 1
    )


def test_new_listing_predictions_beat_baseline(spark, sample_dir):
    stored_by_id = {row.house_id: row for row in read_rows(sample_dir, PROPERTIES)}
    listings = brute_force.clean_raw_listings(read_rows(sample_dir, RAW_LISTINGS))
    scored_rows = valuation.score_new_listings(spark, sample_dir).collect()
    expected = [
        (house.house_id, house.price)
        for house in listings
        if house.sqft > 0 and house.house_id not in stored_by_id
    ]
    assert_rows_equal([(row.house_id, row.price) for row in scored_rows], expected)
    priced_rows = [row for row in scored_rows if row.price > 0]
    median_price = median(
        row.price for row in stored_by_id.values() if row.price > 0 and row.sqft > 0
    )
    assert median_relative_error(priced_rows) <= 0.55 * median_relative_error(
        priced_rows, median_price
    )


def test_scoring_needs_only_saved_model_and_ignores_asking_price(spark, make_dir, out):
    cities = [(3, "Ashby", 9), (7, "ASHBY", 4), (8, "Ashby", 4)]
    location_tables = {"model_states": [(4, "qa "), (9, "QA")], "model_cities": cities}
    training_houses = [
        (str(n), 200.0 * sqft, sqft, 4, 7, 1, None)
        for n, sqft in enumerate([1000.0, 2000.0, 3000.0])
    ]
    assert valuation.score_new_listings(
        spark, make_dir(model_properties=training_houses, **location_tables), out.root
    ).isEmpty()
    raw = [
        make_raw_row(1, "a", "$1"),
        make_raw_row(2, "b", "$9,000,000"),
        make_raw_row(3, "c", address="1 A St, Ashby, ZZ 12345"),
    ]
    input_dir = make_dir(
        raw_listings=[*raw, make_raw_row(4, "no_area", details="3 bds2 ba0 sqft")],
        **location_tables,
    )
    scored_df = valuation.score_with_saved_model(spark, input_dir, out.root)
    scored_df = scored_df.withColumn("predicted_price", F.round("predicted_price"))
    assert_rows_equal(
        scored_df,
        [
            ("a", 4, 7, 1, 3e5),
            ("b", 4, 7, 9_000_000, 3e5),
            ("c", None, None, 300_000, 3e5),
        ],
    )
    assert {
        row.predicted_price
        for row in valuation.score_new_listings(spark, input_dir).collect()
    } == {None}
