"""Jobs that compute the data for the dashboard's table, filter controls and panels.

The dashboard shows the houses whose state, city and price band are all known. A house is counted once per detail row
(room counts), or once if it has none. By default, all houses are selected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators import market
from rooftree.operators.market import unpivot_panel, roll_up, summarize
from rooftree.operators.model import Model
from rooftree.operators.rows import explode_rows, profile_columns, union_all
from rooftree.operators.selection import ALL, Selection, aggregate_by_selection
from rooftree.sources.scratch import checkpoint_reliably
from rooftree.sources.warehouse import Warehouse

DIMENSION_COLUMNS = ("state", "city", "house_type")
DEFAULT_SELECTIONS = {"all": Selection()}
DEFAULT_CITY_LISTS = {"cities": (ALL,)}

# Tick interval for each chart axis, and mark interval for the price slider.
AXIS_STEPS = {"sqft": 2_000, "price": 5_000_000}
SLIDER_MARK_STEP = 500_000


def _model(spark: SparkSession, data_dir: str) -> Model:
    return Model(Warehouse(spark, data_dir).read)


def _summarize_with_names(model: Model, houses: DataFrame) -> DataFrame:
    return model.with_names(summarize(houses, "state_id", "city_id", "house_type_id"))


def _with_row_weights(model: Model, houses: DataFrame) -> DataFrame:
    return model.with_room_counts(houses, how="left")


def listing_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five model tables into the denormalized wide table that the dashboard uses."""
    return _model(spark, data_dir).wide()


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table's row count, and each column's data type and non-null count."""
    return profile_columns(listing_wide(spark, data_dir))


def filter_listings(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Filter the wide table to the selected states, cities and price range."""
    model = _model(spark, data_dir)
    houses = model.selected(selection)
    return model.only_for(houses).wide(houses).drop("min_price", "max_price")


def filter_options(
    spark: SparkSession,
    data_dir: str,
    city_lists: Mapping[str, Sequence[str]] = DEFAULT_CITY_LISTS,
) -> DataFrame:
    """Return the state filter options, and the city options for each named list of states.

    Only places that have houses are included.
    """
    model = _model(spark, data_dir)
    options = {"states": F.col("state")}
    options |= {
        name: F.when(Selection(states).matches(), F.col("city"))
        for name, states in city_lists.items()
    }
    option_rows = explode_rows(
        {"list_name": F.lit(name), "option_name": option}
        for name, option in options.items()
    )
    return (
        _summarize_with_names(model, model.properties)
        .select(option_rows)
        .dropna()
        .distinct()
    )


def price_bounds(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Return each selection's minimum and maximum price, for the price slider. A cleared filter matches all places."""

    def build_bound_aggs(is_selected: Column) -> dict[str, Column]:
        return {
            "lowest_price": F.min(F.when(is_selected, F.col("price"))),
            "highest_price": F.max(F.when(is_selected, F.col("price"))),
        }

    model = _model(spark, data_dir)
    effective_selections = {
        name: selection.with_cleared_as_all() for name, selection in selections.items()
    }
    return aggregate_by_selection(
        model.with_names(model.properties), effective_selections, build_bound_aggs
    )


def price_slider_marks(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    step: int = SLIDER_MARK_STEP,
) -> DataFrame:
    """Return the labelled price slider marks, each with the number of houses in the price bucket that starts there.

    The marks are contiguous from the bucket of the lowest price to that of the highest, including empty buckets.
    """
    houses = _model(spark, data_dir).selected(selection.with_cleared_as_all())
    bucket_counts = checkpoint_reliably(
        houses.groupBy((F.floor(F.col("price") / step) * step).alias("mark")).count()
    )
    min_mark, max_mark = bucket_counts.agg(F.min("mark"), F.max("mark")).first()
    marks = (
        spark.range(0)
        if min_mark is None
        else spark.range(min_mark, max_mark + 1, step)
    ).toDF("mark")
    label = F.concat(F.lit("$"), F.format_number("mark", 0)).alias("label")
    marks_with_counts = marks.join(bucket_counts, "mark", "left")
    return marks_with_counts.select(
        "mark", label, F.zeroifnull("count").alias("houses")
    ).orderBy("mark")


def dashboard_gauges(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Compute the listing count, mean price and mean area of every selection in a single pass."""

    def build_gauge_aggs(is_selected: Column) -> dict[str, Column]:
        weight = F.when(is_selected, F.col("weight"))
        return {
            "listings": F.zeroifnull(F.sum(weight)),
            "avg_price": F.sum(weight * F.col("price")) / F.sum(weight),
            "avg_sqft": F.sum(weight * F.col("sqft")) / F.sum(weight),
        }

    model = _model(spark, data_dir)
    return aggregate_by_selection(
        model.with_names(_with_row_weights(model, model.properties)),
        selections,
        build_gauge_aggs,
    )


def axis_ranges(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    steps: Mapping[str, int] = AXIS_STEPS,
) -> DataFrame:
    """Return the first and last tick of the area and price axes for a selection, in multiples of the step size."""
    extents = explode_rows(
        {
            "measure_name": F.lit(measure),
            "step_size": F.lit(step).cast("bigint"),
            "low_bucket": F.floor(F.min(measure) / step),
            "high_bucket": F.floor(F.max(measure) / step),
        }
        for measure, step in steps.items()
    )
    return _model(spark, data_dir).selected(selection).agg(extents)


def city_type_crosstab(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return one row per city with the percentage of its listings in each price band."""
    model = _model(spark, data_dir)
    houses = model.selected(selection)
    return market.band_matrix(
        _with_row_weights(model.only_for(houses), houses).withColumnRenamed(
            "weight", "listings"
        )
    )


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of measures over state, city and price band, so any single-value or "All" filter is a lookup.

    ``grain`` has one digit per dimension: 1 if it is grouped by, 0 if it is rolled up. This distinguishes an "All"
    subtotal from a place that is actually named "All".
    """
    model = _model(spark, data_dir)
    grain = F.concat(
        *((1 - F.grouping(dimension)).cast("string") for dimension in DIMENSION_COLUMNS)
    )
    cube = _summarize_with_names(
        model, _with_row_weights(model, model.properties)
    ).cube(*DIMENSION_COLUMNS)
    totals = cube.agg(grain.alias("grain"), *market.rollup_measures()).filter(
        F.col("listings") > 0
    )
    return totals.fillna(ALL, DIMENSION_COLUMNS).select(
        "grain", *totals.drop("grain").columns
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute every panel for one selection as a single long-format table.

    All panels are derived from the same checkpointed summary, so they are consistent with each other.
    """
    model = _model(spark, data_dir)
    selected_houses = model.selected(selection)
    houses = model.only_for(selected_houses).with_room_counts(
        selected_houses, "bedrooms", how="left"
    )
    summary = checkpoint_reliably(summarize(houses, "city", "house_type", "bedrooms"))
    by_bedrooms = roll_up(summary, "bedrooms")
    return union_all(
        [
            unpivot_panel(
                roll_up(summary),
                {"total": "listings", "avg_price": "avg_price", "avg_sqft": "avg_sqft"},
            ),
            unpivot_panel(
                market.band_shares(summary),
                {"houses": "listings", "share_pct": "share_pct"},
            ),
            unpivot_panel(
                market.top_cities_by_price(summary), {"top_city": "avg_price"}, "city"
            ),
            unpivot_panel(
                market.band_shares(summary, "city"),
                {"city_share_pct": "share_pct"},
                "city",
            ),
            unpivot_panel(
                by_bedrooms,
                {"bedroom_price": "avg_price", "bedroom_sqft": "avg_sqft"},
                "bedrooms",
            ),
        ]
    )
