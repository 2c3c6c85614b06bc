"""Market metrics.

Houses are first pre-aggregated into a *summary*: counts, sums and min/max prices per group. Summaries roll up
losslessly, so names are joined to groups instead of houses and one pass over the houses feeds any number of metrics.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.rows import explode_rows

# Column name for each standard price band in the city-by-band matrix.
BAND_COLUMNS = {
    "Entry-level House": "entry_level",
    "Mid-tier House": "mid_tier",
    "Upper Mid-tier House": "upper_mid_tier",
    "Luxury House": "luxury",
    "Ultra-Luxury House": "ultra_luxury",
    "Super-Luxury House": "super_luxury",
}

TOP_CITIES = 5


def summarize(houses: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate houses into one summary row per group, weighting rows by the ``weight`` column if present."""
    weight = F.col("weight") if "weight" in houses.columns else F.lit(1)
    return houses.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum(weight)).alias("listings"),
        F.sum(F.col("price") * weight).alias("price_sum"),
        F.sum(F.col("sqft") * weight).alias("sqft_sum"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )


def rollup_measures() -> list[Column]:
    """Return the aggregate expressions for a summary: listing count, mean price, mean area and min/max price."""
    return [
        F.zeroifnull(F.sum("listings")).alias("listings"),
        F.try_divide(F.sum("price_sum"), F.sum("listings")).alias("avg_price"),
        F.try_divide(F.sum("sqft_sum"), F.sum("listings")).alias("avg_sqft"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    ]


def roll_up(summary: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate a summary by ``group_cols``, dropping null keys. With no columns, return one grand total row."""
    return (
        (summary.dropna(subset=group_cols) if group_cols else summary)
        .groupBy(*group_cols)
        .agg(*rollup_measures())
    )


def band_shares(summary: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each band's listing count and percentage, overall or per group. Each window has one row per band."""
    bands = roll_up(summary, *group_cols, "house_type")
    with_total = bands.withColumn(
        "total", F.sum("listings").over(Window.partitionBy(*group_cols))
    )
    return with_total.withColumn("share_pct", 100 * F.col("listings") / F.col("total"))


def share_label(count: Column, total: Column) -> Column:
    """Format a label like "12 houses (3.4%)". Rounds half up in integer arithmetic to avoid floating-point error."""
    tenths = F.call_function("div", 2000 * count + total, 2 * total)
    return F.format_string(
        "%d houses (%d.%d%%)", count, F.floor(tenths / 10), tenths % 10
    )


def top_cities_by_price(
    summary: DataFrame, k: int = TOP_CITIES, name_col: str = "city"
) -> DataFrame:
    """Return the k city names with the highest mean price, ranked from 1. Ties are broken by ascending name.

    The limit is applied first, so the unpartitioned window processes at most k rows.
    """
    order = (F.desc("avg_price"), F.asc(name_col))
    top_cities = roll_up(summary, name_col).orderBy(*order).limit(k)
    return top_cities.withColumn(
        "city_rank", F.row_number().over(Window.orderBy(*order))
    )


def band_matrix(summary: DataFrame) -> DataFrame:
    """Pivot to one row per city, with its ``listings`` count and the percentage in each standard band."""

    def share_pct(band: str) -> Column:
        return (
            100
            * F.sum(F.when(F.col("house_type") == band, F.col("listings")).otherwise(0))
            / F.sum("listings")
        )

    shares = (share_pct(band).alias(column) for band, column in BAND_COLUMNS.items())
    return summary.groupBy("city").agg(F.sum("listings").alias("listings"), *shares)


def unpivot_panel(
    panel: DataFrame, metric_cols: Mapping[str, str], label_col: str | None = None
) -> DataFrame:
    """Unpivot a panel to the long format shared by all panels. ``metric_cols`` maps metric names to columns."""
    labels = {
        "label": F.col(label_col).cast("string") if label_col else F.lit(""),
        "house_type": (
            F.col("house_type") if "house_type" in panel.columns else F.lit("")
        ),
    }
    return panel.select(
        explode_rows(
            {"figure": F.lit(metric), **labels, "amount": F.col(column).cast("double")}
            for metric, column in metric_cols.items()
        )
    )
