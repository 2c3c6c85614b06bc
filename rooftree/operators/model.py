"""The five-table reporting model and its joins."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    skew_join,
    prefilter_by_keys,
    prefilter_with_pushdown,
)
from rooftree.operators.selection import ALL, Selection
from rooftree.sources.schemas import CITIES, DETAILS, HOUSE_TYPES, PROPERTIES, STATES

WIDE_COLUMNS = (
    "house_id",
    "price",
    "sqft",
    "street",
    "state",
    "city",
    "house_type",
    "min_price",
    "max_price",
    "bedrooms",
    "bathrooms",
)


class Model:
    """The model's tables, loaded lazily through a ``read`` function such as ``Warehouse.read`` or ``spark.table``."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @cached_property
    def states(self) -> DataFrame:
        """One row per state."""
        return self.read(STATES)

    @cached_property
    def cities(self) -> DataFrame:
        """One row per city within a state."""
        return self.read(CITIES)

    @cached_property
    def house_types(self) -> DataFrame:
        """One row per price band."""
        return self.read(HOUSE_TYPES)

    @cached_property
    def properties(self) -> DataFrame:
        """One row per house."""
        return self.read(PROPERTIES)

    @cached_property
    def details(self) -> DataFrame:
        """Room counts. The table has no primary key, so a house may have any number of rows."""
        return self.read(DETAILS)

    def selected(self, selection: Selection) -> DataFrame:
        """Return the houses matching a dashboard selection, with dimension names. This is the input to every panel."""
        houses = self.properties
        for column, dim_df, values in (
            ("state", self.states, selection.states),
            ("city", self.cities, selection.cities),
        ):
            if ALL not in values:
                houses = prefilter_with_pushdown(
                    houses, dim_df.filter(F.col(column).isin(*values)), f"{column}_id"
                )
        return self.with_names(houses).filter(selection.matches())

    def only_for(self, houses: DataFrame) -> "Model":
        """Return a model for querying these houses. If they are few, ``details`` is prefiltered before any shuffle."""
        details = prefilter_by_keys(self.details, houses, ["house_id"])
        return Model(lambda name: details if name == DETAILS else self.read(name))

    def with_state(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the state name by joining on ``state_id``."""
        return df.join(broadcast_if_small(self.states), "state_id", how)

    def with_city(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the city name by joining on ``city_id``."""
        return df.join(broadcast_if_small(self.cities).drop("state_id"), "city_id", how)

    def with_band(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the price band's name and bounds by joining on ``house_type_id``."""
        return df.join(broadcast_if_small(self.house_types), "house_type_id", how)

    def with_names(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the state, city and price band dimensions on each row's own foreign keys."""
        return self.with_band(self.with_city(self.with_state(df, how), how), how)

    def with_city_and_its_state(self, df: DataFrame) -> DataFrame:
        """Add each row's city and that city's state, ignoring the row's own ``state_id``."""
        return self.with_state(
            df.drop("state_id").join(broadcast_if_small(self.cities), "city_id")
        )

    def with_room_counts(
        self, houses: DataFrame, *room_cols: str, how: str
    ) -> DataFrame:
        """Return one row per house and distinct value of ``room_cols``, with the detail row count as ``weight``.

        Weighted aggregates over the result equal unweighted ones over the full join, but fan-out is limited to a few
        rows per house. In a left join, a house without room counts gets a weight of 1.
        """
        counts = self.details.groupBy("house_id", *room_cols).agg(
            F.count("*").alias("weight")
        )
        return houses.join(counts, "house_id", how).fillna(1, "weight")

    def with_rooms(self, houses: DataFrame, how: str) -> DataFrame:
        """Join houses to their room counts, one row per detail row. A left join keeps one row for a house with none."""
        details = self.details.filter(F.isnotnull("house_id"))
        join_type = "right" if how == "left" else how
        return skew_join(
            details,
            houses,
            ["house_id"],
            join_type,
            find_hot_keys(details, ["house_id"]),
        )

    def wide(self, houses: DataFrame | None = None) -> DataFrame:
        """Build the denormalised dashboard table for all houses, or for ``houses``, which must have dimension names."""
        houses = self.with_names(self.properties) if houses is None else houses
        return self.with_rooms(houses, "left").select(*WIDE_COLUMNS)
