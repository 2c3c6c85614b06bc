"""Dashboard filter selections for state, city and price."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.rows import alias_columns

ALL = "All"


@dataclass(frozen=True)
class Selection:
    """State, city and price filters. Names must match exactly and the price range is inclusive.

    "All" anywhere in a list disables that filter, an empty list matches nothing, and a range of None allows any price.
    """

    states: Sequence[str] = (ALL,)
    cities: Sequence[str] = (ALL,)
    price_range: Sequence[float] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.states, str) or isinstance(self.cities, str):
            raise TypeError("states and cities are lists of names, not single names")

    def matches(self) -> Column:
        """Return the filter condition on ``state``, ``city`` and, if a range is set, ``price``."""
        location_filter = _isin_or_all("state", self.states) & _isin_or_all(
            "city", self.cities
        )
        return (
            location_filter
            if self.price_range is None
            else location_filter & F.col("price").between(*self.price_range)
        )

    def with_cleared_as_all(self) -> "Selection":
        """Return a copy with empty lists replaced by "All", since the price slider treats them as unfiltered."""
        return replace(self, states=self.states or (ALL,), cities=self.cities or (ALL,))


def _isin_or_all(column: str, values: Sequence[str]) -> Column:
    return F.lit(True) if ALL in values else F.col(column).isin(*values)


def aggregate_by_selection(
    df: DataFrame,
    selections: Mapping[str, Selection],
    build_measures: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Aggregate to one row per named selection in a single pass, including selections that match no rows.

    ``build_measures`` receives a selection's filter condition and must return aggregates that apply it.
    """
    results = (
        F.struct(
            F.lit(name).alias("selection"),
            *alias_columns(build_measures(selection.matches()))
        )
        for name, selection in selections.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
