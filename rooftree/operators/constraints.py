"""Check the data model's relational constraints, since Parquet does not enforce them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import filter_new_rows
from rooftree.operators.rows import explode_rows, alias_columns, union_all
from rooftree.sources.schemas import CITIES, DETAILS, HOUSE_TYPES, PROPERTIES, STATES


@dataclass(frozen=True)
class TableConstraints:
    """A table's primary key, NOT NULL columns, maximum string lengths, and the parent table of each foreign key."""

    key: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)


# Constraints for each table in the model. Length limits are in characters.
MODEL_CONSTRAINTS = {
    STATES: TableConstraints("state_id", ("state_id", "state"), {"state": 100}),
    CITIES: TableConstraints(
        "city_id", ("city_id", "city"), {"city": 100}, {"state_id": STATES}
    ),
    HOUSE_TYPES: TableConstraints(
        "house_type_id", ("house_type_id", "house_type"), {"house_type": 50}
    ),
    PROPERTIES: TableConstraints(
        "house_id",
        ("house_id", "price", "sqft"),
        {"house_id": 10, "street": 200},
        {"city_id": CITIES, "house_type_id": HOUSE_TYPES},
    ),
    DETAILS: TableConstraints(
        None, ("bedrooms", "bathrooms"), {"house_id": 10}, {"house_id": PROPERTIES}
    ),
}


def find_violations(
    read_table: Callable[[str], DataFrame],
    constraints: Mapping[str, TableConstraints] = MODEL_CONSTRAINTS,
) -> DataFrame:
    """Return one row per table, column, violated constraint and offending value, with the number of affected rows."""
    tables = {name: read_table(name) for name in constraints}
    row_violations, violation_counts = [], []
    for name, table_constraints in constraints.items():
        df = tables[name]
        checks = [
            _violation_columns(name, column, "not_null", F.when(F.isnull(column), ""))
            for column in table_constraints.required
        ]
        for column, max_length in table_constraints.max_lengths.items():
            checks.append(
                _violation_columns(
                    name,
                    column,
                    "length",
                    F.when(F.length(column) > max_length, F.col(column)),
                )
            )
        if checks:
            row_violations.append(
                df.select(explode_rows(checks)).filter(F.isnotnull("bad_value"))
            )
        if table_constraints.key:
            duplicate_keys = _value_counts(df, table_constraints.key).filter(
                F.col("count") > 1
            )
            violation_counts.append(
                duplicate_keys.select(
                    *alias_columns(
                        _violation_columns(
                            name,
                            table_constraints.key,
                            "primary_key",
                            F.col(table_constraints.key),
                        )
                    ),
                    "count"
                )
            )
        for column, parent in table_constraints.parents.items():
            orphans = filter_new_rows(
                _value_counts(df, column), tables[parent], [column]
            )
            violation_counts.append(
                orphans.select(
                    *alias_columns(
                        _violation_columns(name, column, "foreign_key", F.col(column))
                    ),
                    "count"
                )
            )
    if row_violations:
        violation_counts.append(
            union_all(row_violations)
            .groupBy("table_name", "column_name", "rule_name", "bad_value")
            .count()
        )
    return union_all(violation_counts).withColumnRenamed("count", "row_count")


def _violation_columns(
    table: str, column: str, rule_name: str, bad_value: Column
) -> dict[str, Column]:
    return {
        "table_name": F.lit(table),
        "column_name": F.lit(column),
        "rule_name": F.lit(rule_name),
        "bad_value": bad_value.cast("string"),
    }


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.isnotnull(column)).groupBy(column).count()
