"""Select among Spark ML price models by cross-validation."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
    Regressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.operators.joins import broadcast_if_small, skew_join
from rooftree.operators.rows import explode_rows
from rooftree.operators.valuation import STORED_HOUSE_FEATURES, median_error
from rooftree.sources.scratch import materialize_as_parquet

PLACE_COLUMNS = ("state", "city")

# Shrinks a place's target encoding towards zero, as if it had this many extra houses of average price.
SMOOTHING = 3.0


@dataclass(frozen=True)
class Candidate:
    """A regressor class with one set of hyperparameters."""

    kind: type[Regressor]
    settings: Mapping[str, float | str]

    def regressor(self, prediction_col: str = "predicted_log_price") -> Regressor:
        """Build a log price estimator that writes its prediction to ``prediction_col``."""
        return self.kind(
            labelCol="log_price", predictionCol=prediction_col, **self.settings
        )

    def describe(self) -> tuple[str, str]:
        """Return the regressor's class name and its formatted hyperparameters."""
        return self.kind.__name__, ", ".join(
            f"{name}={value}" for name, value in self.settings.items()
        )


CANDIDATES = (
    Candidate(LinearRegression, {"regParam": 0.001}),
    Candidate(LinearRegression, {"regParam": 0.3}),
    Candidate(DecisionTreeRegressor, {"maxDepth": 4, "seed": 1}),
    Candidate(DecisionTreeRegressor, {"maxDepth": 8, "seed": 1}),
    Candidate(
        RandomForestRegressor,
        {"maxDepth": 4, "numTrees": 8, "featureSubsetStrategy": "0.7", "seed": 1},
    ),
    Candidate(
        RandomForestRegressor,
        {"maxDepth": 7, "numTrees": 8, "featureSubsetStrategy": "0.7", "seed": 1},
    ),
)


def fit_target_encoding(houses: DataFrame) -> DataFrame:
    """Compute and materialize each state's and city's smoothed mean ``log_price`` offset from the global mean."""
    global_mean = houses.agg(F.avg("log_price")).first()[0]
    places = houses.select(
        "log_price",
        explode_rows(
            {"kind": F.lit(col), "place": F.col(col)} for col in PLACE_COLUMNS
        ),
    )
    encoding = F.sum(F.col("log_price") - global_mean) / (F.count("*") + SMOOTHING)
    return materialize_as_parquet(
        places.groupBy("kind", "place").agg(encoding.alias("level"))
    )


def apply_target_encoding(houses: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add ``state_level`` and ``city_level``, or 0 for unseen places. Uses a join, so cardinality is not limited."""
    for col in PLACE_COLUMNS:
        lookup = broadcast_if_small(encodings).filter(F.col("kind") == col)
        houses = skew_join(
            houses,
            lookup.selectExpr(f"place AS {col}", f"level AS {col}_level"),
            [col],
            "left",
        )
    return houses.fillna(0.0, [f"{col}_level" for col in PLACE_COLUMNS])


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(
        inputCols=[*STORED_HOUSE_FEATURES, "state_level", "city_level"],
        outputCol="features",
    )


@dataclass(frozen=True)
class FittedCandidate:
    """A fitted Spark ML pipeline and its target encoding table."""

    levels: DataFrame
    pipeline: PipelineModel

    @classmethod
    def fit(cls, houses: DataFrame, candidate: Candidate) -> "FittedCandidate":
        """Fit the candidate on all the houses."""
        labelled = houses.withColumn("log_price", F.ln("price"))
        encodings = fit_target_encoding(labelled)
        with _cached(apply_target_encoding(labelled, encodings)) as encoded:
            return cls(
                encodings,
                Pipeline(stages=[_build_assembler(), candidate.regressor()]).fit(
                    encoded
                ),
            )

    def predict(self, houses: DataFrame) -> DataFrame:
        """Add ``predicted_log_price``."""
        return self.pipeline.transform(apply_target_encoding(houses, self.levels))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.levels.write.parquet(f"{path}/levels")
        self.pipeline.save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedCandidate":
        """Load a model written by ``save``."""
        return cls(
            spark.read.parquet(f"{path}/levels"), PipelineModel.load(f"{path}/pipeline")
        )


@contextmanager
def _cached(frame: DataFrame) -> Iterator[DataFrame]:
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def cross_validate(
    houses: DataFrame, candidates: Sequence[Candidate], num_folds: int
) -> list[list[float]]:
    """Return every candidate's median error per non-empty fold, or an empty list if there are fewer than two.

    Folds are assigned by hashing the house id, so they are reproducible. The target encoding is refit on each fold's
    training set only, and all candidates share that encoding and one scoring pass. One fold is cached at a time.
    """
    spark = houses.sparkSession
    labelled = houses.withColumns(
        {"log_price": F.ln("price"), "fold": F.pmod(F.xxhash64("house_id"), num_folds)}
    )
    non_empty_folds = sorted(
        row.fold for row in labelled.select("fold").distinct().collect()
    )

    def evaluate_fold(fold: int) -> list[float]:
        training = labelled.filter(F.col("fold") != fold)
        validation = labelled.filter(F.col("fold") == fold)
        encodings = fit_target_encoding(training)
        assembler = _build_assembler()
        output_cols = [f"prediction_{index}" for index in range(len(candidates))]
        with _cached(
            assembler.transform(apply_target_encoding(training, encodings)).select(
                "features", "log_price"
            )
        ) as encoded:
            fit_tasks = (
                partial(candidate.regressor(col).fit, encoded)
                for candidate, col in zip(candidates, output_cols)
            )
            models = run_concurrently(spark, *fit_tasks)
        predictions = PipelineModel([assembler, *models]).transform(
            apply_target_encoding(validation, encodings)
        )
        return list(
            predictions.agg(*(median_error(F.exp(col)) for col in output_cols)).first()
        )

    return (
        [evaluate_fold(fold) for fold in non_empty_folds]
        if len(non_empty_folds) > 1
        else []
    )
