"""A model of how likely a departing flight is to arrive late."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODES = ["uniqueCarrier", "origin", "dest"]
LATE_MINUTES = 15


def departures(flights: DataFrame) -> DataFrame:
    """What the model knows of each flight that arrived where it should, and whether it was ``late``."""
    flown = flights.filter(~(F.col("canceled") > 0) & ~(F.col("diverted") > 0))
    return flown.select("file_name", "line_no", F.col("date.year").alias("year"),
                        F.col("times.depDelay").cast("double").alias("depDelay"), *CODES,
                        (F.col("times.arrDelay") >= LATE_MINUTES).alias("late"))


def train_lateness(past: DataFrame, out: str) -> PipelineModel | None:
    """Fit late arrivals on departure delay, carrier, origin and destination, and store the model under ``out``.

    A logistic regression whose weights, but not its intercept, are held down by
    half the sum of their squares, against the summed loss of all flights.
    Flights that are alike in everything train as one row with their number as
    weight, so the passes run over kinds of flights instead of flights. Without
    both late and punctual flights there is nothing to learn, and no model.
    """
    kinds = past.groupBy("depDelay", *CODES, F.col("late").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("n")).persist()
    try:
        total, late = kinds.agg(F.sum("n"), F.sum(F.col("n") * F.col("label"))).first()
        if not total or late in (0, total):
            return None
        named, numbered, bits = ([f"{c}_{kind}" for c in CODES] for kind in ("name", "no", "is"))
        names = ", ".join(f"concat('=', {c}) AS {n}" for c, n in zip(CODES, named))
        model = Pipeline(stages=[
            SQLTransformer(statement=f"SELECT *, {names} FROM __THIS__"),  # the encoder takes no empty names
            StringIndexer(inputCols=named, outputCols=numbered, handleInvalid="keep"),  # new codes get a weight of 0
            OneHotEncoder(inputCols=numbered, outputCols=bits, dropLast=False),
            VectorAssembler(inputCols=["depDelay", *bits], outputCol="features"),
            # Spark divides the loss by the number of flights, so the penalty is divided too.
            LogisticRegression(weightCol="n", regParam=1 / total, standardization=False, maxIter=1000, tol=1e-8),
        ]).fit(kinds)
    finally:
        kinds.unpersist()
    model.save(out)
    return model


def score_lateness(model: PipelineModel | None, flights: DataFrame) -> DataFrame:
    """``flights`` with ``risk``, their probability of being late; NULL without a model."""
    if model is None:
        return flights.withColumn("risk", F.lit(None).cast("double"))
    return model.transform(flights).withColumn("risk", vector_to_array("probability")[1]).select(*flights.columns, "risk")
