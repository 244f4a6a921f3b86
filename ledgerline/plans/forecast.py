"""Next-month forecasts: feature selection, time split, least squares, scoring.

The regression is ordinary least squares with an intercept and no penalty.
Rows never leave the executors: every task reduces its share to a small triangle
by QR decomposition, and only merged triangles reach the driver, where they are
solved for the minimum-norm coefficients. Predictions are a plain column
expression, so scoring is a projection that runs in whole-stage code.

Fitted models and run summaries are kept under the warehouse: a model per
run id (ordered feature list, coefficients, intercept) and an append-only
table of runs, from which scoring picks the newest training run by name.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.ordering import global_row_number
from ledgerline.sources.records import append_record, record_table
from ledgerline.sources.warehouse import publish_table, table_location

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
LABEL_PREFIX = "y_"
# Singular values of the standardised features below this share of the largest
# are treated as exact collinearity.
RCOND = 1e-12


def numeric_features(df: DataFrame, target: str) -> list[str]:
    """All numeric columns in table order except the target and every label (``y_*``)."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and f.name != target and not f.name.startswith(LABEL_PREFIX)
    ]


def training_frame(df: DataFrame, target: str, features: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Rows usable for training and the ordered feature list.

    Columns NULL in every row are ignored; then rows with a NULL feature or
    target are dropped.
    """
    frame, feats, _ = _usable_rows(df, target, features)
    return frame, feats


def _usable_rows(df: DataFrame, target: str, features: list[str] | None) -> tuple[DataFrame, list[str], int]:
    """Usable rows, kept features and the usable row count, in one pass when no column is all NULL."""
    feats = list(features) if features is not None else numeric_features(df, target)
    complete = F.lit(True)
    for c in (*feats, target):
        complete = complete & F.col(c).isNotNull()
    stats = df.agg(*[F.count(c).alias(c) for c in feats], F.count_if(complete).alias("_usable")).first()
    kept = [c for c in feats if stats[c] > 0]
    frame = df.dropna(subset=[*kept, target])
    n = stats["_usable"] if len(kept) == len(feats) else frame.count()
    return frame, kept, n


def chronological_split(df: DataFrame, order_keys: list[str], ratio: float = 0.8, n: int | None = None) -> DataFrame:
    """Label the first ``floor(ratio * n)`` rows in time order 'train', the rest 'test'.

    ``n`` is the row count of ``df`` when the caller already knows it.
    """
    n = df.count() if n is None else n
    numbered = global_row_number(df, [F.col(k).asc_nulls_last() for k in order_keys], "_row")
    split = F.when(F.col("_row") <= F.lit(train_rows(n, ratio)), F.lit("train")).otherwise(F.lit("test"))
    return numbered.withColumn("split", split).drop("_row")


def train_rows(n: int, ratio: float) -> int:
    """``floor(ratio * n)``, computed exactly for a decimal ratio."""
    return math.floor(Fraction(str(ratio)) * n)


@dataclass
class LinearModel:
    """A fitted linear model: target, ordered features, coefficients and intercept."""
    target: str
    features: list[str]
    coefficients: list[float]
    intercept: float

    def predict(self) -> Column:
        expr = F.lit(float(self.intercept))
        for name, coef in zip(self.features, self.coefficients):
            if coef != 0.0:
                expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
        return expr


def _triangles(rows: DataFrame, columns: list[str], centre: np.ndarray, scale: np.ndarray) -> DataFrame:
    """Reduce each task's rows to at most one row per column, the triangle of their QR decomposition.

    A triangle has the same least-squares solution as the rows it stands for.
    """
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((0, len(columns)))
        for batch in batches:
            held = np.linalg.qr(np.vstack([held, (batch.to_numpy("float64") - centre) / scale]), mode="r")
        yield pd.DataFrame(held, columns=columns)

    return rows.mapInPandas(reduce, ", ".join(f"`{c}` double" for c in columns))


def fit_least_squares(train: DataFrame, features: list[str], target: str, rcond: float = RCOND) -> LinearModel:
    """Minimum-norm least squares with an intercept, by distributed QR decomposition.

    Unlike sums of cross-products, triangles keep the accuracy of the rows, so
    nearly collinear features are told apart. Fails unless the training rows
    outnumber the features.
    """
    p = len(features)
    names = [f"c{i}" for i in range(p + 1)]
    rows = train.select(*[F.col(c).cast("double").alias(n) for c, n in zip([*features, target], names, strict=True)])
    first = rows.agg(F.count(F.lit(1)).alias("n"), *[f(n).alias(f"{k}{n}") for n in names for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    if first["n"] <= p:
        raise ValueError(f"cannot fit {target}: {first['n']} training rows do not outnumber {p} features")
    mean = np.array([first[f"m{n}"] for n in names])
    scale = np.array([first[f"s{n}"] or 1.0 for n in names])
    none, one = np.zeros(p + 1), np.ones(p + 1)
    # Merged once more on Spark, so the driver gets a few triangles however many tasks there are.
    few = _triangles(_triangles(rows, names, mean, scale).repartition(8), names, none, one).toPandas()
    triangle = few.to_numpy("float64")
    solved = np.linalg.lstsq(triangle[:, :p], triangle[:, p], rcond=rcond)[0]
    beta = solved * scale[p] / scale[:p]
    return LinearModel(target, list(features), [float(b) for b in beta], float(mean[p] - beta @ mean[:p]))


def forecast_errors(pred: DataFrame, actual: str = "y_true", predicted: str = "y_pred") -> DataFrame:
    """MAE, MAPE (as a fraction, rows with a zero actual skipped) and RMSE in one row."""
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    used = pred.where(a.isNotNull() & p.isNotNull())
    err = p - a
    return used.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(a != 0, F.abs(err / a))).alias("mape"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


# Model and run registry -----------------------------------------------------

_RUN_DDL = (
    "run_id string, model_name string, kind string, start_time timestamp, target string, "
    "features array<string>, split_ratio double, n_rows bigint, n_train bigint, n_test bigint, "
    "mae double, mape double, rmse double, source_run_id string, rows_scored bigint"
)
_MODEL_DDL = (
    "run_id string, model_name string, target string, features array<string>, "
    "coefficients array<double>, intercept double"
)


class ModelRegistry:
    """Fitted models by run id and an append-only table of runs, under the warehouse."""

    def __init__(self, spark: SparkSession, name: str = "ml"):
        self.spark = spark
        self.name = name

    def _model_path(self, run_id: str) -> str:
        return table_location(self.spark, f"{self.name}/models/{run_id}")

    def save_model(self, model: LinearModel, run_id: str, model_name: str) -> None:
        row = (run_id, model_name, model.target, model.features, model.coefficients, model.intercept)
        self.spark.createDataFrame([row], T.StructType.fromDDL(_MODEL_DDL)).coalesce(1).write.mode("overwrite").parquet(
            self._model_path(run_id)
        )

    def load_model(self, run_id: str) -> LinearModel:
        r = self.spark.read.parquet(self._model_path(run_id)).first()
        return LinearModel(r["target"], list(r["features"]), list(r["coefficients"]), r["intercept"])

    def append_run(self, **fields) -> None:
        append_record(self.spark, self._runs_log(), fields | {"start_time": fields["start_time"].isoformat()})

    def _runs_log(self) -> str:
        return table_location(self.spark, f"{self.name}/runs")

    def runs(self) -> DataFrame:
        return record_table(self.spark, self._runs_log(), _RUN_DDL)

    def latest_run(self, model_name: str, kind: str = "train"):
        """The newest run of that name by start time; an error if there is none."""
        runs = self.runs()
        top = (
            runs.where((F.col("model_name") == model_name) & (F.col("kind") == kind))
            .orderBy(F.col("start_time").desc(), F.col("run_id").desc())
            .limit(1)
            .collect()
        )
        if not top:
            raise LookupError(f"no {kind} run of model {model_name!r} found; train it first")
        return top[0]


def _now() -> dt.datetime:
    """The current instant, time-zone aware, so Spark stores the right UTC moment."""
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class ForecastSpec:
    """What one forecast trains on and how its outputs are named."""

    target: str
    entity: list[str]  # identifying columns besides ds, in output order
    run_name: str  # name the model is registered and scored under
    output_name: str  # model_name written on holdout rows
    holdout_table: str | None
    score_table: str | None = None

    @property
    def order_keys(self) -> list[str]:
        return ["ds", *self.entity]


def train_forecast(
    features: DataFrame,
    spec: ForecastSpec,
    registry: ModelRegistry | None,
    ratio: float = 0.8,
    run_id: str | None = None,
    feature_list: list[str] | None = None,
) -> DataFrame:
    """Fit on the earliest ``ratio`` of usable rows; return predictions for the rest.

    With a registry, the model is saved under the run id and a run summary
    (target, features, ratio, row counts, MAE, MAPE, RMSE) is appended.
    """
    start = _now()
    run_id = run_id or f"{spec.run_name}-{start:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    frame, feats, n = _usable_rows(features, spec.target, feature_list)
    split = chronological_split(frame, spec.order_keys, ratio, n)
    model = fit_least_squares(split.where(F.col("split") == "train"), feats, spec.target)
    preds = split.where(F.col("split") == "test").select(
        "ds",
        *spec.entity,
        F.col(spec.target).cast("double").alias("y_true"),
        model.predict().alias("y_pred"),
        F.lit(spec.output_name).alias("model_name"),
        F.lit(run_id).alias("run_id"),
    )
    if spec.holdout_table:
        preds = publish_table(preds, spec.holdout_table)
    if registry is not None:
        n_train = train_rows(n, ratio)
        errs = forecast_errors(preds).first()
        registry.save_model(model, run_id, spec.run_name)
        registry.append_run(
            run_id=run_id, model_name=spec.run_name, kind="train", start_time=start, target=spec.target,
            features=feats, split_ratio=float(ratio), n_rows=n, n_train=n_train,
            n_test=n - n_train, mae=errs["mae"], mape=errs["mape"], rmse=errs["rmse"],
        )
    return preds


def score_forecast(
    features: DataFrame,
    spec: ForecastSpec,
    registry: ModelRegistry,
    prediction_time: dt.datetime | None = None,
    export_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Score every feature-complete row with the model of ``run_id``, or the newest trained one of ``spec.run_name``.

    The predictions replace ``spec.score_table`` and, with ``export_root``,
    are also written there as CSV. A scoring run summary records the source
    run, rows scored and the MAE over rows whose label is known.
    """
    start = _now()
    when = prediction_time or start
    source = run_id or registry.latest_run(spec.run_name)["run_id"]
    model = registry.load_model(source)
    rows = features.dropna(subset=model.features)
    scored = rows.select(
        "ds",
        *spec.entity,
        model.predict().alias("y_pred"),
        F.lit(spec.run_name).alias("model_name"),
        F.lit(source).alias("run_id"),
        F.lit(when).cast("timestamp").alias("prediction_time"),
        F.col(spec.target).cast("double").alias("_label"),
    )
    out = scored.drop("_label")
    if spec.score_table:
        out = publish_table(out, spec.score_table)
    if export_root:
        out.write.mode("overwrite").csv(f"{export_root.rstrip('/')}/{spec.score_table}", header=True, escape='"')
    summary = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("y_pred") - F.col("_label"))).alias("mae"),
    ).first()
    registry.append_run(
        run_id=f"{source}-score-{start:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}",
        model_name=spec.run_name, kind="score", start_time=start, target=spec.target,
        features=model.features, n_rows=summary["n"], mae=summary["mae"], source_run_id=source,
        rows_scored=summary["n"],
    )
    return out
