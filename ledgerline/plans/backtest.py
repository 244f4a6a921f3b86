"""Month-by-month comparison of sales forecasts, with the model refitted as time goes on.

Every test month has its own regression, fitted on the rows whose target was
known by then. These training sets only grow, so no row is read once per month:
each is reduced once, with the others that become known in the same month, to a
small triangle by QR decomposition, and a month's model is solved from the
triangles up to that month. The driver holds one triangle per test month,
whatever the number of rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.forecast import RCOND, ForecastSpec, LinearModel, ModelRegistry, chronological_split, training_frame
from ledgerline.sources.warehouse import publish_table

REGRESSION = "linear_regression"


def _month_triangles(columns: list[str], centre: np.ndarray, scale: np.ndarray):
    """Reduces a task's rows to one triangle for each month in ``known``."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[dt.date, np.ndarray] = {}
        for batch in batches:
            for month, rows in batch.groupby("known"):
                values = (rows[columns].to_numpy("float64") - centre) / scale
                held[month] = np.linalg.qr(np.vstack([held.get(month, values[:0]), values]), mode="r")
        for month, triangle in held.items():
            yield pd.DataFrame(triangle, columns=columns).assign(known=month)

    return reduce


def fit_as_known(rows: DataFrame, months: list[dt.date], features: list[str], target: str) -> dict[dt.date, LinearModel]:
    """For each month, least squares over the rows whose ``target_month`` is that month or earlier.

    The fits equal those of ``fit_least_squares`` on the same rows. Fails
    unless every month's rows outnumber the features.
    """
    p, months = len(features), sorted(months)
    names = ["one", *(f"c{i}" for i in range(p + 1))]
    later = F.filter(F.array(*map(F.lit, months)), lambda month: month >= F.col("target_month"))
    values = rows.select(
        F.array_min(later).alias("known"), F.lit(1.0).alias("one"),
        *[F.col(c).cast("double").alias(n) for c, n in zip([*features, target], names[1:], strict=True)],
    ).where("known IS NOT NULL")
    stats = values.agg(*[f(n).alias(f"{k}{n}") for n in names[1:] for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    centre = np.array([0.0, *(stats[f"m{n}"] or 0.0 for n in names[1:])])
    scale = np.array([1.0, *(stats[f"s{n}"] or 1.0 for n in names[1:])])
    schema = ", ".join(["known date", *(f"{n} double" for n in names)])
    of_tasks = values.mapInPandas(_month_triangles(names, centre, scale), schema)
    merged = of_tasks.repartition("known").mapInPandas(
        _month_triangles(names, np.zeros(p + 2), np.ones(p + 2)), schema).toPandas()
    models, total = {}, np.zeros((0, p + 2))
    for month in months:
        total = np.linalg.qr(np.vstack([total, merged.loc[merged.known == month, names].to_numpy("float64")]), mode="r")
        # The column of ones leaves the root of the row count in the corner, and every column's mean beside it.
        n = round(total[0, 0] ** 2) if len(total) else 0
        if n <= p:
            raise ValueError(f"cannot fit {target} for {month}: {n} training rows do not outnumber {p} features")
        mean, centred = total[0, 1:] / total[0, 0], total[1:, 1:]
        spread = np.linalg.norm(centred, axis=0) / np.sqrt(n)
        # What rounding leaves of a column that doesn't vary in these rows says nothing.
        varies = spread > RCOND * np.maximum(1.0, np.abs(mean))
        spread[~varies] = 1.0
        solved = np.linalg.lstsq(centred[:, :p] / spread[:p] * varies[:p], centred[:, p], rcond=RCOND)[0] / spread[:p]
        beta = solved * scale[-1] / scale[1:-1]
        original_mean = mean * scale[1:] + centre[1:]
        models[month] = LinearModel(target, list(features), beta.tolist(), float(original_mean[p] - beta @ original_mean[:p]))
    return models


def compare_forecasts(
    every_month: DataFrame, spec: ForecastSpec, baselines: dict[str, str], registry: ModelRegistry,
    table: str, ratio: float = 0.8,
) -> DataFrame:
    """Mean absolute error per candidate and test month; ``promoted`` marks the candidate with the lowest over all rows.

    ``every_month`` holds the features with each series' newest month.
    ``baselines`` maps candidates to the column that is their forecast. All
    forecasts are published as ``table`` with their actual values, and the
    promoted candidate is recorded as a run of kind ``promote``. Test rows
    are those of ``chronological_split``; equal errors go to the first name.
    """
    start = dt.datetime.now(dt.timezone.utc)
    series = Window.partitionBy(*spec.entity).orderBy("ds")
    labelled = every_month.withColumn("target_month", F.lead("ds").over(series)).where(F.col(spec.target).isNotNull())
    usable, features = training_frame(labelled, spec.target)
    split = chronological_split(usable, spec.order_keys, ratio)
    test = split.where("split = 'test'")
    months = [r.ds for r in test.select("ds").distinct().collect()]
    models = fit_as_known(split, months, features, spec.target) if months else {}
    fitted = every_month.sparkSession.createDataFrame(
        [(month, m.coefficients, m.intercept) for month, m in models.items()], "ds date, _coefficients array<double>, _intercept double")
    terms = F.zip_with(F.array(*[F.col(c).cast("double") for c in features]), "_coefficients", lambda value, weight: value * weight)
    candidates = {REGRESSION: F.aggregate(terms, F.col("_intercept"), lambda total, term: total + term)} | {
        name: F.col(column).cast("double") for name, column in baselines.items()}
    forecasts = test.join(fitted, "ds").select(
        "ds", *spec.entity, F.col(spec.target).cast("double").alias("y_true"),
        F.explode(F.array(*[F.struct(F.lit(name).alias("model_name"), value.alias("y_pred")) for name, value in candidates.items()])).alias("f"),
    ).select("f.model_name", "ds", *spec.entity, "y_true", "f.y_pred")
    kept = publish_table(forecasts, table)
    error = F.abs(F.col("y_pred") - F.col("y_true"))
    overall = kept.groupBy("model_name").agg(F.avg(error).alias("mae"), F.count("*").alias("n")).collect()
    best = min(overall, key=lambda r: (r.mae, r.model_name), default=None)
    if best is not None:
        registry.append_run(
            run_id=f"{best.model_name}-promote-{uuid.uuid4().hex}", model_name=best.model_name, kind="promote", start_time=start,
            target=spec.target, features=features, split_ratio=float(ratio), n_test=best.n, mae=best.mae)
    return kept.groupBy("model_name", "ds").agg(F.count("*").alias("forecasts"), F.avg(error).alias("mae")).withColumn(
        "promoted", F.col("model_name") == F.lit(best.model_name if best else None))
