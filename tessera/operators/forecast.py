"""Recursive multi-step forecasts as JVM-side array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def recursive_path(coef: Column, state: Column, horizon: int, lags: int, intercept: bool = True) -> Column:
    """Forecast ``horizon`` steps by feeding each prediction back.

    ``state`` holds the last ``lags`` values, newest first; ``coef`` holds
    the intercept (when present) followed by the lag weights, newest first.
    Every step predicts ``coef . [1, state]``, pushes the prediction as the
    newest value and drops the oldest.  Returns the array of predictions.
    """
    w0 = F.element_at(coef, 1) if intercept else F.lit(0.0)
    wl = F.slice(coef, 2, lags) if intercept else coef

    def step(acc, _h):
        pred = w0 + F.aggregate(F.zip_with(wl, acc["st"], lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        return F.struct(F.slice(F.concat(F.array(pred), acc["st"]), 1, lags).alias("st"),
                        F.concat(acc["out"], F.array(pred)).alias("out"))

    init = F.struct(state.alias("st"), F.array().cast("array<double>").alias("out"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"]
