"""Predict every person's rows with a model that was fitted on other people."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOLD = "fold"


def with_folds(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Add the fold of each row's person. People are dealt out in turn, so with
    two people or more no fold holds everybody. The numbering sees one row for
    each person."""
    people = rows.select("subject_id").distinct()
    turn = F.row_number().over(Window.orderBy("subject_id"))
    return rows.join(people.select("subject_id", (turn % folds).alias(FOLD)), "subject_id")


def out_of_fold(rows: DataFrame, fit: Callable[[DataFrame], object],
                predict: Callable[[object, DataFrame], DataFrame],
                alone: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Predictions for all ``rows`` (with a ``fold``): for each fold, ``predict``
    with what ``fit`` made of the other folds. Without other people there is
    nothing to fit, and ``alone`` gives the result."""
    folds = sorted(r[FOLD] for r in rows.select(FOLD).distinct().collect())
    if len(folds) < 2:
        return alone(rows)
    parts = [predict(fit(rows.where(F.col(FOLD) != fold)), rows.where(F.col(FOLD) == fold)) for fold in folds]
    return reduce(DataFrame.unionByName, parts)
