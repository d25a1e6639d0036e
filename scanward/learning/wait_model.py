"""Predict how long a new case will wait until it is examined.

The log wait time is modelled as an intercept plus an effect of the severity level and an
effect of the clinic's hour of day, since cases that arrive at night wait for the morning shift.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
)

from scanward.functions import clock, labels
from scanward.functions.json_text import create_literal_df
from scanward.operators.backlog import hours_until_examined
from scanward.operators.cases import (
    as_cases,
    case_level,
    filter_by_creation_time,
    get_timestamped_cases,
)

_LEVELS = (labels.FAILED_LEVEL, *labels.LEVELS)
_HOURS_PER_DAY = 24
# Ridge penalty, as a pseudo-count of cases. Shrinks the effects of rare levels and hours toward zero.
_PRIOR_CASES = 2.0
_RANK_ACCURACY = 1000


def fit_wait_model(predictions: DataFrame, ended_before: datetime) -> DataFrame:
    """Fit on cases examined before `ended_before` and return `expected_hours` for every `level` and `hour`."""
    cutoff = clock.to_epoch_seconds(ended_before)
    has_ended = col("examined") & (col("examined_at") < clock.timestamp_literal(cutoff))
    waits = _with_features(
        get_timestamped_cases(predictions.filter(has_ended))
    ).withColumn("wait", hours_until_examined())
    group_stats = (
        waits.filter(col("wait") > 0)
        .groupBy("level", "hour")
        .agg(count("*"), percentile_approx(log("wait"), 0.5, _RANK_ACCURACY))
    )
    # Weighted least squares on the medians of at most 6 x 24 groups.
    normal_matrix = np.diag([1e-9, *[_PRIOR_CASES] * (len(_LEVELS) + _HOURS_PER_DAY)])
    moments = np.zeros(len(normal_matrix))
    for level, hour, n_cases, log_wait in group_stats.collect():
        indices = _coefficient_indices(level, hour)
        normal_matrix[np.ix_(indices, indices)] += n_cases
        moments[indices] += n_cases * log_wait
    effects = np.linalg.solve(normal_matrix, moments)
    rows = [
        {
            "level": level,
            "hour": hour,
            "expected_hours": float(
                np.exp(effects[_coefficient_indices(level, hour)].sum())
            ),
        }
        for level in _LEVELS
        for hour in range(_HOURS_PER_DAY)
    ]
    return create_literal_df(
        predictions.sparkSession, rows, "level int, hour int, expected_hours double"
    )


def predict_waits(
    predictions: DataFrame, model: DataFrame, created_from: datetime
) -> DataFrame:
    """Predict the wait of each case created at or after `created_from`, using features known at creation time."""
    cases = as_cases(
        filter_by_creation_time(predictions, start=clock.to_epoch_seconds(created_from))
    )
    return (
        _with_features(cases)
        .join(model, ["level", "hour"])
        .select("prediction_id", case_level().alias("severity_level"), "expected_hours")
    )


def _with_features(cases: DataFrame) -> DataFrame:
    hour = pmod(
        clock.period_index(col("created_at"), clock.HOUR, clock.CLINIC_UTC_OFFSET),
        lit(_HOURS_PER_DAY),
    )
    level = least(greatest(case_level(), lit(min(_LEVELS))), lit(max(_LEVELS)))
    return cases.withColumns({"level": level, "hour": hour.cast("int")})


def _coefficient_indices(level: int, hour: int) -> list[int]:
    """Return the indices of the intercept, the level effect and the hour effect."""
    return [0, 1 + _LEVELS.index(level), 1 + len(_LEVELS) + hour]
