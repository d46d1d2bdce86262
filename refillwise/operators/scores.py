"""Current score model: four behaviour scores, demographic score, adherence.

Formulas (``N`` scales to [0, 1] keeping nulls, ``Z`` scales with null as 0,
``R2`` rounds ``x*100`` half to even, ``R2e`` rounds the exact value):

- price sensitivity = R2((1 - N(grade,1,4))*0.6 + N(short refills,0,5)*0.4)
- awareness = R2(N(latest event age,0,90)*0.4 + N(latest session,0,600)*0.3
  + latest response*0.3)
- coverage confusion = R2(N(coverage checks,0,5)*0.5 + failed check rate*0.5)
- refill reminder = R2(ignored reminder rate*0.5 + N(mean event age,0,72)*0.5)
- demographic = R2e(min(0.25*Z(age,18,90) + 0.3*(1 - Z(grade,1,4))
  + 0.15*Z(dependants,0,5) + 0.2*gender weight + 0.1*rural state, 1))
- adherence = R2e((1-refill)*0.25 + (1-price)*0.2 + (1-awareness)*0.2
  + (1-coverage)*0.15 + demographic*0.2), from the already rounded scores.

Terms are added in the order written: the order decides rounding ties. The
adherence score is a fixed blend, not a validated risk measure; note that
more ignored reminders or failed checks *lower* it.

Repeated patient rows each get the scores of their id, computed once per id
(activity is aggregated before the join, so repeats never inflate counts).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.config import (
    BEHAVIOUR_SCORES,
    DEFAULT_AS_OF,
    GENDER_OTHER_WEIGHT,
    GENDER_WEIGHTS,
    RURAL_STATES,
)
from refillwise.functions import (
    coerce_number,
    round2_even,
    round2_exact,
    scaled,
    scaled_or_zero,
    strip_edges,
)
from refillwise.operators.features import activity_summary, known_patient_ids


def grade_value(c: Column | str = "annual_income_grade") -> Column:
    """Numeric income grade read from text; unreadable text is null, no clipping."""
    return coerce_number(c)


def coerce_income_grade(patients: DataFrame) -> DataFrame:
    """Each patient row with its raw income grade and the number read from it."""
    return patients.select("id", "annual_income_grade", grade_value().alias("grade_value"))


def gender_weight(c: Column | str = "gender") -> Column:
    g = F.lower(strip_edges(c))
    out = F.lit(GENDER_OTHER_WEIGHT)
    for name, weight in reversed(list(GENDER_WEIGHTS.items())):
        out = F.when(g == F.lit(name), F.lit(weight)).otherwise(out)
    return out


def rural_state_weight(c: Column | str = "state") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*RURAL_STATES), F.lit(0.1)).otherwise(F.lit(0.0))


def demographic_score_col(
    age: Column | str = "age",
    grade: Column | str = "annual_income_grade",
    dependants: Column | str = "no_of_dependant",
    gender: Column | str = "gender",
    state: Column | str = "state",
) -> Column:
    """Demographic barrier score of a profile row; never null, at most 0.74."""
    raw = (
        F.lit(0.25) * scaled_or_zero(age, 18, 90)
        + F.lit(0.3) * (F.lit(1.0) - scaled_or_zero(grade_value(grade), 1, 4))
        + F.lit(0.15) * scaled_or_zero(dependants, 0, 5)
        + F.lit(0.2) * gender_weight(gender)
        + F.lit(0.1) * rural_state_weight(state)
    )
    return round2_exact(F.least(raw, F.lit(1.0)))


def adherence_col(
    price: Column | str = "price_sensitivity_score",
    awareness: Column | str = "awareness_score",
    coverage: Column | str = "coverage_confusion_score",
    refill: Column | str = "refill_reminder_score",
    demographic: Column | str = "demographic_score",
) -> Column:
    """Adherence blend of the rounded behaviour scores and the demographic score."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    one = F.lit(1.0)
    raw = (
        (one - c(refill)) * F.lit(0.25)
        + (one - c(price)) * F.lit(0.2)
        + (one - c(awareness)) * F.lit(0.2)
        + (one - c(coverage)) * F.lit(0.15)
        + c(demographic) * F.lit(0.2)
    )
    return round2_exact(raw)


def price_sensitivity_col(grade: Column, short_refill_count: Column) -> Column:
    return round2_even(
        (F.lit(1.0) - scaled(grade, 1, 4)) * F.lit(0.6) + scaled(short_refill_count, 0, 5) * F.lit(0.4)
    )


def patient_scores(
    activity: DataFrame,
    as_of: _dt.datetime | str | Column = DEFAULT_AS_OF,
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Per ``patient_id`` with activity: short refill count and the three id-level scores."""
    return scores_from_summary(activity_summary(activity, as_of, keys), keys)


def scores_from_summary(s: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The id-level scores from a per-patient summary (see ``activity_summary``)."""
    n = F.col("n_events")
    awareness = round2_even(
        scaled("latest.days_since_last", 0, 90) * F.lit(0.4)
        + scaled("latest.f_session", 0, 600) * F.lit(0.3)
        + F.col("latest.f_response") * F.lit(0.3)
    )
    coverage = round2_even(
        scaled("coverage_check_attempts", 0, 5) * F.lit(0.5)
        + (F.col("coverage_check_fails") / n) * F.lit(0.5)
    )
    refill = round2_even(
        (F.col("reminders_ignored") / n) * F.lit(0.5)
        + scaled(F.col("sum_days_since_last") / n, 0, 72) * F.lit(0.5)
    )
    return s.select(
        *keys,
        "patient_id",
        "n_events",
        "short_refill_count",
        awareness.alias("awareness_score"),
        coverage.alias("coverage_confusion_score"),
        refill.alias("refill_reminder_score"),
    )


def _rows_with_scores(patients: DataFrame, scores: DataFrame) -> DataFrame:
    """Patient rows left-joined to their id's scores (null without activity)."""
    joined = patients.join(scores, patients["id"] == scores["patient_id"], "left").drop("patient_id")
    return joined.withColumn(
        "price_sensitivity_score", price_sensitivity_col(grade_value(), F.col("short_refill_count"))
    )


def price_sensitivity(
    patients: DataFrame, activity: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Price sensitivity per patient row, from the row's grade and the id's short refills."""
    return _rows_with_scores(patients.select("id", "annual_income_grade"), patient_scores(activity, as_of)).select(
        "id", "annual_income_grade", "short_refill_count", "price_sensitivity_score"
    )


def _per_distinct_patient(patients: DataFrame, activity: DataFrame, as_of, score: str) -> DataFrame:
    ids = known_patient_ids(patients)
    scores = patient_scores(activity, as_of).select("patient_id", score)
    return ids.join(scores, "patient_id", "left").select(F.col("patient_id").alias("id"), score)


def awareness(patients: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Awareness per distinct patient id, from the latest event; null without activity."""
    return _per_distinct_patient(patients, activity, as_of, "awareness_score")


def coverage_confusion(patients: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Coverage confusion per distinct patient id; null without activity."""
    return _per_distinct_patient(patients, activity, as_of, "coverage_confusion_score")


def refill_reminder(patients: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refill reminder score per distinct patient id; null without activity."""
    return _per_distinct_patient(patients, activity, as_of, "refill_reminder_score")


def demographic_score(patients: DataFrame) -> DataFrame:
    """Demographic barrier score per patient row."""
    return patients.select("id", demographic_score_col().alias("demographic_score"))


def patient_matrix(
    patients: DataFrame, activity: DataFrame, as_of: _dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """The patient matrix: every profile column, the four scores and adherence.

    One row per patient row, repeats kept. Adherence is null whenever any
    behaviour score is null (no activity, or an unreadable grade).
    """
    return matrix_from_scores(patients, patient_scores(activity, as_of))


def matrix_from_scores(patients: DataFrame, scores: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The patient matrix from scores per patient id; ``keep`` names columns of these to return at the end."""
    return _rows_with_scores(patients, scores).select(
        *patients.columns,
        *BEHAVIOUR_SCORES,
        adherence_col(demographic=demographic_score_col()).alias("adherence_score"),
        *keep,
    )


def behaviour_scores(patients: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four behaviour scores per patient row, as stored in the matrix."""
    return patient_matrix(patients, activity, as_of).select("id", *BEHAVIOUR_SCORES)


def adherence_score(patients: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Adherence score per patient row."""
    return patient_matrix(patients, activity, as_of).select("id", "adherence_score")
