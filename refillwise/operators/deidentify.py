"""Patient rows without identities: keyed pseudonyms, coarse profiles, and no profile that only few share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.config import BEHAVIOUR_SCORES
from refillwise.functions import strip_edges
from refillwise.operators.features import of_known_patients, with_event_time
from refillwise.session import checkpoint_root

PROFILE = ("age_band", "gender", "state")
CONDITIONS = ("chronic", "acute")


def pseudonym(value: Column | str, secret: bytes) -> Column:
    """HMAC-SHA256 of a value's text, as hex: equal for equal values, and not to be found without the secret."""
    key = secret.ljust(64, b"\0")
    if len(key) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.encode((F.col(value) if isinstance(value, str) else value).cast("string"), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def _profile() -> Column:
    """Age in tens (90 at most), gender and state, cleaned; a struct, since its null fields compare as equal."""
    return F.struct(
        F.least(F.floor(F.col("age") / 10) * 10, F.when(F.col("age").isNotNull(), 90)).cast("int").alias("age_band"),
        F.nullif(F.lower(strip_edges("gender")), F.lit("")).alias("gender"),
        F.nullif(F.upper(strip_edges("state")), F.lit("")).alias("state"),
    )


def shown_profiles(patients: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """What to show for each profile so that at least ``k`` patients share it, and the ids of patients shown.

    Where fewer share a profile, its state goes; where that isn't enough, all of it. Profiles are
    left out if even the patients without any shown value are fewer than ``k``.
    """
    checkpoint_root(patients.sparkSession)
    people = patients.select("id", _profile().alias("profile")).distinct().checkpoint()
    too_few = F.count(F.lit(1)) < k
    hide = lambda names: F.struct(*[
        (F.lit(None).cast("int" if c == "age_band" else "string") if c in names else F.col(f"profile.{c}")).alias(c) for c in PROFILE
    ])
    coarse = people.groupBy("profile").agg(too_few.alias("rare"))
    coarse = coarse.select("profile", F.when(F.col("rare"), hide(["state"])).otherwise(F.col("profile")).alias("coarse"))
    sizes = people.join(coarse, "profile").select("id", "coarse").distinct().groupBy("coarse").agg(too_few.alias("rare"))
    shown = coarse.join(sizes, "coarse").select("profile", F.when(F.col("rare"), hide(PROFILE)).otherwise(F.col("coarse")).alias("shown"))
    shown = shown.checkpoint()
    blank = F.coalesce(*[F.col(f"shown.{c}").cast("string") for c in PROFILE]).isNull()
    if people.join(shown.where(blank), "profile").select("id").distinct().limit(k).count() < k:
        shown = shown.where(~blank)
    return shown, people.join(shown, "profile").select("id").distinct()


def deidentified_patients(matrix: DataFrame, shown: DataFrame, secret: bytes) -> DataFrame:
    """The patient matrix under pseudonyms, with shown profiles only. Rows are sorted, so their order tells nothing."""
    condition = F.lower(strip_edges("patient_condition"))
    rows = matrix.withColumn("profile", _profile()).join(shown, "profile")
    out = rows.select(
        pseudonym("id", secret).alias("pseudonym"), "shown.*", F.when(condition.isin(*CONDITIONS), condition).alias("condition"),
        *BEHAVIOUR_SCORES, "adherence_score",
    )
    return out.orderBy(*out.columns)


def deidentified_activity(activity: DataFrame, ids: DataFrame, secret: bytes) -> DataFrame:
    """The events of these patients under the same pseudonyms, without event ids and with the month as time."""
    events = with_event_time(of_known_patients(activity.where("patient_id is not null"), ids))
    out = events.select(
        pseudonym("patient_id", secret).alias("pseudonym"), F.trunc("event_time", "month").alias("event_month"),
        "event_type", "event_outcome", "channel", "supply_days", "prescribed_medication_days",
        "refill_reminder_response", "session_duration", "attempt_count",
    )
    return out.orderBy(*out.columns)
