"""Change data across directory deliveries and the landing manifest.

The comparisons never gather a clinician's rows into one list: two
deliveries are compared with a null-safe full outer join of their distinct
profile tuples, and versions are found with windows over one row per
(clinician, delivery).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS: tuple[str, ...] = ("org_pac_id", "adrs_id", "Telehlth", "Cred")


def period_sequence(periods: DataFrame) -> DataFrame:
    """Distinct periods with their position and the previous period.

    ``periods`` has a ``period`` column; it is one row per delivery, so the
    global window runs over a handful of rows.
    """
    w = Window.orderBy("period")
    return (
        periods.select("period").distinct()
        .withColumn("idx", F.row_number().over(w))
        .withColumn("prev_period", F.lag("period").over(w))
    )


def directory_changes(directory_by_period: DataFrame, periods: DataFrame) -> DataFrame:
    """Clinicians added, removed or changed between consecutive deliveries.

    A clinician's profile in a delivery is its set of distinct
    (org_pac_id, adrs_id, Telehlth, Cred) tuples, NULL equal to NULL.
    """
    seq = period_sequence(periods)
    tuples = (
        directory_by_period.filter(F.col("NPI").isNotNull())
        .select("period", "NPI", *PROFILE_COLUMNS)
        .distinct()
    )
    nxt = seq.filter(F.col("prev_period").isNotNull()).select(
        F.col("prev_period").alias("period"), F.col("period").alias("next_period")
    )
    keys = ["period", "NPI", *PROFILE_COLUMNS]
    cur = tuples.join(seq.filter(F.col("prev_period").isNotNull()).select("period"), "period")
    cur = cur.select(*[F.col(k).alias(f"p_{k}") for k in keys], F.lit(True).alias("in_p"))
    prev = tuples.join(nxt, "period").select(
        F.col("next_period").alias("q_period"),
        *[F.col(k).alias(f"q_{k}") for k in keys[1:]],
        F.lit(True).alias("in_q"),
    )
    cond = [F.col(f"p_{k}").eqNullSafe(F.col(f"q_{k}")) for k in keys]
    both = cur.join(prev, cond, "full_outer").select(
        F.coalesce("p_period", "q_period").alias("period"),
        F.coalesce("p_NPI", "q_NPI").alias("NPI"),
        F.coalesce("in_p", F.lit(False)).alias("in_p"),
        F.coalesce("in_q", F.lit(False)).alias("in_q"),
    )
    per = both.groupBy("period", "NPI").agg(
        F.max("in_p").alias("has_p"),
        F.max("in_q").alias("has_q"),
        F.max(F.col("in_p") != F.col("in_q")).alias("differs"),
    )
    change = (
        F.when(F.col("has_p") & ~F.col("has_q"), "added")
        .when(~F.col("has_p") & F.col("has_q"), "removed")
        .when(F.col("differs"), "changed")
    )
    return per.select("period", "NPI", change.alias("change")).filter(F.col("change").isNotNull())


def clinician_states(directory_by_period: DataFrame) -> DataFrame:
    """Per (NPI, period): greatest Telehlth, smallest Cred, sorted distinct orgs."""
    return (
        directory_by_period.filter(F.col("NPI").isNotNull())
        .groupBy("NPI", "period")
        .agg(
            F.max("Telehlth").alias("telehealth"),
            F.min("Cred").alias("cred"),
            F.array_sort(F.collect_set("org_pac_id")).alias("orgs"),
        )
    )


def late_file_report(landed: DataFrame) -> DataFrame:
    """Landings that arrived after a landing of a later period of the same feed.

    ``newer_before`` counts landings of the same feed with a greater period
    and an earlier landed_at. Instead of pairing landings, each landing is
    sent as a probe to every later period of its feed (few per feed), and a
    running count over each (feed, period)'s landings in time order counts
    the earlier ones; the counts are then summed per landing.
    """
    periods = landed.select("feed", "period").distinct()
    probes = (
        landed.alias("l")
        .join(periods.alias("p"), (F.col("l.feed") == F.col("p.feed"))
              & (F.col("p.period") > F.col("l.period")))
        .select(F.col("l.feed").alias("feed"), F.col("p.period").alias("bucket"),
                F.col("l.landed_at").alias("t"), F.col("l.file_id").alias("probe"),
                F.lit(0).alias("is_landing"), F.lit(1).alias("order_tie"))
    )
    marks = landed.select(
        "feed", F.col("period").alias("bucket"), F.col("landed_at").alias("t"),
        F.lit(None).cast("bigint").alias("probe"), F.lit(1).alias("is_landing"),
        F.lit(0).alias("order_tie"),
    )
    # At equal times a probe sorts before the landings, so only strictly
    # earlier landings are counted.
    w = (
        Window.partitionBy("feed", "bucket")
        .orderBy("t", F.col("order_tie").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counted = probes.unionByName(marks).withColumn("earlier", F.sum("is_landing").over(w))
    newer = (
        counted.filter(F.col("probe").isNotNull())
        .groupBy(F.col("probe").alias("file_id"))
        .agg(F.sum("earlier").alias("newer_before"))
    )
    return (
        landed.join(newer, "file_id")
        .filter(F.col("newer_before") > 0)
        .select("file_id", "feed", "path", "period", "landed_at",
                F.col("newer_before").cast("bigint").alias("newer_before"))
    )


def compare_versions(open_versions: DataFrame, states: DataFrame) -> DataFrame:
    """Open versions beside the next delivery's clinician states, one row per clinician.

    ``open_versions`` has (NPI, valid_from, telehealth, cred, orgs), ``states``
    the same without valid_from. ``same`` tells whether the version goes on.
    """
    state = F.struct("telehealth", "cred", "orgs")
    held = open_versions.select("NPI", "valid_from", state.alias("held"))
    found = states.select("NPI", state.alias("found"))
    same = F.col("held").isNotNull() & F.col("held").eqNullSafe(F.col("found"))
    return held.join(found, "NPI", "full_outer").withColumn("same", same)


def open_after(compared: DataFrame, period: str) -> DataFrame:
    """Versions open once the delivery ``period`` is merged: those that go on, and new ones."""
    start = F.when(F.col("same"), F.col("valid_from")).otherwise(F.lit(period))
    return compared.filter(F.col("found").isNotNull()).select("NPI", start.alias("valid_from"), "found.*")


def closed_before(compared: DataFrame) -> DataFrame:
    """Versions that ended with the delivery before."""
    return compared.filter(F.col("held").isNotNull() & ~F.col("same")).select("NPI", "valid_from", "held.*")
