"""Reports that follow clinicians and organisations across deliveries and feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.columns import canonical_id, null_tokens_to_null
from careflow.functions.text import normalise_name


def clinician_state_balance(directory: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Clinicians who came to and left each state between consecutive deliveries.

    ``directory`` holds the cleaned rows of all ``periods``, which are in order.
    Every clinician's states and deliveries are gathered once; all flows follow
    from that list. after = before + newly_listed + entered - delisted - exited.
    """
    order = F.array(*map(F.lit, periods))
    seen = directory.where("NPI is not null").select("NPI", "State", (F.array_position(order, F.col("period"))).alias("at"))
    gathered = seen.groupBy("NPI").agg(F.collect_set(F.struct("State", "at")).alias("seen"))
    each = gathered.select("seen", F.inline("seen"))

    def listed(at: Column, anywhere: bool) -> Column:
        return F.exists("seen", lambda s: (s["at"] == at) & (F.lit(anywhere) | s["State"].eqNullSafe(F.col("State"))))

    def flow(at: Column, other: Column, count: str, new: str, moved: str) -> DataFrame:
        """Those in the state at one delivery, by whether the other one lists them too."""
        return each.select(
            at.alias("to"),
            "State",
            F.lit(1).alias(count),
            (~listed(other, True)).cast("int").alias(new),
            (listed(other, True) & ~listed(other, False)).cast("int").alias(moved),
        )

    at = F.col("at")
    came = flow(at, at - 1, "after", "newly_listed", "entered").where("to > 1")
    left = flow(at + 1, at + 1, "before", "delisted", "exited").where(F.col("to") <= len(periods))
    counts = ["before", "newly_listed", "entered", "delisted", "exited", "after"]
    flows = came.unionByName(left, allowMissingColumns=True).groupBy("to", "State")
    summed = flows.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts))
    return summed.select(F.element_at(order, F.col("to").cast("int")).alias("period"), "State", *counts)


def org_id_recovery(directory: DataFrame, survey: DataFrame, scores: DataFrame) -> DataFrame:
    """Organisation ids for survey and score rows without a usable one, by facility name.

    Takes the raw feeds. Names are compared in a normal form that ignores case
    and outer spaces. An id is proposed if all rows with the name, of any feed,
    that have an id of digits only agree on it.
    """
    feeds = {"directory": directory, "survey": survey, "scores": scores}
    named = None
    for feed, df in feeds.items():
        part = df.select(
            F.lit(feed).alias("feed"),
            null_tokens_to_null("facility_name").alias("name"),
            canonical_id(null_tokens_to_null("org_pac_id")).alias("org"),
        )
        named = part if named is None else named.union(part)
    sound = F.coalesce(F.col("org").rlike("^[0-9]+$"), F.lit(False))
    # Counted before names are normalised, so that each spelling is worked on once.
    spelled = named.where("name is not null").groupBy("feed", "name", F.when(sound, F.col("org")).alias("org")).count()
    rows = spelled.withColumn("facility", normalise_name("name")).where("facility <> ''")
    candidates = rows.where("org is not null").select("facility", "org").distinct().groupBy("facility").agg(
        F.count("*").alias("n_candidates"), F.min("org").alias("org_pac_id")
    )
    lost = rows.where("org is null and feed <> 'directory'").groupBy("feed", "facility").agg(F.sum("count").alias("n_rows"))
    return lost.join(candidates, "facility", "left").select(
        "feed",
        "facility",
        "n_rows",
        F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
        F.when(F.col("n_candidates") == 1, F.col("org_pac_id")).alias("org_pac_id"),
    )
