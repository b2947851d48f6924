"""Search documents about clinicians, one JSON object each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCATION = ("org_pac_id", "adr_ln_1", "City", "State", "zipcode")

DOCUMENT_SCHEMA = (
    "NPI string, specialties array<string>, telehealth boolean, "
    "locations array<struct<org_pac_id: string, adr_ln_1: string, City: string, State: string, zipcode: string>>, "
    "scores array<struct<org_pac_id: string, source: string, final_score: double>>, "
    "measures array<struct<org_pac_id: string, measure_cd: string, prf_rate: double>>"
)


def clinician_documents(directory: DataFrame, survey: DataFrame, scores: DataFrame, spread: int = 16) -> DataFrame:
    """One document per clinician: specialties, telehealth, locations, scores and survey measures.

    ``scores`` holds one row per clinician, organisation and source. Measures
    are those of the organisations that the clinician is listed with. All lists
    are sorted, without repeats, and empty rather than NULL.

    The measures of an organisation are gathered before they meet its
    clinicians, and kept ``spread`` times, so that the clinicians of a very
    large organisation are joined in that many tasks.
    """
    listed = directory.where("NPI is not null")
    rated = survey.where("prf_rate is not null and org_PAC_ID is not null")
    measures = rated.groupBy(F.col("org_PAC_ID").alias("org_pac_id")).agg(
        F.collect_set(F.struct(F.col("org_PAC_ID").alias("org_pac_id"), "measure_cd", "prf_rate")).alias("measures")
    )
    salted = measures.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    pairs = listed.select("NPI", "org_pac_id").distinct().withColumn("salt", F.pmod(F.xxhash64("NPI"), F.lit(spread)).cast("int"))
    parts = [
        listed.select(
            "NPI", "pri_spec", (F.col("Telehlth") == 1).alias("telehealth"), F.struct(*LOCATION).alias("location")
        ),
        scores.select("NPI", F.struct("org_pac_id", "source", F.col("final_MIPS_score").alias("final_score")).alias("score")),
        pairs.join(salted, ["org_pac_id", "salt"]).select("NPI", "measures"),
    ]
    tagged = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return (
        tagged.groupBy("NPI")
        .agg(
            F.sort_array(F.collect_set("pri_spec")).alias("specialties"),
            F.coalesce(F.max("telehealth"), F.lit(False)).alias("telehealth"),
            F.sort_array(F.collect_set("location")).alias("locations"),
            F.sort_array(F.collect_set("score")).alias("scores"),
            F.sort_array(F.flatten(F.collect_list("measures"))).alias("measures"),
        )
        # Clinicians that only the scores know have no location.
        .where(F.size("locations") > 0)
    )


def write_documents(documents: DataFrame, folder: str) -> DataFrame:
    """Write one JSON line per document, NULL fields included, and read them back."""
    documents.write.option("ignoreNullFields", False).json(folder)
    return documents.sparkSession.read.schema(DOCUMENT_SCHEMA).json(folder)
