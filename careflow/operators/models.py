"""Models trained with Spark ML on the cleaned tables.

Training and scoring are distributed Spark ML pipelines; held-out rows are
chosen by a rule on the id (ending in 0 or 1), so a split never depends on
partitioning or on a random generator.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.functions.columns import NULL_TOKENS, null_tokens_to_null, parse_decimal
from careflow.session import new_work_dir

CATEGORICAL_FEATURES: tuple[str, ...] = ("pri_spec", "Cred", "gndr", "State", "decade")


def held_out(id_col: Column) -> Column:
    """Rows whose id ends in 0 or 1 are held out from training."""
    return F.substring(id_col, -1, 1).isin("0", "1")


def telehealth_examples(directory: DataFrame) -> DataFrame:
    """One example per clinician: label = offers telehealth on any row;
    features from specialty, credential (spelling normalised: 'M.D.' and
    'md' are 'MD'), graduation year and decade, gender and state."""
    rows = directory.filter(F.col("NPI").isNotNull()).withColumns({
        "Cred": F.upper(F.regexp_replace("Cred", r"[^A-Za-z]", "")),
        "decade": (F.floor(F.col("Grd_yr") / 10) * 10).cast("int").cast("string"),
    })
    return rows.groupBy("NPI").agg(
        F.max((F.col("Telehlth") == 1).cast("int")).alias("label"),
        *[F.coalesce(F.min(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL_FEATURES],
        F.max("Grd_yr").alias("Grd_yr"),
    )


def telehealth_adoption_model(directory: DataFrame) -> DataFrame:
    """Train on clinicians not held out; score the held-out ones.

    Returns NPI, label and p, the predicted probability of offering
    telehealth. The examples are stored first, as training reads them many
    times.
    """
    spark = directory.sparkSession
    folder = new_work_dir(spark, "telehealth-examples")
    telehealth_examples(directory).write.parquet(folder)
    examples = spark.read.parquet(folder)
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    imputer = Imputer(inputCols=["Grd_yr"], outputCols=["Grd_yr_f"], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES] + ["Grd_yr_f"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    pipeline = Pipeline(stages=[indexer, encoder, imputer, assembler, lr])
    train = examples.filter(~held_out(F.col("NPI"))).withColumn("label", F.col("label").cast("double"))
    model = pipeline.fit(train)
    scored = model.transform(examples.filter(held_out(F.col("NPI"))))
    return scored.select(
        "NPI", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p"),
    )


SCORE_FEATURES: tuple[str, ...] = (
    "quality_category_score", "pi_category_score", "ia_category_score", "cost_category_score",
)


def final_score_examples(scores_raw: DataFrame) -> DataFrame:
    """Every raw score row whose four category scores and final score before
    bonus all read as numbers (missing-value tokens count as missing)."""
    cols = [*SCORE_FEATURES, "final_mips_score_without_cpb"]
    parsed = scores_raw.select(
        *[null_tokens_to_null(c, NULL_TOKENS).alias(c) for c in ("npi", "org_pac_id", "source")],
        *[parse_decimal(null_tokens_to_null(c, NULL_TOKENS)).alias(c) for c in cols],
    )
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return parsed.filter(ok)


def final_score_model(scores_raw: DataFrame) -> DataFrame:
    """Linear model of the final score before bonus from the four category
    scores; predictions for held-out rows (repeats kept)."""
    examples = final_score_examples(scores_raw)
    assembler = VectorAssembler(inputCols=list(SCORE_FEATURES), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="final_mips_score_without_cpb")
    model = Pipeline(stages=[assembler, lr]).fit(examples.filter(~held_out(F.col("npi"))))
    scored = model.transform(examples.filter(held_out(F.col("npi"))))
    return scored.select(
        "npi", "org_pac_id", "source",
        F.col("final_mips_score_without_cpb").alias("actual"),
        F.col("prediction").alias("predicted"),
    )


def org_measure_clusters(pivot: DataFrame, rate_cols: list[str], k: int = 4, seed: int = 11) -> DataFrame:
    """K-means clusters of organisations by their standardised profile of
    measure rates (missing rates imputed with the measure mean)."""
    usable = pivot.filter(F.col("n_measures") > 0)
    filled = [f"{c}_f" for c in rate_cols]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=rate_cols, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", k=k, seed=seed, predictionCol="cluster"),
    ])
    model = pipeline.fit(usable)
    return model.transform(usable).select("org_PAC_ID", F.col("cluster").cast("int"), "n_measures")
