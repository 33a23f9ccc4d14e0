"""Return propensity: the chance that a sale line is a return.

A logistic regression learns from matched sale lines of every calendar year,
labeled 1 when units are negative. Features are the product attributes, the
store channel and the rebuilt date's day of week and month, one-hot encoded
(unseen values get their own slot). All features are categories, so lines with
equal features and label are one row with a weight, and the optimizer passes
over these rows instead of the lines. A fifth of the lines is held out.

The output is a calibration table on the held-out lines: per attribute
triple and channel, the observed return share next to the mean predicted
probability, with the held-out area under the ROC curve on every row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.matching import PRODUCT_ATTRS, kept_days_all_years, matched_sales
from tillroll.sources.tables import StarTables

RESULT = (
    "division STRING, gender STRING, category STRING, channel STRING, testRows BIGINT, "
    "observedReturnRate DOUBLE, predictedReturnRate DOUBLE, auc DOUBLE"
)
CATEGORICAL = PRODUCT_ATTRS + ["channel", "weekday", "month"]


def labeled_groups(tables: StarTables, seed: int, test_share: float) -> DataFrame:
    """Matched sale lines of all years by features and label, with the lines to train on and to test on.

    A line's part follows from a hash of its sale id, so it is the same in every run.
    """
    days = kept_days_all_years(tables.calendar)
    m = matched_sales(tables, days, sale_cols=["saleId", "salesUnits"], day_cols=["date"])
    held_out = F.pmod(F.xxhash64(F.lit(seed), "saleId", "productId", "storeId"), F.lit(1000)) < int(1000 * test_share)
    lines = m.where(F.col("salesUnits").isNotNull() & F.col("date").isNotNull()).select(
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in PRODUCT_ATTRS + ["channel"]],
        F.dayofweek("date").cast("string").alias("weekday"),
        F.month("date").cast("string").alias("month"),
        (F.col("salesUnits") < 0).cast("double").alias("label"),
        held_out.alias("_held_out"),
    )
    return lines.groupBy(*CATEGORICAL, "label").agg(
        F.count(F.when(~F.col("_held_out"), 1)).cast("double").alias("trainLines"),
        F.count(F.when(F.col("_held_out"), 1)).cast("double").alias("testLines"),
    )


def return_propensity(tables: StarTables, seed: int = 7, test_share: float = 0.2) -> DataFrame:
    """Held-out calibration of a return-propensity model, per attribute triple and channel.

    Without sales to learn from and to test on there are no rows.
    """
    groups = labeled_groups(tables, seed, test_share).checkpoint()
    known = groups.agg(F.sum("trainLines").alias("train"), F.sum("testLines").alias("test")).first()
    if not (known["train"] and known["test"]):
        return groups.sparkSession.createDataFrame([], RESULT)
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    regression = LogisticRegression(maxIter=25, regParam=0.001, weightCol="trainLines")
    model = Pipeline(stages=[indexer, encoder, assembler, regression]).fit(groups.where("trainLines > 0"))
    scored = model.transform(groups.where("testLines > 0")).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC", weightCol="testLines").evaluate(scored)
    lines = F.sum("testLines")
    return (
        scored.groupBy(*PRODUCT_ATTRS, "channel")
        .agg(
            lines.cast("bigint").alias("testRows"),
            (F.sum(F.col("label") * F.col("testLines")) / lines).alias("observedReturnRate"),
            (F.sum(F.col("p") * F.col("testLines")) / lines).alias("predictedReturnRate"),
        )
        .withColumn("auc", F.lit(float(auc)))
        .checkpoint()
    )
