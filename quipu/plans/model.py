"""Cost-overrun risk of active projects, learned from closed ones.

Closed facts have a known outcome (updated cost above the approved amount or
not).  A logistic regression over attributes known at registration -- sector,
government level, intervention type, department, approved amount, people
served, registration year and month -- is trained on them with Spark ML and
scores every active fact; a project's risk is the mean over its active facts.
Training and scoring are distributed; only the fitted coefficients live on
the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.functions.numbers import TOTAL

CATEGORIES = ("sector", "gov_level", "intervention_type", "department")
CLOSED, ACTIVE = "CERRADO", "ACTIVO"


def features(view: DataFrame) -> DataFrame:
    """Model inputs of every fact, plus its outcome."""
    return view.select(
        "fact_id", "project_code", "status", *CATEGORIES, "approved_amount",
        F.log1p(F.col("approved_amount").cast("double")).alias("log_amount"),
        F.log1p(F.col("beneficiaries").cast("double")).alias("log_people"),
        F.col("year").cast("double").alias("year_f"), F.col("month").cast("double").alias("month_f"),
        (F.col("cost_variance") > 0).cast("double").alias("label"))


def pipeline(reg_param: float = 0.1, max_iter: int = 50) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES],
                            outputCols=[f"{c}_oh" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORIES] + ["log_amount", "log_people", "year_f", "month_f"],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit(view: DataFrame, **kw) -> PipelineModel:
    closed = features(view).filter(F.col("status") == CLOSED)
    return pipeline(**kw).fit(closed)


def held_out_auc(view: DataFrame, test_share: float = 0.2, seed: int = 7) -> float:
    """Area under the ROC curve on closed facts held out from training."""
    closed = features(view).filter(F.col("status") == CLOSED)
    train, test = closed.randomSplit([1 - test_share, test_share], seed=seed)
    model = pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def predict_cost_overrun(view: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """One row per project with active facts: facts, approved, risk (mean
    overrun probability of its active facts), rank by risk (1 = riskiest)."""
    model = model or fit(view)
    active = features(view).filter(F.col("status") == ACTIVE)
    scored = model.transform(active).select(
        "project_code", "approved_amount",
        vector_to_array("probability")[1].alias("p"))
    per = scored.groupBy("project_code").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("approved_amount").cast(TOTAL).alias("approved"),
        F.avg("p").alias("risk"))
    return per
