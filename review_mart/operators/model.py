"""A classifier of negative reviews trained with Spark MLlib.

Features: delivery delay and days to review (missing values imputed, with a
missing flag), comment presence, and one-hot English category and customer
state.  Rows are split into training and held-out sets by a hash of the
review id, so all items of one review fall on the same side and the split
does not depend on partitioning.  Training and scoring are distributed; only
the small category and state vocabularies reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_mart.operators.reports import with_dimensions
from review_mart.session import release_scratch, scratch_path
from review_mart.sources.mart_store import Mart

NUMERIC = ("delivery_delay_days", "days_to_review")


def _label(c: str):
    """Category value usable as a feature name: NULL and blank text get placeholders."""
    return F.when(F.col(c).isNull(), F.lit("(none)")).when(F.trim(c) == "", F.lit("(blank)")).otherwise(F.col(c))


def model_rows(mart: Mart) -> DataFrame:
    df = with_dimensions(
        mart,
        client=("customer_state",),
        produit=("product_category_name_english",),
        fact_columns=("review_id", "review_score", "is_negative_review", "has_comment", *NUMERIC),
    )
    return df.where(F.col("review_score").isNotNull()).select(
        F.col("is_negative_review").cast("double").alias("label"),
        F.col("has_comment").cast("double").alias("has_comment"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in NUMERIC],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC],
        _label("customer_state").alias("state"),
        _label("product_category_name_english").alias("category"),
        (F.abs(F.xxhash64("review_id")) % 5 == 0).alias("held_out"),
    )


def pipeline() -> Pipeline:
    index = StringIndexer(inputCols=["state", "category"], outputCols=["state_ix", "category_ix"], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["state_ix", "category_ix"], outputCols=["state_vec", "category_vec"], handleInvalid="keep")
    features = VectorAssembler(
        inputCols=[
            "has_comment",
            *NUMERIC,
            *[f"{c}_missing" for c in NUMERIC],
            "state_vec",
            "category_vec",
        ],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[index, onehot, features, model])


def negative_review_model(mart: Mart) -> DataFrame:
    """Train on 80% of reviews and report held-out quality in one row."""
    spark = mart.f_avis.sparkSession
    rows = model_rows(mart)
    # Indexing, fitting and scoring each read the rows several times.
    scratch = [scratch_path(spark, "model-rows")]
    rows.write.parquet(scratch[0])
    rows = spark.read.schema(rows.schema).parquet(scratch[0])
    train = rows.where(~F.col("held_out"))
    fitted = pipeline().fit(train)
    scored = fitted.transform(rows.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    right = (F.col("prediction") == F.col("label")).cast("double")
    n_test, accuracy, negative_rate = scored.agg(F.count(F.lit(1)), F.avg(right), F.avg("label")).first()
    n_train = train.count()
    release_scratch(spark, scratch)
    lr = fitted.stages[-1]
    return spark.createDataFrame(
        [(n_train, n_test, float(auc), accuracy, negative_rate, float(lr.intercept), len(lr.coefficients))],
        "n_train long, n_test long, auc double, accuracy double, negative_rate double, intercept double, n_features int",
    )
