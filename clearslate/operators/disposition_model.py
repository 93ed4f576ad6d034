"""A learned guess for dispositions the text rules leave Unknown.

The rules classify a charge as Conviction or Non-Conviction from fixed phrases;
everything else (diversion programmes, lower-court steps, migrated records,
missing text) stays Unknown.  This model learns from the charges the rules do
classify: a multinomial naive Bayes over the words of the disposition, the
charge grade, the statute's title and section, and whether a sentence was
recorded.  Training and scoring are Spark ML stages, so both run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearslate.functions.classify import CONVICTION, NON_CONVICTION, UNKNOWN, disposition_category

FEATURE_BUCKETS = 1 << 16


def _evidence(charges: DataFrame) -> DataFrame:
    """One text column of evidence tokens per charge."""
    statute_parts = F.split(F.coalesce(F.col("statute"), F.lit("")), "§")
    text = F.concat_ws(
        " ",
        F.coalesce(F.lower(F.col("disposition")), F.lit("no_disposition")),
        F.concat(F.lit("grade_"), F.coalesce(F.lower(F.trim(F.col("grade"))), F.lit("none"))),
        F.concat(F.lit("title_"), F.coalesce(F.trim(F.get(statute_parts, 0)), F.lit(""))),
        F.concat(F.lit("section_"), F.regexp_replace(F.trim(F.coalesce(F.get(statute_parts, 1), F.lit(""))), r"\s+", "")),
        F.when(F.col("sentence").isNotNull(), F.lit("has_sentence")).otherwise(F.lit("no_sentence")),
    )
    return charges.select(
        "charge_id",
        "disposition",
        disposition_category(F.col("disposition")).alias("rule_category"),
        text.alias("evidence"),
    )


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="evidence", outputCol="tokens", pattern=r"[^\p{L}\p{N}_.]+"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURE_BUCKETS),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


def labelled(charges: DataFrame) -> DataFrame:
    """Charges the rules classify, with label 1.0 for Conviction and 0.0 for Non-Conviction."""
    ev = _evidence(charges)
    return ev.where(F.col("rule_category") != F.lit(UNKNOWN)).withColumn(
        "label", F.when(F.col("rule_category") == F.lit(CONVICTION), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def train(charges: DataFrame) -> PipelineModel:
    return _pipeline().fit(labelled(charges))


def predict(model: PipelineModel, charges: DataFrame) -> DataFrame:
    """charge_id, disposition, predicted_category and its probability, for every given charge."""
    scored = model.transform(_evidence(charges))
    probability = F.greatest(*[F.get(F.col("probability_array"), i) for i in range(2)])
    return (
        scored.withColumn("probability_array", vector_to_array(F.col("probability")))
        .select(
            "charge_id",
            "disposition",
            F.when(F.col("prediction") == 1.0, F.lit(CONVICTION)).otherwise(F.lit(NON_CONVICTION))
            .alias("predicted_category"),
            probability.alias("probability"),
        )
    )


def classify_unknown(charges: DataFrame) -> DataFrame:
    """Train on the rule-classified charges and label the Unknown ones."""
    model = train(charges)
    unknown = charges.where(disposition_category(F.col("disposition")) == F.lit(UNKNOWN))
    return predict(model, unknown)
