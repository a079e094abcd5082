"""Model of the probability that an inspection finds a vehicle in need of repair."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import utc_date
from milepost.functions.text import normalise_text
from milepost.functions.vehicles import active_codes
from milepost.operators.joins import join_lookup
from milepost.storage.scratch import pin

_UNKNOWN_MAKE = "unknown make"
_TYPICAL_AGE_YEARS = 10
_AGE_SCALE_YEARS = 5
_MAX_FEATURES = 2**31 - 1

# The precision of the Gaussian prior on each standardised coefficient.
_PRIOR_PRECISION = 20.0


def build_features(
    inspections: DataFrame, pings: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Add point-in-time ``age`` and ``traits`` features, as known just before each inspection.

    The traits are the make, each engine code reported so far, and whether the vehicle reports codes
    at all, since one that reports no codes is healthier than one that cannot report.
    """
    codes = F.transform(active_codes(), lambda code: F.concat(F.lit("code:"), code))
    reported_traits = pings.select(
        "vin",
        "received_at",
        F.explode(F.array_append(codes, "reports codes")).alias("trait"),
    )
    first_seen = reported_traits.groupBy("vin", "trait").agg(
        F.min("received_at").alias("known_since")
    )
    candidate_traits = join_lookup(
        inspections, pin(first_seen), ["vin"], spread_by=["inspection_id"]
    )
    known_traits = candidate_traits.filter(F.col("known_since") < F.col("inspected_at"))
    history = known_traits.groupBy("inspection_id").agg(
        F.collect_list("trait").alias("history")
    )

    age_years = F.year(utc_date("inspected_at")) - F.col("model_year").cast("double")
    scaled_age = F.when(
        age_years.between(-2, 60), (age_years - _TYPICAL_AGE_YEARS) / _AGE_SCALE_YEARS
    )
    make = F.coalesce(
        F.concat(F.lit("make:"), normalise_text("make")), F.lit(_UNKNOWN_MAKE)
    )
    enriched = join_lookup(
        inspections, vehicles, ["vin"], "left", spread_by=["inspection_id"]
    )
    return enriched.join(history, "inspection_id", "left").select(
        *inspections.columns,
        scaled_age.otherwise(0.0).alias("age"),
        F.coalesce(F.array_append("history", make), F.array(make)).alias("traits"),
    )


def train(features_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the labelled inspections and save it to a new directory."""
    label = F.col("needs_repair").cast("double").alias("label")
    examples = features_df.select("age", "traits", label).dropna()
    # Laplace smoothing: one neutral example per class keeps the fit well defined, and its
    # probabilities away from 0 and 1, when labels are scarce or all of one class.
    pseudo_examples = features_df.sparkSession.range(2, numPartitions=1).select(
        F.lit(0.0), F.array(F.lit(_UNKNOWN_MAKE)), F.col("id").cast("double")
    )
    training_df = examples.union(pseudo_examples)
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="flags", minDF=2, vocabSize=_MAX_FEATURES
        ),
        VectorAssembler(inputCols=["age", "flags"], outputCol="features"),
        LogisticRegression(regParam=_PRIOR_PRECISION / training_df.count(), tol=1e-4),
    ]
    Pipeline(stages=stages).fit(training_df).save(model_path)


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Predict each inspection's ``risk`` with a saved model."""
    scored = PipelineModel.load(model_path).transform(features_df)
    risk = vector_to_array("probability")[1].alias("risk")
    return scored.select("inspection_id", "vin", "needs_repair", risk)
