"""Text classifier that predicts an incident's scenario from its narrative."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.sql import nested_literal
from watchfloor.sources.versions import VersionStore

# Bigrams are hashed into this many features, so the model's size does not depend on the data.
NUM_FEATURES = 2**14


def train_classifier(incidents: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes model on the bigrams of labelled incidents, or return ``None`` if there are none.

    Training takes one pass over the narratives, and scoring needs no shuffle.
    """
    labelled_df = incidents.where("scenario_label IS NOT NULL")
    if labelled_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="phrases",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(),
    ]
    # Spark ML rejects empty labels, so add a prefix here and strip it during scoring.
    training_df = _with_bigrams(labelled_df).selectExpr(
        "phrases", "concat('=', scenario_label) AS label_text"
    )
    return Pipeline(stages=stages).fit(training_df)


def classify(incidents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_scenario`` and the model's ``confidence`` in it, based on the narrative only."""
    if model is None:
        return incidents.selectExpr(
            "*", "string(NULL) AS predicted_scenario", "double(NULL) AS confidence"
        )
    indexer, *scoring_stages = model.stages
    scored_df = PipelineModel(scoring_stages).transform(_with_bigrams(incidents))
    return scored_df.withColumns(
        {
            "_labels": nested_literal(indexer.labels, "array<string>"),
            "_chances": vector_to_array("probability"),
        }
    ).selectExpr(
        *incidents.columns,
        "substring(_labels[int(prediction)], 2) AS predicted_scenario",
        "array_max(_chances) AS confidence",
    )


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled incidents classified correctly, or ``None`` if none has a label."""
    return predictions.selectExpr(
        "avg(int(predicted_scenario = scenario_label))"
    ).first()[0]


def save_classifier(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Publish the model as a new version in ``model_dir``."""
    VersionStore(spark, model_dir).publish(model.save)


def load_classifier(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model version from ``model_dir``."""
    return PipelineModel.load(VersionStore(spark, model_dir).latest())


def _with_bigrams(incidents: DataFrame) -> DataFrame:
    """Add ``phrases``: the narrative's word bigrams plus its last word, treating all non-letters as delimiters."""
    normalized_text = (
        r"trim(regexp_replace(lower(coalesce(narrative, '')), r'\P{L}+', ' '))"
    )
    return incidents.selectExpr(
        "*",
        rf"regexp_extract_all({normalized_text}, r'(?=([^ ]+(?: [^ ]+)?))[^ ]+', 1) AS phrases",
    )
