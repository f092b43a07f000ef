"""Queries that train and apply the ML models on a directory of tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from watchfloor.learning import classifier
from watchfloor.learning.associations import mine_association_rules
from watchfloor.learning.discovery import describe_clusters, discover_scenarios
from watchfloor.learning.recommender import recommend_plays
from watchfloor.runbook.features import extract_features
from watchfloor.session import checkpoint
from watchfloor.sources.warehouse import Warehouse
from watchfloor.triage.matching import new_incidents

log = logging.getLogger(__name__)


def symptom_play_associations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules from symptom sets to containment plays, with support, confidence and lift."""
    return mine_association_rules(
        extract_features(Warehouse.reading(spark, sf_dir)["investigations"])
    )


def scenario_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the handled incidents, save the model, and predict the scenario of each new incident."""
    warehouse = Warehouse.trial(spark, sf_dir)
    incidents = warehouse["incidents"]
    model = classifier.train_classifier(incidents.where("status <> 'new'"))
    if model is not None:
        classifier.save_classifier(
            spark, model, warehouse.folder("scenario_classifier")
        )
    predictions = classifier.classify(incidents.where("status = 'new'"), model)
    predictions = checkpoint(
        predictions.selectExpr(
            "incident_id", "predicted_scenario", "confidence", "scenario_label"
        )
    )
    log.info(
        "accuracy on the held-back labels: %s",
        classifier.compute_holdout_accuracy(predictions),
    )
    return predictions.drop("scenario_label")


def play_recommender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend a play for each new incident based on the plays past investigations used for its symptoms."""
    warehouse = Warehouse.reading(spark, sf_dir)
    return recommend_plays(
        extract_features(warehouse["investigations"]),
        new_incidents(warehouse["incidents"]),
    )


def scenario_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster past investigations into six to ten scenarios and log each cluster's size, symptoms and plays."""
    clustered = discover_scenarios(
        extract_features(Warehouse.reading(spark, sf_dir)["investigations"])
    )
    for cluster in sorted(describe_clusters(clustered).collect()):
        log.info("cluster %d: %d investigations, symptoms %s, plays %s", *cluster)
    return clustered.drop("profile")
