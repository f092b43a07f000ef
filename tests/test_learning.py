from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.support import to_multiset, index_by_key, table
from watchfloor import Warehouse
from watchfloor.learning import classifier, queries
from watchfloor.learning.discovery import describe_clusters, discover_scenarios
from watchfloor.learning.recommender import recommend_plays
from watchfloor.runbook.features import extract_features
from watchfloor.runbook.mining import best_scenario_expr
from watchfloor.runbook.patterns import with_symptom_signature
from watchfloor.vocabulary import EXPECTED_PLAYS, PLAYS, SYMPTOMS


@pytest.fixture(scope="module")
def tables(spark, sample_tables):
    return Warehouse.reading(spark, sample_tables)


def features(spark, *cases):
    rows = (
        {
            "investigation_id": str(n),
            "symptoms": symptoms,
            "investigative_steps": [],
            "containment_actions": plays,
        }
        for n, (symptoms, plays) in enumerate(cases)
    )
    return table(spark, "investigation_features", *rows)


def has_unique_keys(pairs):
    pairs = set(pairs)
    return len(pairs) == len(dict(pairs))


def test_classifier_meets_holdout_accuracy_threshold(spark, sample_tables, tables):
    new_incidents = index_by_key(
        tables["incidents"].where("status = 'new'"),
        "incident_id",
        "narrative",
        "scenario_label",
    )
    predictions = index_by_key(
        queries.scenario_classifier(spark, sample_tables),
        "incident_id",
        "predicted_scenario",
        "confidence",
    )
    assert predictions.keys() == new_incidents.keys() and all(
        0 < confidence <= 1 for _, confidence in predictions.values()
    )
    assert has_unique_keys(
        (narrative or "", predictions[key])
        for key, (narrative, _) in new_incidents.items()
    )
    is_correct = [
        predictions[key][0] == label
        for key, (_, label) in new_incidents.items()
        if label is not None
    ]
    assert sum(is_correct) / len(is_correct) >= 0.8


@pytest.mark.parametrize("labels", [["", "b"], ["only"]])
def test_classifier_predictions_match_after_save_and_load(spark, tmp_path, labels):
    rows = [
        {"narrative": f"all about x{label} here", "scenario_label": label}
        for label in labels
    ] * 5
    incidents_df = table(spark, "incidents", *rows, {"narrative": None})
    model = classifier.train_classifier(incidents_df)
    classifier.save_classifier(spark, model, str(tmp_path))
    scored_df = classifier.classify(
        incidents_df, classifier.load_classifier(spark, str(tmp_path))
    )
    assert to_multiset(scored_df) == to_multiset(
        classifier.classify(incidents_df, model)
    )
    assert classifier.compute_holdout_accuracy(scored_df) == 1
    assert {row.predicted_scenario for row in scored_df.collect()} == set(labels)


def test_predictions_are_null_without_training_data(spark):
    incidents_df = table(spark, "incidents", {"incident_id": "I", "narrative": "x"})
    scored_df = classifier.classify(
        incidents_df, classifier.train_classifier(incidents_df)
    )
    assert index_by_key(
        scored_df, "incident_id", "predicted_scenario", "confidence"
    ) == {"I": (None, None)}


def test_recommender_meets_accuracy_threshold(spark, sample_tables, tables):
    incidents_df = with_symptom_signature(tables["incidents"].where("status = 'new'"))
    new_incidents = index_by_key(
        incidents_df, "incident_id", "symptom_signature", "scenario_label"
    )
    recommendations = index_by_key(
        queries.play_recommender(spark, sample_tables),
        "incident_id",
        "recommended_play",
        "confidence",
    )
    assert recommendations.keys() == new_incidents.keys()
    assert all(
        (
            0 <= recommendations[key][1] <= 1
            if signature
            else recommendations[key] == (None, None)
        )
        for key, (signature, _) in new_incidents.items()
    )
    assert has_unique_keys(
        (signature, recommendations[key])
        for key, (signature, _) in new_incidents.items()
    )
    is_correct = [
        recommendations[key][0] == EXPECTED_PLAYS[label]
        for key, (signature, label) in new_incidents.items()
        if signature and label in EXPECTED_PLAYS
    ]
    assert sum(is_correct) / len(is_correct) >= 0.8


def test_recommender_falls_back_from_exact_match_to_single_symptoms_to_global_prior(
    spark,
):
    history_df = features(
        spark,
        *[(["data_staging"], ["manual_review"])] * 30,
        *[(["mfa_fatigue"], ["mfa_enforced"])] * 20,
        *[(["data_staging", "mfa_fatigue"], ["account_suspended"])] * 5,
    )
    expected = {
        "data_staging mfa_fatigue": "account_suspended",
        "mfa_fatigue geo_velocity": "mfa_enforced",
        "geo_velocity": "manual_review",
        "nothing": None,
    }
    incidents_df = table(
        spark,
        "incidents",
        *({"incident_id": text, "narrative": text} for text in expected),
    )
    assert (
        index_by_key(
            recommend_plays(history_df, incidents_df), "incident_id", "recommended_play"
        )
        == expected
    )


def test_discovered_clusters_align_with_known_scenarios(spark, sample_tables, tables):
    features_df = extract_features(tables["investigations"]).where("size(symptoms) > 0")
    features_df = features_df.withColumn(
        "scenario", expr(best_scenario_expr("symptoms"))
    )
    cases = index_by_key(
        features_df,
        "investigation_id",
        "scenario",
        "symptoms",
        "investigative_steps",
        "containment_actions",
    )
    clusters = index_by_key(
        queries.scenario_discovery(spark, sample_tables),
        "investigation_id",
        "cluster_id",
    )
    assert clusters.keys() == cases.keys()
    assert has_unique_keys((case[1:], clusters[key]) for key, case in cases.items())
    counts_by_cluster = defaultdict(Counter)
    for key, case in cases.items():
        counts_by_cluster[clusters[key]][case[0]] += 1
    assert (
        sorted(counts_by_cluster) == list(range(len(counts_by_cluster)))
        and 6 <= len(counts_by_cluster) <= 10
    )
    assert (
        sum(max(counts.values()) for counts in counts_by_cluster.values()) / len(cases)
        >= 0.7
    )


@pytest.mark.parametrize("kinds", [0, 2, 6, 11])
def test_cluster_count_is_within_bounds_with_few_distinct_cases(spark, kinds):
    cases = [([symptom], ["rate_limited"]) for symptom in SYMPTOMS[:kinds]]
    report = describe_clusters(
        discover_scenarios(features(spark, *cases, *cases[:1] * 500, ([], [])))
    ).collect()
    assert sorted(row.cluster_id for row in report) == list(range(len(report)))
    assert min(kinds, 6) <= len(report) <= min(kinds, 10)
    assert all(row.plays == ["rate_limited"] for row in report)
    assert all(row.symptoms[0] == SYMPTOMS[0] for row in report if row.size > 500)


def test_scenarios_with_only_rare_profiles_form_separate_clusters(spark):
    def make_play_combinations(symptoms):
        return [
            (symptoms, [play for bit, play in enumerate(PLAYS) if bitmask >> bit & 1])
            for bitmask in range(256)
        ]

    # The first two scenarios account for the 512 most frequent profiles.
    scenarios = [list(SYMPTOMS[start : start + 2]) for start in range(0, 12, 2)]
    cases = [
        case
        for symptoms in scenarios + scenarios[:2]
        for case in make_play_combinations(symptoms)
    ]
    counts_by_cluster = defaultdict(Counter)
    for row in discover_scenarios(features(spark, *cases)).collect():
        counts_by_cluster[row.cluster_id][cases[int(row.investigation_id)][0][0]] += 1
    assert (
        sum(max(counts.values()) for counts in counts_by_cluster.values()) / len(cases)
        >= 0.9
    )
