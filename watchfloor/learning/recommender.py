"""Recommend plays from their historical frequency for the same symptoms, without using rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from watchfloor.functions.sql import to_columns, sql_string_list
from watchfloor.learning.associations import count_plays_by_symptoms
from watchfloor.runbook.patterns import list_signature_expr, with_symptom_signature
from watchfloor.vocabulary import PLAYS, SYMPTOMS

# Smoothing pseudocount: the weight, in cases, of the prior estimated from less specific evidence.
PRIOR_CASES = 2


def recommend_plays(features: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return ``(incident_id, recommended_play, confidence)``, with nulls for incidents that have no symptoms.

    The confidence estimates how often the play was used for the incident's exact symptom set. To handle sparse
    or unseen sets, it is smoothed toward the mean rate of the individual symptoms, and those rates are in turn
    smoothed toward the play's overall rate.
    """
    incidents = with_symptom_signature(incidents).select(
        "incident_id", "symptom_signature"
    )
    play_counts = count_plays_by_symptoms(features).unpivot(
        ["symptoms", "cases"], PLAYS, "play", "taken"
    )

    symptom_aggs = (
        f"sum({name}) FILTER (WHERE array_contains(symptoms, symptom)) AS {name}"
        for name in ("taken", "cases")
    )
    symptom_rates = (
        play_counts.selectExpr(
            "*", f"explode(array({sql_string_list(SYMPTOMS)})) AS symptom"
        )
        .groupBy("symptom", "play")
        .agg(*to_columns(*symptom_aggs, "sum(taken) / sum(cases) AS prior"))
        .where("prior > 0")
        .selectExpr("symptom", "play", f"{_smoothed_rate()} AS rate")
    )
    incident_signatures = incidents.select("symptom_signature").distinct()
    # Every table broadcast here is bounded by the vocabulary: at most one row per symptom set and play.
    priors = (
        incident_signatures.selectExpr(
            "*", "explode(split(symptom_signature, ',')) AS symptom"
        )
        .join(broadcast(symptom_rates), "symptom")
        .groupBy("symptom_signature", "play")
        .agg(
            expr("double(avg(CAST(rate AS decimal(16, 15)))) AS prior")
        )  # decimals keep ties order-independent
    )
    signature_counts = play_counts.selectExpr(
        f"{list_signature_expr('symptoms')} AS symptom_signature",
        "play",
        "cases",
        "taken",
    )
    best_plays = (
        priors.join(broadcast(signature_counts), ["symptom_signature", "play"], "left")
        .groupBy("symptom_signature")
        .agg(expr(f"max(struct({_smoothed_rate()} AS confidence, play)) AS best"))
    )
    return incidents.join(
        broadcast(best_plays), "symptom_signature", "left"
    ).selectExpr("incident_id", "best.play AS recommended_play", "best.confidence")


def _smoothed_rate() -> str:
    return f"(coalesce(taken, 0) + {PRIOR_CASES} * prior) / (coalesce(cases, 0) + {PRIOR_CASES})"
