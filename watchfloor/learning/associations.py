"""Mine association rules from symptom sets to plays, without predefined scenarios."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import to_columns, sql_string_list
from watchfloor.vocabulary import PLAYS, SYMPTOMS

MIN_SUPPORT = Fraction(5, 1000)
MIN_CONFIDENCE = Fraction(1, 2)


def count_plays_by_symptoms(features: DataFrame) -> DataFrame:
    """Count ``cases`` per distinct set of known ``symptoms``, with one column per play counting the cases that used it.

    With 13 symptoms the result has at most 8,192 rows, regardless of the number of investigations.
    """
    play_counts = (
        f"count_if(array_contains(containment_actions, '{play}')) AS {play}"
        for play in PLAYS
    )
    known_symptoms = expr(
        f"coalesce(sort_array(array_intersect(symptoms, array({sql_string_list(SYMPTOMS)}))), array()) AS symptoms"
    )
    return features.groupBy(known_symptoms).agg(
        *to_columns("count(*) AS cases", *play_counts)
    )


def mine_association_rules(
    features: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: Fraction = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rules from symptom set to play that meet the exact support and confidence thresholds, with their lift.

    Subsets are enumerated for the distinct symptom sets only, so a single pass over the data suffices.
    """
    bitmasks = "sequence(0, shiftleft(1, size(symptoms)) - 1)"
    subsets = f"transform({bitmasks}, pick -> filter(symptoms, (symptom, bit) -> getbit(pick, bit) = 1))"
    candidates = (
        count_plays_by_symptoms(features)
        .selectExpr("*", f"explode({subsets}) AS subset")
        .groupBy(expr("concat_ws(',', subset) AS symptom_signature"))
        .agg(
            *to_columns(*(f"sum({column}) AS {column}" for column in ("cases", *PLAYS)))
        )
        .unpivot(["symptom_signature", "cases"], PLAYS, "play", "support")
    )
    # The empty subset matches every case, so the maxima are the totals: all cases, and all cases with the play.
    # Each window partition has one row per symptom set, so its size is bounded by the vocabulary.
    return (
        candidates.selectExpr(
            "*",
            "max(cases) OVER (PARTITION BY play) AS all_cases",
            "max(support) OVER (PARTITION BY play) AS play_cases",
        )
        .where("symptom_signature <> '' AND support > 0")
        .where(
            f"support * {min_support.denominator} >= all_cases * {min_support.numerator}"
        )
        .where(
            f"support * {min_confidence.denominator} >= cases * {min_confidence.numerator}"
        )
        .selectExpr(
            "symptom_signature",
            "play",
            "support",
            "support / cases AS confidence",
            "(support / cases) / (play_cases / all_cases) AS lift",
        )
    )
