"""Reports on customer account exposure to indicators and campaigns."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.measures import is_severe
from watchfloor.functions.sql import to_columns
from watchfloor.functions.times import utc_date
from watchfloor.operators.graph import compute_hop_distances
from watchfloor.operators.joins import lookup_join, narrow
from watchfloor.operators.ordered import number_rows
from watchfloor.operators.reduce import first_per_key
from watchfloor.session import stage
from watchfloor.sources.schemas import Tables
from watchfloor.tools.accounts import latest_scores

# 2^14 HyperLogLog registers give a 0.8% standard error. Low-cardinality sketches stay small and nearly exact.
SKETCH_BITS = 14


def compute_campaign_reach(tables: Tables) -> DataFrame:
    """Count each campaign's indicator values and the incidents and distinct accounts that match any of them.

    A value can belong to hundreds of campaigns and affect a third of all accounts. To avoid a row per
    (campaign, account) pair, campaign sets are encoded as bitmasks and only exploded after aggregating
    rows with identical masks.
    """
    campaign_bits = _assign_bitmap_positions(
        tables["campaigns"].selectExpr("campaign_id", "actor.actor_name")
    )
    indicator_masks = stage(
        lookup_join(
            tables["indicators"].where("indicator_value IS NOT NULL"),
            campaign_bits,
            ["campaign_id"],
            "inner",
        )
        .groupBy("indicator_value", "word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    incident_counts = tables["incidents"].groupBy("indicator_value", "account_id")
    incident_counts = incident_counts.agg(
        *to_columns("count(*) AS incidents", "max(created_at) AS last_seen")
    )
    incident_masks = stage(
        lookup_join(
            incident_counts, indicator_masks, ["indicator_value"], "inner"
        ).drop("indicator_value")
    )
    account_masks = (
        incident_masks.where("account_id IS NOT NULL")
        .groupBy("account_id", "word")
        .agg(expr("bit_or(mask) AS mask"))
        .join(
            latest_scores(tables["account_risk_scores"], "risk_band"),
            "account_id",
            "left",
        )
    )
    metric_inputs = (
        indicator_masks.selectExpr("word", "mask", "1 AS indicator_values"),
        incident_masks.selectExpr("word", "mask", "incidents", "last_seen"),
        account_masks.selectExpr(
            "word",
            "mask",
            "1 AS accounts",
            f"int({is_severe('risk_band')}) AS high_risk_accounts",
        ),
    )

    count_columns = ["indicator_values", "incidents", "accounts", "high_risk_accounts"]
    agg_exprs = to_columns(
        *(f"sum({column}) AS {column}" for column in count_columns),
        "max(last_seen) AS last_seen",
    )
    totals_by_bit = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_inputs
        )
        .groupBy("word", "mask")
        .agg(*agg_exprs)
        .selectExpr(
            "*", "explode(filter(sequence(0, 63), bit -> getbit(mask, bit) = 1)) AS bit"
        )
        .groupBy("word", "bit")
        .agg(*agg_exprs)
    )
    return (
        campaign_bits.join(totals_by_bit, ["word", "bit"], "left")
        .drop("word", "bit")
        .fillna(0, count_columns)
    )


def _assign_bitmap_positions(campaigns: DataFrame) -> DataFrame:
    """Assign each campaign a unique position in a dense bitmap: a 64-bit ``word`` index and a ``bit`` offset."""
    numbered = number_rows(campaigns, ["campaign_id"])
    return numbered.selectExpr(
        *campaigns.columns, "position DIV 64 AS word", "int(position % 64) AS bit"
    )


def find_narrative_indicators(incidents: DataFrame, indicators: DataFrame) -> DataFrame:
    """Find known indicators that appear as whole tokens in narratives, including those not recorded on the incident.

    Tokens are split on ASCII whitespace and stripped of trailing '.', ',' and ';'. Indicators are deduplicated by value,
    keeping the lowest id. ``recorded`` is true when the token equals the incident's ``indicator_value``.
    """
    known_indicators = indicators.select(
        "indicator_value", "indicator_id", "indicator_type", "campaign_id"
    )
    indicator_lookup = first_per_key(
        known_indicators.where("indicator_value <> ''"),
        ["indicator_value"],
        ["indicator_id"],
    )
    tokens = incidents.selectExpr(
        "incident_id",
        "account_id",
        "indicator_value AS own",
        r"explode(split(narrative, r'[ \t-\r]+')) AS word",
    ).selectExpr(
        "incident_id",
        "trim(TRAILING '.,;' FROM word) AS indicator_value",
        "account_id",
        "own <=> indicator_value AS recorded",
    )
    counts = (
        narrow(tokens, known_indicators, ["indicator_value"])
        .groupBy(*tokens.columns)
        .agg(expr("count(*) AS mentions"))
    )
    return lookup_join(
        counts, indicator_lookup, ["indicator_value"], "inner"
    ).selectExpr("* EXCEPT (mentions, recorded)", "mentions", "recorded")


def find_connected_accounts(tables: Tables) -> DataFrame:
    """Return hop distances for accounts linked to an online malicious URL, directly or through shared indicators."""
    incidents = tables["incidents"].where(
        "account_id IS NOT NULL AND indicator_value <> ''"
    )
    online_urls = (
        tables["indicator_intel"]
        .where("url_status = 'online'")
        .select("indicator_value")
    )
    distances = compute_hop_distances(
        incidents.selectExpr("account_id AS member", "indicator_value AS link"),
        online_urls,
    )
    return distances.withColumnRenamed("member", "account_id")


def estimate_indicator_reach(incidents: DataFrame) -> DataFrame:
    """Count incidents and estimate distinct accounts per indicator value, by month and overall (null ``month``).

    The overall estimate merges the monthly HyperLogLog sketches, so account ids are never shuffled.
    """
    account_hash = "if(account_id IS NULL, NULL, xxhash64(account_id))"  # Hash first: hll_sketch_agg skips empty strings
    monthly_sketches = (
        incidents.where("indicator_value IS NOT NULL")
        .groupBy(
            "indicator_value",
            expr(f"trunc({utc_date('created_at')}, 'month') AS month"),
        )
        .agg(
            *to_columns(
                "count(*) AS incidents",
                f"hll_sketch_agg({account_hash}, {SKETCH_BITS}) AS sketch",
            )
        )
    )
    return (
        monthly_sketches.selectExpr(
            "* EXCEPT (month)", "explode(array(month, NULL)) AS month"
        )
        .groupBy("indicator_value", "month")
        .agg(
            *to_columns(
                "sum(incidents) AS incidents",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_accounts",
            )
        )
    )
