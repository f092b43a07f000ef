"""Streaming jobs for incident triage and exposure tracking."""

import math
from contextlib import ExitStack, closing

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchfloor.functions.sql import to_columns
from watchfloor.operators.joins import lookup_join, lookup_join_null_safe, narrow
from watchfloor.operators.reduce import last_per_key
from watchfloor.session import scratch_tables
from watchfloor.sources.warehouse import Warehouse
from watchfloor.streaming.answers import StaticSnapshot
from watchfloor.streaming.landing import LandingConfig, release_on_termination
from watchfloor.tools.indicators import verdicts_by_artifact
from watchfloor.triage.job import Router, resume_incomplete_run, triage_incidents
from watchfloor.triage.matching import match_incidents, new_incidents


def start_triage(
    warehouse: Warehouse,
    landing: LandingConfig,
    router: Router = match_incidents,
    buckets: int | None = None,
    max_age_seconds: float = math.inf,
) -> list[StreamingQuery]:
    """Start a stream that triages each incoming 'new' incident exactly once. It fails whenever no rule is approved.

    Incidents missing from the queue are appended to it. Queued incidents are triaged only if their stored status is
    still 'new', so replays, redeliveries and interleaved batch runs are safe. Results of the tools that the rules call
    are materialized at startup into ``buckets`` buckets (default: the number of shuffle partitions). They are refreshed
    when the runbook or the caller's privilege changes, or when they are older than ``max_age_seconds``.

    Precomputing results for every key is not worth the cost for a single-batch run. Unless ``buckets`` is set, such a
    run evaluates only the tool calls it needs, also against a snapshot of the tables taken at startup.
    """
    spark = warehouse.spark
    default_buckets = (
        0
        if landing.in_one_batch
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    snapshot = StaticSnapshot(warehouse, buckets or default_buckets, max_age_seconds)

    def triage_batch(batch_df: DataFrame, batch_name: str) -> None:
        snapshot.refresh()
        resume_incomplete_run(warehouse, snapshot.answers)
        queued = warehouse.around("incidents", batch_df).selectExpr(
            "incident_id", "struct(status) AS queued"
        )
        deduped = last_per_key(
            batch_df, ["incident_id"], ["status = 'new'", "created_at"]
        )
        with scratch_tables(spark) as materialize:
            pending = materialize(
                deduped.join(queued, "incident_id", "left").where(
                    "queued IS NULL OR queued.status = 'new'"
                )
            )
            unqueued = pending.where("queued IS NULL")
            if not unqueued.isEmpty():
                warehouse.append("incidents", unqueued)
            triage_incidents(
                warehouse,
                new_incidents(pending.drop("queued")),
                snapshot.rules,
                router,
                snapshot.answers,
            )

    with ExitStack() as stack:
        stack.enter_context(closing(snapshot)).refresh()
        return [
            release_on_termination(
                landing.start(
                    warehouse, "triage", landing.read(spark, "incidents"), triage_batch
                ),
                stack,
            )
        ]


def start_exposure_tracking(
    warehouse: Warehouse, landing: LandingConfig
) -> list[StreamingQuery]:
    """Maintain ``exposures``: hit counts and first/last seen times per known-bad artifact and account.

    Each micro-batch is aggregated first, then joined to the verdicts and stored counts for its keys. In a stateful
    query, Spark could neither pre-aggregate before that join nor split a skewed artifact key across tasks.
    """
    spark = warehouse.spark
    key_columns = ["indicator_value", "account_id"]

    def upsert_exposures(batch_df: DataFrame, batch_name: str) -> None:
        agg_exprs = to_columns(
            "count(*) AS hits",
            "min(created_at) AS first_seen",
            "max(created_at) AS last_seen",
        )
        batch_verdicts = narrow(known_bad, batch_df, ["indicator_value"])
        with scratch_tables(spark) as materialize:
            increments = materialize(
                lookup_join(
                    batch_df.groupBy(*key_columns).agg(*agg_exprs),
                    batch_verdicts,
                    ["indicator_value"],
                    "inner",
                )
            )
            existing = warehouse.around("exposures", increments).selectExpr(
                *key_columns, "struct(*) AS so_far"
            )
            totals = lookup_join_null_safe(
                increments, existing, key_columns
            ).selectExpr(
                *key_columns,
                "family",
                "hits + coalesce(so_far.hits, 0) AS hits",
                "least(first_seen, so_far.first_seen) AS first_seen",
                "greatest(last_seen, so_far.last_seen) AS last_seen",
            )
            warehouse.upsert("exposures", totals, batch_name)

    with ExitStack() as stack:
        verdicts = verdicts_by_artifact(warehouse["indicator_intel"], "family")
        materialize_for_stream = stack.enter_context(scratch_tables(spark))
        known_bad = materialize_for_stream(
            verdicts.selectExpr("artifact AS indicator_value", "family")
        )
        incidents = landing.read(spark, "incidents").select(*key_columns, "created_at")
        return [
            release_on_termination(
                landing.start(warehouse, "exposures", incidents, upsert_exposures),
                stack,
            )
        ]
