"""Cache model replies in a table to avoid paying for a prompt twice and to isolate failed calls."""

import logging
import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, current_timestamp, expr, lit, sha2

from watchfloor.functions.sql import create_literal_df
from watchfloor.governance.policy import SERVICE
from watchfloor.models.prompting import ConcurrencyConfig
from watchfloor.operators.joins import lookup_join, filter_by_keys
from watchfloor.session import scratch_tables
from watchfloor.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplyLedger:
    """Calls a model, caching replies in ``model_replies`` and recording run metrics in ``model_runs``.

    The cache key is a hash of ``model_name`` and the full prompt, so changing either causes a cache miss. Each run
    makes up to ``max_attempts`` calls per uncached prompt, with exponential backoff that starts at ``pause`` seconds
    and doubles after each further failure. If ``tell_attempt`` is set, the model receives the attempt number,
    cumulative across runs, as its second argument. Replies are saved in batches of about ``prompts_per_save``, so an
    interrupted run loses at most one batch.

    A reply is reused only if it satisfies ``usable``, a SQL predicate on the ``reply`` column. An invalid reply, such
    as a truncated one, is stored for inspection and its prompt is retried on the next run.

    Replies are masked in the table because they may repeat names and scores from the prompt. A caller can retrieve a
    reply only by supplying its full prompt.
    """

    warehouse: Warehouse
    model_name: str
    max_attempts: int = 3
    pause: float = 1.0
    tell_attempt: bool = False
    prompts_per_save: int = 1_000_000
    usable: str = "true"

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError(
                f"a run makes at least one attempt, unlike {self.max_attempts}"
            )

    def expecting(self, predicate: str) -> "ReplyLedger":
        """Return a copy of this ledger that validates replies against the SQL ``predicate``."""
        return replace(self, usable=predicate)

    def ask(
        self,
        rows: DataFrame,
        instructions: str,
        text: str,
        model: Callable,
        pace: ConcurrencyConfig = ConcurrencyConfig(),
    ) -> DataFrame:
        """Like :func:`watchfloor.models.prompting.ask`, but call the model eagerly and return the stored replies.

        Adds ``prompt_id``, the ``reply`` or last ``error``, the total ``attempts`` and the ``run`` of the latest
        attempt. A call fails if it raises or returns a non-string value. ``rows`` is read twice.
        """
        prefix = lit(f"{len(self.model_name)}:{self.model_name}{instructions}")
        prompt_tail = expr(f"coalesce({text}, '')")
        keyed_rows = rows.withColumn(
            "prompt_id", sha2(concat(prefix, prompt_tail), 256)
        )
        self._run(
            keyed_rows.select("prompt_id", prompt_tail.alias("text")).distinct(),
            instructions,
            model,
            pace,
        )
        replies = self.warehouse.as_caller(SERVICE)["model_replies"]
        cached_replies = replies.select(
            "prompt_id", "reply", "error", "attempts", "run"
        )
        return lookup_join(
            keyed_rows.drop(*cached_replies.columns[1:]), cached_replies, ["prompt_id"]
        )

    def answered(
        self,
        rows: DataFrame,
        instructions: str,
        text: str,
        model: Callable,
        pace: ConcurrencyConfig = ConcurrencyConfig(),
    ) -> DataFrame:
        """Run :meth:`ask` and drop rows without a usable reply, leaving them for the job's next run."""
        return self.ask(rows, instructions, text, model, pace).where(self._is_answered)

    def withdraw(self, replies: DataFrame, reason: str) -> None:
        """Invalidate ``replies`` from :meth:`ask` with ``reason`` as the error, so the next run retries them."""
        warehouse = self.warehouse.as_caller(SERVICE)
        cached_replies = filter_by_keys(
            warehouse["model_replies"].where("reply IS NOT NULL"),
            "prompt_id",
            replies.select("prompt_id"),
        )
        warehouse.upsert(
            "model_replies",
            cached_replies.withColumns({"reply": lit(None), "error": lit(reason)}),
        )

    @property
    def _is_answered(self) -> str:
        return f"reply IS NOT NULL AND ({self.usable}) IS TRUE"

    def _run(
        self,
        prompts: DataFrame,
        instructions: str,
        model: Callable,
        pace: ConcurrencyConfig,
    ) -> None:
        warehouse = self.warehouse.as_caller(SERVICE)
        run_number = (
            warehouse["model_runs"].selectExpr("coalesce(max(run), 0) + 1").first()[0]
        )
        cache_status = warehouse["model_replies"].selectExpr(
            "prompt_id", "attempts", f"{self._is_answered} AS has_reply"
        )
        with scratch_tables(warehouse.spark) as materialize:
            staged_prompts = materialize(
                prompts.join(cache_status, "prompt_id", "left").sortWithinPartitions(
                    "prompt_id"
                )
            )
            n_prompts, n_reused = staged_prompts.selectExpr(
                "count(*)", "count_if(has_reply)"
            ).first()
            n_answered, audit_columns = 0, {
                "model": lit(self.model_name),
                "run": lit(run_number),
                "asked_at": current_timestamp(),
            }
            for range_predicate in _hash_range_predicates(
                math.ceil((n_prompts - n_reused) / self.prompts_per_save)
            ):
                outcomes = self._call(
                    staged_prompts.where(
                        f"has_reply IS NOT TRUE AND {range_predicate}"
                    ),
                    instructions,
                    model,
                    pace,
                )
                saved_replies = warehouse.upsert(
                    "model_replies", outcomes.withColumns(audit_columns)
                )
                n_answered += saved_replies.where(self._is_answered).count()
        counts = {
            "answered": n_answered,
            "reused": n_reused,
            "unanswered": n_prompts - n_reused - n_answered,
        }
        log.log(
            logging.WARNING if counts["unanswered"] else logging.INFO,
            "model run %d: %s",
            run_number,
            counts,
        )
        run_metrics = create_literal_df(
            warehouse.spark, [counts], ", ".join(f"{name} bigint" for name in counts)
        )
        warehouse.append("model_runs", run_metrics.withColumns(audit_columns))

    def _call(
        self,
        prompts: DataFrame,
        instructions: str,
        model: Callable,
        pace: ConcurrencyConfig,
    ) -> DataFrame:
        # Capture plain values in the closures: neither the warehouse nor this library is available on executors.
        max_attempts = self.max_attempts
        backoff_seconds = self.pause
        pass_attempt_number = self.tell_attempt
        concurrency = pace.concurrency
        outcome_type = pa.struct(
            {"attempts": pa.int32(), "reply": pa.string(), "error": pa.string()}
        )

        def sanitize_utf8(text: str) -> str:
            return text.encode(errors="replace").decode()

        def call_with_retries(
            text: str, prior_attempts: int
        ) -> tuple[int, str | None, str | None]:
            for attempt in range(prior_attempts + 1, prior_attempts + max_attempts + 1):
                if backoff_seconds and attempt > prior_attempts + 1:
                    time.sleep(backoff_seconds * 2 ** (attempt - prior_attempts - 2))
                try:
                    reply = (
                        model(instructions + text, attempt)
                        if pass_attempt_number
                        else model(instructions + text)
                    )
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                    continue
                if isinstance(reply, str):
                    return attempt, sanitize_utf8(reply), None
                error = f"the reply is {type(reply).__name__} and not text"
            return attempt, None, sanitize_utf8(error)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(concurrency) as pool:
                map_fn = pool.map if concurrency > 1 else map
                for batch in batches:
                    outcomes = map_fn(
                        call_with_retries,
                        batch["text"].to_pylist(),
                        batch["attempts"].to_pylist(),
                    )
                    yield pa.record_batch(
                        {
                            "prompt_id": batch["prompt_id"],
                            "outcome": pa.array(outcomes, outcome_type),
                        }
                    )

        calls = prompts.selectExpr(
            "prompt_id",
            "make_valid_utf8(text) AS text",
            "coalesce(attempts, 0) AS attempts",
        )
        partitioned_calls = (
            calls.repartition(pace.tasks, "prompt_id") if pace.tasks else calls
        )
        schema = (
            "prompt_id string, outcome struct<attempts int, reply string, error string>"
        )
        return partitioned_calls.mapInArrow(process_batches, schema).select(
            "prompt_id", "outcome.*"
        )


def _hash_range_predicates(n_ranges: int) -> list[str]:
    """Return predicates that split prompt ids into equal ranges. They are pushed down to a scan sorted by id."""
    boundaries = [
        *(f"{(index << 32) // n_ranges:08x}" for index in range(n_ranges)),
        "g",
    ]
    return [
        f"prompt_id >= '{low}' AND prompt_id < '{high}'"
        for low, high in pairwise(boundaries)
    ]
