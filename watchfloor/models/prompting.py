"""Send one prompt per row to a model from the executors."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

Model = Callable[[str], str | None]


@dataclass(frozen=True)
class ConcurrencyConfig:
    """Parallelism for model calls: the number of Spark ``tasks``, each with ``concurrency`` calls in flight.

    Model calls are much slower than reading rows, so even a small table may need many tasks. By default the input
    is not repartitioned.
    """

    tasks: int | None = None
    concurrency: int = 1


# :func:`ask`, or a method of :class:`~watchfloor.models.ledger.ReplyLedger`, which caches replies and retries calls.
ModelInvoker = Callable[[DataFrame, str, str, Model, ConcurrencyConfig], DataFrame]


def ask(
    rows: DataFrame,
    instructions: str,
    text: str,
    model: Model,
    pace: ConcurrencyConfig = ConcurrencyConfig(),
) -> DataFrame:
    """Add a ``reply`` column by prompting the model with ``instructions`` plus the value of the SQL expression ``text``.

    Materialize the result before reusing it, or the model will be called again. Model exceptions fail the task, so
    Spark retries it and an outage is not recorded as a series of empty replies.
    """
    concurrency = pace.concurrency
    partitioned_rows = rows.repartition(pace.tasks) if pace.tasks else rows

    @pandas_udf("string")
    def generate_replies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with ThreadPoolExecutor(concurrency) as pool:
            map_fn = pool.map if concurrency > 1 else map
            for batch in batches:
                replies = map_fn(
                    model, (instructions + prompt_tail for prompt_tail in batch)
                )
                yield pd.Series(
                    [reply if isinstance(reply, str) else None for reply in replies],
                    dtype=object,
                )

    return partitioned_rows.withColumn(
        "reply", generate_replies.asNondeterministic()(expr(f"coalesce({text}, '')"))
    )
