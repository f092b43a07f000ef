"""Track the online status of malicious URLs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.feed.records import parse_records_of_kind
from watchfloor.session import checkpoint
from watchfloor.sources.warehouse import Warehouse


def compute_status_changes(stored_statuses: DataFrame, records: DataFrame) -> DataFrame:
    """Compare the latest status of each URL in ``records`` with ``stored_statuses``.

    A null incoming status never overwrites an existing one.
    """
    urls = parse_records_of_kind(records, "url").where("url <> ''")
    incoming = urls.groupBy("url").agg(
        expr("max_by(url_status, record_id) AS incoming_status")
    )
    previous = stored_statuses.selectExpr(
        "url", "url_status AS previous_status", "true AS was_stored"
    )
    return previous.join(incoming, "url", "full").selectExpr(
        "url",
        "previous_status",
        "coalesce(incoming_status, previous_status) AS url_status",
        """CASE WHEN was_stored IS NULL THEN 'inserted'
                WHEN incoming_status IS NULL OR incoming_status = previous_status THEN 'unchanged'
                ELSE 'updated' END AS change""",
    )


def upsert_url_statuses(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Upsert a pull into the ``url_statuses`` table and return every URL with its change type.

    The first run seeds the table from the verdict table; later runs write only the URLs that changed.
    """
    if "url_statuses" in warehouse:
        changes = checkpoint(compute_status_changes(warehouse["url_statuses"], records))
        warehouse.upsert("url_statuses", changes.where("change <> 'unchanged'"))
        return changes
    verdicts = (
        warehouse["indicator_intel"]
        .where("feed_type = 'url'")
        .withColumnRenamed("indicator_value", "url")
    )
    initial_statuses = verdicts.groupBy("url").agg(
        expr("min_by(url_status, indicator_id) AS url_status")
    )
    changes = checkpoint(compute_status_changes(initial_statuses, records))
    warehouse.replace("url_statuses", changes)
    return changes
