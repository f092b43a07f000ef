"""Extract one typed row for each URL, host and file hash in the feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from watchfloor.feed.records import parse_records
from watchfloor.functions.sql import map_lookup
from watchfloor.functions.text import trim_whitespace
from watchfloor.operators.reduce import first_per_key

# Malware families that may be recognised among a URL's tags, in their canonical spelling.
MALWARE_FAMILIES = (
    "Mozi",
    "Mirai",
    "Gafgyt",
    "Tsunami",
    "Hajime",
    "ClearFake",
    "RemcosRAT",
    "GuLoader",
    "Formbook",
    "Amadey",
    "Phorpiex",
    "Vidar",
    "Stealc",
    "ConnectWise",
    "KongTuke",
    "LeetHozer",
    "Tofsee",
    "Rekoobe",
)
UNKNOWN_FAMILY = "Generic"

FEED_TYPES = ("url", "host", "md5", "sha256")

# Columns that ``classify_indicators`` requires in addition to the indicator's type and value.
TYPING_INPUT_COLUMNS = ("url_status", "tags", "date_added", "signature")


def extract_indicators(
    records: DataFrame, metadata_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each distinct indicator with the metadata from its first occurrence in the feed.

    Payload records take precedence over a URL's payload list because they carry more file metadata. The records
    are read once and shuffled once, after map-side deduplication. Pass only the required ``metadata_columns``
    to prune the others before the shuffle.
    """
    return deduplicate_indicators(parse_records(records), metadata_columns)


def deduplicate_indicators(
    parsed_records: DataFrame, metadata_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct indicators in already parsed records. See :func:`extract_indicators`."""
    flattened = parsed_records.selectExpr(
        "record_id",
        "kind",
        "named",
        "url.host",
        "url.url_status",
        "url.threat",
        "if(kind = 'url', coalesce(url.tags, array()), NULL) AS tags",
        "coalesce(url.date_added, payload.firstseen) AS date_added",
        "url.reporter",
        "url.reference",
        r"if(payload.file_size RLIKE r'\A[0-9]{1,18}\z', bigint(payload.file_size), NULL) AS file_size",
        "url_detail.url AS linked_url",
    )
    # With a non-outer explode, Catalyst would infer a filter that evaluates the whole array two more times.
    exploded = flattened.selectExpr(
        "*", "posexplode_outer(named) AS (place, entry)"
    ).where("place IS NOT NULL")
    occurrences = exploded.selectExpr(
        "entry.indicator_type",
        "entry.indicator",
        "if(entry.indicator_type = 'url', host, NULL) AS host",
        "if(entry.indicator_type = 'url', url_status, NULL) AS url_status",
        "threat",
        "tags",
        "date_added",
        "reporter",
        "if(entry.indicator_type = 'url', reference, NULL) AS source_ref",
        "entry.file_type",
        "file_size",
        "entry.signature",
        "linked_url",
        "struct(kind = 'url_detail', record_id, place) AS precedence",
    )
    if metadata_columns is not None:
        occurrences = occurrences.selectExpr(
            "indicator_type", "indicator", *metadata_columns, "precedence"
        )
    deduplicated = first_per_key(
        occurrences, ["indicator", "indicator_type"], ["precedence"]
    )
    return deduplicated.selectExpr(*occurrences.columns).drop("precedence")


def classify_indicators(indicators: DataFrame, pull_date: date) -> DataFrame:
    """Add the internal type, malware family, date and active flag to the output of :func:`extract_indicators`.

    The date defaults to ``pull_date`` when the feed has no valid one.
    """
    return indicators.withColumnsRenamed(
        {"indicator_type": "feed_type", "indicator": "indicator_value"}
    ).selectExpr(
        "*",
        f"""CASE WHEN feed_type <> 'host' THEN feed_type
                 WHEN {is_ipv4("indicator_value")} THEN 'ipv4'
                 ELSE 'domain' END AS indicator_type""",
        f"{infer_malware_family('signature', 'tags')} AS family",
        f"coalesce({parse_date_prefix('date_added')}, DATE '{pull_date.isoformat()}') AS seen_date",
        "feed_type <> 'url' OR url_status <=> 'online' AS is_active",
    )


def is_ipv4(host: str) -> str:
    """Check whether ``host`` is a dotted-decimal IPv4 address. Leading zeros are allowed."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return rf"{host} RLIKE r'\A{octet}(?:\.{octet}){{3}}\z'"


def infer_malware_family(signature: str, tags: str) -> str:
    """Infer the family from the scanner's signature, then the first known family tag, then ``UNKNOWN_FAMILY``."""
    signature_family = f"if(lower({trim_whitespace(signature)}) IN ('', 'none', 'null'), NULL, {trim_whitespace(signature)})"
    canonical_name = map_lookup(
        "tag", {family.lower(): family for family in MALWARE_FAMILIES}
    )
    tag_family = f"get(array_compact(transform(transform({tags}, tag -> lower(tag)), tag -> {canonical_name})), 0)"
    return f"coalesce({signature_family}, {tag_family}, '{UNKNOWN_FAMILY}')"


def parse_date_prefix(text: str) -> str:
    """Parse the leading YYYY-MM-DD date in ``text``, returning null if it is missing or invalid."""
    date_pattern = r"r'\A\s*((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})'"
    return f"try_cast(regexp_extract({text}, {date_pattern}, 1) AS date)"
