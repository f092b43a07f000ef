"""Parse raw feed records. Each holds one line of JSON, whose schema depends on the record's kind."""

from pyspark.sql import DataFrame

from watchfloor.functions.jsontext import elements, members, parse_json_strict
from watchfloor.functions.sql import with_columns_evaluated_once, sql_string_list
from watchfloor.functions.text import trim_whitespace

# The fields of each record kind. All are read as strings, except for the two arrays.
FIELDS_BY_KIND = {
    "url": "id url host url_status threat tags date_added reporter larted reference".split(),
    "payload": "md5_hash sha256_hash file_type file_size signature firstseen imphash ssdeep download".split(),
    "url_detail": "query_status url payloads".split(),
}

_PAYLOAD_SCHEMA = "struct<response_md5 string, response_sha256 string, file_type string, signature string>"
_LIST_TYPES = {"tags": "array<string>", "payloads": f"array<{_PAYLOAD_SCHEMA}>"}

# Fallbacks for array fields on a type mismatch: wrap a scalar tag in an array, and parse payloads individually.
_LIST_FALLBACK_EXPRS = {
    "tags": "array(texts.tags)",
    "payloads": f"""transform(
        transform(array({members("body")}['payloads']), listing -> {elements("listing")})[0],
        element -> {parse_json_strict("element", _PAYLOAD_SCHEMA)})""",
}


def parse_records_of_kind(records: DataFrame, kind: str) -> DataFrame:
    """Parse records of one kind into columns, dropping malformed records."""
    parsed = with_columns_evaluated_once(
        records.where(f"kind = '{kind}'"), fields=_fields(kind)
    )
    return parsed.where("fields IS NOT NULL").selectExpr(
        "* EXCEPT (fields)", "fields.*"
    )


def extract_served_payloads(records: DataFrame) -> DataFrame:
    """Return ``(record_id, url, payloads)`` for successful detail lookups with at least one payload."""
    details = parse_records_of_kind(records, "url_detail").where(
        "query_status = 'ok' AND url <> ''"
    )
    return details.selectExpr("record_id", "url", "payloads").where(
        "size(payloads) > 0"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records of all kinds in one pass.

    Adds a struct column named after each kind, populated for valid records of that kind, and ``named``, an
    array of the record's indicators in their original order.
    """
    parsed = with_columns_evaluated_once(
        records,
        **{
            kind: f"if(kind = '{kind}', {_fields(kind)}, NULL)"
            for kind in FIELDS_BY_KIND
        },
    )
    url_indicators = f"array({_indicator_struct('url', 'url.url')}, {_indicator_struct('host', 'url.host')})"
    payload_indicators = _hash_indicator_structs("payload", "md5_hash", "sha256_hash")
    served_payload_indicators = _hash_indicator_structs(
        "served", "response_md5", "response_sha256"
    )
    detail_indicators = f"flatten(transform(url_detail.payloads, served -> {served_payload_indicators}))"
    indicators = f"""CASE WHEN kind = 'url' THEN {url_indicators}
                       WHEN kind = 'payload' THEN {payload_indicators}
                       WHEN url_detail.query_status = 'ok' THEN {detail_indicators} END"""
    return parsed.selectExpr(
        "*", f"filter({indicators}, entry -> entry.indicator <> '') AS named"
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that yield no indicator, with their raw body and the first matching ``reason``."""
    return filter_rejected(with_rejection_reason(parse_records(records)))


def filter_rejected(validated_records: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_rejection_reason` to rejected records. See :func:`get_rejected_records`."""
    return validated_records.where("reason IS NOT NULL").selectExpr(
        "record_id", "pulled_at", "kind", "reason", "body"
    )


def with_rejection_reason(parsed_records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to the output of :func:`parse_records`; null if the record yields an indicator."""
    is_known_kind = f"kind IN ({sql_string_list(FIELDS_BY_KIND)})"
    parse_failed = " AND ".join(f"{kind} IS NULL" for kind in FIELDS_BY_KIND)
    reason = f"""CASE
        WHEN size(named) > 0 THEN NULL
        WHEN body IS NULL OR {trim_whitespace("body")} = '' THEN 'blank'
        WHEN if({is_known_kind}, {parse_failed}, {parse_json_strict("body", "struct<>")} IS NULL) THEN 'malformed'
        WHEN NOT {is_known_kind} THEN 'unknown_kind'
        WHEN kind = 'url_detail' AND url_detail.query_status IS DISTINCT FROM 'ok' THEN 'not_ok'
        ELSE 'no_indicator' END"""
    return with_columns_evaluated_once(parsed_records, reason=reason)


def _fields(kind: str) -> str:
    """Build an expression that parses ``body`` into a struct, reparsing it only on a schema mismatch."""
    field_names = FIELDS_BY_KIND[kind]
    typed_struct = parse_json_strict(
        "body",
        f"struct<{', '.join(f'{name} {_LIST_TYPES.get(name, "string")}' for name in field_names)}>",
    )
    if _LIST_TYPES.keys().isdisjoint(field_names):
        return typed_struct
    string_struct = parse_json_strict(
        "body", f"struct<{', '.join(f'{name} string' for name in field_names)}>"
    )
    fallback_fields = ", ".join(
        f"'{name}', {_LIST_FALLBACK_EXPRS.get(name, f'texts.{name}')}"
        for name in field_names
    )
    return f"coalesce({typed_struct}, transform(array({string_struct}), texts -> if(texts IS NULL, NULL, named_struct({fallback_fields})))[0])"


def _indicator_struct(
    indicator_type: str, value: str, file_type: str = "NULL", signature: str = "NULL"
) -> str:
    return (
        f"struct('{indicator_type}' AS indicator_type, {value} AS indicator, "
        f"string({file_type}) AS file_type, string({signature}) AS signature)"
    )


def _hash_indicator_structs(payload: str, md5_field: str, sha256_field: str) -> str:
    md5, sha256 = (
        _indicator_struct(
            algorithm,
            f"{payload}.{field}",
            f"{payload}.file_type",
            f"{payload}.signature",
        )
        for algorithm, field in (("md5", md5_field), ("sha256", sha256_field))
    )
    return f"array({md5}, {sha256})"
