"""DuckDB SQL equivalents of the feed queries."""

from watchfloor.feed.indicators import MALWARE_FAMILIES
from watchfloor.functions.duckdb_sql import try_parse_json, padded, trim, words

# Shared CTEs: parseable records (readable), payloads of successful lookups (served) and extracted indicators (named).
PARSED_FEED_CTES = f"""
readable AS MATERIALIZED (
    SELECT *, CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN j ->> '$.tags[*]'
                   WHEN (j ->> 'tags') IS NULL THEN [] ELSE [j ->> 'tags'] END AS tag_list
    FROM (SELECT *, {try_parse_json("body", "OBJECT")} AS j FROM feed_records) WHERE j IS NOT NULL),
served AS (
    SELECT *, unnest(j -> '$.payloads[*]') AS p, generate_subscripts(j -> '$.payloads[*]', 1) AS place
    FROM readable WHERE kind = 'url_detail' AND (j ->> 'query_status') = 'ok'),
named AS (
    SELECT * FROM (
        SELECT *, 'url' AS indicator_type, j ->> 'url' AS indicator FROM readable WHERE kind = 'url'
        UNION ALL BY NAME
        SELECT *, 'host' AS indicator_type, j ->> 'host' AS indicator FROM readable WHERE kind = 'url'
        UNION ALL BY NAME
        SELECT *, 'md5' AS indicator_type, j ->> 'md5_hash' AS indicator FROM readable WHERE kind = 'payload'
        UNION ALL BY NAME
        SELECT *, 'sha256' AS indicator_type, j ->> 'sha256_hash' AS indicator FROM readable WHERE kind = 'payload'
        UNION ALL BY NAME
        SELECT *, 'md5' AS indicator_type, p ->> 'response_md5' AS indicator FROM served
        UNION ALL BY NAME
        SELECT *, 'sha256' AS indicator_type, p ->> 'response_sha256' AS indicator FROM served)
    WHERE indicator <> '')"""

FEED_INGEST = f"""
WITH {PARSED_FEED_CTES}
SELECT indicator_type, indicator,
       CASE WHEN indicator_type = 'url' THEN j ->> 'host' END AS host,
       CASE WHEN indicator_type = 'url' THEN j ->> 'url_status' END AS url_status,
       CASE WHEN kind = 'url' THEN j ->> 'threat' END AS threat,
       CASE WHEN kind = 'url' THEN tag_list END AS tags,
       CASE kind WHEN 'url' THEN j ->> 'date_added' WHEN 'payload' THEN j ->> 'firstseen' END AS date_added,
       CASE WHEN kind = 'url' THEN j ->> 'reporter' END AS reporter,
       CASE WHEN indicator_type = 'url' THEN j ->> 'reference' END AS source_ref,
       CASE WHEN kind <> 'url' THEN coalesce(p, j) ->> 'file_type' END AS file_type,
       CASE WHEN kind = 'payload' AND regexp_full_match(j ->> 'file_size', '[0-9]{{1,18}}')
            THEN CAST(j ->> 'file_size' AS BIGINT) END AS file_size,
       CASE WHEN kind <> 'url' THEN coalesce(p, j) ->> 'signature' END AS signature,
       CASE WHEN kind = 'url_detail' THEN j ->> 'url' END AS linked_url
FROM named
QUALIFY row_number() OVER (PARTITION BY indicator_type, indicator ORDER BY kind = 'url_detail', record_id, place) = 1"""

_TYPED_INDICATORS = rf"""(
SELECT * EXCLUDE (indicator_type, indicator), i.indicator_type AS feed_type, indicator AS indicator_value,
       CASE WHEN i.indicator_type <> 'host' THEN i.indicator_type
            WHEN regexp_full_match(indicator, '[0-9]+(\.[0-9]+){{3}}')
             AND list_max([TRY_CAST(part AS DOUBLE) FOR part IN string_split(indicator, '.')]) <= 255 THEN 'ipv4'
            ELSE 'domain' END AS indicator_type,
       coalesce(CASE WHEN lower({trim("signature")}) NOT IN ('', 'none', 'null') THEN {trim("signature")} END,
                flatten([[known FOR known IN {words(MALWARE_FAMILIES)} IF lower(known) = lower(tag)]
                         FOR tag IN tags])[1],
                'Generic') AS family,
       coalesce(CASE WHEN regexp_matches({trim("date_added")}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_CAST(left({trim("date_added")}, 10) AS DATE) END, DATE '2026-06-11') AS seen_date,
       i.indicator_type <> 'url' OR coalesce(url_status = 'online', false) AS is_active
FROM ({FEED_INGEST}) i)"""

FEED_INDICATOR_TYPING = f"SELECT feed_type, indicator_value, indicator_type, family, seen_date, is_active FROM {_TYPED_INDICATORS}"

FEED_INDICATOR_COUNTS = f"""
SELECT feed_type, family, count(*) AS indicators, count(*) FILTER (is_active) AS active,
       min(seen_date) AS first_seen, max(seen_date) AS last_seen
FROM {_TYPED_INDICATORS} GROUP BY ALL"""


def _highest(table: str, column: str, prefix: str) -> str:
    return f"""(SELECT coalesce(max(CAST({column}[5:] AS HUGEINT)), 0) FROM {table}
                WHERE regexp_full_match({column}, '{prefix}[0-9]+'))"""


FEED_FAMILY_CAMPAIGNS = f"""
WITH families AS (
    SELECT family, 'Feed ' || family || ' distribution' AS campaign_name, count(*) AS indicators
    FROM {_TYPED_INDICATORS} GROUP BY family),
known AS (
    SELECT *, (SELECT min(campaign_id) FROM campaigns c WHERE c.campaign_name = f.campaign_name) AS kept_id
    FROM families f),
numbered AS (
    SELECT *, {_highest("campaigns", "campaign_id", "CMP-")}
              + row_number() OVER (PARTITION BY kept_id IS NULL ORDER BY family) AS number
    FROM known)
SELECT family, coalesce(kept_id, 'CMP-' || {padded("number", 4)}) AS campaign_id, campaign_name, 'active' AS status,
       indicators
FROM numbered"""

_NEW_INDICATORS = f"""(
SELECT *, 'IOC-' || {padded("number", 6)} AS indicator_id FROM (
    SELECT *, {_highest("indicators", "indicator_id", "IOC-")}
              + row_number() OVER (ORDER BY feed_type, indicator_value) AS number
    FROM {_TYPED_INDICATORS} ANTI JOIN indicator_intel USING (feed_type, indicator_value)))"""

# The merged indicators table. Confidence is null for new rows because any value in the feed's range is valid.
MERGED_INDICATORS_UNRATED = f"""
SELECT * FROM indicators
UNION ALL
SELECT indicator_id, indicator_type, indicator_value, campaign_id, NULL, 'TLP:CLEAR', 'Public feed', 'public',
       seen_date, seen_date, is_active
FROM {_NEW_INDICATORS} JOIN ({FEED_FAMILY_CAMPAIGNS}) USING (family)"""

FEED_VERDICT_BUILD = f"""
SELECT indicator_id, indicator_value, feed_type,
       nullif(CASE WHEN feed_type = 'host' THEN indicator_value ELSE host END, '') AS host,
       nullif(url_status, '') AS url_status, nullif(threat, '') AS threat,
       nullif(array_to_string(tags, ';'), '') AS tags, family, nullif(file_type, '') AS payload_file_type,
       CASE WHEN feed_type = 'md5' THEN indicator_value END AS payload_md5,
       CASE WHEN feed_type = 'sha256' THEN indicator_value END AS payload_sha256,
       coalesce(nullif(source_ref, ''), nullif(linked_url, '')) AS feed_reference,
       CAST(seen_date AS VARCHAR) AS date_added
FROM {_NEW_INDICATORS}"""

FEED_URL_EXPORT = f"""
WITH {PARSED_FEED_CTES},
linked AS (
    SELECT j ->> 'url' AS linked_url,
           string_agg(nullif(p ->> 'response_md5', ''), '|' ORDER BY place) AS md5s,
           string_agg(nullif(p ->> 'response_sha256', ''), '|' ORDER BY place) AS sha256s
    FROM served WHERE (j ->> 'url') <> '' GROUP BY linked_url, record_id
    QUALIFY row_number() OVER (PARTITION BY linked_url ORDER BY record_id DESC) = 1)
SELECT record_id, j ->> 'id' AS id, j ->> 'url' AS url, j ->> 'host' AS host, j ->> 'url_status' AS url_status,
       j ->> 'threat' AS threat, coalesce(array_to_string(tag_list, '|'), '') AS tags,
       j ->> 'date_added' AS date_added, j ->> 'reporter' AS reporter, j ->> 'larted' AS larted,
       j ->> 'reference' AS reference, coalesce(md5s, '') AS linked_md5, coalesce(sha256s, '') AS linked_sha256
FROM readable LEFT JOIN linked ON linked_url = (j ->> 'url')
WHERE kind = 'url'"""

FEED_URL_PAYLOADS = f"""
WITH {PARSED_FEED_CTES}
SELECT j ->> 'url' AS url, CAST(place AS INT) AS position, p ->> 'response_md5' AS md5,
       p ->> 'response_sha256' AS sha256, p ->> 'file_type' AS file_type, p ->> 'signature' AS signature
FROM served WHERE url <> '' QUALIFY record_id = max(record_id) OVER (PARTITION BY url)"""

FEED_QUARANTINE = f"""
WITH {PARSED_FEED_CTES}
SELECT record_id, f.kind,
       CASE WHEN {trim("coalesce(f.body, '')")} = '' THEN 'blank'
            WHEN j IS NULL THEN 'malformed'
            WHEN f.kind NOT IN ('url', 'payload', 'url_detail') THEN 'unknown_kind'
            WHEN f.kind = 'url_detail' AND (j ->> 'query_status') IS DISTINCT FROM 'ok' THEN 'not_ok'
            ELSE 'no_indicator' END AS reason
FROM feed_records f LEFT JOIN readable USING (record_id)
WHERE record_id NOT IN (SELECT record_id FROM named)"""

FEED_STATUS_UPSERT = f"""
WITH {PARSED_FEED_CTES},
on_file AS (
    SELECT DISTINCT ON (indicator_value) indicator_value, url_status AS earlier
    FROM indicator_intel WHERE feed_type = 'url' ORDER BY indicator_id),
incoming AS (
    SELECT DISTINCT ON (indicator) indicator, j ->> 'url_status' AS later
    FROM named WHERE indicator_type = 'url' ORDER BY record_id DESC)
SELECT coalesce(indicator_value, indicator) AS url, earlier AS previous_status, coalesce(later, earlier) AS url_status,
       CASE WHEN indicator_value IS NULL THEN 'inserted'
            WHEN coalesce(later, earlier) IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change
FROM on_file FULL JOIN incoming ON indicator_value = indicator"""

FEED_SNAPSHOT_SAMPLE = f"""
WITH {PARSED_FEED_CTES}
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY record_id) AS INT) AS position, record_id, body
FROM readable WHERE kind IN ('url', 'payload') QUALIFY position <= 1000"""

FEED_RETRO_HUNT = f"""
WITH fresh AS (
    SELECT DISTINCT ON (indicator_value) indicator_value, feed_type, family, is_active FROM {_TYPED_INDICATORS} t
    WHERE NOT EXISTS (SELECT 1 FROM indicator_intel v
                      WHERE t.indicator_value IN (v.indicator_value, v.payload_md5, v.payload_sha256))
    ORDER BY feed_type)
SELECT incident_id, account_id, indicator_value, status, created_at, feed_type, family, is_active
FROM incidents JOIN fresh USING (indicator_value)"""

INFRASTRUCTURE_CLUSTERS = f"""
WITH RECURSIVE {PARSED_FEED_CTES},
hosts AS (SELECT indicator AS host, j ->> 'url' AS url FROM named WHERE indicator_type = 'host'),
serves AS (
    SELECT DISTINCT host, p ->> 'response_sha256' AS hash FROM hosts JOIN served ON url = (j ->> 'url')
    WHERE url <> '' AND (p ->> 'response_sha256') <> ''),
neighbours AS MATERIALIZED (SELECT DISTINCT x.host, y.host AS other FROM serves x JOIN serves y USING (hash)),
reach(host, origin) AS (
    SELECT host, host FROM hosts h
    WHERE NOT EXISTS (SELECT 1 FROM neighbours n WHERE n.host = h.host AND other < h.host)
    UNION
    SELECT other, origin FROM reach JOIN neighbours USING (host))
SELECT host, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY host"""
