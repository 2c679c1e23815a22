"""DuckDB reference queries for the plans in ``bulk``."""

from reeldex.plans.inputs_sql import (
    DOCUMENT_COLUMNS,
    DOCUMENTS,
    PLAIN_DECIMAL,
    json_or_null,
    json_string,
)

BULK_EXPORT = f"SELECT 'movies' AS index_name, id AS action_id, * FROM ({DOCUMENTS})"

_PERSON_FIELDS_PATTERN = "(directors|actors|writers)"

# The JSON types allowed at each path in the body.
_ALLOWED_TYPES = rf"""CASE
    WHEN place = '$' THEN ['OBJECT']
    WHEN place = '$.imdb_rating' AND regexp_full_match(value ->> '$', {PLAIN_DECIMAL}) THEN [type]
    WHEN place = '$.imdb_rating' THEN ['BIGINT', 'UBIGINT', 'DOUBLE']
    WHEN place SIMILAR TO '\$\.(id|title|description)' THEN ['VARCHAR']
    WHEN place SIMILAR TO '\$\.(genres|{_PERSON_FIELDS_PATTERN}(_names)?)' THEN ['ARRAY']
    WHEN place SIMILAR TO '\$\.(genres|{_PERSON_FIELDS_PATTERN}_names)\[\d+\]' THEN ['VARCHAR']
    WHEN place SIMILAR TO '\$\.{_PERSON_FIELDS_PATTERN}\[\d+\]' THEN ['OBJECT']
    WHEN place SIMILAR TO '\$\.{_PERSON_FIELDS_PATTERN}\[\d+\]\.(id|name)' THEN ['VARCHAR'] END"""

# Deduplicated items with their id, body and rejection reason.
VALIDATED_ITEMS = rf"""(
    WITH items AS (
        SELECT DISTINCT item_id, {json_or_null("action_line")} AS act, {json_or_null("body_line")} AS body
        FROM bulk_item),
    faults AS (
        SELECT item_id,
            bool_or(allowed IS NULL AND key IS NOT NULL AND NOT ends_with(fullkey, ']')
                    AND path SIMILAR TO '\$|\$\.{_PERSON_FIELDS_PATTERN}\[\d+\]') AS unknown_field,
            bool_or(type <> 'NULL' AND NOT list_contains(allowed, type)) AS bad_value
        FROM (SELECT item_id, node.*, replace(fullkey, '"', '') AS place, {_ALLOWED_TYPES} AS allowed
              FROM items, json_tree(body) node)
        GROUP BY item_id)
    SELECT item_id, body,
        CASE WHEN {json_string("act", "$.index._index")} = 'movies'
             THEN nullif({json_string("act", "$.index._id")}, '') END AS id,
        CASE WHEN id IS NULL THEN 'bad_action'
             WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
             WHEN unknown_field THEN 'unknown_field' WHEN bad_value THEN 'bad_value' END AS reason
    FROM items LEFT JOIN faults USING (item_id))"""

STRICT_SCHEMA_CHECK = (
    f"SELECT item_id, id, reason IS NULL AS accepted, reason FROM {VALIDATED_ITEMS}"
)

REFUSAL_SUMMARY = f"""
SELECT coalesce(reason, 'accepted') AS verdict, count(*) AS items, min(item_id) AS first_item_id
FROM {VALIDATED_ITEMS} GROUP BY 1"""

_BODY_SCHEMA = """'{
    "imdb_rating": "DOUBLE", "genres": ["VARCHAR"], "title": "VARCHAR", "description": "VARCHAR",
    "directors": [{"id": "VARCHAR", "name": "VARCHAR"}],
    "actors": [{"id": "VARCHAR", "name": "VARCHAR"}],
    "writers": [{"id": "VARCHAR", "name": "VARCHAR"}],
    "directors_names": ["VARCHAR"], "actors_names": ["VARCHAR"], "writers_names": ["VARCHAR"]}'"""

BULK_INGEST = f"""
SELECT {DOCUMENT_COLUMNS}, item_id, versions
FROM (SELECT id, unnest(from_json(body, {_BODY_SCHEMA})), item_id, versions
      FROM (SELECT id, arg_max(body, item_id) AS body, max(item_id) AS item_id, count(*) AS versions
            FROM {VALIDATED_ITEMS} WHERE reason IS NULL GROUP BY id))"""
