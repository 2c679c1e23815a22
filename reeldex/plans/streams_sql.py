"""DuckDB reference queries for the plans in ``streams``, once their feeds are fully consumed."""

from reeldex.plans.bulk_sql import BULK_INGEST, VALIDATED_ITEMS
from reeldex.plans.inputs_sql import (
    EDITED_TABLES,
    TIMESTAMPED_FILMS,
    VERSIONS,
    build_documents_sql,
    newest,
)
from reeldex.plans.text_sql import prose_fields_sql, analyze_sql

SYNC_STREAM = f"SELECT * FROM {build_documents_sql(newest(VERSIONS), 'modified')}"

STREAM_DEPENDENT_EDITS = f"""
WITH {EDITED_TABLES} SELECT * FROM {build_documents_sql(TIMESTAMPED_FILMS, prefix="edited_")}"""

STREAM_CATALOG_SYNC = f"""
WITH {EDITED_TABLES} SELECT * FROM {build_documents_sql(newest(VERSIONS), "modified", prefix="edited_")}"""

STREAM_BULK_INGEST = f"""
SELECT id, accepted, rejected, item_id, title, imdb_rating
FROM (SELECT id, count(*) - count(reason) AS accepted, count(reason) AS rejected
      FROM {VALIDATED_ITEMS} WHERE id IS NOT NULL GROUP BY id)
LEFT JOIN ({BULK_INGEST}) USING (id)"""

STREAM_TERM_DICTIONARY = f"""
SELECT field, term, count(DISTINCT id) AS df, count(*) AS occurrences
FROM {analyze_sql(prose_fields_sql(newest(VERSIONS)))} WHERE term IS NOT NULL GROUP BY field, term"""

STREAM_GENRE_FACET = f"""
SELECT genre, count(*) FILTER (NOT edited) AS doc_count_before, count(*) FILTER (edited) AS doc_count
FROM (SELECT unnest(genres) AS genre, false AS edited FROM {build_documents_sql(TIMESTAMPED_FILMS)}
      UNION ALL SELECT unnest(genres), true FROM ({STREAM_DEPENDENT_EDITS}))
GROUP BY genre"""

_SAVED_SEARCHES = """(
    SELECT request_id, field_name AS field, query_text AS text FROM search_request WHERE kind = 'match')"""
_TIMED_CHANGES = "(SELECT * FROM film_change WHERE modified IS NOT NULL)"

STREAM_SEARCH_ALERTS = f"""
SELECT request_id, id, min(change_id) AS first_change_id, count(DISTINCT change_id) AS changes
FROM {analyze_sql(_SAVED_SEARCHES)} JOIN {analyze_sql(prose_fields_sql(_TIMED_CHANGES, "change_id"))} USING (field, term)
GROUP BY request_id, id"""

STREAM_SYNC_METRICS = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 3600e6) * 3600) AS hour_start,
    count(*) AS deliveries, count(DISTINCT change_id) AS changes,
    count(DISTINCT change_id) FILTER (modified IS NULL) AS untimed,
    count(DISTINCT change_id) FILTER (epoch_us(arrived_at) - epoch_us(modified) > 60000000) AS late,
    count(DISTINCT id) AS films, max(modified) AS high_water
FROM film_change GROUP BY 1"""
