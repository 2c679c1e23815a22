"""DuckDB reference queries for the plans in ``sync``."""

from reeldex.plans.inputs_sql import (
    CURSOR,
    DOCUMENTS,
    EDITED_TABLES,
    TIMESTAMPED_FILMS,
    VERSIONS,
    differing_fields,
    build_documents_sql,
    newest,
)
from reeldex.plans.search_sql import RESPONSES, search_ctes, paginate_sql


def _selected_versions_sql(cycle_expr: str = "cycle", lookback_micros: int = 0) -> str:
    """Return SQL for versions newer than the cursor minus the lookback, as of their arrival cycle."""
    return f"""(
    WITH seen AS (SELECT *, {cycle_expr} AS seen_in FROM {VERSIONS} WHERE modified IS NOT NULL)
    SELECT * FROM seen v
    WHERE coalesce(epoch_us(modified) + {lookback_micros}
        > (SELECT max(epoch_us(e.modified)) FROM seen e WHERE e.seen_in < v.seen_in), true))"""


SYNC_ONCE = f"SELECT * FROM {build_documents_sql('film_work', 'modified')} WHERE modified > {CURSOR}"

INCREMENTAL_SYNC = f"SELECT * FROM {build_documents_sql(newest(_selected_versions_sql('least(cycle, 1)')), 'modified')}"

SYNC_RESUME = (
    f"SELECT * FROM {build_documents_sql(newest(_selected_versions_sql()), 'modified')}"
)

SYNC_WITH_LOOKBACK = f"""
SELECT * FROM {build_documents_sql(newest(_selected_versions_sql(lookback_micros=3600 * 10**6)), "modified, change_id")}"""

SYNC_SERVICE = f"""
WITH loads AS (
    SELECT cycle, id, max(modified) AS modified, min(cycle) OVER (PARTITION BY id) AS first_cycle
    FROM {_selected_versions_sql()} GROUP BY cycle, id),
cycles AS (SELECT unnest(range(coalesce(max(cycle), 0) + 2))::INTEGER AS n FROM {VERSIONS})
SELECT n AS cycle,
    (SELECT max(modified) FROM loads l WHERE l.cycle < n) AS cursor_before,
    (SELECT max(modified) FROM loads l WHERE l.cycle <= n) AS cursor_after,
    (SELECT count(*) FROM loads l WHERE l.cycle = n AND first_cycle = n) AS inserted,
    (SELECT count(*) FROM loads l WHERE l.cycle = n AND first_cycle < n) AS replaced,
    (SELECT count(DISTINCT id) FROM loads l WHERE l.cycle <= n) AS documents
FROM cycles"""

_REMAINING_FILMS = f"""(
    SELECT * FROM {newest(VERSIONS)} v WHERE NOT EXISTS (
        SELECT 1 FROM catalog_edit e WHERE e.edit_kind = 'delete_film' AND e.film_work_id = v.id))"""
_CURRENT_STATE_CTES = f"{EDITED_TABLES}, rebuilt AS {build_documents_sql(_REMAINING_FILMS, prefix='edited_')}"

FULL_REFRESH = f"""
WITH {_CURRENT_STATE_CTES}
SELECT *, true AS refreshed FROM rebuilt
UNION ALL
SELECT *, false FROM ({DOCUMENTS}) WHERE id NOT IN (SELECT id FROM rebuilt)"""

SYNC_AND_SEARCH = f"""{search_ctes("SELECT * FROM search_request", FULL_REFRESH)}, pages AS ({paginate_sql()})
SELECT request_id, supported, total_hits, hit_ids, coalesce(titles, []) AS hit_titles, max_score,
    coalesce(buckets, []) AS genre_buckets
FROM ({RESPONSES})
LEFT JOIN (SELECT request_id, list(term ORDER BY rank) AS titles FROM pages JOIN postings USING (id)
           WHERE field = 'title.raw' GROUP BY request_id) USING (request_id)
LEFT JOIN (SELECT request_id, list({{'genre': term, 'doc_count': n}} ORDER BY n DESC, term)[:100] AS buckets
           FROM (SELECT request_id, term, count(*) AS n FROM hits JOIN postings USING (id)
                 WHERE field = 'genres' GROUP BY ALL)
           GROUP BY request_id) USING (request_id)"""

REFRESH_DEPENDENTS = f"""
WITH {EDITED_TABLES}
SELECT * FROM {build_documents_sql(TIMESTAMPED_FILMS, prefix="edited_")} EXCEPT {DOCUMENTS}"""

RECONCILE_COLLECTION = f"""
WITH {_CURRENT_STATE_CTES}
SELECT id,
    CASE WHEN s.id IS NULL THEN 'missing' WHEN r.id IS NULL THEN 'orphan' ELSE 'stale' END AS status,
    {differing_fields("s", "r")} AS differing_fields
FROM ({INCREMENTAL_SYNC}) s FULL JOIN rebuilt r USING (id)
WHERE status <> 'stale' OR len(differing_fields) > 0"""


def format_cursor_sql(micros: str) -> str:
    """Return SQL that formats epoch microseconds as an ISO 8601 cursor string."""
    return f"strftime(make_timestamp({micros}), '%Y-%m-%dT%H:%M:%S.%f+00:00')"


_CURSOR_PATTERN = (
    r"'^(\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?|$))"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$', ['clock', 'sign', 'hours', 'minutes']"
)

# Each job's cursor, parsed to epoch microseconds.
CURSORS = f"""(
    SELECT job_name, parsed IS NOT NULL AS valid,
        coalesce(parsed, epoch_us(TIMESTAMP '0001-01-01')) AS micros
    FROM (SELECT job_name,
              CASE WHEN part.clock NOT LIKE '0000%' THEN epoch_us(TRY_CAST(part.clock AS TIMESTAMP)) END
              - coalesce(TRY_CAST(part.sign || part.hours AS BIGINT) * 60
                         + TRY_CAST(part.sign || part.minutes AS BIGINT), 0) * 60000000 AS parsed
          FROM (SELECT *, regexp_extract(last_modified, {_CURSOR_PATTERN}) AS part FROM sync_state)))"""

CURSOR_BACKLOG = f"""
SELECT job_name, valid, {format_cursor_sql("micros")} AS cursor_iso, count(f.id) AS pending,
    {format_cursor_sql("coalesce(max(epoch_us(f.modified)), micros)")} AS next_cursor_iso
FROM {CURSORS} LEFT JOIN film_work f ON epoch_us(f.modified) > micros
GROUP BY job_name, valid, micros"""

MISSED_CHANGES = """
WITH polled AS (SELECT *, floor(epoch_us(arrived_at) / 60e6) AS poll FROM film_change)
SELECT change_id, id, modified, cursor_at,
    CASE WHEN modified IS NULL THEN 'no_time' WHEN modified = cursor_at THEN 'tie' ELSE 'late' END
        AS reason,
    epoch_us(cursor_at) - epoch_us(modified) AS behind_micros
FROM (SELECT DISTINCT change_id, id, modified,
          greatest(
              (SELECT max(modified) FROM film_work),
              (SELECT max(e.modified) FROM polled e WHERE e.poll < c.poll)) AS cursor_at
      FROM polled c)
WHERE modified IS NULL OR modified <= cursor_at"""
