"""Reference SQL (DuckDB dialect) for the jobs of :mod:`cordon.plans.release` at their defaults."""

from __future__ import annotations

from cordon.plans.analysis_sql import _CONFORMED, _PASSES, _ZONES, rnd
from cordon.plans.release import DEFAULT_NOW, DEFAULT_RUN

_NOW = f"TIMESTAMP '{DEFAULT_NOW.strftime('%Y-%m-%d %H:%M:%S')}'"
_PATTERN = "^(fhvhv|yellow)_tripdata_([0-9]{4}-[0-9]{2})[.]parquet$"

_COUNTS = """
counts AS (
  SELECT file_name, count(*) AS rows FROM (
    SELECT source_file AS file_name FROM fhvhv_trips UNION ALL SELECT source_file FROM yellow_trips)
  GROUP BY file_name
)"""

LANDED_FILE_ROWS_SQL = f"""WITH {_COUNTS}
SELECT l.path, l.file_name, coalesce(c.rows, 0) AS rows
FROM landed_files l LEFT JOIN counts c ON c.file_name = l.file_name
WHERE l.file_name LIKE '%.parquet' AND l.path LIKE '%/trips/%'"""

_NEW = f"""{_COUNTS},
new AS (
  SELECT regexp_extract(f.file_name, '{_PATTERN}', 1) AS dataset, f.file_name AS landed_file,
         CAST(NULL AS VARCHAR) AS unpacked_file, regexp_extract(f.file_name, '{_PATTERN}', 2) AS period,
         coalesce(c.rows, 0) AS expected_rows, {_NOW} AS registered_at
  FROM (SELECT DISTINCT file_name FROM landed_files WHERE regexp_matches(file_name, '{_PATTERN}')) f
  LEFT JOIN counts c ON c.file_name = f.file_name
  WHERE f.file_name NOT IN (SELECT landed_file FROM file_manifest)
),
manifest AS (
  SELECT dataset, landed_file, unpacked_file, period, expected_rows, timezone('UTC', registered_at) AS registered_at
  FROM file_manifest UNION ALL SELECT * FROM new
),
pending AS (
  SELECT DISTINCT period FROM (
    SELECT period FROM new
    UNION ALL
    SELECT m.period FROM manifest m
    WHERE NOT EXISTS (SELECT 1 FROM reconciliation r
                      WHERE r.status = 'OK' AND r.dataset = m.dataset AND r.period = m.period))
)"""

NEW_MANIFEST_ROWS_SQL = f"WITH {_NEW} SELECT * FROM new"
PENDING_PERIODS_SQL = f"WITH {_NEW} SELECT period, count(*) OVER () AS n_new FROM pending"

RECONCILED_PERIODS_SQL = f"""WITH {_NEW},{_CONFORMED},
per_file AS (
  SELECT CASE service WHEN 'hvfhv' THEN 'fhvhv' ELSE 'yellow' END AS dataset, _source_file AS file_name,
         count(*) AS bronze_rows, count(CASE WHEN {_PASSES} THEN 1 END) AS silver_rows,
         count(CASE WHEN NOT ({_PASSES}) THEN 1 END) AS quarantined_rows
  FROM derive GROUP BY ALL
),
rows AS (
  SELECT m.dataset, m.period, coalesce(m.unpacked_file, m.landed_file) AS file_name, m.expected_rows
  FROM manifest m WHERE m.period IN (SELECT period FROM pending)
),
expected AS (SELECT dataset, period, coalesce(sum(expected_rows), 0) AS expected_rows FROM rows GROUP BY ALL),
actual AS (
  SELECT f.dataset, f.period, coalesce(sum(p.bronze_rows), 0) AS bronze_rows,
         coalesce(sum(p.silver_rows), 0) AS silver_rows, coalesce(sum(p.quarantined_rows), 0) AS quarantined_rows
  FROM (SELECT DISTINCT dataset, period, file_name FROM rows) f
  LEFT JOIN per_file p ON p.dataset = f.dataset AND p.file_name = f.file_name
  GROUP BY ALL
)
SELECT '{DEFAULT_RUN}' AS run_id, e.period, e.dataset, CAST(e.expected_rows AS BIGINT) AS expected_rows,
       CAST(a.bronze_rows AS BIGINT) AS bronze_rows, CAST(a.silver_rows AS BIGINT) AS silver_rows,
       CAST(a.quarantined_rows AS BIGINT) AS quarantined_rows,
       CASE WHEN a.bronze_rows = e.expected_rows AND a.silver_rows + a.quarantined_rows = a.bronze_rows
            THEN 'OK' ELSE 'MISMATCH' END AS status, {_NOW} AS checked_at
FROM expected e JOIN actual a ON a.dataset = e.dataset AND a.period = e.period"""

_LATEST_RUN = "(SELECT arg_max(run_id, checked_at) FROM reconciliation)"

GATE_SQL = f"""WITH {_ZONES},
r AS (
  SELECT count(*) AS checks, count(CASE WHEN status <> 'OK' THEN 1 END) AS mismatches,
         coalesce(sum(bronze_rows), 0) AS bronze, coalesce(sum(quarantined_rows), 0) AS quar
  FROM reconciliation WHERE run_id = {_LATEST_RUN}
),
bad AS (
  SELECT string_agg('''' || zone_id || ' ' || zone || ' (' || borough || ')''', ', ' ORDER BY zone_id) AS labels
  FROM crz WHERE in_crz AND borough <> 'Manhattan'
),
g AS (
  SELECT r.*, 100.0 * quar / greatest(1, bronze) AS pct,
         list_filter([
           CASE WHEN checks = 0 THEN 'no reconciliation rows for this run' END,
           CASE WHEN mismatches > 0 THEN mismatches || ' reconciliation mismatch(es)' END,
           CASE WHEN 100.0 * quar / greatest(1, bronze) > 2.0
                THEN 'quarantine ' || printf('%.3f', 100.0 * quar / greatest(1, bronze)) || '% > 2.0%' END,
           CASE WHEN bad.labels IS NOT NULL THEN 'non-Manhattan zones in the CRZ list: [' || bad.labels || ']' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM r, bad
)
SELECT CASE WHEN len(reasons) = 0 THEN 'pass' ELSE 'fail' END AS gate, {rnd("pct", 3)} AS quarantine_pct,
       CASE WHEN len(reasons) = 0 THEN 'none' ELSE array_to_string(reasons, '; ') END AS reasons
FROM g"""

RELEASE_STATUS_SQL = """
SELECT timezone('UTC', max(certified_at)) AS last_certified_at, count(*) AS certified_releases,
       arg_max(periods, (certified_at, periods)) AS last_periods
FROM release_log"""

FRESHNESS_SQL = f"""
SELECT (SELECT count(*) FROM file_manifest) = 0
    OR (SELECT timezone('UTC', max(registered_at)) FROM file_manifest) > {_NOW} - INTERVAL 120 MINUTES
    OR (SELECT coalesce(timezone('UTC', max(certified_at)), TIMESTAMP '1970-01-01') FROM release_log)
         >= (SELECT timezone('UTC', max(registered_at)) FROM file_manifest) AS fresh"""
