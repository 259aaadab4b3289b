"""Queries over lake table metadata and the staged message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.specs import resolve, to_ddl
from rillet.operators import lake, payloads
from rillet.plans.common import messages, table
from rillet.plans.messages import MESSAGE_JSON_SPEC
from rillet.sources.tables import new_run_dir

# Staging by UTC date of record time: the batch id is the day number.
PUBLISH_AFTER = "2026-03-04"


def publish_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.publish_check(table(spark, tables_dir, "lake_snapshots"), table(spark, tables_dir, "lake_refs"))


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.table_history(table(spark, tables_dir, "lake_snapshots"), table(spark, tables_dir, "lake_refs"))


def branch_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.branch_lineage(table(spark, tables_dir, "lake_snapshots"), table(spark, tables_dir, "lake_refs"))


def _dated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = resolve("json", MESSAGE_JSON_SPEC)
    frames = messages(spark, tables_dir)
    dec = payloads.decode_json(frames, cols, keep=("timestamp",))
    return dec.select(
        F.datediff(F.to_date("timestamp"), F.lit("1970-01-01").cast("date")).cast("bigint").alias("_day"),
        *[c for c, _ in cols],
    )


def stage_by_day(spark: SparkSession, tables_dir: str, audit: bool = True) -> tuple[lake.StagedTable, list]:
    """Stage decoded messages one batch per UTC day, publishing after
    ``PUBLISH_AFTER``; returns the table and, when ``audit``, the branch
    counts before publishing, after it and at the end."""
    cols = resolve("json", MESSAGE_JSON_SPEC)
    t = lake.StagedTable(spark, new_run_dir(spark, "staged-message")).create(to_ddl(cols))
    rows = _dated_rows(spark, tables_dir)
    cut = spark.range(1).select(
        F.datediff(F.lit(PUBLISH_AFTER).cast("date"), F.lit("1970-01-01").cast("date"))
    ).first()[0]
    t.stage_by(rows.where(F.col("_day") <= cut), "_day")
    audits = [("before_publish", t.audit())] if audit else []
    t.publish()
    if audit:
        audits.append(("after_publish", t.audit()))
    t.stage_by(rows.where((F.col("_day") > cut) | F.col("_day").isNull()), "_day")
    if audit:
        audits.append(("end", t.audit()))
    return t, audits


def read_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = stage_by_day(spark, tables_dir, audit=False)
    cols = [c for c, _ in resolve("json", MESSAGE_JSON_SPEC)]
    main = t.read(lake.MAIN).select(F.lit("main").alias("branch"), *cols)
    staging = t.read(lake.STAGING).select(F.lit("staging").alias("branch"), *cols)
    return main.unionByName(staging)


def audit_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, audits = stage_by_day(spark, tables_dir)
    out = None
    for point, counts in audits:
        rows = counts.select(F.lit(point).alias("point"), "branch", "rows")
        out = rows if out is None else out.unionByName(rows)
    return out


# Expected-result SQL (DuckDB dialect, tables as views of the same names).

# Each ref's line walked one parent at a time with a recursive CTE.
BRANCH_LINEAGE_SQL = """
WITH RECURSIVE walk AS (
  SELECT table_name, ref_name, snapshot_id AS cur, CAST(0 AS BIGINT) AS depth,
         CAST(0 AS BIGINT) AS records, CAST(NULL AS BIGINT) AS root
  FROM lake_refs
  UNION ALL
  SELECT w.table_name, w.ref_name, s.parent_id, w.depth + 1,
         w.records + coalesce(s.added_records, 0), s.snapshot_id
  FROM walk w JOIN lake_snapshots s ON s.table_name = w.table_name AND s.snapshot_id = w.cur
)
SELECT w.table_name, w.ref_name, w.depth, w.records, w.root, (w.cur IS NOT NULL) AS truncated
FROM walk w
WHERE NOT EXISTS (
  SELECT 1 FROM lake_snapshots s WHERE s.table_name = w.table_name AND s.snapshot_id = w.cur
)
"""

# Fast-forward check: is main on the line of staging's head?
PUBLISH_BRANCH_SQL = """
WITH RECURSIVE pairs AS (
  SELECT table_name,
         max(snapshot_id) FILTER (WHERE ref_name = 'main' AND ref_type = 'branch') AS main_before,
         max(snapshot_id) FILTER (WHERE ref_name = 'staging' AND ref_type = 'branch') AS staging_head
  FROM lake_refs GROUP BY table_name
), line AS (
  SELECT p.table_name, s.snapshot_id, s.parent_id
  FROM pairs p JOIN lake_snapshots s ON s.table_name = p.table_name AND s.snapshot_id = p.staging_head
  UNION ALL
  SELECT l.table_name, s.snapshot_id, s.parent_id
  FROM line l JOIN lake_snapshots s ON s.table_name = l.table_name AND s.snapshot_id = l.parent_id
), checked AS (
  SELECT p.*, (p.main_before = p.staging_head OR EXISTS (
           SELECT 1 FROM line l WHERE l.table_name = p.table_name AND l.snapshot_id = p.main_before)) AS can_publish
  FROM pairs p WHERE p.main_before IS NOT NULL AND p.staging_head IS NOT NULL
)
SELECT table_name, main_before, staging_head, can_publish,
       CASE WHEN can_publish THEN staging_head ELSE main_before END AS main_after
FROM checked
"""

# Heads with commit times and the kept commit count per table.
TABLE_HISTORY_SQL = """
SELECT r.table_name, r.ref_name, r.ref_type, r.snapshot_id, s.committed_at AS head_committed_at,
       CAST(coalesce(c.commits, 0) AS BIGINT) AS commits
FROM lake_refs r
LEFT JOIN lake_snapshots s ON s.table_name = r.table_name AND s.snapshot_id = r.snapshot_id
LEFT JOIN (SELECT table_name, count(*) AS commits FROM lake_snapshots GROUP BY table_name) c
       ON c.table_name = r.table_name
"""
