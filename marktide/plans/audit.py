"""Reports over the audit log of runs (three rows per run, one per layer)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marktide.operators.numbering import number_rows, number_top

RUN_COLUMNS = ("task", "rows_in", "rows_out", "rejects", "duplicates", "run_ts")


def latest_run_id(audit: DataFrame):
    """Scalar column: run_id of the row with the latest run_ts, ties to the greatest run_id."""
    return audit.orderBy(F.desc("run_ts"), F.desc("run_id")).select("run_id").limit(1).scalar()


def run_report(audit: DataFrame, run_id: str | None = None) -> DataFrame:
    """One run's audit rows numbered by task (bronze, gold, silver); the latest run by default."""
    wanted = F.lit(run_id) if run_id else latest_run_id(audit)
    rows = audit.where(F.col("run_id") == wanted)
    w = Window.partitionBy("run_id").orderBy("task", "rows_in", "rows_out", "rejects", "duplicates")
    return rows.select(F.row_number().over(w).cast("int").alias("row_no"), *RUN_COLUMNS).orderBy("row_no")


def recent_runs(audit: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest audit rows, newest first."""
    order = [F.desc("run_ts"), F.asc("run_id"), F.asc("task")]
    return number_top(audit, order, n).select("row_no", "run_id", *RUN_COLUMNS).orderBy("row_no")


def runs(audit: DataFrame) -> DataFrame:
    """One row per distinct run; repeated appends of a run count once."""
    return audit.groupBy("run_id").agg(
        F.first("catalog").alias("catalog"),
        F.max("run_ts").alias("run_ts"),
    )


def compaction_schedule(audit: DataFrame, every: int = 50) -> DataFrame:
    """Runs at which periodic compaction falls due: every ``every``-th distinct run per catalog."""
    numbered = number_rows(
        runs(audit), F.date_trunc("month", "run_ts"), [F.col("run_ts"), F.col("run_id")], "run_number", ["catalog"]
    )
    return numbered.where(F.col("run_number") % every == 0).select("catalog", "run_id", "run_ts", "run_number")


def audit_run_summary(audit: DataFrame) -> DataFrame:
    """One row per run: its layer counts side by side, copies appended, reject rate, completeness."""

    def of(task: str, column: str):
        return F.max(F.when(F.col("task") == task, F.col(column)))

    summary = audit.groupBy("run_id").agg(
        F.first("catalog").alias("catalog"),
        F.first("env").alias("env"),
        F.first("run_date").alias("run_date"),
        F.max("run_ts").alias("run_ts"),
        F.count(F.lit(1)).alias("appended_rows"),
        of("bronze", "rows_in").alias("bronze_rows_in"),
        of("silver", "rows_in").alias("__silver_rows_in"),
        of("silver", "rows_out").alias("silver_rows_out"),
        of("silver", "rejects").alias("silver_rejects"),
        of("silver", "duplicates").alias("silver_duplicates"),
        of("gold", "rows_out").alias("gold_rows_out"),
        F.count_distinct(F.when(F.col("task").isin("bronze", "silver", "gold"), F.col("task"))).alias("__tasks"),
    )
    return summary.select(
        "run_id", "catalog", "env", "run_date", "run_ts", "appended_rows",
        F.floor(F.col("appended_rows") / 3).cast("bigint").alias("copies"),
        "bronze_rows_in", "silver_rows_out", "silver_rejects", "silver_duplicates", "gold_rows_out",
        F.try_divide(F.col("silver_rejects").cast("double"), F.col("__silver_rows_in").cast("double")).alias(
            "reject_rate"
        ),
        (F.col("__tasks") == 3).alias("complete"),
    )


# --- DuckDB statements (over the run_metrics table) ---------------

# The latest run's audit rows by task.
RUN_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY task, rows_in, rows_out, rejects, duplicates) AS INTEGER) AS row_no,
       task, rows_in, rows_out, rejects, duplicates, run_ts
FROM run_metrics
WHERE run_id = (SELECT run_id FROM run_metrics ORDER BY run_ts DESC, run_id DESC LIMIT 1)
"""

# The ten newest audit rows.
RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_ts DESC, run_id, task) AS INTEGER) AS row_no,
       run_id, task, rows_in, rows_out, rejects, duplicates, run_ts
FROM run_metrics
ORDER BY run_ts DESC, run_id, task
LIMIT 10
"""

# Runs at which compaction falls due: every 50th distinct run per catalog.
COMPACTION_SCHEDULE_SQL = """
SELECT catalog, run_id, run_ts, run_number FROM (
  SELECT catalog, run_id, run_ts,
         row_number() OVER (PARTITION BY catalog ORDER BY run_ts, run_id) AS run_number
  FROM (SELECT run_id, any_value(catalog) AS catalog, max(run_ts) AS run_ts FROM run_metrics GROUP BY run_id))
WHERE run_number % 50 = 0
"""

# One row per audited run.
AUDIT_RUN_SUMMARY_SQL = """
SELECT run_id, any_value(catalog) AS catalog, any_value(env) AS env, any_value(run_date) AS run_date,
       max(run_ts) AS run_ts, count(*) AS appended_rows, CAST(floor(count(*) / 3) AS BIGINT) AS copies,
       max(CASE WHEN task = 'bronze' THEN rows_in END) AS bronze_rows_in,
       max(CASE WHEN task = 'silver' THEN rows_out END) AS silver_rows_out,
       max(CASE WHEN task = 'silver' THEN rejects END) AS silver_rejects,
       max(CASE WHEN task = 'silver' THEN duplicates END) AS silver_duplicates,
       max(CASE WHEN task = 'gold' THEN rows_out END) AS gold_rows_out,
       max(CASE WHEN task = 'silver' THEN rejects END)
         / nullif(CAST(max(CASE WHEN task = 'silver' THEN rows_in END) AS DOUBLE), 0) AS reject_rate,
       count(DISTINCT CASE WHEN task IN ('bronze', 'silver', 'gold') THEN task END) = 3 AS complete
FROM run_metrics GROUP BY run_id
"""
