"""Reports over the structured (silver) table.

Each report is a DataFrame function of the silver table plus a
``(spark, folder)`` entry that reads ``structured_logs`` from a folder of
tables. Event times are the timestamp text read by ``functions.times``.
The ``*_SQL`` constants state the same reports in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalog.functions.times import event_time, hour_of
from stratalog.operators.ranking import nearest_rank, values_at_ranks
from stratalog.plans.sqltext import silver_with_time_sql
from stratalog.sources.tables import SILVER_TABLE, first_rows, read_table

ERROR_LEVELS = ("ERROR", "FATAL", "CRITICAL")
LATENCY_PATTERN = r"([0-9]+)ms"


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    """The structured table of a folder of tables."""
    return read_table(spark, folder, SILVER_TABLE)


def with_event_time(silver: DataFrame) -> DataFrame:
    """Silver rows with the typed ``event_time`` of their timestamp text."""
    return silver.withColumn("event_time", event_time(F.col("timestamp")))


# --- level counts -----------------------------------------------------------

def level_counts(silver: DataFrame) -> DataFrame:
    """Rows per (service, level) as stored; nulls form their own groups."""
    return silver.groupBy("service", "level").agg(F.count(F.lit(1)).alias("n"))


def level_counts_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Structured rows per (service, level) as stored."""
    return level_counts(_silver(spark, folder))


LEVEL_COUNTS_BY_SERVICE_SQL = """
SELECT service, level, count(*) AS n FROM structured_logs GROUP BY service, level
"""


# --- typed event time ---------------------------------------------------------

def event_times(silver: DataFrame) -> DataFrame:
    """``id, parsed_at, event_time`` of every silver row."""
    return with_event_time(silver).select("id", "parsed_at", "event_time")


def event_time_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Each structured row's timestamp text read as a typed time."""
    return event_times(_silver(spark, folder))


EVENT_TIME_TYPED_SQL = f"""
SELECT id, parsed_at, event_time FROM {silver_with_time_sql()} s
"""


# --- service inventory --------------------------------------------------------

def services(silver: DataFrame) -> DataFrame:
    """Per service: rows and the range of readable event times."""
    return with_event_time(silver).groupBy("service").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def service_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every service with its row count and event-time range."""
    return services(_silver(spark, folder))


SERVICE_INVENTORY_SQL = f"""
SELECT service, count(*) AS rows, min(event_time) AS first_event, max(event_time) AS last_event
FROM {silver_with_time_sql()} s GROUP BY service
"""


# --- hourly errors ------------------------------------------------------------

def hourly_errors(silver: DataFrame) -> DataFrame:
    """Error rows (ERROR, FATAL, CRITICAL) with a readable time, per service and hour."""
    return (
        with_event_time(silver)
        .where(F.col("level").isin(*ERROR_LEVELS) & F.col("event_time").isNotNull())
        .groupBy("service", hour_of("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def error_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Error rows per service per event hour."""
    return hourly_errors(_silver(spark, folder))


ERROR_COUNTS_HOURLY_SQL = f"""
SELECT service, date_trunc('hour', event_time) AS hour, count(*) AS errors
FROM {silver_with_time_sql()} s
WHERE level IN ('ERROR', 'FATAL', 'CRITICAL') AND event_time IS NOT NULL
GROUP BY service, date_trunc('hour', event_time)
"""


# --- daily rollup -------------------------------------------------------------

def daily_rollup(silver: DataFrame) -> DataFrame:
    """Rows per (day, service, level) with subtotals per (day, service), per
    day and overall; ``is_total`` marks the subtotal rows."""
    return (
        with_event_time(silver)
        .where(F.col("event_time").isNotNull())
        .withColumn("day", F.to_date("event_time"))
        .rollup("day", "service", "level")
        .agg(F.count(F.lit(1)).alias("n"), (F.grouping_id() > 0).alias("is_total"))
    )


def service_level_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per event day, service and level with subtotals."""
    return daily_rollup(_silver(spark, folder)).select("day", "service", "level", "n", "is_total")


SERVICE_LEVEL_DAILY_ROLLUP_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, service, level, count(*) AS n,
       grouping(CAST(event_time AS DATE), service, level) > 0 AS is_total
FROM {silver_with_time_sql()} s WHERE event_time IS NOT NULL
GROUP BY ROLLUP (CAST(event_time AS DATE), service, level)
"""


# --- top error messages -------------------------------------------------------

def top_messages(silver: DataFrame, level: str = "ERROR", k: int = 10) -> DataFrame:
    """Per service, messages of one level whose count is among the ``k``
    largest distinct counts (dense rank; ties share a rank).

    Ranking runs over the small table of distinct (service, count) pairs, not
    over all messages of a service, so a service with very many distinct
    messages does not end up in one task.
    """
    counts = (
        silver.where(F.col("level") == F.lit(level))
        .groupBy("service", "message")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("service").orderBy(F.col("n").desc())
    ranks = (
        counts.select("service", "n").distinct()
        .withColumn("rank", F.dense_rank().over(w))
        .where(F.col("rank") <= k)
        .withColumnRenamed("service", "__svc")
        .withColumnRenamed("n", "__n")
    )
    joined = counts.join(
        ranks, counts["service"].eqNullSafe(ranks["__svc"]) & (counts["n"] == ranks["__n"])
    )
    return joined.select("service", "message", "n", F.col("rank").cast("int").alias("rank"))


def top_error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent error messages of each service (ties share a rank)."""
    return top_messages(_silver(spark, folder))


TOP_ERROR_MESSAGES_SQL = """
WITH c AS (SELECT service, message, count(*) AS n FROM structured_logs
           WHERE level = 'ERROR' GROUP BY service, message),
r AS (SELECT service, message, n,
             CAST(dense_rank() OVER (PARTITION BY service ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT service, message, n, rank FROM r WHERE rank <= 10
"""


# --- first error per service and day ------------------------------------------

def first_errors(silver: DataFrame) -> DataFrame:
    """The earliest ERROR row per (service, event day); ties by id, then parse time.

    A minimum over a struct combines map-side, so no group is sorted whole.
    """
    best = F.min(F.struct("event_time", "id", "parsed_at", "message"))
    return (
        with_event_time(silver)
        .where((F.col("level") == "ERROR") & F.col("event_time").isNotNull())
        .groupBy("service", F.to_date("event_time").alias("day"))
        .agg(best.alias("b"))
        .select("service", "day", "b.id", "b.event_time", "b.message")
    )


def first_error_per_service_day(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest error row of each service on each event day."""
    return first_errors(_silver(spark, folder))


FIRST_ERROR_PER_SERVICE_DAY_SQL = f"""
SELECT service, day, id, event_time, message FROM (
  SELECT service, CAST(event_time AS DATE) AS day, id, event_time, message,
         row_number() OVER (PARTITION BY service, CAST(event_time AS DATE)
                            ORDER BY event_time, id, parsed_at, message) AS rn
  FROM {silver_with_time_sql()} s WHERE level = 'ERROR' AND event_time IS NOT NULL) t
WHERE rn = 1
"""


# --- level mix drift ----------------------------------------------------------

def level_drift(silver: DataFrame) -> DataFrame:
    """Daily share of each level per service and its change since the
    service's previous day with rows (0 when the level was absent then, null
    on the service's first day)."""
    base = with_event_time(silver).where(F.col("event_time").isNotNull()).withColumn(
        "day", F.to_date("event_time")
    )
    c = base.groupBy("service", "day", "level").agg(F.count(F.lit(1)).alias("c"))
    t = base.groupBy("service", "day").agg(F.count(F.lit(1)).alias("t"))
    w = Window.partitionBy("service").orderBy("day")
    days = t.withColumn("prev_day", F.lag("day").over(w))
    cur = c.join(days, ["service", "day"]).withColumn("share", F.col("c") / F.col("t"))
    prev = cur.select(
        F.col("service").alias("p_service"),
        F.col("day").alias("p_day"),
        F.col("level").alias("p_level"),
        F.col("share").alias("p_share"),
    )
    joined = cur.join(
        prev,
        cur["service"].eqNullSafe(prev["p_service"])
        & (cur["prev_day"] == prev["p_day"])
        & cur["level"].eqNullSafe(prev["p_level"]),
        "left",
    )
    prev_share = F.when(F.col("prev_day").isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("p_share"), F.lit(0.0))
    )
    return joined.select(
        "service",
        "day",
        "level",
        "share",
        prev_share.alias("prev_share"),
        (F.col("share") - prev_share).alias("delta"),
    )


def level_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of each level per service and its change since the previous day with rows."""
    return level_drift(_silver(spark, folder))


LEVEL_MIX_DRIFT_SQL = f"""
WITH b AS (SELECT service, CAST(event_time AS DATE) AS day, level
           FROM {silver_with_time_sql()} s WHERE event_time IS NOT NULL),
c AS (SELECT service, day, level, count(*) AS c FROM b GROUP BY ALL),
t AS (SELECT service, day, count(*) AS t,
             lag(day) OVER (PARTITION BY service ORDER BY day) AS prev_day
      FROM b GROUP BY service, day),
cur AS (SELECT c.service, c.day, c.level, c.c / t.t AS share, t.prev_day
        FROM c JOIN t ON c.service IS NOT DISTINCT FROM t.service AND c.day = t.day)
SELECT a.service, a.day, a.level, a.share,
       CASE WHEN a.prev_day IS NULL THEN NULL ELSE coalesce(p.share, 0.0) END AS prev_share,
       a.share - CASE WHEN a.prev_day IS NULL THEN NULL ELSE coalesce(p.share, 0.0) END AS delta
FROM cur a LEFT JOIN cur p ON a.service IS NOT DISTINCT FROM p.service
     AND a.prev_day = p.day AND a.level IS NOT DISTINCT FROM p.level
"""


# --- search -------------------------------------------------------------------

def search(silver: DataFrame, term: str = "timeout") -> DataFrame:
    """Rows whose message contains ``term``, ignoring case."""
    return silver.where(F.lower("message").contains(term.lower())).select(
        "id", "service", "level", "message"
    )


def search_messages(spark: SparkSession, folder: str, term: str = "timeout") -> DataFrame:
    """Structured rows whose message contains ``term``, ignoring case."""
    return search(_silver(spark, folder), term)


SEARCH_MESSAGES_SQL = """
SELECT id, service, level, message FROM structured_logs
WHERE contains(lower(message), lower('timeout'))
"""


# --- latency ------------------------------------------------------------------

def latency_values(silver: DataFrame) -> DataFrame:
    """``service, value``: the first digits-then-``ms`` duration of each message."""
    digits = F.regexp_extract(F.col("message"), LATENCY_PATTERN, 1)
    return silver.select(
        "service", F.when(digits != "", digits.try_cast("bigint")).alias("value")
    ).where(F.col("value").isNotNull())


def latency_stats(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank p50 and p95, and the maximum, of each service's latencies."""
    vals = latency_values(silver)
    ranked = values_at_ranks(
        vals, ["service"], "value", {"p50": nearest_rank(50), "p95": nearest_rank(95), "max": lambda n: n}
    )
    return ranked.select("service", F.col("n").alias("samples"), "p50", "p95", "max")


def message_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank p50 and p95 and the maximum of each service's latencies."""
    return latency_stats(_silver(spark, folder))


MESSAGE_LATENCY_STATS_SQL = f"""
WITH v AS (SELECT service, try_cast(regexp_extract(message, '{LATENCY_PATTERN}', 1) AS BIGINT) AS value
           FROM structured_logs WHERE regexp_extract(message, '{LATENCY_PATTERN}', 1) <> ''),
r AS (SELECT service, value, row_number() OVER (PARTITION BY service ORDER BY value) AS rk,
             count(*) OVER (PARTITION BY service) AS n FROM v WHERE value IS NOT NULL)
SELECT service, max(n) AS samples,
       max(CASE WHEN rk = greatest(1, (n * 50 + 99) // 100) THEN value END) AS p50,
       max(CASE WHEN rk = greatest(1, (n * 95 + 99) // 100) THEN value END) AS p95,
       max(value) AS max
FROM r GROUP BY service
"""


# --- error spikes -------------------------------------------------------------

def error_spikes(silver: DataFrame, window_hours: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Hours whose error count exceeds mean + ``sigmas`` population standard
    deviations of the service's ``window_hours`` preceding hours.

    Hours without errors count as 0 between a service's first and last error
    hour; an hour is judged only when all preceding hours lie in that span. Only
    hours with errors can be flagged, so only they are looked at.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    hourly = hourly_errors(silver).withColumn("__h", F.timestamp_diff("HOUR", epoch, F.col("hour")))
    w = Window.partitionBy("service").orderBy("__h").rangeBetween(-window_hours, -1)
    so_far = Window.partitionBy("service").orderBy("__h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Mean and population deviation from exact integer sums: no cancellation,
    # and the same doubles in any engine.
    k, s1, s2 = F.lit(window_hours), F.col("__s1"), F.col("__s2")
    scored = hourly.select(
        "service",
        "hour",
        "errors",
        (F.col("__h") - F.min("__h").over(so_far) >= window_hours).alias("__full"),
        F.coalesce(F.sum("errors").over(w), F.lit(0)).alias("__s1"),
        F.coalesce(F.sum(F.col("errors") * F.col("errors")).over(w), F.lit(0)).alias("__s2"),
    ).select(
        "service",
        "hour",
        "errors",
        "__full",
        (s1 / k).alias("baseline_mean"),
        F.sqrt((k * s2 - s1 * s1).cast("double") / (k * k)).alias("baseline_sd"),
    )
    return scored.where(
        F.col("__full") & (F.col("errors") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd"))
    ).drop("__full")


def error_spike_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours where a service's errors exceed mean + 3 sd of its previous 24 hours."""
    return error_spikes(_silver(spark, folder))


ERROR_SPIKE_HOURS_SQL = f"""
WITH h AS (SELECT service, date_trunc('hour', event_time) AS hour, count(*) AS errors
           FROM {silver_with_time_sql()} s
           WHERE level IN ('ERROR', 'FATAL', 'CRITICAL') AND event_time IS NOT NULL
           GROUP BY ALL),
sp AS (SELECT service, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY service),
g AS (SELECT service, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM sp),
f AS (SELECT g.service, g.hour, coalesce(h.errors, 0) AS errors FROM g
      LEFT JOIN h ON g.service IS NOT DISTINCT FROM h.service AND g.hour = h.hour),
s AS (SELECT service, hour, errors, count(*) OVER w AS k, sum(errors) OVER w AS s1,
             sum(errors * errors) OVER w AS s2
      FROM f WINDOW w AS (PARTITION BY service ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)),
sc AS (SELECT service, hour, errors, k, s1 / k AS baseline_mean,
              sqrt(CAST(k * s2 - s1 * s1 AS DOUBLE) / (k * k)) AS baseline_sd FROM s)
SELECT service, hour, errors, baseline_mean, baseline_sd FROM sc
WHERE k = 24 AND errors > baseline_mean + 3 * baseline_sd
"""


# --- duplicates and runs ------------------------------------------------------

def repeated_ids(silver: DataFrame) -> DataFrame:
    """Ids with more than one silver row, with how many parsers and when."""
    return (
        silver.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("parsed_by").alias("parsers"),
            F.min("parsed_at").alias("first_parsed_at"),
            F.max("parsed_at").alias("last_parsed_at"),
        )
        .where(F.col("rows") > 1)
    )


def duplicate_silver_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with more than one structured row."""
    return repeated_ids(_silver(spark, folder))


DUPLICATE_SILVER_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT parsed_by) AS parsers,
       min(parsed_at) AS first_parsed_at, max(parsed_at) AS last_parsed_at
FROM structured_logs GROUP BY id HAVING count(*) > 1
"""


def run_audit(silver: DataFrame) -> DataFrame:
    """One row per parse run (parser, run time): size, id range, unmatched rows."""
    return silver.groupBy("parsed_by", "parsed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_if(F.col("timestamp").isNull()).alias("unmatched"),
    )


def silver_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per parse run with its size, id range and unmatched rows."""
    return run_audit(_silver(spark, folder))


SILVER_RUN_AUDIT_SQL = """
SELECT parsed_by, parsed_at, count(*) AS rows, min(id) AS min_id, max(id) AS max_id,
       count(*) FILTER (WHERE timestamp IS NULL) AS unmatched
FROM structured_logs GROUP BY parsed_by, parsed_at
"""


def show_silver(spark: SparkSession, folder: str, n: int | None = 20) -> DataFrame:
    """Up to ``n`` silver rows with the lowest ids (all when ``n`` is None)."""
    return first_rows(_silver(spark, folder), n)


# --- share of slow requests -----------------------------------------------------

def slow_shares(silver: DataFrame, threshold_ms: int = 1000) -> DataFrame:
    """Per service and event day, how many latency samples exceed ``threshold_ms``.

    A message's first run of digits before ``ms`` is its sample. Runs are
    compared as numbers of any length: by length without leading zeros, then as text.
    """
    digits = F.regexp_extract("message", LATENCY_PATTERN, 1)
    number, limit = F.ltrim(digits, F.lit("0")), str(threshold_ms)
    slow = (F.length(number) > len(limit)) | ((F.length(number) == len(limit)) & (number > limit))
    samples = with_event_time(silver).where((digits != "") & F.col("event_time").isNotNull())
    return samples.groupBy("service", F.to_date("event_time").alias("day")).agg(
        F.count("*").alias("samples"), F.count_if(slow).alias("slow")
    ).withColumn("slow_share", F.col("slow") / F.col("samples"))


def service_level_sla(spark: SparkSession, folder: str) -> DataFrame:
    """The share of latency samples over one second, per service and day."""
    return slow_shares(_silver(spark, folder))


SERVICE_LEVEL_SLA_SQL = f"""
SELECT service, CAST(event_time AS DATE) AS day, count(*) AS samples, count(*) FILTER (ms > 1000) AS slow,
       count(*) FILTER (ms > 1000) / count(*) AS slow_share
FROM (SELECT service, event_time, CAST(nullif(regexp_extract(message, '([0-9]+)ms', 1), '') AS DOUBLE) AS ms
      FROM {silver_with_time_sql()} s) t
WHERE ms IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""


# --- incidents ------------------------------------------------------------------

def incidents(silver: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Each service's errors joined into incidents, which end when no error
    follows within ``gap_minutes``.

    Errors are joined within each day first, which leaves few pieces per day,
    and the pieces are joined across days; no task sorts a service's whole history.
    """
    errors = with_event_time(silver).where(F.col("level").isin(*ERROR_LEVELS) & F.col("event_time").isNotNull())
    counts = errors.groupBy("service", "event_time", "message").agg(F.count("*").alias("n")).withColumn("day", F.to_date("event_time"))
    after_gap = lambda time, before: F.coalesce(time > before + F.expr(f"interval {gap_minutes} minutes"), F.lit(True)).cast("int")

    in_day = Window.partitionBy("service", "day").orderBy("event_time")
    marked = counts.withColumn("starts", after_gap(F.col("event_time"), F.lag("event_time").over(in_day)))
    pieces = marked.withColumn("piece", F.sum("starts").over(in_day))
    spans = pieces.groupBy("service", "day", "piece").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))

    in_order = Window.partitionBy("service").orderBy("first")
    joined = spans.withColumn("starts", after_gap(F.col("first"), F.lag("last").over(in_order))).withColumn("incident", F.sum("starts").over(in_order))
    keys = joined.select(F.col("service").alias("s"), F.col("day").alias("d"), F.col("piece").alias("p"), "incident")
    same = F.col("service").eqNullSafe(F.col("s")) & (F.col("day") == F.col("d")) & (F.col("piece") == F.col("p"))
    per_message = pieces.join(keys, same).groupBy("service", "incident", "message").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.sum("n").alias("n")
    )
    return per_message.groupBy("service", "incident").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("errors"), F.count("message").alias("messages")
    ).drop("incident")


def error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents of every service, from its first error to the last before a quiet quarter of an hour."""
    return incidents(_silver(spark, folder))


ERROR_INCIDENTS_SQL = f"""
WITH e AS (SELECT service, message, event_time FROM {silver_with_time_sql()} s
           WHERE level IN ('ERROR', 'FATAL', 'CRITICAL') AND event_time IS NOT NULL),
m AS (SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY service ORDER BY event_time)
                         + INTERVAL 15 MINUTE, true) AS starts FROM e),
g AS (SELECT *, sum(starts::INT) OVER (PARTITION BY service ORDER BY event_time) AS incident FROM m)
SELECT service, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS errors,
       count(DISTINCT message) AS messages FROM g GROUP BY service, incident
"""


# --- traced requests --------------------------------------------------------------

def timelines(silver: DataFrame) -> DataFrame:
    """Per trace id in the messages: rows, time range, services in the order in
    which they appear, and the service that failed first.

    Rows are reduced to one per trace and service before a trace is gathered.
    """
    time_or_last = F.struct(F.col("event_time").isNull().alias("untimed"), "event_time")
    traced = with_event_time(silver).withColumn("trace", F.regexp_extract("message", "trace=([0-9a-f]{16})", 1)).where("trace <> ''")
    steps = traced.groupBy("trace", "service").agg(
        F.count("*").alias("n"), F.min(time_or_last).alias("first"), F.max("event_time").alias("last"),
        F.min(F.when(F.col("level").isin(*ERROR_LEVELS), time_or_last)).alias("failed"),
    )
    path = F.array_sort(F.collect_list(F.struct("first", "service")))
    failed = F.min(F.when(F.col("failed").isNotNull(), F.struct("failed", "service")))
    return steps.groupBy("trace").agg(
        F.sum("n").alias("n"), F.min("first.event_time").alias("started_at"), F.max("last").alias("ended_at"),
        F.transform(path, lambda s: s["service"]).alias("path"), failed["service"].alias("failed_first"),
    )


def trace_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """When each traced request ran, which services it passed and where it first failed."""
    return timelines(_silver(spark, folder))


TRACE_TIMELINES_SQL = f"""
WITH t AS (SELECT regexp_extract(message, 'trace=([0-9a-f]{{16}})', 1) AS trace, service, level, event_time
           FROM {silver_with_time_sql()} s),
p AS (SELECT trace, service, count(*) AS n, min(event_time) AS a, max(event_time) AS b,
             bool_or(level IN ('ERROR', 'FATAL', 'CRITICAL')) AS failed,
             min(event_time) FILTER (level IN ('ERROR', 'FATAL', 'CRITICAL')) AS f
      FROM t WHERE trace <> '' GROUP BY trace, service)
SELECT trace, CAST(sum(n) AS BIGINT) AS n, min(a) AS started_at, max(b) AS ended_at,
       list(service ORDER BY a NULLS LAST, service) AS path,
       first(service ORDER BY f NULLS LAST, service) FILTER (failed) AS failed_first
FROM p GROUP BY trace
"""
