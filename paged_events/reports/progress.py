"""Progress metrics for runs and their workers, derived from worker reports and checkpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    every,
    floor,
    greatest,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    unix_micros,
    unix_millis,
)

from paged_events.functions.expressions import ceil_div, coalesce_zero, seconds_between
from paged_events.functions.progress import eta_seconds, percent_done
from paged_events.operators.keyed import join_summary, last_per_key, deduplicate_by_key
from paged_events.operators.ordered import (
    group_sum,
    previous_non_null,
    row_no,
    running_sum,
    with_running_aggregates,
)
from paged_events.operators.ranks import nearest_rank_percentile, with_ranks
from paged_events.operators.smoothing import (
    final_average,
    with_moving_average,
    zero_if_negligible,
)
from paged_events.schemas import (
    CHUNK_KEY,
    COMPLETED,
    FAILED,
    REPORT_ORDER,
    REPORTS,
    RUNNING,
    WRITE_TASKS,
)

# Interval between entries in a run's progress log.
TICK_SECONDS = 15

# Rates are not sampled during a run's first second, and intervals are clamped to at least a millisecond.
WARM_UP_SECONDS = 1
MIN_INTERVAL_SECONDS = 0.001

# Backpressure threshold: a run's workers pause while this many of its writes are queued.
MAX_PENDING_WRITES = 100


def summarize_checkpoints(checkpoints: DataFrame, runs: DataFrame) -> DataFrame:
    """Return chunk counts by status, checkpointed totals and percent complete for each run with checkpoints."""
    totals = checkpoints.groupBy("run_id").agg(
        count("*").alias("chunks"),
        *(
            count_if(col("status") == status).alias(status)
            for status in (RUNNING, COMPLETED, FAILED)
        ),
        every(col("status") == COMPLETED).alias("all_completed"),
        F.sum("fetched_count").alias("total_fetched"),
        F.sum("inserted_count").alias("total_inserted"),
        F.max("updated_at").alias("last_update"),
    )
    return totals.join(runs.select("run_id", "target_events"), "run_id", "left").select(
        *totals.drop("last_update").columns,
        percent_done(col("total_inserted"), col("target_events")).alias("percent_done"),
        "last_update",
    )


def build_progress_log(
    reports: DataFrame, runs: DataFrame, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Return each run's totals, throughput and ETA at every tick with a new report.

    Idle ticks produce no row, but the smoothed throughput still decays over them.
    """
    totals = with_running_aggregates(
        _compute_tick_deltas(reports, runs, tick_seconds),
        ["run_id"],
        ["tick"],
        total_inserted=running_sum(col("inserted_change")),
        active_workers=running_sum(col("active_change")),
    )
    smoothed = with_moving_average(totals, ["run_id"], "tick", "instant_eps", "ema_eps")
    ema_eps = zero_if_negligible(col("ema_eps"))
    return smoothed.select(
        "run_id",
        "tick",
        "total_inserted",
        "active_workers",
        "instant_eps",
        ema_eps.alias("ema_eps"),
        eta_seconds(col("total_inserted"), col("target_events"), ema_eps).alias(
            "eta_seconds"
        ),
    )


def build_run_snapshots(
    reports: DataFrame, runs: DataFrame, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Return one row per run with its current totals, throughput, ETA and the state of each worker."""
    worker_columns = ("chunk_no", "fetched_count", "inserted_count", "status")
    latest_states = last_per_key(
        reports.select("run_id", *worker_columns, *REPORT_ORDER),
        CHUNK_KEY,
        REPORT_ORDER,
    )
    totals = latest_states.groupBy("run_id").agg(
        F.sum("fetched_count").alias("total_fetched"),
        F.sum("inserted_count").alias("total_inserted"),
        count_if(col("status") == RUNNING).alias("active_workers"),
        F.max("reported_at").alias("last_reported_at"),
        # The list is bounded at one entry per chunk, regardless of the number of reports.
        sort_array(collect_list(struct(*worker_columns))).alias("workers"),
    )
    tick_deltas = _compute_tick_deltas(reports, runs, tick_seconds)
    last_ticks = (
        _with_ticks(reports, runs, tick_seconds)
        .groupBy("run_id")
        .agg(F.max("tick").alias("last_tick"))
    )
    rates = (
        join_summary(tick_deltas, last_ticks, ["run_id"])
        .groupBy("run_id")
        .agg(
            final_average(col("instant_eps"), col("tick"), col("last_tick")).alias(
                "ema_eps"
            )
        )
    )
    inserted = coalesce_zero("total_inserted")
    target = col("target_events")
    throughput = zero_if_negligible(coalesce_zero("ema_eps"))
    return (
        runs.join(totals, "run_id", "left")
        .join(rates, "run_id", "left")
        .select(
            "run_id",
            coalesce_zero("total_fetched"),
            inserted,
            coalesce_zero("active_workers"),
            throughput.alias("throughput_eps"),
            percent_done(inserted, target).alias("percent_done"),
            eta_seconds(inserted, target, throughput).alias("eta_seconds"),
            seconds_between("started_at", "last_reported_at").alias("uptime_seconds"),
            coalesce("workers", array()).alias("workers"),
        )
    )


def summarize_health(run_snapshots: DataFrame) -> DataFrame:
    """Summarize `build_run_snapshots` output for health checks, rounding uptime and throughput to integers."""
    return run_snapshots.select(
        "run_id",
        floor(col("uptime_seconds") + 0.5).alias("uptime_seconds"),
        "total_inserted",
        floor(col("throughput_eps") + 0.5).alias("throughput_eps"),
        "active_workers",
    )


def compute_queue_backlog(
    tasks: DataFrame, max_pending: int = MAX_PENDING_WRITES
) -> DataFrame:
    """Summarize each run's pending writes and flag whether the backlog triggers backpressure on its workers."""
    task_sizes = tasks.select(
        "task_id",
        *CHUNK_KEY,
        "enqueued_at",
        size("event_rows.timestamp_ms").alias("events"),
    )
    return (
        deduplicate_by_key(task_sizes, WRITE_TASKS)
        .groupBy("run_id")
        .agg(
            count("*").alias("pending_writes"),
            F.sum("events").alias("pending_events"),
            count_distinct("chunk_no").alias("waiting_chunks"),
            F.min("enqueued_at").alias("oldest_enqueued_at"),
            (count("*") >= max_pending).alias("holds_workers_back"),
        )
    )


def get_rate_samples(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the deduplicated post-warm-up reports used to compute rates, with their run's ``started_at``."""
    counters = deduplicate_by_key(
        reports.select(*CHUNK_KEY, *REPORT_ORDER, "inserted_count"), REPORTS
    )
    samples = counters.join(runs.select("run_id", "started_at"), "run_id")
    return samples.where(
        seconds_between("started_at", "reported_at") >= WARM_UP_SECONDS
    )


def counter_sample() -> Column:
    """Return a sample's timestamp and counter as the struct that `instant_rate` expects."""
    return struct("reported_at", "inserted_count")


def instant_rate(previous_sample: Column) -> Column:
    """Return events inserted per second since ``previous_sample`` (a `counter_sample`), or since run start if null."""
    seconds = seconds_between(
        coalesce(previous_sample.reported_at, "started_at"), "reported_at"
    )
    inserted_delta = col("inserted_count").cast("double") - coalesce(
        previous_sample.inserted_count, lit(0)
    )
    return inserted_delta / greatest(seconds, lit(MIN_INTERVAL_SECONDS))


def compute_worker_rates(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each worker's insert rate between consecutive samples, and the moving average of that rate."""
    samples = with_running_aggregates(
        get_rate_samples(reports, runs),
        CHUNK_KEY,
        REPORT_ORDER,
        step=row_no(),
        before=previous_non_null(counter_sample()),
    )
    rates = samples.select(
        "report_id",
        *CHUNK_KEY,
        "step",
        instant_rate(col("before")).alias("instant_eps"),
    )
    smoothed = with_moving_average(rates, CHUNK_KEY, "step", "instant_eps", "ema_eps")
    return smoothed.drop("step").withColumn(
        "ema_eps", zero_if_negligible(col("ema_eps"))
    )


def compute_worker_latencies(reports: DataFrame) -> DataFrame:
    """Compute each worker's smoothed fetch and write latencies, to show whether source or sink is the bottleneck."""
    latency_columns = ("fetch_ms", "db_tx_ms")
    non_null_flags = {name: isnotnull(name).cast("int") for name in latency_columns}
    samples = with_running_aggregates(
        deduplicate_by_key(
            reports.select(*CHUNK_KEY, *REPORT_ORDER, *latency_columns), REPORTS
        ),
        CHUNK_KEY,
        REPORT_ORDER,
        **{
            f"{name}_step": running_sum(non_null_flags[name])
            for name in latency_columns
        },
        **{
            f"{name}_steps": group_sum(non_null_flags[name]) for name in latency_columns
        },
    )
    averages = (
        final_average(col(name), col(f"{name}_step"), col(f"{name}_steps")).alias(
            f"{name}_ema"
        )
        for name in latency_columns
    )
    return samples.groupBy(*CHUNK_KEY).agg(count("*").alias("reports"), *averages)


def detect_stragglers(
    reports: DataFrame, runs: DataFrame, factor: int = 2
) -> DataFrame:
    """Return each worker's duration and longest reporting gap, flagging durations over ``factor`` times the run median."""
    elapsed_ms = unix_millis("reported_at") - unix_millis("started_at")
    timed_reports = reports.join(runs, "run_id").select(
        *CHUNK_KEY, *REPORT_ORDER, "status", elapsed_ms.alias("elapsed_ms")
    )
    chunk_stats = (
        with_running_aggregates(
            deduplicate_by_key(timed_reports, REPORTS),
            CHUNK_KEY,
            REPORT_ORDER,
            before=previous_non_null(col("elapsed_ms")),
        )
        .groupBy(*CHUNK_KEY)
        .agg(
            max_by("status", struct(*REPORT_ORDER)).alias("status"),
            F.max("elapsed_ms").alias("duration_ms"),
            F.max(col("elapsed_ms") - coalesce_zero("before")).alias(
                "longest_silence_ms"
            ),
        )
    )
    ranked = with_ranks(chunk_stats, ["run_id"], "duration_ms")
    medians = ranked.groupBy("run_id").agg(
        nearest_rank_percentile("duration_ms", 50).alias("run_median_ms")
    )
    with_medians = join_summary(ranked.select(chunk_stats.columns), medians, ["run_id"])
    return with_medians.withColumn(
        "is_straggler", col("duration_ms") > factor * col("run_median_ms")
    )


def _with_ticks(reports: DataFrame, runs: DataFrame, tick_seconds: int) -> DataFrame:
    """Assign each report of a known run to the first ``tick`` at or after its timestamp."""
    elapsed_micros = unix_micros("reported_at") - unix_micros("started_at")
    tick = greatest(ceil_div(elapsed_micros, tick_seconds * 1_000_000), lit(1))
    return reports.join(
        runs.select("run_id", "started_at", "target_events"), "run_id"
    ).withColumn("tick", tick)


def _compute_tick_deltas(
    reports: DataFrame, runs: DataFrame, tick_seconds: int
) -> DataFrame:
    """Compute the change in inserted events and active workers for each run and tick with reports.

    Using deltas avoids needing a row for chunks that did not report during a tick.
    """
    state = struct(
        "inserted_count", (col("status") == RUNNING).cast("int").alias("active")
    )
    states = (
        _with_ticks(reports, runs, tick_seconds)
        .groupBy(*CHUNK_KEY, "target_events", "tick")
        .agg(max_by(state, struct(*REPORT_ORDER)).alias("state"))
    )

    def sum_deltas(field: str) -> Column:
        return F.sum(col("state")[field] - coalesce(col("before")[field], lit(0)))

    return (
        with_running_aggregates(
            states, CHUNK_KEY, ["tick"], before=previous_non_null(col("state"))
        )
        .groupBy("run_id", "target_events", "tick")
        .agg(
            sum_deltas("inserted_count").alias("inserted_change"),
            sum_deltas("active").alias("active_change"),
        )
        .withColumn("instant_eps", col("inserted_change") / tick_seconds)
    )
