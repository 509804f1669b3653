"""Streaming jobs that incrementally maintain the service's monitoring tables.

Late and out-of-order rows are supported, except by `track_worker_rates`, whose moving average depends on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from paged_events.functions import replies
from paged_events.functions.expressions import floor_div
from paged_events.operators.clipping import evaluate_pages
from paged_events.operators.keyed import join_summary, deduplicate_by_key
from paged_events.operators.ordered import (
    group_sum,
    previous_non_null,
    row_no,
    with_running_aggregates,
)
from paged_events.operators.pages import parse_pages
from paged_events.operators.smoothing import (
    apply_decay,
    final_average,
    zero_if_negligible,
)
from paged_events.plans.chunks import with_planned_bounds
from paged_events.reports.progress import instant_rate, get_rate_samples, counter_sample
from paged_events.schemas import (
    CHUNK_KEY,
    PAGE_KEY,
    PAGES,
    REPORT_ORDER,
    REQUESTS,
    Table,
)
from paged_events.storage.scratch import materialize, scratch_table
from paged_events.storage.store import Store, Transaction
from paged_events.streaming.runner import RunsReader, StreamJob

CHUNK_PROGRESS = Table(
    "chunk_progress",
    CHUNK_KEY,
    {
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "page_count": "bigint not null",
        "fetched_count": "bigint not null",
        "kept_count": "bigint not null",
        "numbered_pages": "bigint not null",
        "last_page": "struct<page_seq:bigint,next_cursor:string,ends_chunk:boolean,readable:boolean> not null",
        "last_with_events": "struct<page_seq:bigint,min_ts:bigint>",
    },
)

WORKER_RATES = Table(
    "worker_rates",
    CHUNK_KEY,
    {
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "sample_count": "bigint not null",
        "reported_at": "timestamp not null",
        "report_id": "bigint not null",
        "inserted_count": "bigint not null",
        "ema_eps": "double not null",
    },
)

REQUEST_HEALTH = Table(
    "request_health",
    ("feed_id", "window_start"),
    {
        "feed_id": "bigint not null",
        "window_start": "timestamp not null",
        "request_count": "bigint not null",
        "ok_count": "bigint not null",
        "throttled_count": "bigint not null",
        "failed_count": "bigint not null",
        "mean_ok_latency_ms": "double",
    },
)

PAGE_MATCHES = Table(
    "page_matches",
    (*PAGE_KEY, "period"),
    {
        "run_id": "bigint not null",
        "chunk_no": "int not null",
        "page_seq": "bigint not null",
        "period": "bigint not null",
        "open_requests": "array<struct<request_id:bigint,sent_at:timestamp>> not null",
        "has_landed": "boolean not null",
    },
)


def track_chunk_progress(
    store: Store, pages: DataFrame, read_runs: RunsReader, *, every: str | None = None
) -> StreamJob:
    """Maintain `CHUNK_PROGRESS` from a stream that may contain out-of-order and duplicate pages.

    A chunk's row consists of sums and maxima, so each new page can be merged in as a partial aggregate.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with scratch_table(batch_df, store.spark) as new_pages:
            deltas = materialize(
                _merge_progress(
                    _pages_to_chunk_progress(
                        evaluate_pages(with_planned_bounds(new_pages, read_runs()))
                    )
                )
            )
        existing = transaction.read(CHUNK_PROGRESS).join(
            deltas, list(CHUNK_KEY), "left_semi"
        )
        transaction.upsert(
            CHUNK_PROGRESS, _merge_progress(existing.unionByName(deltas))
        )

    parsed_pages = parse_pages(pages).select(
        *PAGE_KEY, "readable", "has_more", "next_cursor", "fetched", "event_times"
    )
    return StreamJob(
        store,
        CHUNK_PROGRESS.name,
        deduplicate_by_key(parsed_pages, PAGES),
        write_batch,
        every=every,
    )


def current_chunk_progress(store: Store) -> DataFrame:
    """Return each chunk's counts, cursor and timestamp reached, as last committed by `track_chunk_progress`.

    A chunk has ``ended`` when its highest-numbered page has ``ends_chunk`` set. It is ``safe`` only if that page
    is also readable and no earlier page is missing.
    """
    last_page = col("last_page")
    return store.read(CHUNK_PROGRESS).select(
        *CHUNK_KEY,
        "page_count",
        "fetched_count",
        "kept_count",
        "last_page.next_cursor",
        col("last_with_events.min_ts").alias("last_ts"),
        last_page.ends_chunk.alias("ended"),
        (
            last_page.ends_chunk
            & last_page.readable
            & (col("numbered_pages") > last_page.page_seq)
        ).alias("safe"),
    )


def track_request_health(
    store: Store, requests: DataFrame, *, every: str | None = None
) -> StreamJob:
    """Maintain `REQUEST_HEALTH`: request counts by outcome, per feed and one-minute window."""
    window_start = timestamp_seconds(floor_div(unix_seconds("sent_at"), 60) * 60)
    health = (
        deduplicate_by_key(
            requests.select(
                "request_id", "feed_id", "sent_at", "http_status", "latency_ms"
            ),
            REQUESTS,
        )
        .groupBy("feed_id", window_start.alias("window_start"))
        .agg(
            count("*").alias("request_count"),
            count_if(replies.is_success()).alias("ok_count"),
            count_if(replies.is_throttled()).alias("throttled_count"),
            count_if(~replies.is_success() & ~replies.is_throttled()).alias(
                "failed_count"
            ),
            avg(when(replies.is_success(), col("latency_ms"))).alias(
                "mean_ok_latency_ms"
            ),
        )
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(REQUEST_HEALTH, batch_df)

    return StreamJob(
        store,
        REQUEST_HEALTH.name,
        health,
        write_batch,
        output_mode="update",
        every=every,
    )


def track_worker_rates(
    store: Store, reports: DataFrame, read_runs: RunsReader, *, every: str | None = None
) -> StreamJob:
    """Maintain `WORKER_RATES` from a stream of reports whose batches arrive in time order.

    The table is also the job's state. A report at or before a worker's last sample is dropped as a duplicate.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        samples = get_rate_samples(batch_df, read_runs())
        transaction.upsert(
            WORKER_RATES,
            _compute_updated_rates(transaction.read(WORKER_RATES), samples),
        )

    return StreamJob(store, WORKER_RATES.name, reports, write_batch, every=every)


def current_worker_rates(store: Store) -> DataFrame:
    """Return each worker's latest sample and smoothed insert rate, as last committed by `track_worker_rates`."""
    return (
        store.read(WORKER_RATES)
        .drop("report_id")
        .withColumn("ema_eps", zero_if_negligible(col("ema_eps")))
    )


def track_unlanded_pages(
    store: Store, requests: DataFrame, pages: DataFrame, *, every: str | None = None
) -> StreamJob:
    """Maintain `PAGE_MATCHES`: the successful requests whose page didn't land within the timeout.

    Either side may arrive first, with unbounded delay. A stream-stream outer join would miss matches beyond its
    watermark, so both sides are unioned into one stateful aggregation instead. The state is keyed by page and a
    period as long as the timeout, so a batch updates only its own keys. A landed page is assigned to both its own
    period and the previous one.
    """
    timeout_micros = replies.REQUEST_TIMEOUT_MS * 1000

    def to_period(time_col: str) -> Column:
        return floor_div(unix_micros(time_col), timeout_micros)

    def is_unmatched(request: Column) -> Column:
        sent_micros = unix_micros(request.sent_at)
        return ~exists(
            "landings",
            lambda fetched_at: unix_micros(fetched_at).between(
                sent_micros, sent_micros + timeout_micros
            ),
        )

    request = struct("request_id", "sent_at").alias("request")
    successful_requests = requests.where(replies.is_success()).select(
        *PAGE_KEY, to_period("sent_at").alias("period"), request
    )
    periods = explode(
        array(to_period("fetched_at") - 1, to_period("fetched_at"))
    ).alias("period")
    matches = (
        successful_requests.unionByName(
            pages.select(*PAGE_KEY, periods, "fetched_at"), allowMissingColumns=True
        )
        .groupBy(*PAGE_MATCHES.key)
        .agg(
            collect_set("request").alias("requests"),
            collect_set("fetched_at").alias("landings"),
        )
        .select(
            *PAGE_MATCHES.key,
            F.filter("requests", is_unmatched).alias("open_requests"),
            (size("landings") > 0).alias("has_landed"),
        )
    )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(PAGE_MATCHES, batch_df)

    return StreamJob(
        store,
        PAGE_MATCHES.name,
        matches,
        write_batch,
        output_mode="update",
        every=every,
    )


def get_requests_missing_pages(store: Store) -> DataFrame:
    """Return the unmatched requests. A false ``run_has_pages`` suggests a cleared landing folder, not a lost page."""
    matches = store.read(PAGE_MATCHES)
    run_flags = matches.groupBy("run_id").agg(
        bool_or("has_landed").alias("run_has_pages")
    )
    unmatched_requests = join_summary(
        matches.select(*PAGE_KEY, inline("open_requests")), run_flags, ["run_id"]
    )
    return unmatched_requests.select(
        "request_id", *PAGE_KEY, "sent_at", "run_has_pages"
    )


def _pages_to_chunk_progress(evaluated_pages: DataFrame) -> DataFrame:
    """Convert each page to a single-page partial aggregate of its chunk's progress."""
    return evaluated_pages.select(
        *CHUNK_KEY,
        lit(1).alias("page_count"),
        col("fetched").alias("fetched_count"),
        col("kept").alias("kept_count"),
        (col("page_seq") >= 0).cast("int").alias("numbered_pages"),
        struct("page_seq", "next_cursor", "ends_chunk", "readable").alias("last_page"),
        when(isnotnull("min_ts"), struct("page_seq", "min_ts")).alias(
            "last_with_events"
        ),
    )


def _merge_progress(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy(*CHUNK_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("page_count", "fetched_count", "kept_count", "numbered_pages")
        ),
        *(F.max(name).alias(name) for name in ("last_page", "last_with_events")),
    )


def _compute_updated_rates(rates: DataFrame, samples: DataFrame) -> DataFrame:
    """Return updated `WORKER_RATES` rows for the workers that have new samples."""
    state = rates.select(*CHUNK_KEY, struct(*WORKER_RATES.columns).alias("saved"))
    is_new = isnull("saved") | (
        struct(*REPORT_ORDER) > struct("saved.reported_at", "saved.report_id")
    )
    numbered_samples = with_running_aggregates(
        join_summary(samples, state, CHUNK_KEY, "left").where(is_new),
        CHUNK_KEY,
        REPORT_ORDER,
        step=row_no(),
        steps=group_sum(lit(1)),
        before=previous_non_null(counter_sample()),
    )
    prior_count = coalesce("saved.sample_count", lit(0))
    rate = instant_rate(
        coalesce("before", struct("saved.reported_at", "saved.inserted_count"))
    )
    decayed_ema = F.max(apply_decay(coalesce("saved.ema_eps", lit(0.0)), col("steps")))
    batch_contribution = final_average(
        rate, prior_count + col("step"), prior_count + col("steps")
    )
    return (
        numbered_samples.groupBy(*CHUNK_KEY)
        .agg(
            F.max(prior_count + col("steps")).alias("sample_count"),
            F.max(struct(*REPORT_ORDER, "inserted_count")).alias("last"),
            (decayed_ema + batch_contribution).alias("ema_eps"),
        )
        .select(*CHUNK_KEY, "sample_count", "last.*", "ema_eps")
    )
