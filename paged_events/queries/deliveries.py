"""Queries that audit the data delivered by the feeds."""

from pyspark.sql import DataFrame, SparkSession

from paged_events.jobs import event_table
from paged_events.jobs.exports import publish
from paged_events.operators import sketches
from paged_events.operators.pages import (
    extract_delivered_events,
    explode_events,
    parse_pages,
)
from paged_events.reports import deliveries, page_chains, payloads, responses
from paged_events.schemas import EVENTS, ITEM_KEY
from paged_events.sources.tables import Tables
from paged_events.storage.scratch import new_scratch_folder


def explore_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the probe report: each probe's status, body type and body keys."""
    return publish(
        responses.summarize_probes(Tables(spark, folder).probes),
        new_scratch_folder(spark, "probe-report"),
    )


def response_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the sources' response envelopes, with the frequency and first-seen time of each."""
    return responses.profile_response_shapes(Tables(spark, folder).pages)


def first_arrival_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events, returning the first delivery of each with its origin and copy count."""
    first_deliveries = deliveries.get_first_deliveries(Tables(spark, folder).pages)
    return first_deliveries.select(
        "event_id", *ITEM_KEY, "timestamp_ms", "payload", "copies"
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's duplicate deliveries by scope: within a page, or across pages, chunks, runs or feeds."""
    return deliveries.classify_duplicates(Tables(spark, folder).pages)


def ingest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's items by outcome: rejected, unplanned, clipped, already stored, duplicate or inserted."""
    tables = Tables(spark, folder)
    return deliveries.compute_ingest_funnel(tables.pages, tables.runs, tables.events)


def feed_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortfall between each feed's stored and pending events and the total reported by its source."""
    tables = Tables(spark, folder)
    return deliveries.compute_completeness(tables.pages, tables.runs, tables.events)


def overlapping_run_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group runs that share event ids and must therefore be replayed or rolled back together."""
    return deliveries.group_overlapping_runs(Tables(spark, folder).pages)


def payload_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find events whose duplicates have conflicting payloads, which first-arrival deduplication hides."""
    tables = Tables(spark, folder)
    return payloads.find_payload_conflicts(tables.pages, tables.events)


def page_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each chunk for missing pages, unreadable pages and broken cursor links."""
    return page_chains.audit_page_chains(Tables(spark, folder).pages)


def feed_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report where chunks violate newest-first order and how many events stopping early would lose."""
    tables = Tables(spark, folder)
    return page_chains.audit_event_order(tables.pages, tables.runs)


def follow_cursor_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's pages in cursor order, with the reason the chain ends."""
    tables = Tables(spark, folder)
    return page_chains.walk_cursors(tables.pages, tables.runs)


def approx_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write an id sketch per feed and run, then estimate each feed's distinct event count from the sketches."""
    run_sketches = sketches.build_id_sketches(
        extract_delivered_events(Tables(spark, folder).pages)
    )
    return sketches.estimate_distinct_ids_per_feed(
        publish(run_sketches, new_scratch_folder(spark, "id-sketches"))
    )


def approx_stored_id_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Bloom filter of the stored ids and use it to identify delivered ids that are definitely new."""
    tables = Tables(spark, folder)
    store = tables.open_store(new_scratch_folder(spark, "id-filter"), EVENTS)
    event_table.save_id_filter(store)
    return event_table.with_maybe_stored(
        store, explode_events(parse_pages(tables.pages)).select("event_id").distinct()
    )
