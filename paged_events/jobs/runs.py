"""Service entry point: execute every configured run and report its outcome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, every, isnotnull, isnull, when

from paged_events.functions.expressions import coalesce_zero
from paged_events.jobs.exports import export_ids_by_feed, publish
from paged_events.jobs.ingest import resume_runs
from paged_events.operators.keyed import join_summary
from paged_events.plans.settings import EXPLORE, resolve_settings
from paged_events.reports.responses import summarize_probes
from paged_events.schemas import CHECKPOINTS, COMPLETED, EVENTS
from paged_events.storage.scratch import materialize
from paged_events.storage.store import Store

PROBE_REPORT_FOLDER = "probe_report"
EVENT_IDS_FOLDER = "event_ids"


def start_runs(
    store: Store, runs: DataFrame, pages: DataFrame, probes: DataFrame, output_path: str
) -> DataFrame:
    """Validate, dispatch and finalize all ``runs``. Invalid settings in one run never block another.

    Ingest runs are resumed into ``store``. Probe reports for explore runs are written under ``output_path``,
    as are ID exports for feeds that have a complete run with ``auto_submit`` set. Return each run's
    ``outcome`` (rejected, explored, complete or incomplete) and its counts of ``probes``,
    ``inserted`` events and ``exported`` IDs.
    """
    settings = resolve_settings(runs)
    explore_runs = settings.where(
        isnull("error") & (col("run_mode") == EXPLORE)
    ).select("run_id")
    report = publish(
        summarize_probes(probes.join(explore_runs, "run_id")),
        f"{output_path}/{PROBE_REPORT_FOLDER}",
    )
    inserted = resume_runs(store, pages, runs)

    run_completion = (
        store.read(CHECKPOINTS)
        .groupBy("run_id")
        .agg(every(col("status") == COMPLETED).alias("finished"))
    )
    outcome = (
        when(isnotnull("error"), "rejected")
        .when(col("run_mode") == EXPLORE, "explored")
        .when(col("finished"), "complete")
        .otherwise("incomplete")
    )
    should_export = (outcome == "complete") & col("auto_submit")
    outcomes = materialize(
        settings.join(run_completion, "run_id", "left").select(
            "run_id",
            "feed_id",
            outcome.alias("outcome"),
            should_export.alias("exports"),
        )
    )

    feeds = outcomes.where("exports").select("feed_id").distinct()
    events_to_export = join_summary(store.read(EVENTS), feeds, ["feed_id"], "left_semi")
    if not outcomes.where("exports").isEmpty():
        export_ids_by_feed(events_to_export, f"{output_path}/{EVENT_IDS_FOLDER}")
    export_counts = events_to_export.groupBy("feed_id").agg(
        count("*").alias("exported")
    )
    return (
        join_summary(outcomes, export_counts, ["feed_id"], "left")
        .join(
            report.groupBy("run_id").agg(count("*").alias("probes")), "run_id", "left"
        )
        .join(
            inserted.groupBy("run_id").agg(count("*").alias("inserted")),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            "outcome",
            when(col("outcome") == "explored", coalesce_zero("probes")).alias("probes"),
            when(
                col("outcome").isin("complete", "incomplete"), coalesce_zero("inserted")
            ).alias("inserted"),
            when(col("exports"), coalesce_zero("exported")).alias("exported"),
        )
    )
