"""Read events from landed pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paged_events.operators.clipping import evaluate_pages, explode_kept_events
from paged_events.operators.keyed import deduplicate_by_key
from paged_events.operators.page_table import (
    ROW_NO,
    build_page_rows,
    prune_to_runs,
    prefilter_pages,
    with_payloads,
)
from paged_events.plans.chunks import plan_chunks
from paged_events.schemas import CHUNK_KEY, PAGES
from paged_events.storage.scratch import materialize_as_table


def read_events(
    pages: DataFrame,
    runs: DataFrame,
    *,
    since: int | None = None,
    until: int | None = None
) -> DataFrame:
    """Return the retained events of planned chunks where ``since <= timestamp_ms < until``, with their payloads.

    The time range is applied to the chunk bounds first, so the scan skips the pages of non-overlapping chunks.
    """
    chunks = plan_chunks(runs).drop("start_token")
    in_range = lit(True)
    if since is not None:
        chunks = chunks.where(col("end_ms") > since)
        in_range = in_range & (col("timestamp_ms") >= since)
    if until is not None:
        chunks = chunks.where(col("start_ms") < until)
        in_range = in_range & (col("timestamp_ms") < until)
    chunks = materialize_as_table(chunks)
    page_rows = materialize_as_table(
        build_page_rows(
            prefilter_pages(prune_to_runs(pages, chunks), chunks, CHUNK_KEY)
        )
    )
    evaluated_pages = evaluate_pages(
        deduplicate_by_key(page_rows, PAGES).join(chunks, list(CHUNK_KEY))
    )
    return with_payloads(
        explode_kept_events(evaluated_pages, ROW_NO).where(in_range), page_rows
    )
