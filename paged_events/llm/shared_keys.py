"""Find the keys that occur in more than one document, when there are hundreds of keys per document.

One row per key would make the shuffle several times larger than the corpus. Instead, each batch emits one row of
arrays per hash bucket, and the buckets are sorted in NumPy. Only 32 bits of each key are shuffled, since the bucket
id encodes additional bits. Colliding keys are reported as shared, so callers must treat the results as candidates.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paged_events.llm.arrays import RaggedArray, mix64, run_starts, runs
from paged_events.llm.tasks import Columns, map_batches
from paged_events.session import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 4
_KNOWN_SHARED = 0


def find_shared_entries(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Columns],
    payload_schema: str,
) -> DataFrame:
    """Return the ``doc_id`` and payload of every entry whose key occurs in another document, plus a few false positives.

    ``extract_entries`` returns NumPy arrays for a batch: 64-bit keys, document ids and the ``payload_schema`` columns.
    However frequent a key shared within a batch is, the batch sends at most two of its entries to the key's bucket.
    """
    num_buckets = np.uint64(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    )
    output_schema = StructType.fromDDL(f"doc_id bigint, {payload_schema}")

    def bucket_entries(batch: pa.RecordBatch) -> Columns:
        keys, doc_ids, *payload = extract_entries(batch)
        keys = mix64(keys)
        is_shared, is_representative = _mark_shared_keys(keys, doc_ids)
        is_resolved = is_shared & ~is_representative
        short_keys = np.where(is_resolved, _KNOWN_SHARED, keys.astype(np.int32))
        keys[is_resolved] = mix64(doc_ids[is_resolved])
        bucket_ids = ((keys >> np.uint64(32)) * num_buckets >> np.uint64(32)).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts, lengths = runs(bucket_ids[order])
        packed = (
            RaggedArray.of_lengths(column[order], lengths).to_lists()
            for column in (short_keys, doc_ids, *payload)
        )
        return [bucket_ids[order[starts]].astype(np.int32), *packed]

    def filter_shared(bucket: pa.Table) -> pa.Table:
        keys, *columns = (
            bucket[name].combine_chunks().flatten().to_numpy()
            for name in ["key", *output_schema.names]
        )
        is_shared = _mark_shared_keys(keys, columns[0])[0] | (keys == _KNOWN_SHARED)
        return pa.table(
            [column[is_shared] for column in columns], names=output_schema.names
        )

    array_fields = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in output_schema
    )
    return (
        map_batches(docs, bucket_entries, f"bucket int, key array<int>, {array_fields}")
        .groupBy("bucket")
        .applyInArrow(filter_shared, output_schema)
    )


def _mark_shared_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the entries whose key occurs in multiple documents, and two representatives per such key from different documents."""
    order = np.argsort(keys)
    starts, lengths = runs(keys[order])
    run_ids = np.repeat(np.arange(len(starts)), lengths)
    sorted_doc_ids = doc_ids[order]
    other_doc_rows = np.flatnonzero(
        sorted_doc_ids != np.repeat(sorted_doc_ids[starts], lengths)
    )
    other_doc_rows = other_doc_rows[run_starts(run_ids[other_doc_rows])]
    is_shared_run = np.zeros(len(starts), bool)
    is_shared_run[run_ids[other_doc_rows]] = True
    is_shared, is_representative = np.zeros((2, len(keys)), bool)
    is_shared[order[is_shared_run[run_ids]]] = True
    is_representative[order[other_doc_rows]] = is_representative[
        order[starts[is_shared_run]]
    ] = True
    return is_shared, is_representative
