"""Read and write a corpus as a single stream of token ids in compressed, checksummed blocks.

Each block (see `range_coder`) contains whole documents and can be decoded independently. Blocks are stored as
Parquet rows alongside their document ids and lengths. This lets Spark commit the files atomically on any file
system, and lets readers split them and locate a document without decoding. Files sorted by name, and blocks
within each file, are in ascending ``doc_id`` order.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from paged_events.llm import range_coder
from paged_events.llm.arrays import RaggedArray
from paged_events.llm.tasks import Columns, map_partitions

_BLOCK_SCHEMA = "part int, ids_before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<int>, block binary"
_DOCUMENTS_PER_BATCH = 256


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenize: Callable[[pa.Array], RaggedArray],
    eos_id: int,
    block_ids: int = 2 << 20,
) -> None:
    """Write each document's token ids, followed by ``eos_id``, to a new directory at ``path``.

    ``tokenize`` maps a batch of texts to token ids; see `library_tokens.make_library_tokenizer`. It runs after the
    sort, in the compression task, so that sampling range boundaries does not repeat tokenization. A block ends with
    the document that brings it to at least ``block_ids`` tokens. Null or empty text is written as just ``eos_id``.
    Null ``doc_id`` values sort first, and rows with duplicate ids are all written, ordered by text. Other columns
    are ignored. Texts are never truncated, and empty input produces files with no blocks.
    """
    partitioned = docs.select(col("doc_id").cast("bigint"), "text").repartitionByRange(
        "doc_id"
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text").withColumn(
        "part", spark_partition_id()
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_offset = 0
        tokenized = (
            batch.drop_columns("text").append_column(
                "ids", tokenize(batch["text"]).to_lists()
            )
            for batch in batches
        )
        for block in _split_into_blocks(tokenized, block_ids):
            ids = RaggedArray.of_lists(block["ids"].combine_chunks())
            stream = np.insert(ids.values, ids.offsets[1:], eos_id)
            doc_metadata = [block["doc_id"].to_pylist()], [(ids.lengths + 1).tolist()]
            yield [
                [block["part"][0].as_py()],
                [token_offset],
                [len(stream)],
                *doc_metadata,
                [range_coder.compress(stream)],
            ]
            token_offset += len(stream)

    blocks = map_partitions(sorted_docs, compress, _BLOCK_SCHEMA)
    options = {
        "parquet.enable.dictionary": False,
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    blocks.write.options(**options).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``ids`` (including the EOS id), global ``start`` offset and ``ids_crc32``.

    The CRC is computed over the ids as little-endian 32-bit integers. A block checksum mismatch fails the job.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    # One row per write task, regardless of corpus size.
    part_sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    part_starts = part_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("part_start"),
    )
    blocks_with_offsets = blocks.join(broadcast(part_starts), "part").select(
        (col("part_start") + col("ids_before")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
                ids = RaggedArray.of_lengths(
                    range_coder.decompress(block.as_py()).view("<i4"),
                    lengths.values.to_numpy(),
                )
                checksums = [zlib.crc32(ids[row]) for row in range(len(ids))]
                columns = (
                    doc_ids.values,
                    start.as_py() + ids.offsets[:-1],
                    ids.to_lists(),
                    checksums,
                )
                for batch_start in range(0, len(ids), _DOCUMENTS_PER_BATCH):
                    yield [
                        column[batch_start : batch_start + _DOCUMENTS_PER_BATCH]
                        for column in columns
                    ]

    return map_partitions(
        blocks_with_offsets,
        decompress,
        "doc_id bigint, start bigint, ids array<int>, ids_crc32 bigint",
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.Table]:
    buffer, remaining_capacity = [], block_ids
    for batch in batches:
        while batch.num_rows:
            cumulative_sizes = np.cumsum(
                batch["ids"].value_lengths().fill_null(0).to_numpy() + 1
            )
            count = min(
                np.searchsorted(cumulative_sizes, remaining_capacity) + 1,
                batch.num_rows,
            )
            buffer.append(batch.slice(0, count))
            batch = batch.slice(count)
            remaining_capacity = remaining_capacity - cumulative_sizes[count - 1]
            if remaining_capacity <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_capacity = [], block_ids
    if buffer:
        yield pa.Table.from_batches(buffer)
