"""Format conversations as training text with a loss mask, using the round-trip validation in `chat_grammar`."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, isnotnull, isnull, lit, when

from paged_events.llm.chat_grammar import ChatTemplate, Turn, unescape
from paged_events.llm.tasks import Columns, join_results, map_partitions
from paged_events.storage.scratch import materialize_as_table

_POSITION_SCHEMA = "conv_id bigint, first_turn bigint, part int"
_RENDERED_SCHEMA = "text string, loss_mask array<struct<start: int, stop: int>>"
_DIGEST_SCHEMA = "struct<n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint>"
_ROWS_PER_BATCH = 256


def format_conversations(
    turns: DataFrame, template: ChatTemplate, max_turns_per_row: int = 1024
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows into a ``text`` and ``loss_mask`` per conversation.

    A conversation longer than ``max_turns_per_row`` is split across tasks and returned as multiple rows with
    ``is_whole`` set to false. Concatenate their texts in ``first_turn``, ``part`` order to reconstruct it.

    A null text or role is treated as empty. Rows with a null ``conv_id`` form one conversation. Null turns sort first,
    ties are broken by role and text, and duplicate rows are kept as separate turns. Other columns are ignored. Texts
    are loaded in full regardless of length, and empty input returns no rows.
    """

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, _, is_whole), bucket_rows in groupby(rows, itemgetter(0, 1, 2)):
            for part, chunk in enumerate(batched(bucket_rows, max_turns_per_row)):
                yield conv_id, chunk[0][3], part, *template.render(
                    Turn(role, text) for *_, role, text in chunk
                ), is_whole

    normalized = turns.select(
        *(col(name).cast("bigint") for name in ("conv_id", "turn")),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    long_conversations = materialize_as_table(
        normalized.groupBy("conv_id").count().where(col("count") > max_turns_per_row)
    )
    turn_bucket = when(
        isnotnull("count"), floor(col("turn") / max_turns_per_row)
    ).alias("stretch")
    bucketed = join_results(normalized, long_conversations, "left", "conv_id").select(
        "conv_id",
        turn_bucket,
        isnull("count").alias("is_whole"),
        "turn",
        "role",
        "text",
    )
    sorted_turns = bucketed.repartition("conv_id", "stretch").sortWithinPartitions(
        *bucketed.columns
    )
    return _map_rows(
        sorted_turns,
        render_partition,
        f"{_POSITION_SCHEMA}, {_RENDERED_SCHEMA}, is_whole boolean",
    )


def conversation_digests(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse formatted conversations and return counts and digests for reconciling each one with its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss mask. Single-row conversations are hashed before the shuffle. Hashing is
    sequential, so all rows of a split conversation must stream through one task.
    """

    def compute_digest(parts: Iterable[tuple[str, list[dict]]]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        turn_count = 0
        loss_chars = 0
        formatted_chars = 0
        for text, mask in parts:
            turns = template.parse(text)
            loss_text = "".join(
                unescape(text[span["start"] : span["stop"]]) for span in mask
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            turn_count += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        return (
            turn_count,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def hash_unsplit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *position, text, mask, is_whole in rows:
            yield (
                (*position, None, None, compute_digest([(text, mask)]))
                if is_whole
                else (*position, text, mask, None)
            )

    def finalize_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, digest), parts in groupby(rows, itemgetter(0, -1)):
            yield conv_id, (
                tuple(digest.values())
                if digest
                else compute_digest((text, mask) for *_, text, mask, _ in parts)
            )

    projected = formatted.select(
        "conv_id", "first_turn", "part", "text", "loss_mask", "is_whole"
    )
    partially_hashed = _map_rows(
        projected,
        hash_unsplit,
        f"{_POSITION_SCHEMA}, {_RENDERED_SCHEMA}, digest {_DIGEST_SCHEMA}",
    )
    sorted_parts = partially_hashed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn", "part"
    )
    return _map_rows(
        sorted_parts, finalize_digests, f"conv_id bigint, digest {_DIGEST_SCHEMA}"
    ).select("conv_id", "digest.*")


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    return map_partitions(
        df, lambda batches: _as_batches(func(_as_rows(batches))), schema
    )


def _as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _as_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    for batch in batched(rows, _ROWS_PER_BATCH):
        yield [list(column) for column in zip(*batch, strict=True)]
