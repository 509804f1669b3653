"""Pseudonymize PII and credentials with surrogates that are consistent across a corpus.

All mentions of an entity map to the same surrogate, regardless of formatting. Distinct entities get distinct
surrogates, and no surrogate equals a real value in the corpus. Surrogates are derived from a key (see
`surrogates`), so a lookup is only needed for the few entities whose first surrogate collided.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, lit, row_number, struct

from paged_events.llm.entities import GIVEN_NAMES, PiiDetector, Mention
from paged_events.llm.surrogates import SurrogateGenerator, format_surrogate
from paged_events.llm.tasks import (
    Columns,
    ScratchSpace,
    join_results,
    map_batches,
    replace_columns,
)

_ENTITY_KEY = ["kind", "identity"]
_ATTEMPTS_COLUMN = "_surrogate_attempts"


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` and add ``surrogates``, with each replacement's kind and code point span in the new text.

    Keep ``key`` secret: anyone who has it can verify guesses of the original values. Texts without mentions, including
    null and empty ones, are unchanged. Each input row produces one output row, even with a null or duplicate
    ``doc_id``. Other columns are preserved, but an existing ``surrogates`` column is overwritten. Raw PII is stored in
    the shared scratch folder while this call runs. Texts are processed in full regardless of length, and empty input
    produces an empty result.
    """
    detector = PiiDetector(given_names)
    generator = SurrogateGenerator(key, given_names)

    def extract_mentions(batch: pa.RecordBatch) -> Columns:
        records = sorted(
            {
                (row, *mention[2:])
                for row, _, doc_mentions in _detect_mentions(batch["text"], detector)
                for mention in doc_mentions
            }
        )
        rows, kinds, identities = ([record[i] for record in records] for i in range(3))
        return [batch["doc_id"].take(pa.array(rows, pa.int64())), kinds, identities]

    def pseudonymize(column: pa.Array, retries: pa.Array) -> Columns:
        texts = column.to_pylist()
        spans = [[]] * len(column)
        for row, text, doc_mentions in _detect_mentions(column, detector):
            attempts = {
                retry["tag"]: retry["attempt"] for retry in retries[row].as_py() or ()
            }
            texts[row], spans[row] = _replace_mentions(
                text, doc_mentions, generator, attempts
            )
        return [texts, spans]

    with ScratchSpace() as scratch:
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        mentions = scratch.table(
            map_batches(
                texts, extract_mentions, "doc_id bigint, kind string, identity string"
            )
        )
        entities = scratch.table(
            mentions.where(col("kind") != "given_name").select(*_ENTITY_KEY).distinct()
        )
        retried = mentions.join(
            _resolve_surrogate_collisions(entities, generator, scratch), _ENTITY_KEY
        )
        attempts = collect_set(struct("tag", "attempt")).alias(_ATTEMPTS_COLUMN)
        retries = scratch.result(retried.groupBy("doc_id").agg(attempts))
    schema = (
        "text string, surrogates array<struct<kind: string, start: int, stop: int>>"
    )
    return replace_columns(
        join_results(docs, retries, "left"),
        ["text", _ATTEMPTS_COLUMN],
        pseudonymize,
        schema,
    )


def _resolve_surrogate_collisions(
    entities: DataFrame, generator: SurrogateGenerator, scratch: ScratchSpace
) -> DataFrame:
    """Return the entities whose first surrogate collided, each with its ``tag`` and the ``attempt`` that succeeded.

    If several entities generate the same unused surrogate in one attempt, it is assigned to the smallest identity
    and the others retry.
    """

    def generate_candidates(batch: pa.RecordBatch) -> Columns:
        *entities, attempts = batch.to_pydict().values()
        tags = map(generator.tag, *entities)
        candidates = map(generator.identity, *entities, attempts)
        return [*batch.columns, list(tags), list(candidates)]

    reserved = entities.select("kind", col("identity").alias("surrogate"))
    pending = entities
    retried = entities.withColumns({"attempt": lit(0), "tag": lit("")}).limit(0)
    is_first = (
        row_number().over(Window.partitionBy("kind", "surrogate").orderBy("identity"))
        == 1
    )
    for attempt in count():
        with_attempt = pending.select(*_ENTITY_KEY, lit(attempt).alias("attempt"))
        candidates = map_batches(
            with_attempt,
            generate_candidates,
            "kind string, identity string, attempt int, tag string, surrogate string",
        )
        joined = candidates.join(
            reserved.withColumn("is_taken", lit(True)), ["kind", "surrogate"], "left"
        )
        flagged = scratch.table(
            joined.withColumn("keeps", col("is_taken").isNull() & is_first)
        )
        assigned = flagged.where("keeps")
        pending = flagged.where(~col("keeps"))
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        retried = retried.union(
            assigned.where(col("attempt") > 0).select(*retried.columns)
        )
        if pending.isEmpty():
            return retried


def _detect_mentions(
    texts: pa.Array, detector: PiiDetector
) -> Iterator[tuple[int, str, list[Mention]]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, detector.hint)
    ).to_pylist():
        text = texts[row].as_py()
        yield row, text, detector.mentions(text)


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    generator: SurrogateGenerator,
    attempts: dict[str, int],
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    position = 0
    offset_delta = 0
    for start, stop, kind, identity in mentions:
        surrogate = generator.identity(
            kind, identity, attempts.get(generator.tag(kind, identity), 0)
        )
        replacement = format_surrogate(kind, surrogate, text[start:stop])
        parts += [text[position:start], replacement]
        spans.append(
            (kind, start + offset_delta, start + offset_delta + len(replacement))
        )
        position = stop
        offset_delta = offset_delta + len(replacement) - (stop - start)
    return "".join([*parts, text[position:]]), spans
