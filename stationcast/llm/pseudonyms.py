"""Replace personal data (PII) across a corpus with consistent, unique surrogates.

A surrogate is a keyed function of the entity and an attempt number, so tasks generate the same
value without coordination. Spark checks each distinct entity's first candidate for collisions with
other candidates and real values. Only the few entities that need a retry are joined back to the
documents.
"""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationcast.llm.batches import with_kernel_columns, broadcast_model
from stationcast.llm.entities import GIVEN_NAMES, find_mentions
from stationcast.llm.frames import unpack_struct
from stationcast.llm.surrogates import SurrogateGenerator, format_surrogate
from stationcast.sources.scratch import materialize

MAX_ATTEMPTS = 64

_ENTITY_KEY = ("kind", "value")
_REPLACEMENT_SCHEMA = (
    "replaced array<struct<kind: string, start: long, end: long>>, rewritten string"
)


def pseudonymise(
    docs: DataFrame, secret_key: bytes, given_names: Mapping[str, str] = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in `text` and add `replaced` with each surrogate's kind and span in the new text.

    Detects e-mail, IP and MAC addresses; phone, card, social security and bank account numbers; and
    names. `given_names` maps each given name to detect to its gender. An entity gets the same
    surrogate across spellings and documents, and no two entities share one. Given names are
    permuted among themselves; no other surrogate equals a real value in `docs`. Keep `secret_key`
    private, since anyone who has it can verify guesses of the original values.

    Texts without PII, including null and empty ones, are unchanged. Texts are processed in full,
    including rows with null or duplicate IDs. Empty input returns no rows. Raises an error if a
    format runs out of available surrogates.
    """
    model_bc = broadcast_model(
        docs.sparkSession,
        (dict(given_names), SurrogateGenerator(secret_key, given_names)),
    )
    # IDs may be null or duplicated and texts may repeat, so hash both to avoid skew.
    join_key = xxhash64("doc_id", "text").alias("mark")
    keyed_docs = docs.select(join_key, "text", struct("*").alias("row"))
    doc_entities = materialize(
        _entities_by_document(keyed_docs.drop("row"), model_bc), "entities"
    )
    attempts = _resolve_collisions(doc_entities.groupBy(*_ENTITY_KEY).count(), model_bc)
    doc_retries = (
        doc_entities.join(attempts, list(_ENTITY_KEY))
        .groupBy("mark")
        .agg(collect_set(struct(*_ENTITY_KEY, "attempt")).alias("retries"))
    )
    # Materialize so Spark knows the size and can broadcast a small table instead of shuffling texts.
    keyed_docs = keyed_docs.join(
        materialize(doc_retries, "retried-entities"), "mark", "left"
    )

    def rewrite_batch(texts: pa.Array, retries: pa.Array) -> dict:
        pairs = zip(texts.to_pylist(), retries.to_pylist())
        rewritten, spans = zip(*(_rewrite(*pair, *model_bc.value) for pair in pairs))
        return {"rewritten": rewritten, "replaced": spans}

    rewritten_docs = with_kernel_columns(
        keyed_docs, rewrite_batch, _REPLACEMENT_SCHEMA, col("retries")
    )
    updated_row = col("row").withField("text", coalesce("rewritten", "text"))
    return unpack_struct(
        rewritten_docs.withColumn("row", updated_row), "row", ["replaced"]
    )


def _entities_by_document(docs: DataFrame, model_bc: Broadcast) -> DataFrame:
    def detect_entities(texts: pa.Array) -> dict:
        mentions_per_doc = (
            find_mentions(text, model_bc.value[0]) for text in texts.to_pylist()
        )
        return {
            "entities": [
                sorted({(m.kind, m.value) for m in mentions})
                for mentions in mentions_per_doc
            ]
        }

    detected = with_kernel_columns(
        docs, detect_entities, "entities array<struct<kind: string, value: string>>"
    )
    return detected.select("mark", inline("entities"))


def _resolve_collisions(entities: DataFrame, model_bc: Broadcast) -> DataFrame:
    """Return the successful `attempt` number for each entity whose first candidate collides.

    A candidate is rejected if it equals a real value or is already assigned. If several entities
    get the same candidate, the one in the most documents keeps it, with ties broken by the smallest
    value.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (kinds, values, attempts))
        return pa.array(map(model_bc.value[1].propose, *columns), pa.string())

    surrogate_key = ["kind", "surrogate"]
    real_values = entities.filter(col("kind") != "given_name")
    reserved = [real_values.select("kind", col("value").alias("surrogate"))]
    pending, assignments = entities, []
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", generate_candidates(*_ENTITY_KEY, lit(attempt))
        )
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            reserved,
            candidates,
        )
        sort_key = struct((-col("count")).alias("fewer"), "value", "count")
        # Surrogates are pseudo-random, so collisions are rare and the collected lists stay small.
        grouped = combined.groupBy(*surrogate_key).agg(
            bool_and(col("value").isNotNull()).alias("free"),
            sort_array(collect_list(when(col("value").isNotNull(), sort_key))).alias(
                "rivals"
            ),
        )
        ranked = grouped.select(
            *surrogate_key, "free", posexplode("rivals").alias("place", "rival")
        )
        is_accepted = (col("free") & (col("place") == 0)).alias("won")
        ranked = materialize(
            ranked.select(*surrogate_key, "rival.value", "rival.count", is_accepted),
            "claims",
        )

        accepted = ranked.filter("won")
        reserved.append(accepted.select(*surrogate_key))
        assignments.append(accepted.select(*_ENTITY_KEY, lit(attempt).alias("attempt")))
        pending = ranked.filter(~col("won")).select(*_ENTITY_KEY, "count")
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments).filter(col("attempt") > 0)
    raise RuntimeError(
        f"Some entities found no free stand-in in {MAX_ATTEMPTS} attempts"
    )


def _rewrite(
    text: str,
    retries: list[dict] | None,
    given_names: Mapping[str, str],
    generator: SurrogateGenerator,
) -> tuple[str | None, list[tuple]]:
    """Return the pseudonymised text (None if nothing was replaced) and the surrogate spans."""
    attempts = {
        (retry["kind"], retry["value"]): retry["attempt"] for retry in retries or ()
    }
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, value in find_mentions(text, given_names):
        surrogate = generator.propose(kind, value, attempts.get((kind, value), 0))
        replacement = format_surrogate(kind, text[start:end], surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]) if spans else None, spans
