"""Parse and checksum formatted conversations to verify that they round-trip and that their loss masks are correct."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motefield.llm.arrays import each_value
from motefield.llm.chat import ChatTemplate, masked_texts
from motefield.shipping import runs_on_executors

_PARSED_SCHEMA = "n_turns long, turns string, learned string, formatted_chars long"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 256


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one row of digests per conversation, using only the formatted text, token offsets and loss mask.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a newline after each role and text.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters selected by the mask. Single-part conversations are
    hashed map-side, so their text is not shuffled. Hashing is sequential, so a single task streams the parts of a
    longer conversation in order, holding one batch in memory at a time.
    """
    key_ddl = f"conv_id {dict(formatted_df.dtypes)['conv_id']}"

    def parse_parts(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, part, is_single_part, text, *token_arrays in rows:
            turns = template.parse(text)
            content = {
                "n_turns": len(turns),
                "turns": "".join(f"{role}\n{message}\n" for role, message in turns),
                "learned": "".join(
                    map(template.unescape, masked_texts(text, *token_arrays))
                ),
                "formatted_chars": len(text),
            }
            yield (
                (conv_id, part, _compute_digests([content]), None)
                if is_single_part
                else (conv_id, part, None, content)
            )

    input_df = formatted_df.select(
        "conv_id",
        "part",
        "whole",
        "formatted",
        "token_starts",
        "token_ends",
        "loss_mask",
    )
    parts_df = _map_rows(
        input_df,
        parse_parts,
        f"{key_ddl}, part long, digests struct<{_DIGEST_SCHEMA}>, content struct<{_PARSED_SCHEMA}>",
    )
    sorted_df = (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    return _map_rows(
        sorted_df, _merge_parts, f"{key_ddl}, digests struct<{_DIGEST_SCHEMA}>"
    ).select("conv_id", "digests.*")


def _map_rows(df: DataFrame, partition_func, schema: str) -> DataFrame:
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = partition_func(
            row for batch in batches for row in zip(*map(_iter_values, batch.columns))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, struct_type))

    return df.mapInArrow(map_batches, schema)


@runs_on_executors
def _iter_values(column: pa.Array) -> Iterator:
    if pa.types.is_list(column.type):
        return (entry.values.to_numpy(zero_copy_only=False) for entry in column)
    return each_value(column)


def _merge_parts(parts: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, digests), group in groupby(parts, itemgetter(0, 1)):
        yield conv_id, digests or _compute_digests(content for _, _, content in group)


def _compute_digests(contents: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for content in contents:
        turns_hash.update(content["turns"].encode())
        loss_hash.update(content["learned"].encode())
        n_turns += content["n_turns"]
        loss_chars += len(content["learned"])
        formatted_chars += content["formatted_chars"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
