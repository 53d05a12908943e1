"""Format conversations for training, with loss masks aligned by token offsets.

Each conversation is rendered in full and tokenized once, so its tokens match what the model sees at inference time.
The character spans of the assistant messages are then intersected with the token spans by binary search. Template
markers are special tokens, so no token crosses the boundary between a message and a marker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motefield.llm.arrays import sizes_to_offsets
from motefield.llm.encoders import Encoder, load_encoder
from motefield.llm.frames import to_utf8
from motefield.operators.ordered import OrderedGroups, group_sum, running_sum
from motefield.session import get_shuffle_partitions
from motefield.shipping import runs_on_executors

_FORMATTED_SCHEMA = "formatted string, input_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
_BYTES_PER_TURN = 32
_PARTS_PER_BATCH = 32


@runs_on_executors
@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Markers and ``reserved`` strings inside a role or text are escaped by inserting a backslash after their first
    character, in addition to any backslashes already there. Nothing else changes, and escaping is always reversible.
    ``learn_end`` includes the end marker of each ``learned_role`` turn in the loss mask.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    learned_role: str = "assistant"
    learn_end: bool = False

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no opening character inside"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The turn and role delimiters."""
        return self.turn_start, self.role_end, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        """The markers and reserved strings, none of which appear in escaped text."""
        return *self.markers, *self.reserved

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern, re.Pattern]:
        def build_regex(backslashes: str) -> str:
            return "|".join(
                f"{re.escape(token[0])}(?={backslashes}{re.escape(token[1:])})"
                for token in self.controls
            )

        turn_regex = "{}(.*?){}(.*?){}".format(*map(re.escape, self.markers))
        return (
            re.compile(build_regex(r"\\*")),
            re.compile("({})\\\\".format(build_regex(r"\\+"))),
            re.compile(turn_regex, re.DOTALL),
        )

    def escape(self, text: str) -> str:
        """Escape every control string in the text."""
        return self._patterns[0].sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._patterns[1].sub(r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted conversation and the sorted, non-empty character spans that contribute to the loss."""
        rendered_turns, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.role_end
            body = self.escape(text)
            loss_length = len(body) + len(self.turn_end) * self.learn_end
            if role == self.learned_role and loss_length:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + loss_length)
                )
            rendered_turns.append(header + body + self.turn_end)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), loss_spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a string produced by :meth:`render` back into ``(role, text)`` pairs."""
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in self._patterns[2].findall(formatted)
        ]


def overlap_mask(
    starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any of the sorted, disjoint character spans."""
    span_starts, span_ends = np.array(spans, np.int64).reshape(-1, 2).T
    return np.searchsorted(span_ends, starts, side="right") < np.searchsorted(
        span_starts, ends, side="left"
    )


def masked_texts(
    formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray
) -> list[str]:
    """Return the text of each contiguous run of tokens selected by the mask, without unescaping it."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return [
        formatted[starts[start] : ends[stop - 1]]
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    part_bytes: int = 1 << 18,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its ``input_ids``, their character offsets ``token_starts``
    and ``token_ends``, and the ``loss_mask``. Each conversation produces one row unless it exceeds roughly
    ``part_bytes``, in which case it is split at turn boundaries into parts with ascending numbers. Splitting does not
    change the tokens. ``whole`` is true if the row is the only part of its conversation.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. ``tokenizer_path`` points to a
    ``.tiktoken`` rank file or a ``tokenizers`` library file on the machine that submits the job, and defaults to a
    file in ``TOKENIZER_DIR``.
    """
    encoder = load_encoder(tokenizer_path, template.markers)
    if unreserved_tokens := encoder.special_tokens() - set(template.controls):
        raise ValueError(
            f"the template must reserve the tokenizer's special tokens {sorted(unreserved_tokens)}"
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                yield _encode_parts(
                    batch.slice(start, _PARTS_PER_BATCH), template, encoder
                )

    sort_columns = ["unnumbered", "turn", "role", "text"]
    normalized_df = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        to_utf8("role").alias("role"),
        to_utf8("text").alias("text"),
    )
    turn_bytes = F.length("role") + F.length("text") + _BYTES_PER_TURN
    conversations = OrderedGroups(
        normalized_df.drop("role", "text"), ["conv_id"], sort_columns
    )
    if not conversations.hot:
        # Tokenization is expensive per byte, so set the partition count explicitly instead of sizing tasks by bytes.
        normalized_df = normalized_df.repartition(
            get_shuffle_partitions(turns.sparkSession), "conv_id"
        )
    parts_df = (
        conversations.annotate(
            normalized_df, so_far=running_sum(turn_bytes), total=group_sum(turn_bytes)
        )
        .groupBy(
            "conv_id",
            F.floor((F.col("so_far") - turn_bytes) / part_bytes).alias("part"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("turns"),
            (F.sum(turn_bytes) == F.max("total")).alias("whole"),
        )
        .select("conv_id", "part", "whole", "turns.role", "turns.text")
    )
    return parts_df.mapInArrow(
        encode_batches,
        f"conv_id {dict(turns.dtypes)['conv_id']}, part long, whole boolean, {_FORMATTED_SCHEMA}",
    )


def _encode_parts(
    batch: pa.RecordBatch, template: ChatTemplate, encoder: Encoder
) -> pa.RecordBatch:
    texts, encodings = [], []
    for roles, messages in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
        turns = (
            (role.decode(errors="replace"), text.decode(errors="replace"))
            for role, text in zip(roles, messages)
        )
        formatted, loss_spans = template.render(turns)
        ids, starts, ends = encoder.encode(formatted)
        texts.append(formatted)
        encodings.append((ids, starts, ends, overlap_mask(starts, ends, loss_spans)))
    offsets = sizes_to_offsets([len(ids) for ids, *_ in encodings])
    list_columns = [
        pa.ListArray.from_arrays(offsets, np.concatenate(column))
        for column in zip(*encodings)
    ]
    names = [
        "conv_id",
        "part",
        "whole",
        "formatted",
        "input_ids",
        "token_starts",
        "token_ends",
        "loss_mask",
    ]
    return pa.record_batch(
        [
            batch["conv_id"],
            batch["part"],
            batch["whole"],
            pa.array(texts),
            *list_columns,
        ],
        names,
    )
