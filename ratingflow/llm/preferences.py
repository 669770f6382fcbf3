"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of each form
its completion, with a loss mask that is 1 on assistant tokens. Turns are rendered as ChatML::

    <|im_start|>role
    text<|im_end|>
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.batches import to_list_array
from ratingflow.llm.bpe import Encoder, broadcast_tokenizer
from ratingflow.llm.corpus import partition_count
from ratingflow.session import map_batches, materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT = "assistant"
_SECTIONS = ("prompt", "chosen", "rejected")
_ROWS_PER_BATCH = 256


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_file: str,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build one example per ``conv_id`` from two tables of turns (conv_id, turn, role, text), aligned by turn number.

    Returns ``conv_id``, ``part``, ``status`` and ``n_prompt_turns``; the texts ``prompt``, ``chosen`` and
    ``rejected``; their ``*_ids``; and ``chosen_mask`` and ``rejected_mask``. The prompt followed by a completion
    is the full conversation, both as text and as token ids. Turn markers inside a text are encoded as plain text.
    To bound task size, conversations are split into one row per ``turns_per_part`` turn numbers. Concatenate
    each column in ``part`` order to reassemble them.

    ``status`` is the first of these that applies: ``ambiguous``, if a turn has a null number (it is dropped) or
    conflicting rows (the minimum is kept); ``identical``; ``no_answer``, if a completion has no assistant turn,
    e.g. when one side is missing; and ``ok``. Identical rows are deduplicated, a null text becomes empty, and a
    null role becomes ``unknown``. Rows with a null conv_id are dropped, and other columns are ignored.
    """
    spark = chosen.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_file)
    turns = materialize(_align_turns(chosen, rejected), columnar=True)
    parts = turns.join(
        materialize(_find_divergence_turns(turns)), "conv_id"
    ).selectExpr(
        "conv_id",
        f"coalesce((turn - first_turn) DIV {turns_per_part}, 0) AS part",
        "status",
        "turn",
        "turn < fork OR fork IS NULL AS is_shared",
        "chosen",
        "if(turn >= fork, rejected, NULL) AS rejected",
    )

    def collect_turns_sql(side: str, condition: str) -> str:
        turn_sql = f"if({condition} AND turn IS NOT NULL AND {side} IS NOT NULL, struct(turn, {side}.*), NULL)"
        return f"sort_array(collect_list({turn_sql}))"

    repartitioned = parts.repartition(partition_count(spark), "conv_id", "part")
    examples = repartitioned.groupBy("conv_id", "part", "status").agg(
        F.expr("count_if(is_shared AND turn IS NOT NULL) AS n_prompt_turns"),
        F.expr(f"{collect_turns_sql('chosen', 'is_shared')} AS prompt"),
        F.expr(f"{collect_turns_sql('chosen', 'NOT is_shared')} AS chosen"),
        F.expr(f"{collect_turns_sql('rejected', 'NOT is_shared')} AS rejected"),
    )

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _load_chat_template(definition.value)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield template.render_rows(batch[start : start + _ROWS_PER_BATCH])

    completion_fields = (
        f"{side} string, {side}_ids array<int>, {side}_mask array<tinyint>"
        for side in _SECTIONS[1:]
    )
    schema = [
        examples.drop(*_SECTIONS).schema.toDDL(),
        "prompt string, prompt_ids array<int>",
        *completion_fields,
    ]
    return map_batches(examples, render_batches, ", ".join(schema))


class ChatTemplate:
    """Renders turns as ChatML. Turn markers missing from the tokenizer are appended to its vocabulary."""

    def __init__(self, definition: str):
        self._encode = Encoder(definition)
        tokenizer = self._encode.tokenizer
        tokenizer.add_special_tokens([TURN_START, TURN_END])
        tokenizer.encode_special_tokens = True
        self._start, self._end = (
            np.int32([tokenizer.token_to_id(marker)])
            for marker in (TURN_START, TURN_END)
        )
        self._encode_line = lru_cache(maxsize=64)(
            lambda line: self._encode(f"{line}\n")
        )

    def render(self, turns: list[dict]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the text, token ids and loss mask.

        Segments are encoded separately so that no token crosses a mask boundary.
        """
        segments, loss_flags = [np.int32([])], [0]
        for turn in turns:
            is_assistant = turn["role"] == ASSISTANT
            header = self._encode_line(turn["role"])
            body = self._encode(turn["text"])
            segments += self._start, header, body, self._end, self._encode_line("")
            loss_flags += 0, 0, is_assistant, is_assistant, 0
        text = "".join(
            f"{TURN_START}{turn['role']}\n{turn['text']}{TURN_END}\n" for turn in turns
        )
        return (
            text,
            np.concatenate(segments),
            np.repeat(np.int8(loss_flags), [len(segment) for segment in segments]),
        )

    def render_rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {
            name: batch[name] for name in batch.column_names if name not in _SECTIONS
        }
        for section in _SECTIONS:
            texts, ids, masks = zip(*map(self.render, batch[section].to_pylist()))
            lengths = np.array([len(row) for row in ids])
            columns[section] = pa.array(texts, pa.string())
            columns[f"{section}_ids"] = to_list_array(lengths, np.concatenate(ids))
            if section != "prompt":
                columns[f"{section}_mask"] = to_list_array(
                    lengths, np.concatenate(masks)
                )
        return pa.record_batch(columns)


@lru_cache(maxsize=1)
def _load_chat_template(definition: str) -> ChatTemplate:
    return ChatTemplate(definition)


def _align_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return one row per conversation and turn number, with the chosen and rejected messages."""
    message_sql = "struct(make_valid_utf8(coalesce(role, 'unknown')) AS role, make_valid_utf8(coalesce(text, '')) AS text)"
    chosen_turns, rejected_turns = (
        df.dropna(subset="conv_id").selectExpr(
            "conv_id",
            "bigint(turn)",
            f"{message_sql} AS said",
            f"{is_chosen} AS is_chosen",
        )
        for df, is_chosen in ((chosen, True), (rejected, False))
    )

    def has_conflict_sql(condition: str) -> str:
        return f"min(xxhash64(said)) FILTER (WHERE {condition}) != max(xxhash64(said)) FILTER (WHERE {condition})"

    by_turn = chosen_turns.union(rejected_turns).groupBy("conv_id", "turn")
    return by_turn.agg(
        F.expr("min(said) FILTER (WHERE is_chosen) AS chosen"),
        F.expr("min(said) FILTER (WHERE NOT is_chosen) AS rejected"),
        F.expr(
            f"turn IS NULL OR {has_conflict_sql('is_chosen')} OR {has_conflict_sql('NOT is_chosen')} AS is_ambiguous"
        ),
    )


def _find_divergence_turns(turns: DataFrame) -> DataFrame:
    """Find each conversation's first turn where the sides differ. Earlier turns are their longest common prefix."""
    divergence_sql = "min(turn) FILTER (WHERE NOT chosen <=> rejected)"
    both_answered_sql = " AND ".join(
        f"max(turn) FILTER (WHERE {side}.role = '{ASSISTANT}') >= {divergence_sql}"
        for side in _SECTIONS[1:]
    )
    status_sql = f"""CASE WHEN any(is_ambiguous) THEN 'ambiguous' WHEN {divergence_sql} IS NULL THEN 'identical'
        WHEN {both_answered_sql} THEN 'ok' ELSE 'no_answer' END"""
    return turns.groupBy("conv_id").agg(
        F.min("turn").alias("first_turn"),
        F.expr(f"{divergence_sql} AS fork"),
        F.expr(f"{status_sql} AS status"),
    )
