"""Render each dialogue once per participant, with that participant as the assistant."""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.batches import to_list_array
from colophon.lineage import materialize_and_count
from colophon.llm.vocabularies import Vocabulary, get_vocabulary_loader
from colophon.operators.skew import skew_join, add_running_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

_TURN_OVERHEAD = 40
_BATCH_CHARS = 2**21
_RENDERED_SCHEMA = (
    "speaker string, n_turns int, text string, loss_spans array<struct<start: int, end: int>>, "
    "input_ids array<int>, loss_mask array<boolean>"
)


class _ChatTemplate:
    """ChatML template. Its two special tokens take the first two IDs after the vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._start = np.array([vocabulary.size], np.int32)
        self._end = self._start + 1
        self._encode = vocabulary.encode
        self._encode_label = lru_cache(2**12)(vocabulary.encode)

    def perspectives(
        self, speakers: Sequence[str], texts: Sequence[str]
    ) -> Iterator[dict]:
        """Yield one example per participant, tokenizing each turn only once."""
        encoded_texts = list(map(self._encode, texts))
        for assistant in sorted(set(speakers) - {SYSTEM}):
            segments, token_arrays, loss_flags = [], [], []
            for speaker, text, content_ids in zip(speakers, texts, encoded_texts):
                is_assistant = speaker == assistant
                role = SYSTEM if speaker == SYSTEM else f"user name={speaker}"
                header = "assistant\n" if is_assistant else f"{role}\n"
                segments += TURN_START, header, text, TURN_END, "\n"
                token_arrays += self._start, self._encode_label(header), content_ids
                token_arrays += self._end, self._encode_label("\n")
                loss_flags += False, False, is_assistant, is_assistant, False
            end_offsets = list(accumulate(map(len, segments)))
            spans = zip(end_offsets[1::5], end_offsets[3::5], loss_flags[2::5])
            yield {
                "speaker": assistant,
                "n_turns": len(speakers),
                "text": "".join(segments),
                "loss_spans": [
                    (start, end) for start, end, is_assistant in spans if is_assistant
                ],
                "input_ids": np.concatenate(token_arrays),
                "loss_mask": np.repeat(loss_flags, list(map(len, token_arrays))),
            }


def _examples_to_batch(
    source_batch: pa.RecordBatch, examples: Sequence[dict]
) -> pa.RecordBatch:
    columns = {name: [example[name] for example in examples] for name in examples[0]}
    lengths = np.array(list(map(len, columns["input_ids"])))
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.record_batch(
        {
            **{
                name: source_batch[name].take(columns["row"])
                for name in ("conv_id", "part")
            },
            "speaker": columns["speaker"],
            "n_turns": pa.array(columns["n_turns"], pa.int32()),
            "text": columns["text"],
            "loss_spans": pa.array(columns["loss_spans"], pa.list_(span_type)),
            "input_ids": to_list_array(np.concatenate(columns["input_ids"]), lengths),
            "loss_mask": to_list_array(np.concatenate(columns["loss_mask"]), lengths),
        }
    )


def _render_examples(
    batch: pa.RecordBatch, template: _ChatTemplate
) -> Iterator[pa.RecordBatch]:
    examples, num_chars = [], 0
    for row_index, (speakers, texts) in enumerate(
        zip(batch["speakers"], batch["texts"])
    ):
        for example in template.perspectives(speakers.as_py(), texts.as_py()):
            examples.append({"row": row_index, **example})
            num_chars += len(example["text"])
            if num_chars >= _BATCH_CHARS:
                yield _examples_to_batch(batch, examples)
                examples, num_chars = [], 0
    if examples:
        yield _examples_to_batch(batch, examples)


def _build_dialogues(turns_df: DataFrame, speaker: str, max_chars: int) -> DataFrame:
    """Group turns into ``(conv_id, part, speakers, texts)`` rows.

    Only conversations longer than ``max_chars`` incur the cost of splitting.
    """
    speaker_name = F.trim(
        F.regexp_replace(F.col(speaker).cast("string"), r"(?U)[\s<|>]+", " ")
    )
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns_df = turns_df.select("conv_id", turn.alias("turn"))
    turn_size = F.length("turn.text") + F.length("turn.speaker") + _TURN_OVERHEAD
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    oversized_df, num_oversized = materialize_and_count(
        sizes_df.filter(F.col("size") > max_chars).select("conv_id")
    )

    parts_df = skew_join(turns_df, oversized_df, ["conv_id"], "anti").withColumn(
        "part", F.lit(0).cast("long")
    )
    if num_oversized:
        to_split_df = skew_join(turns_df, oversized_df, ["conv_id"], "semi").distinct()
        keyed_df = to_split_df.withColumn("conversation", F.struct("conv_id"))
        offsets_df = add_running_sums(
            keyed_df, "conversation", "turn", {"end": turn_size}
        )
        part = F.floor((F.col("end") - turn_size) / max_chars).alias("part")
        parts_df = parts_df.union(offsets_df.select("conv_id", "turn", part))
    return (
        parts_df.groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_set("turn")).alias("turns"))
        .select("conv_id", "part", F.col("turns.speaker"), F.col("turns.text"))
        .toDF("conv_id", "part", "speakers", "texts")
    )


def build_speaker_examples(
    turns_df: DataFrame,
    tokenizer_file: str,
    speaker: str = "role",
    max_chars: int = 2**18,
) -> DataFrame:
    """Build one training example per conversation and participant from ``(conv_id, turn, text)``.

    The ``speaker`` argument names the input speaker column. In each example, the participant in
    the output ``speaker`` column is the assistant, the others are named users, and ``system``
    turns keep their role. ``loss_spans`` (code point offsets into ``text``) and ``loss_mask``
    (aligned with ``input_ids``) mark the assistant's content and end-of-turn tokens. Special
    tokens appearing in the input are tokenized as plain text. ``tokenizer_file`` is a ``.json``
    tokenizer or a ``.tiktoken`` rank file.

    Conversations are split at turn boundaries into a new ``part`` every ``max_chars`` characters,
    and each part is rendered for its own participants. Turns are never truncated or dropped.

    Duplicate rows are removed. Turns with the same number are ordered by speaker and text, and
    null turn numbers sort last. Null text is treated as empty, a null speaker becomes ``unknown``,
    and null conversation IDs form one conversation. Conversations with only ``system`` turns
    produce no examples. Other columns are ignored.
    """
    load_vocabulary = get_vocabulary_loader(Path(tokenizer_file).name)
    tokenizer_broadcast = turns_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    dialogues_df = _build_dialogues(turns_df, speaker, max_chars)

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _ChatTemplate(load_vocabulary(tokenizer_broadcast.value))
        for batch in batches:
            yield from _render_examples(batch, template)

    key_schema = dialogues_df.select("conv_id", "part").schema.toNullable().toDDL()
    return dialogues_df.mapInArrow(
        render_partition, f"{key_schema}, {_RENDERED_SCHEMA}"
    )
