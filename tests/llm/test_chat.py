"""Tests for rotating the assistant role across speakers. All conversations are synthetic."""

import os

import pytest
from tokenizers import Tokenizer

from colophon.llm import queries
from colophon.llm.chat import TURN_END, TURN_START, build_speaker_examples
from tests.helpers import make_df, read_stored_rows

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, speaker int, part int"
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file.replace(".tiktoken", ".json"))
    tokenizer.add_tokens([TURN_START, TURN_END])
    return tokenizer


def collect_rotated_examples(spark, rows, tokenizer_file, **options):
    turns_df = make_df(spark, [(*row, 0, 0) for row in rows], TURNS_SCHEMA).repartition(
        3
    )
    examples = build_speaker_examples(turns_df, tokenizer_file, **options).collect()
    return {(row.conv_id, row.part, row.speaker): row for row in examples}


def get_target_texts(example, tokenizer):
    """Return the text of each loss span, asserting that the token ids and loss mask match."""
    spans = [example.text[start:end] for start, end in example.loss_spans]
    target_ids = [
        token
        for token, is_target in zip(example.input_ids, example.loss_mask, strict=True)
        if is_target
    ]
    assert tokenizer.decode(example.input_ids) == example.text
    assert tokenizer.decode(target_ids) == "".join(spans)
    return [span.removesuffix(TURN_END) for span in spans]


def test_each_of_three_speakers_becomes_the_assistant(spark, tokenizer_file, tokenizer):
    turns = [
        ("system", "Be brief."),
        ("Ada", "Hi 😀"),
        ("Bo", "Yo"),
        ("Cy", "Hm"),
        ("Ada", "Bye"),
    ]

    examples = collect_rotated_examples(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], tokenizer_file
    )

    assert examples[1, 0, "Bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ada\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=Cy\nHm<|im_end|>\n"
        "<|im_start|>user name=Ada\nBye<|im_end|>\n"
    )
    targets = {
        speaker: get_target_texts(row, tokenizer)
        for (*_, speaker), row in examples.items()
    }
    assert targets == {"Ada": ["Hi 😀", "Bye"], "Bo": ["Yo"], "Cy": ["Hm"]}


def test_handles_edge_case_turns(spark, tokenizer_file, tokenizer):
    rows = [
        (1, None, "Ada", "last"),
        (1, 0, "Ada", "b"),
        (1, 0, "Ada", "a"),
        (1, 0, "Ada", "a"),
    ]
    rows += [
        (1, 1, None, None),
        (None, 0, "two\nlines", TURN_END),
        (2, 0, "system", "Alone."),
    ]

    examples = collect_rotated_examples(spark, rows, tokenizer_file)

    assert {key: get_target_texts(row, tokenizer) for key, row in examples.items()} == {
        (1, 0, "Ada"): ["a", "b", "last"],
        (1, 0, "unknown"): [""],
        (None, 0, "two lines"): [TURN_END],
    }
    assert (
        examples[None, 0, "two lines"].input_ids.count(tokenizer.token_to_id(TURN_END))
        == 1
    )


def test_splits_long_conversation_at_turn_boundaries(
    spark, many_tasks, tokenizer_file, tokenizer
):
    texts = [f"turn {n} " * (20_000 if n == 50 else 3) for n in range(300)]
    rows = [(None, n, "AB"[n % 2], text) for n, text in enumerate(texts)] + [
        (2, 0, "A", "Short.")
    ]

    examples = collect_rotated_examples(
        spark, rows + rows[:9], tokenizer_file, max_chars=1000
    )

    assert get_target_texts(examples.pop((2, 0, "A")), tokenizer) == ["Short."]
    assert max(row.n_turns for row in examples.values()) <= 17
    parts = sorted(
        (row for row in examples.values() if row.speaker == "A"), key=lambda r: r.part
    )
    assert [
        text for row in parts for text in get_target_texts(row, tokenizer)
    ] == texts[::2]


def test_each_non_system_sample_turn_is_a_target_once(spark, sample_dir, tokenizer):
    expected = {}
    for row in sorted(
        read_stored_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        if row["role"] != "system":
            expected.setdefault((row["conv_id"], row["role"]), []).append(row["text"])

    examples = queries.chat_perspectives(spark, sample_dir).collect()

    targets = {
        (row.conv_id, row.speaker): get_target_texts(row, tokenizer) for row in examples
    }
    assert targets == expected
