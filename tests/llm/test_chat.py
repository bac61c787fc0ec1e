"""Chat formatting. All turns here are made up for the tests."""

import random
import re
from dataclasses import replace
from hashlib import sha256

import pytest

from ballpark.errors import InvalidOptionsError
from ballpark.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    TurnFormat,
    audit_formatted_conversations,
    format_conversations,
)
from tests.llm.support import with_clashing_columns
from tests.support import make_df, get_executed_plan, read_source, sorted_rows

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def turns(spark, rows):
    return make_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )


def expected_digests(rows) -> list[tuple]:
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        expected.append(
            (conv_id, len(conv_turns), hashes[0], len(loss_text), hashes[1])
        )
    return sorted(expected, key=lambda row: (row[0] is None, row[0]))


def test_delimits_turns_and_includes_only_assistant_text_in_loss(spark):
    rows = [
        (1, 2, "assistant", "Bye</s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", r"C:\ [INST]"),
    ]
    (formatted,) = format_conversations(turns(spark, rows)).collect()
    assert (
        formatted.text
        == r"<s>[SYS] Be brief [/SYS][INST] C:\ [\INST] [/INST][REPLY] Bye<\/s></s>"
    )
    assert [segment.text for segment in formatted.segments if segment.loss] == [
        r"Bye<\/s>"
    ]
    assert (formatted.valid, formatted.complete, formatted.first_bad_turn) == (
        True,
        True,
        None,
    )


@pytest.mark.parametrize("part_turns", [2, 256])
def test_role_state_machine_matches_reference_regex(spark, part_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    rng = random.Random(1)
    role_sequences = ["s", "u", "a", "su", "suata", "uauauaua", "uauauaa", "ssu"]
    role_sequences += [
        "ua" * rng.randint(0, 3) + "".join(rng.choices("suuaat?", k=3))
        for _ in range(60)
    ]
    rows = [
        (conv_id, turn, roles[role], "x")
        for conv_id, sequence in enumerate(role_sequences)
        for turn, role in enumerate(sequence)
    ]
    expected = []
    for conv_id, sequence in enumerate(role_sequences):
        valid_prefix_length = re.match("s?(u(a[ut])*a?)?", sequence).end()
        is_valid = valid_prefix_length == len(sequence)
        expected.append(
            (
                conv_id,
                is_valid,
                None if is_valid else valid_prefix_length,
                is_valid and sequence.endswith("a"),
            )
        )
    formatted_df = format_conversations(turns(spark, rows), part_turns=part_turns)
    assert (
        sorted_rows(
            formatted_df.select(
                "conv_id", "valid", "first_bad_turn", "complete"
            ).distinct()
        )
        == expected
    )


@pytest.mark.parametrize("part_turns", [3, 256])
def test_adversarial_turns_round_trip(spark, as_if_large, part_turns):
    rng = random.Random(2)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "\\",
        "\\\\",
        "[",
        "[\\",
        "INST]",
        "[/IN",
        "ST]",
        "<",
        "/s>",
    ]
    fragments += [" ", "\n", "\r", "$1", "é😀", "{role}"]
    rows = [
        (
            rng.choice([None, *range(-1, 30)]),
            rng.choice([None, *range(-4, 9)]),
            rng.choice(
                ["user", "assistant", "assistant", "system", "tool", None, "[/ROLE] \\"]
            ),
            rng.choice([None, "", *["".join(rng.choices(fragments, k=6))] * 8]),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "[INST]\\ long" * 100_000)]
    formatted_df = format_conversations(
        with_clashing_columns(turns(spark, rows)), part_turns=part_turns
    )
    assert sorted_rows(
        audit_formatted_conversations(formatted_df), *DIGEST_COLUMNS
    ) == expected_digests(rows)


def test_long_conversation_is_split_into_parts_with_one_bos_token(spark):
    rows = [(1, turn, ("user", "assistant")[turn % 2], "x") for turn in range(1000)]
    parts = sorted(format_conversations(turns(spark, rows)).collect())
    assert [(part.part, part.text.count("<s>"), part.complete) for part in parts] == [
        (part_index, int(part_index == 0), True) for part_index in range(4)
    ]


def test_escapes_only_control_strings(spark):
    texts = [r"\frac{a}{b} \\ [\n] a<\b", r"[INST] [\INST] <\\/s>"]
    expected = [texts[0], r"[\INST] [\\INST] <\\\/s>"]
    formatted_df = format_conversations(
        turns(
            spark,
            [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)],
        )
    )
    assert sorted_rows(formatted_df, "conv_id", "text") == [
        (conv_id, f"<s>[REPLY] {text}</s>") for conv_id, text in enumerate(expected)
    ]


def test_many_duplicate_or_null_turn_numbers_are_split_into_ordered_parts(
    spark, as_if_large
):
    rows = [
        (1, turn, ("user", "assistant")[n % 2], f"text {n % 7}")
        for turn in (None, 3)
        for n in range(3000)
    ]
    rows += [
        (1, 0, "system", "first"),
        (1, 300, "user", "between"),
        (2, 0, "user", "short"),
    ]
    formatted_df = format_conversations(turns(spark, rows))
    assert formatted_df.selectExpr("max(size(segments))").first()[0] <= 3 * 256 + 1
    assert sorted_rows(
        audit_formatted_conversations(formatted_df), *DIGEST_COLUMNS
    ) == expected_digests(rows)


def test_custom_template_can_include_closing_token_in_loss(spark):
    template = ChatTemplate(
        begin="",
        turns={
            "assistant": TurnFormat("<|bot|>", "<|end|>", loss=True, closer_loss=True)
        },
        other=TurnFormat("<|name|>{role}<|says|>", "<|end|>"),
        controls=("<|bot|>", "<|end|>", "<|name|>", "<|says|>"),
    )
    rows = [(1, 0, "user", "<|bot|>"), (1, 1, "assistant", "No")]
    formatted_df = format_conversations(turns(spark, rows), template)
    assert (
        formatted_df.first().text
        == r"<|name|>user<|says|><\|bot|><|end|><|bot|>No<|end|>"
    )
    assert sorted_rows(
        audit_formatted_conversations(formatted_df, template),
        "turns_sha256",
        "loss_chars",
    ) == [(expected_digests(rows)[0][2], 9)]


@pytest.mark.parametrize("extra", ["x", "a\\b", "INST", "]x", "abab"])
def test_rejects_unescapable_control_strings(extra):
    with pytest.raises(InvalidOptionsError):
        replace(INSTRUCT_TEMPLATE, controls=(*INSTRUCT_TEMPLATE.controls, extra))


def test_source_table_round_trips_without_python_udfs(spark, data_dir):
    rows = [tuple(row.values()) for row in read_source(data_dir, "conversations")]
    audit_df = audit_formatted_conversations(
        format_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )
    assert sorted_rows(audit_df, *DIGEST_COLUMNS) == expected_digests(rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(audit_df))


def test_empty_table(spark):
    assert (
        audit_formatted_conversations(format_conversations(turns(spark, []))).collect()
        == []
    )
