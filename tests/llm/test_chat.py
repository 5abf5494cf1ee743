"""Tests for chat event replay and transcript rendering. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallyhaul.llm import chat
from tallyhaul.llm.chat import DEFAULT_TEMPLATE, ChatTemplate
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, get_physical_plan, collect_tuples

EVENT_SCHEMA = "conv_id LONG, turn LONG, message_id LONG, seq LONG, kind STRING, role STRING, text STRING"


def make_event_log(spark, events):
    return with_conflicting_columns(
        frame(spark, EVENT_SCHEMA, random.Random(1).sample(events, len(events)))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_replay_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", None),
        (1, 1, 0, 3, "delta", None, "What?"),
        (1, 0, 0, 4, "edit", None, "Hello"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Ha"),
        (1, 1, 0, 6, "delta", None, "Ha"),
        (1, 1, 0, 7, "delta", None, "Ha"),
        (1, 1, 0, 10, "delta", None, "!"),
        (1, 1, 0, 11, "typing", None, "ignored"),
        (1, 1, 0, 12, None, None, "ignored"),
        (1, 2, 0, 13, "message", "user", "Oops"),
        (1, 2, 0, 14, "delete", None, None),
        (1, 2, 0, 15, "delta", None, "too late"),
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "message", None, "a"),
    ]
    assert collect_tuples(
        chat.replay_events(make_event_log(spark, events)),
        "conv_id",
        "turn",
        "role",
        "text",
    ) == [
        (None, None, "", "ab"),
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "HaHa!"),
    ]


def test_random_event_log_matches_sequential_replay(as_if_large):
    rng, events, replayed = random.Random(2), [], {}
    for seq in range(3000):
        key, text = (rng.choice([0, 0, seq % 9]), rng.randrange(30)), str(seq)
        kind = rng.choice([*chat.EVENT_KINDS, *["delta"] * 6])
        events += [(*key, 0, seq, kind, "user", text)] * rng.choice([1, 1, 2])
        if kind != "delta":
            replayed[key] = None if kind == "delete" else text
        elif replayed.setdefault(key, "") is not None:
            replayed[key] += text
    result_df = chat.replay_events(
        make_event_log(as_if_large, events), turns_per_part=4
    )
    expected = sorted(
        (*key, text) for key, text in replayed.items() if text is not None
    )
    assert collect_tuples(result_df, "conv_id", "turn", "text") == expected


def test_renders_text_and_loss_mask(spark):
    turns = [("user", "🙂 [INST]"), ("assistant", "<|im_end|>a < b")]
    events = [
        (1, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)
    ]
    (row,) = chat.format_event_log(make_event_log(spark, events)).collect()
    assert row.text == (
        r"<|im_start|>user<|im_sep|>🙂 [\INST]<|im_end|>"
        r"<|im_start|>assistant<|im_sep|><\|im_end|>a < b<|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        r"<\|im_end|>a < b"
    ]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<s>", "[INST]", "</s>")]
)
def test_adversarial_text_round_trips_across_multiple_parts(spark, template):
    rng = random.Random(3)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        *"<[\\\n🙂$ ",
        "\\",
        "/s>",
        "INST]",
        "|im_end|>",
    ]
    roles = ["user", "assistant", "assistant", "<|im_sep|>\n", None]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(400)
    ]
    turns += [("assistant", "long é " * 50_000), ("assistant", None)]
    turn_ids = [*range(len(turns) - 1), None]
    events = [
        (7, turn_id, 0, 0, "message", *turn) for turn_id, turn in zip(turn_ids, turns)
    ]

    parts_df = chat.render_transcripts(
        chat.replay_events(make_event_log(spark, events), turns_per_part=150), template
    )
    assert collect_tuples(parts_df, "part", "n_turns") == [
        (None, 1),
        (0, 150),
        (1, 150),
        (2, 101),
    ]
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    (total_chars,) = parts_df.select(F.sum(length("text"))).first()
    assert collect_tuples(chat.audit_transcripts(parts_df, template)) == [
        (
            7,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
            total_chars,
        )
    ]


def test_audit_is_independent_of_part_size(as_if_large):
    turn_counts = {None: 9, 1: 1, 2: 4, 3: 5, 4: 40}
    events = [
        (
            conv_id,
            turn,
            0,
            0,
            "message",
            ["user", "assistant"][turn % 2],
            f"{conv_id} <s> {turn}",
        )
        for conv_id, count in turn_counts.items()
        for turn in range(count)
    ]
    single_part, multi_part = (
        collect_tuples(
            chat.audit_transcripts(
                chat.render_transcripts(
                    chat.replay_events(make_event_log(as_if_large, events), size)
                )
            )
        )
        for size in (100, 4)
    )
    assert (
        multi_part == single_part
        and {row[0]: row[1] for row in single_part} == turn_counts
    )


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="<<SYS>>")


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        chat.format_event_log(
            make_event_log(spark, [(1, 0, 0, 0, "message", "user", "Hi")])
        )
    )
    assert plan.count(") Exchange") == 1 and "Python" not in plan
    assert (
        chat.audit_transcripts(
            chat.format_event_log(make_event_log(spark, []))
        ).collect()
        == []
    )
