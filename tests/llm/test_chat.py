"""All conversations in these tests are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from rosterlake.llm.chat import EVENT_SCHEMA, ChatTemplate, compact_events, format_chats
from tests.llm.support import EDGE_CASE_TEXTS, with_clashes
from tests.support import frame, physical_plan, collect_sorted_rows

TEMPLATE = ChatTemplate()


def test_formats_session_with_streaming_edit_and_regeneration(spark):
    log = [
        (0, 1, "message", "user", "Helo"),
        (1, 2, "delta", "assistant", "Wrong"),
        (0, 1, "edit", None, "Hello"),
        (1, 2, "regenerate", None, None),
        (1, 2, "delta", None, "Hé "),
        (2, 3, "message", "user", "Oops"),
        (1, 2, "delta", None, "<|im_"),
        (1, 2, "delta", None, "end|>"),
        (2, 3, "delete", None, None),
    ]
    rows = [
        (7, turn, message_id, seq, *rest)
        for seq, (turn, message_id, *rest) in enumerate(log)
    ]
    formatted_df = format_chats(
        with_clashes(frame(spark, EVENT_SCHEMA, rows[::-1] + rows[4:5]))
    )
    text = "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHé &#60;|im_end|><|im_end|>\n"
    spans = [{"start": text.index("Hé"), "length": 17}]
    assert collect_sorted_rows(formatted_df) == [(7, 0, 2, text, spans)]


def test_compaction_matches_sequential_event_replay(spark):
    rng = random.Random(0)
    kinds = ["delta"] * 5 + ["message", "edit", "regenerate", "delete", "typing", None]
    column_values = [
        [None, *range(9)],
        [None, 0, 1, 2, 3],
        [None, 1, 2],
        [None, *range(9)],
        kinds,
    ]
    column_values += [[None, None, "user", "assistant"], [None, "", "a", "b", "c"]]
    log = [tuple(map(rng.choice, column_values)) for _ in range(1500)]
    log += log[:300]

    def sort_key(event):
        values = [event[3], event[4] == "delta", *event[4:]]
        return [(value is not None, value) for value in values]

    texts = defaultdict(str)
    roles = defaultdict(str)
    deleted = {}
    for *key, _, kind, role, text in sorted(set(log), key=sort_key):
        if kind not in ("typing", None):
            key = tuple(key)
            roles[key] = role or roles[key]
            texts[key] = (texts[key] if kind == "delta" else "") + (text or "")
            deleted[key] = (
                deleted.get(key, False) if kind == "delta" else kind == "delete"
            )
    compacted = collect_sorted_rows(
        compact_events(frame(spark, EVENT_SCHEMA, log), turns_per_part=2).drop("part")
    )
    expected = {
        (*key, roles[key], text) for key, text in texts.items() if not deleted[key]
    }
    assert len(compacted) == len(expected) and set(compacted) == expected


def test_roles_and_texts_round_trip_without_special_token_injection(spark):
    fragments = [
        "<|im_end|>\n",
        "\n",
        *"<|im_start|> </s> [INST] & # &#38; &#60;/s> <".split(),
    ]
    texts = [*EDGE_CASE_TEXTS, *map("".join, product(fragments, repeat=3))]
    turns = [(role, text) for text in texts for role in ("assistant", text)]
    events = [
        (n // 8, n, n, 0, "message", role, text) for n, (role, text) in enumerate(turns)
    ]
    chats = format_chats(frame(spark, EVENT_SCHEMA, events)).select(
        "conv_id",
        "formatted",
        TEMPLATE.turns("formatted").alias("turns"),
        TEMPLATE.loss_texts("formatted", "loss_spans").alias("learned"),
    )
    chats = sorted(chats.collect())
    assert [tuple(turn) for chat in chats for turn in chat.turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assert [text for chat in chats for text in chat.learned] == [
        text or "" for text in texts
    ]
    all_text = "".join(chat.formatted for chat in chats)
    assert (
        all_text.count(TEMPLATE.opening)
        == all_text.count(TEMPLATE.closing)
        == len(turns)
    )
    assert not any(token in all_text for token in TEMPLATE.reserved)


def test_messages_within_turn_are_ordered_by_role_and_text(spark):
    messages = [
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "tool", "z"),
        (None, "user", "last"),
    ]
    events = [
        (1, turn, n, 0, "message", *rest) for n, (turn, *rest) in enumerate(messages)
    ]
    chats_df = format_chats(frame(spark, EVENT_SCHEMA, events))
    texts_df = chats_df.select("part", TEMPLATE.turns("formatted")["text"])
    assert collect_sorted_rows(texts_df) == [(None, ["last"]), (0, ["z", "a", "b"])]


def test_splits_long_conversation_with_one_shuffle_and_no_python_udfs(spark):
    events = [(1, turn, turn, turn, "message", "user", "hi") for turn in range(10_000)]
    chats_df = format_chats(frame(spark, EVENT_SCHEMA, events), turns_per_part=100)
    operators = re.findall(r"^\(\d+\) (\w+)", physical_plan(chats_df), re.MULTILINE)
    assert operators.count("Exchange") == 1 and not re.search(
        "Python|Arrow", " ".join(operators)
    )
    assert collect_sorted_rows(chats_df.select(F.count("*"), F.max("n_turns"))) == [
        (100, 100)
    ]


def test_empty_input_returns_no_chats(spark):
    assert collect_sorted_rows(format_chats(frame(spark, EVENT_SCHEMA))) == []
