import hashlib
import json
import random

import pyarrow as pa
import pytest

from platewise.llm.chat_layouts import (
    LAYOUTS,
    FixedRoleTurn,
    normalize_turns,
    field_paths,
    count_records_by_layout,
)
from platewise.llm.chat_template import (
    audit_conversations,
    format_and_audit,
    format_conversations,
    parse_turns,
)
from tests.llm.corpus import records
from tests.support import get_executed_plan

# All chat turns in this file are synthetic test data.
EXCHANGE = [("user", "Soup?"), ("assistant", "Pea.")]
EXCHANGE_WITH_SYSTEM_PROMPT = [("system", "Be brief."), *EXCHANGE]

ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<",
    "|",
    "\\",
    "\\n",
    "<\\|",
    "\n",
    "😀ok",
]


def table(spark, rows):
    """Create a DataFrame from (conv_id, position, record) rows, serializing dict records as JSON."""
    names = ("conv_id", "position", "record")
    types = (pa.int64(), pa.int64(), pa.string())
    rows = [(*key, json.dumps(r) if isinstance(r, dict) else r) for *key, r in rows]
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(types)
    ]
    extra_columns = ("1 AS turns", "2 AS layout", "3 AS text", "4 AS fingerprint")
    return spark.createDataFrame(pa.table(columns, names=names)).selectExpr(
        "*", *extra_columns
    )


def test_layouts_normalize_to_common_turn_format(spark):
    speaker_turns = [
        {"from": "human", "value": "Soup?"},
        {"from": "gpt", "value": "Pea.", "weight": 1},
    ]
    user_message, assistant_message = (
        {"role": role, "content": text} for role, text in EXCHANGE
    )
    parts = [{"type": "text", "text": "Soup"}, {"type": "image"}, None, "or pie?"]
    cases = [
        (
            {
                "messages": [
                    {"content": t, "role": r} for r, t in EXCHANGE_WITH_SYSTEM_PROMPT
                ]
            },
            "messages",
            EXCHANGE_WITH_SYSTEM_PROMPT,
        ),
        (
            {"conversations": speaker_turns, "system": "Be brief.", "id": 7},
            "speakers",
            EXCHANGE_WITH_SYSTEM_PROMPT,
        ),
        (
            {"instruction": "Soup?", "input": "", "output": "Pea."},
            "instruction",
            EXCHANGE,
        ),
        (
            {"instruction": "Name it.", "input": "Green", "output": None},
            "instruction",
            [("user", "Name it.\n\nGreen"), ("assistant", "")],
        ),
        (
            {"completion": "Pea.", "prompt": "Soup?", "system": None},
            "completion",
            EXCHANGE,
        ),
        (
            {"prompt": "Soup?", "response": "Pea.", "meta": {"role": 1}},
            "response",
            EXCHANGE,
        ),
        (
            {"question": {"text": "Soup?"}, "answer": {"text": "Pea."}},
            "question",
            EXCHANGE,
        ),
        (
            {"instruction": "Soup?", "output": "Pea.", "text": "Soup? Pea."},
            "instruction",
            EXCHANGE,
        ),
        (
            {"prompt": "Soup?", "messages": [user_message, assistant_message]},
            "messages",
            EXCHANGE,
        ),
        (
            {"prompt": "Soup?", "response": "No.", "completion": "Pea."},
            "completion",
            EXCHANGE,
        ),
        (
            {"prompt": [user_message], "completion": [assistant_message]},
            "completion_messages",
            EXCHANGE,
        ),
        (
            {"system": "Be brief.", "prompt": "Soup?"},
            "lone_prompt",
            EXCHANGE_WITH_SYSTEM_PROMPT[:2],
        ),
        ({"role": "user", "content": parts}, "message", [("user", "Soup\nor pie?")]),
        ({"role": "user", "content": '["a", 1]'}, "message", [("user", '["a", 1]')]),
        ({"role": None, "text": None}, "turn", [("", "")]),
        ({"question": "Soup?", "answer": "Pea."}, None, None),
        ({"messages": []}, None, None),
        ('{"prompt": "cut off', None, None),
        (None, None, None),
    ]
    normalized_df = normalize_turns(
        table(spark, [(i, 0, case[0]) for i, case in enumerate(cases)])
    )
    actual = [
        (
            row["layout"],
            row["turns"] and [tuple(turn.values()) for turn in row["turns"]],
        )
        for row in records(normalized_df.orderBy("conv_id"))
    ]
    assert actual == [case[1:] for case in cases]


def test_layout_counts_distinguish_unknown_layouts(spark):
    unknown_records = [
        {"ask": "Soup?", "reply": "Pea."},
        {"reply": "No.", "ask": "Pie?"},
        {"said": "Hi"},
    ]
    df = table(
        spark,
        [(i, 0, r) for i, r in enumerate([{"prompt": "Soup?"}, *unknown_records])],
    )
    layout_counts = records(
        count_records_by_layout(normalize_turns(df)).orderBy("first")
    )
    actual = [
        (row["first"]["conv_id"], row["layout"], row["records"])
        for row in layout_counts
    ]
    assert actual == [(0, "lone_prompt", 1), (1, None, 2), (3, None, 1)]


def test_field_paths_include_nested_fields():
    paths = field_paths('{"a": [{"b": {"c": 1}}, {"d": null}], "e": []}')
    assert paths == {"a", "a[].b", "a[].b.c", "a[].d", "e"}


def test_rejects_ambiguous_layouts(spark):
    with pytest.raises(ValueError, match="cannot be told apart"):
        normalize_turns(
            table(spark, []), {**LAYOUTS, "mine": [FixedRoleTurn("system", "prompt")]}
        )


def test_loss_spans_cover_exactly_the_assistant_text(spark):
    df = table(spark, [(1, 0, {"prompt": "😀<|im_end|>", "completion": "Pea."})])
    (row,) = records(format_conversations(normalize_turns(df)))
    assert row["text"] == (
        "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\nPea.<|im_end|>\n"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "Pea."
    ]


def test_adversarial_and_long_conversations_round_trip(spark):
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 6)))

    def generate_turn():
        return (
            rng.choice(["user", "assistant", "assistant", generate_noise()]),
            generate_noise(),
        )

    turns = [(None, 0, *generate_turn()), (3, 1, "assistant", "long " * 200_000)]
    turns += [
        (rng.randrange(20), rng.choice([None, -5, 0, 1, 2]), *generate_turn())
        for _ in range(200)
    ]
    turns += [
        (99, position, *generate_turn()) for position in range(-1500, 1500)
    ] + turns[5:25]
    rng.shuffle(turns)
    df = table(
        spark, [(c, p, {"role": role, "text": text}) for c, p, role, text in turns]
    )
    formatted_df = format_conversations(normalize_turns(df), part_chars=5000)

    parts = records(formatted_df.orderBy("part"))
    assert max(len(part["text"]) for part in parts if part["conv_id"] == 99) < 5400
    audits = records(audit_conversations(formatted_df))
    assert {audit["conv_id"] for audit in audits} == {conv_id for conv_id, *_ in turns}
    for audit in audits:
        expected_turns = sorted(
            (p is None, p or 0, r, t) for c, p, r, t in turns if c == audit["conv_id"]
        )
        expected_turns = [(role, text) for *_, role, text in expected_turns]
        full_text = "".join(
            part["text"] for part in parts if part["conv_id"] == audit["conv_id"]
        )
        assert list(parse_turns(full_text)) == expected_turns
        loss_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        assert audit == {
            "conv_id": audit["conv_id"],
            "n_turns": len(expected_turns),
            "turns_sha256": hashlib.sha256(serialized_turns.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": len(full_text),
        }


def test_small_conversations_are_shuffled_once(spark):
    df = table(spark, [(1, 0, {"prompt": "Soup?", "completion": "Pea."})])
    plan = get_executed_plan(format_and_audit(normalize_turns(df)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("ArrowEvalPython") == 1


def test_format_and_audit_matches_separate_steps_on_skewed_data(spark, either_size):
    keys = [
        (None, 0),
        *((7, 3 * n) for n in range(1000)),
        *((n % 500, n) for n in range(2000)),
    ]
    df = table(
        spark, [(*key, {"role": "assistant", "text": f"<|{key}"}) for key in keys]
    )
    turns_df = normalize_turns(df)
    expected_df = audit_conversations(format_conversations(turns_df)).orderBy("conv_id")
    assert records(format_and_audit(turns_df).orderBy("conv_id")) == records(
        expected_df
    )


def test_records_without_turns_are_skipped(spark):
    df = table(
        spark, [(1, 0, None), (1, 1, {"prompt": "Soup?"}), (1, 2, "{"), (2, 0, "{}")]
    )
    (row,) = records(format_conversations(normalize_turns(df)))
    assert (row["conv_id"], row["text"]) == (1, "<|im_start|>user\nSoup?<|im_end|>\n")


def test_empty_table(spark):
    assert format_and_audit(normalize_turns(table(spark, []))).isEmpty()
