"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from airtrace.llm.chat import (
    HEADING_TEMPLATE,
    ChatTemplate,
    TurnOrder,
    check_turn_order,
    to_examples,
    to_segments,
    extract_loss_text,
)
from airtrace.schemas import BIGINT, STRING, schema
from tests.building import make_df
from tests.llm.building import get_executed_plan, with_conflicting_columns

TURN = schema(conv_id=BIGINT, turn=BIGINT, role=STRING, text=STRING)


def turns(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, TURN))


def make_examples(spark, rows, template=ChatTemplate()):
    return to_examples(
        to_segments(turns(spark, rows), template, turns_per_part=4), template
    )


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")]
    (example,) = make_examples(spark, rows).collect()
    start, end = "<|im_start|>", "<|im_end|>\n"
    assert example.text == f"{start}user\nHi{end}{start}assistant\nHello{end}"
    assert [segment.text for segment in example.segments if segment.loss] == ["Hello"]
    assert example.valid and example.complete and example.first_violation is None
    (with_end_loss,) = make_examples(
        spark, rows, ChatTemplate(loss_on_turn_end=True)
    ).collect()
    assert [segment.text for segment in with_end_loss.segments if segment.loss] == [
        "Hello",
        end,
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), HEADING_TEMPLATE])
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    markers = [template.turn_start, template.turn_end, template.role_end]
    fragments = [
        *markers,
        *(m[:-1] for m in markers),
        *(m[1:] for m in markers),
        *"\\\\0123\n#<>:é",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            n // 6,
            n,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    rows.append((99, 600, "assistant", (make_adversarial_text() + "long ") * 100_000))
    parsed = make_examples(spark, rows, template).select(
        "conv_id",
        template.read_turns(col("text")),
        template.unescaped(extract_loss_text(col("segments"))),
    )
    for conv_id, parsed_turns, loss_text in parsed.collect():
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert parsed_turns == expected_turns
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_turn_order_is_validated_across_chunks_of_long_conversation(spark):
    rng, order = random.Random(1), TurnOrder()
    roles = rng.choices(
        ["system", "user", "assistant", "tool", "other"], [1, 4, 4, 2, 1], k=200
    )
    turn_numbers = sorted(rng.sample(range(-300, 300), len(roles)))
    df = turns(
        spark, [(7, number, role, "") for number, role in zip(turn_numbers, roles)]
    )
    checked = (
        check_turn_order(df, order, turns_per_part=8).orderBy("position").collect()
    )
    allowed = [order.first, *(order.transitions.get(role, ()) for role in roles)]
    assert [(row.position, row.role, row.in_order) for row in checked] == [
        (position, role, role in allowed[position])
        for position, role in enumerate(roles)
    ]


def test_nulls_ties_and_duplicate_rows_are_formatted_and_flagged(spark):
    rows = [(None, None, None, None), (None, 0, "user", "b"), (None, 0, "user", "a")]
    rows += [(2, 0, "user", "again")] * 2
    examples = {
        row.conv_id: row
        for row in make_examples(spark, rows, HEADING_TEMPLATE).collect()
    }
    assert (
        examples[None].text == "### user: a</turn>\n### user: b</turn>\n### : </turn>\n"
    )
    assert examples[2].text == "### user: again</turn>\n" * 2
    assert [(r.valid, r.first_violation, r.complete) for r in examples.values()] == [
        (0, 1, 0)
    ] * 2


def test_empty_input_yields_no_examples_and_plan_has_no_python_udfs(spark):
    assert make_examples(spark, []).collect() == []
    assert not re.search(
        "Python|Pandas", get_executed_plan(make_examples(spark, [(1, 0, "user", "")]))
    )


@pytest.mark.parametrize(
    "change", [{"turn_end": "##"}, {"turn_start": "1>"}, {"escape": "<"}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
