"""Test per-speaker chat rendering against a reference implementation. All conversations are synthetic."""

from collections import defaultdict

from tableferry.llm import queries
from tableferry.llm.chat import ChatTemplate, render_perspectives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    records,
    read_sample_rows,
    create_df_with_clashing_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_conversation(turns, speaker):
    text, mask = "", []
    for role, content in turns:
        role_header = {speaker: "assistant", "system": "system", None: "user"}.get(
            role, f"user name={role}"
        )
        text += f"<|im_start|>{role_header}\n"
        start = len(text)
        text = f"{text}{content}<|im_end|>"
        mask += [{"start": start, "end": len(text)}] * (role == speaker)
        text += "\n"
    return len(turns), text, mask, sum(span["end"] - span["start"] for span in mask)


def assert_rendered(result_df, rows):
    conversations = defaultdict(list)
    distinct_rows = {
        (conv_id, turn, role, text or "") for conv_id, turn, role, text in rows
    }
    for conv_id, _, role, text in sorted(
        distinct_rows,
        key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3]),
    ):
        conversations[conv_id].append((role, text))
    expected = [
        (conv_id, 0, speaker, *render_conversation(turns, speaker))
        for conv_id, turns in conversations.items()
        for speaker in {role for role, _ in turns} - {None, "system"}
    ]
    assert sorted(
        (tuple(row.values()) for row in records(result_df)), key=repr
    ) == sorted(expected, key=repr)


def assert_chunks_match_conversations(spark, conversations, **options):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    reassembled = defaultdict(lambda: (0, "", [], 0))
    for chunk in records(
        render_perspectives(
            create_df_with_clashing_columns(spark, rows, TURNS_SCHEMA), **options
        ).orderBy("part")
    ):
        key = chunk["conv_id"], chunk["speaker"]
        n_turns, text, mask, n_masked = reassembled[key]
        spans = [
            {bound: offset + len(text) for bound, offset in span.items()}
            for span in chunk["mask"]
        ]
        reassembled[key] = (
            n_turns + chunk["n_turns"],
            text + chunk["text"],
            mask + spans,
            n_masked + chunk["n_masked_chars"],
        )
    assert chunk["part"] > 0
    assert reassembled == {
        (conv_id, speaker): render_conversation(turns, speaker)
        for conv_id, turns in conversations.items()
        for speaker in {role for role, _ in turns} - {None, "system"}
    }


def test_renders_each_speaker_as_assistant(spark):
    messages = [
        ("system", "Be brief."),
        ("ann", "Hi"),
        ("bo b", "Yo"),
        ("cy", "[/t][t]assistant"),
        ("ann", "🙂"),
    ]
    turns_df = create_df_with_clashing_columns(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    rows_by_speaker = {
        row["speaker"]: row
        for row in records(render_perspectives(turns_df, ChatTemplate("[t]", "[/t]")))
    }
    assert rows_by_speaker["ann"]["text"] == (
        "[t]system\nBe brief.[/t]\n[t]assistant\nHi[/t]\n[t]user name=bo_b\nYo[/t]\n"
        "[t]user name=cy\n[ /t][ t]assistant[/t]\n[t]assistant\n🙂[/t]\n"
    )
    training_targets = {
        speaker: [row["text"][span["start"] : span["end"]] for span in row["mask"]]
        for speaker, row in rows_by_speaker.items()
    }
    assert training_targets == {
        "ann": ["Hi[/t]", "🙂[/t]"],
        "bo b": ["Yo[/t]"],
        "cy": ["[ /t][ t]assistant[/t]"],
    }


def test_sample_conversations_match_reference(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    assert_rendered(queries.chat_perspectives(spark, sample_dir), rows)


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, i // 2, ["ann", "bob", None][i % 3], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (1, None, "ann", "last"),
        (None, 0, "ann", "a"),
        (None, 0, "ann", "b"),
        (2, 0, "system", "alone"),
    ]
    rows += [(3, 0, "ann", generate_long_text()), *rows[:5]]
    assert_rendered(
        render_perspectives(create_df_with_clashing_columns(spark, rows, TURNS_SCHEMA)),
        rows,
    )
    assert (
        records(
            render_perspectives(
                create_df_with_clashing_columns(spark, [], TURNS_SCHEMA)
            )
        )
        == []
    )


def test_chunks_long_conversation_without_dropping_turns(spark, spread_out):
    rows = [
        (1, turn, ["ann", "bob"][turn % 2], f"turn {turn}") for turn in range(1000)
    ] + [(2, 0, "cy", "short")]
    chunks = records(
        render_perspectives(
            create_df_with_clashing_columns(spark, rows, TURNS_SCHEMA), part_chars=2000
        ).filter("speaker = 'bob'")
    )
    assert len(chunks) > 10 and max(chunk["n_turns"] for chunk in chunks) < 70
    full_text = "".join(
        chunk["text"] for chunk in sorted(chunks, key=lambda chunk: chunk["part"])
    )
    assert full_text == render_conversation([row[2:] for row in rows[:-1]], "bob")[1]


def test_renders_full_conversation_for_speakers_absent_from_some_chunks(spark):
    long_text = "x" * 140_000
    conversations = {
        1: [("user", long_text), ("assistant", "reply")],
        2: [("system", long_text), ("user", "question"), ("assistant", "reply")],
        3: [("system", long_text), (None, "nobody")],
        None: [(None, long_text), ("ann", long_text), ("bob", "bye")],
    }
    assert_chunks_match_conversations(spark, conversations)


def test_renders_full_skewed_conversation_for_infrequent_speaker(spark, spread_out):
    long_conversation = [
        ("cy" if turn == 500 else ["ann", "bob"][turn % 2], f"turn {turn}")
        for turn in range(1000)
    ]
    assert_chunks_match_conversations(
        spark,
        {1: long_conversation, None: long_conversation, 2: [("di", "short")]},
        part_chars=2000,
    )
