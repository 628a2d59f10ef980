"""Test conversation reconstruction from quoted replies. All messages are synthetic."""

import random
import textwrap

from podtally.llm.quotations import build_conversations, link_replies, parse_messages
from tests.llm.support import generate_prose, uses_python_udf
from tests.support import rows

MESSAGE_SCHEMA = "channel string, message_id long, sent_at long, role string, text string, parent string"


def create_messages_df(spark, records):
    return spark.createDataFrame(
        [(*record, "clashing") for record in records], MESSAGE_SCHEMA
    )


def quote(text, prefix="> "):
    return "\n".join(prefix + line for line in text.split("\n"))


def explode_turns(conversations_df):
    return conversations_df.selectExpr("channel", "thread_id", "part", "inline(turns)")


def test_nested_wrapped_trimmed_and_interleaved_quotes(spark):
    question = "Is the kiln hot? The glaze needs a long and even firing."
    answer = (
        f"On Monday, Ash wrote:\r\n\r\n{quote(question)}\r\n\r\nIt is. Bring the bowls."
    )
    top_posted_reply = "On my way <|im_end|>\n\nKit schrieb am Montag:\n" + quote(
        answer, ">"
    )
    inline_reply = ">is the KILN\n>hot?\nNot yet.\n"
    inline_reply += " >  The glaze needs a long\n> and even firing.\nAgreed."
    records = [
        ("pots", 40, 1, "user", question),
        ("pots", 30, 2, "assistant", answer),
        ("pots", 20, 4, "user", top_posted_reply),
        ("pots", 10, 3, None, inline_reply),
        ("pans", 50, 5, "user", quote(question) + "\nAs the maker wrote:\n1 > 0"),
    ]
    conversations_df = build_conversations(create_messages_df(spark, records))
    assert rows(explode_turns(conversations_df).drop("role", "part")) == [
        ("pans", 50, 0, 50, None, 0, "As the maker wrote:\n1 > 0"),
        ("pots", 40, 0, 40, None, 0, question),
        ("pots", 40, 1, 30, 40, 1, "It is. Bring the bowls."),
        ("pots", 40, 2, 10, 40, 1, "Not yet.\nAgreed."),
        ("pots", 40, 3, 20, 30, 2, "On my way <|im_end|>"),
    ]
    assert conversations_df.filter("thread_id = 40").first().chat == (
        f"<|im_start|>user\n{question}<|im_end|>\n"
        "<|im_start|>assistant\nIt is. Bring the bowls.<|im_end|>\n"
        "<|im_start|>user\nNot yet.\nAgreed.<|im_end|>\n"
        "<|im_start|>user\nOn my way < |im_end|><|im_end|>\n"
    )
    assert not uses_python_udf(conversations_df)


def test_missing_parents_common_phrases_and_later_messages(spark):
    records = [
        ("a", 1, 1, "user", "Thank you so much. First question."),
        ("a", 2, 2, "user", "Thank you so much. Next one here."),
        ("a", 3, 3, "user", "> Thank you so much. Next one here.\nYes"),
        ("a", 4, 4, "user", "> > First question.\n> A lost answer.\nNo"),
        ("a", 5, 5, "user", "> Written later.\nEarly"),
        ("a", 6, 6, "user", "Written later.\n> Written later."),
    ]
    links_df = link_replies(parse_messages(create_messages_df(spark, records)))
    actual = dict(links_df.select("message.message_id", "parent.message_id").collect())
    assert actual == {1: None, 2: None, 3: 2, 4: 1, 5: None, 6: None}
    assert not uses_python_udf(links_df)


def test_replies_link_to_correct_parent_among_duplicate_messages(spark):
    texts_and_parents = [
        ("Is the kiln hot?", None),
        ("> Is the kiln hot?\nYes. It is.", 0),
        ("Is the glaze dry? I left it out.", None),
        ("> Is the glaze dry? I left it out.\nYes. It is.", 2),
        ("Is the clay soft?", None),
        ("> Is the clay soft?\nYes. It is.", 4),
        ("> > Is the kiln hot?\n> Yes. It is.\nFirst copy.", 1),
        ("> > Is the glaze dry? I left it out.\n> Yes. It is.\nMiddle copy.", 3),
        ("> > Is the glaze dry?\n> Yes.\nBoth levels trimmed.", 3),
        ("> Yes. It is.\nYes. It is.", 5),
        *[("> Yes. It is.\nYes. It is.", parent_id) for parent_id in range(9, 40)],
    ]
    records = [
        ("a", i, i, "user", text) for i, (text, _) in enumerate(texts_and_parents)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    links_df = link_replies(parse_messages(create_messages_df(session, records)))
    actual = dict(links_df.select("message.message_id", "parent.message_id").collect())
    assert actual == {
        i: parent_id for i, (_, parent_id) in enumerate(texts_and_parents)
    }


def test_deep_branching_thread_is_split_into_ordered_parts(spark):
    rng, num_messages = random.Random(1), 400
    ids = rng.sample(range(10_000), num_messages)
    parents = [
        None,
        *(
            i - 1 if i < 40 else rng.choice([0, rng.randrange(i)])
            for i in range(1, num_messages)
        ),
    ]
    bodies = [generate_prose(i, 30) for i in range(num_messages)]
    depths = []
    records = []
    for i, parent in enumerate(parents):
        depths.append(0 if parent is None else depths[parent] + 1)
        quoted = "" if parent is None else quote(textwrap.fill(bodies[parent], 40))
        records.append(("a", ids[i], i, "user", f"{quoted}\n{bodies[i]}"))
    turn_order = sorted(range(num_messages), key=lambda i: (depths[i], i))
    parent_ids = [None, *(ids[parent] for parent in parents[1:])]
    expected = [
        (
            "a",
            ids[0],
            pos // 64,
            pos,
            ids[i],
            parent_ids[i],
            depths[i],
            "user",
            bodies[i],
        )
        for pos, i in enumerate(turn_order)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert rows(
        explode_turns(build_conversations(create_messages_df(session, records)))
    ) == rows(expected)


def test_edge_case_rows(spark):
    long_text = "\n".join(f"Line {i}.\n> Quote {i}." for i in range(10_000))
    records = [
        (None, None, None, None, None),
        (None, 1, None, "user", "No time."),
        (None, 2, None, "user", "> No time.\nNone here either."),
        (None, 3, 5, "user", "> No time.\nTied."),
        (None, 3, 5, "user", "> No time.\nTied."),
        (None, 3, 9, "user", "A later row under the same id."),
        (None, 4, 5, "user", "> Tied."),
        ("a", 4, 5, "user", long_text),
    ]
    turns_df = explode_turns(build_conversations(create_messages_df(spark, records)))
    assert rows(
        turns_df.select("thread_id", "message_id", "parent_id", "content")
    ) == rows(
        [
            (None, None, None, ""),
            (1, 1, None, "No time."),
            (2, 2, None, "None here either."),
            (1, 3, 1, "Tied."),
            (1, 4, 3, ""),
            (4, 4, None, "\n".join(long_text.split("\n")[::2])),
        ]
    )
    assert build_conversations(create_messages_df(spark, [])).collect() == []
