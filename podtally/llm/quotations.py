"""Build chat conversations from email or forum messages by matching quotes, in pure Spark SQL.

Messages have a ``channel``, a ``message_id``, a ``sent_at`` of any orderable type, a ``role`` and a
``text``. No reply headers are needed. Passages are compared sentence by sentence, ignoring case
and line breaks, so rewrapped or trimmed quotes still match.

Rows are deduplicated by channel and id, keeping the earliest. Null channels and ids are treated as
regular values, and null text as empty. A message with a null timestamp sorts first, so it never
has a parent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from podtally.llm.arrays import let_bind
from podtally.operators.columns import with_columns_no_pushdown
from podtally.operators.joins import join_skewed
from podtally.sources.scratch import stage_to_parquet

# Matches the end of a quote attribution line from English, German, French and Spanish mail clients.
_ATTRIBUTION = r"(?:wrote|writes|schrieb[^:]{0,80}|a écrit ?|escribió):\s*$"
_QUOTE_PREFIX = r"^[ \t]*>[> \t]*"


def build_conversations(messages: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Return one row per conversation ``part``, each with at most ``turns_per_part`` turns.

    A conversation is a root message and all its descendants. It is identified by the root's
    ``channel`` and its id as ``thread_id``. The ``turns`` are ordered by reply depth, then
    timestamp and id, so a reply always follows its parent. Each turn has a ``position``,
    ``message_id``, ``parent_id``, ``depth``, ``role`` and ``content`` with quotes removed.
    ``chat`` renders the same turns as ChatML, defaulting null roles to ``user`` and escaping
    ChatML special tokens in the content.
    """
    parsed = stage_to_parquet(parse_messages(messages), "messages")
    numbered = _number_turns(_resolve_threads(link_replies(parsed)))
    turn = struct(
        "position",
        col("message.message_id"),
        col("parent.message_id").alias("parent_id"),
        "depth",
        "role",
        "content",
    )
    return (
        numbered.join(parsed.select("message", "role", "content"), "message")
        .groupBy("root", floor(col("position") / turns_per_part).alias("part"))
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "root.channel",
            col("root.message_id").alias("thread_id"),
            "part",
            "turns",
            array_join(transform("turns", _format_chat_turn), "").alias("chat"),
        )
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return each ``message`` with its ``role``, unquoted ``content`` and hashed ``passages``.

    A passage has a quote ``level`` (0 for unquoted text), a ``digest`` and a ``length``.
    ``message`` is a struct of channel, timestamp and id, and sorts in that order.
    """
    version = struct("sent_at", coalesce("text", lit("")).alias("text"), "role")
    deduped = messages.groupBy("channel", "message_id").agg(F.min(version).alias("row"))
    return with_columns_no_pushdown(
        deduped, lines=_parse_lines(col("row.text"))
    ).select(
        struct("channel", "row.sent_at", "message_id").alias("message"),
        "row.role",
        btrim(
            array_join(
                F.filter("lines", lambda line: line["level"] == 0)["text"], "\n"
            ),
            lit(" \t\n"),
        ).alias("content"),
        _split_passages(col("lines"), col("channel")).alias("passages"),
    )


def link_replies(parsed: DataFrame) -> DataFrame:
    """Return each ``message`` with the ``parent`` it replies to, or null if there is none.

    A quoted passage adds to the score of every source message, meaning one in the same channel
    that contains it unquoted. Its weight is its length divided by the number of sources. The parent
    is the highest-scoring earlier message at the lowest quote level, so a missing direct parent
    falls back to the message it quoted. Ties go to the candidate whose own quotes overlap most
    with the reply's next quote level, then to the latest.

    To avoid pairing replies with every source, candidates are limited to each passage's earliest
    source and the latest earlier source for each of the quote's :func:`_blocking_keys`.
    """
    passages = parsed.select("message", inline("passages"))
    unquoted = passages.filter("level = 0")
    first_sources = unquoted.groupBy("digest").agg(
        F.min("message").alias("parent"), count("*").alias("authors")
    )
    # Integer weights sum to the same value in any order, which keeps ties deterministic.
    quotes = stage_to_parquet(
        join_skewed(passages.filter("level > 0"), first_sources, ["digest"])
        .filter("parent < message AND parent.channel <=> message.channel")
        .filter("message.sent_at IS NOT NULL")
        .withColumn("weight", expr("1000L * length div authors"))
        .groupBy("message", "level", "parent")
        .agg(
            expr("sum(if(authors = 1, weight, 0)) AS weight"),
            expr(
                "collect_list(if(authors > 1, struct(digest, weight), NULL)) AS shared"
            ),
        ),
        "quotes",
    )
    parents = (
        quotes.selectExpr("message", "level", "parent", "weight", "0 AS echoes")
        .union(
            _score_shared_passages(
                quotes, unquoted, parsed.select("message", "passages")
            )
        )
        .groupBy("message", "level", "parent")
        .agg(F.sum("weight").alias("weight"), F.max("echoes").alias("echoes"))
        .groupBy("message")
        .agg(expr("max(struct(-level, weight, echoes, parent)).parent AS parent"))
    )
    return parsed.select("message").join(parents, "message", "left")


def _score_shared_passages(
    quotes: DataFrame, unquoted: DataFrame, messages: DataFrame
) -> DataFrame:
    """Score candidate parents on the quoted passages that have multiple source messages.

    ``echoes`` counts the candidate's own quotes that reappear at the reply's next quote level.
    """

    def digests_at(level: Column | int) -> Column:
        return F.filter("passages", lambda passage: passage["level"] == level)["digest"]

    replies = (
        quotes.groupBy("message", "level")
        .agg(
            expr("flatten(collect_list(shared)) shared"),
            expr("collect_list(parent) firsts"),
        )
        .filter("size(shared) > 0")
        .join(messages, "message")
        .withColumns(
            {"said": digests_at(col("level")), "cited": digests_at(col("level") + 1)}
        )
    )
    replies = stage_to_parquet(replies.drop("passages"), "open-replies")
    shared_digests = replies.select(explode("shared.digest").alias("digest")).distinct()
    sources = join_skewed(unquoted, shared_digests, ["digest"]).select("message")
    sources = messages.join(sources, "message", "left_semi")
    sources = sources.select(
        "message", digests_at(0).alias("said"), digests_at(1).alias("cited")
    )
    sources = stage_to_parquet(sources, "authors")

    key = explode(_blocking_keys(col("said"), col("cited"))).alias("clue")
    latest = _link_latest_source(
        replies.select(key, "message", "level").union(
            sources.select(key, "message", lit(0))
        )
    )
    latest = latest.groupBy("message", "level").agg(
        collect_set("parent").alias("latest")
    )
    candidates = replies.join(latest, ["message", "level"]).withColumn(
        "parent", explode(array_union("firsts", "latest"))
    )
    parents = messages.select(
        col("message").alias("parent"),
        digests_at(0).alias("wrote"),
        digests_at(1).alias("quoted"),
    )
    matched = "filter(shared, passage -> array_contains(wrote, passage.digest))"
    return (
        join_skewed(candidates, parents, ["parent"])
        .filter("arrays_overlap(said, wrote) AND parent.channel <=> message.channel")
        .selectExpr(
            "message",
            "level",
            "parent",
            f"aggregate({matched}, 0L, (total, passage) -> total + passage.weight) AS weight",
            "size(array_intersect(cited, quoted)) AS echoes",
        )
    )


def _blocking_keys(body: Column, quoted: Column) -> Column:
    """Build a message's blocking keys from its ``body`` and ``quoted`` passage digests.

    Quotes may be trimmed, so each side is hashed both as a whole and per passage. Each hash is
    emitted on its own and combined with the hash of the entire other side.
    """

    def hash_side(tag: Column, side: Column, other: Column) -> Column:
        keys = transform(array_append(side, xxhash64(side)), lambda x: xxhash64(x, tag))
        return let_bind(
            xxhash64(other),
            lambda other_key: concat(
                keys, transform(keys, lambda x: xxhash64(x, other_key))
            ),
        )

    return concat(
        hash_side(lit("said"), body, quoted), hash_side(lit("cited"), quoted, body)
    )


def _link_latest_source(keyed: DataFrame) -> DataFrame:
    """Set each quote row's ``parent`` to the latest earlier level-0 message with its blocking key.

    Hot keys are split across range partitions, carrying forward the last source of earlier ranges.
    """
    order = ("message", desc("level"))
    ranged = keyed.repartitionByRange("clue", *order).withColumn(
        "range", spark_partition_id()
    )
    ranged = stage_to_parquet(ranged, "clue-ranges")
    source = when(col("level") == 0, col("message"))
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    latest = ranged.groupBy("clue", "range").agg(F.max(source).alias("last"))
    previous = F.max("last").over(preceding.partitionBy("clue").orderBy("range"))
    carryover = latest.select("clue", "range", previous.alias("handed")).filter(
        "handed IS NOT NULL"
    )
    latest_in_range = F.max(source).over(
        preceding.partitionBy("clue", "range").orderBy(*order)
    )
    joined = ranged.join(carryover, ["clue", "range"], "left")
    return joined.withColumn("parent", coalesce(latest_in_range, "handed")).filter(
        "level > 0"
    )


def _parse_lines(text: Column) -> Column:
    """Split text into lines with their quote ``level``, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        return let_bind(
            regexp_extract(line, _QUOTE_PREFIX, 0),
            lambda prefix: struct(
                regexp_count(prefix, lit(">")).alias("level"),
                substr(line, length(prefix) + 1).alias("text"),
            ),
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            max_level = greatest(
                *[get(lines, i + offset)["level"] for offset in (0, 1, 2)]
            )
            return (max_level > line["level"]) & line["text"].rlike(_ATTRIBUTION)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    return let_bind(transform(split(text, r"\r\n?|\n"), parse_line), drop_attributions)


def _split_passages(lines: Column, channel: Column) -> Column:
    """Split lines into distinct hashed passages.

    Consecutive lines at one quote level form a block, which is split on sentence boundaries and
    blank lines.
    """

    def split_block(start: Column, end: Column) -> Column:
        block = lower(array_join(F.slice(lines, start + 1, end - start)["text"], "\n"))
        sentences = split(regexp_replace(block, r"\n[ \t]*+\n", ". "), r"[.!?](?:\s|$)")
        return transform(
            array_remove(transform(sentences, _normalise_sentence), ""),
            lambda sentence: struct(
                lines[start]["level"].alias("level"),
                xxhash64(channel, sentence).alias("digest"),
                length(sentence).alias("length"),
            ),
        )

    def mark_block_start(line: Column, i: Column) -> Column:
        return when(~get(lines, i - 1)["level"].eqNullSafe(line["level"]), i)

    def split_all_blocks(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: split_block(
                start, coalesce(get(starts, i + 1), size(lines))
            ),
        )

    blocks = let_bind(
        array_compact(transform(lines, mark_block_start)), split_all_blocks
    )
    return let_bind(
        sort_array(flatten(blocks)),
        lambda passages: F.filter(
            passages, lambda x, i: ~get(passages, i - 1).eqNullSafe(x)
        ),
    )


def _normalise_sentence(sentence: Column) -> Column:
    return btrim(regexp_replace(sentence, r"\s{2,}|[^\S ]", " "), lit(" .!?"))


def _resolve_threads(links: DataFrame) -> DataFrame:
    """Add each message's ``root`` and ``depth`` by pointer jumping, doubling the hop each pass."""
    state = links.select(
        "*",
        coalesce("parent", "message").alias("root"),
        isnotnull("parent").cast("long").alias("depth"),
        isnull("parent").alias("settled"),
    )
    while (
        not (state := stage_to_parquet(state, "threads"))
        .filter("NOT settled")
        .isEmpty()
    ):
        ancestors = state.select(
            col("message").alias("root"),
            struct("root", "depth", "settled").alias("above"),
        )
        advanced = join_skewed(
            state.filter("NOT settled"), ancestors, ["root"]
        ).selectExpr(
            "message", "parent", "above.root", "depth + above.depth", "above.settled"
        )
        state = state.filter("settled").union(advanced)
    return state.drop("settled")


def _number_turns(threads: DataFrame) -> DataFrame:
    """Number each thread's turns. Long threads are numbered per range partition, then offset."""
    order = ("depth", "message")
    ranged = threads.repartitionByRange("root", *order).withColumn(
        "range", spark_partition_id()
    )
    ranged = stage_to_parquet(ranged, "thread-ranges")
    offset = F.sum("count").over(Window.partitionBy("root").orderBy("range")) - col(
        "count"
    )
    offsets = (
        ranged.groupBy("root", "range")
        .count()
        .select("root", "range", offset.alias("shift"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("root", "range").orderBy(*order)
    )
    position = col("shift") + row_number - 1
    return ranged.join(offsets, ["root", "range"]).withColumn("position", position)


def _format_chat_turn(turn: Column) -> Column:
    role, content = (
        replace(text, lit("<|"), lit("< |"))
        for text in (coalesce(turn["role"], lit("user")), turn["content"])
    )
    return concat(lit("<|im_start|>"), role, lit("\n"), content, lit("<|im_end|>\n"))
