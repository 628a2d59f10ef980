"""Classify user agents into players using an ordered rule list, and filter out bots."""

import json
import re
from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    row_number,
    when,
)

from podtally.errors import RuleListError
from podtally.operators.columns import with_columns_no_pushdown
from podtally.operators.joins import (
    Lookup,
    get_broadcast_limit,
    join_lookup,
    estimate_row_bytes,
)
from podtally.sources.scratch import checkpoint_eagerly

UNKNOWN = "Unknown"
PLAYER_NAMES = ("app", "device", "os")
PLAYER_COLUMNS = {
    "rule_no": "long",
    **dict.fromkeys(PLAYER_NAMES, "string"),
    "bot": "boolean",
    "label": "string",
}

# Pattern for the built-in rule that classifies a blank user agent as a bot.
BLANK_AGENT_PATTERN = r"^(|\s+)$"

# Codegen is limited to this many rules. Any remaining rules are evaluated in additional chunks.
_RULES_PER_CHUNK = 500

# Java's \b treats any Unicode letter as a word character. These are ASCII-only \b and \B.
_ASCII_WORD_BOUNDARIES = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
}
_ESCAPE_OR_CLASS = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]", re.DOTALL
)


class Rule(NamedTuple):
    rule_no: int | None
    patterns: list[str]
    app: str = UNKNOWN
    device: str = UNKNOWN
    os: str = UNKNOWN
    bot: bool = False

    @property
    def label(self) -> str:
        """The label used in download reports: the app if known, otherwise the device and OS."""
        return self.app if self.app != UNKNOWN else f"{self.device}.{self.os}"


_BLANK_AGENT_RULE = Rule(None, [BLANK_AGENT_PATTERN], bot=True)
_NO_MATCH_RULE = Rule(None, [])


class RuleList:
    """A validated list of player and bot classification rules.

    The lowest ``rule_no`` with a pattern matching anywhere in the user agent takes precedence. The
    built-in blank-agent rule is evaluated right after the first rule. Unmatched agents are not bots.

    The methods of this class match row by row, which suits streams and data that is already
    deduplicated by user agent. For other batches use :meth:`for_traffic`.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select(
            "rule_no",
            coalesce(array_compact("user_agents"), array()).alias("patterns"),
            *[coalesce(name, lit(UNKNOWN)).alias(name) for name in PLAYER_NAMES],
            coalesce("bot", lit(False)).alias("bot"),
        )
        rules = sorted(
            (Rule(*row) for row in self.table.collect()), key=lambda rule: rule.rule_no
        )
        _validate_patterns(table.sparkSession, rules)
        self._rules = [*rules[:1], _BLANK_AGENT_RULE, *rules[1:]]

    def for_traffic(self, traffic: DataFrame) -> "Players":
        """Return the fastest classifier for ``traffic`` and any DataFrame derived from it."""
        return self if traffic.isStreaming else PlayerIndex(self, traffic)

    def classify_agents(self, traffic: DataFrame) -> DataFrame:
        """Return one row per distinct user agent, with its player and ``requests`` count."""
        agents = traffic.groupBy("user_agent").agg(count("*").alias("requests"))
        return self.attach(agents).select("user_agent", *PLAYER_COLUMNS, "requests")

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given player columns (all by default) based on each row's ``user_agent``."""
        return self.describe(
            with_columns_no_pushdown(df, _match=self.first_match()), *columns
        )

    def drop_bots(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose user agent is a bot."""
        return self.attach(df, "bot").filter("NOT bot").drop("bot")

    def first_match(self) -> Column:
        """Return the index of the first rule that matches ``user_agent``."""
        branches = [
            f"WHEN {_matches(rule)} THEN {index}"
            for index, rule in enumerate(self._rules)
        ]
        chunks = _combine_in_chunks(
            branches, lambda chunk: f"CASE {' '.join(chunk)} END"
        )
        return coalesce(*chunks, lit(len(self._rules)))

    def player_column(self, name: str) -> Column:
        """Look up one player column from the rule at index ``_match``."""
        values = json.dumps(
            [getattr(rule, name) for rule in [*self._rules, _NO_MATCH_RULE]]
        )
        return get(from_json(lit(values), f"array<{PLAYER_COLUMNS[name]}>"), "_match")

    def describe(self, matched: DataFrame, *columns: str) -> DataFrame:
        """Replace the ``_match`` index with the given player columns (all by default)."""
        player_columns = {
            name: self.player_column(name) for name in columns or PLAYER_COLUMNS
        }
        return matched.withColumns(player_columns).drop("_match")

    def all_matches(self) -> Column:
        """Return the ``rule_no`` of every rule matching ``user_agent``, regardless of precedence."""
        case_exprs = [
            f"CASE WHEN {_matches(rule)} THEN {rule.rule_no}L END"
            for rule in self._rules
            if rule is not _BLANK_AGENT_RULE
        ]
        chunks = _combine_in_chunks(
            case_exprs, lambda chunk: f"array({', '.join(chunk)})"
        )
        return array_compact(concat(array().cast("array<long>"), *chunks))

    def patterns(self) -> DataFrame:
        """Return one row per pattern, including the built-in one, numbered in evaluation order."""
        rule_patterns = self.table.select(
            "*", posexplode("patterns").alias("position", "pattern")
        )
        in_first_rule = col("rule_no") == lit(self._rules[0].rule_no)
        built_in = self.table.sparkSession.range(1).select(
            lit(2).alias("section"),
            lit(BLANK_AGENT_PATTERN).alias("pattern"),
            *[
                lit(getattr(_BLANK_AGENT_RULE, name)).alias(name)
                for name in (*PLAYER_NAMES, "bot")
            ],
        )
        order = row_number().over(Window.orderBy("section", "rule_no", "position"))
        return (
            rule_patterns.withColumn("section", when(in_first_rule, 1).otherwise(3))
            .unionByName(built_in, allowMissingColumns=True)
            .select(
                order.alias("try_order"), "rule_no", "pattern", *PLAYER_NAMES, "bot"
            )
        )


class PlayerIndex:
    """A lookup table of a batch's distinct user agents, each matched against the rules once.

    Evaluating the rules costs about 100 times as much as a hash lookup, and agents repeat
    heavily. The index size is measured while it is checkpointed. If it is too large to broadcast,
    only the most frequent agents are broadcast and the rest are matched row by row. The traffic
    is not shuffled in either case, so skew towards a few agents does not matter.
    """

    def __init__(self, rules: RuleList, traffic: DataFrame):
        self._rules = rules
        agent_counts = traffic.groupBy("user_agent").agg(count("*").alias("requests"))
        matched = with_columns_no_pushdown(agent_counts, _match=rules.first_match())
        row_bytes = estimate_row_bytes(matched.schema)
        is_bot = rules.player_column("bot")
        metrics = Observation()
        self._agents = checkpoint_eagerly(
            matched.observe(
                metrics,
                F.sum("requests").alias("requests"),
                F.sum(row_bytes).alias("size"),
                F.sum(when(is_bot, row_bytes)).alias("bot_size"),
            )
        )
        self.requests = metrics.get["requests"] or 0
        # Size bots separately: their cardinality stays low when install tokens inflate the rest.
        bots = self._agents.filter(is_bot).select("user_agent")
        self._bots = Lookup(bots, metrics.get["bot_size"] or 0)
        self._all = Lookup(self._agents.drop("requests"), metrics.get["size"] or 0)

    def for_traffic(self, traffic: DataFrame) -> "PlayerIndex":
        """Return this index. ``traffic`` must derive from the data the index was built on."""
        return self

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given player columns (all by default) based on each row's ``user_agent``."""
        if self._all.fits_broadcast:
            return self._rules.describe(
                join_lookup(df, self._all, ["user_agent"]), *columns
            )
        # Each agent's share of the broadcast size limit is proportional to its request count.
        limit = get_broadcast_limit(df.sparkSession)
        byte_budget = col("requests") * (limit / max(self.requests, 1))
        frequent_agents = self._agents.filter(
            estimate_row_bytes(self._agents.schema) <= byte_budget
        )
        agent_lookup = Lookup(
            frequent_agents.selectExpr("user_agent", "_match AS _known"), limit
        )
        matched = with_columns_no_pushdown(
            join_lookup(df, agent_lookup, ["user_agent"], "left"),
            _match=coalesce("_known", self._rules.first_match()),
        )
        return self._rules.describe(matched.drop("_known"), *columns)

    def drop_bots(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose user agent is a bot."""
        if self._bots.fits_broadcast:
            return join_lookup(df, self._bots, ["user_agent"], "left_anti")
        return self.attach(df, "bot").filter("NOT bot").drop("bot")


class PartialIndex(PlayerIndex):
    """An index reused for similar traffic. Missing agents fall back to row-by-row matching."""

    def __init__(self, index: PlayerIndex):
        vars(self).update(vars(index))

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add the given player columns (all by default) based on each row's ``user_agent``."""
        if not self._all.fits_broadcast:
            return super().attach(df, *columns)
        # Drop null agents for consistency with the inner join of an index built on these rows.
        non_null_rows = df.filter("user_agent IS NOT NULL")
        agent_lookup = Lookup(
            self._all.rows.withColumnRenamed("_match", "_known"), self._all.size
        )
        matched = with_columns_no_pushdown(
            join_lookup(non_null_rows, agent_lookup, ["user_agent"], "left"),
            _match=coalesce("_known", self._rules.first_match()),
        )
        return self._rules.describe(matched.drop("_known"), *columns)

    def drop_bots(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose user agent is a bot."""
        return self.attach(df, "bot").filter("NOT bot").drop("bot")


Players = RuleList | PlayerIndex


def with_player(events: DataFrame, rules: Players) -> DataFrame:
    """Add ``app``, ``device``, ``os`` and ``bot`` to every event of a batch or a stream."""
    return rules.for_traffic(events).attach(events, *PLAYER_NAMES, "bot")


def without_bots(events: DataFrame, rules: Players) -> DataFrame:
    """Remove bot events from a batch or a stream."""
    return rules.for_traffic(events).drop_bots(events)


def _combine_in_chunks(
    terms: list[str], combine: Callable[[list[str]], str]
) -> list[Column]:
    """Combine SQL terms in chunks, wrapping all but the first in a lambda to bypass codegen."""
    chunks = [
        combine(terms[i : i + _RULES_PER_CHUNK])
        for i in range(0, len(terms), _RULES_PER_CHUNK)
    ]
    interpreted_chunks = [
        f"transform(array(0), unused -> {chunk})[0]" for chunk in chunks[1:]
    ]
    return list(map(expr, [*chunks[:1], *interpreted_chunks]))


def _to_java_regex(pattern: str) -> str:
    """Adapt a pattern to behave as in other engines: ASCII word boundaries, LF-only line endings."""
    return "(?d)" + _ESCAPE_OR_CLASS.sub(
        lambda match: _ASCII_WORD_BOUNDARIES.get(match[0], match[0]), pattern
    )


def _matches(rule: Rule) -> str:
    """Build a SQL predicate that tests ``user_agent`` for any of the rule's patterns.

    Hex literals pass any pattern through the SQL parser unchanged, regardless of its escaping and
    variable substitution settings.
    """
    literals = [
        f"CAST(X'{_to_java_regex(pattern).encode().hex()}' AS STRING)"
        for pattern in rule.patterns
    ]
    return " OR ".join(f"user_agent RLIKE {literal}" for literal in literals) or "false"


def _validate_patterns(spark: SparkSession, rules: list[Rule]) -> None:
    compile_pattern = spark._jvm.java.util.regex.Pattern.compile
    for rule in rules:
        for pattern in rule.patterns:
            try:
                compile_pattern(pattern)
            except (IllegalArgumentException, Py4JJavaError) as error:
                raise RuleListError(
                    f"Rule {rule.rule_no}: {pattern!r} is no regular expression."
                ) from error
