"""Cluster unmatched user agents into product families and propose a regex for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    when,
)

from podtally.operators.joins import join_skewed
from podtally.operators.players import RuleList
from podtally.sources.scratch import checkpoint_eagerly

# A word is a standalone run of letters, including any slash that introduces its version.
# URLs and install tokens are skipped.
_WORD_PATTERN = r"\w++://[^\s;)]*+|\w++/[0-9a-fA-F-]{8,}+|\b([A-Za-z]{2,}+\b/?)"


def cluster_unknown_agents(events: DataFrame, rules: RuleList) -> DataFrame:
    """Return each unmatched user agent with its ``family`` and the family's proposed pattern.

    An agent's ``shape`` is its words with versions and tokens removed. Platform words co-occur with
    many products, while a product name is specific to one. Each shape is therefore first labelled
    with its rule or its rarest word, then assigned to the family of whichever of its words occurs
    under the fewest distinct labels. Ties go to the first word that starts the user agent or has a
    version. No pairwise comparison of agents is needed.

    ``known_agents_matched`` counts agents that match an existing rule and also contain the family's
    word; the new rule must go after their rules. An agent with no words forms its own family.
    """
    words = array_distinct(
        array_remove(regexp_extract_all("user_agent", lit(_WORD_PATTERN)), "")
    )
    agents = checkpoint_eagerly(
        rules.classify_agents(events)
        .filter("rule_no IS NOT NULL OR NOT bot")
        .select(
            "user_agent", "rule_no", "requests", array_join(words, " ").alias("shape")
        )
    )
    shape_words = checkpoint_eagerly(
        agents.filter("shape <> ''")
        .groupBy(
            "shape", coalesce(col("rule_no").cast("string"), lit("")).alias("rule")
        )
        .agg(count("*").alias("agents"))
        .selectExpr("*", "posexplode(split(shape, ' ')) AS (position, token)")
        .withColumn("is_remark", expr("position > 0 AND NOT endswith(token, '/')"))
        .withColumn("spelling", substring_index("token", "/", 1))
        .withColumn("word", lower("spelling"))
    )
    members = join_skewed(
        agents.filter("rule_no IS NULL"),
        _assign_shape_families(shape_words),
        ["shape"],
        "left",
    ).withColumn("family", coalesce("word", concat(lit("="), "user_agent")))
    members = checkpoint_eagerly(members)

    alternation = array_join(sort_array(collect_set("spelling")), "|")
    escaped_agent = regexp_replace(F.min("user_agent"), r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    pattern = (
        when(alternation == "", concat(lit("^"), escaped_agent, lit("$")))
        .when(
            alternation.contains("|"), concat(lit(r"\b(?:"), alternation, lit(r")\b"))
        )
        .otherwise(concat(lit(r"\b"), alternation, lit(r"\b")))
    )
    families = members.groupBy("family").agg(
        pattern.alias("proposed_pattern"),
        count("*").alias("family_agents"),
        F.sum("requests").alias("family_requests"),
        coalesce(F.max("known_agents"), lit(0)).alias("known_agents_matched"),
    )
    return join_skewed(
        members.select("user_agent", "requests", "family"), families, ["family"]
    )


def _assign_shape_families(shape_words: DataFrame) -> DataFrame:
    """Select the ``word`` that identifies the product for each unmatched shape."""
    shape_key = ["shape", "rule"]
    rarest_words = (
        join_skewed(shape_words, shape_words.groupBy("word").count(), ["word"])
        .groupBy(shape_key)
        .agg(F.min(struct("count", "position", "word"))["word"].alias("rarest"))
    )
    word_stats = (
        shape_words.join(rarest_words, shape_key)
        .groupBy("word")
        .agg(
            expr("count(DISTINCT if(rule = '', rarest, rule))").alias("products"),
            expr("sum(if(rule = '', 0, agents))").alias("known_agents"),
        )
    )
    ranking_columns = ["products", "is_remark", "position"]
    best_word = F.min(struct(*ranking_columns, "word", "spelling", "known_agents"))
    return (
        join_skewed(shape_words.filter("rule = ''"), word_stats, ["word"])
        .groupBy("shape")
        .agg(best_word.alias("choice"))
        .select("shape", "choice.word", "choice.spelling", "choice.known_agents")
    )
