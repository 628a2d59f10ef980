"""Score clients as bots from behavioural features alone, with labels from the user agent list."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    md5,
    unix_seconds,
)

from podtally.functions.requests import is_full_file_request, is_get, is_probe
from podtally.functions.times import hour_of_day, utc_day
from podtally.models.training import is_held_out, linear_score
from podtally.operators.downloads import filter_valid_timestamps
from podtally.operators.players import Players
from podtally.schemas import DOWNLOAD_KEY, LISTENER_KEY
from podtally.sources.scratch import stage_to_parquet

# Crawlers fetch many episodes once each, in full, at any hour. Human listeners revisit a few
# episodes using range requests.
_FEATURES = (
    "ln(visits)",
    "ln(days)",
    "ln(hours)",
    "ln(1 + active_seconds)",
    "int(visits = 1)",
    "hours / least(visits, 24)",
    "instant / visits",
    "int(instant = visits)",
    "not_get / visits",
    "whole_file / visits",
    "probe / visits",
    "ranged / visits",
    "int(ranged > 0)",
)


def build_client_features(events: DataFrame) -> DataFrame:
    """Build per-client ``features`` from timestamps, HTTP methods, byte ranges and episodes only.

    Features count visits (one episode on one day), so duplicate events have no effect. Active hours
    are stored as a bitmask and visits are pre-aggregated by day, so every aggregate is mergeable.
    """
    request_types = {
        "not_get": ~is_get(),
        "whole_file": is_get() & is_full_file_request(),
        "probe": is_probe(),
        "ranged": ~is_full_file_request() & ~is_probe(),
    }
    hour_bit = call_function("shiftleft", lit(1), hour_of_day("event_ts"))
    visits = (
        filter_valid_timestamps(events)
        .groupBy(*DOWNLOAD_KEY, utc_day("event_ts").alias("day"))
        .agg(
            *[
                bool_or(condition).alias(name)
                for name, condition in request_types.items()
            ],
            bit_or(hour_bit).alias("hour_bits"),
            F.min(unix_seconds("event_ts")).alias("first_second"),
            F.max(unix_seconds("event_ts")).alias("last_second"),
        )
    )
    count_columns = [*request_types, "visits", "instant"]
    daily_stats = visits.groupBy(*LISTENER_KEY, "day").agg(
        *[count_if(name).alias(name) for name in request_types],
        count("*").alias("visits"),
        expr("count_if(first_second = last_second)").alias("instant"),
        bit_or("hour_bits").alias("hour_bits"),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
    )
    client_stats = daily_stats.groupBy(*LISTENER_KEY).agg(
        *[F.sum(name).alias(name) for name in count_columns],
        count("*").alias("days"),
        bit_count(bit_or("hour_bits")).alias("hours"),
        expr("max(last_second) - min(first_second)").alias("active_seconds"),
    )
    return client_stats.selectExpr(
        *LISTENER_KEY, f"array({', '.join(_FEATURES)}) AS features"
    )


def score_clients(events: DataFrame, rules: Players) -> DataFrame:
    """Assign each client a ``bot_score`` from 0 to 1 using logistic regression.

    ``known_bot`` is the label from the user agent list, or null if no rule matches. The model is
    trained on labelled clients that are not ``held_out``. Without both classes, all scores are 0.5.
    """
    clients = stage_to_parquet(
        rules.for_traffic(events)
        .attach(build_client_features(events), "rule_no", "bot")
        .select(
            *LISTENER_KEY,
            expr("if(bot OR rule_no IS NOT NULL, bot, NULL)").alias("known_bot"),
            is_held_out(md5("encoded_ip")).alias("held_out"),
            "features",
        ),
        "clients",
    )
    training = clients.filter("known_bot IS NOT NULL AND NOT held_out").select(
        array_to_vector(col("features")).alias("features"),
        col("known_bot").cast("double").alias("label"),
    )
    score = lit(0.5)
    if training.agg(F.min("label") < F.max("label")).first()[0]:
        model = LogisticRegression(maxIter=20, regParam=0.001).fit(training)
        score = 1 / (1 + exp(-linear_score(model, col("features"))))
    return clients.select(
        *LISTENER_KEY, "known_bot", "held_out", score.alias("bot_score")
    )
