"""Attribute generic system player downloads to apps when the look-back is ambiguous or empty."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from podtally.functions.requests import (
    is_full_file_request,
    download_id,
    is_audio_fetch,
    is_probe,
)
from podtally.functions.times import format_time
from podtally.models.training import is_held_out
from podtally.operators.joins import Lookup, join_lookup
from podtally.operators.lookback import find_generic_downloads
from podtally.operators.players import Players
from podtally.schemas import DOWNLOAD_KEY
from podtally.sources.scratch import checkpoint_eagerly

# Each app configures its player's buffering: the chunk size and the interval between requests.
_FEATURES = {
    "largest_piece": "largest_piece",
    "smallest_piece": "smallest_piece",
    "pause": "floor(1.5 * log2(1 + fetch_seconds / nullif(fetches - 1, 0)))",
    "probes": "probes > 0",
    "player": "regexp_replace(user_agent, '[0-9][0-9a-f.]*', '')",
}


def estimate_app_shares(
    events: DataFrame, rules: Players, iterations: int = 10
) -> DataFrame:
    """Estimate each app's share of a generic user agent's downloads by expectation-maximisation.

    Shares are initialised uniformly. Each iteration allocates every download across its candidate
    apps in proportion to their current shares. Downloads with the same candidates are equivalent,
    so they are pre-aggregated into one weighted row per user agent and candidate set.
    """
    candidate_sets = Lookup.of_result(
        find_generic_downloads(events, rules)
        .filter("size(candidates) > 0")
        .groupBy("user_agent", sort_array("candidates.app").alias("apps"))
        .agg(count("*").alias("downloads"))
    )
    allocations = _allocate_downloads(
        candidate_sets.rows.withColumn(
            "weights", F.expr("array_repeat(1D, size(apps))")
        )
    )
    for _ in range(iterations - 1):
        agent_weights = allocations.groupBy("user_agent").agg(
            map_from_entries(collect_list(struct("app", "units"))).alias("units")
        )
        # The lookup adds only one number per candidate app, so the candidate sets bound its size.
        weighted = join_lookup(
            candidate_sets.rows,
            Lookup(agent_weights, 2 * candidate_sets.size),
            ["user_agent"],
        )
        allocations = _allocate_downloads(
            weighted.withColumn("weights", F.expr("transform(apps, a -> units[a])"))
        )
    share = col("units") / F.sum("units").over(Window.partitionBy("user_agent"))
    return allocations.select(
        "user_agent", "app", "candidate_downloads", share.alias("app_share")
    )


def _allocate_downloads(candidate_sets: DataFrame) -> DataFrame:
    return (
        candidate_sets.selectExpr(
            "user_agent",
            "downloads",
            "aggregate(weights, 0D, (total, weight) -> total + weight) AS total",
            "inline(arrays_zip(apps, weights)) AS (app, weight)",
        )
        .groupBy("user_agent", "app")
        .agg(
            F.sum("downloads").alias("candidate_downloads"),
            F.expr("sum(downloads * weight / total)").alias("units"),
        )
    )


def predict_apps(events: DataFrame, rules: Players) -> DataFrame:
    """Predict the app for each generic download from its own requests using naive Bayes.

    ``known_app`` labels downloads with exactly one look-back candidate. The model is trained on
    labelled downloads that are not ``held_out``. If there are none, ``predicted_app`` is null.
    """
    byte_span = F.abs(col("byte_range_end").cast("long") - col("byte_range_start"))
    chunk_size = when(is_audio_fetch() & ~is_full_file_request(), byte_span)
    fetch_time = when(is_audio_fetch(), unix_seconds("event_ts"))
    downloads = find_generic_downloads(
        events,
        rules,
        largest_piece=F.max(chunk_size),
        smallest_piece=F.min(chunk_size),
        fetches=count(fetch_time),
        fetch_seconds=F.max(fetch_time) - F.min(fetch_time),
        probes=count_if(is_probe()),
    )
    features = checkpoint_eagerly(
        downloads.select(
            *DOWNLOAD_KEY,
            format_time("first_ts").alias("event_time"),
            F.expr("if(size(candidates) = 1, candidates[0].app, NULL)").alias(
                "known_app"
            ),
            is_held_out(download_id()).alias("held_out"),
            *[
                F.expr(expr).cast("string").alias(name)
                for name, expr in _FEATURES.items()
            ],
        )
    )
    training = features.filter("known_app IS NOT NULL AND NOT held_out")
    apps = sorted(training.agg(collect_set("known_app")).first()[0])
    output_columns = features.drop(*_FEATURES).columns
    if not apps:
        return features.select(
            *output_columns, lit(None).cast("string").alias("predicted_app")
        )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=2**14
    )
    label = array_position(lit(apps), col("known_app")) - 1
    model = NaiveBayes(smoothing=0.01).fit(
        hasher.transform(training.withColumn("label", label))
    )
    predicted_app = get(lit(apps), col("prediction").cast("int"))
    predictions = model.transform(hasher.transform(features))
    return predictions.select(*output_columns, predicted_app.alias("predicted_app"))
