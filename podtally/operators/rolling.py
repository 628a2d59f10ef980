"""Rolling-window deduplication: a counted fetch suppresses others with its key for 24 hours.

Whether a fetch starts a download depends on the previous download's start, so each key's fetches
are scanned in time order. Hot keys with too many fetches for one group are pruned first. Their
consecutive downloads start at nearly the same time of day, so each narrow time-of-day band can
independently determine, across all days, which of its fetches could start a download. Pruned
fetches are added to the count of the preceding retained fetch, so results are unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    col,
    collect_list,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from podtally.functions.times import DAY, HOUR, MICROS, format_time
from podtally.operators.downloads import audio_fetches
from podtally.operators.joins import Lookup, join_lookup
from podtally.operators.players import Players
from podtally.schemas import DOWNLOAD_KEY

_WINDOW_MICROS = DAY * MICROS

# Each band is at most 10,000 times as wide as the previous one, starting from one microsecond.
# Group size is therefore bounded by the number of days rather than the number of requests.
_BAND_WIDTHS = (MICROS // 100, 10 * MICROS, HOUR * MICROS)

_INITIAL_SCAN_STATE = (
    "named_struct('kept', cast(array() AS array<struct<at: long, before: long>>),"
    " 'due', cast(NULL AS long), 'total', 0L)"
)


def find_rolling_downloads(
    events: DataFrame, rules: Players, max_group_rows: int = 50_000
) -> DataFrame:
    """Return one row per rolling download, with ``opened_at`` and its count of audio ``fetches``.

    Keys with more than ``max_group_rows`` events are pruned before they are scanned.
    """
    keyed = events.withColumn("key_hash", xxhash64(*DOWNLOAD_KEY))
    hot_keys = Lookup.of_result(
        keyed.groupBy("key_hash")
        .count()
        .filter(col("count") > max_group_rows)
        .drop("count")
    )
    players = rules.for_traffic(events)

    def select_fetches(join_type: str) -> DataFrame:
        selected_events = join_lookup(keyed, hot_keys, ["key_hash"], join_type)
        return audio_fetches(selected_events, players).selectExpr(
            *DOWNLOAD_KEY, "unix_micros(event_ts) AS at", "1L AS fetches"
        )

    fetches = select_fetches("left_anti")
    if not hot_keys.is_empty:
        hot_key_groups = select_fetches("left_semi").groupBy(*DOWNLOAD_KEY, "at")
        pruned = hot_key_groups.agg(F.sum("fetches").alias("fetches"))
        for band_width in _BAND_WIDTHS:
            pruned = _prune_fetches(pruned, band_width)
        fetches = fetches.unionByName(pruned)
    return _scan_fetches(
        fetches, [], lambda fetch_time, retained_times: fetch_time + _WINDOW_MICROS
    ).select(
        *DOWNLOAD_KEY, format_time(timestamp_micros("at")).alias("opened_at"), "fetches"
    )


def _prune_fetches(fetches: DataFrame, band_width: int) -> DataFrame:
    """Per band, retain each day's first fetch and the first at least 24 hours after a retained one."""

    def next_eligible_time(fetch_time: Column, retained_times: Column) -> Column:
        band_start = fetch_time - pmod(fetch_time, lit(band_width))
        oldest_in_window = array_min(
            F.filter(retained_times, lambda ts: ts > fetch_time - _WINDOW_MICROS)
        )
        return least(band_start, oldest_in_window) + _WINDOW_MICROS

    band = expr(f"pmod(at, {_WINDOW_MICROS}) div {band_width}")
    return _scan_fetches(fetches, [band], next_eligible_time)


def _scan_fetches(
    fetches: DataFrame,
    extra_keys: list[Column],
    next_eligible_time: Callable[[Column, Column], Column],
) -> DataFrame:
    """Scan each group in time order, merging ineligible fetches into the last retained one's count.

    ``next_eligible_time`` takes the times of the fetch just retained and of those retained before
    it, and returns the earliest time at which another fetch can be retained.
    """

    def update_state(state: Column, fetch: Column) -> Column:
        entry = struct(fetch["at"].alias("at"), state["total"].alias("before"))
        updated = state.withField("total", state["total"] + fetch["fetches"])
        return when(fetch["at"] < state["due"], updated).otherwise(
            updated.withField("kept", array_append(state["kept"], entry)).withField(
                "due", next_eligible_time(fetch["at"], state["kept"]["at"])
            )
        )

    sorted_fetches = sort_array(collect_list(struct("at", "fetches")))
    return (
        fetches.groupBy(*DOWNLOAD_KEY, *extra_keys)
        .agg(
            aggregate(sorted_fetches, expr(_INITIAL_SCAN_STATE), update_state).alias(
                "walk"
            )
        )
        .select(*DOWNLOAD_KEY, "walk.kept", "walk.total")
        .selectExpr(
            *DOWNLOAD_KEY,
            "inline(transform(kept, (one, i) ->"
            " struct(one.at, coalesce(get(kept, i + 1).before, total) - one.before AS fetches)))",
        )
    )
