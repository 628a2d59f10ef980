"""Episode lookups against the show catalog."""

from pyspark.sql import DataFrame

from podtally.operators.downloads import audio_fetches, daily_downloads
from podtally.operators.joins import Lookup, join_lookup
from podtally.operators.players import Players
from podtally.schemas import LISTENER_KEY


def with_catalog(
    df: DataFrame, catalog: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join catalog columns on exact ``episode_id``. Unmatched rows are dropped by default.

    The catalog grows with the data, so its size is checked before broadcasting.
    """
    catalog_lookup = Lookup.of_table(catalog.select("episode_id", *columns))
    return join_lookup(df, catalog_lookup, ["episode_id"], how)


def get_show_listeners(
    events: DataFrame, rules: Players, catalog: DataFrame
) -> DataFrame:
    """Return each show's listeners by ``download_day``. The result may contain duplicates.

    If the catalog is too large to broadcast, fetches are deduplicated into daily downloads
    before the join.
    """
    shows = Lookup.of_table(catalog.select("episode_id", "show_id"))
    df = (audio_fetches if shows.fits_broadcast else daily_downloads)(events, rules)
    return join_lookup(df, shows, ["episode_id"]).select(
        *LISTENER_KEY, "show_id", "download_day"
    )
