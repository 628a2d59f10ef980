"""Reports that need raw IP addresses, and so run on requests before they are anonymised.

``requests`` is a raw log as returned by ``operators.fields.select_request_fields``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    struct,
    upper,
    when,
)

from podtally.functions.addresses import ipv4_block
from podtally.functions.requests import is_audio_fetch, is_get
from podtally.functions.text import trimmed
from podtally.functions.times import utc_day
from podtally.operators.cleaning import validate_requests, get_accepted_requests
from podtally.operators.datacenters import DatacenterList
from podtally.operators.downloads import find_downloads
from podtally.operators.players import UNKNOWN, Players

RAW_DOWNLOAD_KEY = ("ip", "user_agent", "episode_id")


def count_by_datacenter_owner(
    requests: DataFrame, datacenters: DatacenterList, rules: Players
) -> DataFrame:
    """Count datacenter requests per owner, and how many the user agent rules alone would allow."""
    return (
        datacenters.listed_with_owner(_count_requests_by_address(requests, rules))
        .groupBy("owner_name")
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("addresses"),
            expr("sum(requests - bot_requests)").alias("non_bot_requests"),
        )
    )


def find_bot_subnets(
    requests: DataFrame,
    datacenters: DatacenterList,
    rules: Players,
    min_addresses: int = 2,
) -> DataFrame:
    """Find /24 subnets outside the datacenter list where most requests come from bots."""
    return (
        datacenters.drop_listed(_count_requests_by_address(requests, rules))
        .groupBy(ipv4_block(F.col("ip")).alias("address_block"))
        .agg(
            count("*").alias("addresses"),
            F.sum("requests").alias("requests"),
            F.sum("bot_requests").alias("bot_requests"),
        )
        .filter("address_block IS NOT NULL AND 2 * bot_requests > requests")
        .filter(F.col("addresses") >= min_addresses)
    )


def compute_request_funnel(
    requests: DataFrame, datacenters: DatacenterList, rules: Players
) -> DataFrame:
    """Count the requests removed by each filter and the remaining downloads, per episode."""
    exclusions = {
        "datacenter": F.col("listed"),
        "faulty": F.col("fault_bits") != 0,
        "bot": F.col("bot"),
        "not_get": ~is_get(),
        "no_audio": ~is_audio_fetch(),
    }
    removal_reason = coalesce(
        *[when(condition, name) for name, condition in exclusions.items()]
    )
    is_counted = F.col("removed_as").isNull()
    # Null out the keys of excluded requests so they are pre-aggregated before the shuffle.
    key_cols = (F.col("ip"), F.col("user_agent"), utc_day("event_ts"))
    return (
        rules.for_traffic(requests)
        .attach(validate_requests(requests, datacenters), "bot")
        .withColumn("removed_as", removal_reason)
        .groupBy(
            "episode_id", "removed_as", *[when(is_counted, col) for col in key_cols]
        )
        .agg(count("*").alias("rows"))
        .groupBy("episode_id")
        .agg(
            F.sum("rows").alias("requests"),
            *[
                expr(f"sum(if(removed_as = '{name}', rows, 0))").alias(name)
                for name in exclusions
            ],
            expr("sum(if(removed_as IS NULL, rows - 1, 0))").alias("repeats"),
            count_if(is_counted).alias("downloads"),
        )
    )


def count_by_location(
    requests: DataFrame, datacenters: DatacenterList, rules: Players
) -> DataFrame:
    """Count downloads and listeners by the location of each download's earliest request.

    ``requests`` must include ``request_id``, ``country`` and ``region_code``.
    """
    downloads = find_downloads(
        get_accepted_requests(requests, datacenters),
        rules.for_traffic(requests),
        key=RAW_DOWNLOAD_KEY,
        earliest=F.min(struct("event_ts", "request_id", "country", "region_code")),
    )

    def normalise_code(code: Column) -> Column:
        return coalesce(nullif(trimmed(code), lit("")), lit(UNKNOWN))

    return downloads.groupBy(
        normalise_code(upper("earliest.country")).alias("country"),
        normalise_code(lower("earliest.region_code")).alias("region_code"),
    ).agg(
        count("*").alias("downloads"),
        count_distinct("ip", "user_agent").alias("listeners"),
    )


def _count_requests_by_address(requests: DataFrame, rules: Players) -> DataFrame:
    return (
        rules.for_traffic(requests)
        .attach(requests, "bot")
        .groupBy("ip")
        .agg(count("*").alias("requests"), count_if("bot").alias("bot_requests"))
    )
