"""Input tables, loaded from a folder as the types the operators expect."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from podtally.operators.datacenters import DatacenterList
from podtally.operators.fields import select_request_fields
from podtally.operators.players import RuleList
from podtally.sources.tables import read_table, repartition_if_needed

# Keeps the built-in queries deterministic. Real IP addresses require a secret salt.
EXAMPLE_SALT = "salt"

ACCESS_LOG_MAPPINGS = {"started_at": "timestamp"}


class Inputs:
    """Lazy loader for the input tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    @cached_property
    def events(self) -> DataFrame:
        return self.table("request_events")

    @cached_property
    def access_log(self) -> DataFrame:
        return repartition_if_needed(self.table("access_log"), "request_id")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("episode_catalog")

    @cached_property
    def sources(self) -> DataFrame:
        return self.table("log_sources")

    @cached_property
    def uploads(self) -> DataFrame:
        return repartition_if_needed(self.table("log_uploads"), "upload_id")

    @cached_property
    def rules(self) -> RuleList:
        return RuleList(self.table("agent_rules"))

    @cached_property
    def next_rules(self) -> RuleList:
        return RuleList(self.table("agent_rules_next"))

    @cached_property
    def datacenters(self) -> DatacenterList:
        return DatacenterList(self.table("datacenter_ranges"))

    def requests(self, *extra_cols: str) -> DataFrame:
        """Map the access log to the standard log fields, passing through ``extra_cols``."""
        return select_request_fields(self.access_log, ACCESS_LOG_MAPPINGS, extra_cols)
