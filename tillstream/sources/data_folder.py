"""Readers for a folder containing the stored logs of all feeds and their lookup files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.classify import parse_gateway_messages
from tillstream.operators.decode import FEEDS, decode_orders, decode_payments
from tillstream.operators.ip_ranges import AddressRules, load_rules
from tillstream.operators.lookup import Lookup
from tillstream.operators.provinces import load_dictionary
from tillstream.sources.lines import read_lines
from tillstream.sources.logs import StoredLog

POSITION_SCHEMA = "topic string, partition_no bigint, next_seq bigint"
SNAPSHOT_SCHEMA = "store_key string, field string, value string"


@dataclass(frozen=True)
class DataFolder:
    """The Parquet tables under ``path``, each named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def _table(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def log(self, feed: str, batch_bytes: int | None = None) -> StoredLog:
        """Return the stored log for the 'recharge', 'payment' or 'order' feed."""
        return StoredLog(self.spark, self._table(f"{feed}_log"), batch_bytes)

    def records(self, feed: str) -> DataFrame:
        """Read the raw records of one feed."""
        return self.log(feed).records()

    def feeds(self, *names: str) -> dict[str, DataFrame]:
        """Read the raw records of the named feeds (all by default), keyed by feed name."""
        return {feed: self.records(feed) for feed in names or FEEDS}

    def messages(self) -> DataFrame:
        """Read and classify the valid gateway messages."""
        return parse_gateway_messages(self.records("recharge"))

    def payments(self) -> DataFrame:
        """Read the valid payments."""
        return decode_payments(self.records("payment"))

    def orders(self) -> DataFrame:
        """Read the valid shop orders."""
        return decode_orders(self.records("order"))

    def province_lines(self, update: bool = False) -> DataFrame:
        """Read the lines of the province dictionary, or of its update file if ``update`` is set."""
        name = "province_update_lines" if update else "province_lines"
        return read_lines(self.spark, self._table(name))

    def dictionary(self, update: bool = False) -> Lookup:
        """Load the province dictionary, or its update file if ``update`` is set."""
        return load_dictionary(self.province_lines(update))

    def rules(self, update: bool = False) -> AddressRules:
        """Load the IP address rules, or their next version if ``update`` is set."""
        name = "ip_rule_update_lines" if update else "ip_rule_lines"
        return load_rules(read_lines(self.spark, self._table(name)))

    def start_positions(self) -> DataFrame:
        """Read the offsets at which a previous consumer stopped, per topic and partition."""
        return self.spark.read.schema(POSITION_SCHEMA).parquet(
            self._table("start_positions")
        )

    def store_snapshot(self) -> DataFrame:
        """Read the previous consumer's key-value store snapshot. An entry may span several rows."""
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(
            self._table("store_snapshot")
        )
