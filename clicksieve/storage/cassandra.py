"""Cassandra sink for bot lists. Requires the Spark Cassandra Connector on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clicksieve.settings import TTL_S

EMPTY_ADDRESS = "(empty)"
"""Placeholder for an empty IP address, which Cassandra rejects as a partition key."""


@dataclass(frozen=True)
class CassandraBotList:
    """Sink for a Cassandra table ``(ip text PRIMARY KEY)`` whose rows expire by TTL.

    Pass it to a detector as ``on_bots``. With ``renew``, every write resets the row's TTL;
    otherwise unexpired rows are left unchanged. IPs are bound parameters, so any string is safe.
    """

    keyspace: str
    table: str
    ttl_s: int = TTL_S
    renew: bool = True

    def options(self) -> dict[str, str]:
        return {
            "keyspace": self.keyspace,
            "table": self.table,
            "spark.cassandra.output.ttl": str(self.ttl_s),
            "spark.cassandra.output.ifNotExists": str(not self.renew).lower(),
        }

    def __call__(self, bots_df: DataFrame) -> None:
        writer = bots_df.select("ip").replace("", EMPTY_ADDRESS).write
        writer.save(
            format="org.apache.spark.sql.cassandra", mode="append", **self.options()
        )
