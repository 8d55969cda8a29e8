"""Message topics: encoding rows as JSON messages, and topic or folder sinks.

A message is a ``(key, value)`` pair of strings. Production jobs publish to
Kafka (``format("kafka")``, values as UTF-8 bytes); the same call can target a
folder of Parquet files with ``key`` and ``value`` columns, which is how the jobs
run without a broker. Reading back gives exactly the written pairs.

A broker keeps a message that a repeated batch sends again. Messages may therefore
carry an id that is the same each time, in a header, so that readers can drop repeats.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: JSON writer options: keep null members, as the producers' encoder does.
JSON_WRITE = {"ignoreNullFields": "false"}

#: Column, and header of a published message, that tells repeats of a message from new ones.
MESSAGE_ID = "message_id"


def broker_rows(messages: DataFrame) -> DataFrame:
    """Messages as the rows that Spark's Kafka writer takes: UTF-8 key and value, and the id as a header if there is one."""
    headers = [F.array(F.struct(F.lit(MESSAGE_ID).alias("key"), F.encode(MESSAGE_ID, "UTF-8").alias("value"))).alias("headers")]
    return messages.select(*(F.encode(F.col(name).cast("string"), "UTF-8").alias(name) for name in ("key", "value")),
                           *(headers if MESSAGE_ID in messages.columns else []))


def json_message(cols: list[str | Column]) -> Column:
    """One JSON object with a member per column; nulls are written as null."""
    return F.to_json(F.struct(*cols), JSON_WRITE)


def encode_messages(table: DataFrame, key: str | None = "driver_id", id_col: str | None = "id") -> DataFrame:
    """Rows as JSON messages, keyed by ``key`` (unkeyed when None).

    ``value`` holds one member per column, named as the column. Keeping ``id``
    beside the message lets callers match messages to rows.
    """
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    cols = ([F.col(id_col)] if id_col else []) + [key_col.alias("key"),
                                                  json_message(table.columns).alias("value")]
    return table.select(*cols)


def decode_messages(messages: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Parse JSON message values with a declared schema into typed columns."""
    return messages.select(F.from_json(F.col(value), schema).alias("_m")).select("_m.*")


@dataclass
class Topic:
    """A message destination: a Kafka topic, or a folder when no broker is named."""

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None

    def of_batch(self, batch: int) -> Topic:
        """Where one micro-batch writes: a folder of its own, so a replay replaces it, or the same Kafka topic."""
        return self if self.bootstrap_servers else replace(self, path=os.path.join(self._folder(), f"batch={batch}"))

    def write(self, messages: DataFrame, mode: str = "append") -> None:
        """Write ``(key, value)`` messages, and their ids if they have any."""
        if self.bootstrap_servers:
            (broker_rows(messages).write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
             .option("topic", self.name).save())
            return
        ids = [MESSAGE_ID] if MESSAGE_ID in messages.columns else []
        messages.select(F.col("key").cast("string"), F.col("value").cast("string"), *ids).write.mode(mode).parquet(self._folder())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every message back as ``(key, value)`` strings."""
        if self.bootstrap_servers:
            return (spark.read.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
                    .option("subscribe", self.name).option("startingOffsets", "earliest").load()
                    .select(F.col("key").cast("string"), F.col("value").cast("string")))
        return spark.read.schema("key string, value string").parquet(self._folder()).select("key", "value")

    def _folder(self) -> str:
        if not self.path:
            raise ValueError(f"topic {self.name!r} needs a folder path or bootstrap servers")
        return self.path
