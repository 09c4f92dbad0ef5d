"""Where each flight stands, followed from the messages that its aircraft sends.

Every micro-batch is reduced to one row per flight, which holds the newest message of each sort, and stored under its
batch id.  Newest is decided by when a message was sent, so rows of several batches merge in any order: late and repeated
messages change nothing, and a batch that runs again after a restart replaces its own rows.  No state is kept between
batches, hence no message is ever too late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FLIGHT = ["AIRLINE", "FLIGHT_NUMBER", "flight_date", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE"]
MESSAGES = ("message_id long, sent_at timestamp, AIRLINE string, FLIGHT_NUMBER long, flight_date date, ORIGIN_AIRPORT string, "
            "SCHEDULED_DEPARTURE int, kind string, delay int")
STATUS_OF = {"out": "departed", "in": "arrived", "cancel": "cancelled", "divert": "diverted"}


def _newest(value: str, among: Column | None = None) -> Column:
    """The value of the newest message, with what is needed to compare it to others."""
    message = F.struct("sent_at", "message_id", F.col(value).alias("value"))
    return F.max(message if among is None else F.when(among, message))


def newest_messages(messages: DataFrame) -> DataFrame:
    """One row per flight: its newest message, and the newest departure and arrival messages that state a delay."""
    stated = F.col("delay").isNotNull()
    return messages.where(F.col("kind").isin(*STATUS_OF)).groupBy(*FLIGHT).agg(
        _newest("kind").alias("last"), _newest("delay", stated & (F.col("kind") == "out")).alias("out"),
        _newest("delay", stated & (F.col("kind") == "in")).alias("in"))


def follow(spark: SparkSession, folder: str, work: str, files_per_trigger: int = 1) -> None:
    """Process every message file present in ``folder``, resuming where an earlier run stopped."""
    def store(batch: DataFrame, batch_id: int) -> None:
        newest_messages(batch).write.mode("overwrite").parquet(f"{work}/newest/batch_id={batch_id}")
    stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
    query = (stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def flight_status(spark: SparkSession, work: str) -> DataFrame:
    """Status, last message time and delays of every flight heard of so far."""
    merged = spark.read.parquet(f"{work}/newest").groupBy(*FLIGHT).agg(*[F.max(c).alias(c) for c in ("last", "out", "in")])
    status = F.create_map(*[F.lit(v) for pair in STATUS_OF.items() for v in pair])[F.col("last.value")]
    return merged.select(*FLIGHT, status.alias("status"), F.col("out.value").alias("departure_delay"),
                         F.col("in.value").alias("arrival_delay"), F.col("last.sent_at").alias("last_sent_at"))


def with_agreement(status: DataFrame, flights: DataFrame) -> DataFrame:
    """Adds ``agrees``: whether a record of the flight table has the same outcome and the same delays.

    ``flights`` has the raw flight columns and ``flight_date``.  Repeated records give no further rows.
    """
    outcome = F.when(F.col("CANCELLED") == 1, "cancelled").when(F.col("DIVERTED") == 1, "diverted").otherwise("arrived")
    recorded = flights.select(*FLIGHT, outcome.alias("status"), F.col("DEPARTURE_DELAY").alias("departure_delay"),
                              F.col("ARRIVAL_DELAY").alias("arrival_delay")).distinct()
    same = [status[c] == recorded[c] for c in [*FLIGHT, "status"]] + [
        status[c].eqNullSafe(recorded[c]) for c in ("departure_delay", "arrival_delay")]
    return status.join(recorded, same, "left").select(*[status[c] for c in status.columns], recorded["status"].isNotNull().alias("agrees"))
