"""Shuffle metrics and synthetic address data for the scale tests."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    for key in "autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold":
        session.conf.set(f"spark.sql.{key}", "-1")
    return session


@contextmanager
def count_shuffled_rows(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the shuffle records written by jobs in the block, using an event log in ``folder``.

    The yielded counter's ``rows`` entry is only populated after the block exits.
    """
    context = spark._jsc.sc()
    jvm = spark._jvm
    shuffle_metrics = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield shuffle_metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if "Task Metrics" in event:
            shuffle_metrics["rows"] += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


def make_address_grid(
    spark: SparkSession, num_streets: int = 100, houses_per_street: int = 40
) -> DataFrame:
    """Generate synthetic address lines on parallel streets 200 m apart, with a house every 40 m."""
    return spark.range(0, num_streets * houses_per_street, 1, 2).selectExpr(
        "id as line_id",
        "1L as site_id",
        "string(id) as oi",
        f"string(id % {houses_per_street} + 1) as hnr",
        "string(null) as adz",
        f"string(33300000 + id % {houses_per_street} * 40) as eee",
        f"string(6000000 + id div {houses_per_street} * 200) as nnn",
        f"'Weg ' || id div {houses_per_street} as stn",
        "'12345' as plz",
        "'Neustadt' as onm",
        "'Mitte' as pot",
    )


def as_changes(addresses_df: DataFrame, change_type: str) -> DataFrame:
    timestamps = (
        f"timestamp'2024-01-01' as {name}" for name in ("changed_at", "received_at")
    )
    return addresses_df.selectExpr(
        "line_id as change_id",
        *timestamps,
        f"'{change_type}' as nba",
        "* except (line_id)",
    )
