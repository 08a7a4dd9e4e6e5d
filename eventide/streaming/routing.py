"""Rule-driven routing of a message stream by a control table.

Spark has no broadcast state and no order between two streams, so the
control records are kept as a table (appended by whoever publishes
rules) that every micro-batch re-reads for the rules it needs. Messages
and rules share one order column (``seq``). Per micro-batch:

* read the carried state of the previous batch: the latest rule seen and
  the ``seq`` up to which rules were applied (``_carry``);
* take the control rows with ``seq`` in (carried position, batch's
  greatest message ``seq``];
* find each message's latest earlier rule with the bucketed as-of lookup
  over those rows, falling back to the carried rule;
* write routed messages, then the new carry, both once per attempt.

Routing rows are written when their batch runs, so a rule that lands in
the control table later never revises them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import asof_latest
from eventide.streaming.upsert import attempt_path, computed_once, path_exists, read_log

ACTIONS = {"1": "add", "2": "subtract"}


def _carried(spark: SparkSession, root: str, batch_id: int) -> tuple[str | None, int | None]:
    carry = f"{root}/_carry"
    if not path_exists(spark, carry):
        return None, None
    row = (
        read_log(spark, carry)
        .where(F.col("epoch") < batch_id)
        .agg(F.max_by(F.struct("rule", "upto"), "epoch").alias("c"))
        .first()
    )
    if row is None or row["c"] is None:
        return None, None
    return row["c"]["rule"], row["c"]["upto"]


def routing_writer(root: str, control: Callable[[SparkSession], DataFrame]):
    """A ``foreachBatch`` function routing messages by the rules in ``control(spark)`` (``seq, rule``)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        data = batch.where(F.col("value").isNotNull()).select("seq", "value")
        top = data.agg(F.max("seq").alias("m")).first()["m"]
        rule, upto = _carried(spark, root, batch_id)
        if top is None:
            top = upto
        rules = control(spark).select("seq", "rule")
        if upto is not None:
            rules = rules.where(F.col("seq") > F.lit(upto))
        if top is not None:
            rules = rules.where(F.col("seq") <= F.lit(top))
        routed = asof_latest(data, rules, "seq", "rule", "active_rule")
        active = F.coalesce(F.col("active_rule"), F.lit(rule))
        action = F.when(active == "1", F.lit(ACTIONS["1"])).when(active == "2", F.lit(ACTIONS["2"]))
        routed.select("seq", "value", action.alias("action")).where(F.col("action").isNotNull()).write.mode(
            "errorifexists"
        ).parquet(attempt_path(f"{root}/rows", batch_id))
        last = rules.agg(F.max_by("rule", "seq").alias("r")).first()["r"]
        new_rule = last if last is not None else rule
        spark.createDataFrame([(new_rule, top)], "rule string, upto long").write.mode("errorifexists").parquet(
            attempt_path(f"{root}/_carry", batch_id)
        )

    return write


def start_routing(messages: DataFrame, control: Callable[[SparkSession], DataFrame], root: str, checkpoint: str,
                  available_now: bool = True):
    writer = messages.writeStream.foreachBatch(computed_once(routing_writer(root, control))).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def routed_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/rows").drop("epoch")
