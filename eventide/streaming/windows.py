"""Windows on a stream that are emitted as they close, exact per row.

Spark's own watermark drops late rows silently and judges them by the
micro-batch before, so it can neither fire a window again for a late row
nor hand on the rows that come too late. Here each micro-batch does the
following:

* the greatest event time so far tells for every row whether it is on
  time, late but allowed, or too late (see ``operators.eventtime``);
* rows that are too late go to ``side``;
* ``open`` holds the total of each window that can still change. A window
  that the watermark has passed fires once with its total, and again for
  every row within the allowed lateness; firings go to ``fired``;
* windows that can no longer change leave ``open``.

All tables are kept by batch id and written once per attempt (see
``streaming.upsert``). A batch only reads what the batch before it left, so
a retry or a restart gives the same rows. The stream must deliver rows in
``order`` across micro-batches, as ``sources.replay`` and a topic do.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.eventtime import ONTIME, REFIRE, SIDE, lateness_route, with_max_before
from eventide.operators.ranking import rank_within, top_k_within
from eventide.operators.windows import sliding
from eventide.streaming.upsert import attempt_path, computed_once, last_batch, read_batch, read_log

BOUNDS = ["window_start_ms", "window_end_ms"]
PROGRESS_SCHEMA = "newest long"


@dataclass(frozen=True)
class EventWindows:
    """Counts per ``keys`` in windows of ``size_ms``, a new one every ``slide_ms`` (or one after another).

    ``summary`` turns the windows that fire in a batch into what is written.
    All windows of the same time fire in the same batch, unless late rows are
    allowed, so the two do not go together.
    """

    keys: Sequence[str]
    time_ms: str
    size_ms: int
    slide_ms: int | None = None
    delay_ms: int = 0
    lateness_ms: int = 0
    order: str = "seq"
    summary: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self):
        if self.summary and self.lateness_ms:
            raise ValueError("a summary covers whole windows, which late rows would split")

    def route(self, rows: DataFrame, newest: int | None) -> DataFrame:
        """A row for each window of a row, with its ``route``; ``newest`` is the greatest time of earlier batches."""
        timed = with_max_before(rows.where(F.col(self.time_ms).isNotNull()), self.time_ms, order=self.order)
        before = F.greatest("max_before", F.lit(newest).cast("long"))
        windowed = sliding(timed, self.time_ms, self.size_ms, self.slide_ms or self.size_ms)
        route = lateness_route(before, F.col("window_end_ms"), self.delay_ms, self.lateness_ms)
        return windowed.withColumn("route", route).drop("max_before")

    def advance(self, opened: DataFrame, routed: DataFrame, newest: int | None) -> tuple[DataFrame, DataFrame]:
        """The firings of a batch, and the windows that stay open once time has reached ``newest``."""
        window = [*self.keys, *BOUNDS]
        late = routed.where(F.col("route") == REFIRE)
        added = routed.where(F.col("route") != SIDE).groupBy(*window).agg(
            F.count_if(F.col("route") == ONTIME).alias("ontime"), F.count_if(F.col("route") == REFIRE).alias("late")
        )
        both = opened.select(*window, "readings", "firings", F.lit(0).alias("ontime"), F.lit(0).alias("late")).unionByName(
            added.withColumns({"readings": F.lit(0), "firings": F.lit(0)})
        )
        totals = both.groupBy(*window).agg(*(F.sum(c).alias(c) for c in ("readings", "firings", "ontime", "late")))
        passed = F.lit(newest).cast("long") >= F.try_add("window_end_ms", F.lit(self.delay_ms).cast("long"))
        ontime = F.col("readings") + F.col("ontime")
        fires = F.coalesce(passed, F.lit(False)) & (F.col("firings") == 0) & (ontime > 0)
        totals = totals.withColumn("readings", ontime).withColumn("fires", fires.cast("int"))

        number = F.row_number().over(Window.partitionBy(*window).orderBy(self.order)).alias("number")
        again = late.select(*window, number).join(totals, window)
        fired = totals.where("fires = 1").select(*window, F.lit(1).alias("firing"), "readings").unionByName(
            again.select(
                *window,
                (F.col("firings") + F.col("fires") + F.col("number")).cast("int").alias("firing"),
                (F.col("readings") + F.col("number")).alias("readings"),
            )
        )
        expired = F.lit(newest).cast("long") >= F.try_add("window_end_ms", F.lit(self.delay_ms + self.lateness_ms).cast("long"))
        still = totals.where(~F.coalesce(expired, F.lit(False))).select(
            *window,
            (F.col("readings") + F.col("late")).alias("readings"),
            (F.col("firings") + F.col("fires") + F.col("late")).alias("firings"),
        )
        return fired, still

    def open_schema(self, rows: DataFrame) -> str:
        keys = [f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in self.keys]
        return ", ".join([*keys, *(f"{c} long" for c in (*BOUNDS, "readings", "firings"))])


def window_writer(root: str, windows: EventWindows) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps ``windows`` under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_batch(spark, f"{root}/progress", batch_id - 1, PROGRESS_SCHEMA).first()
        routed = windows.route(batch, before and before["newest"]).persist()
        times = [t for t in (before and before["newest"], batch.agg(F.max(windows.time_ms)).first()[0]) if t is not None]
        newest = max(times, default=None)
        opened = read_batch(spark, f"{root}/open", batch_id - 1, windows.open_schema(batch))
        fired, still = windows.advance(opened, routed, newest)
        side = routed.where(F.col("route") == SIDE).drop("route", "window_end_ms")
        progress = spark.createDataFrame([(newest,)], PROGRESS_SCHEMA)
        if windows.summary:
            fired = windows.summary(fired)
        for name, rows in (("side", side), ("fired", fired), ("open", still), ("progress", progress)):
            rows.write.mode("errorifexists").parquet(attempt_path(f"{root}/{name}", batch_id))
        routed.unpersist()

    return write


def start_windows(stream: DataFrame, root: str, checkpoint: str, windows: EventWindows, available_now: bool = True):
    """Keep ``windows`` of ``stream``, which holds each row once, under ``root``."""
    writer = stream.writeStream.foreachBatch(computed_once(window_writer(root, windows))).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def fired_windows(spark: SparkSession, root: str) -> DataFrame:
    """All firings so far."""
    return read_log(spark, f"{root}/fired").drop("epoch")


def side_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows so far that came too late for a window, with its start."""
    return read_log(spark, f"{root}/side").drop("epoch")


def unfired_windows(spark: SparkSession, root: str, windows: EventWindows) -> DataFrame:
    """What ``windows`` that have not fired yet would give if the stream ended now."""
    opened = read_batch(spark, f"{root}/open", last_batch(spark, f"{root}/open"))
    fired = opened.where("firings = 0").select(*windows.keys, *BOUNDS, F.lit(1).alias("firing"), "readings")
    return windows.summary(fired) if windows.summary else fired


def ranked_urls(k: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """The URLs of each window by views, or only the ``k`` with most."""
    order = [F.col("views").desc(), F.col("url")]

    def summary(fired: DataFrame) -> DataFrame:
        views = fired.select(*BOUNDS, "url", F.col("readings").alias("views"))
        ranked = top_k_within(views, BOUNDS, order, k) if k else rank_within(views, BOUNDS, order)
        return ranked.select(*BOUNDS, "rank", "url", "views")

    return summary


def page_views_and_users(fired: DataFrame) -> DataFrame:
    """Page views and distinct users of each window, from windows per ``name``."""
    out = fired.groupBy(*BOUNDS).agg(F.sum("readings").alias("pv"), F.count("name").alias("uv"))
    return out.withColumn("views_per_user", F.try_divide("pv", "uv"))
