"""Stream joins against the batch joins, in two parts with a restart between them."""

import pytest

from eventide.plans import clicks
from eventide.sources.tables import stream_table
from eventide.streaming.joins import interval_join_stream, window_join_stream
from eventide.streaming.upsert import run_bounded


@pytest.mark.parametrize("stream_form, job", [
    (interval_join_stream, clicks.click_interval_join), (window_join_stream, clicks.click_window_join)])
def test_stream_join_equals_batch_join(spark, sf0001, tmp_path, stream_form, job):
    data, out = str(tmp_path / "in"), str(tmp_path / "out")
    middle = clicks.clicks(spark, sf0001).selectExpr("percentile_approx(ts_ms, 0.5)").first()[0]
    for part in (f"ts_ms <= {middle}", f"ts_ms > {middle}"):
        for name, table in (("click_events", clicks.clicks), ("cart_actions", clicks.carts)):
            table(spark, sf0001).where(part).coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")
        joined = stream_form(stream_table(spark, data, "click_events"), stream_table(spark, data, "cart_actions"))
        run_bounded(
            joined.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
            .trigger(availableNow=True).start(out)
        )
    expected = job(spark, sf0001)
    got = spark.read.parquet(out).select(expected.columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
