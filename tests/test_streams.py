"""Streams equal their batch definitions across several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from meterlake.sources.tables import read_table
from meterlake.streaming import keyed, live, messages
from meterlake.streaming.sources import file_stream, read_sink


def _split_topic(spark, tables_dir, parts):
    """Copy the topic into ``parts`` files by offset range, so a stream sees several batches."""
    df = read_table(spark, tables_dir, "stream_messages").toPandas().sort_values("msg_offset")
    folder = tempfile.mkdtemp(prefix="meterlake-topic-")
    size = (len(df) + parts - 1) // parts
    chunks = [df.iloc[i * size:(i + 1) * size] for i in range(parts)]
    return folder, chunks


def _drop(spark, folder, chunk, i):
    """Deliver one more file of the topic."""
    chunk.to_parquet(os.path.join(folder, f"stream_messages-{i:03d}.parquet"), index=False)


@pytest.mark.parametrize("form", ["json", "parquet"])
def test_count_windows_stream_equals_batch_across_restart(spark, small_dir, form):
    folder, chunks = _split_topic(spark, small_dir, 4)
    out = tempfile.mkdtemp(prefix="meterlake-out-")
    for i, chunk in enumerate(chunks):
        _drop(spark, folder, chunk, i)
        if i in (1, 3):  # two runs of the same query: the second resumes from the checkpoint
            got = messages.count_windows(file_stream(spark, folder, "stream_messages", max_files=1), out, f"{out}/ckpt", form=form)
    assert_same(got, small_dir, messages.STREAM_COUNT_WINDOWS_SQL)


def test_live_readings_and_lateness_across_restarts(spark, odd_dir, small_dir):
    for tables, parts in ((small_dir, 4), (odd_dir, 9)):
        folder, chunks = _split_topic(spark, tables, parts)
        out = tempfile.mkdtemp(prefix="meterlake-out-")
        for i, chunk in enumerate(chunks):
            _drop(spark, folder, chunk, i)
            if i % 3 == 2 or i == len(chunks) - 1:
                stream = file_stream(spark, folder, "stream_messages", max_files=1)
                loaded = live.load_live_readings(stream, f"{out}/live", f"{out}/live-ckpt")
                late = live.count_dropped_late(stream, f"{out}/late", f"{out}/late-ckpt")
        assert_same(loaded, tables, live.LIVE_READINGS_LOAD_SQL)
        assert_same(late, tables, live.STREAM_DROPPED_LATE_SQL)
        report = live.live_load_report(spark, f"{out}/live").first()
        assert report.loaded == loaded.count() and sum(report) == sum(map(len, chunks))
        assert report.quarantined == spark.read.parquet(f"{out}/live/quarantine").count()


def test_outcome_of_made_up_messages(spark):
    t = "2025-10-01 09:00:00"
    rows = [(1, t, "North", 350.0, 230.0), (2, t, "North", 350.0, 230.0), (3, t, "North", 350.0, 230.0), (5, "N/A", None, None, None),
            (6, "N/A", None, None, None), (7, t, "North", float("nan"), 1.0), (8, t, "North", float("nan"), 1.0), (9, t, "north", 0.0, 1.0)]
    df = spark.createDataFrame(rows, "msg_offset long, msg_time string, region string, consumption double, voltage double")
    got = {r.msg_offset: r.outcome for r in live.with_outcome(df.where("msg_offset > 1"), df.where("msg_offset = 1"), block_size=2).collect()}
    assert got == {2: "retry", 3: "retry", 5: "quarantined", 6: "retry", 7: "quarantined", 8: "retry", 9: "quarantined"}


def test_dropped_messages_do_not_depend_on_the_batch_size(spark, mid_dir):
    counted = [live.stream_dropped_late(spark, mid_dir, lateness, size).agg(F.sum("dropped")).first()[0]
               for lateness, size in ((600.0, 1000), (600.0, 7), (60.0, 1000))]
    assert 0 < counted[0] == counted[1] <= counted[2]


def test_region_sequence_carries_counters_across_batches(spark, small_dir):
    folder, chunks = _split_topic(spark, small_dir, 3)
    out = tempfile.mkdtemp(prefix="meterlake-out-")
    for i, chunk in enumerate(chunks):
        _drop(spark, folder, chunk, i)
        stream = file_stream(spark, folder, "stream_messages", max_files=1)
        got = messages.region_sequence(stream, f"{out}/seq", f"{out}/ckpt")
    got = got.toPandas()
    src = read_table(spark, small_dir, "stream_messages").where("region IS NOT NULL").toPandas()
    src = src.sort_values("msg_offset")
    src["seq"] = src.groupby("region").cumcount()
    merged = got.merge(src[["msg_offset", "seq"]], on="msg_offset", suffixes=("", "_expected"))
    assert len(merged) == len(src) == len(got)
    assert (merged["seq"] == merged["seq_expected"]).all()


def test_ingest_restart_has_no_loss_or_repeats(spark, small_dir):
    folder, chunks = _split_topic(spark, small_dir, 3)
    out = tempfile.mkdtemp(prefix="meterlake-out-")
    for i, chunk in enumerate(chunks):
        _drop(spark, folder, chunk, i)
        produced = messages.ingest_messages(spark, folder, f"{out}/t", f"{out}/ckpt")["produced"]
    table = spark.read.parquet(f"{out}/t")
    n = read_table(spark, small_dir, "stream_messages").count()
    assert table.count() == n == produced
    assert table.select("msg_offset").distinct().count() == n
    report = messages.ingest_report(table, produced).first()
    assert report["consumed"] == n and len(report["last_three"]) == 3


def test_high_load_alerts_once_per_region(spark, small_dir):
    folder, chunks = _split_topic(spark, small_dir, 2)
    out = tempfile.mkdtemp(prefix="meterlake-out-")
    for i, chunk in enumerate(chunks):
        _drop(spark, folder, chunk, i)
        got = messages.high_load_alerts(file_stream(spark, folder, "stream_messages"), f"{out}/a", f"{out}/ckpt")
    hot = read_table(spark, small_dir, "stream_messages").where("region is not null and consumption > 480 and not isnan(consumption)")
    first = hot.groupBy("region").agg(F.min("msg_offset")).collect()
    assert sorted(map(tuple, got.select("region", "first_offset").collect())) == sorted(map(tuple, first))


def test_produced_counts_more_batches_than_the_progress_history(spark, small_dir):
    folder, chunks = _split_topic(spark, small_dir, 5)
    out = tempfile.mkdtemp(prefix="meterlake-out-")
    for i, chunk in enumerate(chunks):
        _drop(spark, folder, chunk, i)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        info = messages.ingest_messages(spark, folder, f"{out}/t", f"{out}/ckpt", max_files=1)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert info["produced"] == sum(map(len, chunks)) == spark.read.parquet(f"{out}/t").count()


def test_incremental_read_then_nothing_left(spark, small_dir):
    path = tempfile.mkdtemp(prefix="meterlake-offsets-") + "/offsets"
    first = keyed.stream_incremental_read(spark, small_dir, offsets_path=path)
    assert first.agg(F.sum("read")).first()[0] > 0
    second = keyed.stream_incremental_read(spark, small_dir, offsets_path=path)
    assert second.agg(F.sum("read")).first()[0] == 0
    assert sorted(map(tuple, first.select("region", "committed_offset").collect())) == sorted(
        map(tuple, second.select("region", "committed_offset").collect()))



def test_tumbling_windows_are_written_once_when_closed(spark, small_dir):
    folder, chunks = _split_topic(spark, small_dir, 3)
    out = tempfile.mkdtemp(prefix="meterlake-out-")
    for i, chunk in enumerate(chunks):
        _drop(spark, folder, chunk, i)
        stream = messages.tumbling_average(file_stream(spark, folder, "stream_messages", max_files=1))
        messages.write_closed_windows(stream, f"{out}/windows", f"{out}/ckpt")
    closed = read_sink(spark, f"{out}/windows", stream.schema)
    assert closed.count() == closed.select("window_start", "region").distinct().count() > 0
    assert_same(closed.unionByName(messages.open_windows(spark, f"{out}/ckpt")), small_dir, messages.STREAM_TUMBLING_AVERAGE_SQL)


def test_topics_stored_as_folders_of_part_files(spark, small_dir, tmp_path):
    for table in ("stream_messages", "keyed_messages"):
        read_table(spark, small_dir, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_same(messages.stream_tumbling_average(spark, str(tmp_path)), small_dir, messages.STREAM_TUMBLING_AVERAGE_SQL)
    assert_same(messages.stream_ingest_messages(spark, str(tmp_path)), small_dir, messages.STREAM_INGEST_MESSAGES_SQL)
    assert_same(keyed.stream_keyed_offsets(spark, str(tmp_path)), small_dir, keyed.STREAM_KEYED_OFFSETS_SQL)
    info = messages.ingest_messages(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/out-ckpt")
    assert info["produced"] == read_table(spark, small_dir, "stream_messages").count()


def test_a_topic_without_files_has_no_windows(spark, tmp_path):
    assert messages.stream_tumbling_average(spark, str(tmp_path)).count() == 0
    assert messages.ingest_messages(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/out-ckpt")["produced"] == 0
