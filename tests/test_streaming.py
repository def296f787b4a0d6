"""Streams give the batch answers whatever the batch sizes, and survive a
restart in the middle."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starmart import schema as S
from starmart.operators import quality as Q
from starmart.operators.typing import cohort_dimension
from starmart.sources.tables import read_seed, read_stage
from starmart.streaming import incremental as ST


def _split(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order``, oldest first."""
    bounds = df.agg(F.min(order), F.max(order)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
        for f in os.listdir(f"{folder}/part-{i:03d}"):
            if f.endswith(".parquet"):
                os.replace(f"{folder}/part-{i:03d}/{f}", f"{folder}/chunk-{i:03d}.parquet")


def test_duplicate_groups_and_first_seen_with_restart(spark, sf001, scratch):
    stage = read_stage(spark, sf001)
    src = f"{scratch}/src"
    _split(spark, stage, src, 5, "raw_id")
    sink, ckpt = f"{scratch}/dups", f"{scratch}/dups-ckpt"
    first_sink, first_ckpt = f"{scratch}/first", f"{scratch}/first-ckpt"
    keys = ["dex_number", "name"]
    # First run sees two files per batch, then a restart continues one file per batch.
    for files in (2, 1):
        stream = ST.stage_stream(spark, src, "chunk-*.parquet", files_per_batch=files)
        ST.run_aggregation(ST.duplicate_counts_stream(stream), sink, ckpt)
        ST.run_batches(ST.stage_stream(spark, src, "chunk-*.parquet", files_per_batch=files),
                       ST.first_seen_writer(first_sink, keys), first_ckpt)
    state = ST.current_state(spark, sink, keys, ["total_repeticiones"], "dex_number string, name string, t bigint")
    got = state.where("total_repeticiones > 1")
    expected = Q.duplicate_groups(stage)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    first = ST.read_first_seen(spark, first_sink, keys)
    exp_first = Q.first_occurrence_rows(stage)
    assert first.count() == exp_first.count()
    assert first.exceptAll(exp_first).isEmpty()


def test_category_power_stream_matches_batch(spark, sf001, scratch):
    from starmart import jobs

    stage = read_stage(spark, sf001)
    src = f"{scratch}/src"
    _split(spark, stage, src, 3, "raw_id")
    cohorts = cohort_dimension(read_seed(spark, sf001))
    sink, ckpt = f"{scratch}/cat", f"{scratch}/cat-ckpt"
    ST.run_aggregation(ST.category_power_stream(ST.stage_stream(spark, src, "chunk-*.parquet"), cohorts), sink, ckpt)
    values = ["total_criaturas", "media_total_estadisticas", "media_ataque", "media_defensa", "media_velocidad"]
    got = ST.current_state(spark, sink, ["nombre_tipo"], values, "x int")
    expected = jobs.power_by_category(spark, sf001)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_ingest_stream_takes_latest_delivery(spark, sf001, scratch):
    from starmart import jobs
    from starmart.sources.tables import read_drops

    drops = read_drops(spark, sf001)
    doubled = drops.unionByName(drops)  # every delivery listed twice
    src = f"{scratch}/drops"
    _split(spark, doubled.withColumn("k", F.unix_micros(F.col("received_at").cast("timestamp"))), src, 3, "k")
    sink, ckpt = f"{scratch}/ingest", f"{scratch}/ingest-ckpt"
    stream = spark.readStream.schema(S.DROPS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    ST.run_batches(stream, ST.ingest_writer(sink), ckpt)
    got = ST.read_ingested(spark, sink)
    batch = jobs.load_catalogue_csv(spark, sf001).drop("raw_id", "fecha_carga")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).isEmpty()


def test_restart_after_new_files_arrive(spark, sf001, scratch):
    """Stop after part of the table has arrived, then restart when the rest
    lands: the final state equals the batch answer, nothing counted twice."""
    stage = read_stage(spark, sf001)
    parts = f"{scratch}/parts"
    _split(spark, stage, parts, 4, "raw_id")
    src = f"{scratch}/src"
    os.makedirs(src)
    sink, ckpt = f"{scratch}/audit", f"{scratch}/audit-ckpt"
    first_sink, first_ckpt = f"{scratch}/first", f"{scratch}/first-ckpt"
    keys = ["dex_number", "name"]
    for wave in ([0, 1], [2, 3]):
        for i in wave:
            os.replace(f"{parts}/chunk-{i:03d}.parquet", f"{src}/chunk-{i:03d}.parquet")
        ST.run_aggregation(ST.load_audit_stream(ST.stage_stream(spark, src)), sink, ckpt)
        ST.run_batches(ST.stage_stream(spark, src), ST.first_seen_writer(first_sink, keys), first_ckpt)
    got = ST.current_state(spark, sink, ["dia_carga", "anio_carga"], ["registros_cargados"], "x int")
    expected = Q.load_audit(stage)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    first = ST.read_first_seen(spark, first_sink, keys)
    exp_first = Q.first_occurrence_rows(stage)
    assert first.exceptAll(exp_first).isEmpty() and exp_first.exceptAll(first).isEmpty()


def test_malformed_newer_delivery_removes_the_old_records(spark, sf001, scratch):
    """The broken file is made up for the test."""
    from starmart.sources.tables import read_drops

    drops = read_drops(spark, sf001)
    first = drops.orderBy("file_path", "received_at").first()
    src, sink, ckpt = f"{scratch}/resent", f"{scratch}/resent-sink", f"{scratch}/resent-ckpt"
    for body, later in ((first["body"], 0), ("not,the,header\n1,2,3\n", 1)):
        spark.createDataFrame([(first["file_path"], first["received_at"] + dt.timedelta(days=later), body)],
                              S.DROPS_SCHEMA).write.mode("append").parquet(src)
        ST.run_batches(ST.drops_stream(spark, src), ST.ingest_writer(sink), ckpt)
        assert ST.read_ingested(spark, sink).isEmpty() == bool(later)
