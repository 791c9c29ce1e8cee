"""Running totals survive a stop and restart without loss or double counting."""

from __future__ import annotations

from tessera.streaming.plays import compact_play_totals, read_play_totals, start_play_totals

SCHEMA = "user_id string, track_id string, count long, split string"


def test_play_totals_across_restart(spark, tmp_path):
    source, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    first = [("u1", "t1", 2, "train"), ("u2", "t1", 3, "train"), ("u1", None, 9, "test")]
    second = [("u1", "t1", 2, "train"), ("u3", "t2", 5, "validation")]
    schema = spark.createDataFrame([], SCHEMA).schema
    for wave in (first, second):
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query = start_play_totals(spark, source, schema, table, ckpt, max_files_per_trigger=1)
        query.awaitTermination()
    # A third start with nothing new must change nothing.
    start_play_totals(spark, source, schema, table, ckpt).awaitTermination()
    got = {r.track_id: (r.total_count, r.n_rows) for r in read_play_totals(spark, table).collect()}
    assert got == {"t1": (7, 3), "t2": (5, 1)}


def test_compacted_totals_stay_equal(spark, tmp_path):
    source, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema

    def arrive(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start_play_totals(spark, source, schema, table, ckpt).awaitTermination()

    def totals():
        return {r.track_id: (r.total_count, r.n_rows) for r in read_play_totals(spark, table).collect()}

    arrive(("u1", "t1", 2, "train"), ("u1", "t2", 1, "train"))
    arrive(("u2", "t1", 3, "train"))
    compact_play_totals(spark, table)
    assert totals() == {"t1": (5, 2), "t2": (1, 1)}
    plan = read_play_totals(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan  # batches in the snapshot are not scanned again
    arrive(("u3", "t1", 4, "test"), ("u3", "t3", 8, "test"))
    want = {"t1": (9, 3), "t2": (1, 1), "t3": (8, 1)}
    assert totals() == want
    compact_play_totals(spark, table)
    compact_play_totals(spark, table)  # nothing new
    assert totals() == want


def test_annual_means_stream_matches_batch(spark, tmp_path):
    from tessera.operators import climate as cl
    from tessera.streaming.climate import read_annual_means, start_annual_means

    def line(station, year, element, *values):
        return f"{station}{year}01{element}" + "".join(f"{v:5d}   " for v in values)

    waves = [[line("USW00000001", 2020, "TMAX", 100, -9999, 120), line("USW00000002", 2020, "TMIN", -50)],
             [line("USW00000001", 2021, "TMAX", 90), line("USW00000001", 2020, "PRCP", 7),
              line("USW00000002", 2020, "TMIN", -30, -10)]]
    schema = spark.createDataFrame([], "file_name string, line string").schema
    source, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    for wave in waves:
        rows = [(f"daily/{ln[:11]}.dly", ln) for ln in wave]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        start_annual_means(spark, source, schema, table, ckpt).awaitTermination()
    got = {(r.year, r.element): (r.mean_tenths, r.n_obs) for r in read_annual_means(spark, table).collect()}
    everything = spark.createDataFrame([(ln,) for wave in waves for ln in wave], "line string")
    batch = cl.annual_mean_temperature(cl.valid_observations(cl.parse_daily_lines(everything)))
    assert got == {(r.year, r.element): (r.mean_tenths, r.n_obs) for r in batch.collect()}
    assert got[(2020, "TMIN")] == (-30.0, 3)
