"""Catching up on late objects gives what a full run gives, and only once."""

from sensorlake.plans import jobs, pipeline
from sensorlake.session import run_dir


def test_catch_up_processes_missed_hours_once(spark, sf0001):
    objects, runs = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("landing_objects", "hour_runs"))
    last, stored = {}, {}
    for r in runs.where("state = 'success'").collect():
        last[r.dt, r.hour] = max(r.started_at, last.get((r.dt, r.hour), r.started_at))
    for r in jobs.list_landing_objects(spark, sf0001, jobs.FIRST_HOUR, jobs.LAST_HOUR).collect():
        stored.setdefault((r.dt, r.hour), []).append(r.last_modified)
    missed = {h: (last.get(h), len(times), sum(h not in last or t > last[h] for t in times)) for h, times in stored.items()}
    whole = {(r.dt, r.hour): tuple(r)[3:] for r in jobs.run_hours(spark, sf0001, jobs.FIRST_HOUR, jobs.LAST_HOUR).collect()}
    out = run_dir(spark, "test-catch-up")
    found = {(r.dt, r.hour): tuple(r)[2:] for r in pipeline.catch_up_hours(spark, objects, runs, out).collect()}
    assert found == {h: (*figures, *whole[h]) for h, figures in missed.items() if figures[2]} and found
    written = {(r.dt, r.hour) for r in spark.read.schema("dt string, hour string").option("basePath", f"{out}/iot/curated").parquet(f"{out}/iot/curated").distinct().collect()}
    assert written <= set(found)
    log = runs.select("run_id", "dt", "hour", "started_at", "finished_at", "state").union(spark.read.parquet(f"{out}/_runs"))
    assert pipeline.catch_up_hours(spark, objects, log, out).isEmpty()
