import os
import subprocess
import sys

from pyspark.sql import functions as F

from dealerlake.functions.temporal import parse_duration_seconds

# Runs in a session of its own, because the default file system is fixed when Spark starts.
SHARED_STORE = """
from dealerlake.session import local_session
from dealerlake.plans import crm
from dealerlake.streaming import crm as stream

spark = local_session("store", cores="4", shuffle_partitions=4, checkpoint_dir="/shared/checkpoints")
events = crm._events(spark, "/in")
count = events.select("event_id").distinct().count()
for part in (0, 1):
    crm.upsert_current_events("/shared/events", events.where(f"event_id % 2 = {part}"), 10**9)
assert crm.read_current_state(spark, "/shared/events").count() == count
assert stream.current_events_stream_job(spark, "/in").count() == count
print("found", count)
"""


def test_stored_events_are_found_in_the_default_file_system(scratch_dir):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    links = "spark.hadoop.fs.viewfs.mounttable.default.link"
    settings = ["spark.hadoop.fs.defaultFS=viewfs://default/", f"{links}./in=file://{folder}",
                f"{links}./shared=file://{scratch_dir}"]
    submit = " ".join([*(f"--conf {s}" for s in settings), "pyspark-shell"])
    done = subprocess.run([sys.executable, "-c", SHARED_STORE], text=True, capture_output=True,
                          timeout=600, env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit,
                                                         "PYTHONPATH": os.pathsep.join(sys.path)})
    assert "found" in done.stdout, done.stderr[-2000:]


def test_too_long_durations_do_not_parse(spark):
    rows = spark.createDataFrame([("9" * 20 + ":00:00",), ("9" * 17 + ":00:00",), ("30:00:01",)], "d string")
    assert [r.s for r in rows.select(parse_duration_seconds(F.col("d")).alias("s")).collect()] == [
        None, None, 108001]
