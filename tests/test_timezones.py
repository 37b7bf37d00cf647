"""India-time results do not depend on the session time zone."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans import backfill, candles, history


def zone_free(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted(map(tuple, df.select(*cols).collect()))


def test_results_are_the_same_in_any_session_zone(spark, sf001):
    jobs = [history.epoch_to_ist_job, candles.daily_bars_after_upsert_job, backfill.chunk_plan_dates_job,
            backfill.backfill_window_job]
    seen = {}
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen[zone] = [zone_free(job(spark, sf001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen["UTC"] == seen["America/New_York"] == seen["Asia/Kolkata"]
