"""Failure ledger, request outcomes, bounded retries, holes and the error catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


REQUEST = ["symbol", "range_from", "range_to"]

# Attempts a request may use before auth retries stop.
MAX_ATTEMPTS = 3


def failed_chunks(triaged: DataFrame) -> DataFrame:
    """Every response that was not ok, with its request, time and reason."""
    return triaged.filter(F.col("status") != "ok").select(
        "response_id", "symbol", "range_from", "range_to", "requested_at",
        "status", "code", "message", "retryable")


def error_catalogue(error_codes: DataFrame) -> DataFrame:
    """One row per code; texts from its first sheet line, as written."""
    rows = error_codes.filter(F.col("code").isNotNull())
    return rows.groupBy("code").agg(
        F.min_by(F.struct("message", "description"), F.col("line_no")).alias("_t"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
    ).select("code", F.col("_t.message").alias("message"),
             F.col("_t.description").alias("description"), "n_lines")


def failed_chunk_errors(failed: DataFrame, catalogue: DataFrame) -> DataFrame:
    cat = catalogue.select("code", F.col("message").alias("catalogue_message"),
                           F.col("description").alias("catalogue_description"))
    return failed.join(cat, "code", "left").select(
        "response_id", "symbol", "status", "code", "message",
        "catalogue_message", "catalogue_description")


def chunk_outcome(triaged: DataFrame) -> DataFrame:
    """Per request: attempts, first ok response, final status and its candle count."""
    ok = F.col("status") == "ok"
    g = triaged.groupBy(*REQUEST).agg(
        F.count_distinct("response_id").cast("int").alias("attempts"),
        F.min(F.when(ok, F.col("response_id"))).alias("ok_response_id"),
        F.max(ok.cast("int")).alias("_any_ok"),
        F.max_by("status", "response_id").alias("_last_status"),
        F.min_by("n_candles", F.when(ok, F.col("response_id"))).alias("_ok_candles"),
    )
    return g.select(
        *REQUEST, "attempts", "ok_response_id",
        F.when(F.col("_any_ok") == 1, F.lit("ok")).otherwise(F.col("_last_status")).alias("final_status"),
        F.when(F.col("_any_ok") == 1, F.col("_ok_candles")).cast("int").alias("n_candles"))


def retry_plan(triaged: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Requests whose attempts all failed, the last one on authentication, with retries left."""
    g = triaged.groupBy(*REQUEST).agg(
        F.count_distinct("response_id").cast("int").alias("_n"),
        F.max((F.col("status") == "ok").cast("int")).alias("_any_ok"),
        F.max_by("status", "response_id").alias("_last_status"),
        F.max("response_id").alias("last_response_id"))
    keep = (F.col("_any_ok") == 0) & (F.col("_last_status") == "auth") & (F.col("_n") < max_attempts)
    return g.filter(keep).select(*REQUEST, (F.col("_n") + 1).cast("int").alias("attempt"),
                                 "last_response_id")


def fetch_round(plan: DataFrame, triaged: DataFrame, max_attempts: int = MAX_ATTEMPTS, slack: int = 60) -> DataFrame:
    """Planned requests with the answers that their attempts took.

    A response answers a request of its symbol if both ends of the range differ by less than slack seconds, as
    cold starts carry the seconds of the clock. Answers are taken by response_id until one is no authentication
    failure or max_attempts are used.
    """
    near = F.floor(F.col("range_from") / slack)
    requests = plan.withColumn("_near", F.explode(F.array(near - 1, near, near + 1)))
    answers = triaged.select("symbol", near.alias("_near"), F.col("range_from").alias("_from"), F.col("range_to").alias("_to"),
                             "response_id", "status", "n_candles")
    key = ["program", "symbol", "chunk"]
    met = (requests.join(answers, ["symbol", "_near"])
           .filter((F.abs(F.col("_from") - F.col("range_from")) < slack) & (F.abs(F.col("_to") - F.col("range_to")) < slack))
           .withColumn("_n", F.row_number().over(Window.partitionBy(*key).orderBy("response_id"))).filter(F.col("_n") <= max_attempts))
    taken = met.groupBy(*key).agg(
        F.coalesce(F.min(F.when(F.col("status") != "auth", F.col("_n"))), F.max("_n")).alias("attempts"),
        F.array_sort(F.collect_list(F.struct("_n", "status", "response_id", "n_candles"))).alias("_answers"))
    last = F.element_at("_answers", F.col("attempts"))
    return plan.join(taken, key, "left").select(
        *key, "range_from", "range_to", F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce(last["status"], F.lit("unanswered")).alias("status"), last["response_id"].alias("response_id"), last["n_candles"].alias("n_candles"))


def uncovered_ranges(outcome: DataFrame) -> DataFrame:
    """Maximal runs of seconds inside failed requests and outside every ok request.

    A request with range_from after range_to covers nothing and is left out. A sweep over interval end points: each request adds +1 to its failed or
    covered count at range_from and -1 just after range_to. Requests per symbol
    are bounded by the backfill plan, not by the bars, so the per-symbol sweep
    stays small.
    """
    failed = F.col("final_status") != "ok"
    ev = outcome.filter("range_from <= range_to").select(
        "symbol",
        F.explode(F.array(
            F.struct(F.col("range_from").alias("at"),
                     F.when(failed, 1).otherwise(0).alias("df"), F.when(failed, 0).otherwise(1).alias("dc")),
            F.struct((F.col("range_to") + 1).alias("at"),
                     F.when(failed, -1).otherwise(0).alias("df"), F.when(failed, 0).otherwise(-1).alias("dc")),
        )).alias("e")).filter(F.col("e.at").isNotNull())
    pts = ev.groupBy("symbol", F.col("e.at").alias("at")).agg(
        F.sum("e.df").alias("df"), F.sum("e.dc").alias("dc"))
    w = Window.partitionBy("symbol").orderBy("at")
    run = pts.select(
        "symbol", "at",
        F.sum("df").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("nf"),
        F.sum("dc").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("nc"),
        F.lead("at").over(w).alias("next_at"))
    segs = run.filter((F.col("nf") > 0) & (F.col("nc") == 0) & F.col("next_at").isNotNull()) \
        .select("symbol", F.col("at").alias("lo"), (F.col("next_at") - 1).alias("hi"))
    w2 = Window.partitionBy("symbol").orderBy("lo")
    starts = segs.withColumn("_new", F.when(F.lag("hi").over(w2) == F.col("lo") - 1, 0).otherwise(1))
    grouped = starts.withColumn("_g", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("symbol", "_g").agg(
        F.min("lo").alias("hole_from"), F.max("hi").alias("hole_to")).drop("_g")
