"""Jobs over landed history responses: envelope, triage, decode, ledgers and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ist import archive_time_text, ist_date, minute_floor
from marketlake.operators import ledger
from marketlake.sources.responses import (
    TRIAGE_COLUMNS, candle_decode, parse_responses, response_scan, response_triage)
from marketlake.sources.tables import read_table


def triaged_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed responses, parsed and classified (internal columns kept)."""
    return response_triage(parse_responses(read_table(spark, folder, "history_responses")))


def dated_triaged_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The dated downloader's responses, classified alike; their ranges are yyyy-MM-dd text."""
    return response_triage(parse_responses(read_table(spark, folder, "dated_responses")))


def decoded_candles(spark: SparkSession, folder: str) -> DataFrame:
    return candle_decode(triaged_responses(spark, folder))


def response_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope fields of every distinct landed response."""
    return response_scan(parse_responses(read_table(spark, folder, "history_responses")))


def response_triage_job(spark: SparkSession, folder: str) -> DataFrame:
    """ok, auth, api_error or malformed for every distinct response."""
    return triaged_responses(spark, folder).select(*TRIAGE_COLUMNS)


def candle_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed candle rows of every successful response."""
    return decoded_candles(spark, folder)


def epoch_to_ist_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded candle times in the archive text, option minute and trade-date forms."""
    d = decoded_candles(spark, folder).filter(F.col("epoch").isNotNull())
    return d.select(
        "response_id", "pos", "epoch",
        archive_time_text("epoch").alias("ts_text"),
        minute_floor("ts").alias("ts_minute"),
        ist_date("ts").alias("trade_date"))


def failed_chunks_frame(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.failed_chunks(triaged_responses(spark, folder))


def chunk_outcome_job(spark: SparkSession, folder: str) -> DataFrame:
    """One final outcome per request after all its attempts."""
    return ledger.chunk_outcome(triaged_responses(spark, folder))


def retry_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bounded retries for requests that so far failed only on authentication."""
    return ledger.retry_plan(triaged_responses(spark, folder))


def uncovered_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failed seconds that no successful request of the same symbol covers."""
    return ledger.uncovered_ranges(ledger.chunk_outcome(triaged_responses(spark, folder)))


def error_catalogue_job(spark: SparkSession, folder: str) -> DataFrame:
    """The broker's error sheet as one row per code."""
    return ledger.error_catalogue(read_table(spark, folder, "error_codes"))


def failed_chunk_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failed responses explained by the error catalogue."""
    catalogue = ledger.error_catalogue(read_table(spark, folder, "error_codes"))
    return ledger.failed_chunk_errors(failed_chunks_frame(spark, folder), catalogue)


# Reference SQL (DuckDB, tables registered as views under their names).

DISTINCT_RESPONSES_SQL = """
SELECT * FROM history_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY requested_at) = 1
"""

RESPONSE_SCAN_SQL = f"""
WITH r AS ({DISTINCT_RESPONSES_SQL}),
q AS (
  SELECT response_id, symbol, range_from, range_to, requested_at,
         CASE WHEN coalesce(json_valid(body), false) THEN body END AS body
  FROM r
),
p AS (
  SELECT response_id, symbol, range_from, range_to, requested_at,
         CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body,
         coalesce(json_type(body) = 'OBJECT', false) AS is_object
  FROM q
),
v AS (
  SELECT *,
         CASE WHEN is_object AND json_type(body, '$.code') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(body, '$.code') AS DOUBLE) END AS code_num
  FROM p
)
SELECT response_id, symbol, range_from, range_to, is_object,
       CASE WHEN is_object AND json_type(body, '$.s') = 'VARCHAR' THEN json_extract_string(body, '$.s') END AS s,
       CASE WHEN code_num = floor(code_num) THEN TRY_CAST(code_num AS INTEGER) END AS code,
       CASE WHEN is_object THEN json_extract_string(body, '$.message') END AS message,
       CASE WHEN is_object AND json_type(body, '$.candles') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.candles') AS INTEGER) END AS n_candles
FROM v
"""

RESPONSE_TRIAGE_SQL = f"""
WITH sc AS ({RESPONSE_SCAN_SQL}),
t AS (
  SELECT *,
         CASE WHEN NOT is_object THEN 'malformed'
              WHEN coalesce(s = 'ok', false) THEN 'ok'
              WHEN coalesce(code = -16, false) OR coalesce(contains(lower(message), 'authenticate'), false) THEN 'auth'
              ELSE 'api_error' END AS status
  FROM sc
)
SELECT response_id, symbol, range_from, range_to, status, code, message, status = 'auth' AS retryable,
       CASE WHEN status = 'ok' THEN coalesce(n_candles, 0) END AS n_candles
FROM t
"""

CANDLE_DECODE_SQL = f"""
WITH t AS ({RESPONSE_TRIAGE_SQL}),
okb AS (
  SELECT t.response_id, t.symbol, CASE WHEN t.status = 'ok' THEN r.body END AS body
  FROM t JOIN ({DISTINCT_RESPONSES_SQL}) r USING (response_id)
  WHERE t.status = 'ok'
),
ok AS (
  SELECT response_id, symbol, json_extract(body, '$.candles[*]') AS arr
  FROM okb WHERE json_type(body, '$.candles') = 'ARRAY'
),
e AS (
  SELECT response_id, symbol, arr, unnest(generate_series(0, len(arr) - 1)) AS pos FROM ok
),
el AS (
  SELECT response_id, symbol, CAST(pos AS INTEGER) AS pos, arr[pos + 1] AS c FROM e
),
n AS (
  SELECT response_id, pos, symbol,
         CASE WHEN json_type(c, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(c, '$[0]') AS DOUBLE) END AS e0,
         CASE WHEN json_type(c, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(c, '$[1]') AS DOUBLE) END AS open,
         CASE WHEN json_type(c, '$[2]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(c, '$[2]') AS DOUBLE) END AS high,
         CASE WHEN json_type(c, '$[3]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(c, '$[3]') AS DOUBLE) END AS low,
         CASE WHEN json_type(c, '$[4]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(c, '$[4]') AS DOUBLE) END AS close,
         CASE WHEN json_type(c, '$[5]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(c, '$[5]') AS DOUBLE) END AS volume
  FROM el
)
SELECT response_id, pos, symbol,
       CASE WHEN e0 = floor(e0) THEN CAST(e0 AS BIGINT) END AS epoch,
       CASE WHEN e0 = floor(e0) THEN to_timestamp(CAST(e0 AS BIGINT)) END AS ts,
       open, high, low, close, volume
FROM n
"""

EPOCH_TO_IST_SQL = f"""
WITH d AS ({CANDLE_DECODE_SQL})
SELECT response_id, pos, epoch,
       strftime(make_timestamp((epoch + 19800) * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000000+0530' AS ts_text,
       to_timestamp(epoch - ((epoch % 60) + 60) % 60) AS ts_minute,
       CAST(make_timestamp((epoch + 19800) * 1000000) AS DATE) AS trade_date
FROM d WHERE epoch IS NOT NULL
"""

FAILED_CHUNKS_SQL = f"""
WITH t AS ({RESPONSE_TRIAGE_SQL})
SELECT t.response_id, t.symbol, t.range_from, t.range_to, r.requested_at, t.status, t.code, t.message, t.retryable
FROM t JOIN ({DISTINCT_RESPONSES_SQL}) r USING (response_id)
WHERE t.status <> 'ok'
"""

ERROR_CATALOGUE_SQL = """
SELECT code, arg_min_null(message, line_no) AS message, arg_min_null(description, line_no) AS description,
       CAST(count(*) AS INTEGER) AS n_lines
FROM (SELECT * FROM error_codes WHERE code IS NOT NULL)
GROUP BY code
"""

FAILED_CHUNK_ERRORS_SQL = f"""
WITH f AS ({FAILED_CHUNKS_SQL}),
c AS (
  SELECT code, arg_min_null(message, line_no) AS catalogue_message,
         arg_min_null(description, line_no) AS catalogue_description
  FROM error_codes WHERE code IS NOT NULL GROUP BY code
)
SELECT f.response_id, f.symbol, f.status, f.code, f.message, c.catalogue_message, c.catalogue_description
FROM f LEFT JOIN c ON f.code = c.code
"""

CHUNK_OUTCOME_SQL = f"""
WITH t AS ({RESPONSE_TRIAGE_SQL})
SELECT symbol, range_from, range_to,
       CAST(count(DISTINCT response_id) AS INTEGER) AS attempts,
       min(response_id) FILTER (WHERE status = 'ok') AS ok_response_id,
       CASE WHEN bool_or(status = 'ok') THEN 'ok' ELSE arg_max(status, response_id) END AS final_status,
       CASE WHEN bool_or(status = 'ok') THEN arg_min(n_candles, response_id) FILTER (WHERE status = 'ok') END AS n_candles
FROM t GROUP BY symbol, range_from, range_to
"""

RETRY_PLAN_SQL = f"""
WITH t AS ({RESPONSE_TRIAGE_SQL}),
g AS (
  SELECT symbol, range_from, range_to, count(DISTINCT response_id) AS n, bool_or(status = 'ok') AS any_ok,
         arg_max(status, response_id) AS last_status, max(response_id) AS last_response_id
  FROM t GROUP BY symbol, range_from, range_to
)
SELECT symbol, range_from, range_to, CAST(n + 1 AS INTEGER) AS attempt, last_response_id
FROM g WHERE NOT any_ok AND last_status = 'auth' AND n < 3
"""
