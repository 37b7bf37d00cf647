"""Jobs over the symbol master downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.options import fixed_offset_parts, pattern_parts
from marketlake.operators import universe as U
from marketlake.sources.masters import master_json_repair, master_scan
from marketlake.sources.tables import read_table
from marketlake.workspace import checkpoint_root


def repaired_masters(spark: SparkSession, folder: str) -> DataFrame:
    return master_json_repair(read_table(spark, folder, "master_files"))


def parsed_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired masters without their text: validity, key count and key list.

    Parsing the downloads is the costly part of every universe query, so the
    small parsed table is checkpointed once and reused by each later step.
    """
    checkpoint_root(spark)
    parsed = repaired_masters(spark, folder).drop("repaired")
    return parsed.checkpoint(eager=True)


def classified_all(spark: SparkSession, folder: str) -> DataFrame:
    """Classified keys of every valid master file."""
    return U.universe_filter(master_scan(parsed_masters(spark, folder)))


def current_classified(spark: SparkSession, folder: str) -> DataFrame:
    """Classified keys of the current cash and derivatives masters."""
    parsed = parsed_masters(spark, folder)
    return U.current_universe(U.universe_filter(master_scan(parsed)), U.current_masters(parsed))


def current_equities(spark: SparkSession, folder: str) -> DataFrame:
    """EQ symbols of the current cash master with their file order."""
    cc = current_classified(spark, folder)
    return cc.filter((F.col("segment") == "CM") & (F.col("asset_class") == "EQ")).select("symbol", "ord")


def current_options(spark: SparkSession, folder: str) -> DataFrame:
    cc = current_classified(spark, folder)
    return cc.filter((F.col("segment") == "FO") & (F.col("asset_class") == "OPT")).select("symbol").distinct()


def master_json_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each download repaired as the downloader does, with validity and key count."""
    return repaired_masters(spark, folder).select("file_id", "segment", "repaired", "valid", "n_keys")


def master_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols of every valid master in file order."""
    return master_scan(parsed_masters(spark, folder))


def universe_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Master keys classified as EQ, INDEX, FUT or OPT."""
    return classified_all(spark, folder)


def instrument_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register of every instrument ever listed, with its listing period and contract terms."""
    checkpoint_root(spark)
    return U.instrument_listings(repaired_masters(spark, folder).drop("keys").checkpoint())


def recorder_universe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Index-and-futures recorder list: current indices, then current futures."""
    return U.recorder_universe(current_classified(spark, folder))


def option_universe_sorted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current option contracts in code-point order."""
    return U.option_universe_sorted(current_classified(spark, folder))


def universe_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per asset class with samples, as printed before each run."""
    return U.universe_summary(current_classified(spark, folder))


def option_symbol_decode_fixed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-offset split of current option symbols."""
    opts = current_options(spark, folder)
    parts = fixed_offset_parts(F.col("symbol"))
    return opts.select("symbol", *[parts[k].alias(k) for k in ("instrument", "expiry", "strike", "option_type")])


def option_symbol_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """General-pattern decode of current option symbols."""
    opts = current_options(spark, folder)
    parts = pattern_parts(F.col("symbol"))
    cols = ("exchange", "underlying", "year", "expiry_code", "strike", "option_type")
    return opts.select("symbol", *[parts[k].alias(k) for k in cols])


def storage_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive stem, candle table and tick table of each current symbol."""
    return U.storage_names(current_classified(spark, folder))


def storage_name_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Storage names shared by two or more symbols."""
    return U.storage_name_collisions(U.storage_names(current_classified(spark, folder)))


def subscription_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """(recorder, symbol, data_type) subscriptions from every valid master."""
    return U.subscription_list(classified_all(spark, folder))


# Reference SQL (DuckDB, tables registered as views under their names).

MASTER_REPAIR_SQL = r"""
WITH t AS (
  SELECT file_id, segment, fetched_at,
         regexp_replace(regexp_replace(body, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ',$', '') AS s
  FROM master_files
),
b AS (
  SELECT file_id, segment, fetched_at,
         CASE WHEN suffix(x, '}') THEN x ELSE x || '}' END AS repaired
  FROM (SELECT *, CASE WHEN prefix(s, '{') THEN s ELSE '{' || s END AS x FROM t)
)
SELECT file_id, segment, fetched_at, repaired,
       coalesce(json_type(CASE WHEN coalesce(json_valid(repaired), false) THEN repaired END) = 'OBJECT', false)
       AND NOT coalesce(regexp_matches(repaired, ',\s*[}\]]'), false) AS valid
FROM b
"""

MASTER_JSON_REPAIR_SQL = f"""
WITH r AS ({MASTER_REPAIR_SQL})
SELECT file_id, segment, repaired, valid,
       CAST(len(list_distinct(json_keys(CASE WHEN valid THEN repaired END))) AS INTEGER) AS n_keys
FROM r
"""

MASTER_SCAN_SQL = f"""
WITH r AS ({MASTER_REPAIR_SQL}),
k AS (SELECT file_id, segment, fetched_at, json_keys(CASE WHEN valid THEN repaired END) AS ks FROM r WHERE valid),
u AS (SELECT file_id, segment, fetched_at, unnest(ks) AS symbol, unnest(generate_series(1, len(ks))) AS p FROM k),
f AS (SELECT file_id, segment, fetched_at, symbol, min(p) AS p FROM u GROUP BY ALL)
SELECT file_id, segment, fetched_at, symbol,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY p) AS INTEGER) AS ord
FROM f
"""

CLASSIFIED_SQL = f"""
WITH s AS ({MASTER_SCAN_SQL}),
c AS (
  SELECT *, CASE
    WHEN segment = 'CM' AND suffix(symbol, '-EQ') THEN 'EQ'
    WHEN segment = 'CM' AND suffix(symbol, '-INDEX') THEN 'INDEX'
    WHEN segment = 'FO' AND suffix(symbol, 'FUT') THEN 'FUT'
    WHEN segment = 'FO' AND prefix(symbol, 'NSE:') AND (suffix(symbol, 'CE') OR suffix(symbol, 'PE')) THEN 'OPT'
  END AS asset_class FROM s
)
SELECT file_id, segment, symbol, ord, asset_class FROM c WHERE asset_class IS NOT NULL
"""

UNIVERSE_FILTER_SQL = CLASSIFIED_SQL

CURRENT_CLASSIFIED_SQL = f"""
WITH r AS ({MASTER_JSON_REPAIR_SQL}),
m AS (SELECT r.*, f.fetched_at FROM r JOIN master_files f USING (file_id)),
cur AS (
  SELECT file_id FROM m WHERE valid AND n_keys >= 1
  QUALIFY row_number() OVER (PARTITION BY segment ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT c.* FROM ({CLASSIFIED_SQL}) c WHERE c.file_id IN (SELECT file_id FROM cur)
"""

SUBSCRIPTION_LIST_SQL = f"""
WITH c AS ({CLASSIFIED_SQL})
SELECT DISTINCT recorder, symbol, data_type FROM (
  SELECT 'equity' AS recorder, symbol, unnest(['SymbolUpdate', 'DepthUpdate']) AS data_type FROM c WHERE asset_class = 'EQ'
  UNION ALL
  SELECT 'index_futures', symbol, 'SymbolUpdate' FROM c WHERE asset_class = 'INDEX'
  UNION ALL
  SELECT 'index_futures', symbol, unnest(['SymbolUpdate', 'DepthUpdate']) FROM c WHERE asset_class = 'FUT'
)
"""

RECORDER_UNIVERSE_SQL = f"""
WITH c AS ({CURRENT_CLASSIFIED_SQL}),
p AS (
  SELECT symbol, asset_class, ord, CASE WHEN asset_class = 'INDEX' THEN 0 ELSE 1 END AS blk FROM c
  WHERE (segment = 'CM' AND asset_class = 'INDEX') OR (segment = 'FO' AND asset_class = 'FUT')
)
SELECT CAST(row_number() OVER (ORDER BY blk, ord) AS INTEGER) AS pos, symbol, asset_class, ord AS source_ord FROM p
"""

OPTION_UNIVERSE_SORTED_SQL = f"""
WITH o AS (SELECT DISTINCT symbol FROM ({CURRENT_CLASSIFIED_SQL}) WHERE segment = 'FO' AND asset_class = 'OPT')
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS pos, symbol FROM o
"""

UNIVERSE_SUMMARY_SQL = f"""
WITH c AS ({CURRENT_CLASSIFIED_SQL})
SELECT asset_class, count(*) AS n_symbols, list(symbol ORDER BY ord, symbol)[1:5] AS sample FROM c GROUP BY asset_class
UNION ALL
SELECT NULL, count(*), list(symbol ORDER BY CASE WHEN segment = 'CM' THEN 0 ELSE 1 END, ord, symbol)[1:5] FROM c
"""

OPTION_SYMBOL_DECODE_FIXED_SQL = f"""
WITH o AS (SELECT DISTINCT symbol FROM ({CURRENT_CLASSIFIED_SQL}) WHERE segment = 'FO' AND asset_class = 'OPT'),
n AS (SELECT symbol, regexp_extract(symbol, '^[^:]*:(.*)$', 1) AS n FROM o)
SELECT symbol,
       regexp_replace(substring(n, 1, 5), '[^A-Za-z]', '', 'g') AS instrument,
       substring(n, 6, 5) AS expiry,
       substring(n, 11, greatest(length(n) - 12, 0)) AS strike,
       CASE WHEN length(n) >= 2 THEN substring(n, length(n) - 1, 2) ELSE n END AS option_type
FROM n
"""

OPTION_SYMBOL_DECODE_SQL = f"""
WITH o AS (SELECT DISTINCT symbol FROM ({CURRENT_CLASSIFIED_SQL}) WHERE segment = 'FO' AND asset_class = 'OPT'),
m AS (
  SELECT symbol, regexp_extract(symbol,
    '^([A-Z]+):(.+?)([23][0-9])(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC|[1-9OND](?:0[1-9]|[12][0-9]|3[01]))([0-9]+(?:[.][0-9]+)?)(CE|PE)$',
    ['exchange', 'underlying', 'yy', 'code', 'strike', 'typ']) AS g FROM o
)
SELECT symbol, nullif(g.exchange, '') AS exchange, nullif(g.underlying, '') AS underlying,
       CAST(nullif(g.yy, '') AS INTEGER) AS year, nullif(g.code, '') AS expiry_code,
       CAST(nullif(g.strike, '') AS DOUBLE) AS strike, nullif(g.typ, '') AS option_type
FROM m
"""

STORAGE_NAMES_SQL = f"""
WITH s AS (SELECT DISTINCT symbol, asset_class FROM ({CURRENT_CLASSIFIED_SQL})),
n AS (
  SELECT symbol, asset_class, replace(symbol, ':', '_') AS stem,
         regexp_replace(upper(symbol), '[^A-Z0-9]', '_', 'g') AS ct,
         translate(symbol, ':-& ', '____') AS tt
  FROM s
)
SELECT symbol, asset_class, stem,
       substring(CASE WHEN regexp_matches(ct, '^[0-9]') THEN 'sym_' || ct ELSE ct END, 1, 63) AS candle_table,
       CASE WHEN regexp_matches(tt, '^[\\pL_]') THEN tt ELSE 'symbol_' || tt END AS tick_table
FROM n
"""

STORAGE_NAME_COLLISIONS_SQL = f"""
WITH n AS ({STORAGE_NAMES_SQL}),
l AS (
  SELECT DISTINCT * FROM (
    SELECT 'stem' AS name_kind, stem AS name, symbol FROM n
    UNION ALL SELECT 'candle_table', candle_table, symbol FROM n
    UNION ALL SELECT 'tick_table', tick_table, symbol FROM n)
)
SELECT name_kind, name, CAST(count(*) AS INTEGER) AS n_symbols, list(symbol ORDER BY symbol) AS symbols
FROM l GROUP BY name_kind, name HAVING count(*) > 1
"""
