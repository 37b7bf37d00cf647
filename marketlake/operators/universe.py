"""Instrument universe: classification, current masters, recorder and backfill lists.

A master download is a single JSON document, so the key list of one file is
already produced by one task; the per-file rankings here are bounded by the
size of one exchange master, not by the size of the market data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.ist import instant
from marketlake.functions.names import archive_stem, candle_table_name, tick_table_name
from marketlake.functions.numbers import variant_to_string, variant_to_whole


def classify(segment: F.Column, symbol: F.Column) -> F.Column:
    """Case-sensitive suffix rules; NULL for symbols no program selects (e.g. '-BE')."""
    return (
        F.when((segment == "CM") & symbol.endswith("-EQ"), F.lit("EQ"))
        .when((segment == "CM") & symbol.endswith("-INDEX"), F.lit("INDEX"))
        .when((segment == "FO") & symbol.endswith("FUT"), F.lit("FUT"))
        .when((segment == "FO") & symbol.startswith("NSE:")
              & (symbol.endswith("CE") | symbol.endswith("PE")), F.lit("OPT"))
    )


def universe_filter(scan: DataFrame) -> DataFrame:
    """Master keys that one of the programs selects, with their asset class."""
    return (scan
            .withColumn("asset_class", classify(F.col("segment"), F.col("symbol")))
            .filter(F.col("asset_class").isNotNull())
            .select("file_id", "segment", "symbol", "ord", "asset_class"))


def current_masters(repaired: DataFrame) -> DataFrame:
    """Per segment, the valid file with at least one key fetched last (ties: larger file_id).

    One row per segment, so joining it back is a broadcast of a bounded table.
    """
    usable = repaired.filter(F.col("valid") & (F.col("n_keys") >= 1))
    return (usable.groupBy("segment")
            .agg(F.max_by("file_id", F.struct("fetched_at", "file_id")).alias("file_id")))


def current_universe(classified: DataFrame, current: DataFrame) -> DataFrame:
    """Classified keys of the current master of each segment."""
    return classified.join(F.broadcast(current.select("file_id")), "file_id", "left_semi")


def instrument_listings(repaired: DataFrame) -> DataFrame:
    """One row per (segment, symbol) over all valid downloads: when it was listed, and its latest contract terms.

    Terms come from the latest file that lists the symbol, and from its last entry there if the key is repeated.
    A term of another JSON type than expected is NULL.
    """
    listed = repaired.filter("valid").select(
        "file_id", "segment", "fetched_at", F.posexplode(F.from_json("repaired", "map<string,string>")).alias("pos", "symbol", "value"))
    register = listed.groupBy("segment", "symbol").agg(
        F.min("fetched_at").alias("first_listed"), F.max("fetched_at").alias("last_listed"),
        F.count_distinct("file_id").cast("int").alias("n_files"),
        F.max_by(F.struct("file_id", "value"), F.struct("fetched_at", "file_id", "pos")).alias("latest"))
    current = current_masters(repaired).withColumnRenamed("file_id", "current_file")
    terms = F.from_json("latest.value", "struct<under: variant, lot: variant, expiry: variant>")
    expiry = variant_to_string("terms.expiry")
    return register.withColumn("terms", terms).join(current, "segment", "left").select(
        "segment", "symbol", "first_listed", "last_listed", "n_files",
        # the current file is the latest valid one, so a symbol it lists has it as its latest file
        F.coalesce(F.col("latest.file_id") == F.col("current_file"), F.lit(False)).alias("current"),
        variant_to_string("terms.under").alias("underlying"), variant_to_whole("terms.lot", "bigint").alias("lot"),
        instant(F.when(expiry.rlike("^-?[0-9]+$"), expiry.try_cast("bigint"))).alias("expiry"))


def recorder_universe(current_classified: DataFrame) -> DataFrame:
    """Indices of the cash master in file order, then futures of the derivatives master; duplicates kept."""
    picked = current_classified.filter(
        ((F.col("segment") == "CM") & (F.col("asset_class") == "INDEX"))
        | ((F.col("segment") == "FO") & (F.col("asset_class") == "FUT")))
    block = F.when(F.col("asset_class") == "INDEX", 0).otherwise(1)
    w = Window.orderBy(block, F.col("ord"))
    return picked.select(
        F.row_number().over(w).cast("int").alias("pos"),
        "symbol", "asset_class", F.col("ord").alias("source_ord"))


def option_universe_sorted(current_classified: DataFrame) -> DataFrame:
    """Option contracts of the current derivatives master in code-point order."""
    opts = current_classified.filter(
        (F.col("segment") == "FO") & (F.col("asset_class") == "OPT")).select("symbol").distinct()
    return opts.select(F.row_number().over(Window.orderBy("symbol")).cast("int").alias("pos"), "symbol")


def _first_five(df: DataFrame, group_cols: list[str], order_cols: list[F.Column]) -> DataFrame:
    """First five symbols per group, as an ordered array.

    row_number() <= 5 is planned with a per-partition group limit before the
    shuffle, so no group is ever gathered whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols) if group_cols else Window.orderBy(*order_cols)
    top = df.withColumn("_rn", F.row_number().over(w)).filter("_rn <= 5")
    agg = F.transform(F.array_sort(F.collect_list(F.struct("_rn", "symbol"))), lambda x: x["symbol"])
    if group_cols:
        return top.groupBy(*group_cols).agg(agg.alias("sample"))
    return top.agg(agg.alias("sample"))


def universe_summary(current_classified: DataFrame) -> DataFrame:
    """Symbol counts per asset class and in total, each with a five-symbol sample by file order."""
    seg_order = F.when(F.col("segment") == "CM", 0).otherwise(1)
    counts = current_classified.groupBy("asset_class").agg(F.count(F.lit(1)).alias("n_symbols"))
    samples = _first_five(current_classified, ["asset_class"], [F.col("ord"), F.col("symbol")])
    per_class = counts.join(samples, "asset_class")
    total_n = current_classified.agg(F.count(F.lit(1)).alias("n_symbols"))
    total_sample = _first_five(current_classified, [], [seg_order, F.col("ord"), F.col("symbol")])
    total = total_n.crossJoin(total_sample).select(
        F.lit(None).cast("string").alias("asset_class"), "n_symbols", "sample")
    return per_class.select("asset_class", "n_symbols", "sample").unionByName(total)


# Data types a recorder subscribes to.
SYMBOL_UPDATE = "SymbolUpdate"
DEPTH_UPDATE = "DepthUpdate"


def subscription_list(classified_all: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(recorder, symbol, data_type) requests from every valid master, or from each by itself with by=["file_id"].

    Equities get quotes and depth on the equity recorder; indices get quotes and
    futures quotes and depth on the index-and-futures recorder; options none.
    """
    ac = F.col("asset_class")
    recorder = F.when(ac == "EQ", "equity").when(ac.isin("INDEX", "FUT"), "index_futures")
    types = (F.when(ac == "INDEX", F.array(F.lit(SYMBOL_UPDATE)))
             .otherwise(F.array(F.lit(SYMBOL_UPDATE), F.lit(DEPTH_UPDATE))))
    return (classified_all.filter(recorder.isNotNull())
            .select(*by, recorder.alias("recorder"), "symbol", F.explode(types).alias("data_type"))
            .distinct())


def storage_names(current_classified: DataFrame) -> DataFrame:
    """Archive stem, candle table and tick table names of each current symbol."""
    syms = current_classified.select("symbol", "asset_class").distinct()
    return syms.select(
        "symbol", "asset_class",
        archive_stem("symbol").alias("stem"),
        candle_table_name("symbol").alias("candle_table"),
        tick_table_name("symbol").alias("tick_table"))


def storage_name_collisions(names: DataFrame) -> DataFrame:
    """Names that two or more distinct symbols would share."""
    long = names.select(
        "symbol",
        F.explode(F.array(
            F.struct(F.lit("stem").alias("name_kind"), F.col("stem").alias("name")),
            F.struct(F.lit("candle_table").alias("name_kind"), F.col("candle_table").alias("name")),
            F.struct(F.lit("tick_table").alias("name_kind"), F.col("tick_table").alias("name")),
        )).alias("n")).select("n.name_kind", "n.name", "symbol").distinct()
    grouped = long.groupBy("name_kind", "name").agg(
        F.count(F.lit(1)).cast("int").alias("n_symbols"),
        F.array_sort(F.collect_list("symbol")).alias("symbols"))
    return grouped.filter("n_symbols > 1")
