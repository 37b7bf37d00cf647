"""Symbol master downloads: repair, validate and list their keys.

A master is one JSON object keyed by ticker, downloaded whole. Downloads arrive
damaged in known ways (no braces, a trailing comma, surrounding white space),
and the downloader repairs only those. Keys are data, so the body is read as
text and its keys are listed in text order rather than inferred as a schema.
Each body is large (the whole exchange), so every step is one pass over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.jsontext import is_single_json_object

# White space the downloader strips from both ends of a body.
STRIP = " \t\r\n"


def repair_master_text(df: DataFrame, body: str, out: str) -> DataFrame:
    """df plus column out: body stripped, one trailing comma dropped, '{' and '}' added if missing."""
    t = df.withColumn("_t", F.btrim(F.col(body), F.lit(STRIP)))
    t = t.withColumn("_t", F.when(F.col("_t").endswith(","), F.expr("substring(_t, 1, length(_t) - 1)"))
                     .otherwise(F.col("_t")))
    t = t.withColumn("_t", F.when(F.col("_t").startswith("{"), F.col("_t"))
                     .otherwise(F.concat(F.lit("{"), F.col("_t"))))
    t = t.withColumn(out, F.when(F.col("_t").endswith("}"), F.col("_t")).otherwise(F.concat(F.col("_t"), F.lit("}"))))
    return t.drop("_t")


def master_json_repair(master_files: DataFrame) -> DataFrame:
    """One row per download: repaired text, whether it is one JSON object, and its distinct key count.

    Downloads are spread over tasks by file_id.
    """
    n = max(int(master_files.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    spread = master_files.repartition(n, "file_id").select("file_id", "segment", "fetched_at", "body")
    repaired = repair_master_text(spread, "body", "repaired").drop("body")
    keys = F.when(F.col("valid"), F.array_distinct(F.json_object_keys("repaired")))
    return (repaired.withColumn("valid", is_single_json_object("repaired"))
            .select("file_id", "segment", "fetched_at", "repaired", "valid",
                    keys.alias("keys"), F.size(keys).cast("int").alias("n_keys")))


def master_scan(repaired: DataFrame) -> DataFrame:
    """One row per (file, distinct key); ord is the key's first position in the text."""
    keys = repaired.filter("valid").select(
        "file_id", "segment", "fetched_at", F.posexplode("keys").alias("pos", "symbol"))
    return keys.select(
        "file_id", "segment", "fetched_at", "symbol", (F.col("pos") + 1).cast("int").alias("ord"))
