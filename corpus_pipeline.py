"""From raw documents to token ids: quality rules, near-duplicates, secrets, source mix, encoding.

Each stage takes (spark, docs, data_folder) and returns a DataFrame; run applies them in order, each to the
written result of the one before. All stages but the last return the columns of the documents table. The source
mix adds position, the time in training between 0 and 1 at which a document is due; the last stage passes it on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.byte_pairs import encode_texts, read_ranks
from marketlake.llm.mixing import mix
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.quality import fit_rules, good_texts, text_statistics
from marketlake.llm.queries import id_digests, rank_file
from marketlake.llm.secret_scan import redact_secrets
from marketlake.llm.stored import stored
from marketlake.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep.

    The rules are fitted first, to the counts of the labelled ones. Then each row is judged where it is read, so that no
    text is exchanged and rows without an id, or with a shared one, are judged like all others.
    """
    return good_texts(docs, fit_rules(stored(text_statistics(docs)), read_table(spark, folder, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; repeated rows become one.

    Decisions belong to an id and its text: documents without an id stay, and different texts that share one are told apart.
    """
    marked = docs.withColumn("_mark", F.xxhash64("text"))
    key = ["doc_id", "_mark"]
    judged = stored(near_duplicates(marked, carried=["_mark"]).select(*key, "kept"))
    repeated = judged.filter("kept and doc_id is not null").groupBy(*key).count().filter("count > 1").select(*key)
    single = marked.join(judged.filter("not kept").select(*key).unionAll(repeated), key, "left_anti")
    once = marked.join(repeated, key, "left_semi").dropDuplicates(key)
    return single.unionByName(once).select(docs.columns)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked; n_chars, if there, is the new length."""
    clean = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, with the position of each copy in training.

    Written files may be read in any order, so the order of training is that of position, then doc_id. A column position
    that the documents have already is replaced.
    """
    docs = docs.drop("position")
    key = F.xxhash64("doc_id", "text")
    copies = mix(docs.select(key.alias("_key"), "text", "source"), id_column="_key").select("_key", F.explode("positions").alias("position"))
    return docs.withColumn("_key", key).join(copies, "_key").orderBy("position", "doc_id").select(*docs.columns, "position")


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Position and token ids (32-bit, little-endian) of each document, with digests of the ids and of the text decoded from them."""
    with open(rank_file()) as lines:
        ranks = read_ranks(lines)
    return id_digests(encode_texts(docs, ranks, carried=["position"]), ranks, carried=["doc_id", "position", "ids"])


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("source_mix", mixed_documents),
    ("token_ids", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
