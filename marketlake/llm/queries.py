"""Jobs over the text tables of a data folder: each takes (spark, data_folder) and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from marketlake.llm.byte_pairs import TokenBytes, encode_texts, id_slices, ragged, read_ranks
from marketlake.llm.collocations import collocations
from marketlake.llm.licenses import find_licenses, read_templates
from marketlake.llm.mixing import mix
from marketlake.llm.near_duplicates import NearDuplicates, near_duplicates
from marketlake.llm.packing import packed_tokens
from marketlake.llm.quality import quality
from marketlake.llm.repeats import without_repeats
from marketlake.llm.secret_scan import BASE_RULES, find_secrets
from marketlake.llm.sharding import shard_documents
from marketlake.llm.stored import stored
from marketlake.llm.token_counts import token_counts
from marketlake.llm.vector_links import vector_links
from marketlake.llm.whitening import complete, fit_whitening, identity_error, of_one_length, whiten
from marketlake.sources.tables import read_table


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 85 percent or more."""
    return near_duplicates(read_table(spark, folder, "documents"), settings=NearDuplicates(percent=85))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per basic kind, a digest of the basic spans, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [F.size(F.expr(f"filter(secrets, x -> x.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda x: x["kind"].isin(kinds))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rank_file(folder: str | None = None) -> str:
    return tokenizer_file("byte_bpe_multi_50k.tiktoken", folder)


def id_digests(encoded: DataFrame, ranks: dict[bytes, int], carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The carried columns, n_tokens, and digests of the ids as comma-joined decimals and of the bytes decoded from them."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = StructType([*encoded.select(*carried).schema]).add("n_tokens", LongType()).add("ids_sha256", StringType()).add("decoded_sha256", StringType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimals = [f"{i},".encode() for i in range(1 << 17)]
        lengths = np.array([len(x) for x in decimals])
        starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(decimals), np.uint8)
        decoder = TokenBytes(shared.value)
        for batch in batches:
            for rows, ids, bounds in id_slices(batch):
                text = ragged(data, starts[ids], lengths[ids]).tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[bounds]
                of_ids = [sha256(text[a : max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                decoded, places = decoder.decode(ids, bounds)
                of_bytes = [sha256(decoded[a:b]).hexdigest() for a, b in zip(places[:-1], places[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*(rows.column(x) for x in carried), pa.array(np.diff(bounds)), pa.array(of_ids), pa.array(of_bytes)], schema.names)

    return encoded.select(*dict.fromkeys([*carried, "ids"])).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    with open(rank_file()) as lines:
        ranks = read_ranks(lines)
    return id_digests(encode_texts(read_table(spark, folder, "documents"), ranks), ranks)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's text and whether the quality rules keep it."""
    judged = quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when each document is taken when sources are mixed to their weights."""
    return mix(read_table(spark, folder, "documents"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that point in nearly the same direction, as link counts and components."""
    return vector_links(read_table(spark, folder, "embeddings"), threshold=0.93)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to eight shards of near equal bytes, as found there."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License texts, notices and identifiers in documents, with the share of the wording found and where."""
    return find_licenses(read_table(spark, folder, "documents"), templates=read_templates())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    with open(rank_file()) as lines:
        ranks = read_ranks(lines)
    return packed_tokens(read_table(spark, folder, "documents"), ranks)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    left = without_repeats(read_table(spark, folder, "documents"), width=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings along their 32 strongest principal components, each with mean 0 and variance 1.

    Entries are taken in steps of 1/64 as whole numbers, so that the sums, and with them each vector's distance from the
    mean (deviation), are exact. A vector with a missing or non-finite entry, or of another length than most, is left out.
    """
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    usable = of_one_length(read_table(spark, folder, "embeddings").filter(complete(F.col("embedding"))), "embedding")
    vectors = stored(usable.select("vec_id", steps.alias("steps")))
    model = fit_whitening(vectors, "steps", components=32)
    sums = F.array(*(F.lit(int(x)) for x in model.sums)).cast("array<long>")
    apart = F.zip_with("steps", sums, lambda x, total: x * model.count - total)
    deviation = F.aggregate(F.transform(apart, lambda x: x * x), F.lit(0).cast("long"), lambda total, x: total + x)
    explained = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    placed = whiten(vectors.withColumn("deviation", deviation), "steps", model, carried=["vec_id", "deviation"])
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(vectors, "steps", model)).alias("identity_error"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document in the lower-case word vocabulary, and whether it exceeds 2,048 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        counted = token_counts(read_table(spark, folder, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations(read_table(spark, folder, "documents"))
