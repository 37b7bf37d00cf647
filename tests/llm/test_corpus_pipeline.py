"""The pipeline's stages on documents with odd rows: missing and shared ids, repeated rows, extra columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm.byte_pairs import decode_ids, read_ranks
from marketlake.llm.quality import quality
from marketlake.llm.queries import rank_file

random.seed(6)
VOCABULARY = ["".join(random.choices("abcdefghiß語", k=random.randint(2, 9))) for _ in range(3000)]


def words(count):
    return " ".join(random.choices(VOCABULARY, k=count))


BASE = words(100)
# a made-up credential
SECRET = f"{words(30)} password=abcdefgh12 {words(30)}"
ROWS = [
    (1, BASE), (2, BASE + " more"), (3, BASE), (3, words(50)), (3, words(50)), (None, words(40)), (None, BASE), (4, SECRET),
    (5, "too short"), (6, None), (7, ""), (8, words(80)), (8, words(80)), *((i, words(60)) for i in range(20, 40)),
]
ROWS += [ROWS[11], ROWS[3]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    table = spark.createDataFrame([(i, x, "a", 0.5, "extra") for i, x in ROWS], "doc_id long, text string, source string, position double, id string")
    table.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(20, 1), (5, 0), (None, 1)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def pairs(table):
    return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)


def test_quality_judges_rows_as_the_operator_does(spark, folder, documents):
    got = corpus_pipeline.good_documents(spark, documents, folder)
    assert got.columns == documents.columns
    assert pairs(got) == sorted(((i, x) for i, x in ROWS if x and x != "too short"), key=str)
    real = corpus_pipeline.read_table(spark, folder, "labels")
    assert quality(documents, real).filter("kept").count() == got.count()


def test_one_document_of_each_group_stays(spark, folder, documents):
    got = corpus_pipeline.distinct_documents(spark, documents, folder)
    gone = {(2, BASE + " more"), (3, BASE)}
    assert got.columns == documents.columns
    assert pairs(got) == sorted(({(i, x) for i, x in ROWS} - gone), key=str)


def test_secrets_are_masked_and_nothing_else_changes(spark, folder, documents):
    got = pairs(corpus_pipeline.documents_without_secrets(spark, documents, folder))
    assert got == sorted(((i, SECRET.replace("password=abcdefgh12", "[SECRET]") if i == 4 else x) for i, x in ROWS), key=str)


def test_mix_takes_rows_without_an_id(spark, folder, documents):
    rows = documents.dropDuplicates(["doc_id", "text"])
    assert pairs(corpus_pipeline.mixed_documents(spark, rows, folder)) == pairs(rows)


def test_whole_run_ends_in_the_tokens_of_what_is_left(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    with open(rank_file()) as lines:
        texts = [bytes(r.decoded).decode() for r in decode_ids(got, read_ranks(lines)).collect()]
    left = {(i, x) for i, x in ROWS if x and x != "too short"} - {(2, BASE + " more"), (3, BASE)}
    assert sorted(texts) == sorted(x.replace("password=abcdefgh12", "[SECRET]") for _, x in left)
    assert got.filter(F.col("position").isNull()).count() == 0
