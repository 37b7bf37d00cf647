"""Counts of the transducers against the public tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from marketlake.llm.queries import tokenizer_file
from marketlake.llm.token_counts import TokenCounter, token_counts

random.seed(5)
SIGNS = "aeinrstlvdm" * 3 + "AZ09   ''''\n\t.,!?-_éßñŒ語の😀́\xa0\x85\x1cΣİǅⅣ²<|>"
ODD = [
    "", " ", "it'rex 're' don't '' 's's !'s 'll'l 'v 've've 'r", "x" * 5000, "語" * 700, "a<|endoftext|>b<|startoftext|> <|endoftext",
    "ΑΣ ΑΣΑ İstanbul ẞ é ́a", "12345 ½ ١٢", "a\x1cb\x85c d﻿e", " lead and trail ", "\0",
]
RANDOM = ["".join(random.choices(SIGNS, k=random.randint(1, 300))) for _ in range(1500)]


@pytest.fixture(scope="module")
def tokenizer_text():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def wanted(tokenizer_text, texts):
    library = Tokenizer.from_str(tokenizer_text)
    return [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]


def test_odd_and_random_texts_count_as_in_the_library(tokenizer_text):
    texts = ODD + RANDOM
    counter = TokenCounter(tokenizer_text)
    assert counter.count([x.encode() for x in texts]).tolist() == wanted(tokenizer_text, texts)


def test_forgetting_states_and_pieces_changes_nothing(tokenizer_text):
    counter = TokenCounter(tokenizer_text, most=50)
    counter.words.most = 20
    got = [int(counter.count([x.encode()])[0]) for x in RANDOM[:200]]
    assert got == wanted(tokenizer_text, RANDOM[:200])


def test_whole_documents(spark, tokenizer_text):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("lang", "n_tokens")
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(documents, tokenizer_text).collect()}
    assert got == {i: (len(x.encode()), n) for (i, x), n in zip(texts.items(), wanted(tokenizer_text, list(texts.values())), strict=True)}
    assert token_counts(documents.limit(0), tokenizer_text).count() == 0
