"""Text operators against plain Python on small made-up rows, odd ones included."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import encoded_documents, mixed_documents
from marketlake.llm.byte_pairs import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from marketlake.llm.licenses import TEMPLATES, find_licenses, read_templates
from marketlake.llm.mixing import mix
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.packing import best_fit, packed_tokens
from marketlake.llm.quality import quality
from marketlake.llm.repeats import crowded_anchors, repeated_spans, without_repeats
from marketlake.llm.secret_scan import find_secrets, redact_secrets, trigram_query
from marketlake.llm.sharding import shard_documents, write_shards
from marketlake.llm.stored import stored
from marketlake.llm.vector_links import vector_links

SCHEMA = "doc_id long, text string, source string, size int, shard string, id string"
random.seed(3)
VOCABULARY = ["".join(random.choices("abcdefghiß語", k=random.randint(2, 9))) for _ in range(400)]


def words(count: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=count))


LONG, BASE = words(30_000), words(200).split(" ")
NEAR = [" ".join(BASE[:i] + ["changed"] + BASE[i + 1 :]) for i in range(0, 200, 20)]
TEXTS = [None, "", " \n\t", "one", "one", "a b c", LONG, *NEAR, NEAR[0], words(60), words(60), "x" * 3000, "\xa0 　 y  z", words(80) + "\n" + " ".join(BASE[:120])]


@pytest.fixture(scope="module")
def documents(spark):
    """Columns beyond doc_id, text and source carry names that operators use themselves."""
    rows = [(i, x, (None, "b", "a")[i % 3], 1, "s", "i") for i, x in enumerate(TEXTS)] + [(None, "without an id", "a", 1, "s", "i")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as lines:
        return read_ranks(lines)


def roots(count, linked):
    low = list(range(count))
    for _ in range(count):
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_near_duplicates_equal_all_pairs(documents, nothing):
    sets = []
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    got = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert [got[i].component_id for i in range(len(TEXTS))] == roots(len(TEXTS), linked)
    assert [got[i].n_shingles for i in range(len(TEXTS))] == [len(x) for x in sets]
    assert got[None].kept and got[None].component_id is None
    assert near_duplicates(nothing).count() == 0


def test_repeated_strings_equal_window_counts(documents, nothing):
    raw = [(x or "").encode() for x in TEXTS]
    seen = Counter(x[i : i + 400] for x in raw for i in range(len(x) - 399))
    got = {r.doc_id: r for r in without_repeats(documents).collect()}
    for i, x in enumerate(raw):
        removed = {k for j in range(len(x) - 399) if seen[x[j : j + 400]] > 1 for k in range(j, j + 400)}
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(x) if k not in removed)
        assert got[i].n_removed == len(removed)
    assert without_repeats(nothing).count() == 0


@pytest.mark.parametrize("most", [3, 12, 1000])
def test_a_passage_in_many_surroundings_is_removed_as_by_counting(spark, most):
    """Made-up texts around one passage; some share a part of what stands before or after it."""
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    core, before, after = letters(40), [letters(40) for _ in range(5)], [letters(40) for _ in range(5)]
    texts = []
    for _ in range(150):
        a, b = draw.randint(0, 40), draw.randint(0, 40)
        texts.append(letters(draw.randint(0, 50)) + draw.choice(before)[a:] + core + draw.choice(after)[:b] + letters(draw.randint(0, 50)))
    width = 60
    seen = Counter(x[i : i + width] for x in texts for i in range(len(x) - width + 1))
    want = {(k, i) for k, x in enumerate(texts) for j in range(len(x) - width + 1) if seen[x[j : j + width]] > 1 for i in range(j, j + width)}
    spans = repeated_spans(spark.createDataFrame(list(enumerate(texts)), "key long, text string"), width, most)
    assert want and {(r.key, i) for r in spans.collect() for i in range(r.start, min(r.end, len(texts[r.key])))} == want


@pytest.mark.parametrize("count", [50, 250])
def test_a_shared_passage_takes_few_rows_for_each_surrounding(spark, count):
    """Made-up surroundings that share 30 bytes on both sides, so that each holds 21 repeated strings of 40 bytes."""
    rows = [(7, i, b"b" * 30 + bytes([i]) * 10, b"a" * 30 + bytes([i]) * 10) for i in range(count)]
    found = crowded_anchors(spark.createDataFrame(rows, "anchor long, around long, before binary, after binary"), 40)
    reach = {r.around: (r.rows, r.left, r.right) for r in found.groupBy("around").agg(F.count("*").alias("rows"), F.max("left").alias("left"), F.max("right").alias("right")).collect()}
    assert reach == dict.fromkeys(range(count), (5, 30, 30))


def test_encoding_equals_the_public_tokenizer_and_decodes(documents, nothing, ranks):
    known = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in decode_ids(encode_texts(documents, ranks), ranks).filter("doc_id is not null").collect():
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, np.int32).tolist() == known.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert encode_texts(nothing, ranks).count() == 0


def test_pipeline_ends_in_token_ids(spark, documents, ranks):
    encoded = encoded_documents(spark, mixed_documents(spark, documents, ""), "")
    got = {r.doc_id: bytes(r.decoded).decode() for r in decode_ids(encoded, ranks).collect()}
    given = {**dict(enumerate(TEXTS)), None: "without an id"}
    assert len(got) > 10 and None in got and all(text == (given[i] or "") for i, text in got.items())


def test_pipeline_keeps_the_order_of_training(spark):
    rows = spark.range(600).selectExpr("id doc_id", "repeat('w ', int(id % 7)) text", "if(id < 400, 'a', 'b') source")
    mixed = stored(mixed_documents(spark, rows, ""))
    want = [(r.position, r.doc_id) for r in mixed.collect()]
    got = encoded_documents(spark, mixed, "").collect()
    copies = Counter(i for _, i in want)
    assert len(want) > 600 and max(copies.values()) <= 3 and sorted((r.position, r.doc_id) for r in got) == sorted(want)
    assert len({position for position, _ in want}) > 500 and all(0 <= position <= 1 for position, _ in want)


def test_packed_rows_hold_every_token_once(documents, nothing, ranks):
    want = {r.doc_id: np.frombuffer(r.ids, np.int32) for r in encode_texts(documents, ranks).collect()}
    got = {k: np.full(len(x), -1) for k, x in want.items()}
    for r in packed_tokens(documents, ranks, capacity=512).collect():
        ids, positions = np.frombuffer(r.ids, np.int32), np.frombuffer(r.positions, np.uint16)
        assert len(ids) == 512 and r.cumulative[-1] <= 512
        for piece, a, b in zip(r.pieces, r.cumulative[:-1], r.cumulative[1:], strict=True):
            got[piece.id][piece.start : piece.start + piece.length] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    assert all(np.array_equal(got[k], want[k]) for k in want)
    assert packed_tokens(nothing, ranks).count() == 0
    assert sorted(Counter(best_fit(np.array([6, 5, 4, 3, 2]), 10)).values()) == [2, 3]


def test_secrets_are_found_and_masked(spark):
    # made-up credentials
    rows = [(1, "ä password = 'abcdefgh1' token:short AKIA" + "B" * 12), (2, None), (3, ""), (4, "f" * 40), (5, "token:token:abcdefgh"), (6, "PASSWORD=" + "z" * 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit("kept"))
    got = {r.doc_id: [(x.kind, x.start, x.end) for x in r.secrets] for r in find_secrets(table).collect()}
    assert got == {1: [("assign", 2, 23), ("access", 37, 53)], 2: [], 3: [], 4: [("hex", 0, 40)], 5: [], 6: [("assign", 0, 18)]}
    masked = {r.doc_id: r for r in redact_secrets(table).collect()}
    assert masked[1].text == "ä [SECRET]' token:short [SECRET]" and masked[2].text is None and masked[4].secrets == "kept"
    assert trigram_query("[0-9a-f]{32,}") == [] and trigram_query("AKIA[A-Z]+") == [frozenset({frozenset({b"aki", b"kia"})})]


def test_private_keys_are_masked_whole(spark):
    # made-up keys
    body = "\n".join(["MIIEow+/" * 8] * 3)
    plain = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    encrypted = plain.replace("KEY-----\n", f"KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}\n\n", 1)
    keys = [plain, encrypted]
    keys += [x.replace("\n", "\\n") for x in keys]  # as in JSON
    keys += [x[: x.index("\n-----END" if "\n" in x else "\\n-----END")] for x in keys]  # cut off
    rows = [(i, f'{{"key": "{x}", "b": "c"}}') for i, x in enumerate(keys)] + [(8, f"{keys[4]}; then {plain}; end")]
    got = {r.doc_id: r.text for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict.fromkeys(range(8), '{"key": "[SECRET]", "b": "c"}') | {8: "[SECRET]; then [SECRET]; end"}


def test_licenses_are_found_with_changes(spark):
    changed = TEMPLATES["MIT-text"].replace("free of charge, ", "").replace("obtaining", "getting")
    rows = [(1, "é\n" + TEMPLATES["Apache-2.0"][0]), (2, words(50) + " " + changed + " " + words(50)), (3, words(100)), (4, None), (5, "")]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: r.license for k, r in got.items()} == {1: "Apache-2.0", 2: "MIT-text"}
    assert rows[0][1][got[1].start : got[1].end] == TEMPLATES["Apache-2.0"][0].rstrip(".") and 0.8 <= got[2].coverage < 1


def test_licenses_keep_their_names(spark):
    notices = {
        "Licensed under the Mozilla Public License, Version 2.0": ["MPL-2.0"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under the GNU Library General Public License, version 2.": ["LGPL-2.0"],
        "Licensed under the Apache License, Version 2": ["Apache-2.0"],
        "Licensed under the Apache License, Version 2.0.\n3 apples": ["Apache-2.0"],
        "Licensed under the Apache License, Version 2.1": [],
        "Released under the Sample License.": [],
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
    }
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = find_licenses(table).groupBy("doc_id").agg(F.sort_array(F.collect_list("license")).alias("names")).collect()
    names = {r.doc_id: r.names for r in got}
    assert {x: names.get(i, []) for i, x in enumerate(notices)} == notices


def license_names(spark, texts, **settings):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("license", F.lit("own"))
    got = find_licenses(table, **settings).groupBy("doc_id").agg(F.sort_array(F.collect_list("license")).alias("names")).collect()
    names = {r.doc_id: r.names for r in got}
    return {x: names.get(i, []) for i, x in enumerate(texts)}


def test_short_license_forms_are_found(spark):
    forms = {
        "// SPDX-License-Identifier: Apache-2.0\nint main;": ["Apache-2.0"],
        "# spdx-license-identifier: (MIT OR apache-2.0) AND GPL-2.0-or-later WITH Classpath-exception-2.0": ["Apache-2.0", "GPL-2.0-or-later", "MIT"],
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier:": [],
        "GPLv3": ["GPL-3.0"],
        "distributed under LGPLv2.1": ["LGPL-2.1"],
        "GNU General Public License v3.0": ["GPL-3.0"],
        "GNU Lesser General Public License v2.1": ["LGPL-2.1"],
        "Released under the MIT License or the Apache License, Version 2.0": ["Apache-2.0", "MIT"],
        "MIT taught a general course on public speaking, version 2.0 of which is free.": [],
        "The library has a license to lend books; the gnu is an antelope.": [],
    }
    assert license_names(spark, forms) == forms
    assert license_names(spark, []) == {}


def test_whole_license_texts_are_told_apart(spark, tmp_path):
    whole = {name: read_templates()[name][-1] for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")}
    wrapped = {f"{words(30)}\n" + x.replace(". ", ".\n * ").replace("COPYRIGHT HOLDERS", "AUTHORS"): [name] for name, x in whole.items()}
    assert license_names(spark, wrapped, templates=read_templates()) == wrapped
    own = words(150)
    (tmp_path / "House-1.0.txt").write_text(own, encoding="utf-8")
    assert license_names(spark, [own, own[:300]], templates=read_templates(str(tmp_path))) == {own: ["House-1.0"], own[:300]: []}


def test_shards_hold_every_document_once_and_evenly(spark, documents, nothing, tmp_path):
    rows = spark.range(5000).selectExpr("if(id % 50 = 7, null, id) doc_id", "if(id % 3 = 0, 'the same text', repeat('é', int(id % 90))) text", "'own' shard")
    written = write_shards(rows, str(tmp_path / "shards"), shards=5, file_bytes=20_000)
    assert Counter((r.doc_id, r.text, r.shard) for r in written.collect()) == Counter(map(tuple, rows.collect()))
    sizes = [r[1] for r in written.groupBy("shard_").agg(F.sum(F.octet_length("text") + 1)).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 5
    assert len(written.inputFiles()) > 10
    for table, shards, count in ((rows, 5, 5000), (documents, 2, len(TEXTS) + 1), (nothing, 8, 0)):
        got = shard_documents(table, shards=shards).collect()
        assert len(got) == count
        for shard in {r.shard for r in got}:
            slots = sorted(r.slot for r in got if r.shard == shard)
            assert slots == list(range(len(slots)))


def test_placed_documents_keep_size_and_checksum(documents):
    got = {r.doc_id: r for r in shard_documents(documents, shards=3).collect()}
    raw = [(x or "").encode() for x in TEXTS]
    assert [(got[i].size, got[i].text_crc32) for i in range(len(raw))] == [(len(x) + 1, zlib.crc32(x)) for x in raw]


def test_mix_reaches_its_targets(documents, nothing, spark):
    rows = spark.range(3000).selectExpr("id doc_id", "repeat('w ', int(id % 7)) text", "if(id < 2000, 'a', if(id < 2900, 'b', null)) source")
    got = mix(rows)
    assert got.agg(F.max("copies")).first()[0] <= 3
    for r in got.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 6 and r.target <= 3 * r.size + 1e-6
    assert sorted(map(str, got.collect())) == sorted(map(str, mix(rows.repartition(5)).collect()))
    assert mix(documents).count() == len(TEXTS) + 1 and mix(nothing).count() == 0


def test_vector_links_equal_all_cosines(spark):
    random_ = np.random.default_rng(1)
    base = random_.normal(size=(4, 16))
    vectors = [base[i % 4] + random_.normal(size=16) * 0.25 for i in range(60)] + [base[0], base[0]]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [None] + [1.0] * 15, 0), (103, [float("nan")] * 16, 0), (104, rows[0][1], None), (105, [1.0], 0)]
    got = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), tile=8).collect()}
    unit = np.stack([v / np.linalg.norm(v) for v in vectors])
    linked = [(i, j) for i in range(62) for j in range(i) if i % 2 == j % 2 and unit[i] @ unit[j] >= 0.93]
    links = Counter(x for pair in linked for x in pair)
    assert [got[i].n_links for i in range(62)] == [links[i] for i in range(62)]
    assert [got[i].component_id for i in range(62)] == roots(62, linked)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)


def test_quality_carries_over_to_unseen_labels(spark, documents, nothing):
    """Half of the labels set the threshold; the other half measures it."""
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = quality(spark.read.parquet(f"{folder}/documents.parquet"), labels.filter("doc_id % 4 < 2"))
    held_out = got.filter("not base_failed").join(labels.filter("doc_id % 4 >= 2"), "doc_id")
    kept = {r.quality: r.share for r in held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] >= 0.98 and kept[0] <= 0.2, kept


def test_quality_without_labels_keeps_to_the_fixed_rules(spark, documents, nothing):
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    assert all(r.kept != r.base_failed for r in quality(documents, labels).collect()) and quality(nothing, labels).count() == 0
