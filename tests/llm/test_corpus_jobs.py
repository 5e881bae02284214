"""Every corpus job against a plain version of itself, on small rows made up for these tests."""

import hashlib
import pathlib
import random
import urllib.parse
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payguard.llm import common, components, decontaminate, fingerprints, language, licenses, mixing, personal_data, quality, repeated_passages, secrets, shared_hashes, suffix_merge

SCHEMA = "doc_id long, text string, lang string, source string, copies long, size string, shared string, score int, row int, base string"
LINE = "This one line of text stands in a great many of the documents, word for word.\n"


def sentence(draw, n):
    return " ".join(draw.choice("red green blue grey old new tall small round flat bird stone river house cloud".split()) + draw.choice(" s ed ing ly er".split(" ")) for _ in range(n))


def corpus():
    """Random texts, copies, edited copies, a common line, and null, empty, blank, short, repetitive and long texts."""
    draw = random.Random(5)
    texts = [sentence(draw, draw.randint(1, 90)) for _ in range(40)]
    for text in texts[:12]:
        words = text.split()
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = "edited"
        texts += [text, " ".join(words), LINE + " ".join(words[5:]), text.upper()]
    texts += [None, "", " \n\t", "a", "a b", "Überall ß 日本 \U0001F600 word", "the " * 400, LINE * 9, sentence(draw, 9000), "\0" * 60, "x\0" * 60]
    return [(i * 3, text, ("en", None)[i % 5 == 4], (None, "b", "a", "a", "a")[i % 5], 7, "x", "y", 1, 2, "z") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, "a text without an id", "en", "a", 7, "x", "y", 1, 2, "z")], SCHEMA).repartition(5).persist()


def test_passages_equal_a_search_of_all_windows(docs, rows):
    seen, want = set(), {}
    for doc, text, *_ in rows:
        raw = (text or "").encode()
        windows = [raw[i:i + 50] for i in range(len(raw) - 49)]
        gone = {i + k for i, window in enumerate(windows) if window in seen for k in range(50)}
        seen.update(windows)
        want[doc] = len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(bytes(b for i, b in enumerate(raw) if i not in gone)).hexdigest()
    got = {r.doc_id: (sum(s.end - s.start for s in r.removed), len(r.removed), r.kept_sha256) for r in repeated_passages.repeats(docs).collect()}
    assert got == want and sum(n for n, *_ in want.values()) > 1000


def test_loser_tree_merges_runs(rows):
    import numpy as np

    draw = np.random.default_rng(1)
    runs = [np.unique(draw.integers(97, 100, size=(n, 8), dtype=np.uint8), axis=0) for n in (0, 1, 30, 200, 7)]
    merged = list(suffix_merge.merge([suffix_merge.front_coded(run) for run in runs], 8))
    strings = [s for _, s, _ in merged]
    assert strings == sorted(bytes(row) for run in runs for row in run)
    for (_, a, _), (_, b, prefix) in zip(merged, merged[1:]):
        assert prefix == next((i for i in range(8) if a[i] != b[i]), 8)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components.components(edges).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), ("a", "b", "c", None)[i % 4 if i % 10 else 0]) for i in range(4000)], "doc_id long, text string, source string")
    found = mixing.repetitions(docs).groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r.source_size for r in found))
    assert all(r.target <= 2 * r.source_size and r.taken == pytest.approx(r.target, rel=0.1) and r.most <= 2 for r in found)
    assert mixing.mix(docs).count() == mixing.repetitions(docs).agg(F.sum("copies")).first()[0]


def test_secrets_by_ownership(spark):
    """The credentials are made up."""
    shared, own = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "Q7X2M9K4" * 2
    docs = spark.createDataFrame([*((i, f"key {shared} is an example", f"owner{i}") for i in range(4)), (9, f"é {own}, token=abc, api_key: '{'ab12' * 3}'", "me"), (10, own, "me")], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in got[9].base] == [(0, 35, 57), (1, 2, 22)]
    assert (got[0].live, got[0].examples) == (0, 1) and got[9].live == 2 and got[10].live == 1


def test_only_credentials_remove_a_document(spark):
    """The credentials are made up."""
    clean = ["see github.com/Apache/spark/blob/v3 for it", "token = parser.next_token", "secret: required", "org/junit5/jupiter/api/BeforeEach", "api_key = settings.api_key_2", "1" * 30]
    live = ["password=hunter22", "secret: 'x7Kq2pLm'", "b7Qx/2LmZp9+RtVw4Kd8sHn3", "token = 'k3v9x2m4q8z1'", "0a1b2c3d" * 4]
    copied = [f"copy {i}: token = 'q8z1k3v9x2m4'" for i in range(3)]
    own = [f"copy {i}: token = 'v9q8x2z1m4k3'" for i in range(25)]
    rows = [(text, "one") for text in clean + live + own] + [(text, f"owner {i}") for i, text in enumerate(copied)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_live_secrets(spark, docs, "").collect()
    assert sorted(r.text for r in left) == sorted(clean + copied)


def test_nothing_private_is_written(spark):
    """The password and the number are made up."""
    password, number, plain = "zq7vxk2mplw9", "+1 555 010 7391", "unmistakably harmless"
    docs = spark.createDataFrame([(1, f"password={password} call {number}", "me")], "doc_id long, text string, source string")
    secrets.find_secrets(docs).collect()
    personal_data.find_personal_data(docs).collect()
    common.settled(docs.select(F.lit(plain))).collect()
    folder = pathlib.Path(urllib.parse.urlparse(common.checkpoint_folder(spark)).path)
    written = b"".join(path.read_bytes() for path in folder.rglob("part-*"))
    assert plain.encode() in written and password.encode() not in written and number.encode() not in written


def part(texts, row, spans):
    """The texts of a row's spans."""
    return [texts[row.doc_id][s.start:s.end] for s in row[spans]]


def test_personal_data_by_pattern_and_context(spark):
    """The persons and numbers are made up."""
    seeds = [(i, f"hello mobile: +1 (555) 010-44{i:02d} bye") for i in range(5)]
    docs = spark.createDataFrame([*seeds, (7, "mobile: 5550199-22 now"), (8, "ip 1.2.3.4 1.2.3.999 card 4111 1111 1111 1111 or 4111 1111 1111 1112, x@y@z.com"), (9, "year 20261 here")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert part(texts, got[7], "added") == ["5550199-22"] and not got[9].added
    assert part(texts, got[8], "base") == ["y@z.com", "1.2.3.4", "4111 1111 1111 1111"]


def test_identifiers_are_scored_until_nothing_changes(spark):
    """The numbers are made up. Words introduce 20 phone and 80 customer numbers, those customers alone, and mostly other words."""
    customers = [f"77{i:04d}" for i in range(80)]
    texts = [f"reach: +1 555 010 44{i:02d}" for i in range(20)] + [f"reach: {c}" for c in customers]
    texts += [f"account {c}" for c in customers[:9]] + ["account 880001"] + [f"the {c}" for c in customers[:5]] + ["the 990001"] + ["the end"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {found for r in personal_data.find_personal_data(docs).collect() for found in part(texts, r, "added")}
    assert found == {*customers, "880001"}


def test_addresses_with_parts_of_zero(spark):
    right = ["10.0.0.1", "0.0.0.0", "001.002.003.000", "127.0.0.1", "255.250.0249.100"]
    docs = spark.createDataFrame([(1, " ".join([*right, "0256.0.0.1", "0.0.0.300"]))], "doc_id long, text string")
    assert part({1: docs.first().text}, personal_data.find_personal_data(docs).first(), "base") == right


def test_benchmark_items_in_long_documents(spark):
    draw = random.Random(2)
    items = [(i, sentence(draw, n)) for i, n in enumerate((3, 5, 12, 40, 90))] + [(7, None), (8, "")]
    halves = " ".join(items[3][1].split()[:34])
    docs = spark.createDataFrame([(i, f"{sentence(draw, 900)} {text} {sentence(draw, 50)}") for i, text in items[1:5]] + [(20, items[0][1]), (21, halves), (22, items[3][1][:60]), (23, None)], "doc_id long, text string")
    found = decontaminate.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 3), (4, 4), (20, 0), (21, 3)}


def test_short_benchmark_items_in_long_documents(spark):
    draw = random.Random(6)
    items = [(1, "Paris"), (2, "forty two"), (3, "the answer is\nno"), (4, "the answer is yes")]
    docs = [(10, "Paris"), (11, "so forty  two it is"), (12, "forty or two"), (13, "the answer is NO , in Paris"), (14, "two")]
    docs = spark.createDataFrame([(i, f"{sentence(draw, 60)} {text} {sentence(draw, 60)}") for i, text in docs] + [(15, "forty two")], "doc_id long, text string")
    found = decontaminate.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.n_runs, r.n_found) for r in found.collect()) == [(10, 1, 1, 1), (11, 2, 1, 1), (13, 1, 1, 1), (13, 3, 1, 1), (15, 2, 1, 1)]


def test_fingerprints_grade_edits(spark):
    draw = random.Random(3)
    words = [draw.choice("bcdfgklmnprst") + draw.choice("aeiou") + draw.choice("bcdfgklmnprst") + draw.choice("aeiou") for _ in range(900)]
    texts = [" ".join(draw.sample(words, 60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(400, texts[0]), (401, texts[0].replace(texts[0].split()[30], "changed"))], "doc_id long, text string")
    signed = {r.doc_id: r.signature for r in fingerprints.fingerprints(docs, fingerprints.lexicon(docs)).collect()}
    near = lambda a, b: sum(x == y != 0 for x, y in zip(signed[a], signed[b])) / sum(bool(x or y) for x, y in zip(signed[a], signed[b]))
    assert near(0, 400) == 1 and near(0, 401) > 0.5 > 0.1 > near(0, 1)


def test_every_document_finds_its_next(spark, docs):
    found = fingerprints.with_next(common.with_id(docs, "text"), ["text"]).orderBy("doc_id").collect()
    assert [r.next_text for r in found] == [r.text for r in found[1:] + found[:1]]


def test_licenses_with_errors(spark):
    texts = ["Under the MIT License, mit license. The MIT-License", "Licenced under teh Apache Licence, Version 2.0", "a license for nothing", None]
    got = [tuple(r)[1:8] for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == [(9, 3, 2, 7, "mit", "mit", 1.0), (8, 0, None, None, "", "apache", pytest.approx(0.9, abs=0.1)), (4, 0, None, None, "", "", 0.0), (0, 0, None, None, "", "", 0.0)]


def test_other_licenses_are_no_misspellings():
    for name in ("BSD", "ISC", "GPL"):
        assert licenses.scan(f"Released under the {name} license")[4:7] == ("", "", 0.0)
    assert licenses.scan("Relaesed under the MIT licence")[5] == "mit"


def test_every_notice_of_a_text_is_found():
    n = 30_000
    found = licenses.scan("Released under the MIT license. " * n + "Relesed under the MIT licence.")
    assert found[1:4] == (n, 3, 5 * n - 2)
    assert found[7] == [("mit", 5 * i, 5 * i + 4, 0) for i in range(n)] + [("mit", 5 * n, 5 * n + 4, 2)]


def test_short_benchmark_items_remove_nothing(spark, tmp_path):
    item = "which river flows through the old town"
    spark.createDataFrame([(1, "the"), (2, "of the town"), (3, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the end of the town"), (2, f"the question is {item} now"), (3, None)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_mixed_languages(spark):
    english, german = "the house and the river with that thing of the morning ", "der Fluss und das Haus mit einem Schatten nicht über die Straße "
    learned = language.learn(spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    docs = spark.createDataFrame([(0, english), (1, german), (2, english * 3 + german * 2), (3, "12 !"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(docs, *learned, "doc_id").collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "en", "und", "und"]
    assert 0.4 < got[2].score < 0.8 and set(got[2].languages) == {"en", "de"} and got[0].score == 1


def test_quality_on_held_out_texts(spark):
    draw = random.Random(4)
    texts = [(i, sentence(draw, 60) if i % 3 else " ".join(f"{w}$$$" for w in sentence(draw, 60).split()), float(i % 3 > 0)) for i in range(600)]
    stats = quality.described(spark.createDataFrame(texts, "doc_id long, text string, label double")).join(spark.createDataFrame(texts, "doc_id long, text string, label double").drop("text"), "doc_id")
    model = quality.fit(stats.where("doc_id < 400"))
    got = quality.scored(stats.where("doc_id >= 400"), model, "doc_id", "label").collect()
    assert all((r.score >= 0.5) == (r.label == 1) for r in got)
    assert {r.score for r in quality.scored(stats, quality.fit(stats.limit(0)), "doc_id").collect()} == {0.5}


def test_unlabelled_documents_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "日本", None), (3, "12 !", None), (4, None, None), (5, "", None), (None, "no id", None)], "doc_id long, text string, lang string")
    left = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 2, None}


def test_pipeline_keeps_the_columns_and_clean_documents(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, rows[3][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == docs.columns
    left = {r.doc_id for r in result.select("doc_id").collect()}
    assert rows[3][0] not in left and left <= {r[0] for r in rows} and len(left) > 20


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = manager.getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def left_after(spark, before):
    """The new shuffle files; they are removed in the background, so this waits for up to ten seconds."""
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.2)
    return left


def test_settled_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = common.settled(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count().join(spark.range(10).toDF("k").repartition(4), "k"))
    assert left_after(spark, before) == set()
    assert counts.count() == 10 and spark.conf.get(common.SHUFFLE_CLEANUP) == "false"


def test_small_batches_are_packed_together():
    """Batches of made-up hashes that Spark hands over apart are packed as one, so a hash that they share is sent on once."""
    batches = [pd.DataFrame({"doc_id": [i], "hashes": [np.arange(5, dtype=np.uint64).tobytes()]}) for i in range(3)]
    found = [(ids.tolist(), len(arrays)) for ids, arrays in shared_hashes._gathered(iter(batches))]
    assert found == [([0, 1, 2], 3)]
