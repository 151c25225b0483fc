"""Document operators against brute force on small tables made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import personal_data, repeated_passages, token_counts
from meterline.llm.contamination import benchmark_overlap
from meterline.llm.language_model import text_scores
from meterline.llm.membership import MembershipFilter
from meterline.llm.mixing import mix_sources, mixed_documents
from meterline.llm.near_duplicates import near_duplicates, without_near_duplicates
from meterline.llm.nearest_vectors import nearest_vectors
from meterline.llm.quality import quality_scores
from meterline.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
WORDS = [f"w{i}" for i in range(3000)]


def passage(seed: int, length: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=length)


@pytest.fixture(scope="module")
def rows():
    base = passage(1, 200)
    texts = [" ".join(base), " ".join(base), " ".join(base[:190]), " ".join(base[10:]).upper(), None, "", "  \n",
             "One", "one", "two words", " ".join(passage(2, 120)), " ".join(passage(2, 60) + passage(3, 90)),
             " ".join(passage(4, 20_000)), "é ü " * 40, " ".join(base[:100] + passage(5, 100))]
    made = [(i, x, "en", f"s{i % 3}" if i % 5 else None, 1, "clash") for i, x in enumerate(texts)]
    return [*made, made[0], (None, texts[0], None, "s1", None, "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def test_near_duplicates_match_brute_force(docs, rows):
    sets = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] |= {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids = [i for i in sets if i is not None]
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for row in near_duplicates(docs).collect():
        assert row.component_id == group.get(row.doc_id)
        assert row.kept == (row.doc_id is None or group[row.doc_id] == row.doc_id)
        assert row.n_shingles == len(sets[row.doc_id])
    kept = [r.doc_id for r in without_near_duplicates(docs).collect()]
    assert sorted(x for x in kept if x is not None) == sorted({i for i in ids if group[i] == i})


def test_no_text_is_lost_where_ids_repeat(spark):
    x, y, z = (" ".join(passage(i, 40)) for i in (21, 22, 23))
    rows = [(5, x), (5, y), (3, y), (7, x), (5, z), (5, z), (9, None), (9, None), (9, z + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, without_near_duplicates(docs).collect()), key=str) == sorted(
        [(5, x), (3, y), (5, z), (9, None)], key=str)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {
        (5, 5), (5, 3), (3, 3), (7, 5), (9, 9), (9, 5)}


def test_a_group_of_near_copies_stays_whole(spark):
    base = passage(9, 150)
    edited = []
    for i in range(300):
        words = list(base)
        words[(7 * i) % 150] = f"edit{i}"
        edited.append((i, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(edited, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_contamination_matches_brute_force(spark, docs, rows):
    items = [(1, " ".join(passage(1, 200)[50:90])), (2, "two words"), (3, None), (None, "one"),
             (10, " ".join(passage(2, 13)))]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = (text or "").split()
        for i in range(max(1, len(words) - 12)) if words else []:
            windows[tuple(words[i : i + 13])].add(item)
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, found = re.findall(r"[0-9a-zéü]+", (text or "").lower()), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners - {None}
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected.append((doc_id or -1, len(words), len(hit), len(found), digest, 20 * len(hit) >= max(len(words), 1)))
    got = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id or -1, *r[1:6]) for r in got) == sorted(expected)


def test_entities_match_plain_patterns():
    pieces = ["a", "@", "b.c", ".", "1", "25", "300", "+1", "-", " ", "_", "4111111111111111", "é", "(", "x@y.z"]
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 25)))
        emails = [(m.start(), 0, m.end()) for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        addresses = [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                     if max(map(int, m[0].split("."))) <= 255]
        assert [x for x in personal_data.find_entities(text) if x[1] < 2] == sorted(emails + addresses)


def test_terms_that_disclose_an_entity_are_masked(spark):
    # The address and the name are made up for the test.
    texts = [f"{' '.join(passage(i, 9))} Zorblax zorblax@example.com {' '.join(passage(i + 50, 9))}" for i in range(8)]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate([*texts, "then Zorblax left", None, ""])],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert found[0].n_email == 1 and found[8].spans == "term:5:12" and found[9].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.masked_documents(docs).collect()}
    assert masked[8] == "then [TERM] left" and "[EMAIL]" in masked[0] and masked[9] is None


def test_a_name_beside_its_address_in_two_documents_is_masked(spark):
    # The addresses and names are made up for the test.
    once = f"{' '.join(passage(70, 9))} Wimblor desk@example.org {' '.join(passage(71, 9))}"
    texts = [*(f"{' '.join(passage(i, 9))} Quillfex reach@example.com {' '.join(passage(i + 50, 9))}" for i in range(2)),
             "then Quillfex left", once, once, "then Wimblor left"]
    masked = {r.doc_id: r.text for r in personal_data.masked_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert masked[2] == "then [TERM] left" and "Quillfex" not in masked[0] + masked[1]
    assert masked[5] == "then Wimblor left"  # copies of one passage show nothing


def test_mix_meets_its_targets(docs, rows):
    taken, target = collections.Counter(), {}
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        taken[row.target, row.source_size] += row.taken
        target[row.target, row.source_size] = row.target
        assert 0 <= row.taken <= 2 * row.size
    assert all(abs(taken[k] - target[k]) <= 2 for k in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(k[1] for k in target))
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs).collect()))


def test_the_mix_has_a_row_for_each_pass(docs):
    wanted, got = collections.Counter(), collections.Counter()
    for row in mix_sources(docs).collect():
        wanted[row.doc_id] += row.taken
    rows = mixed_documents(docs).collect()
    for row in rows:
        got[row.doc_id] += row.taken
        assert 0 < row.taken <= len(row.text.split())
    assert got == +wanted and len(rows) > len(got)


def test_language_model_counts_and_gain(spark, docs, rows):
    def tokens(text):
        return [*(text or "").lower().split(), None]

    def kept(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = collections.Counter(w for i, x, *_ in rows if not kept(i) for w in tokens(x))
    total = sum(counts.values())
    expected = sorted((i or -1, kept(i), len(tokens(x)), sum(w in counts for w in tokens(x)), round(sum(
        math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(x)), 3)) for i, x, *_ in rows)
    got = text_scores(docs).collect()
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == expected
    assert {r.train_tokens for r in got} == {total} and all(r.score <= 0 for r in got)
    scored = text_scores(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")).toPandas()
    unseen = scored[scored.held_out]
    assert unseen.score.sum() > 0.9 * unseen.base_score.sum()


def test_context_tells_words_of_one_class_apart(spark):
    ids = range(200)
    unseen = [i for i in ids if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    texts = {i: "red walking" if i % 2 else "blue talking" for i in ids} | dict(zip(unseen, ["red walking", "red talking"]))
    scores = {r.doc_id: r.score for r in text_scores(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert scores[unseen[0]] > scores[unseen[1]] + 0.5


def test_language_model_sends_no_row_per_token(spark):
    # Texts made up for the test: a pair common enough to be known to every task, and words that occur once.
    docs = spark.createDataFrame([(i, f"north wind number{i} north wind") for i in range(40)], "doc_id long, text string")
    scores = text_scores(docs)
    assert "Generate" not in scores._jdf.queryExecution().executedPlan().toString()
    trained = [i for i in range(40) if zlib.crc32(str(i).encode()) % 7 != 2]
    found = {r.doc_id: r for r in scores.collect()}
    assert len(found) == 40 and all(r.n_known == (6 if i in trained else 5) for i, r in found.items())
    assert all(math.isfinite(r.score) and r.score < 0 for r in found.values())


@pytest.mark.parametrize("score, label, least", [(toxicity_scores, "toxic", 0.85), (quality_scores, "quality", 0.95)])
def test_classifiers_on_held_out_documents(spark, score, label, least):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = score(spark.read.parquet(f"{folder}/documents.parquet"), labels).filter("held_out")
    both = found.join(labels, "doc_id").toPandas()
    assert (both.predicted == both[label]).mean() >= least


@pytest.mark.parametrize("score, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_classifiers_on_odd_rows_and_without_labels(spark, docs, rows, score, label):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(None, 1), (3, None)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        got = score(docs, known).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)


def test_nearest_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = [(i, draw.standard_normal(16).tolist()) for i in range(300)]
    vectors += [(300 + i, [1.0] * 16) for i in range(40)] + [(400, None), (401, [0.0] * 16), (402, [math.nan] * 16),
                                                            (None, [1.0] * 16), (403, [1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.filter("vec_id % 20 = 0"), 5).toPandas()
    usable = pd.DataFrame(vectors[:340], columns=["vec_id", "v"])
    matrix, right = np.array(usable.v.tolist()), 0
    for query in range(0, 340, 20):
        score = (matrix * matrix[query]).sum(axis=1)
        score[query] = -math.inf
        right += len(set(np.lexsort((usable.vec_id, -score))[:5]) & set(got[got.query_id == query].vec_id))
    assert right >= 0.9 * 5 * 17 and len(got) == 5 * 17
    assert got[got.query_id == 300].sort_values("rank").vec_id.tolist()[:1] != [300]


def test_repeated_passages(spark, docs):
    found = {(r.doc_id, r.source_id): r for r in repeated_passages.repeated_passages(docs).collect()}
    linked = {i for pair in found for i in pair}
    assert {0, 1, 2, 3, 10, 11, 14} <= linked and not linked & {4, 5, 6, 7, 8, 9, 12}
    shared = found.get((11, 10)) or found[10, 11]
    assert (shared.start, shared.end, shared.same_words) == (0, 60, 60)


def test_a_passage_whose_parts_occur_elsewhere_is_found(spark):
    shared = passage(80, 50)
    parts = [" ".join(shared[i : i + 36] + passage(81 + i, 60)) for i in (14, 10, 7, 3, 0)]
    whole = [" ".join(passage(i, 30) + shared + passage(i + 1, 30)) for i in (110, 120)]
    texts = enumerate([" ".join(parts), *whole, " ".join(parts[1:] + parts[:1])])
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(texts), "doc_id long, text string")).collect()
    assert (2, 30, 80, 1, 30, 80, 50) in {tuple(r) for r in found}


def test_an_edited_passage_whose_parts_occur_elsewhere_is_found(spark):
    shared = passage(200, 90)
    edited = shared[:30] + ["edit"] + shared[31:60] + ["edit"] + shared[61:]
    # Made-up texts: the first and the last hold each unedited part, but far from the others.
    parts = [shared[a:b] for a, b in ((31, 60), (0, 30), (61, 90))]
    first, last = (" ".join(" ".join(x + passage(i, 60)) for i, x in enumerate(parts, at)) for at in (130, 140))
    whole = [" ".join(passage(i, 30) + x + passage(i + 1, 30)) for i, x in ((110, shared), (120, edited))]
    found = repeated_passages.repeated_passages(
        spark.createDataFrame(list(enumerate([first, *whole, last])), "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(2, 30, 120, 1, 30, 120, 88)}


def test_parts_of_a_passage_are_not_found_again(spark):
    shared, edited = passage(80, 50), passage(90, 200)
    parts = [" ".join(shared[i : i + 36] + passage(81 + i, 60)) for i in (14, 10, 7, 3, 0)]
    one = passage(110, 30) + shared + passage(111, 30) + edited + passage(112, 30)
    other = passage(120, 30) + shared + passage(121, 30) + edited[:100] + ["edit"] + edited[101:] + passage(122, 30)
    texts = enumerate([" ".join(parts), " ".join(one), " ".join(other), " ".join(parts[1:] + parts[:1])])
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(texts), "doc_id long, text string")).collect()
    assert {tuple(r) for r in found if (r.doc_id, r.source_id) == (2, 1)} == {
        (2, 30, 80, 1, 30, 80, 50), (2, 110, 310, 1, 110, 310, 199)}


def test_a_filter_for_many_values_lets_few_others_through(spark):
    few = MembershipFilter.of(spark.range(1000), 8_000_000).may_hold(np.arange(2_000_000))
    assert few[:1000].all() and few[1000:].sum() < 100


def test_common_words_and_chains():
    assert repeated_passages.common_words([1, 2, 3, 4], [2, 9, 4]) == 2
    assert repeated_passages.best_chains([(0, 5), (9, 14), (20, 2)])[0] == [(0, 5), (9, 14)]


def test_token_counts_across_blocks(spark):
    stream = np.array([5, 9, 9, 7, 7, 7, 7, 9, 1, 2], "<u2")  # 9 ends a document
    for size in (1, 2, 3, 10):
        blocks = [("f", i, stream[i : i + size].tobytes()) for i in range(0, 10, size)] + [("empty", 0, None)]
        table = spark.createDataFrame([(f, i, x and bytearray(x)) for f, i, x in blocks],
                                      "file string, block int, tokens binary")
        got = token_counts.document_token_counts(table, 9).orderBy("document").collect()
        assert [(r.n_tokens, r.closed) for r in got] == [(1, True), (0, True), (4, True), (2, False)]


def test_token_files_are_read_in_blocks(spark, tmp_path):
    stream = np.arange(3000, dtype="<u2")
    (tmp_path / "a.bin").write_bytes(stream.tobytes())
    assert token_counts.document_token_counts(
        token_counts.read_token_files(spark, str(tmp_path)), 1000).count() == 2


def test_a_token_file_above_2_gb_is_read_by_several_tasks(spark, tmp_path):
    with open(tmp_path / "large 100%.bin", "wb") as file:  # takes no disk but for its last tokens
        file.seek(2**31)
        file.write(np.array([1, 9, 1, 1], "<u2").tobytes())
    blocks = token_counts.read_token_files(spark, str(tmp_path))
    assert blocks.select(F.spark_partition_id()).distinct().count() > 1
    got = token_counts.document_token_counts(blocks, 9).orderBy("document").collect()
    assert [(r.n_tokens, r.closed) for r in got] == [(2**30 + 1, True), (2, False)]


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for found in (near_duplicates(none), benchmark_overlap(none, items), personal_data.personal_data(none),
                  mix_sources(none), text_scores(none), repeated_passages.repeated_passages(none),
                  nearest_vectors(vectors, vectors), benchmark_overlap(none, items.limit(0))):
        assert found.count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    mixed = corpus_pipeline.run(spark, folder)
    passes = mixed.groupBy("doc_id").count().toPandas()["count"]
    assert mixed.columns[-1] == "taken" and 0 < len(passes) <= 200 and passes.max() <= 2
