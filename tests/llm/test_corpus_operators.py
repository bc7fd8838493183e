"""Corpus operators on small tables with odd rows, against plain versions of what they compute.

All texts, credentials and addresses here are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import re
import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmentkit.llm import (decontaminate, language_model, mixing, pii, quality, repeats, secrets, simhash,
                            token_counts, topk)
from segmentkit.llm.common import stored

SCHEMA = "doc_id long, text string, source string, score double, size int"  # clashing extra columns
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("aeioustrnlm", k=RNG.randint(2, 9))) for _ in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


LONG = prose(1, 30_000)
ROWS = [
    (1, prose(2, 300), "b"), (2, prose(2, 300), "a"), (2, prose(2, 300), "a"), (3, None, None), (4, "", "a"),
    (5, LONG, "b"), (6, "Ünï " + prose(3, 80) + " é", "c"), (7, prose(4, 40) + " " + prose(3, 80), None),
    (None, prose(2, 300), "a"), (8, "one", "c"), (9, " \n\t", "b"), (10, "x" * 3000, "a"), (11, "x" * 60, "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 0.5, 7) for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_extra_columns_may_have_any_name(spark, docs):
    names = ["_id", "_hash", "_rows", "_size", "_place", "_block", "_plan", "_row", "_text", "_0", "_1", "size", "words",
             "component_id", "fingerprint", "a.b", "rank"]
    kept = [c for c in docs.columns if c not in names]
    more = docs.select(*kept, *[F.lit(k).alias(n) for k, n in enumerate(names)])
    benchmark = spark.createDataFrame([(1, "no such passage")], "item_id long, text string")
    weights, ratios = np.ones((1 << 10) + 1, np.float32), [0.0] * secrets.STATES ** 2
    for result in (simhash.keep_one_of_each(more), decontaminate.remove_contaminated(more, benchmark),
                   secrets.redact_secrets(more, ratios), quality.keep_good(more, weights), mixing.mixed_corpus(more)):
        assert [c for c in result.columns if c != "training_position"] == more.columns
        rows = result.collect()
        assert rows and all(list(r[len(kept):len(more.columns)]) == list(range(len(names))) for r in rows)


def test_repeats_match_a_scan_of_all_strings(docs, none):
    first: dict[bytes, int] = {}
    for doc_id, text, _ in ROWS:
        data = (text or "").encode()
        for k in range(len(data) - 49 if doc_id is not None else 0):
            first[data[k:k + 50]] = min(first.get(data[k:k + 50], doc_id), doc_id)
    expected = []
    for doc_id, text, _ in ROWS:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 49 if doc_id is not None else 0):
            if first[data[k:k + 50]] < doc_id:
                gone |= set(range(k, k + 50))
        expected.append((doc_id, bytes(b for k, b in enumerate(data) if k not in gone)))
    found = repeats.remove_repeats(repeats.find_repeats(docs)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], bytes(r["kept"])) for r in found), key=key) == sorted(expected, key=key)
    assert repeats.find_repeats(none).count() == 0


def test_near_duplicates_link_and_one_stays(spark, docs, none):
    links = simhash.link_near_duplicates(docs).collect()
    prints = [(r[0], simhash.fingerprint(r[1], 4)) for r in ROWS]
    for row in links:
        near, reached = {row["fingerprint"] % 2 ** 64}, set()
        while near:
            reached |= near
            near = {q for _, q in prints for p in near if (p ^ q).bit_count() <= 4} - reached
        assert row["component_id"] == min(i for i, q in prints if q in reached and i is not None)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in links})
    assert simhash.keep_one_of_each(none).count() == 0


def test_large_groups_are_compared_by_tiles():
    rng = np.random.default_rng(3)
    points = np.unique(np.concatenate([rng.integers(0, 1 << 63, 300, np.uint64), np.uint64(12345) ^ (
        np.uint64(1) << rng.integers(0, 40, 600).astype(np.uint64))]))
    a, b = simhash._links(points, np.zeros(len(points), np.int64), 4)
    assert (np.bitwise_count(a ^ b) <= 64).all() and len(set(b.tolist())) == 39  # one of forty leads


def test_passages_are_found_and_their_documents_dropped(spark, docs, none):
    items = [(1, " ".join(prose(3, 80).split()[20:40]).upper()), (2, "One!"), (3, None), (4, prose(9, 30)), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert (found[6]["n_hit"], found[6]["items"], found[6]["longest_match"]) == (20, ["1"], 20)
    assert found[6]["longest_start"] == 21 and found[8]["items"] == ["2"] and found[3]["n_words"] == 0
    clean = decontaminate.remove_contaminated(docs, benchmark)
    assert {6, 7, 8}.isdisjoint(r["doc_id"] for r in clean.collect()) and clean.count() == len(ROWS) - 3
    assert decontaminate.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_passages(none, benchmark).count() == 0


def searched(documents: list[str | None], texts: list[str]) -> dict[str, list]:
    """What the search finds in ``documents``, with the texts' places as their ids."""
    words = [next(decontaminate._words(pa.array([t], pa.string())))[2] for t in texts]
    passages = decontaminate.Passages([str(k) for k in range(len(texts))], words, 10)
    return decontaminate._found(pa.array(documents, pa.string()), [SimpleNamespace(value=passages)])


def test_passages_of_few_different_words_match_a_plain_search():
    rng = random.Random(8)
    for _ in range(40):
        letters = "abc"[:rng.randint(1, 3)]
        documents, texts = ([rng.choices(letters, k=rng.choice(sizes)) for _ in range(5)]
                            for sizes in ((0, 5, 30, 60), (0, 1, 4, 10, 12, 25)))
        found = searched([" ".join(d) for d in documents], [" ".join(t) for t in texts])
        for k, doc in enumerate(documents):
            hit, items, longest = set(), set(), 0
            for j, text in enumerate(texts):
                size = min(10, len(text))
                for a in range(len(text) - size + 1 if text else 0):
                    for b in range(len(doc) - size + 1):
                        if doc[b:b + size] == text[a:a + size]:
                            hit |= set(range(b, b + size))
                            items.add(str(j))
                            while doc[b:b + size + 1] == text[a:a + size + 1] and max(a + size - len(text), b + size - len(doc)) < 0:
                                size += 1
                            longest, size = max(longest, size), min(10, len(text))
            assert (found["hits"][k], found["items"][k], found["longest"][k]) == (len(hit), sorted(items), longest)


def test_one_word_repeated_throughout_is_searched_in_little_time():
    started = time.monotonic()
    found = searched(["0 " * 80_000], ["0 " * 200] * 50)
    assert (found["hits"], len(found["items"][0]), found["longest"]) == ([80_000], 50, [200])
    assert time.monotonic() - started < 20  # all pairs of equal passages take many minutes


def test_benchmark_texts_without_an_id_are_searched(spark, docs):
    benchmark = spark.createDataFrame([(None, prose(3, 80)), (1, "no such passage")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert (found[6]["n_hit"], found[6]["items"], found[6]["longest_item"], found[6]["longest_match"]) == (80, [], None, 80)
    assert {6, 7}.isdisjoint(r["doc_id"] for r in decontaminate.remove_contaminated(docs, benchmark).collect())


def test_secrets_in_known_formats_and_random_strings(spark, docs):
    ratios = secrets.train_ratios(secrets.training_strings(docs))
    key = base64.b64encode(random.Random(1).randbytes(30)).decode()
    text = f'é password = "hunter2hunter2" token:short AKIA{"A1" * 8} {key} {"ab" * 16} {"-" * 40} {"tion" * 6}'
    row = secrets.scan_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), ratios).collect()
    assert {(s["kind"], text[s["start"]:s["end"]]) for s in row[0]["secrets"]} == {
        ("assign", 'password = "hunter2hunter2'), ("access", "AKIA" + "A1" * 8), ("random", key), ("hex", "ab" * 16)}
    assert row[1]["secrets"] in (None, [])
    clean = secrets.redact_secrets(docs.withColumn("text", F.lit(text)), ratios).first()
    assert "hunter2" not in clean["text"] and key not in clean["text"] and clean["text"].endswith("tion" * 6)
    assert len(secrets.train_ratios(secrets.training_strings(docs.limit(0)))) == secrets.STATES ** 2


def test_personal_data_formats_and_judged_candidates(spark):
    text = "é a.b@c-d.org@x 1.2.3.256 10.0.0.1 4111 1111 1111 1111 00 +1 (555) 010-9999, 4111111111111111 x " + "9" * 5000
    frame = spark.createDataFrame([(1, text), (2, None), (2, "")], "doc_id long, text string")
    rows = pii.find_personal_data(frame, pii.CandidateJudge()).orderBy("doc_id").collect()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in rows[0]["strict"]] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111111111111111"), ("phone", "+1 (555) 010-9999")]
    assert not rows[1]["strict"] and not rows[2]["strict"]
    mixed = [(k, f"call +1 555 010-{k:04d} or {'mail me@site.org' if k % 2 else 'see 1234567 89'}") for k in range(400)]
    judge = pii.train_judge(spark.createDataFrame(mixed, "doc_id long, text string"))
    assert judge.trees and judge.thresholds
    assert pii.train_judge(frame.limit(0)).trees == []


def test_loose_personal_data_is_told_from_look_alikes(spark):
    # Made-up addresses and numbers.
    rows = [(k, f"write to user{k}@site{k % 7}.org or call +1 555 010-{k:04d}, order {10_000_000 + k} of 2024-03-{k % 28 + 1:02d} 10") for k in range(300)]
    judge = pii.train_judge(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "write to jo.doe (at) home (dot) net or jo @ noon, call 155-501-077-77, order 20000001 of 2024-04-01 11"
    added = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), judge).first()
    assert not added["strict"]
    assert [text[s["start"]:s["end"]] for s in added["added"]] == ["jo.doe (at) home (dot) net", "155-501-077-77"]


def test_quality_is_learned_and_scored(spark, docs):
    labelled = [(k, prose(k, 60) if k % 3 else "BUY!! " + prose(k, 60).upper().replace(" ", "!! "), int(k % 3 > 0))
                for k in range(600)]
    frame = spark.createDataFrame(labelled, "doc_id long, text string, label int")
    weights = quality.train_quality(frame.where("doc_id < 400"))
    scores = quality.score_quality(frame.where("doc_id >= 400"), weights).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scores)
    assert quality.score_quality(docs, weights).where("score between 0 and 1").count() == len(ROWS)
    assert quality.keep_good(docs, weights).columns == docs.columns
    assert not quality.train_quality(frame.limit(0)).any()


def test_mix_reaches_its_targets(docs, none):
    rows = mixing.plan_mix(docs, weights=(3, 1, 2)).select("doc_id", "source", "text", "_mix.*").collect()
    assert len(rows) == len(ROWS)
    total = 0.0
    for source in ("a", "b", "c", None):
        mine = [r for r in rows if r["source"] == source]
        assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in mine)
        assert all(r["taken"] <= 2 * r["size"] and len(r["positions"]) == r["copies"] for r in mine)
        assert mine[0]["target"] <= 2 * mine[0]["source_size"] + 1e-6
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= max(r["size"] for r in mine) / 2 + 1e-6
        total += mine[0]["target"]
    assert total == pytest.approx(1.5 * sum(r["size"] for r in rows))
    places = [r["training_position"] for r in mixing.mixed_corpus(docs).collect()]
    assert places == sorted(places) and 0 <= places[0] and places[-1] <= 1
    assert mixing.mixed_corpus(none).count() == 0


def test_words_taken_are_those_of_the_mix(docs, none):
    twice = docs.unionByName(docs)
    mix, taken = mixing.mixed_corpus(twice).collect(), mixing.words_taken(mixing.plan_mix(twice)).collect()
    assert len(taken) == 2 * len(ROWS) and all(r["words"] == r["_mix"]["taken"] for r in taken)
    assert sum(r["words"] for r in taken) == sum(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) for r in mix)
    assert all(r["first_position"] == min(r["_mix"]["positions"], default=None) for r in taken)
    assert mixing.words_taken(mixing.plan_mix(none)).count() == 0


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffles()
    assert stored(spark.range(1000).repartition(4, "id"), "numbers").count() == 1000
    until = time.time() + 20
    while any(name.endswith(".data") for name in shuffles() - before) and time.time() < until:
        time.sleep(0.2)
    # counting the copy shuffles one short row a task; the thousand numbers are gone
    assert sum(os.path.getsize(name) for name in shuffles() - before if name.endswith(".data")) < 1000


def test_word_probabilities(spark, docs, none):
    model = language_model.train_language_model(docs)
    assert np.allclose((10.0 ** model.classes).sum(axis=1), 1, atol=1e-4)
    scores = {r["doc_id"]: r for r in language_model.score_texts(docs, model).collect()}
    words = [w for _, t, _ in ROWS for w in [*(t or "").encode().lower().split(), None]]
    assert (model.tokens, model.words) == (len(words), len(set(words)))
    assert scores[8]["base_score"] == pytest.approx(sum(
        np.log10((words.count(w) + 1) / (len(words) + len(set(words)) + 1)) for w in (b"one", None)))
    assert scores[3]["n_tokens"] == scores[4]["n_tokens"] == 1 and scores[5]["score"] > scores[5]["base_score"]
    empty = language_model.train_language_model(none)
    assert language_model.score_texts(docs, empty).where("n_known = 0").count() == len(ROWS)


def test_words_of_one_class_depend_on_the_words_before(spark):
    # Both pairs of words have the same last two bytes and are equally frequent.
    rows = [(k, " ".join(random.Random(k).choices(["salt west", "malt rest"], k=50))) for k in range(40)]
    model = language_model.train_language_model(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = spark.createDataFrame([(1, "salt west"), (2, "salt rest"), (3, "malt rest"), (4, "malt west")],
                                  "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(texts, model).collect()}
    assert score[1] > score[2] + 0.5 and score[3] > score[4] + 0.5

    vectors, symbols = model.vectors, np.arange(len(model.vectors.share))
    kinds = np.searchsorted(vectors.cuts, symbols, "right") - 1
    vectors.numbered = lambda *_: (symbols, np.full_like(symbols, 3), np.full_like(symbols, 5))
    gains = vectors.gains(symbols, kinds, np.full_like(symbols, 70))
    assert np.sum(vectors.chances[70, kinds] * vectors.share * 10 ** gains) == pytest.approx(1, abs=1e-4)


def test_nearest_vectors_match_a_full_search(spark):
    rng = np.random.default_rng(1)
    rows = [(k, rng.normal(size=6).round(2).tolist()) for k in range(300)]
    rows += [(300, rows[4][1]), (400, None), (500, [None] * 6), (600, [float("nan")] * 6), (700, [0.0] * 6)]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = topk.nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors, 10).collect()
    whole = {k: [int(np.floor(float(np.float32(x)) * 1024)) for x in v] for k, v in rows if k not in (400, 500, 600)}
    expected = []
    for q in (k for k in whole if k % 100 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), k) for k, v in whole.items() if k != q)
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best[:10])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_token_counts_follow_edits(spark, docs):
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = token_counts.Vocabulary.read(os.path.join(path, "byte_bpe_50k.tiktoken"))
    count = vocabulary.counter()
    text, rng = prose(8, 2000) + " 12's\n\n  é", random.Random(2)
    tree = token_counts.SegmentTree.of(text, count)
    for _ in range(60):
        start = rng.randrange(len(text))
        end, new = min(len(text), start + rng.choice([0, 1, 30, 3000])), rng.choice(["", " ", "é", "s a", prose(3, 300)])
        expected = text[:start] + new + text[end:]
        text, _ = tree.edit(text, start, end, new, count)
        assert text == expected and tree.tokens[1] == count(text) and tree.chars[1] == len(text)
    edits = "array(named_struct('start', 0, 'end', 1, 'text', 'Zz'))"
    edited = token_counts.apply_edits(token_counts.count_tokens(docs, vocabulary).withColumn(
        "edits", F.expr(f"if(doc_id = 5, {edits}, null)")), vocabulary)
    for row in edited.collect():
        assert row["segment_tokens"][1] == count(row["text"] or "") and row["encoded_chars"] < 3000


def test_segments_of_every_script_add_up_and_keep_edits_short():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    count = token_counts.Vocabulary.read(os.path.join(path, "byte_bpe_50k.tiktoken")).counter()
    rng = random.Random(4)
    parts = ["слово", "λόγος", "字字，字", "don't", "it's'", "12", "3a", "_x_", " ", "  ", "\n", "\t ", "\r\n", "\u00a0", "!?", "…", "é", "e\u0301", "'ll", "\x1c", "\u3000"]
    for _ in range(30):
        text = "".join(rng.choices(parts, k=3000))
        pieces = token_counts.segments(text)
        assert "".join(pieces) == text and len(pieces) > 5 and sum(map(count, pieces)) == count(text)
    for words in ("слово ", "λόγος ", "字字字，", "1234 ", "word\n"):
        text = words * 10_000
        edited, encoded = token_counts.SegmentTree.of(text, count).edit(text, 20_000, 20_003, "new", count)
        assert encoded < 3000 and len(edited) == len(text)
