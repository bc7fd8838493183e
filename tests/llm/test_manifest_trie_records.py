"""Dataset manifest, conversation trie and token files against plain versions of them.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentkit.llm import manifest, prefix_trie, token_records

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, pos int"  # clashing extras


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests left and right of it on every level."""
    paths, level = [[] for _ in digests], [(d, [k]) for k, d in enumerate(digests)]
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 2):
            (a, left), (b, right) = level[k], level[k + 1] if k + 1 < len(level) else ("", [])
            for i in left:
                paths[i].append(("", b))
            for i in right:
                paths[i].append((a, ""))
            above.append((sha(a, b), left + right))
        level = above
    return level[0][0], paths


def expected_manifest(rows: list[tuple]) -> tuple[str, dict]:
    """The root, and by leaf digest the language's subroot and the whole path."""
    def order(value):
        return value is not None, value.encode() if isinstance(value, str) else value or 0

    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    known, subroots = [], []
    for lang in sorted(groups, key=order):
        mine = sorted(groups[lang], key=lambda r: (order(r[0]), leaf(r)))
        subroot, paths = tree([leaf(r) for r in mine])
        subroots.append(subroot)
        known.append((mine, paths))
    root, tops = tree(subroots)
    return root, {leaf(r): (subroot, p + top) for (mine, paths), subroot, top in zip(known, subroots, tops, strict=True)
                  for r, p in zip(mine, paths, strict=True)}


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_finds_changed_missing_and_added_documents(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(k * 3 % 101, f"s{k % 3}", ["de", "en", "en", "en", None, "é"][k % 6], k or None, f"Tëxt {k}", "x", k)
            for k in range(90)]
    rows += [(200, None, "one", None, None, "x", 0), (None, "s", "de", 4, "", "x", 0), (None, "s", "de", 5, "", "x", 0)]
    documents = spark.createDataFrame(rows, FIELDS)
    root, known = expected_manifest(rows)
    built = manifest.build_manifest(documents)
    assert built.root == root
    later = documents.where("doc_id is null or doc_id <> 30").withColumn(
        "n_chars", F.when(F.col("doc_id") == 60, 999).otherwise(F.col("n_chars")))
    later = later.union(spark.createDataFrame([(999, "s", "de", 1, "new", "x", 0)], FIELDS))
    found = manifest.verify_documents(built, later).collect()
    assert {r.doc_id for r in found if not r.verified} == {30, 60, 999} and len(found) == len(rows) + 1
    for r in found:
        if r.leaf is None:
            assert (r.doc_id, r.folded_root) == (999, None)
            continue
        subroot, path = known[r.leaf]
        assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, sha(*[a + b for a, b in path]))
        assert (r.folded_root == root) == r.verified


def test_manifest_of_nothing(spark):
    none = spark.createDataFrame([], FIELDS)
    built = manifest.build_manifest(none)
    assert built.root == sha("") and manifest.verify_documents(built, none).isEmpty()


def expected_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes = {}
    for conv_id, turns in talks.items():
        for k in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:k]), []).append(conv_id)
    below = {n: [m for m in nodes if m[:len(n)] == n] for n in nodes}
    out = set()
    for node, members in nodes.items():
        ends = sorted(c for c in members if len(talks[c]) == len(node))
        out.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                 sum(len(m) == len(node) + 1 for m in below[node]), sum(len(below[m]) == 1 for m in below[node]),
                 sum((len(nodes[m]) - 1) * len(m[-1][1]) for m in below[node] if m),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [1, 7, 2048])
def test_trie_equals_grouping_all_beginnings(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(shard)
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["hé", "no", ""])) for _ in range(rng.randrange(5))] for c in range(60)}
    talks[70] = [("user", f"turn {k}") for k in range(700)]  # a long one, and copies of it
    talks |= {71: talks[70], 72: talks[70][:300], 73: []}
    rows = [(c, k or None, r or None, t or None) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie.conversation_trie(turns.repartition(5), ids).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    short = {c: t for c, t in talks.items() if c < 70}
    if shard == 7:  # the plain version is slow on long conversations
        assert {tuple(r) for r in found} == expected_trie(talks)
    assert len(found) == len({tuple(t[:k]) for t in talks.values() for k in range(len(t) + 1)})
    few = prefix_trie.conversation_trie(turns.where("conv_id < 70"), ids.where("conv_id < 70")).collect()
    assert {tuple(r) for r in few} == expected_trie(short)


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_trie(none).isEmpty()


@pytest.fixture(scope="module")
def words_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


TEXTS = ["Plain words, twice. Plain words, twice!", None, "", " \n\t ", "Größe ÉLÈVE İstanbul ΟΔΟΣ naïve café́ x́",
         "don't isn'T we'LL 'S 12345 3.14 a.b,c;d", "<|startoftext|>hi <|StartOfText|> a<|endoftext|>b", "日本語 текст mit spaces\x1c!",
         "Mixed.Case...end ?! (x) ª º µ ŉ ſ", "lang " * 30_000, "🙂🙂 fin", "x" * 5000]


def test_token_files_hold_the_ids_of_whole_texts(spark, words_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(words_file)
    rows = [(k * 7 % 31, t, "x") for k, t in enumerate(TEXTS)] + [(7, TEXTS[0], "x"), (None, "no id", "x")]
    index = token_records.write_token_records(
        spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4), words_file)
    found = token_records.read_token_records(index).orderBy("start").collect()
    ids = {}
    for doc_id, text, _ in rows:
        ids.setdefault(doc_id, []).append([*plain.encode(text or "", add_special_tokens=False).ids, 1])
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    start = 0
    for r in found:
        mine = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and mine in ids[r.doc_id]
        ids[r.doc_id].remove(mine)
        start += len(mine)
    shuffled = token_records.read_token_records(index.orderBy(F.xxhash64("start"))).collect()
    assert sorted(shuffled, key=lambda r: r.start) == found


def test_token_files_of_nothing(spark, words_file):
    index = token_records.write_token_records(spark.createDataFrame([], "doc_id long, text string"), words_file)
    assert token_records.read_token_records(index).isEmpty()


def test_a_damaged_record_is_noticed(spark, words_file, tmp_path):
    index = token_records.write_token_records(
        spark.createDataFrame([(1, "some words here")], "doc_id long, text string"), words_file, folder=str(tmp_path))
    file = next(tmp_path.glob("*.tfrecord"))
    data = bytearray(file.read_bytes())
    assert struct.unpack("<Q", data[:8])[0] == len(data) - 16
    data[13] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="damaged record"):
        token_records.read_token_records(index).collect()


def test_checksums_are_those_of_the_record_format():
    def unmasked(value) -> int:
        value = (int(value) - 0xA282EAD8) & 0xFFFFFFFF
        return (value << 15 | value >> 17) & 0xFFFFFFFF

    # Published CRC-32C values of the nine digits and of 32 bytes of zeros and ones.
    found = token_records.masked_checksums([b"123456789", bytes(32), b"\xff" * 32])
    assert [unmasked(v) for v in found] == [0xE3069283, 0x8A9136AA, 0x62A8AB43]
    parts = [random.Random(n).randbytes(n) for n in (1, 2, 3, 4, 5, 255, 256, 257, 5000)]
    one_by_one = [token_records.masked_checksums([p])[0] for p in parts]
    assert token_records.masked_checksums(parts).tolist() == one_by_one and len({zlib.crc32(p) for p in parts}) == len(set(one_by_one))
