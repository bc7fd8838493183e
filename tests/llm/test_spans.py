"""Span functions against plain versions, on random spans and on texts with very many matches."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from segmentkit.llm import secrets, spans


def test_cutting_and_separating_spans(spark):
    rng, rows = random.Random(1), []
    for _ in range(120):
        n = rng.choice([0, 1, 5, 1024, 2048, 3000])
        text = "".join(rng.choice("ab é😀\n") for _ in range(n))
        two = [[(a, min(n, a + rng.randrange(1, 40))) for a in (rng.randrange(n) for _ in range(rng.choice([0, 1, 9, 200])))]
               if n else [] for _ in range(2)]
        rows.append((text, *two))
    kind = "array<struct<start:int,end:int>>"
    df = spark.createDataFrame(rows, f"text string, a {kind}, b {kind}")
    for r in df.select("*", spans.cut_out(F.col("text"), F.col("a"), "[M]").alias("cut"),
                       spans.apart(F.col("a"), F.col("b")).alias("apart")).collect():
        out, at = "", 0
        for start, end in sorted(map(tuple, r.a)):
            if start >= at:
                out += r.text[at:start] + "[M]"
            at = max(at, end)
        assert r.cut == out + r.text[at:]
        assert sorted(map(tuple, r.apart)) == sorted(
            tuple(s) for s in r.a if not any(o.start < s.end and s.start < o.end for o in r.b))


def test_a_text_full_of_secrets_takes_no_longer_than_its_length(spark):
    # A log dump with made-up passwords.
    text = "é " + " ".join(f"line {k} password=abcdefgh{k:06d} ok" for k in range(16_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ratios = [0.0] * secrets.STATES ** 2
    secrets.redact_secrets(df.limit(0), ratios).collect()
    started = time.monotonic()
    found = secrets.redact_secrets(df, ratios).first()["text"]
    assert time.monotonic() - started < 20  # minutes, if every match copied what came before
    assert found == re.sub(r"password=\S+", secrets.MARK, text)


def test_short_random_keys_are_judged(spark):
    # Made-up keys of 16 characters, beside words and a card-like number of that length.
    rng, parts = random.Random(3), "inter nation al re spon sible well known quel que fois ver ant wort ung".split()
    written = ["".join(rng.choices(parts, k=4)) for _ in range(500)]
    written += [w.title() for w in written] + [w.upper() for w in written]
    documents = spark.createDataFrame([(k, " ".join(rng.choices(written, k=60))) for k in range(1000)], "doc_id long, text string")
    words = "Internationally responsibilities well-known quelquefois 4032835936481012"
    ratios = secrets.train_ratios(secrets.training_strings(documents))
    keys = ["k9Xv2QpL7mZtR4bW", "3f9a7c0be51d8264", "QX7ZK2M9VJ4TP8WD"]
    texts = spark.createDataFrame([(1, f"{words} {keys[0]} and {keys[1]}, {keys[2]}.")], "doc_id long, text string")
    found = secrets.scan_secrets(texts, ratios).first()["secrets"]
    assert sorted(s["found"] for s in found) == sorted(keys)
