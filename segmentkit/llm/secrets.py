"""Secret scan: passwords, keys and tokens left in texts.

Three known formats are found by pattern. Other long strings are judged by two character Markov
models, one of random strings and one of ordinary identifiers, both trained from labelled
samples: a string is reported when its log-likelihood ratio outweighs the odds against secrets.
Everything runs as Spark expressions on the rows as they are read, without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.spans import apart, cut_out, find_spans, listed

#: kind, pattern, group that counts, least length of that group.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Strings that the models judge. From 14 characters on they miss few random strings and take almost
#: no word for one. Digits alone are numbers.
RANDOM = r"(?<![A-Za-z0-9+/_=-])(?=[0-9]*[A-Za-z+/_=-])[A-Za-z0-9+/_=-]{14,}"
FIRST_CODE, STATES = ord("+"), ord("z") - ord("+") + 2  # state 0 stands before the first character
MIN_DISTINCT = 8  # rulers and runs of a few characters aren't judged
LEAST_RATIO = math.log(1e4)  # one long string in ten thousand is taken to be a secret
MARK = "[secret]"


def _codes(string: Column) -> Column:
    """A string's characters as states of the models."""
    return F.transform(F.filter(F.split(string, ""), lambda c: c != ""),
                       lambda c: F.ascii(c) - (FIRST_CODE - 1))


def training_strings(documents: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Labelled samples (string, is_random): random by construction, or words of the documents.

    The samples come from the ``max_documents`` documents whose ids have the smallest hashes.
    Digests of their ids, written in three alphabets, serve as random strings; words and
    identifiers of six characters or more in their texts as ordinary ones.
    """
    chosen = documents.select("doc_id").where("doc_id is not null") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    ordinary = texts.select(F.explode(F.regexp_extract_all(
        "text", F.lit(r"[A-Za-z][A-Za-z0-9_-]{5,}"), F.lit(0))).alias("string"), F.lit(False).alias("is_random"))
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    encoded = F.base64(F.unhex(digest))
    random = chosen.select(F.explode(F.array(digest, encoded, F.upper(F.regexp_replace(encoded, "[^A-Za-z0-9]", "")))),
                           F.lit(True))
    return ordinary.union(random)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every pair of successive characters.

    ``samples`` holds (string, is_random); characters outside the alphabet must not occur.
    Pairs are counted over all samples; at most STATES squared counts reach the driver.
    """
    codes = _codes(F.col("string"))
    pairs = samples.select("is_random", F.explode(F.zip_with(
        F.concat(F.array(F.lit(0)), codes), codes, lambda a, b: a * STATES + b)).alias("pair"))
    counts = {True: [0] * STATES ** 2, False: [0] * STATES ** 2}
    for row in pairs.where("pair is not null").groupBy("is_random", "pair").count().collect():
        counts[row["is_random"]][row["pair"]] = row["count"]

    def logs(seen: list[int]) -> list[float]:
        totals = [sum(seen[k:k + STATES]) + STATES for k in range(0, STATES ** 2, STATES)]
        return [math.log((n + 1) / totals[k // STATES]) for k, n in enumerate(seen)]

    return [a - b for a, b in zip(logs(counts[True]), logs(counts[False]), strict=True)]


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """The secrets in ``text``: an array of (kind, rank, start, end, found); none for a null.

    The kinds are those of FORMATS and ``random``, a string judged by the models.
    """
    def labelled(spans: Column, kind: str, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(
            F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), s["start"].alias("start"),
            s["end"].alias("end"), s["found"].alias("found")))

    def in_format(pattern: str, group: int, least: int) -> Column:
        return F.filter(find_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)

    known = F.concat(*[labelled(in_format(pattern, group, least), kind, rank)
                       for rank, (kind, pattern, group, least) in enumerate(FORMATS)])
    table = F.split(F.lit(" ".join(f"{r:.6g}" for r in ratios)), " ").cast("array<double>")

    def ratio(string: Column) -> Column:
        return F.aggregate(
            _codes(string), F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
            lambda state, code: F.struct(code.alias("last"), (state["sum"] + F.get(
                table, state["last"] * STATES + code)).alias("sum")), lambda state: state["sum"])

    random = F.filter(find_spans(text, RANDOM), lambda s: (
        F.size(F.array_distinct(F.split(s["found"], ""))) >= MIN_DISTINCT) & (ratio(s["found"]) >= LEAST_RATIO))
    return F.concat(known, labelled(random, "random", len(FORMATS)))


def scan_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """(doc_id, secrets) for every row; the strings judged random leave out what a format found."""
    found = documents.select("doc_id", secret_spans(F.col("text"), ratios).alias("all"))
    known = F.filter("all", lambda s: s["kind"] != "random")
    judged = F.filter("all", lambda s: s["kind"] == "random")
    return found.select("doc_id", known.alias("known"), judged.alias("judged")) \
        .select("doc_id", F.concat("known", apart(F.col("judged"), F.col("known"))).alias("secrets"))


def span_list(spans: Column) -> Column:
    """The secrets as text, by start and then kind."""
    return listed(spans, ("start", "rank"))


def redact_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by MARK; ``n_chars`` follows if present."""
    names = documents.columns
    found = documents.select(F.struct("*").alias("_row"), secret_spans(F.col("text"), ratios).alias("_secrets"))
    cleaned = found.select("_row", cut_out(F.col("_row.text"), F.col("_secrets"), MARK).alias("_text"))
    changed = {"text": F.col("_text"),
               "n_chars": F.when(F.col("_text") == F.col("_row.text"), F.col("_row.n_chars"))
               .otherwise(F.length("_text").cast(documents.schema["n_chars"].dataType))
               if "n_chars" in names else None}
    return cleaned.select(*[changed[n].alias(n) if n in changed else F.col(f"_row.`{n}`") for n in names])
