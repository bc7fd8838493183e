"""Personal data: e-mail and network addresses, card and phone numbers.

Strict formats with their checks (number ranges, the Luhn sum, digit counts) are always
reported. Loose generators with high recall propose further, overlapping spans. Boosted trees
judge these by their format and context. As no strict format knows the loose forms, they learn from
the corpus' own addresses and numbers rewritten in such forms, against look-alikes such as order
numbers, dates and prices. A threshold for each generator, calibrated on forms held out of the
training, decides what is reported. The trees become one Spark expression, so that the scan
runs on the rows as they are read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.spans import apart, find_spans, listed, overlaps

OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: The strict kinds in the order they are listed. Possessive repeats and the look-behinds keep the
#: search linear on long runs of characters; they don't change what is found.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"(?<![\w.+-])[\w.+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[\w-]{1,63}+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[\w-]{1,63}+)*+",
    "number": r"(?<![\w.])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}+(?!\w)",
}
#: Candidates that are surely something else: an address without a site's ending or with a number
#: for it; digits in one piece, decimal numbers and dates.
LOOK_ALIKE = r"(@|at[)\]])\x20?[\w-]+$|[@)\]].*[.)\]]\x20?[0-9]+$|^[0-9]+(\.[0-9]+)?$|^[0-9]{4}-[0-9]{2}-[0-9]{2}\b"
FEATURES = ("length", "digits", "letters", "dots", "dashes", "spaces", "brackets", "plus", "at", "word_before",
            "marked_before", "zero_first")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum up to a multiple of ten."""
    values = F.transform(F.filter(F.split(F.reverse(_digits(text)), ""), lambda c: c != ""), lambda c: F.ascii(c) - 48)
    doubled = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, v * 2 - 9).otherwise(v * 2))
    return F.aggregate(doubled, F.lit(0), lambda total, v: total + v) % 10 == 0


def strict_spans(text: Column, *more: str) -> Column:
    """Spans that pass their format's checks, as an array of (kind, rank, start, end, found) and
    the fields of a span named in ``more``."""
    passes = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["found"].rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"),
        "card": lambda s: F.when(F.length(_digits(s["found"])).between(16, 19), _luhn(s["found"])).otherwise(False),
        "phone": lambda s: F.length(_digits(s["found"])).between(8, 15),
    }
    return F.concat(*[_labelled(F.filter(find_spans(text, pattern), passes[kind]), kind, rank, *more)
                      for rank, (kind, pattern) in enumerate(STRICT.items())])


def _labelled(spans: Column, kind: str, rank: int, *more: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
        s["found"].alias("found"), *[s[name].alias(name) for name in more]))


def _rewritten(span: Column) -> Column:
    """A strict span in loose forms, and look-alikes made of it, as (form, label, text)."""
    found, digits = span["found"], _digits(span["found"])

    def spelled(at: str, dot: str) -> Column:
        return F.regexp_replace(F.regexp_replace(found, r"\.(?=[^@]*$)", dot), "@", at)

    def grouped(size: int, mark: str) -> Column:
        return F.regexp_replace(digits, f"([0-9]{{{size}}})(?=[0-9]{{2}})", f"$1{mark}")

    def forms(personal: list[Column], other: list[Column]) -> Column:
        return F.array(*[F.struct(F.lit(k).alias("form"), F.lit(label).alias("label"), text.alias("text"))
                         for label, texts in ((1.0, personal), (0.0, other)) for k, text in enumerate(texts)])

    addresses = forms([spelled(" (at) ", " (dot) "), spelled("[at]", "[dot]"), spelled(" @ ", "."), spelled("(at)", ".")],
                      [F.regexp_replace(found, r"@([\w-]+).*", " @ $1"), F.regexp_replace(found, "@.*", " @ 10.30")])
    phones = forms([grouped(3, "-"), grouped(3, " "), F.concat(F.lit("("), F.left(digits, F.lit(3)), F.lit(") "), F.substring(digits, 4, 20)),
                    grouped(3, ".")], [digits, F.concat(F.lit("2"), digits)])
    cards = forms([grouped(4, "."), grouped(4, "  ")], [digits, F.concat(F.lit("7"), digits)])
    return F.when(span["kind"] == "email", addresses).when(span["kind"] == "phone", phones).when(span["kind"] == "card", cards)


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a candidate, by name."""
    found, before = span["found"], span["before"]

    def count(pattern: str) -> Column:
        return F.length(found) - F.length(F.regexp_replace(found, pattern, ""))

    values = (F.length(found), count("[0-9]"), count("[A-Za-z]"), count(r"\."), count("-"), count(" "), count("[()]"),
              count(r"\+"), count("@"), before.rlike(r"\w\W?$").cast("int"),
              before.rlike(r"[:=#]\s*$").cast("int"), found.rlike("^0").cast("int"))
    return {name: value.cast("double") for name, value in zip(FEATURES, values, strict=True)}


def loose_candidates(text: Column) -> Column:
    """Spans that the loose generators propose, as (kind, rank, start, end, found, features)."""
    def proposed(pattern: str, kind: str, rank: int) -> Column:
        return F.transform(find_spans(text, pattern), lambda s: F.struct(
            F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
            s["found"].alias("found"), F.struct(*[v.alias(k) for k, v in _features(s).items()]).alias("features")))

    return F.concat(*[proposed(pattern, kind, rank)
                      for rank, (kind, pattern) in enumerate(LOOSE.items(), start=len(STRICT))])


@dataclass
class CandidateJudge:
    """Boosted trees as nested tuples, their weights, and each generator's least margin."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def margin(self, features: Column) -> Column:
        """The weighted sum of the trees' votes; above zero speaks for personal data."""
        def grown(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, threshold, left, right = node
            return F.when(features[name] <= threshold, grown(left)).otherwise(grown(right))

        return sum((grown(t) * w for t, w in zip(self.trees, self.weights, strict=True)), F.lit(0.0))

    def accepts(self, candidate: Column) -> Column:
        """Whether a candidate reaches its generator's threshold."""
        if not self.thresholds:
            return F.lit(False)
        least = F.lit(None).cast("double")
        for kind, threshold in self.thresholds.items():
            least = F.when(candidate["kind"] == kind, threshold).otherwise(least)
        return F.coalesce(self.margin(candidate["features"]) >= least, F.lit(False))


def _tree(node) -> tuple | float:
    """A fitted tree's node as (feature, threshold, left, right), or a leaf's vote."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return FEATURES[split.featureIndex()], float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def train_judge(documents: DataFrame, max_documents: int = 20_000, precision: float = 0.95) -> CandidateJudge:
    """Boosted trees fitted on the candidates of at most ``max_documents`` documents.

    The documents are those whose ids have the smallest hashes. Their strict spans, rewritten in
    loose forms where they stand, are personal data; look-alikes made of them and found beside
    them are not. Every other form trains the trees. On the rest each generator gets the lowest
    threshold from which on at least ``precision`` of its candidates are personal data; a
    generator that never gets there reports nothing. Without candidates of both kinds there is no
    judge, and only strict spans are reported.
    """
    chosen = documents.select("doc_id").where("doc_id is not null") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    spans = texts.select("doc_id", "text", strict_spans(F.col("text"), "before").alias("strict"))
    found = spans.select("doc_id", "strict", F.explode(loose_candidates(F.col("text"))).alias("c")) \
        .where(F.col("c.found").rlike(LOOK_ALIKE) & ~overlaps(F.col("c"), F.col("strict"))) \
        .select("c", F.lit(0.0).alias("label"), (F.xxhash64("doc_id", "c.start") % 2 == 0).alias("train"))
    built = spans.select(F.explode("strict").alias("s")) \
        .select("s.before", F.explode(_rewritten(F.col("s"))).alias("r")) \
        .select("before", "r.label", (F.col("r.form") % 2 == 0).alias("train"),
                F.explode(loose_candidates(F.concat("before", "r.text"))).alias("c")) \
        .where(F.col("c.end") > F.length("before")).select("c", "label", "train")
    rows = found.union(built).select(F.col("c.kind").alias("kind"), "c.features", "label", "train")
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="vector") \
        .transform(rows.select("kind", "label", "train", "features", "features.*")).select(
            "kind", "label", "train", "features", "vector").repartition(4).cache()
    try:
        training = assembled.where("train")
        if training.select("label").distinct().count() < 2:
            return CandidateJudge()
        model: GBTClassificationModel = GBTClassifier(
            featuresCol="vector", labelCol="label", maxIter=8, maxDepth=3, maxBins=32, seed=7).fit(training)
        judge = CandidateJudge([_tree(t._java_obj.rootNode()) for t in model.trees], list(model.treeWeights))
        held = assembled.where("not train").select("kind", "label", F.round(
            judge.margin(F.col("features")), 2).alias("margin"))
        bins = held.groupBy("kind", "margin").agg(F.sum("label").alias("right"), F.count("label").alias("n")).collect()
    finally:
        assembled.unpersist()
    for kind in LOOSE:
        right = total = 0
        for row in sorted((b for b in bins if b["kind"] == kind), key=lambda b: -b["margin"]):
            right, total = right + row["right"], total + row["n"]
            if right >= precision * total:
                judge.thresholds[kind] = row["margin"] - 0.005
    return judge


def find_personal_data(documents: DataFrame, judge: CandidateJudge) -> DataFrame:
    """(doc_id, strict, added) for every row: arrays of (kind, rank, start, end, found).

    ``strict`` has the spans that pass a format's checks, ``added`` the accepted candidates that
    overlap none of them. Null and empty texts have neither.
    """
    text = F.col("text")
    both = documents.select("doc_id", strict_spans(text).alias("strict"),
                            (loose_candidates(text) if judge.thresholds else F.lit(None)).alias("loose"))
    if not judge.thresholds:
        return both.select("doc_id", "strict", F.filter("strict", lambda s: F.lit(False)).alias("added"))
    accepted = F.transform(F.filter("loose", judge.accepts), lambda c: F.struct(
        *[c[n].alias(n) for n in ("kind", "rank", "start", "end", "found")]))
    return both.select("doc_id", "strict", accepted.alias("accepted")) \
        .select("doc_id", "strict", apart(F.col("accepted"), F.col("strict")).alias("added"))


def span_list(spans: Column) -> Column:
    """The spans as text, by kind and then start."""
    return listed(spans, ("rank", "start"))
