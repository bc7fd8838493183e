"""Merkle manifest of a dataset: one digest for all documents, and a check of copies against it.

Every document is a leaf digest over its fields. The leaves of a language, in the order of
``doc_id``, make a binary tree: two consecutive digests are hashed into one, a last odd one is
hashed alone. The languages' subroots make the top tree in the same way, and its root stands
for the whole dataset.

The levels built are stored as node rows linked to their parents. A node's parent lies up to
LEVELS levels above it, and its row lists the siblings on the way there, so that a tree of
billions of leaves is climbed in a handful of steps. The check is a recursive query: from each
document's leaf, digested anew, it follows the parent links, appends the siblings and folds the
digest with them. What arrives at the top equals the root only if the document is unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.llm.common import stored

LEVELS = 8  # of the binary tree between a node and its parent row
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

CLIMB = """
WITH RECURSIVE climb (place, parent, siblings, folded) AS (
    SELECT place, parent,
           aggregate(path, X'', (all, s) -> concat(all, s.left, s.right)),
           aggregate(path, copy, (d, s) -> sha2(concat(lower(hex(s.left)), d, lower(hex(s.right))), 256))
    FROM {leaves} WHERE leaf IS NOT NULL
    UNION ALL
    SELECT c.place, n.parent,
           aggregate(n.path, c.siblings, (all, s) -> concat(all, s.left, s.right)),
           aggregate(n.path, c.folded, (d, s) -> sha2(concat(lower(hex(s.left)), d, lower(hex(s.right))), 256))
    FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT place, sha2(lower(hex(siblings)), 256) AS proof_sha256, folded AS folded_root FROM climb WHERE parent IS NULL
"""


@dataclass
class Manifest:
    """``leaves``: doc_id, nth (among rows of that id), leaf, subroot, parent and path, one row a document.

    ``nodes``: node, parent (null at the top) and path. A path lists the (left, right) siblings on
    the way to the parent.
    """

    root: str
    leaves: DataFrame
    nodes: DataFrame


def leaf_digest() -> Column:
    """SHA-256 over the FIELDS of a row, each written as its byte count, a colon and its value, or ``-``."""
    texts = [F.col(f).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _leaves(documents: DataFrame) -> DataFrame:
    """doc_id, nth, tree and digest of every document. Rows of one id are told apart by their digests' order."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    return documents.select("doc_id", tree.alias("tree"), leaf_digest().alias("digest")) \
        .withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))


def _numbered(frame: DataFrame, *order: str) -> DataFrame:
    """``frame`` (tree, ...) with each row's place in its tree, from 0, and the tree's size.

    Rows are dealt out by ranges of the order, so that no tree needs to fit in one task.
    """
    sorted_rows = stored(
        frame.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), "ordered-leaves")
    parts = sorted_rows.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "_part", F.sum("_n").over(whole).alias("size"),
                         (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return sorted_rows.join(parts, ["tree", "_part"]) \
        .select(*frame.columns, (F.col("_at") + F.col("_shift")).alias("pos"), "size")


def _pages(nodes: DataFrame, step: str) -> DataFrame:
    """One row for every 2 ** LEVELS consecutive nodes of a tree, with all levels above them.

    Takes (item, tree, pos, size, digest). Returns node, members (pos, digest, item) and levels,
    the lists of digests from the members up to the page's own. A tree of one page ends where one
    digest is left; in larger trees every page has all its levels.
    """
    def above(level: Column) -> Column:
        return F.transform(F.filter(level, lambda _, k: k % 2 == 0), lambda d, k: F.sha2(F.concat(
            d, F.coalesce(F.get(level, 2 * k + 1), F.lit(""))), 256))

    count = F.size("members")
    needed = F.when(F.col("size") > 1 << LEVELS, LEVELS).when(count > 1, F.length(F.bin(count - 1))).otherwise(0)
    levels = F.aggregate(
        F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), needed), F.array(F.col("members.digest")),
        lambda built, _: F.concat(built, F.array(above(F.element_at(built, -1)))))
    page = F.shiftright("pos", LEVELS)
    return nodes.groupBy("tree", page.alias("pos"), F.shiftright(F.col("size") - 1, LEVELS).alias("last")) \
        .agg(F.array_sort(F.collect_list(F.struct("pos", "digest", "item"))).alias("members"),
             F.first("size").alias("size")) \
        .select("tree", "pos", (F.col("last") + 1).alias("size"), "members", levels.alias("levels"),
                F.concat_ws("/", F.lit(step), "pos", "tree").alias("node"))


def _links(pages: DataFrame) -> DataFrame:
    """(item, tree, digest, parent, path) of every member of the pages."""
    def siblings(pos: Column) -> Column:
        def beside(level: Column, k: Column) -> Column:
            at = F.call_function("shiftright", pos, k)
            other = F.unhex(F.coalesce(F.get(level, F.when(at % 2 == 0, at + 1).otherwise(at - 1)), F.lit("")))
            nothing = F.unhex(F.lit(""))
            return F.struct(F.when(at % 2 == 1, other).otherwise(nothing).alias("left"),
                            F.when(at % 2 == 0, other).otherwise(nothing).alias("right"))

        return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), beside)

    member = F.col("member")
    return pages.select("tree", F.col("node").alias("parent"), "levels", F.explode("members").alias("member")) \
        .select(member["item"].alias("item"), "tree", member["digest"].alias("digest"), "parent",
                siblings((member["pos"] % (1 << LEVELS)).cast("int")).alias("path"))


def _tree_tops(nodes: DataFrame, step: str) -> tuple[DataFrame, list[DataFrame]]:
    """The top (tree, item, digest) of every tree over ``nodes``, and the links below it."""
    tops, links, k = [], [], 0
    while True:
        pages = stored(_pages(nodes, f"{step}{k}"), "tree-levels")
        links.append(_links(pages))
        above = pages.select(F.col("node").alias("item"), "tree", "pos", "size", F.element_at(F.element_at("levels", -1), 1).alias("digest"))
        tops.append(above.where("size = 1").select("tree", "item", "digest"))
        nodes, k = above.where("size > 1"), k + 1
        if nodes.isEmpty():
            break
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return top, links


def build_manifest(documents: DataFrame) -> Manifest:
    """The manifest of ``documents`` (doc_id, source, lang, n_chars, text).

    Null ids come first, like the null language; rows of one id follow in the order of their
    digests. The root of an empty table is the digest of an empty text.
    """
    leaves = _numbered(_leaves(documents), "doc_id", "digest") \
        .select(F.struct("doc_id", "nth").alias("item"), "tree", "pos", "size", "digest")
    subroots, links = _tree_tops(leaves, "page")
    subroots = stored(subroots, "subroots")
    languages = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "item", "digest"), "lang")
    top, more = _tree_tops(languages, "top")
    nodes = top.select("item", F.lit(None).cast("string").alias("parent"), F.array().cast(links[0].schema["path"].dataType).alias("path"))
    for each in [*links[1:], *more]:
        nodes = nodes.union(each.select("item", "parent", "path"))
    root = top.first()
    leaves = links[0].join(subroots.select("tree", F.col("digest").alias("subroot")), "tree") \
        .select("item.doc_id", "item.nth", F.col("digest").alias("leaf"), "subroot", "parent", "path")
    empty = documents.sparkSession.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
    return Manifest(root["digest"] if root else empty, leaves, stored(nodes.withColumnRenamed("item", "node"), "manifest-nodes"))


def verify_documents(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Check ``documents``, a later copy of the dataset, against its manifest.

    Returns for every document of the manifest or the copy: doc_id, leaf, subroot and root as the
    manifest has them, proof_sha256 (digest of the siblings on the way to the root), folded_root
    (where the copy's leaf leads with these siblings) and verified, whether that is the root.
    Documents missing from the copy have a null folded_root; those that the manifest doesn't
    know also a null leaf. Neither is verified.
    """
    spark = documents.sparkSession
    copies = _leaves(documents).select(F.col("doc_id").alias("_id"), F.col("nth").alias("_nth"), F.col("digest").alias("copy"))
    known = manifest.leaves
    both = stored(known.join(copies, known["doc_id"].eqNullSafe(copies["_id"]) & (known["nth"] == copies["_nth"]), "full")
                  .select(F.coalesce("doc_id", "_id").alias("doc_id"), "leaf", "subroot", "parent", "path", "copy")
                  .withColumn("place", F.monotonically_increasing_id()), "leaves-to-check")
    # The row limit guards against endless recursion; this one ends at the top of the tree.
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = stored(spark.sql(CLIMB, leaves=both, nodes=manifest.nodes), "climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    root = F.lit(manifest.root)
    return both.join(climbed, "place", "left").select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))

