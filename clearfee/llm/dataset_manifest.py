"""Merkle manifest of a dataset: one digest that vouches for every row, and a
short proof for any single row.

Every row is a leaf: the SHA-256 of its values.  Leaves of one tree (such as a
language) are put in order, and every run of eight consecutive nodes becomes
their parent, until one node, the tree's root, is left.  The roots of all trees
are combined in the same way into the root of the dataset.

Nodes are stored as records from a digest to the digests of its children, so a
record is found by content, not by place.  A proof is read from the top: the
digits to base eight of a leaf's rank say which child to follow, the children
not followed are collected, and the collected steps are reversed to lead from
the leaf to the root.  Requests that share their first digits descend together,
and the steps are joined to single leaves only in the end, so what is shuffled
stays near one path for eight leaves.

Defined cases: a null value is written as ``-``, any other with its length; the
null tree comes first; rows with equal keys stand in the order of their
digests; a tree of one leaf has that leaf as its root; an empty table has no
root and no rows; columns that are not named are ignored.  The length of a text
does not matter, since only its digest is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clearfee.session import ensure_checkpoint_dir
from clearfee.sources.tables import read_table

FANOUT = 8
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Children left and right of the one that a path follows, each as one text.
STEP = "struct<left:string,right:string>"


@dataclass
class Manifest:
    """The trees of a dataset.

    ``records`` holds, per height from 1 on, the records (digest, children) of
    that height; ``roots`` one row per tree (tree, digest, height).
    """

    records: list[DataFrame]
    roots: DataFrame


def value_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def rank_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0, and ``nodes``, the number of rows, within ``tree``.

    Rows are dealt to tasks by ranges of (tree, order), so no tree has to fit
    into one task; each task's first rank is the sum of the rows before it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    parts = rows.repartitionByRange("tree", *order).withColumn(
        "part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("tree", "part").agg(F.count("*").alias("rows")).select(
        "tree", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("nodes"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return parts.withColumn("place", place).join(starts, ["tree", "part"]).withColumn(
        "rank", F.col("start") + F.col("place") - 1).drop("part", "place", "start")


def build_manifest(leaves: DataFrame) -> Manifest:
    """Combine ``leaves`` (tree, rank, nodes, digest) into one root per tree."""
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    level = leaves.select("tree", "rank", "nodes", "digest")
    records = []
    roots = [level.where("nodes = 1").select("tree", "digest", F.lit(0).alias("height"))]
    while most > 1:
        most = -(-most // FANOUT)
        level = level.where("nodes > 1").groupBy(
            "tree", F.expr(f"rank div {FANOUT}").alias("rank"),
            F.expr(f"(nodes + {FANOUT - 1}) div {FANOUT}").alias("nodes"),
        ).agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        level = level.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).checkpoint()
        records.append(level.select("digest", "children").dropDuplicates(["digest"]))
        roots.append(level.where("nodes = 1").select(
            "tree", "digest", F.lit(len(records)).alias("height")))
    return Manifest(records, reduce(DataFrame.unionAll, roots))


def _step(children: str, digit: Column) -> Column:
    """The children around the one with this digit."""
    nodes = F.col(children)
    return F.struct(F.array_join(F.slice(nodes, F.lit(1), digit), "").alias("left"),
                    F.array_join(F.slice(nodes, digit + 2, F.lit(FANOUT)), "").alias("right"))


def prove(manifest: Manifest, requests: DataFrame, above: DataFrame | None = None,
          everything: bool = False) -> DataFrame:
    """Add ``path`` to ``requests`` (tree, rank and further columns): the steps
    from each requested leaf to the root.

    ``above`` (tree, path) continues the path of each tree beyond its root.
    ``everything`` says that all leaves are requested, which saves looking up
    which nodes lead to one.
    """
    runs = requests.withColumn("digit", (F.col("rank") % FANOUT).cast("int")).withColumn(
        "rank", F.expr(f"rank div {FANOUT}")).groupBy("tree", "rank").agg(
        F.collect_list(F.struct("digit", *[c for c in requests.columns if c not in ("tree", "rank")]))
        .alias("asked"))
    start = manifest.roots.withColumn("rank", F.lit(0).cast("long"))
    if above is None:
        start = start.withColumn("path", F.array().cast(f"array<{STEP}>"))
    else:
        start = start.join(above.select("tree", F.reverse("path").alias("path")), "tree")
    wanted = [runs.select("tree", "rank")]
    for _ in manifest.records[1:]:
        wanted.append(wanted[-1].select("tree", F.expr(f"rank div {FANOUT}").alias("rank")).distinct())

    columns = ["tree", "rank", "digest", "path"]
    nodes = start.where("false").select(*columns)
    for height in range(len(manifest.records), 0, -1):
        nodes = nodes.unionAll(start.where(F.col("height") == height).select(*columns))
        if not everything:
            nodes = nodes.join(wanted[height - 1], ["tree", "rank"], "left_semi")
        nodes = nodes.join(manifest.records[height - 1], "digest")
        if height > 1:
            nodes = nodes.select("tree", "rank", "path", "children", F.posexplode("children")).select(
                "tree", (F.col("rank") * FANOUT + F.col("pos")).alias("rank"),
                F.col("col").alias("digest"),
                F.concat("path", F.array(_step("children", F.col("pos")))).alias("path"))
    # A tree of one leaf has no run to choose from.
    if manifest.records:
        last = nodes.select("tree", "rank", "path", "children")
    else:
        last = start.where("false").select("tree", "rank", "path", F.array("digest").alias("children"))
    single = start.where("height = 0").select(
        "tree", "rank", "path", F.lit(None).cast("array<string>").alias("children"))
    asked = last.unionAll(single).join(runs, ["tree", "rank"]).select(
        "tree", F.col("rank").alias("run"), "path", "children", F.inline("asked"))
    own = F.when(F.col("children").isNotNull(), F.array(_step("children", F.col("digit")))).otherwise(
        F.array().cast(f"array<{STEP}>"))
    return asked.withColumns({
        "rank": F.col("run") * FANOUT + F.col("digit"),
        "path": F.reverse(F.concat("path", own)),
    }).drop("run", "digit", "children")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the steps of its proof give."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of the siblings along a path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def prove_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Give every row (tree, digest and further columns) its proof: ``path``,
    ``subroot`` (its tree's root) and ``root`` (the dataset's)."""
    leaves = rank_rows(rows, [*order, "digest"]).checkpoint()
    trees = build_manifest(leaves)
    tops = rank_rows(trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"),
                     ["name"]).checkpoint()
    whole = build_manifest(tops)
    root = whole.roots.first()
    above = prove(whole, tops.select("tree", "rank", "name", F.col("digest").alias("subroot")),
                  everything=True).select(F.col("name").alias("tree"), "path", "subroot").checkpoint()
    proven = prove(trees, leaves.drop("nodes"), above, everything=True)
    return proven.join(F.broadcast(above.select("tree", "subroot")), "tree").withColumn(
        "root", F.lit(root and root["digest"]))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document, and whether it still holds after a tampering.

    One tree per language, by document id.  In every document whose id has a
    checksum divisible by three, capital letters are then made small: the proof
    must fail exactly where that changed the text.
    """
    documents = read_table(spark, root, "documents")
    values = [F.col(c) for c in DOCUMENT_COLUMNS]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                      F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    # The empty name comes first and stands for the missing language.
    rows = documents.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
        value_digest(*values).alias("digest"), value_digest(*values[:-1], tampered).alias("found"))
    proven = prove_rows(rows, ["doc_id"]).withColumn("folded_root", fold(F.col("found"), F.col("path")))
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
