"""A Merkle manifest of a document table: one root that any changed, lost or moved row alters.

Documents of each language form a binary hash tree in the order of their ids, and the trees' roots
form one more tree. The manifest stores records by content: a digest leads to the nodes of ten
levels below it, so a document's proof takes one lookup for every ten binary digits of its rank.
Lookups run from the root down. All documents below one record share the walk to it, and each then
collects the siblings it leaves aside.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warbler.llm.tables import written
from warbler.operators.ranking import global_position

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of one record, and the nodes at its lowest one.
LEVELS = 10
WIDTH = 1 << LEVELS

STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column | str) -> Column:
    """The hex digest of a row: of its values as text with their byte counts, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: ``tree, rank, leaf`` and kept columns. ``trees``: ``tree, lang, subroot``, numbered
    by language. ``records`` and ``upper_records``, of the trees and of the tree over their roots:
    ``digest, is_lowest, nodes``, the levels of nodes from the lowest up to the digest itself.
    ``root`` is null for an empty table."""

    leaves: DataFrame
    trees: DataFrame
    records: DataFrame
    upper_records: DataFrame
    root: str | None


def build(docs: DataFrame, keep: tuple[str, ...] = ()) -> Manifest:
    """The manifest of a table with the columns ``FIELDS``; its leaves also hold those in ``keep``.

    Languages are in byte order, null first. Documents of one language are in order of ``doc_id``,
    null first, and those with equal ids in order of their digests, so repeated rows all count and
    their order in the input doesn't. A lone leaf is its own root. Other columns are not covered.
    """
    kept = F.struct(*keep) if keep else F.lit(None)
    hashed = written(
        docs.select("lang", F.col("doc_id").alias("id"), leaf_digest(*FIELDS).alias("leaf"), kept.alias("kept")), "leaves"
    )
    placed = global_position(hashed, [F.asc_nulls_first("lang"), F.asc_nulls_first("id"), F.asc("leaf")], "place")
    sizes = placed.groupBy("lang").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = global_position(sizes, [F.asc("first")], "number").withColumn("tree", F.col("number") - 1)
    named = trees.select(F.col("lang").alias("tree_lang"), "tree", "first", "size")
    ranked = placed.join(named, F.col("lang").eqNullSafe(F.col("tree_lang")))
    leaves = written(
        ranked.select("tree", "size", (F.col("place") - F.col("first")).alias("rank"), "leaf", *(["kept.*"] if keep else [])),
        "ranked-leaves",
    )
    records, subroots = _store(leaves.select("tree", "size", "rank", F.col("leaf").alias("digest")))
    over = subroots.select(F.lit(0).alias("tree"), F.lit(trees.count()).alias("size"), F.col("tree").alias("rank"), "digest")
    upper_records, roots = _store(over)
    root = roots.first()
    trees = trees.select("tree", "lang").join(subroots.withColumnRenamed("digest", "subroot"), "tree")
    return Manifest(leaves.drop("size"), trees, records, upper_records, root["digest"] if root else None)


def _store(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of the trees over ``nodes`` (``tree, size, rank, digest``), and ``tree, digest`` of
    their roots. ``size`` is the number of a tree's nodes."""
    stored = []
    while True:
        run = F.floor(F.col("rank") / WIDTH).cast("long").alias("run")
        lowest = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("lowest")
        height = F.when(F.col("size") > WIDTH, LEVELS).when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
        levels = F.aggregate(
            F.array_repeat(F.lit(0), height),
            F.array("lowest").cast("array<array<string>>"),
            lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))).cast("array<array<string>>"),
        )
        runs = nodes.groupBy("tree", "size", run).agg(lowest).select("tree", "size", "run", levels.alias("nodes"))
        stored.append(written(runs.withColumn("digest", F.element_at("nodes", -1)[0]), "records"))
        unfinished = stored[-1].where(F.col("size") > WIDTH)
        if unfinished.isEmpty():
            break
        size = F.ceil(F.col("size") / WIDTH).cast("long").alias("size")
        nodes = unfinished.select("tree", size, F.col("run").alias("rank"), "digest")
    # Runs of repeated rows may have equal digests; they share one record.
    records = [level.select("digest", F.lit(i == 0).alias("is_lowest"), "nodes") for i, level in enumerate(stored)]
    roots = [level.where(F.col("size") <= WIDTH).select("tree", "digest") for level in stored]
    return reduce(DataFrame.union, records).dropDuplicates(["digest"]), reduce(DataFrame.union, roots)


def _parents(nodes: Column) -> Column:
    """The digests of every two consecutive nodes; a last single one is hashed alone."""
    return F.transform(
        F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)),
        lambda i: F.sha2(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256),
    )


def _steps(nodes: Column, place: Column) -> Column:
    """What stands left and right of the way up from the lowest node at ``place``."""

    def step(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(2), height)).cast("int")
        is_right = at % 2 == 1
        left = F.when(is_right, F.get(level, at - 1)).otherwise("")
        right = F.when(is_right, "").otherwise(F.coalesce(F.get(level, at + 1), F.lit("")))
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(nodes, 1, F.size(nodes) - 1), step).cast(STEPS)


def _walks(starts: DataFrame, records: DataFrame) -> DataFrame:
    """Go down from ``starts`` (``tree, run, digest, above``) to every lowest record: ``tree, run, above,
    nodes``. ``above`` holds the steps from the record's digest up to the root."""
    arrived = []
    while True:
        met = starts.join(records, "digest")
        arrived.append(met.where("is_lowest").select("tree", "run", "above", "nodes"))
        starts = written(_below(met.where("not is_lowest")).withColumnRenamed("place", "run"), "walks")
        if starts.isEmpty():
            return reduce(DataFrame.union, arrived)


def _below(met: DataFrame) -> DataFrame:
    """The lowest nodes of each record, with their ``place`` in the tree and the steps above them."""
    lowest = F.get("nodes", F.lit(0))
    children = F.transform(lowest, lambda digest, i: F.struct(i.alias("i"), digest.alias("digest"), _steps(F.col("nodes"), i).alias("steps")))
    return met.select("tree", "run", "above", F.inline(children)).select(
        "tree", (F.col("run") * WIDTH + F.col("i")).alias("place"), "digest", F.concat("steps", "above").alias("above")
    )


def proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """``requests``, which are rows of ``manifest.leaves`` (all of them if None), with their ``proof``.

    A proof lists, from the leaf up to the root, the digests that stand ``left`` and ``right`` of the
    way; each is an empty text where nothing stands. ``folded`` makes the root of it again.
    """
    requests = manifest.leaves if requests is None else requests
    start = [(0, 0, manifest.root, [])] if manifest.root else []
    top = requests.sparkSession.createDataFrame(start, f"tree long, run long, digest string, above {STEPS}")
    subroots = _below(_walks(top, manifest.upper_records)).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("run"), "digest", "above")
    walks = _walks(subroots, manifest.records)
    run = F.floor(F.col("rank") / WIDTH).cast("long").alias("run")
    asked = requests.groupBy("tree", run).agg(F.collect_list(F.struct(*requests.columns)).alias("asked"))

    def answer(request: Column) -> Column:
        steps = _steps(F.col("nodes"), request["rank"] % WIDTH)
        return F.struct(request.alias("request"), F.concat(steps, F.col("above")).alias("proof"))

    answers = asked.join(walks, ["tree", "run"]).select(F.inline(F.transform("asked", answer)))
    return answers.select("request.*", "proof")


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """One digest for all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def delivery_report(docs: DataFrame) -> DataFrame:
    """Check documents as they arrived against the manifest of what was sent.

    ``docs`` has the columns ``FIELDS`` as sent, and as they arrived in the struct ``received``. Each
    row gets the manifest's ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, the root that the
    received row leads to, and whether that is right.
    """
    received = leaf_digest(*[F.col("received")[name] for name in FIELDS])
    manifest = build(docs.withColumn("received_leaf", received), keep=("doc_id", "received_leaf"))
    root = F.lit(manifest.root)
    found = proofs(manifest).join(manifest.trees.select("tree", "subroot"), "tree")
    found = found.withColumn("folded_root", folded("received_leaf", "proof"))
    return found.select(
        "doc_id", "leaf", "subroot", root.alias("root"), proof_digest("proof").alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == root).alias("verified"),
    )
