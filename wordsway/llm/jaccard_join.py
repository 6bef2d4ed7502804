"""Jaccard similarity self-join on the word shingles of documents, using a MinHash LSH forest.

1. Identical texts are deduplicated into one vertex, which has a label in each tree of the forest.
2. Two vertices are a candidate pair if their labels share a prefix in any tree. The prefix starts
   as the full label and is shortened until both predicted and measured recall reach the target.
3. Texts are grouped by connected component of the candidate graph (a family), so each is shuffled
   once rather than once per candidate pair. A large family is split into blocks. Each pair of
   blocks that could contain a link (a similar pair) is a tile: a bounded unit of work for one task.
4. Candidates are verified exactly within each tile. A tile emits counts and a spanning star instead
   of pairs, so the output stays linear regardless of the number of near-duplicates.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsway.llm.columns import (
    FINGERPRINT,
    doc_number,
    fingerprint,
    unwrap_rows,
    text_or_empty,
)
from wordsway.llm.components import connected_components
from wordsway.llm.jaccard_search import TILE_KEY, LINK_RESULT_COLUMNS, JaccardSearch
from wordsway.llm.lsh_forest import SYMBOL_DTYPE, LSHForest
from wordsway.llm.staging import SaveFn, hint_shuffle_hash, scratch, stage_table

log = logging.getLogger(__name__)

# Identifies the canonical row for a text, regardless of how many duplicates it has.
_CANONICAL_DOC_KEY = [*FINGERPRINT, "doc_no"]


def _select_with_fingerprint(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(*fingerprint(text_or_empty()), doc_number(), *columns)


def _compute_distinct_signatures(docs: DataFrame, forest: LSHForest) -> DataFrame:
    fingerprinted = _select_with_fingerprint(
        docs, F.col("doc_id").cast("long").alias("id"), text_or_empty().alias("text")
    )
    schema = "hash_a long, hash_b long, doc_no long, id long, n_shingles long, signature binary"
    return (
        fingerprinted.mapInArrow(forest.sign, schema)
        .groupBy(FINGERPRINT)
        .agg(
            F.min("doc_no").alias("doc_no"),
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"),
        )
        .withColumn("vertex", F.monotonically_increasing_id())
    )


def _find_shared_nodes(
    signatures: DataFrame, forest: LSHForest, prefix: int, save: SaveFn
) -> DataFrame:
    """Pair each ``vertex`` under a shared trie ``node`` with that node's smallest vertex."""
    label_start = F.col("tree") * forest.depth * SYMBOL_DTYPE.itemsize + 1
    node = F.xxhash64(
        "tree", F.substring("signature", label_start, prefix * SYMBOL_DTYPE.itemsize)
    )
    trees = F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1)))
    leaves = signatures.withColumn("tree", trees).select("vertex", node.alias("node"))
    nodes = leaves.groupBy("node").agg(
        F.min("vertex").alias("parent"), F.count("*").alias("n")
    )
    return save(
        leaves.join(hint_shuffle_hash(save(nodes.filter("n > 1").drop("n"))), "node")
    )


def _find_components(star_edges: DataFrame, save: SaveFn) -> DataFrame:
    edges = star_edges.filter(F.col("parent") < F.col("vertex")).withColumnRenamed(
        "vertex", "child"
    )
    return connected_components(edges, save)


def _build_candidates(
    docs: DataFrame,
    signatures: DataFrame,
    shared_nodes: DataFrame,
    search: JaccardSearch,
    save: SaveFn,
) -> DataFrame:
    """Return each candidate with its text, ``family``, ``block`` and the family's block count."""
    families = _find_components(shared_nodes, save).withColumnRenamed(
        "component", "family"
    )
    members = signatures.join(families, "vertex")
    block_fraction = F.greatest(
        F.col("n_shingles") / search.block_shingles, F.lit(1 / search.block_texts)
    )
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    members = members.join(
        save(block_counts.filter("blocks > 1")), "family", "left"
    ).fillna(1, "blocks")
    return save(
        _select_with_fingerprint(docs, text_or_empty().alias("text"))
        .join(hint_shuffle_hash(members), _CANONICAL_DOC_KEY)
        .dropDuplicates(_CANONICAL_DOC_KEY)
        .withColumn("block", F.pmod("hash_a", "blocks"))
    )


def _find_candidate_blocks(
    multi_block: DataFrame, shared_nodes: DataFrame, search: JaccardSearch, save: SaveFn
) -> DataFrame:
    """For each vertex, find the blocks that share both a trie node and a rare shingle with it.

    The rare-shingle filter has no false negatives. It prunes texts that only share a passage.
    """
    # Wrap the methods in lambdas: Spark checks a function's arity and would count self.
    first_blocks = multi_block.filter("block = 0").groupBy("family")
    shingle_counts = first_blocks.applyInArrow(
        lambda block: search.count_shingles(block),
        "family long, blocks long, common binary",
    )
    shingle_counts = save(shingle_counts).withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    rare_shingles = (
        multi_block.groupBy("family", "block")
        .cogroup(shingle_counts.groupBy("family", "block"))
        .applyInArrow(
            lambda block, counts: search.rarest_shingles(block, counts),
            "vertex long, block long, node long",
        )
    )
    trie_entries = shared_nodes.join(multi_block, "vertex").select(
        *rare_shingles.columns, F.lit(True).alias("in_trie")
    )
    entries = save(
        trie_entries.union(rare_shingles.withColumn("in_trie", F.lit(False)))
    )
    blocks = F.collect_set("block").alias("reach")
    vertex_count = F.count("*").alias("n")
    node_blocks = save(
        entries.groupBy("node").agg(blocks, vertex_count).filter("n > 1")
    )

    def collect_blocks(condition: Column) -> Column:
        return F.flatten(F.collect_set(F.when(condition, F.col("reach"))))

    partner_blocks = F.array_intersect(
        collect_blocks(F.col("in_trie")), collect_blocks(~F.col("in_trie"))
    )
    return (
        entries.join(node_blocks, "node")
        .groupBy("vertex")
        .agg(partner_blocks.alias("partners"))
    )


def _assign_tiles(
    candidates: DataFrame, shared_nodes: DataFrame, search: JaccardSearch, save: SaveFn
) -> DataFrame:
    """Return one row per candidate and tile (``low``, ``high`` block pair) that it belongs to."""
    assignments = candidates.filter("blocks = 1").withColumn("partner", F.col("block"))
    multi_block = candidates.filter("blocks > 1")
    if not multi_block.isEmpty():
        partners = hint_shuffle_hash(
            _find_candidate_blocks(multi_block, shared_nodes, search, save)
        )
        exploded = multi_block.join(partners, "vertex").withColumn(
            "partner", F.explode("partners")
        )
        assignments = assignments.unionByName(exploded.drop("partners"))
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tiles = assignments.withColumns({"low": low, "high": high})
    return tiles.select(*TILE_KEY, "block", "vertex", "copies", "signature", "text")


def _verdicts(tiles: DataFrame, search: JaccardSearch, prefix: int) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in LINK_RESULT_COLUMNS)
    sorted_tiles = tiles.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "vertex"
    )
    return sorted_tiles.mapInArrow(
        lambda batches: search.verify(batches, prefix), schema
    )


def _cluster_distinct_texts(docs: DataFrame, search: JaccardSearch) -> DataFrame:
    """Return ``class_id``, ``n_links`` and the representative flag ``leads`` per distinct text."""
    prefixes = search.prefixes()
    with scratch(docs.sparkSession, "jaccard-join") as save:
        signatures = save(_compute_distinct_signatures(docs, search.forest))
        for prefix in prefixes:
            shared_nodes = _find_shared_nodes(signatures, search.forest, prefix, save)
            tiles = _assign_tiles(
                _build_candidates(docs, signatures, shared_nodes, search, save),
                shared_nodes,
                search,
                save,
            )
            link_results = save(_verdicts(tiles, search, prefix))
            totals = (
                link_results.groupBy()
                .sum("linked_texts", "lone_links")
                .fillna(0)
                .first()
            )
            recall = search.measured_recall(*totals, prefix)
            log.info(
                "Prefixes of %d symbols give a measured recall of %.7f", prefix, recall
            )
            if recall >= search.target_recall:
                break

        links = link_results.groupBy("vertex").agg(
            F.sum("linked_docs").alias("linked_docs")
        )
        links = links.join(_find_components(link_results, save), "vertex")
        vertices = signatures.drop("signature").join(links, "vertex", "left")
        vertices = save(
            vertices.withColumn("component", F.coalesce("component", "vertex"))
        )
        doc_key = F.struct("doc_no", *FINGERPRINT)
        clusters = vertices.groupBy("component").agg(
            F.min("first_id").alias("class_id"), F.min(doc_key).alias("leader")
        )
        result = vertices.join(save(clusters), "component").select(
            *_CANONICAL_DOC_KEY,
            "class_id",
            (F.coalesce("linked_docs", F.lit(0)) + F.col("copies") - 1).alias(
                "n_links"
            ),
            (F.col("leader") == doc_key).alias("leads"),
        )
        return stage_table(result, "text-classes")


def assign_similarity_clusters(
    docs: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other rows meeting the similarity threshold.

    A cluster is a connected component of linked documents, identified by its smallest ``doc_id``.
    There are no false positives, and neither buckets nor candidate lists are capped.

    The threshold is inclusive, and texts are never truncated. Texts shorter than a shingle link
    only if their words are identical, so null, empty and blank texts form one cluster. Duplicate
    rows link to each other, and ``class_id`` is null if no member has an id. Other columns pass
    through unless their names collide with an output column. Empty input produces an empty result.
    """
    clusters = _cluster_distinct_texts(docs, search).drop("doc_no")
    joined = _select_with_fingerprint(docs, F.struct("*").alias("row")).join(
        hint_shuffle_hash(clusters), FINGERPRINT
    )
    return unwrap_rows(joined, class_id=F.col("class_id"), n_links=F.col("n_links"))


def drop_near_duplicates(
    docs: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`assign_similarity_clusters`.

    Rows are returned unchanged. A null id is treated as 0, and ties are broken by the text's hash.
    """
    representatives = hint_shuffle_hash(
        _cluster_distinct_texts(docs, search).filter("leads")
    )
    fingerprinted = _select_with_fingerprint(docs, F.struct("*").alias("row"))
    return unwrap_rows(
        fingerprinted.join(
            representatives, _CANONICAL_DOC_KEY, "left_semi"
        ).dropDuplicates(_CANONICAL_DOC_KEY)
    )
