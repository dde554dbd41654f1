"""Exact Jaccard self-join of documents on word shingles, using signature trees.

1. Documents with identical shingle sets are deduplicated and represented by their minimum id.
2. The filters in `shingles` prune sets that cannot be similar to any other.
3. Candidates are sorted to colocate similar sets, then partitioned into `tiles` of bounded size.
4. Each pair of tiles is compared in one task, using only the sets whose prefixes share a shingle.
   A signature tree is built for each side, and a dual traversal finds the similar pairs.

A near-duplicate cluster of any size is therefore distributed across tiles and tasks. Individual
pairs are only emitted from a task for `find_similar_documents`.

Rows that share an id count as one document; if their texts differ, the text with the most shingles
is used. Rows with a null id also count as one document, which never matches another. Documents
whose text is null or has no words never match either. The threshold is inclusive. Texts are not
truncated, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from varve.llm.bloom import bloom_might_contain
from varve.llm.documents import bloom_anti_join, text_hash, select_texts
from varve.llm.sharing import store
from varve.llm.shingles import (
    FINGERPRINT_COLUMNS,
    SimilarityConfig,
    count_unshared_shingles,
    fingerprint_shingle_sets,
    build_prefix_sets,
)
from varve.llm.tiles import (
    TileSize,
    find_pairs,
    assign_tiles,
    similarity_sort_key,
    summarise_pairs,
    with_candidate_tiles,
)
from varve.operators.components import connected_components
from varve.operators.dedup import first_per_key, latest_with_aggregates
from varve.operators.joins import lookup_join
from varve.operators.shape import union_all

DEFAULT_SIMILARITY = SimilarityConfig()
DEFAULT_TILE = TileSize()
# A set is skewed, and worth the extra tiling rounds, if its candidate matches exceed this many tiles.
CROWD_TILES = 16
SKEW_TILING_ROUNDS = 2


def link_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile: TileSize = DEFAULT_TILE,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per document with `doc_id`, `text_hash`, `n_rows`, and:

    n_shingles: the size of its shingle set.
    component_id: the minimum id in its connected component of the similarity graph.
    n_links: with `count_links`, the number of other documents similar to it. This requires
        comparing every pair of distinct sets in a near-duplicate cluster, however large.
    """
    documents, sets = _documents_and_sets(docs, similarity)
    candidates = _find_candidates(docs, sets, similarity)
    percent = similarity.percent
    linked_sets = sets.select(*FINGERPRINT_COLUMNS, "doc_id", "n_copies")
    link_count_exprs = []
    if count_links:
        links = store(
            summarise_pairs(_assign_probe_tiles(candidates, percent, tile), percent)
        )
        link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        linked_sets = linked_sets.join(link_counts, "doc_id", "left")
        link_count_exprs = ["zeroifnull(n_links) + zeroifnull(n_copies - 1) AS n_links"]
    else:
        links = _link_candidates(candidates, percent, tile)
    linked_sets = linked_sets.join(
        _resolve_components(links), "doc_id", "left"
    ).withColumnRenamed("doc_id", "set_id")
    return lookup_join(documents, linked_sets, *FINGERPRINT_COLUMNS).selectExpr(
        "doc_id",
        "text_hash",
        "n_rows",
        "n_shingles",
        "coalesce(root, set_id, doc_id) AS component_id",
        *link_count_exprs,
    )


def find_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile: TileSize = DEFAULT_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join without enumerating pairs of identical sets. Returns two DataFrames:

    members: each `doc_id` and its `set_id`, the minimum id with the same shingles.
    pairs: `left_id` < `right_id` and `jaccard` for each pair of similar sets.
    """
    documents, sets = _documents_and_sets(docs, similarity)
    probes = _assign_probe_tiles(
        _find_candidates(docs, sets, similarity), similarity.percent, tile
    )
    members = lookup_join(
        documents,
        sets.selectExpr(*FINGERPRINT_COLUMNS, "doc_id AS set_id"),
        *FINGERPRINT_COLUMNS,
    )
    return (
        members.select("doc_id", coalesce("set_id", "doc_id").alias("set_id")),
        find_pairs(probes, similarity.percent),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile: TileSize = DEFAULT_TILE,
) -> DataFrame:
    """Keep one unchanged row for the minimum id in each component, plus all rows with a null id."""
    linked_docs = link_documents(docs, similarity, tile)
    duplicates = store(linked_docs.where("doc_id != component_id OR n_rows > 1"))
    rows = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
    )
    deduplicated = bloom_anti_join(rows, duplicates, "doc_id")
    duplicated_roots = duplicates.where("doc_id = component_id")
    if not duplicated_roots.isEmpty():
        prefiltered = rows.where(bloom_might_contain(duplicated_roots, "doc_id"))
        root_rows = lookup_join(
            prefiltered, duplicated_roots, "doc_id", "text_hash", how="left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_key(root_rows, ["doc_id"], [col("row").cast("string")])
        )
    return deduplicated.select("row.*")


def _documents_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents, and each distinct set's first document and `n_copies`."""
    fingerprinted = fingerprint_shingle_sets(select_texts(docs), similarity)
    order_by = ["n_shingles", "text_hash"]
    documents = latest_with_aggregates(
        fingerprinted, ["doc_id"], order_by, n_rows=count("*")
    )
    can_link = isnotnull("doc_id") & (col("n_shingles") > 0)
    documents = store(
        documents.withColumns({c: when(can_link, col(c)) for c in FINGERPRINT_COLUMNS})
    )
    first_doc = F.min(struct("doc_id", "text_hash", "n_shingles", "n_rows")).alias(
        "first"
    )
    n_copies = count("*").alias("n_copies")
    sets = (
        documents.where(can_link).groupBy(*FINGERPRINT_COLUMNS).agg(first_doc, n_copies)
    )
    return documents, store(sets.select(*FINGERPRINT_COLUMNS, "first.*", "n_copies"))


def _find_candidates(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `build_prefix_sets` output with `n_copies`. Unshared shingle counts prune most sets."""
    texts = select_texts(docs)
    (n_shingles,) = sets.agg(zeroifnull(F.sum("n_shingles"))).first()
    sets_with_counts = sets.join(
        count_unshared_shingles(texts, n_shingles, similarity), "doc_id", "left"
    )
    # For an id with multiple rows, the count may come from a different text with that id.
    is_candidate = (zeroifnull("n_unshared") <= similarity.slack()) | (
        col("n_rows") > 1
    )
    candidates = store(
        sets_with_counts.where(is_candidate).select("doc_id", "text_hash", "n_copies")
    )
    join_keys = ["doc_id", "text_hash"]
    prefiltered = texts.where(
        bloom_might_contain(candidates, *join_keys)
    ).dropDuplicates(join_keys)
    candidate_texts = prefiltered.join(candidates, join_keys, "left_semi")
    return store(
        build_prefix_sets(candidate_texts, similarity).join(
            candidates.drop("text_hash"), "doc_id"
        )
    )


def _link_candidates(candidates: DataFrame, percent: int, size: TileSize) -> DataFrame:
    """Return `doc_id` to `root` edges with the same connected components as all similar pairs.

    Skewed sets, which have very many candidate matches, are first tiled in a few different orders
    and compared only within each tile. This connects most of a large near-duplicate cluster at
    linear cost. The exact join that follows can skip pairs that are already connected.
    """
    skewed = candidates.where(col("n_rivals") > CROWD_TILES * size.sets)
    if skewed.isEmpty():
        return summarise_pairs(
            _assign_probe_tiles(candidates, percent, size), percent
        ).drop("n_links")

    tilings = (
        assign_tiles(
            skewed,
            size,
            similarity_sort_key(round_idx),
            xxhash64(lit(round_idx), "doc_id"),
        ).withColumns(
            dict.fromkeys(
                ["tile", "host"], col("tile") * SKEW_TILING_ROUNDS + round_idx
            )
        )
        for round_idx in range(SKEW_TILING_ROUNDS)
    )
    initial_links = _resolve_components(summarise_pairs(union_all(tilings), percent))
    # Tile unconnected sets separately so that a large cluster has few tiles to probe.
    tiled = assign_tiles(
        candidates.join(initial_links, "doc_id", "left"),
        size,
        "root",
        similarity_sort_key(),
    )
    new_links = summarise_pairs(
        with_candidate_tiles(tiled, percent, group=coalesce("root", "doc_id")), percent
    )
    return initial_links.unionByName(new_links.drop("n_links"))


def _assign_probe_tiles(
    candidates: DataFrame, percent: int, size: TileSize
) -> DataFrame:
    return with_candidate_tiles(
        assign_tiles(candidates, size, similarity_sort_key()), percent
    )


def _resolve_components(links: DataFrame) -> DataFrame:
    """Map each `doc_id` to `root`, the minimum id in its component. Roots themselves are omitted."""
    return connected_components(links.select("doc_id", "root")).toDF("doc_id", "root")
