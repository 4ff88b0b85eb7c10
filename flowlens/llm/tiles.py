"""Blocked similarity comparison within buckets, using bounded-size tiles to avoid materializing text pairs.

Each bucket member is a row with a ``bucket``, its size ``band``, a ``text_no``, and the text's current ``group``.
Buckets are split into blocks, and a tile is a unit of comparison containing one or two blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.graph.clusters import connected_components
from flowlens.llm import arrays
from flowlens.llm.corpus import Corpus
from flowlens.llm.documents import Columns, map_groups, map_texts, eager_shuffle_cleanup
from flowlens.llm.shingles import (
    JaccardSimilarity,
    build_bitmap,
    fold_bitmap,
    build_band_bitmap,
    compute_shingle_sets,
)
from flowlens.operators.joins import HotKeys
from flowlens.sources.scratch import ScratchTable

BITMAP_SCHEMA = "n_shingles bigint, bitmap binary"

_MAX_TILE_SHINGLES = 2**21
# Sentinel ``circle`` (exclusion set) for texts that cannot match each other. Other values are non-negative group IDs.
_DISTINCTIVE = -1


def build_bitmap_columns(shingle_sets: list[np.ndarray]) -> Columns:
    """Build the ``BITMAP_SCHEMA`` columns used to prune candidate pairs within a tile."""
    return {
        "n_shingles": list(map(len, shingle_sets)),
        "bitmap": [build_band_bitmap(shingles).tobytes() for shingles in shingle_sets],
    }


def _build_shingle_columns(batch: pa.RecordBatch, words: int) -> Columns:
    shingle_sets = compute_shingle_sets(batch["text"], words)
    return {
        **build_bitmap_columns(shingle_sets),
        "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
    }


def with_bitmaps(texts_df: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each ``text_no`` with the ``BITMAP_SCHEMA`` columns computed from its ``text``."""
    return map_texts(
        texts_df,
        partial(_build_shingle_columns, words=similarity.words),
        BITMAP_SCHEMA,
        ["text_no"],
    )


def _screen_tiles(tiles: pa.RecordBatch, similarity: JaccardSimilarity) -> Columns:
    """Return the members of each tile whose bitmap indicates a possible match in another group."""
    sizes, groups, bands = (
        tiles[name].to_numpy() for name in ("n_shingles", "group", "band")
    )
    serialized_bitmaps = tiles["bitmap"].to_pylist()
    is_candidate = np.zeros(len(tiles), bool)
    for tile in arrays.iter_equal_runs(tiles["tile"].to_numpy()):
        band = int(bands[tile].min())
        bitmaps = np.stack(
            [
                fold_bitmap(np.frombuffer(bitmap, np.uint64), band)
                for bitmap in serialized_bitmaps[tile]
            ]
        )
        for member in range(1, len(bitmaps)):
            candidates = similarity.possible_partners(
                member, bitmaps, sizes[tile], groups[tile]
            )
            is_candidate[tile.start + candidates] = True
            is_candidate[tile.start + member] = len(candidates) > 0
    return {
        name: tiles[name].filter(is_candidate) for name in ("tile", "group", "text_no")
    }


def _verify_tiles(tiles: pa.RecordBatch, similarity: JaccardSimilarity) -> Columns:
    """Verify candidate pairs and return the edges of a spanning forest over each tile's matching groups."""
    all_shingle_sets = compute_shingle_sets(tiles["text"], similarity.words)
    edges = []
    for tile in arrays.iter_equal_runs(tiles["tile"].to_numpy()):
        shingle_sets, groups = (
            all_shingle_sets[tile],
            tiles["group"][tile].to_numpy().copy(),
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        # These bitmaps are not shuffled, so they can be wider and give a tighter bound.
        bitmaps = np.stack(
            [
                build_bitmap(shingles, 64 * (int(sizes.max()) // 4 + 1))
                for shingles in shingle_sets
            ]
        )
        for member in range(1, len(shingle_sets)):
            candidates = similarity.possible_partners(member, bitmaps, sizes, groups)
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if similarity.links(shingle_sets[member], shingle_sets[candidate]):
                    edges.append((groups[member], groups[candidate]))
                    groups[groups == groups[member]] = groups[candidate]
                    candidates = candidates[groups[candidates] != groups[member]]
    return dict(zip(("one", "other"), np.array(edges, np.int64).reshape(-1, 2).T))


def find_bitmap_candidates(
    tiles: DataFrame, bitmaps_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each ``text_no`` that passes the bitmap filter, with the ``tiles`` in which it is a candidate."""
    members_df = tiles.join(bitmaps_df, "text_no").select(
        "tile", "band", "group", "text_no", "n_shingles", "bitmap"
    )
    screen = partial(_screen_tiles, similarity=similarity)
    candidates_df = map_groups(
        members_df, "tile", screen, "tile bigint, group bigint, text_no bigint"
    )
    return candidates_df.groupBy("text_no").agg(
        F.collect_list(F.struct("tile", "group")).alias("tiles")
    )


def linked_groups(
    corpus: Corpus, wanted: DataFrame, similarity: JaccardSimilarity
) -> ScratchTable:
    """Compare each ``text`` in its ``tiles`` and map each matched group (``node``) to its component's ``leader``."""
    members_df = wanted.select("text", F.inline("tiles"))
    verify = partial(_verify_tiles, similarity=similarity)
    with (
        corpus.store(
            map_groups(
                members_df, "tile", verify, "one bigint, other bigint"
            ).distinct()
        ) as edges,
        eager_shuffle_cleanup(wanted.sparkSession),
    ):
        return connected_components(edges.frame, edges.rows)


def block_count(text_count: Column, max_block_size: int) -> Column:
    """Return the number of blocks needed to bound the texts and shingles per block, given the row's ``band``."""
    return F.ceil(
        text_count
        / F.least(
            F.lit(max_block_size),
            F.greatest(F.lit(2), _MAX_TILE_SHINGLES / F.pow(2, "band")),
        )
    )


def build_intra_block_tiles(members_df: DataFrame) -> DataFrame:
    """Build one tile per block. Multi-block buckets are split two different ways so matches can connect blocks."""
    replicated_df = members_df.withColumn(
        "cut", F.explode(F.expr("sequence(1, least(blocks, 2))"))
    )
    return replicated_df.withColumn(
        "tile",
        F.expr("xxhash64(bucket, cut, pmod(xxhash64(text_no, bucket, cut), blocks))"),
    )


def _compute_block_layout(members_df: DataFrame, max_block_size: int) -> DataFrame:
    """Find each bucket's ``largest`` exclusion set and count the blocks inside (``settled``) and outside (``loose``).

    ``circles`` lists a member's exclusion sets. Members that share one do not need to be compared.
    """
    exploded_df = members_df.withColumn("circle", F.explode("circles"))
    set_sizes_df = exploded_df.groupBy("bucket", "band", "circle").agg(
        F.count("*").alias("texts")
    )
    total_texts = F.expr(f"sum(if(circle = {_DISTINCTIVE}, 0, texts))")
    return set_sizes_df.groupBy("bucket", "band").agg(
        F.max(F.struct("texts", "circle"))["circle"].alias("largest"),
        block_count(F.max("texts"), max_block_size).alias("settled"),
        block_count(total_texts - F.max("texts"), max_block_size).alias("loose"),
    )


def _build_cross_block_tiles(members_df: DataFrame, max_block_size: int) -> DataFrame:
    """Build one tile per pair of blocks in a bucket, skipping pairs within the largest exclusion set."""
    return (
        HotKeys(members_df.select("bucket"))
        .join(
            members_df,
            _compute_block_layout(members_df, max_block_size)
            .filter("loose > 0")
            .drop("band"),
            ["bucket"],
            "inner",
        )
        .withColumns(
            {
                "draw": F.xxhash64("text_no"),
                "is_settled": F.array_contains("circles", F.col("largest")),
            }
        )
        .withColumn(
            "block",
            F.expr("if(is_settled, loose + pmod(draw, settled), pmod(draw, loose))"),
        )
        .withColumn(
            "other",
            F.explode(F.expr("sequence(0, loose + if(is_settled, 0, settled) - 1)")),
        )
        .withColumn(
            "tile",
            F.expr("xxhash64(bucket, least(block, other), greatest(block, other))"),
        )
        .select("tile", "band", "group", "text_no")
    )


def _prune_by_unique_shingles(
    members_df: DataFrame, texts_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Prune members by the fraction of their shingles that appear in no other member.

    For similarity threshold t, a member above 1 - t cannot match any other and is dropped. Members above
    (1 - t) / (1 + t) cannot match each other, so they are added to the ``_DISTINCTIVE`` exclusion set.
    """
    schema = "n_shingles bigint, shingles array<bigint>"
    unique_counts_df = (
        map_texts(
            texts_df,
            partial(_build_shingle_columns, words=similarity.words),
            schema,
            ["text_no"],
        )
        .withColumn("shingle", F.explode("shingles"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("text_no").alias("text_no"),
            F.min("n_shingles").alias("n_shingles"),
        )
        .filter("texts = 1")
        .groupBy("text_no", "n_shingles")
        .agg(F.count("*").alias("own"))
    )
    numerator, denominator = similarity.threshold.as_integer_ratio()
    scaled_limit = F.col("n_shingles") * (denominator - numerator)
    exclusion_sets = F.when(
        F.col("own") * (denominator + numerator) > scaled_limit,
        F.array_append("circles", _DISTINCTIVE),
    )
    candidates_df = members_df.join(unique_counts_df, "text_no", "left").filter(
        F.isnull("own") | (F.col("own") * denominator <= scaled_limit)
    )
    return candidates_df.withColumn(
        "circles", F.coalesce(exclusion_sets, "circles")
    ).select(members_df.columns)


def build_remaining_tiles(
    corpus: Corpus,
    large_buckets_df: DataFrame,
    texts_df: DataFrame,
    similarity: JaccardSimilarity,
    max_block_size: int,
) -> ScratchTable:
    """Build cross-block tiles for the members of large buckets, whose texts are in ``texts_df``.

    If tiling would cause row explosion, members are first pruned by their unique shingles.
    """
    with corpus.store(
        large_buckets_df.withColumn("circles", F.array("group"))
    ) as members:
        if (
            _compute_block_layout(members.frame, max_block_size)
            .filter("loose > 1")
            .count()
            == 0
        ):
            return corpus.store(_build_cross_block_tiles(members.frame, max_block_size))
        with corpus.store(
            _prune_by_unique_shingles(members.frame, texts_df, similarity)
        ) as pruned_members:
            return corpus.store(
                _build_cross_block_tiles(pruned_members.frame, max_block_size)
            )
