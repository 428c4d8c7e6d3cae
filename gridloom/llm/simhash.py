"""Near-duplicate detection with 64-bit SimHash fingerprints and exact, tiled Hamming distance comparison.

Distinct fingerprints are sorted by population count and split into tiles. Two tiles are compared with one vectorised
XOR and bit count over all their pairs. Tile pairs whose population counts differ by more than the radius cannot
contain a match and are pruned.

This alone is quadratic in corpus size, so tiles are built within buckets, without losing any matches. Fingerprints
that differ in at most r bits agree on two of r + 2 bit blocks, and each pair of blocks keys one hash table of buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.columns import apply_to_texts
from gridloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract,
    build_spanning_forest,
)
from gridloom.operators.joins import join_salted, repartition_for_fanout
from gridloom.sources.scratch import materialize

HASH_SEED = 42
BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


@dataclass(frozen=True)
class SimHashSettings:
    """``shingle_words`` and ``radius`` determine the result. Tile and bucket sizes only affect performance."""

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 256
    bucket_size: int = 2048

    def __post_init__(self):
        if (
            min(self.shingle_words, self.tile_size, self.bucket_size) < 1
            or not 0 <= self.radius <= 62
        ):
            raise ValueError("sizes must be positive, and the radius from 0 to 62")


def simhash(
    text: Column | str, shingle_words: int = SimHashSettings.shingle_words
) -> Column:
    """Compute a text's fingerprint as a long, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased, and repeated shingles count each time. A text shorter
    than ``shingle_words`` is a single shingle. Null texts and texts without words return 0.
    """
    return apply_to_texts(partial(_compute_fingerprints, shingle_words), text, "long")


def group_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``settings.radius`` bits, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts have fingerprint 0, which matches like any other.
    Rows with a null id contribute edges but never supply the component id. Texts are never truncated. Duplicate rows
    are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    doc_nodes = docs.select(
        F.col(id_col).alias("id"),
        simhash(text_col, settings.shingle_words).alias("node"),
    )
    doc_nodes = materialize(doc_nodes, "fingerprints")
    nodes = doc_nodes.groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("count")
    )
    nodes = materialize(nodes, "distinct-fingerprints")

    components = connected_components(
        build_fingerprint_edges(nodes.select("node"), settings)
    )
    components = materialize(components.join(nodes, "node"), "linked-fingerprints")
    component_ids = components.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labels = join_salted(components, component_ids, ["root"], ["node"]).select(
        "node", "component_id"
    )
    labels = nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component_id", "first_id").alias("name")
    )
    result = join_salted(doc_nodes, labels, ["node"], ["id"], counts=nodes)
    return result.select("id", "node", "name").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`group_near_duplicates`, with all columns unchanged.

    Rows that share an id are treated as one document, and the row whose text sorts first is kept. Rows with a null id
    can't be distinguished, so all of them are kept.
    """
    groups = group_near_duplicates(docs, settings, id_col, text_col).toDF(
        "id", "fingerprint", "component_id"
    )
    canonical_ids = groups.filter("id = component_id").select("id")
    keyed_df = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    row_num = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("row")[text_col])
    )
    deduped_df = (
        keyed_df.join(canonical_ids, "id", "left_semi")
        .withColumn("place", row_num)
        .filter("place = 1")
        .select("row.*")
    )
    return deduped_df.union(docs.filter(F.col(id_col).isNull()))


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all pairs within the radius.

    Each batch of tile pairs returns a spanning forest of its matches, so a dense cluster never emits all its pairs.
    """
    pairs = build_tile_pairs(
        materialize(_build_tiles(fingerprints.toDF("fingerprint"), settings), "tiles"),
        settings.radius,
    )
    return pairs.mapInArrow(partial(_compare_tiles, settings.radius), EDGE_SCHEMA)


def build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return ``(left, right)`` fingerprints for each same-bucket tile pair whose population counts allow a match.

    Pairs are built from tile bounds alone and then repartitioned, which spreads a skewed bucket across many tasks.
    """
    a = tiles.drop("members").alias("a")
    b = tiles.drop("members").alias("b")
    is_candidate = (F.col("a.tile") <= F.col("b.tile")) & (
        F.col("b.fewest_bits") - F.col("a.most_bits") <= radius
    )
    pairs = (
        a.join(b, ["table", "bucket"])
        .filter(is_candidate)
        .select("a.tile", "b.tile")
        .toDF("left_tile", "right_tile")
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            tiles.select("tile", "members").toDF(f"{side}_tile", side), f"{side}_tile"
        )
    return repartition_for_fanout(pairs, "left_tile", "right_tile").select(
        "left", "right"
    )


def _build_tiles(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Sort each bucket by population count and split it into tiles. Range partitioning splits skewed buckets."""
    n_buckets = fingerprints.count() // settings.bucket_size + 1
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in _table_masks(settings.radius))
    )
    sort_cols = ["table", "bucket", "n_bits", "fingerprint"]
    return (
        fingerprints.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
        .withColumn(
            "bucket",
            F.pmod(
                F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))),
                F.lit(n_buckets),
            ),
        )
        .withColumn("n_bits", F.bit_count("fingerprint"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("place", F.monotonically_increasing_id())
        .groupBy(
            "table",
            "bucket",
            F.expr(f"place div {settings.tile_size}").alias("stretch"),
        )
        .agg(
            F.min("place").alias("tile"),
            F.min("n_bits").alias("fewest_bits"),
            F.max("n_bits").alias("most_bits"),
            F.collect_list("fingerprint").alias("members"),
        )
        .drop("stretch")
    )


def _table_masks(radius: int) -> list[int]:
    """Return a bitmask for each pair of the ``radius + 2`` blocks, as signed longs."""
    n_blocks = radius + 2
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for tiles in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in tiles)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(
                np.flatnonzero((distances <= radius) & (distances > 0)), len(right)
            )
            if len(rows):
                forests.append(build_spanning_forest(left[rows], right[columns]))
        yield from contract(forests)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    hashes = [
        _shingle_hashes(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_shingles = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    result = np.empty((len(texts), 8), np.uint8)
    # Build a histogram per hash byte to count eight bits at once.
    for byte_idx, values in enumerate(
        np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ):
        histograms = np.bincount(
            bin_offsets + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        result[:, byte_idx] = np.packbits(
            2 * (histograms @ BYTE_TO_BITS) > n_shingles[:, None]
        )
    return result.view(np.int64).ravel()


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
