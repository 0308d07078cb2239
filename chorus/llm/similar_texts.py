"""N-gram Jaccard self-join of texts: MinHash bands, then full shingle sets.

Exact copies are folded first, so a text that a third of all rows repeat is
compared once. Distinct texts meet in the buckets of their band hashes. Inside
a bucket nothing is paired: every text is tied to the bucket's smallest, and the
connected components of these ties bound what can be similar. Each component is
then compared whole on the full shingle sets, in tiles of bounded size. A tile
returns counts of links and one tie per text, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.components import connected_components
from chorus.llm.minhash import Shingler, band_hashes, bands_for, plain_words
from chorus.llm.scratch import python_workers, small_side, stored
from chorus.llm.tiles import block_pairs, stars

#: Texts and shingles in one side of a tile.
TILE_TEXTS, TILE_SHINGLES = 1000, 1_000_000
#: Shingles in up to this many texts are counted pair by pair, others by matrix product.
RARE = 8


def _digest(words: str) -> bytes:
    """Equal for texts of the same words."""
    return hashlib.md5(words.encode("utf-8", "surrogatepass")).digest()


def group_similar(texts: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999,
                  most_hashes: int = 256, least_words: int = 1) -> DataFrame:
    """Group the rows of ``texts`` (key, text) whose shingle sets are similar.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is ``threshold`` or more. Bands are chosen so that a pair exactly at
    the threshold is found with probability ``recall``, more similar ones nearly
    always.

    Returns one row per row of ``texts``: key, group (the smallest key that links
    lead to, itself included) and links (other rows linked directly, copies
    included). Null texts and texts of fewer than ``least_words`` words link with nothing.
    """
    spark = texts.sparkSession
    python_workers(spark)
    bands, rows = bands_for(threshold, recall, most_hashes)

    def plain(texts: list[str | None]) -> list[str]:
        """The words of each text; none where they are too few."""
        return [x if x and x.count(" ") + 1 >= least_words else "" for x in (plain_words(text or "") for text in texts)]

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [_digest(x) if x else None for x in plain(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(digests, pa.binary())], ["key", "digest"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            found = plain(batch.column("text").to_pylist())
            hashes, offsets = shingler.hashes(found)
            full = np.diff(offsets) > 0
            begins = offsets[:-1][full]
            values = band_hashes(hashes, np.r_[begins, offsets[-1]], bands, rows) if len(begins) else np.zeros((0, bands), np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(full)] * bands, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([_digest(x) if x else None for x in found], pa.binary()), lists], ["key", "digest", "bands"])

    key = f"key {texts.schema['key'].dataType.simpleString()}, digest binary"
    texts = texts.select("key", "text")
    # Signatures are larger than short texts. They are made in a pass of their own and kept for distinct texts only.
    digests = stored(texts.mapInArrow(marked, key), "digests")
    marks = digests.where("digest is not null")
    distinct = stored(texts.mapInArrow(signed, f"{key}, bands array<long>").where("digest is not null").groupBy("digest").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), F.min("bands").alias("bands")), "texts")
    buckets = distinct.select(F.xxhash64("digest").alias("b"), F.explode("bands").alias("band"))
    shared = stored(buckets.groupBy("band").agg(F.min("b").alias("a"), F.max("b").alias("last")).where("a < last").select("band", "a"), "buckets")
    near = connected_components(buckets.join(small_side(shared), "band").select("a", "b"))
    candidates = stored(distinct.drop("bands").join(near, F.xxhash64("digest") == near.node).drop("node"), "candidates")

    linked = stored(_compared(texts, candidates, words, threshold), "compared")
    groups = connected_components(linked.select(F.col("digest").alias("a"), F.col("root").alias("b")))
    counts = linked.groupBy("digest").agg(F.sum("links").alias("links"))
    tied = groups.join(distinct.select("digest", "key"), groups.node == distinct.digest)
    least = tied.groupBy("component").agg(F.min("key").alias("group"))
    found = tied.join(least, "component").select("digest", "group").join(counts, "digest")
    classes = distinct.select("digest", F.col("key").alias("own"), "copies").join(found, "digest", "left").select(
        "digest", F.coalesce("group", "own").alias("group"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    wordless = digests.where("digest is null").select("key", F.col("key").alias("group"), F.lit(0).cast("long").alias("links"))
    return marks.select("key", "digest").join(classes, "digest").select("key", "group", "links").union(wordless)


def _compared(texts: DataFrame, candidates: DataFrame, words: int, threshold: float) -> DataFrame:
    """Compare the texts of each component: digest, links, and root, one text tied to it."""
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            plain = [plain_words(text) for text in batch.column("text").to_pylist()]
            # Where rows of other texts repeat a key, only the right one counts.
            right = [i for i, (x, digest) in enumerate(zip(plain, batch.column("digest").to_pylist())) if _digest(x) == digest]
            hashes, offsets = shingler.hashes([plain[i] for i in right])
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            own = batch.select(["digest", "component", "copies"]).take(pa.array(right, pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(sets, pa.binary())], ["digest", "component", "copies", "shingles"])

    # One row stands for all copies: the one with the smallest key. Repeated rows of it fold again.
    own = candidates.select("digest", F.col("key").alias("own_key"), "copies", "component")
    hashes = stored(candidates.select(F.xxhash64("key").alias("short")).distinct(), "candidate-hashes")
    likely = texts.where("text is not null").join(small_side(hashes), F.xxhash64("key") == hashes.short, "left_semi")
    chosen = likely.join(own, F.col("key").eqNullSafe(F.col("own_key")))
    sets = stored(chosen.select("digest", "component", "copies", "text").mapInArrow(
        shingled, "digest binary, component long, copies long, shingles binary").dropDuplicates(["digest"]), "shingles")

    weight = F.octet_length("shingles") / 8
    sizes = sets.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / TILE_TEXTS), F.ceil(F.sum(weight) / TILE_SHINGLES)).alias("blocks"))
    total = sets.agg(F.count("*"), F.coalesce(F.sum(weight), F.lit(0))).first()
    packs = int(max(total[0] / (TILE_TEXTS / 2), total[1] / (TILE_SHINGLES / 2))) + 1
    blocks = F.col("blocks")
    tile = F.when(blocks == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component"))
    tiles = block_pairs(sets.join(sizes, "component").withColumn("tile", tile), "digest")

    def compared(table: pa.Table) -> pa.Table:
        return compare_tile(table, threshold)

    return tiles.groupBy("tile", "blocks", "low", "high").applyInArrow(compared, "digest binary, links long, root binary")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets; only the part above the diagonal counts."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = owner[np.argsort(code, kind="stable")]
    begins = np.cumsum(counts) - counts
    out = np.zeros(n * n, np.int64)
    for d in range(2, RARE + 1):
        members = owner[begins[counts == d][:, None] + np.arange(d)]
        for a in range(d - 1):
            for b in range(a + 1, d):
                at, times = np.unique(members[:, a] * n + members[:, b], return_counts=True)
                out[at] += times
    out = out.reshape(n, n)
    common = np.flatnonzero(counts > RARE)
    for some in np.array_split(common, len(common) // 4096 + 1):
        held = np.zeros((n, len(some)), np.float32)
        for column, shingle in enumerate(some):
            held[owner[begins[shingle]:begins[shingle] + counts[shingle]], column] = 1
        out += (held @ held.T).astype(np.int64)
    return out


def compare_tile(table: pa.Table, threshold: float) -> pa.Table:
    """Link the similar texts of one tile; between two blocks, only across them."""
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    component, block, low, high, copies = (table.column(c).to_numpy() for c in ("component", "block", "low", "high", "copies"))
    size = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    similar = np.triu(shared >= threshold * (size[:, None] + size - shared) - 1e-9, 1)
    similar &= component[:, None] == component
    if low[0] != high[0]:
        similar &= block[:, None] != block
    a, b = np.nonzero(similar)
    links = np.bincount(a, copies[b], len(sets)) + np.bincount(b, copies[a], len(sets))
    found = np.flatnonzero(links)
    digest = table.column("digest")
    return pa.table({"digest": digest.take(pa.array(found)), "links": pa.array(links[found].astype(np.int64)),
                     "root": digest.take(pa.array(stars(len(sets), a, b)[found]))})
