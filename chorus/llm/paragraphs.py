"""Removal of paragraphs and passages that repeat, exactly or nearly, anywhere in the corpus.

Whole paragraphs are compared by their word runs. A passage inside a longer
paragraph is found by cutting what stays at places that its own words set, so
that it falls into the same parts wherever it stands.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.minhash import plain_words
from chorus.llm.scratch import python_workers, small_side, stored
from chorus.llm.similar_texts import group_similar

#: Words on either side that decide whether a sentence is cut at a word.
REACH = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SENTENCE_END = re.compile(r"""(?:(?<=[.!?…؟।])|(?<=[.!?…]["'”’»)]))\s+""")
_WORD = re.compile(r"\S+")


def _lines(documents: DataFrame, breaks: str) -> DataFrame:
    """Paragraphs of every text, told apart by doc_id, a hash of the text and their number."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.select("doc_id", "text_hash", F.posexplode(F.split("text", breaks)).alias("paragraph", "text"))


def repeated_paragraphs(documents: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999,
                        breaks: str = "\n") -> DataFrame:
    """List the paragraphs that repeat an earlier one.

    Paragraphs are what ``breaks`` (a regular expression) separates; those of
    fewer than ``words`` words are left alone. Similar ones form groups, of which
    the first by doc_id and position stays.

    Returns one row per paragraph to remove: doc_id, text_hash (tells rows apart
    that share a doc_id), paragraph (from 0), n_links (similar paragraphs),
    first_doc_id and first_paragraph. Null texts have no paragraphs; rows equal
    in doc_id and text are treated as one.
    """
    keyed = _lines(documents, breaks).where(F.length("text") >= 2 * words - 1).select(
        F.struct("doc_id", "text_hash", "paragraph").alias("key"), "text")
    # Paragraphs are short and seldom half alike, so few hashes tell them apart.
    return (group_similar(keyed, words, threshold, recall, most_hashes=64, least_words=words)
            .where(~F.col("key").eqNullSafe(F.col("group"))).distinct()
            .select("key.*", F.col("links").alias("n_links"), F.col("group.doc_id").alias("first_doc_id"),
                    F.col("group.paragraph").alias("first_paragraph")))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    covered = 1
    while covered < width:  # spans double until they cover the window
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _least_around(values: np.ndarray) -> np.ndarray:
    """Whether a value is the first least one among those up to ``REACH`` places before and behind it."""
    padded = np.pad(values, REACH, constant_values=np.iinfo(values.dtype).max)
    before = _sliding_least(padded[:len(values) + REACH - 1], REACH)
    return (_sliding_least(padded, 2 * REACH + 1) == values) & (values < before)


def cut_places(texts: list[str], words: int = 5) -> list[list[int]]:
    """Where the parts of each paragraph begin.

    Parts are sentences; neighbours of fewer than ``words`` words are one part. A
    long sentence is cut further, before each word whose hash is the least among
    the ``REACH`` words on either side.
    """
    out, long, own = [], [], []
    for row, text in enumerate(texts):
        places, short = [], False
        begins = [0, *(m.end() for m in _SENTENCE_END.finditer(text))]
        for begin, end in zip(begins, [*begins[1:], len(text)]):
            found = text[begin:end].lower().split()
            if not (short and len(found) < words):
                places.append(begin)
            short = len(found) < words
            if len(found) > 2 * REACH + 1:
                long.append((row, begin, end, len(own), len(found)))
                own += found
        out.append(places)
    if not long:
        return out
    # All long sentences are hashed together; only words with enough others of their sentence around them count.
    hashes = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in own], np.uint64)
    pairs = (hashes * _STEP + np.roll(hashes, -1)) * _STEP >> np.uint64(16)
    first, count = np.array([(x[3], x[4]) for x in long]).T
    place = np.arange(len(own)) - np.repeat(first, count)
    inside = (place >= REACH) & (place < np.repeat(count, count) - 1 - REACH)
    chosen = np.flatnonzero(_least_around(pairs) & inside)
    sentence = np.searchsorted(first, chosen, side="right") - 1
    for number in np.unique(sentence).tolist():
        row, begin, end, at, _ = long[number]
        starts = [m.start() for m in _WORD.finditer(texts[row], begin, end)]
        low, high = np.searchsorted(sentence, (number, number + 1))
        out[row] += [starts[i - at] for i in chosen[low:high].tolist()]
    return [sorted(places) for places in out]


def repeated_passages(documents: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999,
                      breaks: str = "\n") -> DataFrame:
    """List the paragraphs that repeat an earlier one, and repeated parts of the others.

    Whole paragraphs are those of :func:`repeated_paragraphs`. The paragraphs that
    stay are cut (see :func:`cut_places`), and parts of ``words`` words or more
    that have the words of an earlier part are listed, too. An edited passage
    inside a longer paragraph thus keeps the parts that the edits touch.

    Returns the columns of :func:`repeated_paragraphs`, and start, length and
    first_start: the place of a part in its paragraph and of the first one in
    its own, in characters. They are null for whole paragraphs.
    """
    python_workers(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, starts, lengths, digests = [], [], [], []
            texts = batch.column("text").to_pylist()
            for row, (text, places) in enumerate(zip(texts, cut_places(texts, words))):
                for begin, end in zip(places, [*places[1:], len(text)]):
                    plain = plain_words(text[begin:end])
                    if plain.count(" ") + 1 >= words:
                        owners.append(row)
                        starts.append(begin)
                        lengths.append(end - begin)
                        digests.append(hashlib.md5(plain.encode("utf-8", "surrogatepass")).digest())
            own = batch.select(["doc_id", "text_hash", "paragraph"]).take(pa.array(owners, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(starts, pa.int32()), pa.array(lengths, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "text_hash", "paragraph", "start", "length", "digest"])

    whole = stored(repeated_paragraphs(documents, words, threshold, recall, breaks), "repeated-paragraphs")
    place = F.struct("doc_id", "text_hash", "paragraph")
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    parts = _lines(documents, breaks).mapInArrow(
        cut, f"doc_id {doc_type}, text_hash long, paragraph int, start int, length int, digest binary")
    gone = small_side(stored(whole.select(F.xxhash64(place).alias("hash"), place.alias("gone")), "removed-paragraphs"))
    staying = stored(parts.join(gone, (F.xxhash64(place) == gone.hash) & place.eqNullSafe(F.col("gone")), "left_anti"), "passages")
    first = F.min(F.struct("doc_id", "text_hash", "paragraph", "start")).alias("first")
    several = stored(staying.groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1"), "repeated-passages")
    inside = staying.join(small_side(several), "digest").where(
        ~F.struct("doc_id", "text_hash", "paragraph", "start").eqNullSafe(F.col("first"))).distinct()
    return whole.withColumns({x: F.lit(None).cast("int") for x in ("start", "length", "first_start")}).union(inside.select(
        "doc_id", "text_hash", "paragraph", (F.col("n") - 1).alias("n_links"), "first.doc_id", "first.paragraph", "start", "length", "first.start"))


def drop_paragraphs(documents: DataFrame, repeated: DataFrame, breaks: str = "\n") -> DataFrame:
    """Remove the listed paragraphs, or parts of paragraphs, from the texts; all columns stay.

    What is left is joined by line breaks. A list without ``text_hash`` holds for
    all rows of a doc_id, one with it for those of that text.
    """
    if "start" not in repeated.columns:
        repeated = repeated.withColumns({x: F.lit(None).cast("int") for x in ("start", "length")})
    if "text_hash" not in repeated.columns:
        repeated = repeated.withColumn("text_hash", F.lit(None).cast("long"))
    by_line = repeated.groupBy("doc_id", "text_hash", "paragraph").agg(
        F.sort_array(F.collect_set(F.struct("start", "length")), asc=False).alias("parts"))
    gone = by_line.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(
        F.map_from_entries(F.collect_list(F.struct("paragraph", "parts"))).alias("_gone"))
    # From the last part to the first, so that the places of those before it still hold; array_join leaves out nulls.
    left = F.transform(F.split("text", breaks), lambda line, i: F.aggregate(
        F.coalesce(F.try_element_at("_gone", i), F.array().cast("array<struct<start:int,length:int>>")), line,
        lambda text, x: F.when(x.start.isNotNull(), F.overlay(text, F.lit(""), x.start + 1, x.length))))
    right = documents.doc_id.eqNullSafe(gone._doc) & (gone._hash.isNull() | (gone._hash == F.xxhash64(documents.text)))
    return (documents.join(gone, right, "left")
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .select(documents.columns))
