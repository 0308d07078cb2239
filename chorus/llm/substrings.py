"""Removal of byte strings that already stand in an earlier document.

Finding repeats takes the sorted order of all suffixes. It is built column by
column for many texts at once: each round puts one more symbol in front of every
text's suffix, moves the suffixes by that symbol (the step that also extends a
Burrows-Wheeler transform), and updates how far neighbours in the order agree.

Only strings of ``length`` bytes matter here, so texts are first cut into short
overlapping stretches. Every string of that length belongs to one stretch, chosen
by the string's own bytes: by its minimiser, the eight-byte word in it with the
smallest hash. Equal strings share their minimiser, so stretches are shuffled on
it, and each bucket sorts its own. Rounds are bounded by the length of a stretch,
not of a document, and a lost executor costs a few buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.minhash import _STEP, _mixed
from chorus.llm.scratch import python_workers, small_side, stored

WORD = 8
#: Text bytes for one bucket; its stretches take about three times as much.
BUCKET_BYTES = 16 << 20
#: Text bytes whose stretches are packed together before the shuffle.
PACKED_BYTES = 8 << 20
#: Stretches of a bucket that are sorted together; those of one minimiser always are.
SORTED_STRETCHES = 1 << 16
#: Text bytes whose minimisers are found together.
BLOCK_BYTES = 32 << 10
_PLACE = np.uint64((1 << 28) - 1)


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut joined texts that end at ``ends`` into stretches.

    Returns the text, first byte, last string's first byte, and minimiser's
    place of each stretch. The bytes are read in blocks that fit in a
    processor's cache; a stretch that crosses blocks counts as two.
    """
    span, found = length - WORD + 1, []
    for start in range(0, len(data) - length + 1, BLOCK_BYTES):
        grams = data[start:start + BLOCK_BYTES + length - 1].astype(np.uint64)
        for width in (1, 2, 4):
            grams = grams[:-width] | grams[width:] << np.uint64(8 * width)
        best, reach = _mixed(grams) & ~_PLACE | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * reach <= span:
            best, reach = np.minimum(best[:-reach], best[reach:]), 2 * reach
        if reach < span:
            best = np.minimum(best[:reach - span], best[span - reach:])
        low, high = np.searchsorted(ends, [start, start + len(best) - 1], side="right")
        limits = np.minimum(ends[low:high + 1], start + len(best))
        end = np.repeat(ends[low:high + 1], np.diff(limits, prepend=start))
        inside = np.flatnonzero(np.arange(start, start + len(best)) + length <= end)
        anchor = (best[inside] & _PLACE).astype(np.int64)
        fresh = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.r_[fresh[1:], len(inside)][:len(fresh)] - 1
        found.append(np.stack([inside[fresh], inside[last], anchor[fresh]]) + start)
    begin, last, anchor = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    return np.searchsorted(ends, begin, side="right"), begin, last, anchor


def _shared(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether several owners have a row's key."""
    _, code = np.unique(keys, return_inverse=True)
    least, most = np.full(len(owner), np.iinfo(np.int64).max), np.full(len(owner), np.iinfo(np.int64).min)
    np.minimum.at(least, code, owner)
    np.maximum.at(most, code, owner)
    return least[code] < most[code]


def likely_repeats(symbols: np.ndarray, begin: np.ndarray, end: np.ndarray, anchor: np.ndarray, owner: np.ndarray,
                   length: int) -> np.ndarray:
    """Stretches that may share a string with another owner's; all that do are among them.

    Stretch i holds ``symbols[begin[i]:end[i]]``, its minimiser begins at
    ``anchor[i]``. A shared string reaches half its other bytes beyond the minimiser on one
    side at least, so the two stretches agree that far.
    """
    half, likely = (length - WORD) // 2, np.zeros(len(owner), bool)
    for shift in (0, -half):
        start = anchor + shift
        whole = np.flatnonzero((start >= begin) & (start + WORD + half <= end))
        keys = np.zeros(len(whole), np.uint64)
        for k in [*range(0, half, WORD), half]:
            keys = _mixed(keys * _STEP + symbols[(start[whole] + k)[:, None] + np.arange(WORD)].view(np.uint64).ravel())
        likely[whole] |= _shared(keys, owner[whole])
    return np.flatnonzero(likely)


def earlier_strings(columns: np.ndarray, owner: np.ndarray, first: np.ndarray, last: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """For stretches in ``columns``, the first and last string that a smaller owner has too.

    ``columns[c, i]`` is symbol c of stretch i, with the minimiser in the same
    columns for all; its strings begin in columns ``first[i]`` to ``last[i]``.
    Returns -1 for stretches without such strings.
    """
    width, n = columns.shape
    anchor = length - WORD
    words = np.ascontiguousarray(columns[anchor:anchor + WORD].T).view(np.uint64).ravel()
    order = np.argsort(words, kind="stable")
    group = np.cumsum(np.r_[False, words[order][1:] != words[order][:-1]])
    # Of two neighbours in the order, the first column where they differ.
    differ = np.where(np.r_[True, group[1:] != group[:-1]], -1, width)
    low, high = np.full(n, -1), np.full(n, -1)
    for column in range(width - 1, -1, -1):
        symbol = group * 256 + columns[column][order]
        wrong = np.flatnonzero(symbol[1:] < symbol[:-1])
        if len(wrong):
            moved = np.zeros(group[-1] + 1, bool)
            moved[group[wrong]] = True
            some = np.flatnonzero(moved[group])
            turn = np.arange(n)
            turn[some] = some[np.argsort(symbol[some], kind="stable")]
        else:
            turn = np.arange(n)
        before, symbol = np.r_[-1, turn[:-1]], symbol[turn]
        same = np.r_[False, symbol[1:] == symbol[:-1]]
        new = np.where(np.r_[True, group[1:] != group[:-1]], -1, column)
        near = same & (turn == before + 1)
        new[near] = differ[turn[near]]
        far = np.flatnonzero(same & ~near)
        if len(far):  # equal symbols that stood apart agree as far as all between them do
            new[far] = np.minimum.reduceat(np.r_[differ, width], np.c_[before[far] + 1, turn[far] + 1].ravel())[::2]
        order, differ = order[turn], new
        if column <= anchor:
            begins = np.flatnonzero(differ < column + length)
            valid = (first[order] <= column) & (column <= last[order])
            least = np.minimum.reduceat(np.where(valid, owner[order], np.iinfo(np.int64).max), begins)
            later = order[valid & (owner[order] > np.repeat(least, np.diff(begins, append=n)))]
            low[later] = column
            high[later] = np.maximum(high[later], column)
    return low, high


def repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """List the spans of bytes to remove: doc_id, text_hash and spans (begin, end), in order.

    A byte is in a span if a string of ``length`` bytes that covers it also
    stands in a document with a smaller doc_id. Spans may overlap.
    """
    spark = documents.sparkSession
    python_workers(spark)
    texts = documents.where("doc_id is not null").select("doc_id", F.hash("text").alias("text_hash"), F.col("text").cast("binary").alias("text")).where(
        F.octet_length("text") >= length)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(size // BUCKET_BYTES) + 1
    anchor, width = length - WORD, 2 * length - WORD

    def cut(texts: list[tuple]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(x[2] for x in texts), np.uint8)
        ends = np.cumsum([len(x[2]) for x in texts])
        text, begin, last, place = stretches(data, ends, length)
        grams = data[place[:, None] + np.arange(WORD)].view(np.uint64).ravel()
        bucket = (_mixed(grams) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        limits = np.searchsorted(bucket[order], np.arange(buckets + 1))
        owner, variant = np.array([x[0] for x in texts], np.int64), np.array([x[1] for x in texts], np.int32)
        starts = ends - np.diff(ends, prepend=0)
        offsets = np.array([x[3] for x in texts], np.int64)
        for k in np.flatnonzero(np.diff(limits)):
            own = order[limits[k]:limits[k + 1]]
            sizes = last[own] - begin[own] + length
            at = np.r_[0, np.cumsum(sizes)]
            symbols = data[np.arange(at[-1]) + np.repeat(begin[own] - at[:-1], sizes)]
            strings = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(symbols)])
            table = pa.record_batch([
                pa.array(owner[text[own]]), pa.array(variant[text[own]]), pa.array(begin[own] - starts[text[own]] + offsets[text[own]]),
                pa.array((place[own] - begin[own]).astype(np.uint8)), strings], ["doc_id", "text_hash", "begin", "ahead", "bytes"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(table)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([sink.getvalue().to_pybytes()])], ["bucket", "packed"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, variant, text in zip(*(c.to_pylist() for c in batch.columns)):
                # Parts of a long text overlap by one byte less than a string.
                for offset in range(0, len(text) - length + 1, PACKED_BYTES):
                    held.append((doc, variant, text[offset:offset + PACKED_BYTES + length - 1], offset))
                    size += len(held[-1][2])
                    if size >= PACKED_BYTES:
                        yield from cut(held)
                        held, size = [], 0
        if held:
            yield from cut(held)

    def searched(table: pa.Table) -> pa.Table:
        whole = pa.concat_tables([pa.ipc.open_stream(x.as_buffer()).read_all() for x in table.column("packed")]).combine_chunks()
        doc, variant, begin, ahead = (whole.column(c).to_numpy() for c in ("doc_id", "text_hash", "begin", "ahead"))
        strings = whole.column("bytes").chunk(0)
        at = np.frombuffer(strings.buffers()[1], np.int32)[:len(doc) + 1].astype(np.int64)
        symbols, sizes = np.frombuffer(strings.buffers()[2], np.uint8), np.diff(at)
        spans = []

        def search(rows: np.ndarray) -> None:
            # Of equal stretches, only the first document's are sorted; the others are repeats as they are.
            code = strings.take(pa.array(rows)).dictionary_encode().indices.to_numpy()
            least = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(least, code, doc[rows])
            copy = rows[doc[rows] > least[code]]
            spans.append((copy, begin[copy], begin[copy] + sizes[copy]))
            own = rows[doc[rows] == least[code]]
            own = own[likely_repeats(symbols, at[own], at[own + 1], at[own] + ahead[own], doc[own], length)]
            if len(own):
                first = anchor - ahead[own].astype(np.int64)
                columns = np.zeros((width, len(own)), np.uint8)
                for column in range(width):
                    inside = np.flatnonzero((first <= column) & (column < first + sizes[own]))
                    columns[column, inside] = symbols[at[own[inside]] + column - first[inside]]
                low, high = earlier_strings(columns, doc[own], first, first + sizes[own] - length, length)
                found = np.flatnonzero(low >= 0)
                start = begin[own[found]] - first[found]
                spans.append((own[found], start + low[found], start + high[found] + length))

        # Shares of the minimisers one after the other, so that only one share's index arrays are in memory.
        shares = len(doc) // SORTED_STRETCHES + 1
        share = np.empty(len(doc), np.int32)
        for k in range(0, len(doc), SORTED_STRETCHES):
            place = at[k:k + SORTED_STRETCHES][:len(doc) - k] + ahead[k:k + SORTED_STRETCHES]
            grams = symbols[place[:, None] + np.arange(WORD)].view(np.uint64).ravel()
            share[k:k + SORTED_STRETCHES] = (_mixed(grams) >> np.uint64(40)) % np.uint64(shares)
        for k in range(shares):
            search(np.flatnonzero(share == k))
        row, start, end = (np.concatenate(x) for x in zip(*spans))
        return pa.table({"doc_id": pa.array(doc[row], pa.int64()), "text_hash": pa.array(variant[row], pa.int32()),
                         "begin": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64())})

    found = (texts.mapInArrow(packed, "bucket int, packed binary").groupBy("bucket")
             .applyInArrow(searched, "doc_id long, text_hash int, begin long, end long"))
    return found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def drop_repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte in a ``length``-byte string that an earlier document has too.

    Strings are judged on the texts as given, and never cross documents. Returns
    one row per row of ``documents``: doc_id (a whole number), n_bytes, n_removed,
    n_spans (maximal runs of removed bytes) and kept (what is left, as bytes,
    since a cut may fall inside a character). A null text counts as empty. Rows
    without a doc_id neither lose bytes nor cost others any, and rows that share
    a doc_id do not count as earlier than each other.
    """
    spans = stored(repeated_spans(documents, length), "spans").withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"})
    touched = stored(spans.select(F.col("_doc").alias("_touched")).distinct(), "touched")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    flagged = rows.join(small_side(touched), rows.doc_id == touched._touched, "left")
    key = (F.col("doc_id") == F.col("_doc")) & (F.hash("text") == F.col("_hash"))
    changed = flagged.where("_touched is not null").join(spans, key, "left")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                kept, end, runs = [], 0, 0
                for span in found or []:
                    if span["begin"] > end or not runs:
                        kept.append(data[end:span["begin"]])
                        runs += 1
                    end = max(end, span["end"])
                kept.append(data[end:])
                out.append((len(data), b"".join(kept), runs))
            size, kept, runs = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array([a - len(b) for a, b in zip(size, kept)], pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    whole = flagged.where("_touched is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return whole.union(changed.select("doc_id", F.col("text").cast("binary").alias("text"), "spans").mapInArrow(
        removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
