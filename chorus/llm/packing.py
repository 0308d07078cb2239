"""Packing of tokenised documents into training windows of a set mixture.

Each source is a queue of tokens. Deficit round-robin serves the queues in
quanta: a queue whose share of a window is no whole number of quanta carries
the rest to the next window. The turn at which a quantum is served depends only
on its place in its queue and on the queues' weights, so every document finds
its windows by itself. No task waits for another, deficits carry across
windows and partitions alike. With up to ``MOST_QUEUES`` sources each task works
out the turns itself and no token is shuffled; with more, the turns of all
quanta are sorted once into a table and joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.scratch import python_workers, small_side, stored
from chorus.llm.tokens import encoder_for

#: Weights are whole numbers up to this, so that turns compare exactly in 64 bits.
WEIGHT_STEPS = 1 << 20
#: Queues up to which every task works out all turns itself.
MOST_QUEUES = 256


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Token ids of every document, closed by ``end_id``, with its place in its queue.

    ``before`` counts the tokens of the same queue and ``part`` that come first.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(tokenizer), np.array([end_id], "<u4").tobytes()
        part, served = TaskContext.get().partitionId(), {}
        for batch in batches:
            ids = [encoder.encode(text) + end for text in batch.column("text").to_pylist()]
            before = []
            for queue, x in zip(batch.column("queue").to_pylist(), ids):
                before.append(served.get(queue, 0))
                served[queue] = before[-1] + len(x) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("queue"), pa.array(ids, pa.binary()),
                 pa.array(before, pa.int64()), pa.array([part] * len(ids), pa.int32())],
                ["doc_id", "queue", "ids", "before", "part"])

    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("queue"))
    key = documents.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encoded, f"doc_id {key}, queue string, ids binary, before long, part int")


class Turns:
    """The order in which deficit round-robin serves the quanta of all queues.

    Quantum j of a queue of weight w has its turn at (2j + 1) / w; equal turns
    go by queue number. ``place`` gives the tokens served before a quantum.
    """

    def __init__(self, tokens: np.ndarray, weights: np.ndarray, quantum: int):
        self.tokens, self.weights, self.quantum = tokens, weights, quantum
        self.quanta = -(-tokens // quantum)

    def place(self, queue: int, number: np.ndarray) -> np.ndarray:
        total = number * self.quantum
        turn = 2 * number + 1
        for other in range(len(self.tokens)):
            if other != queue:
                tie = other < queue
                odd = (turn * self.weights[other] - (not tie)) // self.weights[queue]
                earlier = np.clip((odd + 1) // 2, 0, self.quanta[other])
                total = total + np.minimum(earlier * self.quantum, self.tokens[other])
        return total

    def places(self, queues: list[int], numbers: list[np.ndarray]) -> list[np.ndarray]:
        """``place`` for the quanta of many documents, with one call per queue."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queues)
        for queue in set(queues):
            own = [i for i, q in enumerate(queues) if q == queue]
            ends = np.cumsum([len(numbers[i]) for i in own])[:-1]
            for i, place in zip(own, np.split(self.place(queue, np.concatenate([numbers[i] for i in own])), ends)):
                out[i] = place
        return out


def quanta_of(first: int, length: int, quantum: int) -> np.ndarray:
    """Numbers of the quanta that hold a document at ``first`` in its queue."""
    return np.arange(first // quantum, (first + length - 1) // quantum + 1)


def pieces_of(served: np.ndarray, quantum: int, first: int, length: int, window: int) -> tuple[np.ndarray, ...]:
    """Start, length and place of the pieces of a document; ``served`` has the places of its quanta."""
    number = quanta_of(first, length, quantum)
    begin = np.maximum(number * quantum, first)
    place = served + begin - number * quantum
    size = np.minimum((number + 1) * quantum, first + length) - begin
    # A quantum that crosses windows is cut; one is never longer than a window.
    inside = np.minimum(size, window - place % window)
    cut = inside < size
    begin = np.concatenate([begin, (begin + inside)[cut]])
    place = np.concatenate([place, (place + inside)[cut]])
    size = np.concatenate([inside, (size - inside)[cut]])
    order = np.argsort(begin)
    begin, place, size = begin[order], place[order], size[order]
    # Neighbours that touch within a window are one piece.
    fresh = np.r_[True, (place[1:] != place[:-1] + size[:-1]) | (place[1:] % window == 0)]
    heads = np.flatnonzero(fresh)
    return begin[heads] - first, np.add.reduceat(size, heads), place[heads]


def sorted_turns(totals: DataFrame, weights: Mapping[str, float] | None, quantum: int) -> DataFrame:
    """The places of all quanta, as :class:`Turns` gives them: queue, number and place.

    ``totals`` has the tokens of each queue. The quanta are sorted across the
    cluster and their sizes added up, first within each range of turns.
    """
    spark = totals.sparkSession
    if weights:
        wanted = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "queue string, share double")
        totals = totals.join(F.broadcast(wanted), "queue", "left").fillna(0.0, ["share"])
    else:
        totals = totals.withColumn("share", F.col("tokens").cast("double"))
    totals = stored(totals, "queues")
    most = max(totals.agg(F.max("share")).first()[0] or 0.0, 1e-300)
    weight = F.greatest(F.lit(1.0), F.rint(F.col("share") / most * WEIGHT_STEPS))
    quanta = totals.select("queue", "tokens", weight.alias("weight"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.ceil(F.col("tokens") / quantum) - 1)).alias("number"))
    order = ["turn", "queue", "number"]
    ranged = stored(quanta.select(
        ((2 * F.col("number") + 1) / F.col("weight")).alias("turn"), "queue", "number",
        F.least(F.lit(quantum), F.col("tokens") - F.col("number") * quantum).alias("size"))
        .repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "quanta")
    before, bases = 0, []
    for part in ranged.groupBy("range").agg(F.sum("size").alias("size")).orderBy("range").collect():
        bases.append((part.range, before))
        before += part.size
    served = F.sum("size").over(Window.partitionBy("range").orderBy(*order)) - F.col("size")
    return (ranged.withColumn("served", served)
            .join(F.broadcast(spark.createDataFrame(bases, "range int, base long")), "range")
            .select("queue", "number", (F.col("base") + F.col("served")).alias("place")))


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 1024, quantum: int = 128,
                   weights: Mapping[str | None, float] | None = None, end_id: int = 0) -> DataFrame:
    """Pack all documents into windows of ``window`` tokens, mixed by source.

    ``weights`` states the share of tokens that each source should have in every
    window; by default it is the source's share of the whole corpus, so that all
    queues last to the end. A queue that runs out leaves its share to the others.
    Sources without a weight get the least. All windows but the last are full.

    Returns one row per piece: doc_id, start (tokens of the document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset. A null text is packed as its closing token alone; null sources form
    a queue; repeated and null doc_ids are packed row by row.
    """
    if not 0 < quantum <= window:
        raise ValueError("a quantum is at least one token and at most a window")
    python_workers(documents.sparkSession)
    encoded = stored(encode_documents(documents, tokenizer, end_id), "encoded")
    length = (F.octet_length("ids") / 4).cast("long")
    sizes = encoded.groupBy("queue", "part").agg(F.sum(length).alias("tokens"))
    totals = sizes.groupBy("queue").agg(F.sum("tokens").alias("tokens"))
    wanted = {"" if k is None else f"={k}": v for k, v in (weights or {}).items()}
    few = sorted((r.queue, r.tokens) for r in totals.limit(MOST_QUEUES + 1).collect())
    many = len(few) > MOST_QUEUES
    tokens = np.array([t for _, t in few], np.int64)
    share = np.array([wanted.get(name, 0.0) for name, _ in few], float) if wanted else tokens.astype(float)
    steps = np.maximum(1, np.rint(share / max(share.max(initial=0), 1e-300) * WEIGHT_STEPS)).astype(np.int64)
    queues = {name: i for i, (name, _) in enumerate(few)}

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = None if many else Turns(tokens, steps, quantum)
        for batch in batches:
            rows, starts, lengths, places, ids, whole = [], [], [], [], [], []
            texts, names, firsts, served = (batch.column(c).to_pylist() for c in ("ids", "queue", "first", "served"))
            if not many:
                served = turns.places([queues[name] for name in names], [
                    quanta_of(first, len(text_ids) // 4, quantum) for text_ids, first in zip(texts, firsts)])
            for i, (text_ids, first, own) in enumerate(zip(texts, firsts, served)):
                n = len(text_ids) // 4
                start, size, place = pieces_of(np.asarray(own, np.int64), quantum, first, n, window)
                rows += [i] * len(start)
                whole += [n] * len(start)
                starts.append(start)
                lengths.append(size)
                places.append(place)
                ids += [text_ids[4 * a:4 * (a + b)] for a, b in zip(start.tolist(), size.tolist())]
            if rows:
                place = np.concatenate(places)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(np.concatenate(starts)),
                     pa.array(np.concatenate(lengths)), pa.array(ids, pa.binary()), pa.array(whole, pa.int64()),
                     pa.array(place // window), pa.array(place % window)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bases = stored(sizes.select("queue", "part", (F.sum("tokens").over(earlier) - F.col("tokens")).alias("base")), "bases")
    placed = encoded.join(small_side(bases), ["queue", "part"]).select(
        "doc_id", "ids", "queue", (F.col("base") + F.col("before")).alias("first"))
    if many:
        # Every document has a token, so its queue and its place there tell it apart.
        last = F.col("first") + length - 1
        held = placed.select("queue", "first", F.explode(F.sequence(
            F.floor(F.col("first") / quantum), F.floor(last / quantum))).alias("number"))
        served = (held.join(sorted_turns(totals, wanted, quantum), ["queue", "number"]).groupBy("queue", "first")
                  .agg(F.array_sort(F.collect_list(F.struct("number", "place"))).place.alias("served")))
        placed = placed.join(served, ["queue", "first"])
    else:
        placed = placed.withColumn("served", F.lit(None).cast("array<long>"))
    key = documents.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(packed, f"doc_id {key}, start long, length long, ids binary, doc_tokens long, "
                                     "sequence_id long, offset long")
