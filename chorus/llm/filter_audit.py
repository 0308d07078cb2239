"""How filters interact: what each removes, in every order they could run in.

Whether a document fails a filter does not depend on the others, so a document
is one cell of a table with a bit per filter. The cells of each part of the
corpus are counted once. A Gray-code walk then visits every subset of the
filters by toggling one at a time and notes how many documents survive it; what
a filter removes at some step of some order is the difference of two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.scratch import python_workers

#: What is counted of every cell: all documents, those of good quality, toxic ones.
COUNTS = ("documents", "good", "toxic")


def text_failures(text: Column) -> list[Column]:
    """Four conditions under which a text fails, each true or false.

    Too few words (under 50); too few different ones (under 65%); over 5%
    capital letters A to Z; any of the characters ``#$%&*|``. Words are runs
    without ASCII white space.
    """
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return [F.size(words) < 50,
            100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
            text.rlike("[#$%&*|]")]


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the documents of every part by the set of filters that they fail.

    ``documents`` has doc_id, text and source (the part), ``labels`` doc_id,
    quality and toxic. The filters are those of :func:`text_failures` and a
    fifth that a text fails if a smaller doc_id has the same one anywhere in the
    table. Null texts and sources are empty ones. Rows without a doc_id come
    after all others and have no labels; repeated rows count each. A document is good or toxic if
    any of its labels says so.

    Returns part, mask (bit i: fails filter i) and the :data:`COUNTS`.
    """
    # Behind explode, the words of a text are split once and not in every condition.
    text = F.explode(F.array(F.coalesce("text", F.lit("")))).alias("text")
    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    conditions = text_failures(F.col("text"))
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(conditions)), F.lit(0))
    facts = documents.select("doc_id", part, text).select(
        "doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    rows = facts.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]).groupBy("doc_id", "digest", *kind).count()
    # Of equal texts only the number and the first id go on, so a text that a
    # third of all documents share is one row per task, part and label.
    texts = rows.groupBy("digest", *kind).agg(
        F.sum("count").alias("rows"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "count")).alias("first"))
    first = F.min(F.struct("first.col1", "first.doc_id")).over(Window.partitionBy("digest"))
    passed = F.when(F.struct("first.col1", "first.doc_id").eqNullSafe(F.col("least")), F.col("first.count")).otherwise(0)
    repeats = 1 << len(conditions)
    return (texts.withColumn("least", first).withColumn("passed", passed)
            .select("part", "good", "toxic", F.inline(F.array(
                F.struct(F.col("mask"), F.col("passed").alias("n")),
                F.struct((F.col("mask") + repeats).alias("mask"), (F.col("rows") - F.col("passed")).alias("n")))))
            .groupBy("part", "mask").agg(
                F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))


def survivors(cells: np.ndarray) -> np.ndarray:
    """Sums of ``cells`` (last axis: masks) that no filter of a subset removes, for every subset.

    The walk toggles one filter per step. Each mask counts how many of its
    failures are active; it leaves the sum with the first and returns with the last.
    """
    masks = np.arange(cells.shape[-1])
    active = np.zeros_like(masks)
    running = cells.sum(axis=-1)
    states = np.empty_like(cells)
    states[..., 0] = running
    subset = 0
    for step in range(1, len(masks)):
        toggled = step & -step
        subset ^= toggled
        failing = (masks & toggled) > 0
        if subset & toggled:
            running = running - cells[..., failing & (active == 0)].sum(axis=-1)
            active[failing] += 1
        else:
            active[failing] -= 1
            running = running + cells[..., failing & (active == 0)].sum(axis=-1)
        states[..., subset] = running
    return states


def filter_orders(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter removes at every step of every order.

    ``cells`` is what :func:`failure_cells` returns; ``filters`` has a letter per
    bit of its masks. Returns one row per part, filter_order and step: kept
    (left after it), removed, redundant (fail the filter but were removed
    earlier), unique_fails (fail no other filter), good_lost and toxic_lost
    (labelled so and removed here) and shapley (removed by this filter, summed
    over all orders). An empty table has no parts and gives no rows.
    """
    python_workers(cells.sparkSession)
    orders = np.array(list(permutations(range(len(filters)))))
    names = ["".join(filters[i] for i in order) for order in orders]
    own = 1 << orders
    after = np.cumsum(own, axis=1).ravel()
    which, before, size = orders.ravel(), after - own.ravel(), 1 << len(filters)
    steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                table = np.zeros((len(COUNTS), size), np.int64)
                for cell in found:
                    table[:, cell["mask"]] = [cell[c] for c in COUNTS]
                states = survivors(table)
                gone = states[:, before] - states[:, after]
                failing = states[0, 0] - states[0, 1 << which]
                alone = table[0, 1 << which]
                shares = np.bincount(which, gone[0], len(filters)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(which)), pa.array(np.repeat(names, len(filters))), pa.array(steps),
                     *map(pa.array, (states[0, after], gone[0], failing - gone[0], alone, gone[1], gone[2], shares[which]))],
                    ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                     "toxic_lost", "shapley"])

    return cells.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells")).mapInArrow(
        walked, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")
