"""Search for benchmark items in training text.

The benchmark items form a BM25 inverted index whose postings are grouped into
blocks of items, each with the highest weight of every term in it. Passages of
the training documents are the queries. As in block-max WAND, a block is scored
only if the highest weights of the passage's terms add up to the threshold;
this is tested for all passages of a batch at once. Every item that reaches the
threshold is then checked on its words: both its question and its answer must
stand in the passage, but for a few edits.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.scratch import python_workers

#: Items of one index and bytes of their texts, about; a larger benchmark takes several passes.
SHARD_ITEMS, SHARD_BYTES = 2000, 4 << 20
BLOCK = 16
K1, B = 1.2, 0.75
#: Items of fewer words are common speech, so finding them in a text shows nothing; they are not searched.
LEAST_WORDS = 5
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    """The words of a text in lower case, without the marks around them."""
    return _WORD.findall(text.lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item before its last sentence, and of its last sentence."""
    parts = [words_of(part) for part in _SENTENCE.split(text)]
    parts = [part for part in parts if part]
    if len(parts) < 2:
        return (parts or [[]])[0], []
    return [word for part in parts[:-1] for word in part], parts[-1]


def runs(words: list[str], length: int) -> list[str]:
    """All runs of ``length`` words, or all the words if they are fewer."""
    return [f" {' '.join(words[i:i + length])} " for i in range(max(1, len(words) - length + 1))] if words else []


class Sequence:
    """A row of words to look for in texts, edits allowed."""

    def __init__(self, words: list[str]):
        self.length, self.places = len(words), {}
        for i, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def edits(self, text: list[str], most: int) -> int:
        """Fewest words to replace, add or leave out so that the row stands in ``text``; over ``most``, any such number.

        This is Myers' bit-parallel search, with words for letters.
        """
        present = sum(self.places[word].bit_count() for word in self.places.keys() & set(text))
        if self.length - present > most:
            return self.length
        full, last = (1 << self.length) - 1, 1 << self.length - 1
        more, less, now, best = full, 0, self.length, self.length
        for word in text:
            same = self.places.get(word, 0)
            down = same | less
            across = (((same & more) + more) ^ more) | same
            up, off = less | (full & ~(across | more)), more & across
            now += bool(up & last) - bool(off & last)
            best = min(best, now)
            up, off = up << 1 & full, off << 1 & full
            more, less = off | (full & ~(down | up)), up & down
        return best


class Totals(NamedTuple):
    """What BM25 needs of a whole benchmark: items, their mean length, and how many hold each word."""

    items: int
    length: float
    found: dict[str, int]


def totals_of(texts: Iterator[str]) -> Totals:
    items, length, found = 0, 0, Counter()
    for words in filter(None, map(words_of, texts)):
        items += 1
        length += len(words)
        found.update(set(words))
    return Totals(items, length / max(items, 1), found)


class BenchmarkIndex:
    """Block-max BM25 index of items (id, text); weights are shares of an item's own score.

    ``totals`` are those of the whole benchmark if ``items`` is a part of it.
    """

    def __init__(self, items: list[tuple[int, str]], words: int = 5, totals: Totals | None = None):
        items = [(item, text) for item, text in items if text and len(words_of(text)) >= LEAST_WORDS]
        items.sort(key=lambda x: len(x[1]))  # items of one block are of like length
        self.ids = [item for item, _ in items]
        self.parts = [tuple(runs(part, words) for part in question_and_answer(text)) for _, text in items]
        self.rows = [tuple(Sequence(part) for part in question_and_answer(text)) for _, text in items]
        split = [words_of(text) for _, text in items]
        self.whole = [Sequence(x) for x in split]
        self.longest = max(map(len, split), default=0)
        self.terms: dict[str, int] = {}
        term, owner = [], []
        for i, x in enumerate(split):
            term += [self.terms.setdefault(word, len(self.terms)) for word in x]
            owner += [i] * len(x)
        n, size = len(items), max(len(self.terms), 1)
        pair, count = np.unique(np.array(owner, np.int64) * size + np.array(term, np.int64), return_counts=True)
        owner, term = pair // size, pair % size
        length = np.array([len(x) for x in split], float)
        totals = totals or totals_of(text for _, text in items)
        found = np.array([totals.found[word] for word in self.terms] or [0])
        idf = np.log1p((totals.items - found + 0.5) / (found + 0.5))
        weight = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[owner] / max(totals.length, 1)))
        weight = weight / np.bincount(owner, weight, n)[owner]
        self.highest = np.zeros((size, math.ceil(n / BLOCK)), np.float32)
        np.maximum.at(self.highest, (term, owner // BLOCK), weight.astype(np.float32))
        self.blocks = []
        for block in range(self.highest.shape[1]):
            own = owner // BLOCK == block
            held, row = np.unique(term[own], return_inverse=True)
            scores = np.zeros((len(held) + 1, BLOCK), np.float32)  # the last row is for terms not in the block
            scores[row, owner[own] % BLOCK] = weight[own]
            where = np.full(size, len(held), np.int32)
            where[held] = np.arange(len(held))
            self.blocks.append((where, scores))

    def overlaps(self, item: int, passage: list[str], overlap: float) -> list[float]:
        """Shares of an item's question and answer that stand in a passage.

        A share is that of the five-word runs or, if it is too low, of the words
        that stand in order at one place. One edit in the whole item never counts
        against a part of two words or more, however short.
        """
        found, shares = f" {' '.join(passage)} ", []
        for runs_of_part, row in zip(self.parts[item], self.rows[item]):
            share = sum(run in found for run in runs_of_part) / len(runs_of_part) if runs_of_part else 1.0
            if share < overlap:
                share = max(share, 1 - row.edits(passage, int((1 - overlap) * row.length + 1e-9)) / row.length)
            shares.append(share)
        if min(shares) < overlap < 1 and all(row.length != 1 for row in self.rows[item]) and self.whole[item].edits(passage, 1) <= 1:
            return [max(share, overlap) for share in shares]
        return shares

    def search(self, texts: list[str | None], threshold: float, overlap: float) -> list[tuple]:
        """Hits as (text number, item id, score, question overlap, answer overlap)."""
        if not self.ids:
            return []
        # Passages overlap by half, so that one of them holds any item whole, with some words added.
        half = max(128, self.longest + self.longest // 4)
        split = [words_of(text or "") for text in texts]
        get, size, passages, pairs = self.terms.get, len(self.terms), [], []
        for i, words in enumerate(split):
            known = np.fromiter((get(word, -1) for word in words), np.int64, len(words))
            place = np.flatnonzero(known >= 0)
            if len(place):
                part, last = place // half, max(0, -(-len(words) // half) - 2)
                # Each half belongs to the passage that it begins and to the one before.
                both = np.r_[np.minimum(part, last), np.maximum(part - 1, 0)]
                pairs.append(np.unique((both + len(passages)) * size + np.r_[known[place], known[place]]))
                passages += [(i, k * half) for k in range(last + 1)]
        if not pairs:
            return []
        pairs = np.concatenate(pairs)
        passage, term = pairs // size, pairs % size
        begins = np.flatnonzero(np.diff(passage, prepend=-1))
        lengths = np.diff(begins, append=len(passage))
        best: dict[tuple[int, int], tuple] = {}
        highest = np.add.reduceat(self.highest[term], begins)
        for block, (where, weights) in enumerate(self.blocks):
            chosen = np.flatnonzero(highest[:, block] >= threshold - 1e-4)
            if not len(chosen):
                continue
            n = lengths[chosen]
            starts = np.cumsum(n) - n
            inside = np.arange(n.sum()) - np.repeat(starts - begins[chosen], n)
            scores = np.add.reduceat(weights[where[term[inside]]], starts)
            for row, column in np.argwhere(scores >= threshold - 1e-4):
                text, start = passages[passage[begins[chosen[row]]]]
                item = block * BLOCK + column
                if item >= len(self.ids):
                    continue
                question, answer = self.overlaps(item, split[text][start:start + 2 * half], overlap)
                if question >= overlap and answer >= overlap:
                    hit = (text, self.ids[item], float(scores[row, column]), question, answer)
                    best[text, item] = max(best.get((text, item), hit), hit, key=lambda x: x[2:])
        return list(best.values())


def _shards(benchmark: DataFrame) -> Iterator[tuple[list[tuple[int, str]], Totals]]:
    """The benchmark in parts of bounded size, small enough for every task, with the totals of the whole for their words."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = max(1, math.ceil(max(count / SHARD_ITEMS, size / SHARD_BYTES)))

    def held(shard: int) -> list[tuple[int, str]]:
        return [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()]

    whole = totals_of(text for shard in range(shards) for _, text in held(shard))
    for shard in range(shards):
        part = held(shard)
        own = {word: whole.found[word] for _, text in part for word in words_of(text)}
        yield part, whole._replace(found=own)


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """The items that are too short to be searched, null texts included, with the columns of ``benchmark``."""
    return benchmark.where(F.coalesce(F.regexp_count("text", F.lit(r"(?U)\w+")), F.lit(0)) < LEAST_WORDS)


def find_contamination(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """List the benchmark items that stand in training documents.

    ``threshold`` is the share of an item's BM25 score with itself that a
    passage must reach; ``overlap`` the share of its question, and of its answer
    (the last sentence), that the passage must hold: of the five-word runs, or of
    the words in order at one place. One changed word in an item is always allowed,
    unless it is the whole question or answer.

    Returns one row per row of ``documents`` and item found: doc_id, item_id,
    score, question_overlap and answer_overlap. Null or wordless texts on either
    side match nothing, nor do items of fewer than five words (:func:`unsearched_items`).
    """
    python_workers(documents.sparkSession)
    key, item = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    names = ["item_id", "score", "question_overlap", "answer_overlap"]
    found = None
    for items, totals in _shards(benchmark):
        def searched(batches: Iterator[pa.RecordBatch], items=items, totals=totals) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(items, totals=totals)
            for batch in batches:
                hits = index.search(batch.column("text").to_pylist(), threshold, overlap)
                if hits:
                    row, *columns = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row))] + [pa.array(x) for x in columns], ["doc_id", *names])

        part = documents.select("doc_id", "text").mapInArrow(
            searched, f"doc_id {key}, item_id {item}, score double, question_overlap double, answer_overlap double")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """Remove the documents that hold a benchmark item; see :func:`find_contamination`.

    All other rows stay as they are, with null texts and ids, and as often as they occur.
    """
    python_workers(documents.sparkSession)
    for items, totals in _shards(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], items=items, totals=totals) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(items, totals=totals)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[hit[0] for hit in index.search(batch.column("text").to_pylist(), threshold, overlap)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
