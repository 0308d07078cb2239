"""Removal of boilerplate lines by a log-template tree.

Lines that a program or a page layout makes share a template and differ in a few
fields. As in log parsing, a tree of fixed depth sorts the lines: by their
number of words first, then by their leading words, with words that hold a digit
taken as variable. Where a line begins with a field, such as a name, many words
stand at one node of the tree; these go down one branch for the field, and the
words behind it sort the lines. Within a leaf, the words that most documents have at their
places are a line's template, as many as must be constant; the rarer ones are
variable fields, however often each value occurs. Templates that recur across
documents are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.scratch import small_side, stored

#: Stands for a variable field.
FIELD = "<*>"
#: A word that holds a digit. Nothing in it backtracks, so long words cost no more.
_NUMBERED = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def _numbers_masked(words: Column) -> Column:
    return F.regexp_replace(words, _NUMBERED, FIELD)


def _word_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _leaves(lines: Column, depth: int, fields: int) -> Column:
    """For each line, the leaves that it may belong to: with no leading field, with one, and so on.

    Leaf k leaves out the first k words and holds the ``depth`` words behind them;
    it is null if no words would be left to tell templates apart. Blank lines have none.
    """
    heads = F.transform(lines, lambda x: F.struct(
        _word_count(F.trim(x)).alias("size"), _numbers_masked(F.substring_index(F.trim(x), " ", depth + fields)).alias("words")))

    def leaf(head: Column, k: int) -> Column:
        words = F.substring_index(head.words, " ", depth + k)
        if k == 0:
            return F.when(words != "", F.xxhash64(head.size, words))
        return F.when(head.size > depth + k, F.xxhash64(head.size, F.substring_index(words, " ", -depth), F.lit(k)))

    return F.transform(heads, lambda head: F.array(*[leaf(head, k) for k in range(fields + 1)]))


def template_lines(documents: DataFrame, min_documents: int = 10, depth: int = 3, min_words: int = 4,
                   similarity: float = 0.8, fields: int = 2) -> DataFrame:
    """List the lines to drop: doc_id, text_hash and dropped (their numbers from 0).

    A line is dropped if ``similarity`` of its words belong to a template that
    ``min_documents`` documents hold, unless it is the template's first line by
    doc_id and number. At least half of its words must be constant, so tables of
    numbers are no templates; in lines of fewer than ``min_words`` words, all
    must be. Up to ``fields`` leading words may be variable before the ``depth`` words
    that sort a line in the tree. ``text_hash`` tells rows apart that repeat a doc_id with other texts.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    # A document counts once for each leaf, so repeats within it make nothing common.
    leaves = rows.select(F.explode(F.array_distinct(F.flatten(_leaves(F.col("lines"), depth, fields)))).alias("leaf"))
    common = stored(leaves.where("leaf is not null").groupBy("leaf").agg(F.count("*").alias("documents"))
                    .where(F.col("documents") >= min_documents), "leaves")
    # A branch for a field is taken if it holds at least twice as many documents as the word's own.
    options = (rows.select("doc_id", "text_hash", F.posexplode(_leaves(F.col("lines"), depth, fields)).alias("line", "leaves"))
               .select("doc_id", "text_hash", "line", F.posexplode("leaves").alias("skipped", "leaf")))
    chosen = stored(options.join(small_side(common), "leaf").groupBy("doc_id", "text_hash", "line").agg(
        F.max(F.struct(F.col("documents") / F.pow(F.lit(2), "skipped"), -F.col("skipped"), "leaf")).leaf.alias("leaf"))
        .withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash", "line": "_line"}), "line-leaves")
    lines = rows.select("doc_id", "text_hash", F.posexplode("lines").alias("line", "text"))
    own = lines.doc_id.eqNullSafe(chosen._doc) & (lines.text_hash == chosen._hash) & (lines.line == chosen._line)
    words = F.split(_numbers_masked(F.trim("text")), " ").alias("words")
    held = stored(lines.join(small_side(chosen), own).select("doc_id", "text_hash", "line", "leaf", words), "template-lines")

    placed = held.select("doc_id", "text_hash", "line", "leaf", F.size("words").alias("size"),
                         F.posexplode("words").alias("place", "word"))
    fixed = (placed.select("doc_id", "leaf", "place", "word").distinct()
             .groupBy("leaf", "place", "word").agg(F.count("*").alias("held")).where(F.col("held") >= min_documents))
    # Counts are the same for all lines of a leaf, so lines that share a template choose the same words.
    known = (placed.join(fixed, ["leaf", "place", "word"])
             .groupBy("doc_id", "text_hash", "line", "leaf", "size")
             .agg(F.sort_array(F.collect_list(F.struct("held", (F.col("word") != FIELD).alias("constant"),
                                                       F.xxhash64("place", "word").alias("hash"))), asc=False).alias("known")))
    short = F.col("size") < min_words
    enough = F.when(short, F.col("size")).otherwise(F.ceil(similarity * F.col("size"))).cast("int")
    half = F.when(short, F.col("size")).otherwise(F.ceil(F.col("size") / 2)).cast("int")
    # The count down to which words are needed; null if the line has too few.
    least = F.least(F.get("known.held", enough - 1), F.get(F.filter("known", lambda x: x.constant).held, half - 1))
    templates = (known.where((F.size("known") >= enough) & (F.size(F.filter("known", lambda x: x.constant)) >= half))
                 .withColumn("least", least)
                 .withColumn("template", F.xxhash64("leaf", F.array_sort(F.filter("known", lambda x: x.held >= F.col("least")).hash))))
    templates = stored(templates.select("doc_id", "text_hash", "line", "template"), "templates")
    # Stored with one row per template, so that the lines of a very frequent one can be joined in several tasks.
    first = stored(templates.groupBy("template", "doc_id").agg(F.min("line").alias("line"))
                   .groupBy("template").agg(F.count("*").alias("documents"), F.min(F.struct("doc_id", "line")).alias("first"))
                   .where(F.col("documents") >= min_documents).select("template", "first"), "first-lines")
    return (templates.join(small_side(first), "template").where(~F.struct("doc_id", "line").eqNullSafe(F.col("first")))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("dropped")))


def drop_template_lines(documents: DataFrame, min_documents: int = 10, depth: int = 3, min_words: int = 4,
                        similarity: float = 0.8) -> DataFrame:
    """Remove recurring template lines from all texts; see :func:`template_lines`.

    Returns the columns and rows of ``documents`` with ``text`` shortened, and
    n_lines and n_dropped (clashing columns are replaced). A null text stays
    null with no lines. Rows that repeat a document lose the same lines. Rows
    without a doc_id count as one document.
    """
    dropped = stored(template_lines(documents, min_documents, depth, min_words, similarity).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped")), "dropped-lines")
    # Kept lines are picked by their numbers, so the time is linear in the lines of a text.
    numbers = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    left = F.array_join(F.transform(numbers, lambda i: F.get("_lines", i)), "\n")
    return (documents.join(small_side(dropped, "1 + size(_dropped)"), documents.doc_id.eqNullSafe(dropped._doc) & (F.xxhash64("text") == dropped._hash), "left")
            .withColumn("_lines", F.split("text", "\n"))
            .withColumns({"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")),
                          "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)),
                          "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(left)})
            .drop("_doc", "_hash", "_dropped", "_lines"))
