"""Near duplicates, repeated paragraphs, template lines, repeated strings and benchmark items."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chorus.llm import decontamination, line_templates, minhash, near_duplicates, paragraphs, substrings
from chorus.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def prose(seed, words):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(words)]


def near_copies():
    """Made up: 40 texts, 30 of them edits of three originals, some with exact copies."""
    rng, texts = random.Random(1), [prose(i, 120) for i in range(10)]
    for i in range(30):
        copy = list(texts[i % 3])
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = "edited"
        texts.append(copy)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_links(rows, threshold=0.8):
    sets, links = {i: shingles(t) for i, t in rows}, defaultdict(set)
    for a in sets:
        for b in sets:
            if a != b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links[a].add(b)
    return links


def test_near_duplicates_equal_all_pairs(spark):
    rows = near_copies()
    links = brute_links(rows)
    for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect():
        group, last = {r.doc_id}, set()
        while group != last:
            last, group = group, group.union(*(links[i] for i in group))
        assert (r.n_links, r.group_id, r.kept) == (len(links[r.doc_id]), min(group), min(group) == r.doc_id)


def test_tiles_of_a_large_group_give_the_same(spark, monkeypatch):
    from chorus.llm import similar_texts
    rows = near_copies()
    whole = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    monkeypatch.setattr(similar_texts, "TILE_TEXTS", 4)
    assert sorted(near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()) == sorted(whole)


def test_bands_reach_the_recall():
    bands, rows = minhash.bands_for(0.8, 0.999, 256)
    assert bands * rows <= 256 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_repeated_paragraphs(spark):
    passage = " ".join(prose(99, 60))
    rows = [(1, "start\n" + passage), (2, " ".join(prose(5, 30)) + "\n" + passage.replace("w1", "W1", 1)), (3, " ".join(prose(6, 30)))]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = paragraphs.repeated_paragraphs(docs)
    assert [tuple(r) for r in found.drop("text_hash").collect()] == [(2, 1, 1, 1, 1)]
    assert [r.text for r in paragraphs.drop_paragraphs(docs, found).orderBy("doc_id").collect()] == [
        rows[0][1], rows[1][1].split("\n")[0], rows[2][1]]


def test_repeats_of_one_text_leave_others_of_its_id_alone(spark):
    rows = [(1, " ".join(prose(1, 30))), (2, " ".join(prose(1, 30))), (2, " ".join(prose(2, 30)))]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = paragraphs.drop_paragraphs(docs, paragraphs.repeated_passages(docs)).collect()
    assert sorted(r.text for r in left) == sorted(["", rows[0][1], rows[2][1]])


def test_passages_equal_all_pairs(spark):
    """Made up: documents of lines that are copies, edits and mixtures of each other."""
    rng, pool = random.Random(8), [" ".join(prose(i, 25)) for i in range(12)]
    lines = pool + [" ".join("new" if i == 12 else w for i, w in enumerate(p.split())) for p in pool[:4]] + ["short line", ""]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(4))) for i in range(12)]
    found = paragraphs.repeated_passages(spark.createDataFrame(docs, SCHEMA)).where("start is null").collect()
    units = [((i, n), shingles(line)) for i, text in docs for n, line in enumerate(text.split("\n")) if len(line.split()) >= 5]
    gone = {k for k, a in units for m, b in units if m < k and len(a & b) >= 0.8 * len(a | b)}
    assert gone and {(r.doc_id, r.paragraph) for r in found} == gone


@pytest.mark.parametrize("stop", [".", ""])
def test_passages_inside_longer_lines(spark, stop):
    """Made up: two unlike lines that share a passage, with and without sentence ends."""
    shared = [" ".join(prose(i, 14)) + stop for i in range(50, 56)]
    lines = [f"{' '.join(prose(i, 80))}{stop} {' '.join(shared)} {' '.join(prose(i + 10, 70))}{stop}" for i in (1, 2)]
    docs = spark.createDataFrame([(i, f"top {i}\n{line}") for i, line in enumerate(lines)], SCHEMA)
    assert paragraphs.repeated_paragraphs(docs).count() == 0
    found = paragraphs.repeated_passages(docs)
    assert {(r.doc_id, r.paragraph, r.first_doc_id, r.first_paragraph) for r in found.collect()} == {(1, 1, 0, 1)}
    first, second = (r.text for r in paragraphs.drop_paragraphs(docs, found).orderBy("doc_id").collect())
    assert first == f"top 0\n{lines[0]}"
    own = f"top 1\n{lines[1]}".replace(" ".join(shared) + " ", "")
    assert len(second.split()) - len(own.split()) < (1 if stop else 50)
    assert set(own.split()) <= set(second.split())


def test_template_lines(spark):
    rows = [(i, f"{' '.join(prose(i, 12))}\nPosted by user{i} on page {i} of the blog") for i in range(12)]
    out = line_templates.drop_template_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r.n_dropped for r in out] == [0] + [1] * 11  # the template's first line stays
    assert out[0].text == rows[0][1] and out[5].text == rows[5][1].split("\n")[0]
    few = line_templates.drop_template_lines(spark.createDataFrame(rows[:9], SCHEMA))
    assert few.agg(F.sum("n_dropped")).first()[0] == 0


def test_templates_with_frequent_field_values(spark):
    """Made up: 144 lines with two fields of 12 values each, so that each value is frequent and no pair is."""
    rows = [(12 * i + j, f"Report filed for the c{'abcdefghijkl'[i]} office by n{'abcdefghijkl'[j]} on Monday")
            for i in range(12) for j in range(12)]
    out = line_templates.drop_template_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r.n_dropped for r in out] == [0] + [1] * 143


def test_templates_that_begin_with_a_field(spark):
    """Made up: 300 lines that begin with one of 64 names, or with a first and a last name."""
    first, last = ([f"{a}{b}" for a in "abcdefgh" for b in x] for x in ("ijklmnop", "qrstuvwx"))
    rng = random.Random(4)
    for name in (lambda: rng.choice(first), lambda: f"{rng.choice(first)} {rng.choice(last)}"):
        rows = [(i, f"{name()} wrote this article for the weekly city newsletter today") for i in range(300)]
        out = line_templates.drop_template_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
        assert [r.n_dropped for r in out] == [0] + [1] * 299


def test_texts_of_many_template_lines(spark):
    """Made up: a text of 80,000 copies of a template line, one line of its own among them."""
    line = "Posted by the editors of this blog"
    rows = [(i, line) for i in range(10)] + [(10, "\n".join([line] * 40_000 + ["my own words"] + [line] * 40_000))]
    out = line_templates.drop_template_lines(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 10").first()
    assert (out.text, out.n_lines, out.n_dropped) == ("my own words", 80_001, 80_000)


def test_short_lines_are_templates_if_constant(spark):
    rows = [(i, f"{' '.join(prose(i, 12))}\n\nAll rights reserved.\nPage {i}\n{i}") for i in range(12)]
    out = line_templates.drop_template_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert out[0].text == rows[0][1]
    assert all(r.text == rows[r.doc_id][1].replace("All rights reserved.\n", "") for r in out[1:])


@pytest.mark.parametrize("seed", range(3))
def test_repeated_strings_equal_brute_force(spark, monkeypatch, seed):
    rng = random.Random(seed)
    if seed:
        monkeypatch.setattr(substrings, "PACKED_BYTES", 300)
        monkeypatch.setattr(substrings, "SORTED_STRETCHES", 40)
    shared = ["".join(rng.choice("abé ") for _ in range(90)) for _ in range(4)] + ["ab" * 60, "\0" * 70]
    rows = [(i, "".join(rng.choice([rng.choice(shared), rng.choice(shared)[10:70], str(rng.random())]) for _ in range(6)))
            for i in range(25)]
    seen, want = set(), {}
    for i, text in rows:
        data = text.encode()
        strings = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {p + k for p, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        want[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), bytes(b for p, b in enumerate(data) if p not in gone))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r[0]: tuple(r[1:4]) + (bytes(r[4]),) for r in substrings.drop_repeated_strings(docs).collect()} == want


def test_benchmark_items(spark):
    items = [(i, " ".join(prose(100 + i, 30)) + ". " + " ".join(prose(200 + i, 8)) + ".") for i in range(40)]
    rows = [(i, " ".join(prose(i, 400))) for i in range(20)]
    rows[3] = (3, rows[3][1] + " (" + items[7][1].upper() + ") " + rows[4][1])
    rows[5] = (5, items[0][1].split(". ")[0])  # a question without its answer
    docs, bench = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items + [(None, "x"), (99, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, bench).collect()] == [(3, 7)]
    assert decontamination.drop_contaminated(docs, bench).count() == 19
    assert decontamination.find_contamination(docs, bench.limit(0)).count() == 0


def test_benchmark_items_with_a_changed_word():
    """Made up: items with one word replaced in the question, in a long answer and in a short one."""
    items = [(i, " ".join(prose(100 + i, 20)) + ". " + " ".join(prose(200 + i, 8 if i < 3 else 3)) + ".") for i in range(5)]
    index, around = decontamination.BenchmarkIndex(items), " ".join(prose(1, 100))

    def found(item, place):
        words = items[item][1].split()
        words[place] = "changed"
        return [hit[1] for hit in index.search([f"{around} {' '.join(words)} {around}"], 0.5, 0.8)]

    assert found(0, 10) == [0] and found(1, 24) == [1] and found(3, 21) == [3]
    assert index.search([f"{around} {items[4][1].split('. ')[0]} {around}"], 0.5, 0.8) == []


def test_short_benchmark_items_are_listed_not_searched(spark):
    """Made up: items of one to five words, in texts that hold them all."""
    items = [(1, "yes"), (2, "Is it? Yes."), (3, "one two three four five"), (4, None), (5, "é è ê ë")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, "Yes, is it? Yes. é è ê ë" + " one two three four five" * (i == 1)) for i in range(3)], SCHEMA)
    assert [(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, bench).collect()] == [(1, 3)]
    assert decontamination.drop_contaminated(docs, bench).count() == 2
    assert {r.item_id for r in decontamination.unsearched_items(bench).collect()} == {1, 2, 4, 5}


def test_scores_do_not_depend_on_the_parts_of_a_benchmark(spark, monkeypatch):
    items = [(i, " ".join(prose(100 + i, 15 + i)) + ". the answer " + " ".join(prose(200 + i, 8)) + ".") for i in range(20)]
    docs = spark.createDataFrame([(i, text.replace("answer", "reply")) for i, text in items], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    scores = lambda: {(r.doc_id, r.item_id): round(r.score, 5) for r in decontamination.find_contamination(docs, bench).collect()}
    whole = scores()
    monkeypatch.setattr(decontamination, "SHARD_ITEMS", 5)
    assert len(whole) == 20 and scores() == whole


def test_repeated_ids_with_other_texts_stay(spark):
    texts = [" ".join(prose(i, 40)) for i in range(3)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (2, texts[1]), (2, texts[2])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in kept.collect()) == sorted({rows[0], rows[2], rows[4]})


def test_texts_of_unicode_white_space_have_a_row(spark):
    rows = [(1, "\u00a0"), (2, "\u2003\u3000 \x1c"), (3, "some words"), (4, "some\u00a0words")]
    groups = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.group_id, r.n_links) for r in groups) == [(1, 1, 0), (2, 2, 0), (3, 3, 1), (4, 3, 1)]


def test_odd_and_empty_tables(spark, odd_documents):
    bench = spark.createDataFrame([(1, "a b c d e f g. h i j k l m")], "item_id long, text string")
    for docs in (odd_documents, odd_documents.limit(0)):
        n = docs.count()
        groups = near_duplicates.near_duplicates(docs).collect()
        assert len(groups) == n
        assert substrings.drop_repeated_strings(docs).count() == n
        lines = line_templates.drop_template_lines(docs)
        assert lines.count() == n and set(docs.columns) <= set(lines.columns)
        assert decontamination.find_contamination(docs, bench).count() == 0
        repeated = paragraphs.repeated_paragraphs(docs)
        assert paragraphs.drop_paragraphs(docs, repeated).count() == n
        kept = near_duplicates.drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        if n:
            assert [r.text for r in kept.where("doc_id = 2").collect()] == ["another text"]
            assert kept.where("doc_id is null").count() == 2
