"""Main text of pages, interactions of filters and repair of conversations."""

import hashlib
import heapq
import random
import re
from itertools import permutations

import pytest

from chorus.llm import conversations, filter_audit, main_text
from chorus.llm.page_layouts import MARK, layout
from chorus.llm.page_nodes import PageNodes, node_features

PAGES = {  # made up for the test: markup, and the text that should stay
    "classes": ('<div id="header"><h1>Site</h1><p>Tagline of the site</p></div><div class="menu"><a>Home</a> <a>About</a></div>'
                '<div id="content"><h2>Real  title</h2><p>First paragraph with quite some words to read &amp; more.<p>Second,'
                ' with <a>a\nlink</a> in it.</p><div class="ad"><p>Buy our things now, they are cheap and really great!</p>'
                '</div></div><div class="comments"><p>I liked this article a lot, thank you for writing it.</p></div>',
                "Real title\nFirst paragraph with quite some words to read & more.\nSecond, with a link in it."),
    "tags": ('<html><head><title>x</title><body><nav><ul><li>Home</ul></nav><article><h1>Heading of it</h1><script>"</p>"</script>'
             '<p>The text of the article &lt;here&gt; has a few words.</p><aside>Read also <a>this</a></aside></article>'
             '<footer>Imprint</footer>', "Heading of it\nThe text of the article <here> has a few words."),
    "nothing": ("<nav><a>Home</a></nav><footer>Imprint</footer>", ""), "empty": ("", ""), "null": (None, "")}


@pytest.fixture(scope="module")
def trees(spark):
    return main_text.train_extractor(spark)


def test_main_text_of_pages(spark, trees):
    rows = [(name, html, "clash") for name, (html, _) in PAGES.items()] * 2
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page string, html string, text string"), trees).collect()
    assert sorted((r.page, r.text) for r in got) == sorted([(name, text) for name, (_, text) in PAGES.items()] * 2)
    assert all(r.n_chars == len(r.text) for r in got)
    empty = spark.createDataFrame([], "page string, html string")
    assert main_text.extract_main_text(empty, trees).count() == 0


def test_main_text_of_unseen_layouts(trees):
    right = held = found = 0
    for seed in range(10**6, 10**6 + 200):
        page = PageNodes(layout(seed))
        kept = main_text.kept_nodes(page.parents, trees.log_odds(node_features(page)))
        for text, stays in zip(page.texts, kept):
            main = bool(text) and MARK in text
            right += len(text) if text and stays and main else 0
            held += len(text) if main else 0
            found += len(text) if text and stays else 0
    assert right > 0.97 * held and right > 0.97 * found


def test_kept_nodes_are_the_best_closed_set():
    rng = random.Random(3)
    for _ in range(50):
        parents = [-1] + [rng.randrange(i) for i in range(1, 9)]
        odds = main_text.np.array([rng.uniform(-2, 2) for _ in parents])

        def worth(chosen):
            return sum(odds[i] for i in range(1, 9) if chosen >> i & 1)

        closed = [s | 1 for s in range(0, 512, 2) if all(not s >> i & 1 or (s | 1) >> parents[i] & 1 for i in range(1, 9))]
        kept = main_text.kept_nodes(parents, odds)
        assert sum(k << i for i, k in enumerate(kept)) == max(closed, key=worth)


@pytest.mark.parametrize("part", ["<", "<div>", "<!--", "&", "<a ", "</", '<a href="', "<script>", "<![CDATA[", "x </b>"])
def test_broken_markup_is_read_in_one_pass(part):
    assert len(node_features(PageNodes(part * 20_000))) >= 1


def audit(rows, labels):
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    first, facts, out = {}, [], {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), text in first and (i is None or i > first[text]))
        facts.append((source or "", {c for c, f in zip("ABCDE", fails) if f}, i in good, i in toxic))
    for part in {f[0] for f in facts}:
        own, shares = [f for f in facts if f[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [f for f in left if name in f[1]], [f for f in left if name not in f[1]]
                shares[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f[1] for f in own) - len(gone), sum(f[1] == {name} for f in own),
                    sum(f[2] for f in gone), sum(f[3] for f in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_filter_orders_equal_running_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "A B", "x|y", "word " * 200_000] + [
        " ".join(rng.choice("ab cd ef gh UP ij kl mn op qr #".split()) + str(rng.randrange(rng.choice((9, 90)))) for _ in range(n))
        for n in (49, 50, 51, 80, 120)]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", "", None])) for i in range(150)]
    rows += rows[:10] + [(None, "A B", "a"), (None, "x|y", "b"), (7, "other", "b")]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 140, 2)] + [(None, 1, 1)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, source string, part string, mask int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.filter_orders(filter_audit.failure_cells(docs, marks)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == audit(rows, labels)
    assert filter_audit.filter_orders(filter_audit.failure_cells(docs.limit(0), marks)).count() == 0


def cheapest(turns):
    """Cost, edits and result of the best repair, by trying all ways in order of cost and letters."""
    due = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        if (at, last) in done:
            continue
        done.add((at, last))
        new = due[last]
        heapq.heappush(queue, (cost + 5, edits + "I", at, new[0], (*out, (new, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                stay = cost + 5 * (fault == "truncated")
                heapq.heappush(queue, (stay + 1, edits + "R", at + 1, new[0], (*out, (new, text))))
                if role[:1] == new[0] or (role[:1] == "s" and last == ""):
                    heapq.heappush(queue, (stay, edits + "K", at + 1, role[:1], (*out, (role, text))))


def repaired(rows):
    seen, turns = set(), []
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {r[1] for r in rows if r[0]}
    cost, edits, out = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()), list(out)


def test_repairs_are_the_cheapest(spark):
    rng, talks = random.Random(11), {}  # made-up turns with every kind of fault
    for i in range(300):
        talks[i] = [(rng.choice((None, *range(9))), rng.choice(("user", "assistant", "user", "assistant", "system", "", None, "tool")),
                     rng.choice(("Yes.", "No!", "So what? ", "cut off", "", " \n", None, f"Number {rng.random()}.", "long é" * 50)))
                    for _ in range(rng.randrange(9))]
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hello!")]
    talks[999] = [(t, "user", f"Turn {t}.") for t in range(3000)]
    turns = spark.createDataFrame([(i, *r, "clash") for i, rows in talks.items() for r in rows],
                                  "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in talks] * 2, "conv_id long")
    want = {i: repaired(rows) for i, rows in talks.items()}
    assert {r[0]: tuple(r)[1:] for r in conversations.audit_conversations(turns, ids).collect()} == {i: w for i, (w, _) in want.items()}
    found = {}
    for r in conversations.repair_conversations(turns).orderBy("conv_id", "turn").collect():
        assert r.turn == len(found.setdefault(r.conv_id, []))
        found[r.conv_id].append((r.role, r.text))
    assert found == {i: out for i, (_, out) in want.items() if out}
    assert conversations.audit_conversations(turns.limit(0)).count() == 0
