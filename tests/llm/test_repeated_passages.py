import random
import re

from starcut.llm import repeated_passages
from starcut.llm.repeated_passages import remove_repeated_passages
from starcut.llm.suffix_automaton import SuffixAutomaton


def plain_removal(rows, width):
    """Look every window up in a table of all windows."""
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for doc_id, words in texts:
        for k in range(len(words) - width + 1 if doc_id is not None else 0):
            window = tuple(words[k:k + width])
            first[window] = min(first.get(window, doc_id), doc_id)
    out = []
    for doc_id, words in texts:
        gone = set()
        for k in range(len(words) - width + 1 if doc_id is not None else 0):
            if first[tuple(words[k:k + width])] < doc_id:
                gone.update(range(k, k + width))
        out.append((doc_id, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(out, key=str)


def run(spark, rows, width=13):
    docs = spark.createDataFrame([(i, text, k, "x") for k, (i, text) in enumerate(rows)], "doc_id long, text string, n_words int, found string")
    return sorted(map(tuple, remove_repeated_passages(docs, width).collect()), key=str)


def drawn_documents(n, seed=3):
    """Texts from few words, with passages of all lengths that several of them share."""
    draw = random.Random(seed)
    words = lambda count: " ".join(draw.choices("a b c dd é Ω zz".split(), k=count))
    shared = [words(draw.randint(3, 40)) for _ in range(12)]
    return [(draw.randrange(10 * n) if draw.random() < 0.95 else None,
             draw.choice(["\n", "  ", "\t"]).join(draw.choice(shared) if draw.random() < 0.6 else words(draw.randint(1, 25)) for _ in range(draw.randint(0, 8))))
            for _ in range(n)]


def test_drawn_documents(spark):
    rows = drawn_documents(150)
    assert run(spark, rows) == plain_removal(rows, 13)
    assert run(spark, rows, 4) == plain_removal(rows, 4)


def test_very_frequent_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT", 3)
    rows = drawn_documents(150, seed=4)
    assert run(spark, rows) == plain_removal(rows, 13)


def test_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(13))
    rows = [(5, line), (5, line), (5, "other " + line + " end"), (None, line), (2, None), (3, ""), (4, " \n\t "), (9, line.upper()), (8, line + "   end"),
            (7, line[:-1]), ((1 << 60) + 1, "b " * 5000 + line), ((1 << 60) + 2, "b " * 5000), (10, "c " * 30)]
    found = run(spark, rows)
    assert found == plain_removal(rows, 13)
    assert (5, "other " + line + " end", 15, 0) in found and ((1 << 60) + 2, "", 5000, 5000) in found


def test_no_documents(spark):
    assert run(spark, []) == []
    assert run(spark, [(1, None)]) == [(1, "", 0, 0)]


def test_automaton_finds_the_longest_runs():
    draw = random.Random(1)
    for _ in range(200):
        texts = [draw.choices("abc", k=draw.randint(0, 12)) for _ in range(draw.randint(1, 5))]
        automaton = SuffixAutomaton()
        for text in texts:
            automaton.add(text)
        words = draw.choices("abcd", k=15)
        held = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i, len(t) + 1)} | {()}
        assert automaton.matches(words) == [max(n for n in range(end + 1) if tuple(words[end - n:end]) in held) for end in range(1, 16)]
