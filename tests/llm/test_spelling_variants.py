import random
import re
from collections import Counter

import pytest

from starcut.llm import spelling_variants
from starcut.llm.spelling_variants import group_spelling_variants, near_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) <= 1 and any(a[:k] + a[k + len(a) - len(b) + 1:] == b[:k] + b[k + 1:] for k in range(len(b)))


def plain_variants(texts, min_count=5):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)] += 1
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= 6}
    form, near = {}, {w: [v for v in counts if one_edit(v, w)] for w in counts}
    for word in counts:
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def run(spark, texts):
    return {tuple(r) for r in group_spelling_variants(spark.createDataFrame([(t, i % 3) for i, t in enumerate(texts)], "text string, n int")).collect()}


def test_words_of_all_lengths_and_scripts(spark):
    texts = ["Rabbit " * 130 + "rabit rabitt " * 5 + "rabbits " * 26 + "ràbbit rabbit× " * 5, None, "", "ÉCOLES " * 30 + "Écoles1écoles-École " * 5,
             "aaaaaa " * 5 + "aaaaaaa " * 25 + "aaaaaaaa " * 125 + "aaaaaaaaa " * 625, "b" * 5000 + " ", *["x" * 3000 + " " + "x" * 3001] * 6,
             "ties of tiesaa tiesab tiesac " * 5 + "tiesad tiesae " * 25, "\U0001f600rabbits\U0001f600 short Word's"]
    found = run(spark, texts)
    assert found == plain_variants(texts)
    assert ("aaaaaa", "aaaaaaa", "aaaaaaaaa", 5, 1, 25) in found


@pytest.mark.parametrize("letters", [1 << 13, 70])
def test_many_words_with_a_common_half(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling_variants, "BLOCK_LETTERS", letters)
    draw = random.Random(7)
    texts = [" ".join("prefix"[:draw.choice([3, 6])] + "".join(draw.choices("ab", k=draw.randint(2, 5))) + draw.choice(["", "tail"]) for _ in range(200)) for _ in range(40)]
    assert run(spark, texts) == plain_variants(texts)


def test_no_words(spark):
    assert run(spark, []) == run(spark, [None, "", "short words"]) == set()


def test_each_pair_counts_once(spark):
    words = ["abcdef", "abcdeg", "abcxef", "abcdefg", "zabcdef", "zzzzzz"]
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).groupBy("word").sum("n_near").collect()
    assert dict(found) == {w: n for w in words if (n := sum(one_edit(w, v) for v in words))}
