import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from starcut.llm.filter_audit import FILTERS, audit_filters

DOCUMENTS = "doc_id long, text string, source string, label string"
LABELS = "doc_id long, quality int, toxic int"
LONG = " ".join(f"word{i}" for i in range(60))
LAST = 1 << 63


def plain_audit(documents, labels):
    """Each document through each order of the filters, one by one."""
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    documents = sorted(((LAST if i is None else i), source or "", text or "", i) for i, text, source, _ in documents)
    out, seen = defaultdict(lambda: [0] * 7), set()
    for _, part, text, doc_id in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        for order in permutations(FILTERS):
            gone = False
            for step, name in enumerate(order, 1):
                row, hit = out[part, "".join(order), step], fails[name]
                for k, counts in enumerate((not gone and not hit, hit and not gone, hit and gone, hit and sum(fails.values()) == 1,
                                            hit and not gone and doc_id in good, hit and not gone and doc_id in toxic)):
                    row[k] += counts
                gone |= hit
    totals = Counter()
    for (part, order, step), row in out.items():
        totals[part, order[step - 1]] += row[1]
    return {(part, order, step, *row[:6], totals[part, order[step - 1]]) for (part, order, step), row in out.items()}


@pytest.fixture()
def audit(spark, scratch_dir):
    def run(files, labels, groups=3):
        for name, rows in files.items():
            spark.createDataFrame(rows, DOCUMENTS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/documents/{name}")
        stream = spark.readStream.schema(DOCUMENTS).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/documents/*")
        return {tuple(r) for r in audit_filters(stream, spark.createDataFrame(labels, LABELS), f"{scratch_dir}/audit", groups).collect()}

    return run


FIRST = [(5, LONG, "news", "x"), (9, LONG, "web", "x"), (7, "short # text", None, None), (8, None, "web", None), (3, "", "news", None), (None, LONG, "web", None)]
SECOND = [(4, LONG, "web", "x"), (6, LONG, "news", "x"), (2, LONG.upper(), "news", "x"), (1, "a b " * 40, "news", "x"), (11, "short # text", "news", "x")]
THIRD = [(0, LONG, "forum", "x"), (10, "", "web", "x"), (12, "tab\tand\x0bother\x0cblanks" * 30, "web", "x")]
MARKS = [(0, 1, 0), (4, 1, 1), (5, 1, 0), (5, 0, 1), (2, 0, 1), (3, None, None), (99, 1, 1)]


def test_earlier_copies_take_back_what_later_ones_had_counted(audit):
    assert audit({"a": FIRST, "b": SECOND, "c": THIRD}, MARKS) == plain_audit(FIRST + SECOND + THIRD, MARKS)


def test_goes_on_after_a_stop(audit):
    assert audit({"a": FIRST}, MARKS) == plain_audit(FIRST, MARKS)
    assert audit({"b": SECOND}, MARKS) == plain_audit(FIRST + SECOND, MARKS)
    assert audit({"c": THIRD}, MARKS) == plain_audit(FIRST + SECOND + THIRD, MARKS)


def test_equal_rows_have_one_first(audit):
    assert audit({"a": FIRST, "b": FIRST}, []) == plain_audit(FIRST + FIRST, [])


def test_no_documents(audit):
    assert audit({"a": []}, MARKS) == set()


def test_large_ids_stay_exact(audit):
    rows = [((1 << 60) + i, LONG, f"s{i}", None) for i in (2, 1, 3)]
    assert audit({"a": rows}, []) == plain_audit(rows, [])
