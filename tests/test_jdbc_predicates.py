"""Partition predicates for parallel JDBC reads on a text key: disjoint and exhaustive."""

from collections import Counter

import duckdb
import pytest

from starcut.sources.jdbc import text_range_predicates


@pytest.mark.parametrize("collation", ["", "COLLATE NOCASE", "COLLATE NOACCENT", "COLLATE NOCASE.NOACCENT"])
@pytest.mark.parametrize("boundaries", [["1", "2", "5", "9", "M"], ["Z", "a", "m", "É", "e"], ["B", "a", "a", "_"], []])
def test_predicates_cover_every_value_once(collation, boundaries):
    values = [None, "", "0", "1", "10", "2", "5", "9", "99", "A", "a", "B", "b", "e", "É", "é", "M", "m", "Z", "z", "~", "_", "M00001", "it's"]
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t (record_id VARCHAR {collation})")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    hits = [r[0] for p in text_range_predicates("record_id", boundaries) for r in con.sql(f"SELECT record_id FROM t WHERE {p}").fetchall()]
    assert Counter(hits) == Counter(values)


def test_quotes_in_boundaries_are_escaped():
    preds = text_range_predicates("k", ["it's"])
    assert preds[0] == "k < 'it''s'"
