"""Near copies, tokens, packing, neighbours, archives and the pipeline against plain versions."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starcut.llm import bpe, components, jaccard_join, neighbours, packing, web_archive

WORD = re.compile("[^ \t-\r]+")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_groups(texts, width, percent):
    """Sizes and components by comparing all pairs."""
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    for a, b in itertools.combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(spark, width, percent):
    # Chains of ever more edited copies, among them short, empty and equal texts.
    rng = random.Random(width)
    texts, vocabulary = [None, "", " ", "a", "A", "b c"], [f"w{k}" for k in range(300)]
    for size in (4, 6, 9, 12, 20, 33, 60, 150, 400):
        words = rng.choices(vocabulary, k=size)
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1 + size // 25)):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words = words[1:] + rng.choices(vocabulary, k=1)
    numbered = {i * 7 % 1009: t for i, t in enumerate(texts)}
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in numbered.items()], "doc_id long, text string, node int, keys string")
    rows = jaccard_join.link_documents(documents, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(numbered, width, percent)
    assert jaccard_join.link_documents(documents.limit(0)).count() == 0


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(4)
    for percent, size in itertools.product((80, 90), (1, 5, 7, 10, 19, 40, 100, 700)):
        for _ in range(40):
            base = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            differ = (100 - percent) * 2 * size // (100 + percent)
            gone = int(rng.integers(0, differ // 2 + 1))
            other = np.unique(np.concatenate([base[gone:], rng.integers(0, 2**63, differ // 2).astype(np.uint64)]))
            common = len(np.intersect1d(base, other))
            if 100 * common >= percent * (len(base) + len(other) - common):
                assert np.intersect1d(jaccard_join.index_keys(base, percent), jaccard_join.index_keys(other, percent)).size


def test_components_of_chains_and_stars(spark):
    links = [(k + 1, k) for k in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(5, 5), (50, 51), (51, 50)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 30)} | {50: 50, 51: 50}


def test_tokens_equal_the_library(spark, tokenizer_file):
    library, codec = Tokenizer.from_file(tokenizer_file), bpe.BytePairCodec.from_file(tokenizer_file)
    rng = random.Random(3)
    texts = ["", " ", "a\x00b", "don't WE'LL", "x<|endoftext|> y<|endoftext|>", "a" * 3000, "ab" * 999 + " " * 500 + "é" * 200, "日本語 \x1c\x85  🤖"]
    texts += ["".join(rng.choices("ab \n'stLé9½_-.\t　🤖<|>", k=rng.randrange(150))) for _ in range(200)]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in codec.encode(texts)] == expected
    assert [codec.decode(np.array(x)) for x in expected] == [library.decode(x, skip_special_tokens=False) for x in expected]
    documents = spark.createDataFrame([(None, None), *enumerate(texts)], "doc_id long, text string")
    encoded = bpe.encode_documents(documents, codec)
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == dict(enumerate(expected)) | {None: []}
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, codec).collect()} == dict(enumerate(texts)) | {None: ""}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(documents, codec).collect()}
    assert digests[3].ids_sha256 == hashlib.sha256(",".join(map(str, expected[3])).encode()).hexdigest()
    assert digests[7].decoded_sha256 == hashlib.sha256(texts[7].encode()).hexdigest()


def test_packing_keeps_every_token_once(spark, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(8)
    texts = [None, "", " " * 1_500_000] + [" ".join(rng.choices(["one", "two", "three", "seventeen"], k=int(rng.paretovariate(0.7)) % 9000)) for _ in range(150)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = packing.pack_documents(documents, tokenizer_file).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
    used = padded = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
        total = sum(r.length for r in own)
        assert total <= packing.CAPACITY
        used, padded = used + total, padded + (total if total & (total - 1) == 0 else packing.CAPACITY)
    assert padded < 1.01 * used


def test_neighbours_with_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16))
    vectors[100:1100] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3010, [0.0] * 16), (3020, [float("nan")] * 16), (3030, [None] * 16), (3040, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    results = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        results.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert sorted(results) == [*range(0, 3000, 10)]
    hits = 0
    for query, own in results.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        assert own == sorted(own) and len(own) == 10
        hits += len({v for _, v in own} & set(best.tolist()))
    assert hits > 0.9 * 10 * len(results)
    few = spark.createDataFrame(rows[:4] + rows[3000:], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(few, F.col("vec_id") == 0).count() == 3
    assert neighbours.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_archive_files_are_bounded_by_bytes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "RECORDS_PER_FILE", ((100, 50), (10_000, 3), (1 << 31, 1)))
    sizes = [0, 99, 100, 101] * 10 + [9000] * 7 + [10_001, 30_000]
    table = spark.createDataFrame([(i, f"http://a.org/{i}", "x" * n) for i, n in enumerate(sizes)], "page_id long, url string, html string").coalesce(1)
    rows = web_archive.archive_pages(spark, table.withColumn("captured_at", F.timestamp_seconds("page_id")), f"{scratch_dir}/archives").collect()
    assert {r.page_id: r.payload_bytes for r in rows} == dict(enumerate(sizes)) and len(rows) == len(sizes)
    assert web_archive.archive_pages(spark, table.limit(0).withColumn("captured_at", F.timestamp_seconds("page_id")), f"{scratch_dir}/none").count() == 0
    files = Counter(r.archive for r in rows)
    assert all(files[r.archive] <= (50 if r.payload_bytes <= 100 else 3 if r.payload_bytes <= 10_000 else 1) for r in rows)


def test_capture_times_are_utc_in_every_time_zone(spark):
    # The second time is in the hour that New York skips in spring, if read as local time.
    times = spark.createDataFrame([(0,), (1_772_937_000,), (None,), (-1,)], "s long").withColumn("t", F.timestamp_seconds("s"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = [r[0] for r in times.select(web_archive.utc_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["1970-01-01T00:00:00Z", "2026-03-08T02:30:00Z", None, "1969-12-31T23:59:59Z"]


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>ä\r\n\r\nWARC/1.1\r\n\r\n</p>" * 60
    pages = [(1, "http://b.example.org/x", long), (2, "http://a.example.org/", long), (3, None, None), (4, "http://a.example.org/", "short"), (5, "http://a.example.org/?\n", "short"), (6, "x", "")]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, digest int").withColumn("captured_at", F.timestamp_seconds("page_id"))
    rows = web_archive.archive_pages(spark, table, f"{scratch_dir}/archives").collect()
    assert [(r.url_key, r.page_id) for r in rows] == sorted((r.url_key, r.page_id) for r in rows)
    found = {r.page_id: r for r in rows}
    assert {i: (found[i].record_type, found[i].refers_to) for i in found} == {1: ("revisit", 2)} | {i: ("response", None) for i in range(2, 7)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_loser_tree_merges_any_runs():
    rng = random.Random(5)
    for count in range(9):
        runs = [sorted(((rng.choice("abc"), "", rng.randrange(50), None, "", None, 0, "", "", k, 0) for k in range(rng.randrange(8))), key=web_archive._order) for _ in range(count)]
        merged = [*web_archive.LoserTree(runs)]
        assert merged == sorted(itertools.chain(*runs), key=web_archive._order)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == first.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}
