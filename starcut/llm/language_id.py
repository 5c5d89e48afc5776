"""Language of texts, by weighing all evidence that comes with them.

The text itself speaks through the frequencies of its three-byte sequences.  Its
markup may declare a language, its address has a suffix and a host, and other
texts of that host tend to be in the same languages.  The probabilities of all
these are multiplied (naive Bayes).  What hosts, suffixes and declarations say about
a language is counted over the whole table; a host with few texts leans on its
domain, and that on the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starcut.llm.arrow_text import byte_trigrams, find_words, map_texts, sums_by_text, text_blocks, text_bytes
from starcut.llm.row_filter import ROW_KEY, rows_with_ids, with_row_keys
from starcut.llm.sampling import sample_position
from starcut.operators.joins import join_hot_keys_apart
from starcut.session import materialize, materialize_counted

#: Labelled texts that the language profiles are fitted on (about), and how many of them each
#: language has at least (about, or all of its texts), however rare it is.
SAMPLE_ROWS, LANGUAGE_ROWS = 2000, 100
BUCKET_BITS = 14
#: A language needs so many labelled texts to be known.
LEAST_TEXTS = 3
#: Neighbouring sequences share two bytes, so three of them count as one observation.
OVERLAP = 3.0
#: Weight of the level above, in texts, when host and domain counts are smoothed.
SMOOTHING = 5.0
#: Texts whose best language is less probable are rejected.
LEAST_PROBABILITY = 0.5


@dataclass
class LanguageModel:
    """Log probabilities of three-byte sequences by language.  The last column is
    for texts in no known language: there all sequences are equally frequent."""

    languages: list[str]
    logs: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The log probability of each text in each language; 0 without words."""
        data, offsets = _lowered(texts)
        grams = byte_trigrams(data, offsets, BUCKET_BITS)
        words = np.diff(np.searchsorted(find_words(data)[0], offsets))
        sums = np.column_stack([sums_by_text(self.logs[:, k][grams], offsets) for k in range(self.logs.shape[1])])
        return sums * (words > 0)[:, None] / OVERLAP


def _lowered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data), offsets


def fit_language_model(texts: list[str], languages: list[str]) -> LanguageModel:
    known = sorted(x for x in set(languages) if languages.count(x) >= LEAST_TEXTS)
    counts = np.full((1 << BUCKET_BITS, len(known) + 1), 0.5)
    for k, language in enumerate(known):
        own = pa.array([t for t, x in zip(texts, languages, strict=True) if x == language], pa.large_string())
        counts[:, k] += np.bincount(byte_trigrams(*_lowered(own), BUCKET_BITS), minlength=1 << BUCKET_BITS)
    counts[:, -1] = 1
    return LanguageModel(known, np.log(counts / counts.sum(axis=0)))


def train_language_model(labelled: DataFrame, id_column: str, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit profiles of all languages that have enough rows with ``text`` and ``lang``.

    Languages are counted over the whole table.  About ``rows`` rows are sampled from it, and
    more from rare languages, so that a language is known in a large table if it is in a small one.
    """
    texts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(id_column, "text", F.lower("lang").alias("lang"))
    counts = texts.groupBy("lang").count().where(F.col("count") >= LEAST_TEXTS).collect()
    if not counts:
        return fit_language_model([], [])
    total = sum(r["count"] for r in counts)
    shares = F.create_map(*(F.lit(x) for r in counts for x in (r.lang, max(rows / total, LANGUAGE_ROWS / r["count"]))))
    sample = texts.where(sample_position(F.coalesce(id_column, F.xxhash64("text"))) < F.try_element_at(shares, F.col("lang"))).select("text", "lang").collect()
    return fit_language_model([r.text for r in sample], [r.lang for r in sample])


def identify_languages(records: DataFrame, model: LanguageModel, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """The most probable language of each record.

    ``records`` has ``text``, ``declared`` (language code), ``host`` and any id
    columns; these come back with ``language``, ``probability`` and ``kept``, which replace columns of these names.

    A text is rejected (``kept`` is false) if it has no words, if no known language
    explains it, or if its best one is too uncertain; without words ``language`` is null.
    Null declarations and hosts count as a value of their own.  Repeated rows are
    treated alike.  An empty table gives no rows.
    """
    ids = [c for c in records.columns if c not in ("text", "declared", "host", "language", "probability", "kept")]
    rows = records.select(F.struct(*ids).alias("ids"), F.coalesce(F.lower(F.substring_index("declared", "-", 1)), F.lit("")).alias("declared"),
                          F.coalesce(F.lower("host"), F.lit("")).alias("host"), "text")
    names = [c for c in rows.columns if c != "text"]
    lists = ArrayType(DoubleType())

    def run(batches):
        for batch, texts in text_blocks(batches):
            scores = model.scores(texts)
            share = np.exp(scores - scores.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(names))), _lists(scores), _lists(share)], names=[*names, "scores", "share"])

    evidence = materialize(map_texts(rows, run, rows.drop("text").schema.add("scores", lists).add("share", lists)), "language_evidence")
    classes = range(len(model.languages) + 1)
    (hosts, n_hosts), (declared, n_declared) = (
        materialize_counted(found(evidence, classes), "language_priors") for found in (_host_evidence, _declaration_evidence))
    fused = [F.col("scores")[k] + F.col("host_log")[k] + F.col("declared_log")[k] for k in classes]
    # One host may have most of the texts.
    posterior = join_hot_keys_apart(evidence, hosts, "host", "host", dim_rows=n_hosts)
    posterior = join_hot_keys_apart(posterior, declared, "declared", "declared", dim_rows=n_declared).withColumn("fused", F.array(*fused))
    best = F.array_max("fused")
    total = sum((F.exp(F.col("fused")[k] - best) for k in classes), F.lit(0.0))
    code = F.array(*(F.lit(x) for x in [*model.languages, "und"]))[(F.array_position("fused", best) - 1).cast("int")]
    worded = F.col("scores")[0] != 0
    return posterior.select("ids.*", F.when(worded, code).alias("language"), F.when(worded, 1 / total).otherwise(0.0).alias("probability")).withColumn(
        "kept", F.coalesce((F.col("language") != "und") & (F.col("probability") >= least_probability), F.lit(False)))


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _sums(column: str, classes: range) -> Column:
    return F.array(*(F.sum(F.col(column)[k]) for k in classes))


def _host_evidence(evidence: DataFrame, classes: range) -> DataFrame:
    """Log probability of each language on a host, plus that of the host's suffix
    in each language, from what the texts say."""
    dotted = F.instr("host", ".") > 0
    hosts = evidence.groupBy("host").agg(_sums("share", classes).alias("counts")).withColumns({
        "domain": F.substring_index("host", ".", -2), "suffix": F.when(dotted, F.substring_index("host", ".", -1)).otherwise("")})
    domains = hosts.groupBy("domain").agg(_sums("counts", classes).alias("domain_counts"))
    suffixes = hosts.groupBy("suffix").agg(_sums("counts", classes).alias("suffix_counts"))
    n_suffixes = suffixes.count()
    totals = _totals(evidence, classes)

    def log_probability(k: int) -> Column:
        overall = (totals[k] + 1) / (sum(totals) + len(totals))
        domain = (F.col("domain_counts")[k] + SMOOTHING * overall) / (_size("domain_counts", classes) + SMOOTHING)
        host = (F.col("counts")[k] + SMOOTHING * domain) / (_size("counts", classes) + SMOOTHING)
        return F.log(host) + F.log((F.col("suffix_counts")[k] + 1) / (totals[k] + n_suffixes))

    return hosts.join(domains, "domain").join(suffixes, "suffix").select("host", F.array(*map(log_probability, classes)).alias("host_log"))


def _declaration_evidence(evidence: DataFrame, classes: range) -> DataFrame:
    """Log probability that a text in each language carries a declaration."""
    declared = evidence.groupBy("declared").agg(_sums("share", classes).alias("counts"))
    n, totals = declared.count(), _totals(evidence, classes)
    return declared.select("declared", F.array(*(F.log((F.col("counts")[k] + 1) / (totals[k] + n)) for k in classes)).alias("declared_log"))


def _totals(evidence: DataFrame, classes: range) -> list[float]:
    return evidence.agg(_sums("share", classes)).first()[0] if not evidence.isEmpty() else [0.0 for _ in classes]


def _size(counts: str, classes: range) -> Column:
    return sum((F.col(counts)[k] for k in classes), F.lit(0.0))


def document_records(documents: DataFrame) -> DataFrame:
    """Documents as records: ``lang`` is declared, ``source`` is the host."""
    return documents.select("doc_id", F.col("lang").alias("declared"), F.col("source").alias("host"), "text")


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages as records: visible text, language of the html tag, host of the address."""
    markup = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"
    return pages.select("page_id", F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
                        F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1).alias("host"),
                        F.regexp_replace("html", markup, " ").alias("text"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every web page."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    records = document_records(documents).unionByName(
        page_records(spark.read.parquet(f"{folder}/pages.parquet")), allowMissingColumns=True)
    return identify_languages(records, train_language_model(documents, "doc_id"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are in a known language, with or without an id."""
    keyed = with_row_keys(docs)
    found = identify_languages(document_records(keyed.withColumn("doc_id", F.col(ROW_KEY))), train_language_model(docs, "doc_id"))
    return rows_with_ids(keyed, found.where("NOT kept").select("doc_id"), keep=False, column=ROW_KEY).drop(ROW_KEY)
