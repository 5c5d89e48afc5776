"""Find and mask e-mail addresses, IP addresses, card numbers and phone numbers.

Fixed patterns find the usual forms.  A character tagger finds further spellings,
such as ``name (at) host.com`` or phone numbers without country code; it is trained on
texts of the corpus into which labelled examples are written.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.llm.arrow_text import map_texts, text_blocks
from starcut.llm.char_tagger import WINDOW, CharTagger, char_inputs, train_tagger
from starcut.llm.sampling import bounded_sample

KINDS = ("email", "ip", "card", "phone")
#: Texts that training examples are written into, at most (about), and number of examples.
SAMPLE_ROWS, EXAMPLES, EPOCHS = 500, 4000, 8

#: A span has at least one of these signs or the word "dot", so the tagger only reads windows that hold one.
ANCHORS = "0-9@(\\["
#: Windows start this far apart, and each answers for the spans centred in its middle.
STRIDE = WINDOW // 2

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
EMAIL_FROM_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
DOT = re.compile(r"(?i) dot ")
#: What an address spelled out in words looks like.  It ends with a common top-level domain that is no
#: English word, and its host is not the start of a phrase like "at the dot".
IN_WORDS = re.compile(r"(?i)[a-z0-9_-]+(?: dot [a-z0-9_-]+)* at (?!(?:the|a|an|this|that|each|every|my|our|your|his|her|its|their) )"
                      r"[a-z0-9-]+(?: dot [a-z0-9-]+)* dot (?:com|org|net|edu|gov|info|biz|io|dev|eu|uk|de|fr|es|nl|pl|ch|se|dk|fi|pt|br|ca|au|nz|jp)(?![a-z0-9])")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")

Span = tuple[int, int, int, bool]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether the digits of a span can be of its kind."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = [x.lstrip("0") or "0" for x in re.findall("[0-9]+", text)]
        return all(len(x) < 4 and int(x) < 256 for x in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(kind number, start, end, learned)`` of the fixed patterns."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        found = EMAIL_FROM_AT.match(text, at) if start < at else None
        last = found.end() if found else at + 1
        if found:
            spans.append((0, start, last, False))
        at = text.find("@", last)
    for number, kind in enumerate(KINDS[1:], 1):
        spans += [(number, *m.span(), False) for m in PATTERNS[kind].finditer(text) if is_valid(kind, m.group())]
    return spans


def tagged_spans(texts: list[str], tagger: CharTagger) -> Iterator[list[Span]]:
    """Spans that the tagger finds in each text.

    Windows overlap by half.  A span counts in the window that has its centre in its
    middle half; of two that still overlap, the longer one stays.
    """
    codes, rows = [], []
    for number, text in enumerate(texts):
        own = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        anchors = np.flatnonzero(((own >= 48) & (own <= 57)) | (own == 64) | (own == 40) | (own == 91))
        if dots := [m.start() for m in DOT.finditer(text)]:
            anchors = np.append(anchors, dots)
        slots = np.unique(np.concatenate([anchors // STRIDE, anchors // STRIDE - 1]))
        padded = np.full(len(own) + 2 * WINDOW, 10, np.uint32)
        padded[STRIDE:STRIDE + len(own)] = own
        for slot in slots + 1:
            codes.append(char_inputs(padded[slot * STRIDE:slot * STRIDE + WINDOW]))
            rows.append((number, int(slot - 1) * STRIDE))
    found: list[list[Span]] = [[] for _ in texts]
    for start in range(0, len(codes), 2048):
        tags = tagger.tag(np.stack(codes[start:start + 2048]))
        edges = np.flatnonzero(np.diff(np.pad(tags, ((0, 0), (1, 1))).ravel()))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            row, first = divmod(a + 1, WINDOW + 2)
            end = (b + 1) % (WINDOW + 2)
            tag = tags[row, first - 1] if 0 < first <= WINDOW else 0
            if tag and STRIDE // 2 <= (first + end - 2) / 2 < STRIDE // 2 + STRIDE:
                number, offset = rows[start + row]
                found[number].append((int(tag) - 1, offset + first - 1, offset + end - 1, True))
    for text, spans in zip(texts, found, strict=True):
        yield without_overlaps([s for s in map(lambda s: _trimmed(text, s), spans) if s])


def _trimmed(text: str, span: Span) -> Span | None:
    """The span without blanks and points around it, if it can be of its kind."""
    kind, start, end, learned = span
    start = max(start, 0)
    if kind == 0 and DOT.search(text, start, end):
        while start > 0 and text[start - 1].isalnum() and span[1] - start < WINDOW:
            start -= 1
        found = IN_WORDS.search(text, start, end + 8)  # the last word may go on behind the span
        return (kind, *found.span(), learned) if found else None
    part = text[start:end]
    start += len(part) - len(part.lstrip(" \n\t.,;:"))
    part = part.strip(" \n\t.,;:")
    around = text[max(0, start - 1):start] + text[start + len(part):start + len(part) + 1]
    fits = re.search(f"[{ANCHORS}]", part) and not re.search("[0-9]", around) and is_valid(KINDS[kind], part)
    complete = {0: r"(?i)\S+\s?(@|[\[(]at[\])])\s?[a-z0-9-]+(\.[a-z0-9-]+)+\Z", 1: r"[0-9]+([^0-9A-Za-z]+[0-9]+){3}\Z"}.get(kind, r"[(+]?[0-9][^A-Za-z]*\Z")
    return (kind, start, start + len(part), learned) if fits and re.match(complete, part) else None


def without_overlaps(spans: list[Span], taken: list[Span] = ()) -> list[Span]:
    """The longest spans that overlap neither each other nor ``taken``, in order."""
    kept: list[tuple[int, int]] = sorted((s[1], s[2]) for s in taken)
    kept = _merged(kept)
    out = []
    for span in sorted(set(spans), key=lambda s: (s[1] - s[2], s)):
        at = bisect_left(kept, (span[2], 0))
        if at == 0 or kept[at - 1][1] <= span[1]:
            kept.insert(at, (span[1], span[2]))
            out.append(span)
    return sorted(out, key=lambda s: s[1])


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in ranges:
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_spans(texts: list[str], tagger: CharTagger) -> Iterator[list[Span]]:
    """All spans of each text by kind and start: those of the patterns, and those
    of the tagger that do not overlap them."""
    for text, learned in zip(texts, tagged_spans(texts, tagger), strict=True):
        fixed = pattern_spans(text)
        yield sorted([*fixed, *without_overlaps(learned, fixed)])


def example_span(kind: str, rng: np.random.Generator) -> str:
    """A made-up span in one of the spellings that people use."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *choices: choices[rng.integers(len(choices))]
    word = lambda: "".join(pick(*"abcdefghijklmnoprstuvw") for _ in range(rng.integers(2, 9)))
    if kind == "email" and rng.random() < 0.4:
        name = " dot ".join(word() for _ in range(rng.integers(1, 3)))
        return f"{name} at {' dot '.join(word() for _ in range(rng.integers(1, 3)))} dot {pick('com', 'org', 'net', 'de', 'io', 'co dot uk')}"
    if kind == "email":
        name = pick(word(), f"{word()}.{word()}", f"{word()}{digits(2)}", f"{word()}.{digits(2)}", f"{word()}_{word()}")
        return name + pick("@", "@", "@", " @ ", "(at)", " (at) ", "[at]", " [at] ") + pick(word(), f"{word()}{digits(1)}.{word()}", f"{word()}-{word()}") + pick(".com", ".org", ".net", ".de", ".example.com")
    if kind == "ip":
        return pick(".", ".", ".", "[.]", " . ").join(str(x) for x in rng.integers(0, 256, 4))
    if kind == "phone":
        gap = pick("-", " ", ".")
        return pick("+1 ", "+49 ", "+33", "0", "00", "") + pick(f"({digits(3)}) {digits(3)}{gap}{digits(4)}", f"{digits(3)}{gap}{digits(3)}{gap}{digits(4)}", f"{digits(3)} {digits(7)}")
    number = digits(15)
    number += next(d for d in "0123456789" if passes_luhn(number + d))
    return pick("", "", " ", "-", ".", "/", " - ").join(number[k:k + 4] for k in range(0, 16, 4))


def example_other(rng: np.random.Generator) -> str:
    """Made-up text with digits, signs or dots that is no personal data."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    if rng.random() < 0.2:
        return ["look at the dot on the map", "a dot at the end", "at each dot there is a name", "the dot com boom", "from dot to dot", "met at noon near the red dot in town"][rng.integers(6)]
    return [lambda: f"{rng.integers(1900, 2100)}-{rng.integers(10, 13)}-{rng.integers(10, 32)}", lambda: f"{rng.integers(1, 32)}.{rng.integers(1, 13)}.{rng.integers(1900, 2100)}",
            lambda: f"version {rng.integers(1, 20)}.{rng.integers(0, 20)}", lambda: f"{rng.integers(0, 24)}:{rng.integers(10, 60)}:{rng.integers(10, 60)}",
            lambda: f'token = "{rng.bytes(16).hex()}"', lambda: f"password={rng.bytes(9).hex()}", lambda: f"{digits(3)},{digits(3)}.{digits(2)}",
            lambda: digits(int(rng.integers(1, 9))), lambda: f"(see {digits(2)})", lambda: f"[{digits(1)}]", lambda: f"{rng.integers(1900, 2000)}-{rng.integers(2000, 2100)}",
            lambda: f"@{rng.bytes(3).hex()}", lambda: f"${digits(4)}.{digits(2)}"][rng.integers(13)]()


def training_windows(texts: list[str], examples: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts with made-up spans and other signs written between
    their words, and the tag of each character (0 for none, else 1 + kind)."""
    rng = np.random.default_rng(seed)
    windows, tags = np.full((examples, WINDOW), 10, np.uint32), np.zeros((examples, WINDOW), np.int8)
    texts = [t for t in texts if t and t.strip()] or [" "]
    for row in range(examples):
        text = texts[rng.integers(len(texts))]
        at = int(rng.integers(0, max(1, len(text) - WINDOW)))
        words = text[at:at + WINDOW].replace("@", " ").split(" ")
        parts = [(re.sub("[0-9]+", "", w), 0) for w in words]
        for _ in range(rng.integers(1, 4)):
            kind = int(rng.integers(0, 7))
            parts.insert(int(rng.integers(0, min(len(parts), 14) + 1)), (example_span(KINDS[kind], rng), kind + 1) if kind < 4 else (example_other(rng), 0))
        line, marks = "", []
        for part, tag in parts:
            line += part + " "
            marks += [tag] * len(part) + [0]
        shift = int(rng.integers(0, 24))
        codes = np.frombuffer(line[shift:shift + WINDOW].encode("utf-32-le", "replace"), np.uint32)
        windows[row, :len(codes)], tags[row, :len(codes)] = codes, marks[shift:shift + len(codes)]
    return char_inputs(windows), tags


def train_personal_data_tagger(documents: DataFrame, rows: int = SAMPLE_ROWS, examples: int = EXAMPLES) -> CharTagger:
    """Train the tagger on windows of about ``rows`` documents."""
    texts = bounded_sample(documents, "doc_id", rows).where("text IS NOT NULL").select("doc_id", "text").collect()
    windows, tags = training_windows([r.text for r in sorted(texts)], examples)
    return train_tagger(windows, tags, len(KINDS) + 1, EPOCHS)


def _block_spans(texts: pa.Array, tagger: CharTagger) -> Iterator[tuple[int, str, list[Span]]]:
    """Number, text and spans of the texts of a block that can have any."""
    holding = np.flatnonzero(pc.match_substring_regex(texts, f"(?i: dot )|[{ANCHORS}]").to_numpy(zero_copy_only=False))
    some = texts.take(pa.array(holding)).to_pylist()
    yield from zip(holding.tolist(), some, find_spans(some, tagger), strict=True)


def find_personal_data(documents: DataFrame, tagger: CharTagger) -> DataFrame:
    """All spans of personal data in every whole text.

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` (in characters, end
    exclusive) and ``learned`` (a further spelling, not one of the usual forms), ordered by kind and start.
    Null and empty texts have none; repeated rows are searched alike; further columns are
    ignored.
    """
    kinds = pa.array(KINDS)

    def run(batches):
        for batch, texts in text_blocks(batches):
            counts, spans = np.zeros(len(texts) + 1, np.int32), []
            for number, _, found in _block_spans(texts, tagger):
                counts[number + 1] = len(found)
                spans += found
            columns = np.array(spans, np.int64).reshape(-1, 4)
            values = pa.StructArray.from_arrays(
                [kinds.take(pa.array(columns[:, 0])), pa.array(columns[:, 1]), pa.array(columns[:, 2]), pa.array(columns[:, 3].astype(bool))],
                names=["kind", "start", "end", "learned"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), values)], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, learned: boolean>>"
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, schema)


def mask_personal_data(documents: DataFrame, tagger: CharTagger) -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind, as in ``[email]``.

    All other columns and null texts come back as they are.
    """
    place = documents.columns.index("text")

    def run(batches):
        for batch, texts in text_blocks(batches):
            nulls = batch.column(place).is_null().to_pylist()
            masked = texts.to_pylist()
            for number, text, found in _block_spans(texts, tagger):
                masked[number] = masked_text(text, found)
            columns = list(batch.columns)
            columns[place] = pa.array([None if null else t for t, null in zip(masked, nulls, strict=True)], batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return map_texts(documents, run, documents.schema)


def masked_text(text: str, spans: list[Span]) -> str:
    out, last = [], 0
    for start, end, kind in sorted((s[1], s[2], KINDS[s[0]]) for s in spans):
        if end > last:
            if start >= last:
                out += [text[last:start], f"[{kind}]"]
            last = end
    return "".join([*out, text[last:]])


def span_digests(found: DataFrame) -> DataFrame:
    """Counts and texts of spans: ``base_sha256`` of those of the fixed patterns, ``spans`` of all."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: ~s["learned"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return span_digests(find_personal_data(documents, train_personal_data_tagger(documents)))


def mask_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data masked and ``n_chars`` counted anew."""
    masked = mask_personal_data(docs, train_personal_data_tagger(docs))
    return masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long"))).select(docs.columns)
