"""Masking: replace personal columns with fake values.

Every fake value is a function of ``(seed, kind, entity key)`` only: the
source value (NULL included) has no influence, reruns and repartitioning give
the same values, and the same entity gets the same fake values in every table
it appears in.  Words come from word lists held in a table
``(list_name, idx, word)``; a pick is a hash modulo the list size joined to
the list, which is broadcast only after its size has been checked.

This is masking, not anonymisation: anyone holding the seed can recompute the
mapping, so treat a production seed as a secret.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcut.functions.hashing import keyed_hash, pick
from starcut.operators.keys import surrogate_keys

# Word lists up to this size are inlined into the plan as array literals
# (checked before collecting); larger lists are joined with a shuffle.
MAX_INLINE_WORDS = 20_000
# Bound on all inlined words together.
MAX_INLINE_TOTAL = 200_000
# A word-list table holds a handful of named lists.
MAX_LISTS = 10_000

FIRST_NAMES = "first_names"
LAST_NAMES = "last_names"
STREET_NAMES = "street_names"
STREET_SUFFIXES = "street_suffixes"
CITIES = "cities"
STATES = "states"

# Reserved example domains for fake e-mail addresses.
EMAIL_DOMAINS = ("example.com", "example.net", "example.org")

MASK_KINDS = ("firstname", "lastname", "address", "city", "state", "zip", "phone", "dob", "hicn", "email",
              "memberid", "providerid")


class WordLists:
    """Named word lists from a ``(list_name, idx, word)`` table.

    Lists whose size is checked to be small are brought to the driver once and
    inlined as array literals, so a pick is an ``element_at`` inside
    whole-stage codegen with no join at all; a large list is joined instead.
    """

    def __init__(self, words: DataFrame, list_col: str = "list_name", idx_col: str = "idx",
                 word_col: str = "word"):
        self.df = words.select(F.col(list_col).alias("list_name"), F.col(idx_col).alias("idx"),
                               F.col(word_col).alias("word")).dropDuplicates(["list_name", "idx"])
        self._sizes: dict[str, int] | None = None
        self._inline: dict[str, list[str]] | None = None

    def sizes(self) -> dict[str, int]:
        if self._sizes is None:
            rows = self.df.groupBy("list_name").count().limit(MAX_LISTS + 1).collect()
            if len(rows) > MAX_LISTS:
                raise ValueError("too many word lists")
            self._sizes = {r["list_name"]: r["count"] for r in rows}
        return self._sizes

    def size(self, name: str) -> int:
        n = self.sizes().get(name, 0)
        if n == 0:
            raise ValueError(f"word list {name!r} is missing or empty")
        return n

    def inline(self, name: str) -> list[str] | None:
        """The words of a small list in idx order, or None for a large list."""
        if self._inline is None:
            small, total = [], 0
            for list_name, n in sorted(self.sizes().items(), key=lambda x: x[1]):
                if n <= MAX_INLINE_WORDS and total + n <= MAX_INLINE_TOTAL:
                    small.append(list_name)
                    total += n
            rows = (self.df.where(F.col("list_name").isin(small)).select("list_name", "idx", "word")
                    .limit(MAX_INLINE_TOTAL + 1).collect()) if small else []
            lists: dict[str, list[tuple[int, str]]] = {}
            for r in rows:
                lists.setdefault(r["list_name"], []).append((r["idx"], r["word"]))
            self._inline = {k: [w for _, w in sorted(v)] for k, v in lists.items()}
        return self._inline.get(name)

    def positions(self, name: str) -> DataFrame:
        """The list as ``(_pos, word)`` with positions ``0 .. n-1`` in idx order."""
        w = Window.partitionBy("list_name").orderBy("idx")
        return self.df.where(F.col("list_name") == name).select(
            (F.row_number().over(w) - 1).alias("_pos"), "word")


_WORD_SEP = "\u0001"


def word_array(words: list[str]) -> Column:
    """An array literal of ``words``: one string literal split once by constant folding."""
    if any(_WORD_SEP in w for w in words):
        return F.array(*[F.lit(w) for w in words])
    return F.split(F.lit(_WORD_SEP.join(words)), _WORD_SEP, -1)


def pick_word(df: DataFrame, words: WordLists, list_name: str, h: Column, out: str) -> DataFrame:
    """Add column ``out``: the word at position ``h mod n`` of a list, every position equally likely."""
    n = words.size(list_name)
    small = words.inline(list_name)
    if small is not None:
        return df.withColumn(out, F.element_at(word_array(small), (F.pmod(h, F.lit(n)) + 1).cast("int")))
    pos, word = f"_pos_{out}", f"_word_{out}"
    lst = words.positions(list_name).select(F.col("_pos").alias(pos), F.col("word").alias(word))
    pick_col = f"_pick_{out}"
    joined = df.withColumn(pick_col, F.pmod(h, F.lit(n))).join(lst, F.col(pick_col) == F.col(pos), "left")
    return joined.withColumn(out, F.col(word)).drop(pick_col, pos, word)


def _h(seed: int, purpose: str, key: str) -> Column:
    return keyed_hash(seed, purpose, F.col(key))


def _digits(seed: int, purpose: str, key: str, width: int) -> Column:
    return F.lpad(pick(seed, purpose, 10**width, F.col(key)).cast("string"), width, "0")


def fake_digits(seed: int, key: str, width: int = 9, purpose: str = "hicn") -> Column:
    """Exactly ``width`` digits, leading zeros allowed."""
    if not 1 <= width <= 18:
        raise ValueError("width must lie in 1..18")
    return _digits(seed, purpose, key, width)


def fake_zip(seed: int, key: str, plus4_share: int = 4) -> Column:
    """Five digits, or ZIP+4 for about one value in ``plus4_share``."""
    five = _digits(seed, "zip", key, 5)
    plus4 = F.concat(five, F.lit("-"), _digits(seed, "zip.plus4", key, 4))
    return F.when(pick(seed, "zip.form", plus4_share, F.col(key)) == 0, plus4).otherwise(five)


def fake_phone(seed: int, key: str, digits_only: bool = False) -> Column:
    """Ten digits shown as ``ddd-ddd-dddd`` or ``(ddd) ddd-dddd``, sometimes with
    an extension ``' x'`` and 1 to 5 digits; or the same number's digits alone."""
    area = (pick(seed, "phone.area", 800, F.col(key)) + 200).cast("string")
    exch = (pick(seed, "phone.exchange", 800, F.col(key)) + 200).cast("string")
    line = _digits(seed, "phone.line", key, 4)
    ext_len = pick(seed, "phone.ext.len", 5, F.col(key)) + 1
    ext = F.substring(_digits(seed, "phone.ext", key, 5), F.lit(1), ext_len)
    form = pick(seed, "phone.form", 4, F.col(key))
    has_ext = form >= 2
    if digits_only:
        return F.concat(area, exch, line, F.when(has_ext, ext).otherwise(F.lit("")))
    dashed = F.concat_ws("-", area, exch, line)
    boxed = F.concat(F.lit("("), area, F.lit(") "), exch, F.lit("-"), line)
    base = F.when(form % 2 == 0, dashed).otherwise(boxed)
    return F.when(has_ext, F.concat(base, F.lit(" x"), ext)).otherwise(base)


def fake_birth_date(seed: int, key: str, as_of: Column | None = None, min_age: int = 18,
                    max_age: int = 65) -> Column:
    """A real day giving an age of ``min_age`` to ``max_age`` at ``as_of``, as ``yyyy-MM-dd``."""
    as_of = F.current_date() if as_of is None else as_of.cast("date")
    lo = F.add_months(as_of, -12 * max_age)
    hi = F.add_months(as_of, -12 * min_age)
    span = F.datediff(hi, lo) + 1
    return F.date_format(F.date_add(lo, F.pmod(_h(seed, "dob", key), span.cast("long")).cast("int")),
                         "yyyy-MM-dd")


def fake_future_timestamp(seed: int, key: str, as_of: Column, n: int = 21) -> Column:
    """``as_of`` plus ``k`` whole seconds, ``1 <= k <= n``."""
    k = (pick(seed, "future", n, F.col(key)) + 1).cast("int")
    return as_of.cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), k)


def _email_word(c: Column) -> Column:
    return F.substring(F.regexp_replace(F.lower(c), "[^a-z0-9]", ""), 1, 24)


def _add_email(df: DataFrame, words: WordLists, seed: int, key: str, out: str) -> DataFrame:
    df = pick_word(df, words, FIRST_NAMES, _h(seed, "email.first", key), f"_{out}_w1")
    df = pick_word(df, words, LAST_NAMES, _h(seed, "email.last", key), f"_{out}_w2")
    w1 = F.coalesce(F.nullif(_email_word(F.col(f"_{out}_w1")), F.lit("")), F.lit("user"))
    w2 = F.coalesce(F.nullif(_email_word(F.col(f"_{out}_w2")), F.lit("")), F.lit("mail"))
    sep = F.when(pick(seed, "email.sep", 2, F.col(key)) == 0, F.lit(".")).otherwise(F.lit("_"))
    number = pick(seed, "email.number", 100, F.col(key)).cast("string")
    domains = F.array(*[F.lit(d) for d in EMAIL_DOMAINS])
    domain = F.element_at(domains, (pick(seed, "email.domain", len(EMAIL_DOMAINS), F.col(key)) + 1).cast("int"))
    email = F.concat(w1, sep, w2, number, F.lit("@"), domain)
    return df.withColumn(out, email).drop(f"_{out}_w1", f"_{out}_w2")


def _add_address(df: DataFrame, words: WordLists, seed: int, key: str, out: str) -> DataFrame:
    df = pick_word(df, words, STREET_NAMES, _h(seed, "address.street", key), f"_{out}_street")
    df = pick_word(df, words, STREET_SUFFIXES, _h(seed, "address.suffix", key), f"_{out}_suffix")
    number = (pick(seed, "address.number", 99999, F.col(key)) + 1).cast("string")
    return df.withColumn(out, F.concat_ws(" ", number, F.col(f"_{out}_street"), F.col(f"_{out}_suffix"))) \
        .drop(f"_{out}_street", f"_{out}_suffix")


def add_fake_column(df: DataFrame, kind: str, key: str, seed: int, out: str, words: WordLists | None = None,
                    as_of: Column | None = None, hicn_width: int = 9, phone_digits_only: bool = False) -> DataFrame:
    """Add column ``out`` holding a fake value of ``kind`` for each row's ``key``."""
    kind = kind.lower()
    needs_words = kind in ("firstname", "lastname", "address", "city", "state", "email")
    if needs_words and words is None:
        raise ValueError(f"kind {kind!r} needs word lists")
    if kind == "firstname":
        return pick_word(df, words, FIRST_NAMES, _h(seed, "firstname", key), out)
    if kind == "lastname":
        return pick_word(df, words, LAST_NAMES, _h(seed, "lastname", key), out)
    if kind == "city":
        return pick_word(df, words, CITIES, _h(seed, "city", key), out)
    if kind == "state":
        return pick_word(df, words, STATES, _h(seed, "state", key), out)
    if kind == "address":
        return _add_address(df, words, seed, key, out)
    if kind == "email":
        return _add_email(df, words, seed, key, out)
    if kind == "zip":
        return df.withColumn(out, fake_zip(seed, key))
    if kind == "phone":
        return df.withColumn(out, fake_phone(seed, key, phone_digits_only))
    if kind == "dob":
        return df.withColumn(out, fake_birth_date(seed, key, as_of))
    if kind == "hicn":
        return df.withColumn(out, fake_digits(seed, key, hicn_width))
    raise ValueError(f"unknown mask kind {kind!r}; known: {', '.join(MASK_KINDS)}")


class _ListTooLarge(Exception):
    pass


def _word(words: WordLists | None, list_name: str, h: Column) -> Column:
    if words is None:
        raise ValueError(f"word list {list_name!r} is needed but no word lists were given")
    small = words.inline(list_name)
    if small is None:
        raise _ListTooLarge(list_name)
    return F.element_at(word_array(small), (F.pmod(h, F.lit(len(small))) + 1).cast("int"))


def fake_value(kind: str, key: str, seed: int, words: WordLists | None = None, as_of: Column | None = None,
               hicn_width: int = 9, phone_digits_only: bool = False) -> Column:
    """A fake value of ``kind`` for the row's ``key``, as one column expression
    (word lists inlined; see :func:`add_fake_columns` for large lists)."""
    kind = kind.lower()
    if kind == "firstname":
        return _word(words, FIRST_NAMES, _h(seed, "firstname", key))
    if kind == "lastname":
        return _word(words, LAST_NAMES, _h(seed, "lastname", key))
    if kind == "city":
        return _word(words, CITIES, _h(seed, "city", key))
    if kind == "state":
        return _word(words, STATES, _h(seed, "state", key))
    if kind == "address":
        number = (pick(seed, "address.number", 99999, F.col(key)) + 1).cast("string")
        return F.concat_ws(" ", number, _word(words, STREET_NAMES, _h(seed, "address.street", key)),
                           _word(words, STREET_SUFFIXES, _h(seed, "address.suffix", key)))
    if kind == "email":
        w1 = F.coalesce(F.nullif(_email_word(_word(words, FIRST_NAMES, _h(seed, "email.first", key))), F.lit("")),
                        F.lit("user"))
        w2 = F.coalesce(F.nullif(_email_word(_word(words, LAST_NAMES, _h(seed, "email.last", key))), F.lit("")),
                        F.lit("mail"))
        sep = F.when(pick(seed, "email.sep", 2, F.col(key)) == 0, F.lit(".")).otherwise(F.lit("_"))
        number = pick(seed, "email.number", 100, F.col(key)).cast("string")
        domain = F.element_at(F.array(*[F.lit(d) for d in EMAIL_DOMAINS]),
                              (pick(seed, "email.domain", len(EMAIL_DOMAINS), F.col(key)) + 1).cast("int"))
        return F.concat(w1, sep, w2, number, F.lit("@"), domain)
    if kind == "zip":
        return fake_zip(seed, key)
    if kind == "phone":
        return fake_phone(seed, key, phone_digits_only)
    if kind == "dob":
        return fake_birth_date(seed, key, as_of)
    if kind == "hicn":
        return fake_digits(seed, key, hicn_width)
    raise ValueError(f"unknown mask kind {kind!r}; known: {', '.join(MASK_KINDS)}")


def add_fake_columns(df: DataFrame, specs: Mapping[str, str], key: str, seed: int, words: WordLists | None = None,
                     as_of: Column | None = None, **options) -> DataFrame:
    """Add (or replace) columns ``out -> kind`` with fake values in one projection.

    Kinds whose word list is too large to inline are added through a join.
    """
    exprs, joined = {}, []
    for out, kind in specs.items():
        try:
            exprs[out] = fake_value(kind, key, seed, words, as_of, **options)
        except _ListTooLarge:
            joined.append((out, kind))
    out_df = df.select(*[c for c in df.columns if c not in specs], *[e.alias(o) for o, e in exprs.items()])
    for out, kind in joined:
        out_df = add_fake_column(out_df, kind, key, seed, out, words, as_of, **options)
    return out_df


def mask_columns(df: DataFrame, policy: Mapping[str, str], key: str, seed: int, words: WordLists | None = None,
                 as_of: Column | None = None) -> DataFrame:
    """Replace each column named in ``policy`` with fake values of its kind.

    Kinds are matched without case.  An unknown kind or column fails before
    any row is read.  ``memberid``/``providerid`` kinds replace the column with
    surrogate keys from a crosswalk over its distinct values.  Other columns
    are unchanged and keep their position.
    """
    kinds = {col: kind.lower() for col, kind in policy.items()}
    for col, kind in kinds.items():
        if kind not in MASK_KINDS:
            raise ValueError(f"unknown mask kind {kind!r} for column {col!r}; known: {', '.join(MASK_KINDS)}")
        if col not in df.columns:
            raise ValueError(f"column {col!r} is not in the table")
    out = df
    fakes = {f"_fake_{col}": kind for col, kind in kinds.items() if kind not in ("memberid", "providerid")}
    out = add_fake_columns(out, fakes, key, seed, words, as_of)
    for col, kind in kinds.items():
        if kind in ("memberid", "providerid"):
            xwalk = surrogate_keys(df, col, seed, purpose=kind).select(
                F.col("old_key").alias(f"_old_{col}"), F.col("new_key").alias(f"_fake_{col}"))
            out = out.join(xwalk, F.col(col) == F.col(f"_old_{col}"), "left").drop(f"_old_{col}")
    return out.select(*[F.col(f"_fake_{c}").alias(c) if c in kinds else F.col(c) for c in df.columns])


def mask_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Overwrite ``column`` with one constant for every row, NULLs included."""
    return df.withColumn(column, F.lit(value))


def mask_from_dictionary(df: DataFrame, column: str, key: str, seed: int, words: WordLists,
                         list_name: str) -> DataFrame:
    """Replace ``column`` with a uniform pick among the positions of a word list."""
    picked = pick_word(df, words, list_name, _h(seed, f"dictionary.{list_name}", key), f"_fake_{column}")
    return picked.select(*[F.col(f"_fake_{column}").alias(c) if c == column else F.col(c) for c in df.columns])


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_mask_sql_function(spark, words: WordLists, seed: int, name: str = "fake_value") -> None:
    """Register ``name(kind STRING, key STRING)`` for SQL: the same fake value
    :func:`fake_value` gives for that kind and key, as a SQL-bodied temporary
    function (native expressions, no Python in the executor).  Kinds are
    matched without case; an unknown kind fails the query.
    """
    def h(purpose: str) -> str:
        return (f"(xxhash64(CAST({int(seed)} AS BIGINT), {_sql_text(purpose)}, key, key IS NULL)"
                f" & 9223372036854775807)")

    def p(purpose: str, n: int) -> str:
        return f"pmod({h(purpose)}, {int(n)})"

    def digits(purpose: str, width: int) -> str:
        return f"lpad(CAST({p(purpose, 10 ** width)} AS STRING), {width}, '0')"

    def word(list_name: str, purpose: str) -> str:
        small = words.inline(list_name)
        if small is None or any(_WORD_SEP in w for w in small):
            raise ValueError(f"word list {list_name!r} cannot be inlined into a SQL function")
        arr = f"split({_sql_text(_WORD_SEP.join(small))}, {_sql_text(_WORD_SEP)}, -1)"
        return f"element_at({arr}, CAST(pmod({h(purpose)}, {len(small)}) + 1 AS INT))"

    area = f"CAST({p('phone.area', 800)} + 200 AS STRING)"
    exch = f"CAST({p('phone.exchange', 800)} + 200 AS STRING)"
    line = digits("phone.line", 4)
    ext = f"substring({digits('phone.ext', 5)}, 1, CAST({p('phone.ext.len', 5)} + 1 AS INT))"
    form = p("phone.form", 4)
    base = (f"CASE WHEN {form} % 2 = 0 THEN concat_ws('-', {area}, {exch}, {line}) "
            f"ELSE concat('(', {area}, ') ', {exch}, '-', {line}) END")
    phone = f"CASE WHEN {form} >= 2 THEN concat({base}, ' x', {ext}) ELSE {base} END"
    five = digits("zip", 5)
    zip_ = f"CASE WHEN {p('zip.form', 4)} = 0 THEN concat({five}, '-', {digits('zip.plus4', 4)}) ELSE {five} END"
    lo, hi = "add_months(current_date(), -780)", "add_months(current_date(), -216)"
    dob = (f"date_format(date_add({lo}, CAST(pmod({h('dob')}, CAST(datediff({hi}, {lo}) + 1 AS BIGINT)) AS INT)), "
           f"'yyyy-MM-dd')")
    address = (f"concat_ws(' ', CAST({p('address.number', 99999)} + 1 AS STRING), "
               f"{word(STREET_NAMES, 'address.street')}, {word(STREET_SUFFIXES, 'address.suffix')})")
    cases = {
        "firstname": word(FIRST_NAMES, "firstname"), "lastname": word(LAST_NAMES, "lastname"),
        "city": word(CITIES, "city"), "state": word(STATES, "state"), "address": address, "zip": zip_,
        "phone": phone, "dob": dob, "hicn": digits("hicn", 9),
    }
    body = " ".join(f"WHEN {_sql_text(k)} THEN {v}" for k, v in cases.items())
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(kind STRING, key STRING) RETURNS STRING RETURN "
        f"CASE lower(kind) {body} ELSE raise_error(concat('unknown mask kind ', kind)) END"
    )
