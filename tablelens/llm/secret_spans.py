"""Secrets in texts: known forms, and long strings whose characters look random.

Known forms are found by pattern. Beyond them, candidate strings of one character class are
searched by a sliding window: the Shannon entropy of each window follows from the one before by
the counts of the character that leaves and the one that enters. Windows above the class's limit
form spans, unless the candidate matches the allow-list. Long candidates are searched in pieces that
overlap by less than a window, so time grows in proportion to the text. Everything runs as Spark SQL
expressions in a single pass over the table, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_CHARS = 6
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"

SPANS = "array<struct<start:int,kind:int,end:int>>"
MATCHES = "array<struct<start:int,value:string>>"
KINDS = ("assign", "access", "hex", "random_hex", "random_text", "random_lower", "random_upper")


@dataclass(frozen=True)
class CharacterClass:
    """Candidates are whole matches of pattern that also match required."""

    kind: int
    pattern: str
    required: str
    min_entropy: float  # bits a character, over one window


#: Of random strings of 20 characters, so many stay below the limit: 4% of letters of both cases
#: with digits, 1% of letters of one case with digits, 2% of base32. Long words reach these limits
#: too, so a word with a number behind it is no candidate, and letters of one case need a digit
#: between them.
CLASSES = (
    CharacterClass(3, "(?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_=-])", "[0-9]", 3.0),
    CharacterClass(4, "[A-Za-z0-9+/_=-]{20,}", "^(?![A-Z]?[a-z]+[0-9]+$)(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.75),
    CharacterClass(5, "(?<![A-Za-z0-9+/])[a-z0-9]{20,}(?![A-Za-z0-9+/])", "^(?=.*[g-z])(?=.*[a-z][0-9]+[a-z])", 3.4),
    CharacterClass(6, "(?<![A-Za-z0-9+/])[A-Z0-9]{20,}(?![A-Za-z0-9+/])", "^(?=.*[G-Z])(?=.*[A-Z][0-9]+[A-Z])", 3.4),
)
WINDOW = 20
PIECE = 1000  # characters of a candidate that are searched at once
GROUP = 256  # matches that are listed at once

#: Random-looking strings that are no secrets: UUIDs, integrity hashes of public files,
#: placeholders, alphabets written out.
ALLOWED = (
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
    "|^sha(256|384|512)-"
    "|(?i)example|placeholder|dummy|redacted|changeme|xxxxx"
    "|(?i)abcdefgh|12345678"
)

_FIRST, _SLOTS = 43, 80  # candidate characters lie between "+" and "z"


def _bind(value: Column, use) -> Column:
    """use(value), with value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """(start, value) of all matches of a pattern without empty matches.

    Starts add up the lengths of what stands before. Adding to an array copies it, so matches are
    listed in groups.
    """

    def located(found: Column) -> Column:
        def one(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.get(found["gaps"], i))
            value = F.get(found["values"], i)
            return F.struct((start + F.length(value)).alias("at"), F.concat(state["listed"], F.array(F.struct(start.alias("start"), value.alias("value")))).alias("listed"))

        def group(state: Column, first: Column) -> Column:
            last = F.least(first + GROUP, F.size(found["values"])) - 1
            own = F.aggregate(F.sequence(first, last), F.struct(state["at"].alias("at"), F.array().cast(MATCHES).alias("listed")), one)
            return _bind(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["groups"], F.array(o["listed"])).alias("groups")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCHES}>").alias("groups"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found["values"]) - 1, F.lit(GROUP)), start, group, lambda s: F.flatten(s["groups"]))

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(pattern), _bind(found, located)).otherwise(F.array().cast(MATCHES))


def _pattern_spans(text: Column, pattern: str, kind: int, valid=None) -> Column:
    """Spans of the matches; valid(value) may drop one once it has taken its place."""
    found = _matches(text, pattern)
    kept = F.filter(found, lambda m: valid(m["value"])) if valid else found
    return F.transform(kept, lambda m: _span(m["start"], kind, m["start"] + F.length(m["value"])))


def _span(start: Column, kind: int, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(kind).alias("kind"), end.cast("int").alias("end"))


def _weight(count: Column) -> Column:
    """count * log2(count), 0 for 0."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _with(counts: Column, slot: Column, count: Column) -> Column:
    """The array with another value at slot (from 0)."""
    return F.concat(F.slice(counts, F.lit(1), slot), F.array(count), F.slice(counts, slot + 2, F.lit(_SLOTS)))


def _piece_spans(piece: Column, start: Column, kind: int, min_entropy: float, window: int) -> Column:
    """Joined spans of the piece's windows with at least min_entropy bits a character.

    The counts of the characters in the window are kept from step to step; entropy is
    log2(window) - sum(count * log2(count)) / window.
    """
    limit = (F.log2(F.lit(float(window))) - min_entropy) * window + 1e-9

    def search(codes: Column) -> Column:
        def leave(state: Column, i: Column) -> Column:
            slot = F.get(codes, i - window)
            count = F.get(state["counts"], slot)
            less = F.struct(_with(state["counts"], slot, count - 1).alias("counts"), (state["total"] + _weight(count - 1) - _weight(count)).alias("total"))
            return F.when(i >= window, less).otherwise(F.struct(state["counts"].alias("counts"), state["total"].alias("total")))

        def step(state: Column, i: Column) -> Column:
            slot = F.get(codes, i)

            def enter(left: Column) -> Column:
                count = F.get(left["counts"], slot)
                return F.struct(_with(left["counts"], slot, count + 1).alias("counts"), (left["total"] + _weight(count + 1) - _weight(count)).alias("total"))

            def note(now: Column) -> Column:
                begin, end = (start + i - window + 1).cast("int"), (start + i + 1).cast("int")
                high = (i >= window - 1) & (now["total"] <= limit)
                joins = high & (state["end"] >= begin)
                closed = F.when(high & ~joins & (state["end"] > 0), F.concat(state["found"], F.array(_span(state["begin"], kind, state["end"])))).otherwise(state["found"])
                return F.struct(
                    now["counts"].alias("counts"), now["total"].alias("total"), F.when(high & ~joins, begin).otherwise(state["begin"]).alias("begin"),
                    F.when(high, end).otherwise(state["end"]).alias("end"), closed.alias("found"),
                )

            return _bind(_bind(leave(state, i), enter), note)

        first = F.struct(F.array_repeat(F.lit(0), _SLOTS).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("begin"), F.lit(0).alias("end"), F.array().cast(SPANS).alias("found"))
        last = lambda s: F.when(s["end"] > 0, F.concat(s["found"], F.array(_span(s["begin"], kind, s["end"])))).otherwise(s["found"])
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), first, step, last)

    return _bind(F.transform(F.split(piece, "(?!^)(?!$)"), lambda c: F.ascii(c) - _FIRST), search)


def window_spans(value: Column, start: Column, kind: int, min_entropy: float, window: int = WINDOW) -> Column:
    """Joined spans of the windows of value with at least min_entropy bits a character.

    value is not empty and has only characters between "+" and "z"; start is its place in the text.
    """

    def searched(pieces: Column) -> Column:
        longer = lambda p, i: F.concat(p, F.coalesce(F.substr(F.get(pieces, i + 1), F.lit(1), F.lit(window - 1)), F.lit("")))
        return F.flatten(F.transform(pieces, lambda p, i: _piece_spans(longer(p, i), start + i * PIECE, kind, min_entropy, window)))

    def join(found: Column, span: Column) -> Column:
        before = F.get(found, F.size(found) - 1)
        joined = F.concat(F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0))), F.array(_span(before["start"], kind, F.greatest(before["end"], span["end"]))))
        return F.when(F.coalesce(before["end"] >= span["start"], F.lit(False)), joined).otherwise(F.concat(found, F.array(span)))

    return F.aggregate(_bind(F.regexp_extract_all(value, F.lit(f".{{1,{PIECE}}}"), F.lit(0)), searched), F.array().cast(SPANS), join)


def _random_spans(text: Column, chars: CharacterClass) -> Column:
    """Spans of high entropy in the class's candidates that no allow-list entry covers."""
    candidates = F.filter(_matches(text, chars.pattern), lambda c: c["value"].rlike(chars.required) & ~c["value"].rlike(ALLOWED))
    return F.flatten(F.transform(candidates, lambda c: window_spans(c["value"], c["start"], chars.kind, chars.min_entropy)))


def find_secrets(docs: DataFrame, text_column: str = "text", name: str = "secrets") -> DataFrame:
    """Add the column name: the spans (start, kind, end) of all secrets in the text, by start.

    Offsets count code points from 0, the end is exclusive, and kind is a position in KINDS.
    Known forms are all kept; spans found by entropy may overlap them. A null or empty text has none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = [
        _pattern_spans(text, ASSIGN, 0, valid=lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= ASSIGN_VALUE_CHARS),
        _pattern_spans(text, ACCESS, 1),
        _pattern_spans(text, HEX, 2),
    ]
    return docs.withColumn(name, F.sort_array(F.concat(*known, *(_random_spans(text, c) for c in CLASSES))))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", text_column: str = "text") -> DataFrame:
    """Replace every secret in the text by mark; overlapping spans are replaced once, nulls stay null."""
    text, found = F.col(text_column), F.col("__secrets")

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, F.lit(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.length(text)))
    spans = find_secrets(docs, text_column, "__secrets")
    return spans.withColumn(text_column, F.when(F.size(found) > 0, F.aggregate(found, first, step, rest)).otherwise(text)).drop("__secrets")


def _listing(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each known form, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listing(F.filter(spans, lambda s: s["kind"] <= 2)), 256).alias("base_sha256"),
        _listing(spans).alias("spans"),
    )
