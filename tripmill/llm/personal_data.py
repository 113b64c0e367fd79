"""Personal data in texts: patterns propose spans, checksums and ranges confirm
them, and nearby words adjust each span's score. E-mail and IP addresses, cards and
international phone numbers are certain enough to stay whatever stands around them;
account numbers and phone numbers without a country code are kept or dropped by their
score. Built-in functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java patterns; possessive repeats keep long runs from overflowing the stack and
# match the same text, since what follows a run is never part of it.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9A-Za-z+.(/-])(?<!\+[0-9]{1,3}\x20)(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20/-])[0-9]{2,4}(?:[\x20-][0-9]{2,4}){1,2}(?![0-9A-Za-z-])",
}
# A cheap sign that a text can hold a kind at all.
SIGNS = {
    "email": r"@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]",
    "iban": r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", "local_phone": r"[0-9]{2}[)\x20/-]\x20?[0-9]{2,4}[\x20-][0-9]{2}",
}
DATE = r"^(?:[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{2}[-/][0-9]{2}[-/][0-9]{4})$"
BASE = ("email", "ip", "card", "phone")
# Score without context, whole words that raise it by MORE and words that lower it by LESS.
CALLS = "phone|telephone|call|tel|mobile|cell|fax|telefon|handy|téléphone|appeler|teléfono|móvil|llamar"
SCORES = {
    "email": (0.9, "mail|email|contact|write|kontakt|contacto", "example"),
    "ip": (0.7, "address|server|host|login|ip|adresse", "version|release"),
    "card": (0.9, "card|visa|mastercard|credit|pay|karte|carte|tarjeta", "order|tracking"),
    "phone": (0.8, CALLS, "order|isbn"),
    "iban": (0.6, "iban|bank|account|transfer|konto|compte|cuenta", "serial|part|licence|license|key"),
    "local_phone": (0.3, CALLS, "order|isbn|invoice|version"),
}
MORE, LESS = 0.3, 0.3
LEAST = 0.5  # score from which a span that isn't of a BASE kind is kept
NEAR = 40
SPAN = "struct<kind:string,start:int,end:int,score:double>"


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    n = F.length(digits)

    def worth(i):
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when((n - i) % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number passes the ISO 7064 check."""
    moved = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, F.lit(1), F.lit(4)))

    def step(rest, i):
        value = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(value < 58, (rest * 10 + value - 48) % 97).otherwise((rest * 100 + value - 55) % 97)
    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "local_phone":
        return F.length(digits).between(7, 11) & ~found.rlike(DATE)
    if kind == "iban":
        return mod97(F.regexp_replace(found, " ", ""))
    return F.lit(True)


def _score(text: Column, start: Column, end: Column, kind: str) -> Column:
    """A span's score by the words within NEAR characters. A word must stand there whole:
    one that is cut off at the edge doesn't count, so blanks mark the text's own ends."""
    base, more, less = SCORES[kind]
    near = F.lower(F.concat(F.when(start <= NEAR, " ").otherwise(""),
                            F.substring(text, F.greatest(start - NEAR, F.lit(0)) + 1, F.least(start, F.lit(NEAR))), F.lit(" "),
                            F.substring(text, end + 1, F.lit(NEAR)), F.when(F.length(text) <= end + NEAR, " ").otherwise("")))
    held = lambda words: near.rlike(rf"[^\p{{L}}](?:{words})[^\p{{L}}]")
    score = F.lit(base) + F.when(held(more), MORE).otherwise(0.0) - F.when(held(less), LESS).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 2)


def _spans(text: Column, kind: str) -> Column:
    """All confirmed spans of a kind, by start. Splitting at the matches gives the
    text between them, whose lengths place them."""
    between, found = F.split(text, PATTERNS[kind], -1), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))

    def place(state, pair):
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), _score(text, start, end, kind).alias("score"))
        spans = F.when(_confirmed(kind, pair["found"]), F.concat(state["spans"], F.array(span.cast(SPAN)))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.arrays_zip(between.alias("between"), found.alias("found"))
    pairs = F.filter(pairs, lambda p: p["found"].isNotNull())
    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    kept = lambda s: s["spans"] if kind in BASE else F.filter(s["spans"], lambda x: x["score"] >= LEAST)
    return F.when(text.rlike(SIGNS[kind]), F.aggregate(pairs, start, place, kept)).otherwise(none)


def find_spans(docs: DataFrame, column: str = "spans") -> DataFrame:
    """Add all spans of personal data of each whole ``text`` as an array of ``kind``,
    ``start``, ``end`` (code points, end exclusive) and ``score``, by kind and start.
    Spans of one kind never overlap. Kinds other than BASE need a score of LEAST. A null or empty text has none; other columns and
    repeated rows stay as they are."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn(column, F.concat(*[_spans(text, k) for k in PATTERNS]))


def redact(text: Column, spans: Column, least: float = 0.0) -> Column:
    """Replace spans that score at least ``least`` by their kind in brackets. Of
    overlapping spans the first names the kind, and all of them go."""
    order = F.array_sort(F.transform(F.filter(spans, lambda s: s["score"] >= least),
                                     lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(state, s):
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], F.array(kept, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))) \
            .otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    done = F.aggregate(order, start, cut, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(order) > 0, done).otherwise(text)


def redact_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the name of its kind, and the
    length in ``n_chars`` counted anew if there is such a column. Other columns stay."""
    found = find_spans(docs.select(F.struct(*docs.columns).alias("row"), "text"), "spans") \
        .select("row", redact(F.col("text"), F.col("spans")).alias("clean"))
    renewed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*[renewed[c].alias(c) if c in renewed else F.col("row")[c].alias(c) for c in docs.columns])


def span_report(docs: DataFrame) -> DataFrame:
    """Counts of each kind and the spans as text, one row per document: ``doc_id``,
    ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (of those four kinds'
    spans) and ``spans``, each span as ``kind:start:end``."""
    written = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    found = find_spans(docs.select("doc_id", "text")).select("doc_id", "spans")
    of = lambda *kinds: F.filter("spans", lambda s: reduce(lambda a, b: a | b, [s["kind"] == k for k in kinds]))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE],
                        F.sha2(written(of(*BASE)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
