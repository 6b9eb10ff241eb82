"""Find and mask personal data in texts.

Regular expressions propose spans, checksums confirm them (Luhn for payment
cards, mod 97 for bank accounts), and words just before a span move its score.
Everything is a column expression, so a scan, the search and the masking run in
one pass without a shuffle.

Defined results for odd input: a null text counts as empty and has no spans;
very long texts are searched whole (the patterns are possessive or anchored at
the start of a run, so their time stays linear); repeated rows each get their
own spans. Nothing is added to the input but the columns the caller names.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearframe.sources.tables import read_table

#: Characters before a span that are searched for context words.
CONTEXT_CHARS = 48
#: Spans of a kind that needs context count from this score on.
MIN_SCORE = 0.5

#: Characters in a bank account number, and the countries whose numbers have
#: so many (ISO 13616, with the countries that use the format unregistered).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                 for length, countries in IBAN_LENGTHS.items())
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.transform(F.array(value), use)[0]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum ends in 0."""

    def check(digits: Column) -> Column:
        def weight(i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + weight(i))
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)

    return _let(_digits(match), check)


def _mod_97(match: Column) -> Column:
    """The check of an international bank account number."""

    def remainder(code: Column) -> Column:
        turned = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))

        def step(acc: Column, i: Column) -> Column:
            c = F.ascii(F.substring(turned, i, F.lit(1)))
            return F.when(c < 65, acc * 10 + c - 48).otherwise(acc * 100 + c - 55) % 97

        return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), step) == 1

    return _let(F.regexp_replace(match, " ", ""), remainder)


@dataclass(frozen=True)
class Kind:
    """``hint``: a cheap test that a text with such a span always passes.
    ``always``: valid spans count whatever their score. ``taken``: when given,
    the pattern looks ahead for the span, its first group, and takes up so many
    characters itself; the search goes on behind them, so a candidate that turns
    out invalid hides no other."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True
    taken: int | None = None


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.9, "mail|contact|write to|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]\\.[0-9]",
         lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.6, "ip|address|host|server|adresse"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _luhn, 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "\\+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?=((?:{_IBAN})(?![A-Za-z0-9])))[A-Z]{{2}}", "[A-Z]{2}[0-9]{2}",
         _mod_97, 0.8, "iban|account|bank|konto|compte|cuenta", taken=2),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-",
         lambda m: F.lit(True), 0.3, "ssn|social security|tax id", always=False),
)
#: The kinds that stand on their pattern and check alone, in report order.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _spans_of(text: Column, kind: Kind) -> Column:
    """Valid matches of one kind from left to right. Matches and the
    gaps between them alternate, so running lengths give the offsets."""

    def place(acc: Column, pair: Column) -> Column:
        gap, match = pair["0"], pair["1"]
        start = acc["at"] + F.length(gap)
        end = start + F.coalesce(F.length(match), F.lit(0))
        near = F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, (1 - kind.score) / 2).otherwise(0.0)
        keep = match.isNotNull() & F.coalesce(kind.valid(match), F.lit(False))
        if not kind.always:
            keep = keep & (score >= MIN_SCORE)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        return F.struct((end if kind.taken is None else start + kind.taken).alias("at"),
                        F.when(keep, F.concat(acc["spans"], F.array(span.cast(_SPAN)))).otherwise(acc["spans"])
                        .alias("spans"))

    empty = F.array().cast(f"array<{_SPAN}>")
    pattern = F.lit(kind.pattern)

    def positions(matches: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("0"), matches.alias("1"))
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
        return F.when(F.size(matches) > 0, F.aggregate(pairs, start, place, lambda a: a["spans"])).otherwise(empty)

    found = F.regexp_extract_all(text, pattern, F.lit(0 if kind.taken is None else 1))
    return F.when(text.rlike(kind.hint), _let(found, positions)).otherwise(empty)


def personal_spans(text: Column) -> Column:
    """All spans of personal data in ``text``: an array of (kind, start, end,
    score), by kind as listed in ``KINDS`` and then by start. Offsets count
    code points; the end is exclusive."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans_of(text, k) for k in KINDS])


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in square brackets.
    Overlapping spans are masked as one, named after the first."""

    def add(acc: Column, span: Column) -> Column:
        fresh = span["start"] >= acc["at"]
        kept = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["parts"], F.array(kept, mark))).otherwise(acc["parts"]).alias("parts"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(by_start, start, add, finish)).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all columns and rows
    stay, a null text stays null."""
    masked = _let(personal_spans(F.col(text)), lambda s: mask_spans(F.col(text), s))
    return docs.withColumn(text, masked)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of the base
    spans, and the list of all spans with their scores."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select(
        "doc_id", *[count(k) for k in BASE_KINDS],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        F.transform("found", lambda s: F.round(s["score"], 3)).alias("scores"),
    )
