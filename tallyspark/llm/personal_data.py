"""Personal data in texts, found with built-in Spark functions only.

Regular expressions propose spans, checks on the digits confirm them (Luhn for
cards, mod 97 for bank accounts, ranges and lengths for the rest), and words
standing nearby raise or lower a span's score.

The patterns use possessive repeats and look-behinds. These match the same spans
as the plain forms but neither recurse nor rescan, so a text that is one long run
of digits or letters is still read in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.texts import read_table

# Characters before a span that are searched for context words.
CONTEXT_CHARS = 40
SPAN = "struct<kind:string,start:bigint,end:bigint,value:string,score:double>"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: ``needs`` is a cheap test that texts without
    any match fail, ``context`` the words that make a match likelier, ``score``
    the confidence without them, and ``least`` what a span must reach. With
    ``ahead``, group 1 of the pattern looks ahead to the span and only its first
    character is consumed: a run that fails the check can't hide a span inside it."""

    name: str
    pattern: str
    needs: str
    context: str
    score: float
    least: float = 0.0
    ahead: bool = False


EMAIL = Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             "@", r"mail|contact|write|adresse|correo", 0.9)
IP = Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
          ".", r"\bip\b|host|server|login|address", 0.6)
CARD = Kind("card", r"[0-9](?:[\x20-]?+[0-9])++",
            "", r"card|visa|credit|karte|carte|tarjeta", 0.7)
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
             "+", r"phone|tel|call|mobile|fax|anruf", 0.7)
# Characters of an account number, by the country codes that it may start with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = Kind("iban", r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?=((?:%s)(?![A-Za-z0-9])))[A-Z]" % "|".join(
                r"(?:%s)[0-9]{2}(?:\x20?+[A-Z0-9]){%d}" % (codes.replace(" ", "|"), n - 4) for n, codes in IBAN_LENGTHS.items()),
            "", r"iban|account|bank|konto|compte|cuenta", 0.8, ahead=True)
SSN = Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
           "-", r"ssn|social security", 0.3, 0.5)
# Kinds in the order that spans are listed in.
KINDS = (EMAIL, IP, CARD, PHONE, IBAN, SSN)
BASE_KINDS = KINDS[:4]


def mod97(value: Column) -> Column:
    """Remainder of an account number as ISO 13616 reads it: the first four
    characters moved to the end, A-Z as 10-35."""
    moved = F.concat(F.substring(value, 5, 64), F.substring(value, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)
    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), step)


def confirmed(kind: Kind, value: Column) -> Column:
    """The check that a proposed span of this kind has to pass."""
    if kind is EMAIL or kind is SSN:
        return F.lit(True)
    if kind is IP:
        # Leading zeros don't count, so parts of any length are compared safely.
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "")
                        .rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind is IBAN:
        return mod97(F.translate(value, " ", "")) == 1
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind is PHONE:
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)


def spans_of(kind: Kind, text: Column) -> Column:
    """Array of the confirmed spans of one kind, by start.

    Splitting a text by a pattern and extracting all its matches walk through
    the same matches, so the lengths of pieces and matches add up to positions.
    """
    pieces = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.ahead)))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        value = pair["value"]
        end = start + F.length(value)
        holds = value.isNotNull() & confirmed(kind, value)
        if kind.ahead:
            last = F.get(state["spans"], F.size(state["spans"]) - 1)["end"]
            holds = (start >= F.coalesce(last, F.lit(0))) & holds
        return F.struct((start + 1 if kind.ahead else end).alias("at"), F.when(
            holds,
            F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), value.alias("value")))),
        ).otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(pieces.alias("piece"), found.alias("value"))
    empty = F.from_json(F.lit("[]"), "array<struct<start:bigint,end:bigint,value:string>>")
    walked = F.aggregate(pairs, F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans")),
                         step, lambda state: state["spans"])

    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substring(text, first.cast("int") + 1, (span["start"] - first).cast("int")))
        score = F.when(before.rlike(kind.context), (1 + F.lit(kind.score)) / 2).otherwise(F.lit(kind.score))
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["value"].alias("value"), score.alias("score"))

    spans = F.filter(F.transform(walked, scored), lambda span: span["score"] >= kind.least)
    return F.when(text.contains(kind.needs) & text.rlike(kind.pattern), spans).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``spans`` to every row of ``docs``: an array of kind, start, end (code
    points, end exclusive), value and score, by kind as listed, then start.

    Spans of one kind never overlap; those of different kinds may. A null text
    counts as empty and has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("spans", F.concat(*[spans_of(kind, text) for kind in kinds]))


def mask_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets, as in
    ``<email>``; where spans overlap, the one that starts first (then the longer)
    names the whole stretch. Null texts stay null, other columns as they are."""
    found = find_personal_data(docs.select(F.struct("*").alias("row"), "text"), kinds)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("last"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        end = -span["last"]
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], end).alias("at"),
            F.when(fresh, F.concat(state["parts"], F.array(gap, F.concat(F.lit("<"), span["kind"], F.lit(">")))))
            .otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(ordered, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return found.select("row", text.alias("masked")).select(
        *[F.col("masked").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [k.name for k in BASE_KINDS]

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("best_score"))
