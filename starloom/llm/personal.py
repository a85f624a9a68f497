"""Personal data: patterns propose spans, checksums confirm them, words nearby adjust the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import texts
from starloom.llm.spans import in_order, spans, with_matches

# Where a long run of characters can't match, these look at it once only: a
# match starts at the beginning of the run or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
}
KINDS = list(PATTERNS)

# Words in the text around a span that make its kind more likely.
CONTEXT = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip\b|address|server|host|login",
    "card": "card|visa|credit|debit|payment|cvv|expir",
    "phone": "phone|tel|call|mobile|fax|reach",
    "iban": "iban|bank|account|transfer",
}
NEAR = 40


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    backwards = F.split(F.reverse(digits(match)), "")
    value = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0))
    return F.aggregate(F.transform(backwards, value), F.lit(0), lambda a, x: a + x) % 10 == 0


def mod_97(match: Column) -> Column:
    """Whether an IBAN's remainder by 97 is 1, with letters as 10 to 35."""
    bare = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(bare, F.lit(5)), F.left(bare, F.lit(4))), "")
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(moved, F.lit(0), lambda a, c: (a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97) == 1


def between(match: Column, least: int, most: int) -> Column:
    return F.length(digits(match)).between(least, most)


HOLDS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: F.forall(F.split(m, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))).between(0, 3)
                             & (F.right(F.concat(F.lit("00"), x), F.lit(3)).cast("int") <= 255)),
    "card": lambda m: F.when(between(m, 14, 19), luhn(m)),
    "phone": lambda m: between(m, 10, 15),
    "iban": mod_97,
}
CHECKED = ("card", "iban")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``spans``, an array of ``kind``, ``at``, ``until``, ``match``, ``score``.

    A card number must pass Luhn and an IBAN its remainder by 97. The score is
    0.5, plus 0.3 for a checksum and 0.2 for a word of ``CONTEXT`` within
    ``NEAR`` characters (not beyond the next match of the same kind). Null and
    empty texts have no spans. Rows are treated one by one, so repeated rows
    give repeated results, and nothing is shuffled.
    """
    found = with_matches(texts(docs, id_col, text_col), PATTERNS, near=NEAR)

    def scored(x: Column) -> Column:
        context = F.lit(False)
        for kind, words in CONTEXT.items():
            context = context | ((x["kind"] == kind) & F.lower(F.concat(x["before"], F.lit(" "), x["after"])).rlike(words))
        score = 0.5 + F.when(x["kind"].isin(*CHECKED), 0.3).otherwise(0.0) + F.when(context, 0.2).otherwise(0.0)
        return F.struct(x["kind"].alias("kind"), x["at"].alias("at"), x["until"].alias("until"),
                        x["match"].alias("match"), F.round(score, 1).alias("score"))

    every = F.concat(*[spans(kind, HOLDS[kind]) for kind in KINDS])
    return found.select("id", F.transform(in_order(every, KINDS), scored).alias("spans"))
