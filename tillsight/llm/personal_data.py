"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

Kinds are e-mail addresses, IPv4 addresses, payment cards (14 to 19 digits with a valid Luhn
checksum), international phone numbers (10 to 15 digits) and bank accounts (IBAN with a remainder
of 1 modulo 97). A match that fails its check is dropped; no shorter or later part of it is tried.
Only bank accounts end where their country's length says, whatever capitals or digits follow.

A span's score starts from how telling its check is and rises when a word that belongs to its
kind ("card", "call", "iban") stands within a few words before or after it. Scores rank spans for
review; they never remove one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.words import add_columns

KINDS = ("email", "ip", "card", "phone", "iban")
CONTEXT_CHARS = 40

SPANS = "array<struct<start:int,end:int,kind:string,score:double>>"

# Letters and digits that may stand before the @ of an address, and what must follow it.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds only save time: a run of digits that fails at its start fails everywhere.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
# Characters of an account number by country, without spaces.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = {
    country: re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]){{{length - 4}}}\b")
    for length, countries in _IBAN_LENGTHS.items() for country in countries.split()
}
_OTHER_IBAN = re.compile(r"[A-Z0-9]{4}(?: ?[A-Z0-9]){11,30}\b")

_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|correo|courriel)\b", re.IGNORECASE),
    "ip": re.compile(r"\b(?:ip|host|server|address|login|adresse|servidor)\b", re.IGNORECASE),
    "card": re.compile(r"\b(?:card|visa|credit|payment|karte|carte|tarjeta)\b", re.IGNORECASE),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|telefono)\b", re.IGNORECASE),
    "iban": re.compile(r"\b(?:iban|bank|account|konto|compte|cuenta)\b", re.IGNORECASE),
}
_BASE_SCORE = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.7, "iban": 0.9}
_CONTEXT_SCORE = 0.1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(match: str) -> bool:
    digits = _digits(match)
    return 14 <= len(digits) <= 19 and luhn(digits)


def _is_ip(match: str) -> bool:
    parts = [part.lstrip("0") for part in match.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_phone(match: str) -> bool:
    return 10 <= len(_digits(match)) <= 15


def _is_iban(match: str) -> bool:
    code = match.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from the @ so that a long word is read once."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        start = at
        while start > end and _LOCAL_CHARS[ord(text[start - 1]) & 127] and text[start - 1] < "\x80":
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; the search goes on right after each start that fails."""
    end = 0
    for start in _IBAN_START.finditer(text):
        if start.start() >= end:
            found = _IBANS.get(start.group()[:2], _OTHER_IBAN).match(text, start.start())
            if found and _is_iban(found.group()):
                end = found.end()
                yield found.span()


_LOCAL_CHARS = [bool(_LOCAL.match(chr(c))) for c in range(128)]


def _confirmed(pattern: re.Pattern, check: Callable[[str], bool]) -> Callable:
    return lambda text: (m.span() for m in pattern.finditer(text) if check(m.group()))


_FINDERS = {
    "email": _emails,
    "ip": _confirmed(_IP, _is_ip),
    "card": _confirmed(_CARD, _is_card),
    "phone": _confirmed(_PHONE, _is_phone),
    "iban": _ibans,
}


def personal_spans(text: str) -> list[tuple[int, int, str, float]]:
    """All confirmed spans (start, end, kind, score) by start, then in the order of the kinds."""
    found = []
    for rank, kind in enumerate(KINDS):
        for start, end in _FINDERS[kind](text):
            near = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
            told = any(_CONTEXT[kind].search(part) for part in near)
            found.append((start, rank, end, kind, _BASE_SCORE[kind] + _CONTEXT_SCORE * told))
    return [(start, end, kind, score) for start, _, end, kind, score in sorted(found)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, and with ``pii``: the spans of each text in code points.

    A null or empty text has none. Other columns stay, whatever their names, but for ``pii``.
    """
    def spans(texts: list[str]) -> dict[str, list]:
        return {"pii": [[dict(zip(("start", "end", "kind", "score"), s, strict=True)) for s in personal_spans(t)] for t in texts]}

    return add_columns(docs.drop("pii"), spans, {"pii": SPANS})


def redact(text: str) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping ones the longest."""
    kept, at = [], 0
    spans = sorted(personal_spans(text), key=lambda s: (s[0], -s[1]))
    for start, end, kind, _ in spans:
        if start >= at:
            kept.append(f"{text[at:start]}[{kind}]")
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[email]``, ``[card]`` and so on.

    All rows and columns stay; ``n_chars``, if there is one, is counted anew. Null stays null.
    """
    renamed = docs.withColumn("_has_text", F.col("text").isNotNull())
    changed = add_columns(renamed, lambda texts: {"_redacted": [redact(t) for t in texts]}, {"_redacted": "string"})
    text = F.when(F.col("_has_text"), F.col("_redacted"))
    columns = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return changed.select(*[columns.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, all spans as text, and a digest of those but bank accounts."""
    found = find_personal_data(docs.select("doc_id", "text"))
    of = lambda kind: F.filter("pii", lambda s: s["kind"] == kind)
    count = lambda kind: F.size(of(kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("pii", lambda s: s["kind"] != "iban")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS if kind != "iban"],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("pii")).alias("spans"),
        count("iban"),
        F.array_max(F.col("pii.score")).alias("top_score"),
    )
