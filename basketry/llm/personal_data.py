"""Personal data in texts, found by anchor expansion.

An Aho-Corasick automaton finds the places where personal data can be:
at-signs, plus signs, digits, URL schemes, and cues of accounts and secrets.
From each anchor a small parser expands to the boundaries of an address,
number, account or secret and validates it.  Text away from anchors is never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table

# Kinds in the order in which they are reported: four base kinds, then what account, login and secret cues add.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login", "secret")

# Words that name a secret; each is found in lower case, in upper case and with a capital letter.
SECRET_CUES = ("token", "secret", "password", "passwd", "pwd", "api_key", "api-key", "apikey", "access_key", "access-key",
               "accesskey", "private_key", "private-key", "privatekey")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[\x20:=#-]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"([^\s/@:]+:[^\s/@]+)@")
# What may stand between a cue and its value: the rest of the name, a closing quote, then a colon or equals sign.
_ASSIGNED = re.compile(r"[A-Za-z0-9_-]{0,32}[\"']?[\x20\t]{0,4}(?::=|=>|[:=])[\x20\t]{0,4}[\"']?")
_SECRET = re.compile(r"[^\s\"'`,;<>()\[\]{}]+")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue, kind in [("@", "email"), ("+", "phone"), ("://", "login"), ("IBAN", "iban"), ("iban", "iban"), ("Iban", "iban"),
                      *((form, "secret") for cue in SECRET_CUES for form in (cue, cue.upper(), cue.capitalize())),
                      *((digit, "digit") for digit in _DIGITS)]:
        automaton.add_word(cue, kind)
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _valid_iban(account: str) -> bool:
    code = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _valid_secret(value: str) -> bool:
    """Eight characters or more, with both a letter and a digit: plain words and plain numbers after a cue are prose."""
    return len(value) >= 8 and any(map(str.isalpha, value)) and not _DIGITS.isdisjoint(value)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind and then start; positions count code points, ``end`` is exclusive.

    Matches of one kind do not overlap, and one that fails its check is
    dropped whole: nothing shorter is tried in its place.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    past = dict.fromkeys((*KINDS, "digit"), 0)  # where the last expansion of each kind ended
    for at, kind in _anchors().iter(text):
        if kind == "digit":
            # The first digit of a run; the runs of an address or number are parsed together.
            if at >= past["ip"]:
                run = _DOTTED.match(text, at)[0]
                past["ip"] = at + len(run)
                parts, start = run.split("."), at
                # Every four numbers in a row are one address; fewer at the end are none.
                for first in range(0, len(parts) - 3, 4):
                    address = parts[first:first + 4]
                    end = start + sum(map(len, address)) + 3
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in address):
                        found["ip"].append((start, end))
                    start = end + 1
            if at >= past["card"]:
                m = _CARD.match(text, at)
                past["card"] = m.end() if m else at + 1
                if m and 13 <= m.end() - at <= 2 * 19:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and _luhn(digits):
                        found["card"].append(m.span())
        elif kind == "email":
            start = at
            while start > past["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            domain = _DOMAIN.match(text, at + 1)
            if start < at and domain:
                found["email"].append((start, domain.end()))
                past["email"] = domain.end()
            else:
                past["email"] = at + 1
        elif kind == "phone":
            m = _PHONE.match(text, at)
            if m and 9 <= sum(map(_DIGITS.__contains__, m[0])) <= 15:
                found["phone"].append(m.span())
        elif kind == "iban":
            m = _IBAN.match(text, at + 1)
            if m and _valid_iban(m[1]):
                found["iban"].append(m.span(1))
        elif kind == "secret":
            m = _ASSIGNED.match(text, at + 1) if at >= past["secret"] else None
            value = m and _SECRET.match(text, m.end())
            if value:
                past["secret"] = value.end()
                if _valid_secret(value[0]):
                    found["secret"].append(value.span())
        elif at >= past["login"]:
            m = _LOGIN.match(text, at + 1)
            past["login"] = at + 1
            if m:
                found["login"].append(m.span(1))
                past["login"] = m.end()
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (array of ``kind``, ``start``, ``end``) of every document.

    Null and empty texts have no spans, and every row of a repeated id gives
    a row of its own.  An empty table stays empty.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(search, "doc_id long, spans array<struct<kind: string, start: int, end: int>>"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
