"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh in.

Addresses, card numbers and international phone numbers are reported wherever they are
well formed. Weaker candidates (short card numbers, local phone numbers, tax numbers) need
a word close by that says what they are. All searches take time in proportion to the
text, whatever it holds.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .buffers import map_batches, schema_with, text_slices

#: Kinds that need no context, in the order of reports.
CERTAIN = ("email", "ip", "card", "phone")
#: Kinds that are reported from ``THRESHOLD`` on: their score once confirmed, and words that raise it.
WEIGHED = {
    "iban": (0.6, ("iban", "account", "bank", "konto", "compte", "banque", "cuenta", "banco")),
    "short_card": (0.3, ("card", "visa", "mastercard", "amex", "credit", "karte", "kreditkarte", "carte", "tarjeta")),
    "local_phone": (0.2, ("phone", "tel", "telephone", "mobile", "call", "fax", "telefon", "handy", "téléphone", "teléfono", "móvil")),
    "tax_number": (0.2, ("ssn", "social", "security", "tax", "steuernummer", "fiscal", "nif", "dni")),
}
THRESHOLD, CONTEXT = 0.5, 0.4
#: Characters before and after a candidate in which its words are looked for.
BEFORE, AFTER = 40, 20

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
COUNTRY = re.compile(r"[A-Z]{2}[0-9]{2}")
ACCOUNT = re.compile(r"(?:\x20?[A-Z0-9]){11,30}")
TAX_NUMBER = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
WORD = re.compile(r"\w+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str):
    """Mail addresses. Each is found from its @ backwards, as its name may be preceded by any amount of text."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = at + 1
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def addresses(text: str):
    """Four numbers up to 255 joined by dots; longer chains are cut into fours."""
    for chain in DOTTED.finditer(text):
        start, parts = chain.start(), chain.group().split(".")
        for k in range(0, len(parts) - 3, 4):
            stop = start + sum(map(len, parts[k:k + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[k:k + 4]):
                yield start, stop
            start = stop + 1


def accounts(text: str):
    """International account numbers; words that follow one are left out."""
    done = 0
    for country in COUNTRY.finditer(text):
        start = country.start()
        rest = ACCOUNT.match(text, country.end())
        if not rest or start < done or text[start - 1:start].isalnum():
            continue
        for stop in range(rest.end(), country.end() + 10, -1):
            account = text[start:stop].replace(" ", "")
            if text[stop - 1] != " " and not text[stop:stop + 1].isalnum() and len(account) >= 15 and mod_97(account):
                yield start, stop
                done = stop
                break


def private_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Personal data in ``text`` as (kind, start, end, score), by kind and start."""
    spans = {"email": list(emails(text)), "ip": list(addresses(text)), "card": [], "phone": []}
    for found in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, found.group())) <= 15:
            spans["phone"].append(found.span())
    weak = []
    for found in DIGITS.finditer(text):
        digits = found.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans["card"].append(found.span())
        elif TAX_NUMBER.fullmatch(found.group()):
            weak.append(("tax_number", *found.span()))
        elif 13 <= len(digits) <= 15 and luhn(digits):
            weak.append(("short_card", *found.span()))
        elif 7 <= len(digits) <= 12:
            weak.append(("local_phone", *found.span()))
    weak += [("iban", *span) for span in accounts(text)]

    def near(kind: str, start: int, stop: int) -> float:
        around = text[max(0, start - BEFORE):start] + " " + text[stop:stop + AFTER]
        return CONTEXT if set(WORD.findall(around.lower())) & set(WEIGHED[kind][1]) else 0.0

    result = [(kind, start, stop, 1.0) for kind in CERTAIN for start, stop in spans[kind]]
    taken, at, end, added = sorted((start, stop) for _, start, stop, _ in result), 0, 0, []
    for kind, start, stop in sorted(weak, key=lambda s: s[1]):
        while at < len(taken) and taken[at][0] <= start:
            end = max(end, taken[at][1])
            at += 1
        score = WEIGHED[kind][0] + near(kind, start, stop)
        if score >= THRESHOLD and end <= start and not (at < len(taken) and taken[at][0] < stop):
            added.append((kind, start, stop, score))
            end = stop
    return result + sorted(added, key=lambda s: (list(WEIGHED).index(s[0]), s[1]))


def with_private_data(docs: DataFrame) -> DataFrame:
    """Add ``private`` to ``docs``: personal data in ``text`` as (kind, start, end, score), by kind and start.

    Positions count code points; the end is exclusive. Null and empty texts hold none.
    A column ``private`` is replaced.
    """
    docs = docs.drop("private")
    names = docs.columns
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def find(batches):
        for batch in batches:
            for part, _, _ in text_slices(batch):
                found = [[dict(zip(("kind", "start", "end", "score"), span)) for span in private_spans(text or "")]
                         for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], [*names, "private"])

    return map_batches(docs, find, schema_with(docs, "private array<struct<kind:string,start:int,end:int,score:double>>"))


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: how much of each certain kind, a digest of those spans, and all spans."""
    found = with_private_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("private", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN),
                        F.sha2(joined(of(*CERTAIN)).cast("binary"), 256).alias("base_sha256"), joined(F.col("private")).alias("spans"))
