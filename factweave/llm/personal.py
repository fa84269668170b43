"""Personal data in texts: anchors found by Aho-Corasick, boundaries by local parsers.

One pass of the automaton over a text reports every at-sign, plus sign, digit, scheme
and identifier cue. Each anchor has a parser that looks only at the characters around
it, finds where the item begins and ends and checks it, so the work is linear in the
text. Spans count code points, with an exclusive end.

* ``email``, ``ip``, ``card`` and ``phone`` are the leftmost matches that do not overlap
  within their kind; a match that fails its check is dropped and not retried.
* ``account``: the value behind a cue such as ``password=`` or ``"api_key":``, with or without
  quotes. Behind ``IBAN`` also a number printed in groups, if its length and checksum fit.
* ``address``: a web address that holds a user name.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factweave.llm.corpus import read_corpus, whole_text

KINDS = ("email", "ip", "card", "phone", "account", "address")
BASE_KINDS = KINDS[:4]
CUES = ("password", "passwd", "pwd", "passcode", "secret", "api_key", "apikey", "access_token",
        "token", "iban", "account", "account number", "ssn", "passport", "username", "user id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_QUOTED = re.compile(r"""["']?\s?[=:#]\s?(["'])([^\s"']{6,}+)\1""")
_VALUE = re.compile(r"""["']?\s?[=:#]\s?["']?([A-Za-z0-9][A-Za-z0-9_+/.-]{4,}[A-Za-z0-9])""")
_IBAN = re.compile(r"""["']?\s?[=:#]?\s?["']?([A-Za-z]{2}[0-9]{2}(?:[\x20\xa0-]?[A-Za-z0-9]){11,29})""")
#: How many letters and digits a bank account number has in each country.
_IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22,
    "BI": 27, "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27,
    "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28,
    "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22,
    "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23,
    "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24,
    "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28,
    "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}
_USER_URL = re.compile(r"://[^\s/@?#]+@[^\s/?#]+[^\s]*")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+":
        found.add_word(sign, (sign, 1))
    for digit in "0123456789":
        found.add_word(digit, ("0", 1))
    found.add_word("://", (":", 3))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            found.add_word(form, ("=", len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _bank_account(text: str, at: int) -> tuple[int, int] | None:
    """The span of a valid IBAN, also in groups, that follows directly at ``at``."""
    if not (m := _IBAN.match(text, at)):
        return None
    places = [i for i in range(*m.span(1)) if text[i].isalnum()]
    size = _IBAN_LENGTHS.get(m[1][:2].upper(), 99)
    if len(places) < size or text[places[size - 1] + 1:places[size - 1] + 2].isalnum():
        return None
    number = [text[i] for i in places[:size]]
    value = int("".join(str(int(c, 36)) for c in number[4:] + number[:4]))
    return (places[0], places[size - 1] + 1) if value % 97 == 1 else None


def _value(text: str, at: int) -> tuple[int, int] | None:
    """The span of the value, with a digit in it, that a separator at ``at`` assigns."""
    for pattern in (_QUOTED, _VALUE):
        if (m := pattern.match(text, at)) and any(c.isdigit() for c in m[m.lastindex]):
            return m.span(m.lastindex)
    return None


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Every span ``(kind, start, end)`` of a text, by kind as in ``KINDS``, then start."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended, also failed ones
    last_digit = -2
    for end, (sign, width) in _anchors().iter(text):
        at = end + 1 - width
        if sign == "0":
            begins, last_digit = at != last_digit + 1, at
            if not begins:
                continue
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                digits = _NOT_DIGIT.sub("", m[0])
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(m.span())
            if at >= done["ip"] and (m := _IP.match(text, at)):
                done["ip"] = m.end()
                if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m.groups()):
                    found["ip"].append(m.span())
        elif sign == "@":
            start = at
            if m := _DOMAIN.match(text, at + 1):
                while start > done["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    found["email"].append((start, m.end()))
                    done["email"] = m.end()
        elif sign == "+":
            if m := _PHONE.match(text, at):
                if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    found["phone"].append(m.span())
        elif sign == ":":
            start = at
            while start > done["address"] and text[start - 1].isalpha():
                start -= 1
            if start < at and (m := _USER_URL.match(text, at)):
                found["address"].append((start, m.end()))
                done["address"] = m.end()
        elif at >= done["account"] and not text[at - 1:at].isalnum():
            span = text[at:end + 1].lower() == "iban" and _bank_account(text, end + 1)
            if span := span or _value(text, end + 1):
                found["account"].append(span)
                done["account"] = span[1]
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def mask(text: str) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans as one."""
    out, at = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _listed(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data per row of ``docs(doc_id, text)``.

    ``base_sha256`` is the digest of the spans of the first four kinds. A null text counts
    as empty: no spans and the digest of the empty string. Repeated rows stay repeated,
    further columns are ignored, and an empty table gives an empty result.
    """
    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                  "spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_spans(text)
            base = [s for s in spans if s[0] in BASE_KINDS]
            rows.append((*(sum(s[0] == k for s in base) for k in BASE_KINDS),
                         hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone",
                                           "base_sha256", "spans"])

    return docs.select("doc_id", scan(whole_text()).alias("found")).select("doc_id", "found.*")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; null texts stay null."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn("text", masked("text"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the personal data found in it."""
    return find_personal_data(read_corpus(spark, data_dir, "documents"))
