"""The anchor parsers find exactly what plain regular expressions find."""

from __future__ import annotations

import hashlib
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from factweave.llm import personal

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def brute(text: str) -> list:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [("email", EMAIL, lambda m: True),
              ("ip", IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
              ("card", CARD, lambda m: 13 <= len(digits(m)) <= 19
               and personal.passes_luhn(digits(m))),
              ("phone", PHONE, lambda m: 9 <= len(digits(m)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, ok in checks
            for m in re.finditer(pattern, text) if ok(m)]


def base(text: str) -> list:
    return [s for s in personal.find_spans(text) if s[0] in personal.BASE_KINDS]


@settings(max_examples=3000, deadline=None)
@given(st.text(alphabet="ab@.-+ 0123459()é\n%", max_size=60))
def test_agrees_with_regular_expressions(text):
    assert base(text) == brute(text)


def test_known_items_are_masked():
    # All made up for the test: reserved numbers and names, no real person.
    text = ("mail ann.b@mail.example.com, call +1 (555) 555-0100, card 4111 1111 1111 1111, "
            "from 10.0.0.7; password=ab12cd34 see https://ann:pw1@example.com/x and http://example.com/")
    kinds = [s[0] for s in personal.find_spans(text)]
    assert kinds == ["email", "email", "ip", "card", "phone", "account", "address"]
    assert personal.mask(text) == ("mail [EMAIL], call [PHONE], card [CARD], from [IP]; "
                                   "password=[ACCOUNT] see [ADDRESS] and http://example.com/")


def test_secrets_and_bank_accounts():
    # All made up for the test: no real secrets; the bank accounts are the usual examples.
    for text, secret in [
            ('token = "04db17aa90"', "04db17aa90"), ('password = "hunter22"', "hunter22"),
            ('{"api_key": "abc123"}', "abc123"), ("'secret': 'p@ss!w0rd'", "p@ss!w0rd"),
            ("access_token=ab12cd34", "ab12cd34"), ('token = "ab12cd34 left open', "ab12cd34"),
            ("IBAN: GB82 WEST 1234 5698 7654 32 is mine", "GB82 WEST 1234 5698 7654 32"),
            ("IBAN DE89 3704 0044 0532 0130 00.", "DE89 3704 0044 0532 0130 00"),
            ('"iban": "DE89370400440532013000"', "DE89370400440532013000")]:
        assert [text[a:b] for k, a, b in personal.find_spans(text) if k == "account"] == [secret]
        assert personal.mask(text) == text.replace(secret, "[ACCOUNT]")
    for text in ("IBAN DE88 3704 0044 0532 0130 00", "tokens 1234567", 'token = "word"'):
        assert not [s for s in personal.find_spans(text) if s[0] == "account"]


def test_secrets_of_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    secrets = [(r.text, m.span(1)) for r in docs.collect()
               for m in re.finditer(r'\btoken = "([0-9a-f]+)"', r.text or "")]
    assert secrets and all(("account", *span) in personal.find_spans(text) for text, span in secrets)


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000, "a" * 300_000 + "@b.c",
                 "token='" * 50_000, "token=" * 50_000, "iban " * 60_000):
        personal.find_spans(text)


def test_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    made = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-2, "", 0)],
                                 "doc_id bigint, text string, spans int")
    for frame in (docs, made):
        want = {r.doc_id: brute(r.text or "") for r in frame.collect()}
        got = personal.find_personal_data(frame).collect()
        assert len(got) == frame.count()
        for r in got:
            listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
            assert r.spans.startswith(listed)
            assert r.n_email == sum(s[0] == "email" for s in want[r.doc_id])
    assert personal.find_personal_data(made.limit(0)).count() == 0
    assert sum(r.n_email for r in personal.find_personal_data(docs).collect()) > 0
