"""Test that pseudonyms are format-preserving, valid, consistent and reversible with the key."""

import re
from collections import Counter
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS
from trastienda.llm.pseudonyms import Pseudonymiser, permute
from trastienda.operators.frames import materialise

# The key and all identifiers in this module are synthetic test data.
PSEUDONYMISER = Pseudonymiser("made-up key")
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "667-05-1120": "ssn",
    "+1 (984) 555-0127": "phone",
    "984.555.0127": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.45": "ip",
    "2024-02-29": "date",
    "29/02/2024": "date",
    "29.02.2024": "date",
    "Ana.Pérez7@mail.example.com": "email",
    "ana.pérez7@mail.example.com": "email",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-05-1120 000-05-1120 123-00-1120 900-05-1120",
    "(184) 555-0127",
    "192.0.2.256 192.0.02.4 1.2.3.4.5",
    "2023-02-29 31/04/2024 1492-10-12 0000-00-00",
    "id4111111111111111 and 3.14 and 12 345",
]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def pseudonym_of(corpus) -> dict[str, str]:
    rows = enumerate(f"See {value}, or ({value})." for value in VALID_IDENTIFIERS)
    report = PSEUDONYMISER.report(corpus(rows)).orderBy("doc_id").collect()
    for (value, kind), row in zip(VALID_IDENTIFIERS.items(), report, strict=True):
        new = row.pseudonyms[0].value
        assert (
            row.text == f"See {new}, or ({new})."
            and row.pseudonyms == [(kind, new)] * 2
        ), value
    return {
        value: row.pseudonyms[0].value
        for value, row in zip(VALID_IDENTIFIERS, report, strict=True)
    }


def test_pseudonyms_change_value_and_preserve_format(pseudonym_of):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonym_of.items()
    )


def test_pseudonyms_pass_luhn_iban_and_ipv4_validation(pseudonym_of):
    for card in ("4111111111111111", "3782-822463-10005"):
        digits = [int(digit) for digit in re.findall(r"\d", pseudonym_of[card])][::-1]
        assert (
            sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        ) % 10 == 0
    iban = pseudonym_of["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(pseudonym_of["192.0.2.45"])


def test_pseudonyms_are_consistent_across_formats(pseudonym_of):
    def pseudonym_digits(value: str) -> str:
        return re.sub(r"\D", "", pseudonym_of[value])

    assert pseudonym_digits("4111111111111111") == pseudonym_digits(
        "4111 1111 1111 1111"
    )
    assert pseudonym_digits("+1 (984) 555-0127") == "1" + pseudonym_digits(
        "984.555.0127"
    )
    parsed_date = datetime.strptime(pseudonym_of["29/02/2024"], "%d/%m/%Y").date()
    assert date.fromisoformat(pseudonym_of["2024-02-29"]) == parsed_date
    email = "Ana.Pérez7@mail.example.com"
    assert pseudonym_of[email].lower() == pseudonym_of[email.lower()]


def test_permute_is_bijective_and_key_dependent(spark):
    digits = F.array(F.col("id") % 7, F.expr("id DIV 7 % 10"), F.expr("id DIV 70"))
    permuted_cols = (
        permute(digits, F.lit([7, 10, 3]), key).alias(key) for key in ("one", "other")
    )
    rows = spark.range(210).select(*permuted_cols).collect()
    domain = {(a, b, c) for a in range(7) for b in range(10) for c in range(3)}
    assert {tuple(row.one) for row in rows} == domain
    assert sum(row.one == row.other for row in rows) < 8


def test_invalid_identifiers_and_edge_case_rows_are_unchanged(corpus):
    rows = [*enumerate(INVALID_IDENTIFIERS), *EDGE_CASE_ROWS]
    report = PSEUDONYMISER.report(corpus(rows)).drop("pseudonyms").collect()
    assert Counter(map(tuple, report)) == Counter((*row, 0) for row in rows)


def test_restore_reverses_rewrite_and_preserves_other_columns(corpus):
    docs = corpus(
        [
            (1, f"{LONG_TEXT} {'; '.join(VALID_IDENTIFIERS)}"),
            (2, "at 2001-09-30T10:15"),
            (3, None),
        ]
    )
    rewritten = materialise(PSEUDONYMISER.rewrite(docs))
    assert [row.doc_id for row in rewritten.intersect(docs).collect()] == [3]
    assert sorted(PSEUDONYMISER.restore(rewritten).collect()) == sorted(docs.collect())


def test_query_plan_has_no_python_udfs(corpus, capsys):
    report = PSEUDONYMISER.report(corpus([]))
    report.explain("extended")
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert report.collect() == []
