"""Convert personal identifiers to and from mixed-radix digits.

Each format enumerates all valid values with a given layout. Any other digits with the same radices
therefore produce a valid value with that layout, with its check digits recomputed.
"""

import re
from abc import ABC, abstractmethod
from datetime import date
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from trastienda.llm.expressions import let, replace_sequentially


class IdentifierFormat(ABC):
    """Base class for one `kind` of identifier, detected by the regex `pattern`."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Check whether a regex match is valid. Out-of-range digits are rejected separately."""
        return F.lit(True)

    def radices(self, value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(self.read(value)))

    @abstractmethod
    def read(self, value: Column) -> Column:
        """Extract the mixed-radix digits that identify `value` among values with its layout."""

    @abstractmethod
    def write(self, value: Column, new_digits: Column) -> Column:
        """Format `new_digits` as an identifier with the same layout as `value`."""


class PaymentCard(IdentifierFormat):
    """A Luhn-valid card number. The first digit is preserved, as it identifies the network."""

    kind = "card"
    pattern = r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}"

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_digits(value)) % 10 == 0

    def read(self, value: Column) -> Column:
        return F.slice(_extract_digits(value), 2, F.size(_extract_digits(value)) - 2)

    def write(self, value: Column, new_digits: Column) -> Column:
        payload = F.concat(F.slice(_extract_digits(value), 1, 1), new_digits)
        check_digit = F.pmod(-self._luhn_sum(F.array_append(payload, 0)), 10)
        return _fill_slots(value, r"\d", F.array_append(payload, check_digit))

    @staticmethod
    def _luhn_sum(card_digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            return F.when((index % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(
                digit
            )

        return F.aggregate(
            F.transform(F.reverse(card_digits), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )


class Iban(IdentifierFormat):
    """An IBAN that passes the mod-97 check. The country code and other letters are preserved."""

    kind = "iban"
    pattern = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"

    def is_valid(self, value: Column) -> Column:
        has_valid_checksum = F.substring(value, 3, 2) == self._check_digits(value)
        return has_valid_checksum & (F.size(self.read(value)) >= 8)

    def read(self, value: Column) -> Column:
        return _extract_digits(F.substr(value, F.lit(5)))

    def write(self, value: Column, new_digits: Column) -> Column:
        without_checksum = _fill_slots(
            value, r"\d", F.concat(F.lit([0, 0]), new_digits)
        )
        return let(
            without_checksum, lambda iban: F.overlay(iban, self._check_digits(iban), 3)
        )

    @staticmethod
    def _check_digits(iban: Column) -> Column:
        def mod97_step(remainder: Column, char: Column) -> Column:
            number = F.conv(char, 36, 10).cast("int")
            return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

        rearranged = F.concat(
            F.substr(iban, F.lit(5)), F.substring(iban, 1, 2), F.lit("00")
        )
        return F.format_string(
            "%02d",
            98 - F.aggregate(_extract_all(rearranged, r"\w"), F.lit(0), mod97_step),
        )


class SocialSecurityNumber(IdentifierFormat):
    """A US SSN: no part is all zeros, and the area number is below 900 and not 666."""

    kind = "ssn"
    pattern = r"(?!666)\d{3}-\d\d-\d{4}"

    def radices(self, value: Column) -> Column:
        return F.lit([898, 99, 9999])

    def read(self, value: Column) -> Column:
        parts = _numbers(value, r"\d+")
        area = parts[0] - F.when(parts[0] > 666, 2).otherwise(1)
        return F.array(area, parts[1] - 1, parts[2] - 1)

    def write(self, value: Column, new_digits: Column) -> Column:
        area = new_digits[0] + F.when(new_digits[0] >= 665, 2).otherwise(1)
        return F.format_string(
            "%03d-%02d-%04d", area, new_digits[1] + 1, new_digits[2] + 1
        )


class NorthAmericanPhone(IdentifierFormat):
    """A ten-digit phone number whose area code and exchange do not start with 0 or 1."""

    kind = "phone"
    pattern = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
    _LOWEST = [2, 0, 0, 2, 0, 0, 0, 0, 0, 0]

    def radices(self, value: Column) -> Column:
        return F.lit([10 - min_digit for min_digit in self._LOWEST])

    def read(self, value: Column) -> Column:
        return F.zip_with(
            F.slice(_extract_digits(value), -10, 10),
            F.lit(self._LOWEST),
            lambda a, b: a - b,
        )

    def write(self, value: Column, new_digits: Column) -> Column:
        country_code = F.slice(
            _extract_digits(value), 1, F.size(_extract_digits(value)) - 10
        )
        national_number = F.zip_with(
            new_digits, F.lit(self._LOWEST), lambda a, b: a + b
        )
        return _fill_slots(value, r"\d", F.concat(country_code, national_number))


class InternationalPhone(IdentifierFormat):
    """Any other phone number: "+" and 8 to 15 digits. The first two (the region) are preserved."""

    kind = "phone"
    pattern = r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"

    def read(self, value: Column) -> Column:
        return F.slice(_extract_digits(value), 3, 13)

    def write(self, value: Column, new_digits: Column) -> Column:
        return _fill_slots(
            value, r"\d", F.concat(F.slice(_extract_digits(value), 1, 2), new_digits)
        )


class IpAddress(IdentifierFormat):
    """An IPv4 address. The number of digits in each octet is preserved."""

    kind = "ip"
    pattern = r"\d{1,3}(?:\.\d{1,3}){3}"

    def radices(self, value: Column) -> Column:
        return self._by_width(value, [10, 90, 156])

    def read(self, value: Column) -> Column:
        min_values = self._by_width(value, [0, 10, 100])
        return F.zip_with(_numbers(value, r"\d+"), min_values, lambda a, b: a - b)

    def write(self, value: Column, new_digits: Column) -> Column:
        min_values = self._by_width(value, [0, 10, 100])
        return _fill_slots(
            value, r"\d+", F.zip_with(new_digits, min_values, lambda a, b: a + b)
        )

    @staticmethod
    def _by_width(value: Column, choices: list[int]) -> Column:
        return F.transform(
            _extract_all(value, r"\d+"),
            lambda octet: F.element_at(F.lit(choices), F.length(octet)),
        )


class CalendarDate(IdentifierFormat):
    """A valid date from 1900 to April 2100, encoded as the same digits regardless of format."""

    kind = "date"
    _FIRST, _HIGH, _LOW = date(1900, 1, 1), 270, 271

    def __init__(self, date_format: str) -> None:
        self.pattern = re.sub("[yMd]", r"\\d", re.escape(date_format))
        self._fields = re.findall(r"\w+", date_format)

    def radices(self, value: Column) -> Column:
        return F.lit([self._HIGH, self._LOW])

    def read(self, value: Column) -> Column:
        parts = (
            _numbers(value, r"\d+")[self._fields.index(name)]
            for name in ("yyyy", "MM", "dd")
        )
        parsed_date = F.format_string("%04d-%d-%d", *parts).try_cast("date")
        day_offset = F.datediff(parsed_date, F.lit(self._FIRST))
        return F.array(
            F.floor(day_offset / self._LOW).cast("int"), F.pmod(day_offset, self._LOW)
        )

    def write(self, value: Column, new_digits: Column) -> Column:
        iso_date = F.date_add(
            F.lit(self._FIRST), new_digits[0] * self._LOW + new_digits[1]
        ).cast("string")
        parts = (
            F.substring(iso_date, "yyyy-MM-dd".index(name) + 1, len(name))
            for name in self._fields
        )
        return _fill_slots(value, r"\d+", F.array(*parts))


class Email(IdentifierFormat):
    """An email address. ASCII letters of either case and digits in the local part are replaced."""

    kind = "email"
    pattern = r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,16}"
    _SYMBOL = r"[A-Za-z\d](?=.*@)"

    def radices(self, value: Column) -> Column:
        return F.transform(
            _extract_all(value, self._SYMBOL),
            lambda char: F.length(self._alphabet(char)),
        )

    def read(self, value: Column) -> Column:
        chars = _extract_all(value, self._SYMBOL)
        return F.transform(chars, lambda char: F.instr(self._alphabet(char), char) - 1)

    def write(self, value: Column, new_digits: Column) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            return F.substr(self._alphabet(char), index + 1, F.lit(1))

        return _fill_slots(
            value,
            self._SYMBOL,
            F.zip_with(_extract_all(value, self._SYMBOL), new_digits, replace_char),
        )

    @staticmethod
    def _alphabet(char: Column) -> Column:
        letters = F.when(char >= "a", ascii_lowercase).otherwise(
            ascii_lowercase.upper()
        )
        return F.when(char <= "9", digits).otherwise(letters)


FORMATS = (
    Email(),
    Iban(),
    PaymentCard(),
    SocialSecurityNumber(),
    NorthAmericanPhone(),
    InternationalPhone(),
    IpAddress(),
    CalendarDate("yyyy-MM-dd"),
    CalendarDate("dd/MM/yyyy"),
    CalendarDate("dd.MM.yyyy"),
)


def _extract_all(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _numbers(value: Column, pattern: str) -> Column:
    return _extract_all(value, pattern).cast("array<int>")


def _extract_digits(value: Column) -> Column:
    return _numbers(value, r"\d")


def _fill_slots(value: Column, pattern: str, replacements: Column) -> Column:
    return replace_sequentially(value, pattern, replacements.cast("array<string>"))
