"""Format-preserving pseudonymisation of personal identifiers, using native Spark functions only.

An identifier's digits go through a keyed Feistel network. Because this is a permutation, equal
values stay equal across documents, distinct values stay distinct, and no lookup table is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.llm.expressions import let, replace_sequentially
from trastienda.llm.identifier_formats import FORMATS, IdentifierFormat

FEISTEL_ROUNDS = 10

# An identifier must not be part of a word or a longer number, but a time of day may follow it.
_LEFT_BOUNDARY_PATTERN = r"(?<![\p{L}\p{N}_])(?<!\d[.-])"
_RIGHT_BOUNDARY_PATTERN = r"(?:(?=T\d)|(?![\p{L}\p{N}_]|[.-]\d))"
# Every format contains one of these characters, which are much cheaper to search for.
_PREFILTER_PATTERN = "[0-9@]"


@dataclass(frozen=True)
class Pseudonymiser:
    """Pseudonymises valid identifiers of the given `formats` using a secret `key`.

    All other text is unchanged, including matches that fail validation, and text length is
    preserved. Null text stays null. Each row is rewritten independently, in full and without a
    shuffle, so duplicate rows, null ids and empty tables need no special handling.

    The key appears in the query plan, and anyone who has it can reverse the pseudonymisation.
    """

    key: str = field(repr=False)
    formats: Sequence[IdentifierFormat] = FORMATS

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """Replace the identifiers in `text` with pseudonyms, preserving all other columns."""
        return docs.withColumn("text", self._rewritten(F.col("text"), 1)["text"])

    def restore(self, docs: DataFrame) -> DataFrame:
        """Restore the original identifiers by inverting `rewrite`."""
        return docs.withColumn("text", self._rewritten(F.col("text"), -1)["text"])

    def report(self, docs: DataFrame) -> DataFrame:
        """Return only `doc_id`, the new `text`, `n_replaced` and `pseudonyms` (`kind`, `value`)."""
        results = docs.select(
            "doc_id", self._rewritten(F.col("text"), 1).alias("result")
        )
        n_replaced = F.size("result.pseudonyms").alias("n_replaced")
        return results.select("doc_id", "result.text", n_replaced, "result.pseudonyms")

    def _rewritten(self, text: Column, direction: int) -> Column:
        pattern = f"{_LEFT_BOUNDARY_PATTERN}(?:{'|'.join(fmt.pattern for fmt in self.formats)}){_RIGHT_BOUNDARY_PATTERN}"

        def get_replacement(value: Column) -> Column:
            unchanged = F.struct(
                F.lit(None).cast("string").alias("kind"), value.alias("value")
            )
            candidates = (
                self._pseudonym(value, fmt, direction) for fmt in self.formats
            )
            return F.coalesce(*candidates, unchanged)

        def build_result(replacements: Column) -> Column:
            new_text = F.when(
                F.size(replacements) > 0,
                replace_sequentially(text, pattern, replacements["value"]),
            )
            pseudonyms = F.filter(replacements, lambda x: x["kind"].isNotNull())
            return F.struct(
                new_text.otherwise(text).alias("text"), pseudonyms.alias("pseudonyms")
            )

        matches = F.when(
            text.rlike(_PREFILTER_PATTERN),
            F.regexp_extract_all(text, F.lit(pattern), 0),
        )
        return let(
            F.transform(matches.otherwise(F.array()), get_replacement), build_result
        )

    def _pseudonym(
        self, value: Column, fmt: IdentifierFormat, direction: int
    ) -> Column:
        """Return the pseudonym's `kind` and `value`, or null if the input is invalid for `fmt`."""

        def build_pseudonym(parsed: Column) -> Column:
            digits = parsed["digits"]
            radices = parsed["radices"]
            in_range = F.zip_with(
                digits, radices, lambda d, radix: (d >= 0) & (d < radix)
            )
            permuted = permute(digits, radices, f"{fmt.kind}|{self.key}", direction)
            formatted = let(permuted, lambda new_digits: fmt.write(value, new_digits))
            pseudonym = F.struct(
                F.lit(fmt.kind).alias("kind"), formatted.alias("value")
            )
            return F.when(
                F.forall(in_range, lambda ok: ok) & fmt.is_valid(value), pseudonym
            )

        parsed = F.struct(
            fmt.read(value).alias("digits"), fmt.radices(value).alias("radices")
        )
        return F.when(value.rlike(f"^(?:{fmt.pattern})$"), let(parsed, build_pseudonym))


def permute(digits: Column, radices: Column, key: str, direction: int = 1) -> Column:
    """Apply a keyed permutation to a mixed-radix number; a `direction` of -1 inverts it.

    The Feistel halves are the even and odd digit positions. Each round adds a keyed hash of one
    half to the other, digit by digit, and can be reversed by subtracting the same hash.
    """

    def apply_round(state: Column, round_no: Column) -> Column:
        other_half = F.filter(state, lambda _, index: (index + round_no) % 2 == 1)
        message = F.concat(F.array(round_no), radices, other_half).cast("array<string>")

        def shift_digits(digest: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                offset = direction * F.shiftright(F.xxhash64(digest, index), 2)
                shifted = F.pmod(digit + offset, F.get(radices, index)).cast("int")
                return F.when((index + round_no) % 2 == 0, shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        return let(
            F.sha2(F.concat_ws("|", F.lit(key), message, F.lit(key)), 256), shift_digits
        )

    rounds = F.lit(list(range(FEISTEL_ROUNDS))[::direction])
    return F.aggregate(rounds, digits.cast("array<int>"), apply_round)
