"""Normalization and validation of Polish tax IDs (NIP) entered by buyers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_replace, substring, when

from tillroll.functions.text import is_unset

# The check digit is the weighted sum of the first nine digits, modulo 11.
CHECKSUM_WEIGHTS = (6, 5, 7, 2, 3, 4, 5, 6, 7)


def printed_tax_id(raw_tax_id: Column) -> Column:
    """Return the raw, unvalidated tax ID to print on the receipt, or null if it is unset."""
    return when(~is_unset(raw_tax_id), raw_tax_id)


def extract_tax_id_digits(raw_tax_id: Column) -> Column:
    """Normalize a tax ID by stripping non-digits. Return null unless ten digits remain."""
    digits = regexp_replace(raw_tax_id, r"\D+", "")
    return when(length(digits) == 10, digits)


def clean_tax_id(raw_tax_id: Column) -> Column:
    """Strip the formatting that printers accept: spaces, hyphens and the PL country prefix."""
    return regexp_replace(raw_tax_id, "^[ -]*[Pp][ -]*[Ll]|[ -]+", "")


def tax_id_validation_error(tax_id: Column) -> Column:
    """Validate a cleaned tax ID. Return 'format' or 'checksum', or null if it is valid or null."""
    *digits, check_digit = (
        F.ascii(substring(tax_id, n, 1)) - ord("0") for n in range(1, 11)
    )
    weighted_sum = sum(
        digit * weight for digit, weight in zip(digits, CHECKSUM_WEIGHTS, strict=True)
    )
    return when(~tax_id.rlike(r"^\d{10}\z"), "format").when(
        weighted_sum % 11 != check_digit, "checksum"
    )
