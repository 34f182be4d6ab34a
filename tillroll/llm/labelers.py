"""PII entity types and the labelers that vote on their candidate spans.

Patterns use possessive quantifiers and are anchored at the start of a character run, so they match
in linear time and cannot overflow the stack on long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from tillroll.llm.spans import let

LABELERS = (
    "format",
    "placeholder",
    "known_entry",
    "public_entry",
    "cue",
    "counter_cue",
)
SPAN_FEATURES = ("assigned", "starts_sentence", "glued", "grouped")

# Gazetteers, written as regex alternations.
FIRST_NAMES = (
    "Adam|Agnieszka|Alice|Ana|Andrea|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire"
    "|Daniel|David|Elena|Elizabeth|Emily|Emma|Ewa|Hans|Isabel|James|Jan|Jane|Jean|Jennifer|John"
    "|José|Juan|Julia|Katarzyna|Klaus|Laura|Linda|Luis|Maria|María|Marie|Mark|Mary|Michael|Michel"
    "|Mohammed|Monika|Olivia|Paul|Peter|Pierre|Piotr|Richard|Robert|Sarah|Sophie|Stefan|Susan"
    "|Thomas|Tomasz|Wei|William"
)
PUBLIC_NAMES = (
    "Airport|Bank|Church|College|Commons|Company|Foundation|General|Hospital|Inc|Institute|License"
    "|Ltd|Museum|National|New|Public|Saint|School|The|United|University|Version"
)
STREET_KINDS = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Street|St|Way"
MAIL_HOSTS = "aol|gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo"
ROLE_MAILBOXES = "admin|contact|info|no-?reply|postmaster|sales|support|webmaster"
KEY_PREFIXES = "AIza|AKIA|ASIA|gh[opsu]_|glpat-|[ps]k[-_]|xox[abp]-"
CARD_PREFIXES = "3[04678]|4|5[1-5]|6011|65"
CALLING_CODES = "1|3[1349]|4[13489]|5[25]|61|7|8[16]|91"
IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE"

# Context words indicating that a number or code is not PII.
_COUNTER_CUES = (
    "build|checksum|commit|digest|hash|invoice|isbn|md5|order|serial|sha[0-9]*|version"
)
_UNITS = r"(?i)^ ?(?:%|€|\$|(?:bytes|eur|kg|km|usd)\b)"
_PLACEHOLDERS = (
    r"(?i)(\w)\1{5}|0000\W0000|123\W?45\W?6789|changeme|your_|\b(?:jane|john)\Wdoe\b"
)
_NAME_WORD = r"\p{Lu}\p{Ll}{1,20}+"
_STANDALONE_TEMPLATE = r"(?<![\w+./-])(?:{})(?![\w/-]|\.\d)"


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. `pattern` extracts candidates from texts that match the `needs` prefilter.

    If `certain` is set, a candidate is PII if and only if it is `well_formed`. Votes on such
    candidates are only used to estimate labeler reliability.
    """

    name: str
    needs: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    known: str | None = None
    public: str | None = None
    certain: bool = False

    def votes(self, match: Column) -> list[Column]:
        """Return the votes on a match in LABELERS order: 1 for PII, -1 for non-PII, 0 to abstain."""
        value, before = match["value"], match["before"]

        def vote(condition: Column, label: int) -> Column:
            return when(condition, label).otherwise(0)

        def vote_by_gazetteer(pattern: str | None, label: int) -> Column:
            return vote(value.rlike(pattern), label) if pattern else lit(0)

        return [
            coalesce(self.well_formed(value).cast("int") * 2 - 1, lit(0)),
            vote(value.rlike(_PLACEHOLDERS), -1),
            vote_by_gazetteer(self.known, 1),
            vote_by_gazetteer(self.public, -1),
            vote(before.rlike(_preceding_cue_pattern(self.cues)), 1),
            vote(
                before.rlike(_preceding_cue_pattern(_COUNTER_CUES))
                | match["after"].rlike(_UNITS),
                -1,
            ),
        ]


def extract_span_features(match: Column) -> list[Column]:
    """Return a match's SPAN_FEATURES as 0/1 columns. These are classifier inputs, not votes."""
    flags = (
        match["before"].rlike(r"""[:=] *["']?\z"""),
        match["before"].rlike(r"(?:^|[.!?]\s+|\n)\z"),
        match["before"].rlike(r"\p{L}\z") | match["after"].rlike(r"^\p{L}"),
        match["value"].rlike(r"[ .-]"),
    )
    return [flag.cast("int") for flag in flags]


def _preceding_cue_pattern(cues: str) -> str:
    fillers = r"(?:\W{1,3}(?:address|at|id|is|me|no|number|on|us)){0,3}"
    return rf"(?iu)(?<!\p{{L}})(?:{cues}){fillers}\W{{0,5}}\z"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    def weight_digit(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), weight_digit)
        total = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(
            length(digits).between(min_digits, max_digits), total % 10 == 0
        ).otherwise(False)

    return lambda value: let(_extract_digits(value), is_valid)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _binary_labeler(pattern: str) -> Callable[[Column], Column]:
    """Build a format check that votes positive on a match and negative otherwise."""
    return lambda value: value.rlike(pattern)


def _positive_labeler(pattern: str) -> Callable[[Column], Column]:
    """Build a format check that votes positive on a match and abstains otherwise."""
    return lambda value: when(value.rlike(pattern), True)


def _negative_labeler(pattern: str) -> Callable[[Column], Column]:
    """Build a format check that votes negative on a match and abstains otherwise."""
    return lambda value: when(value.rlike(pattern), False)


_MAIL_CUES = "contact|correo|courriel|e-?mail|mail|mailto|reach|write to"
_CARD_CUES = "amex|card|carte|karte|mastercard|tarjeta|visa"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|telephone"

ENTITY_TYPES = (
    EntityType(
        "email",
        needs="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed=lambda value: lit(True),
        cues=_MAIL_CUES,
        known=rf"(?i)@(?:{MAIL_HOSTS})\d*\.",
        public=rf"(?i)^(?:{ROLE_MAILBOXES})@",
        certain=True,
    ),
    EntityType(
        "ip",
        needs="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        well_formed=_binary_labeler(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?(?:\.|\z)){4}\z"
        ),
        cues="client|from|host|ip",
        public=r"^(?:0\.0\.0\.0|1\.1\.1\.1|8\.8\.8\.8|127\..*|255\..*)$",
        certain=True,
    ),
    EntityType(
        "card",
        needs="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){15,}+",
        well_formed=_passes_luhn(16, 19),
        cues=_CARD_CUES,
        known=rf"^(?:{CARD_PREFIXES})",
        certain=True,
    ),
    EntityType(
        "phone",
        needs="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=lambda value: length(_extract_digits(value)).between(8, 15),
        cues=_PHONE_CUES,
        known=rf"^\+(?:{CALLING_CODES})",
        certain=True,
    ),
    EntityType(
        "masked_email",
        needs=r"[\[(]",
        pattern=r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[a-z0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z0-9-]++)++",
        well_formed=_binary_labeler(r"(?i)[^a-z0-9-][a-z]{2,10}$"),
        cues=_MAIL_CUES,
        known=rf"(?i)\W(?:{MAIL_HOSTS})\d*\W",
        public=rf"(?i)^(?:{ROLE_MAILBOXES})\W",
    ),
    EntityType(
        "short_card",
        needs="[0-9]",
        pattern=r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        well_formed=lambda value: value.rlike(rf"^(?:{CARD_PREFIXES})")
        & _passes_luhn(13, 15)(value),
        cues=_CARD_CUES,
    ),
    EntityType(
        "local_phone",
        needs="[0-9]",
        pattern=_STANDALONE_TEMPLATE.format(
            r"\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{3,4}"
        ),
        well_formed=_positive_labeler(
            r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$"
        ),
        cues=_PHONE_CUES,
        public=r"^\(?8(?:00|33|44|55|66|77|88)\D",
    ),
    EntityType(
        "national_id",
        needs="[0-9]",
        pattern=_STANDALONE_TEMPLATE.format(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{11}"),
        well_formed=_positive_labeler(
            r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"
        ),
        cues="national id|pesel|social security|ssn|steuer-id",
    ),
    EntityType(
        "iban",
        needs="[0-9]",
        pattern=_STANDALONE_TEMPLATE.format(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
        ),
        well_formed=_passes_mod_97,
        cues="account|compte|cuenta|iban|konto",
        known=rf"^(?:{IBAN_COUNTRIES})",
    ),
    EntityType(
        "secret",
        needs="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        well_formed=_negative_labeler(r"[a-z]{4}[_-][a-z]{2,20}[_-][a-z]{3}"),
        cues="apikey|bearer|credentials?|key|passwd|password|secret|token",
        known=rf"^(?:{KEY_PREFIXES})",
    ),
    EntityType(
        "birth_date",
        needs="[0-9]",
        pattern=_STANDALONE_TEMPLATE.format(r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"),
        well_formed=_negative_labeler(r"(?!19|20)[0-9]{4}"),
        cues="birth|birthday|born|dob|geboren am|nacid[ao] el|née? le",
    ),
    EntityType(
        "address",
        needs="[0-9]",
        pattern=rf"(?<![\w.])[0-9]{{1,5}}(?: {_NAME_WORD}){{1,3}}? (?:{STREET_KINDS})\b",
        well_formed=_positive_labeler(r" (?:Avenue|Boulevard|Lane|Road|Street)$"),
        cues="address|deliver to|lives?|resides?|ship to",
    ),
    EntityType(
        "name",
        needs=" ",
        pattern=rf"{_NAME_WORD}(?<!\bDear|\bContact|\bHerr|\bFrau|\bMadame|\bMrs?|\bMs|\bDr)"
        rf"(?: {_NAME_WORD}){{1,2}}+",
        well_formed=_negative_labeler(r"\p{L}{16}"),
        cues="author|contact|dear|dr|frau|herr|madame|monsieur|mrs?|ms|name|prof|señora?|signed",
        known=rf"^(?:{FIRST_NAMES}) ",
        public=rf"\b(?:{PUBLIC_NAMES})\b",
    ),
)
