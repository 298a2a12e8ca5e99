"""Normalisation of postal codes (CEPs), place names and contact details."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

CEP_PATTERN = r"^[0-9]{8}\z"


def is_valid_cep(code: Column) -> Column:
    """Check whether a postal code is exactly eight ASCII digits."""
    return code.rlike(CEP_PATTERN)


def repair_cep(code: Column) -> Column:
    """Strip hyphens and restore a missing leading zero; return null if the code is still invalid."""
    digits = F.translate(code, "-", "")
    return F.when(digits.rlike(r"^[0-9]{7,8}\z"), F.lpad(digits, 8, "0"))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(F.trim(email))


def normalize_phone(phone: Column) -> Column:
    """Strip everything except ASCII digits from a phone number."""
    return F.regexp_replace(phone, "[^0-9]+", "")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build ``translate`` arguments mapping each character made of one base plus combining marks to that base."""
    base_by_char = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base_chars = [
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        ]
        if len(base_chars) == 1 and base_chars != [character]:
            base_by_char[character] = base_chars[0]
    return "".join(base_by_char), "".join(base_by_char.values())


def fold_name(name: Column) -> Column:
    """Trim and lowercase a name and strip its accents, whether precomposed or decomposed."""
    unaccented = F.regexp_replace(
        F.translate(name, *_build_accent_mapping()), r"\p{M}+", ""
    )
    return F.lower(F.trim(unaccented))
