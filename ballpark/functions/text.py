"""Normalization of person names and manually entered ids."""

import string
import unicodedata
from functools import cache

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: str) -> str:
    """Return SQL that strips Unicode whitespace from both ends; ``trim`` would leave tabs and non-breaking spaces."""
    return rf"regexp_replace({text}, r'^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z', '')"


def display_name_sql(first_name: str, last_name: str, fallback: str) -> str:
    """Return SQL for the stripped first and last name joined by a space, or ``fallback`` if both are blank."""
    parts = ", ".join(f"nullif({strip(part)}, '')" for part in (first_name, last_name))
    return f"coalesce(nullif(concat_ws(' ', {parts}), ''), {fallback})"


def clean_id_sql(raw_id: str) -> str:
    """Return SQL that strips whitespace and a spreadsheet-added '.0' suffix from an id. Blank ids become null."""
    return rf"nullif(regexp_replace({strip(raw_id)}, r'^([0-9]++)\.0\z', '$1'), '')"


def given_name_first_sql(name: str) -> str:
    """Return SQL that reorders 'Last, First' to put the first name first. Names without a comma are unchanged."""
    return rf"regexp_replace({name}, r'(?s)^([^,]*+),(.*)', '$2 $1')"


def normalize_name_sql(name: str) -> str:
    """Return SQL that reduces a name to the letters a-z, for matching regardless of case, accents and spacing."""
    source_chars, replacement_chars = _build_accent_translation()
    return f"regexp_replace(translate({name}, '{source_chars}', '{replacement_chars}'), '[^a-z]+', '')"


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the characters whose NFD form starts with an ASCII letter, and the matching lowercase letters."""
    base_chars = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in range(0x10000)
    }
    translation = {
        char: base.lower()
        for char, base in base_chars.items()
        if base in string.ascii_letters
    }
    return "".join(translation), "".join(translation.values())
