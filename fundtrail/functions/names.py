"""Normalize person and organization names for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented uppercase Latin-1 letters and their ASCII replacements.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOOUUUUY"

# Personal titles and suffixes, company legal suffixes, and placeholder employer values.
_TITLES = "MR|MRS|MS|MISS|DR|HON|REV|ESQ|MD|PHD"
_GENERATIONAL_SUFFIXES = "JR|SR|II|III|IV"
_LEGAL_FORMS = "INC|INCORPORATED|CORP|CORPORATION|CO|COMPANY|LLC|LLP|LP|LTD|PC|PLC"
_EMPLOYER_PLACEHOLDERS = "RETIRED|SELF|SELF EMPLOYED|NONE|NA|N A|NOT EMPLOYED|UNEMPLOYED|HOMEMAKER|STUDENT|INFORMATION REQUESTED|REQUESTED"


def non_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def name_key(name: Column | str) -> Column:
    """Trim and uppercase `name`, returning null if the result is empty."""
    return non_empty(F.upper(F.trim(name)))


def normalize_name(name: Column | str) -> Column:
    """Uppercase `name`, strip accents and punctuation, and collapse whitespace."""
    normalized = F.regexp_replace(
        F.translate(F.upper(name), _ACCENTED + ".'", _UNACCENTED),
        r"[^\p{L}\p{N}]+",
        " ",
    )
    return F.trim(normalized)


def person_name(name: Column | str) -> Column:
    """Build a match key from the surname and given names, without spaces, titles, initials or generational suffixes.

    Returns null if fewer than two words remain, since a single word is too ambiguous to match on.
    """
    words = F.trim(
        F.regexp_replace(
            normalize_name(name),
            rf" (\p{{L}}|{_TITLES}|{_GENERATIONAL_SUFFIXES})(?= |$)",
            "",
        )
    )
    return F.replace(F.regexp_substr(words, F.lit("^[^ ]+ .+")), F.lit(" "))


def extract_middle_initial(name: Column | str) -> Column:
    """Extract the first initial after the surname (omitted by `person_name`), or null if there is none."""
    return non_empty(F.regexp_extract(normalize_name(name), r" (\p{L})(?= |$)", 1))


def resolve_gender(gender: Column | str, name: Column | str) -> Column:
    """Return the reported gender if it is M or F, otherwise infer it from a title in `name`; null if unknown."""
    words = F.split(normalize_name(name), " ")
    is_mr = F.array_contains(words, "MR")
    is_ms = F.arrays_overlap(words, F.lit(["MRS", "MS", "MISS"]))
    reported = name_key(gender)
    return (
        F.when(reported.isin("M", "F"), reported)
        .when(is_mr & ~is_ms, "M")
        .when(is_ms & ~is_mr, "F")
    )


def generation(name: Column | str) -> Column:
    """Extract the suffix (JR, SR, III, etc.) that distinguishes relatives with the same name, or an empty string."""
    return F.regexp_extract(F.upper(name), rf"[ ,]({_GENERATIONAL_SUFFIXES})\b", 1)


def organization_name(name: Column | str) -> Column:
    """Normalize an organization name, removing any branch after a pipe, legal suffixes, a leading "the", and "and".

    Returns null for placeholder employer values such as RETIRED.
    """
    words = normalize_name(F.substring_index(name, "|", 1))
    base_name = F.regexp_replace(
        words, rf"^THE | AND(?= )|( ({_LEGAL_FORMS})){{1,3}}$", ""
    )
    return non_empty(F.regexp_replace(base_name, f"^({_EMPLOYER_PLACEHOLDERS})$", ""))
