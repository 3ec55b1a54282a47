"""Text standardisers for identifiers, codes, names, e-mail, phone numbers and countries.

Every function maps a raw string Column to a clean Column using built-in expressions only, so the
work stays in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values a CSV reader treats as missing. A field must equal one of these exactly.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Python's notion of white space: Unicode spaces plus the four ASCII separators 0x1C-0x1F. They are listed, as trimming
# a set of characters looks at the ends of a text only, and a regular expression at all of it.
_SPACES = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                            0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_RUNS = rf"[{_SPACES}]+"

# Spellings of the United States, compared after stripping, lower-casing and removing dots.
USA_ALIASES = ["usa", "us", "united states", "u s a"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """Turn the CSV missing-value tokens into null; everything else passes unchanged."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def trimmed(c: Column) -> Column:
    """Remove leading and trailing white space of a computed text, which is read once here."""
    return F.trim(c, F.lit(_SPACES))


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included.

    Nearly all texts begin and end with a visible ASCII character. They are left as they are, since looking up their ends
    in the list of spaces takes longer than anything else done to a code.
    """
    c = _col(c)
    visible = [end.between("!", "~") for end in (c, F.substring(c, -1, 1))]
    return F.when(visible[0] & visible[1], c).otherwise(trimmed(c))


def collapse_whitespace(c: Column | str) -> Column:
    """Squeeze every run of white space to one space and strip the ends; case is kept."""
    return trimmed(F.regexp_replace(_col(c), _RUNS, " "))


def upper_code(c: Column | str) -> Column:
    """Identifiers and codes: strip, then upper-case. No domain check."""
    return F.upper(strip(c))


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case the rest.

    Unlike ``initcap`` this treats apostrophes, hyphens and digits as word breaks, so
    ``d'arcy-lowe`` becomes ``D'Arcy-Lowe`` and ``3rd`` becomes ``3Rd``.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(_col(c).isNotNull(), F.array_join(capitalised, ""))


def clean_name(c: Column | str) -> Column:
    """Customer names: collapse white space, then title-case."""
    return title_case(collapse_whitespace(c))


def clean_type(c: Column | str) -> Column:
    """Account types: strip, then title-case."""
    return title_case(strip(c))


def clean_email(c: Column | str) -> Column:
    """Strip and lower-case; ``+tag`` parts, dots and non-ASCII letters stay."""
    return F.lower(strip(c))


def clean_phone(c: Column | str) -> Column:
    """Keep the digits; ten digits get ``+1``, eleven starting with 1 get ``+``, others are null."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(n == 10, F.concat(F.lit("+1"), digits))
        .when((n == 11) & digits.startswith("1"), F.concat(F.lit("+"), digits))
    )


def clean_country(c: Column | str) -> Column:
    """Every spelling of the United States becomes ``USA``; other countries are only stripped."""
    stripped = strip(c)
    key = F.regexp_replace(F.lower(stripped), r"\.", "")
    return F.when(key.isin(USA_ALIASES), F.lit("USA")).otherwise(stripped)


def clean_status(c: Column | str) -> Column:
    """Account status: strip and upper-case, with the sentinel ``NONE`` turned into null."""
    code = upper_code(c)
    return F.when(code != "NONE", code)
