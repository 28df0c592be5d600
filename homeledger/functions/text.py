"""Encoding repair and normalization for free text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions.quoting import identifier, literal

NON_LATIN_1_PATTERN = r"[^\x00-\xFF]"

# Maps lowercase accented Latin letters to their ASCII base letters.
_ACCENT_FOLDING_MAP = {
    letter: base
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def garbled_repair(name: str) -> Column:
    """Recover UTF-8 text that was decoded as Latin-1 (mojibake), or return null if the value is unaffected.

    Correctly decoded accented text can be told apart because its Latin-1 bytes are not
    valid UTF-8.
    """
    text = identifier(name)
    is_candidate = f"octet_length({text}) > length({text}) AND {text} NOT RLIKE {literal(NON_LATIN_1_PATTERN)}"
    return F.expr(
        f"if({is_candidate}, try_validate_utf8(cast(encode({text}, 'ISO-8859-1') AS string)), NULL)"
    )


def repair_mojibake(name: str) -> Column:
    """Repair mojibake, leaving other values unchanged."""
    return F.coalesce(garbled_repair(name), F.col(identifier(name)))


def name_key(text: Column) -> Column:
    """Build a match key of lowercase, unaccented letters and digits. Return null if the key is empty."""
    unaccented = F.translate(
        F.lower(text),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), F.lit(""))


def strip_company_suffix(normalized_name: Column | str) -> Column:
    """Remove a trailing ``inc`` or ``llc`` from a normalized brokerage name."""
    return F.regexp_replace(normalized_name, r" (inc|llc)\z", "")
