"""Cleaning functions for manually entered and incorrectly decoded text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, overlay, replace, when

# Spanish accented letters that are repaired by default.
ACCENTED_LETTERS = "áéíóúñÁÉÍÓÚÑ"


def repair_accents(text: Column, letters: str = ACCENTED_LETTERS) -> Column:
    """Fix mojibake by restoring any of ``letters`` whose UTF-8 bytes were decoded as Latin-1."""
    for letter in letters:
        text = replace(text, lit(letter.encode("utf-8").decode("latin-1")), lit(letter))
    return text


def replace_prefix(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace the prefix of ``text`` using the first match in ``replacements``, leaving other text unchanged."""
    candidates = [
        when(text.startswith(old), overlay(text, lit(new), 1, len(old)))
        for old, new in replacements.items()
    ]
    return coalesce(*candidates, text)
