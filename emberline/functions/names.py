"""Normalization of place names, which are spelled inconsistently across exports."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim

# Accented Portuguese and Spanish letters and their ASCII equivalents.
_ACCENTED_CHARS = "áàâãéêíñóôõúüç"
_UNACCENTED_CHARS = "aaaaeeinooouuc"


def normalize_name(name: str) -> Column:
    """Lowercase a name, strip its accents, and trim and collapse whitespace."""
    unaccented = regexp_replace(
        translate(lower(name), _ACCENTED_CHARS, _UNACCENTED_CHARS), r"\p{M}", ""
    )
    return trim(regexp_replace(unaccented, r"[\s\p{Z}]+", " "))
