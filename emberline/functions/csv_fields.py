"""Column expressions for splitting CSV lines and parsing numeric fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from emberline.schema import NULL_STRINGS

# Possessive quantifiers prevent backtracking, keeping matching linear in the line length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_QUOTED_FIELD = rf'\A"({_QUOTED_TEXT})"?'
_SIMPLE_LINE_PATTERN = r'\A(?:(?:"[^",]*+"|[^",]*+)(?:,|\z))++\z'
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def is_blank(name: str) -> Column:
    """Check whether a line has only spaces and control characters, as Spark's CSV reader does."""
    return ~col(name).rlike(r"[^\x00-\x20]")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and unquote the fields.

    An unclosed quote extends to the end of the line.
    """
    # Fast path: most lines have no quotes, or only strippable ones, and split several times faster.
    is_simple = ~line.contains('"') | line.rlike(_SIMPLE_LINE_PATTERN)
    simple_fields = split(replace(line, lit('"')), ",")
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(is_simple, simple_fields).otherwise(transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_replace(field, _QUOTED_FIELD, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def nullify_missing(name: str) -> Column:
    """Replace missing-value markers (``NULL_STRINGS``) with null."""
    null_literals = ", ".join(f"'{marker}'" for marker in NULL_STRINGS)
    return expr(f"if({name} IN ({null_literals}), NULL, {name})")


def parse_double(name: str) -> Column:
    """Parse a decimal string as a double; return null for any other format, such as ``1,5``."""
    text = col(name)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_exact_int(name: str) -> Column:
    """Cast a double to a 32-bit integer; return null if the cast would be lossy."""
    return expr(f"if({name} = rint({name}), try_cast({name} AS int), NULL)")


def is_integer_string(name: str) -> Column:
    """Check whether a string consists of an optional sign followed by digits."""
    return col(name).rlike(_INTEGER_PATTERN)
