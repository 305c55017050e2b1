"""Decoding, trimming and splitting of raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; there are none above U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
# Matches a comma followed by a field, whose optional quoted prefix may contain literal commas.
_CSV_FIELD = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTED_AND_REST = r'(?s)"((?:[^"]++|"")*+)"?(.*)'


def replace_literal(text: Column | str, old: str, new: str = "") -> Column:
    """Replace every occurrence of ``old`` in ``text`` with ``new``."""
    return F.replace(text, F.lit(old), F.lit(new))


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern`` in ``text`` as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def decode_utf8(content: Column) -> Column:
    """Decode binary ``content`` as UTF-8, dropping invalid bytes.

    Spark replaces invalid bytes with U+FFFD. Any U+FFFD already in the text is escaped while
    those replacements are removed, so it is preserved.
    """
    escaped = replace_literal(
        replace_literal(content.cast("string"), "~", "~0"), _REPLACEMENT_CHAR, "~1"
    )
    cleaned = replace_literal(F.make_valid_utf8(escaped), _REPLACEMENT_CHAR)
    return replace_literal(replace_literal(cleaned, "~1", _REPLACEMENT_CHAR), "~0", "~")


def csv_cells(line: Column) -> Column:
    """Split a CSV ``line`` into fields. Unlike ``from_csv``, this accepts any number of fields."""

    def unquote(field: Column) -> Column:
        quoted, rest = (
            F.regexp_extract(field, _QUOTED_AND_REST, group) for group in (1, 2)
        )
        content = F.concat(replace_literal(quoted, '""', '"'), rest)
        return F.when(field.startswith('"'), content).otherwise(field)

    fields = extract_matches(F.concat(F.lit(","), line), _CSV_FIELD, 1)
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
