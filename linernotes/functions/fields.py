"""Column expressions that parse tab-separated lines into typed fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"

# Matches a quoted field from its opening quote up to, but excluding, its closing quote.
_QUOTED_PREFIX_PATTERN = r'"((?:[^"\\]++|\\.?+)*+)'

# Quoting statuses for a line that contains a quoted field.
STRAY_QUOTE = "stray_quote"
UNCLOSED = "unclosed"
WELL_FORMED = "well_formed"


def is_blank(line: Column) -> Column:
    """Return whether the line contains only spaces and tabs."""
    return ~line.rlike(r"[^ \t]")


def parse_quoted_fields(line: Column) -> Column:
    """Parse a line with quoting enabled; null if any field has text after its closing quote.

    A field that starts with a double quote extends to the next unescaped one, or to the end of the
    line, and has its quotes stripped. Inside it, a backslash escapes a quote or a backslash.
    """

    def unquote(field: Column) -> Column:
        content = F.regexp_extract(field, f"(?s)^{_QUOTED_PREFIX_PATTERN}", 1)
        unescaped = F.regexp_replace(content, r'\\(["\\])', "$1")
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.when(
        ~_has_stray_quote(line), F.transform(_extract_raw_fields(line), unquote)
    )


def quoting_status(line: Column) -> Column:
    """Return ``STRAY_QUOTE``, ``UNCLOSED`` or ``WELL_FORMED``, or null if no field is quoted."""
    fields = _extract_raw_fields(line)
    return (
        F.when(_has_stray_quote(line), STRAY_QUOTE)
        .when(
            F.element_at(fields, -1).rlike(rf"(?s)^{_QUOTED_PREFIX_PATTERN}\z"),
            UNCLOSED,
        )
        .when(F.exists(fields, lambda field: field.startswith('"')), WELL_FORMED)
    )


def _extract_raw_fields(line: Column) -> Column:
    field_pattern = rf'(?s)\t((?:{_QUOTED_PREFIX_PATTERN}"?+)?+[^\t]*+)'
    return F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(field_pattern), 1)


def _has_stray_quote(line: Column) -> Column:
    return F.exists(
        _extract_raw_fields(line),
        lambda field: field.rlike(f'(?s)^{_QUOTED_PREFIX_PATTERN}".'),
    )


def split_fields(line: Column, quoted: bool = False) -> Column:
    """Split the line on tabs, or with ``parse_quoted_fields`` if ``quoted`` is set.

    The result is wrapped in a single-row generator. The optimizer would inline a plain expression
    into every downstream filter on a field, splitting each line a dozen times.
    """
    return F.explode(
        F.array(parse_quoted_fields(line) if quoted else F.split(line, "\t"))
    )


def typed(field: Column, data_type: str) -> Column:
    """Cast a field to a string or integer type; null if it is empty, malformed or out of range."""
    if data_type == "string":
        return F.when(field != "", field)
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))
