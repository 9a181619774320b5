"""Text normalization and CSV field parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field (inner quotes doubled) or an unquoted field. Possessive quantifiers prevent backtracking.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def normalize_text(text_col: str) -> Column:
    """Normalize text for address matching: lowercase, trim, collapse repeated spaces and treat null as empty."""
    single_spaced = f"if(contains({text_col}, '  '), regexp_replace({text_col}, ' +', ' '), {text_col})"
    return F.expr(f"coalesce(lower(trim({single_spaced})), '')")


def split_csv_line(line_col: str, num_fields: int) -> Column:
    """Split a CSV line into ``num_fields`` fields, keeping quotes. Returns null for bad quoting or a wrong field count.

    ``from_csv`` cannot be used for this validation because it silently repairs stray and unclosed quotes.
    """
    line_pattern = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}\z"
    fields_sql = f"regexp_extract_all(concat(',', {line_col}), r',({_CSV_FIELD})')"
    return F.expr(f"CASE WHEN {line_col} RLIKE r'{line_pattern}' THEN {fields_sql} END")


def unquote_csv_field(field_col: str) -> Column:
    """Unquote and unescape a field from ``split_csv_line``. An empty field, quoted or not, becomes null."""
    return F.expr(f"""
        CASE WHEN {field_col} IN ('', '""') THEN NULL
             WHEN startswith({field_col}, '"') THEN replace(substr({field_col}, 2, length({field_col}) - 2), '""', '"')
             ELSE {field_col} END""")
