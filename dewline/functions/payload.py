"""Extract and coerce JSON payload fields, whose types the firmware does not guarantee.

These expressions read the Variant column ``doc``, which distinguishes missing keys, nulls and
quoted numbers. Variant extraction is expensive, so they reuse the string column produced by
:func:`extract_text` and only access ``doc`` in the rare cases that depend on the JSON type. They
never raise an error, regardless of the payload contents.
"""

# Strings accepted as numbers.
DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"

# Strings accepted as booleans (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

# Spark's JSON parser rejects longer numbers. The truncated length still exceeds a double's range.
_MAX_NUMBER_LENGTH = 1000
_TRUNCATED_NUMBER_LENGTH = 330


def truncate_long_numbers(text: str, size: str) -> str:
    """Truncate long digit runs in JSON text of ``size`` bytes if a number is too long to parse."""
    too_long = rf"{size} > {_MAX_NUMBER_LENGTH} AND {text} RLIKE r'[\d.eE+-]{{{_MAX_NUMBER_LENGTH}}}'"
    string_or_digits = rf'("(?:[^"\\]++|\\.)*+")|(\d{{{_TRUNCATED_NUMBER_LENGTH}}})\d++'
    return (
        f"if({too_long}, regexp_replace({text}, r'{string_or_digits}', '$1$2'), {text})"
    )


def extract_text(name: str, condition: str = "true") -> str:
    """Extract a field into its :func:`text_of` column where ``condition`` holds; null elsewhere."""
    return f"if({condition}, try_variant_get(doc, '$.{name}', 'string'), NULL) AS {text_of(name)}"


def text_of(name: str) -> str:
    """Return the name of the column holding a field's value as a string, whatever its JSON type.

    The column is null if the field is missing or a JSON null.
    """
    return f"_{name}_text"


def is_string(name: str) -> str:
    """Check whether a field is a JSON string."""
    return f"(schema_of_variant(try_variant_get(doc, '$.{name}')) <=> 'STRING')"


def is_blank(name: str) -> str:
    """Check whether a field is missing, null, false, zero, or an empty string, array or object."""
    text = text_of(name)
    return f"""(
        coalesce({text}, '') = ''
        OR ({text} IN ('false', '0', '0.0', '-0.0', '[]', '{{}}') AND NOT {is_string(name)})
    )"""


def as_measure(name: str) -> str:
    """Cast a number, decimal string or boolean field to double; null for anything else."""
    return f"""CASE
        WHEN {text_of(name)} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({text_of(name)} AS double)
        WHEN NOT {is_string(name)} THEN try_variant_get(doc, '$.{name}', 'double')
    END"""


def as_integer_text(name: str, default: int) -> str:
    """Normalize a field to a string for casting to integer.

    The result is castable only for a number, an integer string or a missing field, which uses
    ``default``. Fractional numbers are rounded to the nearest integer, with ties away from zero.
    """
    text = text_of(name)
    rounded = f"string(try_cast({text} AS decimal(18, 0)))"
    return f"""coalesce(
        if(contains({text}, '.') AND NOT {is_string(name)}, {rounded}, NULL), {text}, '{default}'
    )"""


def as_boolean_text(name: str, default: bool) -> str:
    """Normalize a field to a string for casting to boolean.

    The result is castable only for a boolean or an accepted boolean string. A missing field uses
    ``default``, while an explicit null stays null.
    """
    text = text_of(name)
    return f"""CASE
        WHEN {text} IN ('true', 'false') THEN {text}
        WHEN {text} IS NULL THEN if(try_variant_get(doc, '$.{name}') IS NULL, '{default}', NULL)
        WHEN NOT {is_string(name)} THEN 'wrong type'
        WHEN {_matches_any(text, TRUE_STRINGS)} THEN 'true'
        WHEN {_matches_any(text, FALSE_STRINGS)} THEN 'false'
        ELSE 'unknown word'
    END"""


def json_type(value: str) -> str:
    """Return the JSON type of a Variant: string, number, boolean, null, array or object."""
    return f"""CASE substring_index(coalesce(schema_of_variant({value}), 'VOID'), '<', 1)
        WHEN 'STRING' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VOID' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END"""


def _matches_any(text: str, words: tuple[str, ...]) -> str:
    return rf"{text} RLIKE r'(?i)\A\s*(?:{'|'.join(words)})\s*\z'"
