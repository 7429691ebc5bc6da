"""Column expressions for JSON strings and parsed JSON values.

Substrings are extracted verbatim because parsing and reserialising would change key order and
number formatting. The text is tokenised after each bracket outside a string literal, and a single
pass over the tokens tracks the depth, so arbitrary nesting is supported.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching is linear in the input length.
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_UP_TO_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
_BRACKETS = r"\[\]{}"


def member(variant: Column | str, key: str, as_type: str = "variant") -> Column:
    """Return a field of a variant object, or null if it is missing or not castable to ``as_type``.

    When read as a variant, a JSON null is not SQL NULL, which distinguishes it from a missing key.
    """
    return F.try_variant_get(variant, f"$.{key}", as_type)


def quote_numbers(text: Column) -> Column:
    """Wrap every number in a JSON string in quotes, preserving its original formatting."""
    return F.regexp_replace(text, _UP_TO_NUMBER_PATTERN + _NUMBER_PATTERN, '$1"$2"')


def extract_array_text(text: Column, key: str) -> Column:
    """Return the raw text of the last array under ``key`` in a valid JSON object, or null."""

    def extract(tokens: Column, state: Column) -> Column:
        array_tokens = F.slice(tokens, state.opened + 1, state.closed - state.opened)
        return F.concat(F.lit("["), F.array_join(array_tokens, ""))

    return _find_array(text, key, extract)


def repair_truncated_json(text: Column, key: str) -> Column:
    """Close a truncated JSON object after the last complete object in the array under ``key``.

    Returns null if the text is truncated before that array starts.
    """

    def close_json(tokens: Column, state: Column) -> Column:
        return F.concat(F.array_join(F.slice(tokens, 1, state.whole), ""), F.lit("]}"))

    return _find_array(text, key, close_json)


def split_array_elements(array_text: Column) -> Column:
    """Split a valid, non-empty JSON array string into the raw text of each element."""

    def split_tokens(tokens: Column) -> Column:
        def update_state(state: Column, token: Column) -> Column:
            is_element_end = (state.depth == 1) & (_depth_change(token) <= 0)
            ends = F.when(
                is_element_end, F.array_append(state.ends, state.read + 1)
            ).otherwise(state.ends)
            return _build_scan_state(
                read=state.read + 1, depth=state.depth + _depth_change(token), ends=ends
            )

        def extract_element(prev_end: Column, end: Column) -> Column:
            joined = F.array_join(F.slice(tokens, prev_end + 1, end - prev_end), "")
            return F.btrim(F.left(joined, F.length(joined) - 1), F.lit(" \t\r\n"))

        def extract_elements(state: Column) -> Column:
            count = F.size(state.ends) - 1
            return F.zip_with(
                F.slice(state.ends, 1, count),
                F.slice(state.ends, 2, count),
                extract_element,
            )

        return F.aggregate(
            tokens,
            _build_scan_state(read=0, depth=0, ends=[1]),
            update_state,
            extract_elements,
        )

    return _with_tokens(array_text, f",{_BRACKETS}", split_tokens)


def append_json_member(object_text: Column, key: str, value_text: Column) -> Column:
    """Append a key-value pair to a compact, non-empty JSON object string."""
    prefix = F.regexp_replace(object_text, r"\}\z", f',"{key}":')
    return F.concat(prefix, value_text, F.lit("}"))


def _find_array(
    text: Column, key: str, callback: Callable[[Column, Column], Column]
) -> Column:
    """Locate the array under ``key`` and call ``callback`` with the tokens and final scan state.

    The state holds three 1-based token indices. ``opened`` and ``closed`` point to the tokens that
    end with the array's brackets, and ``whole`` to the last token after which an element can start.
    """
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    array_start_pattern = rf'(?:^|,)\s*+"{key_pattern}"\s*+:\s*+\[\z'

    def update_state(state: Column, token: Column) -> Column:
        position = state.read + 1
        depth = state.depth + _depth_change(token)
        in_array = state.opened.isNotNull() & state.closed.isNull()
        opened_state = _build_scan_state(
            read=position, depth=2, opened=position, whole=position, closed=None
        )
        return F.when(
            (state.depth == 1) & token.rlike(array_start_pattern), opened_state
        ).otherwise(
            _build_scan_state(
                read=position,
                depth=depth,
                opened=state.opened,
                whole=F.when(in_array & (depth == 2), position).otherwise(state.whole),
                closed=F.when(in_array & (depth == 1), position).otherwise(
                    state.closed
                ),
            )
        )

    def scan_tokens(tokens: Column) -> Column:
        initial_state = _build_scan_state(
            read=0, depth=0, opened=None, whole=None, closed=None
        )
        return F.aggregate(
            tokens, initial_state, update_state, lambda state: callback(tokens, state)
        )

    return _with_tokens(text, _BRACKETS, scan_tokens)


def _with_tokens(
    text: Column, delimiters: str, callback: Callable[[Column], Column]
) -> Column:
    """Tokenise once, splitting after each unquoted delimiter, and apply ``callback``."""
    token_pattern = rf'\G(?:[^"{delimiters}]++|{_STRING_PATTERN})*+[{delimiters}]'
    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(token_pattern), 0)), callback
    )[0]


def _depth_change(token: Column) -> Column:
    is_opening = token.endswith("{") | token.endswith("[")
    return F.when(is_opening, 1).when(token.endswith(","), 0).otherwise(-1)


def _build_scan_state(**fields: Column | int | list[int] | None) -> Column:
    values = {name: F.lit(value) for name, value in fields.items()}
    values |= {
        name: F.lit(None).cast("int") for name, value in fields.items() if value is None
    }
    return F.struct(*(value.alias(name) for name, value in values.items()))
