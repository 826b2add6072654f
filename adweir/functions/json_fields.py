"""Spark SQL expressions for validating and parsing JSON logs.

Spark's parser is too permissive and reformats numbers. Input is therefore validated against the
exact grammar for its layout, and numbers are quoted before being passed to ``from_json``. The
patterns behave identically in Java and Python, and never backtrack.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

_WHITESPACE = r"[ \t\r\n]*+"
_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*+'
_STRING = (
    rf'"{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS})*+"'
)
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_VALIDATED_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


@dataclass(frozen=True)
class JsonGrammar:
    """Strict JSON grammar. ``bare_nan`` also allows NaN (read as null), Infinity and -Infinity."""

    bare_nan: bool = False

    @property
    def flat_record(self) -> str:
        """Regex matching a non-empty object with only scalar values."""
        return _full_match_pattern(_object_pattern(self._scalar, may_be_empty=False))

    def records(self, json_strings: str) -> str:
        """Parse an array of flat JSON records into an array of string-to-string maps."""
        return self._parsed(
            f"'[' || array_join({json_strings}, ',') || ']'",
            "array<map<string, string>>",
        )

    def table(self, text: str) -> str:
        """Parse an object of column arrays or index maps into ``names`` and ``cells``, or null."""
        arrays_pattern = _full_match_pattern(
            _object_pattern(
                rf"\[{_WHITESPACE}{_comma_separated_pattern(self._scalar)}?+\]"
            )
        )
        maps_pattern = _full_match_pattern(
            _object_pattern(_object_pattern(self._scalar))
        )
        has_equal_lengths = (
            "size(array_distinct(transform(map_values(arrays), a -> size(a)))) < 2"
        )
        indexes = """array_sort(transform(
            array_distinct(flatten(transform(map_values(maps), cells -> map_keys(cells)))),
            i -> struct(coalesce(try_cast(i AS double), double('inf')), i AS label))).label"""
        cells = extract_map_values("map_values(maps)", "indexes")
        maps_struct = bind_variable(
            "indexes", indexes, f"struct(map_keys(maps) AS names, {cells} AS cells)"
        )
        arrays_struct = "struct(map_keys(arrays) AS names, map_values(arrays) AS cells)"
        parsed_arrays = self._parsed(text, "map<string, array<string>>")
        parsed_arrays = bind_variable(
            "arrays", parsed_arrays, f"if({has_equal_lengths}, {arrays_struct}, NULL)"
        )
        parsed_maps = bind_variable(
            "maps", self._parsed(text, "map<string, map<string, string>>"), maps_struct
        )
        return f"""CASE WHEN {text} RLIKE r'{arrays_pattern}' THEN {parsed_arrays}
            WHEN {text} RLIKE r'{maps_pattern}' THEN {parsed_maps} END"""

    @property
    def _scalar(self) -> str:
        return f"(?:{_STRING}|{_NUMBER}|true|false|null{'|NaN|-?Infinity' * self.bare_nan})"

    def _parsed(self, text: str, schema: str) -> str:
        if self.bare_nan:
            text = _replace_unquoted_token(text, "N", "NaN", "null")
        quoted = _replace_unquoted_token(text, "0-9I-", r"[^\s,\]}]++", '"$2"')
        return f"from_json({quoted}, '{schema}')"


def bind_variable(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``, including nested lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def extract_map_values(maps: str, keys: str) -> str:
    """Extract each map's values for ``keys``. Zipping uses a hash table, avoiding linear lookups."""
    zipped = "map_zip_with(blank, one, (key, nothing, value) -> value)"
    return bind_variable(
        "blank",
        f"map_from_arrays({keys}, {keys})",
        f"transform({maps}, one -> map_values(if(map_keys(one) = {keys}, one, {zipped})))",
    )


def string_array_literal(names: Sequence[str]) -> str:
    """Build a SQL string array literal. The names are not escaped."""
    return "array('" + "', '".join(names) + "')"


def _full_match_pattern(pattern: str) -> str:
    return rf"\A{_WHITESPACE}{pattern}{_WHITESPACE}(?![\s\S])"


def _comma_separated_pattern(item: str) -> str:
    return f"(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*+)"


def _object_pattern(value: str, may_be_empty: bool = True) -> str:
    members = _comma_separated_pattern(f"{_STRING}{_WHITESPACE}:{_WHITESPACE}{value}")
    return rf"\{{{_WHITESPACE}{members}{'?+' * may_be_empty}\}}"


def _replace_unquoted_token(
    text: str, start_chars: str, token_pattern: str, replacement: str
) -> str:
    pattern = rf'\G((?:[^"{start_chars}]++|{_VALIDATED_STRING})*+)({token_pattern})'
    return f"regexp_replace({text}, r'{pattern}', '$1{replacement}')"
