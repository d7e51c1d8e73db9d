"""Strict, type-aware parsing of JSON with an unknown schema, built on ``from_json``.

``from_json`` alone is too permissive for feeds and model responses: it ignores trailing text, parses both
``5`` and ``"5"`` to the same string, and a map lookup returns the first of two duplicate keys. The variant
type rejects duplicate keys altogether. Four workarounds address this without leaving the JVM:

* A space is inserted after every double quote before parsing. This never affects the document's validity,
  but marks every string with a leading space, which no other JSON value has. Values in this form are called
  *nodes*; :func:`kind` returns their type and :func:`text` restores the original. JSON ``null`` is SQL null.
* Numbers become strings prefixed with ``#``, which preserves them verbatim and avoids conversion to double.
* The document is parsed as the first element of an array whose second element is a sentinel. If the document
  has trailing content, the sentinel is no longer the second element.
* An object is stored as its entries in reverse order, so a lookup returns the last occurrence of a duplicate key.

The functions take and return SQL strings. These expressions are rebuilt for every micro-batch, and passing them
as strings takes one JVM call instead of several thousand.
"""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_QUOTE, _MARKED_QUOTE = "'\"'", "'\" '"

# A Unicode-escaped quote would not get the space marker, so it is first rewritten as a backslash-escaped quote.
_ESCAPED_QUOTE = r"(?<!\\)((?:\\\\)*+)\\u0022"
_RESPELLED_QUOTE = r'$1\\"'

# Matches the next number that is outside a string and ends at a value boundary. Group 1 is the preceding text.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+(?:[,\]}]|\z))"
)
_QUOTED_NUMBER_PATTERN = r'"#([^"]*)"'

# The sentinel has no leading space, so it cannot collide with any string in a marked document.
_END_SENTINEL = "end"


def is_valid(document: str) -> str:
    """Check whether the text is exactly one JSON value; false for null."""
    pair = _parse_with_sentinel(document, f'"{_END_SENTINEL}"', "string")
    return f"(slice({pair}, 2, 2) <=> array('{_END_SENTINEL}'))"


def parse_array(document: str) -> str:
    """Parse a document into an array of nodes; null unless it is exactly one JSON array."""
    pair = _parse_with_sentinel(document, f'["{_END_SENTINEL}"]', "array<string>")
    nodes = _first_element_if(pair, f"array_contains(get(pair, 1), '{_END_SENTINEL}')")
    return f"if({_starts_with_bracket(document, '[')}, {nodes}, NULL)"


def parse_object(document: str) -> str:
    """Parse a document into entries in reverse order; null unless it is exactly one JSON object."""
    pair = _parse_with_sentinel(
        document, f'{{"{_END_SENTINEL}":null}}', "map<string,string>"
    )
    members = _first_element_if(
        pair, f"map_contains_key(get(pair, 1), '{_END_SENTINEL}')"
    )
    return f"if({_starts_with_bracket(document, '{')}, reverse(map_entries({members})), NULL)"


def elements(node: str) -> str:
    """Return the child nodes of an array node; null for any other node."""
    return f"if(startswith({node}, '['), from_json({node}, 'array<string>'), NULL)"


def entries(node: str) -> str:
    """Return the ``(key, value)`` nodes of an object node in reverse order; null for any other node."""
    return f"if(startswith({node}, '{{'), reverse(map_entries(from_json({node}, 'map<string,string>'))), NULL)"


def get_entry(object_entries: str, *keys: str) -> str:
    """Return the last entry for the first of ``keys`` that is present, or null if none is.

    A key with a null value still returns an entry.
    """
    lookups = (
        f"get({object_entries}, int(array_position({object_entries}.key, ' {key}')) - 1)"
        for key in keys
    )
    return f"coalesce({', '.join(lookups)})"


def member(object_entries: str, key: str) -> str:
    """Return the node for ``key``; null if the key is missing or its value is null."""
    return f"{get_entry(object_entries, key)}.value"


def is_string(node: str) -> str:
    """Check whether the node is a JSON string; false for null."""
    return f"(startswith({node}, ' ') IS TRUE)"


def all_strings(nodes: str) -> str:
    """Check whether all nodes are JSON strings; false for a null array."""
    return f"(forall({nodes}, node -> {is_string('node')}) IS TRUE)"


def kind(node: str) -> str:
    """Return the node's JSON type name."""
    return f"""
        CASE WHEN {node} IS NULL THEN 'null'
             WHEN startswith({node}, ' ') THEN 'string'
             WHEN startswith({node}, '[') THEN 'array'
             WHEN startswith({node}, '{{') THEN 'object'
             WHEN {node} IN ('true', 'false') THEN 'boolean'
             ELSE 'number' END"""


def text(node: str) -> str:
    """Return a string node's original text, or compact JSON with verbatim numbers for any other non-null node."""
    stripped = f"if(left({node}, 1) IN (' ', '#'), substr({node}, 2), regexp_replace({node}, r'{_QUOTED_NUMBER_PATTERN}', '$1'))"
    return f"replace({stripped}, {_MARKED_QUOTE}, {_QUOTE})"


def to_json(node: str) -> str:
    """Serialise the node as compact JSON, quoting strings and writing null as the literal ``null``."""
    quoted = f"btrim(to_json(array({text(node)})), '[]')"
    return f"if({is_string(node)}, {quoted}, coalesce({text(node)}, 'null'))"


def _parse_with_sentinel(document: str, sentinel: str, element_type: str) -> str:
    normalized = (
        f"regexp_replace({document}, r'{_ESCAPED_QUOTE}', r'{_RESPELLED_QUOTE}')"
    )
    marked = f"replace(if(contains({document}, 'u0022'), {normalized}, {document}), {_QUOTE}, {_MARKED_QUOTE})"
    quoted = f"regexp_replace({marked}, r'{_NEXT_NUMBER_PATTERN}', '$1\"#$2\"')"
    return f"from_json(concat('[', {quoted}, ',{sentinel}]'), 'array<{element_type}>', {_STRICT_JSON_OPTIONS})"


def _first_element_if(pair: str, condition: str) -> str:
    """Return the first element of ``pair`` if ``condition`` holds, otherwise null.

    Binding ``pair`` to a lambda variable parses it only once, although it is referenced twice.
    """
    return f"transform(array({pair}), pair -> if({condition}, get(pair, 0), NULL))[0]"


def _starts_with_bracket(document: str, bracket: str) -> str:
    return f"startswith(trim(LEADING ' \t\r\n' FROM {document}), '{bracket}')"
