"""Strict parsing and rewriting of JSON text with no predefined schema.

``from_json`` stops after the first value, so it accepts ``{"a": 1} trailing junk``. To validate the whole
input, it is parsed as the first element of an array whose second element is a sentinel holding the input's
hash. The sentinel only ends up in second position if exactly one value precedes it.

The parser also round-trips numbers through a double, which would turn ``1.10`` into ``1.1``. Affected numbers
are converted to tagged strings before parsing, and the tags are stripped from the result.

These helpers take and return SQL expression strings so they can be used in catalog view definitions.
"""

from armazem.schemas import quote_text

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_OBJECT_TYPE = "map<string,string>"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_LOSSY_NUMBER_PATTERN = (
    r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
)

# Random values, to avoid accidental collisions with input data.
_NUMBER_TAG = "n7c1e94b2d05f48a6"
_STRING_TAG = "s3f8a60d9e71b42c5"


def _sentinel_hash(text: str) -> str:
    return f"CAST(xxhash64({text}) AS STRING)"


def _tag_numbers(text: str) -> str:
    """Tag lossy numbers. Matches are contiguous and consume whole tokens, so digits inside strings are skipped."""
    other_token = (
        rf'"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})[\d.eE+-]++'
    )
    pattern = rf"\G((?:{other_token})*+)({_LOSSY_NUMBER_PATTERN})"
    return (
        f"""regexp_replace({text}, r'{pattern}', '$1"{_NUMBER_TAG}$2{_NUMBER_TAG}"')"""
    )


def _untag_numbers(value: str) -> str:
    return f"""replace(replace(replace({value}, '"{_NUMBER_TAG}'), '{_NUMBER_TAG}"'), '{_NUMBER_TAG}')"""


def _restore_exact_numbers(parsed: str) -> str:
    return f"transform_values({parsed}, (_, v) -> IF(contains(v, '{_NUMBER_TAG}'), {_untag_numbers('v')}, v))"


def _parse_with_sentinel(
    text: str, element_type: str, sentinel: str, result_expr: str
) -> str:
    """Parse ``[text, sentinel]`` as ``pair`` and evaluate ``result_expr``, which may use ``pair`` and ``is_tagged``.

    Lossy numbers are rare, and checking is much cheaper than tagging. A false positive inside a string only costs time.
    """
    json_array = f"concat('[', IF(is_tagged, {_tag_numbers(text)}, {text}), ',', {sentinel}, ']')"
    return rf"""transform(
        array({text} RLIKE r'[:,\[]\s*+{_LOSSY_NUMBER_PATTERN}'),
        is_tagged -> transform(array(from_json({json_array}, 'array<{element_type}>', {_STRICT_OPTIONS})), pair -> {result_expr})[0])[0]"""


def parse_object(text: str) -> str:
    """Parse exactly one JSON object into a map of its top-level fields; return null for any other input.

    Strings are decoded, nulls stay null, and other values are kept as JSON text with their original number format.
    """
    is_fully_parsed = f"size(pair) = 2 AND pair[1]['seal'] = {_sentinel_hash(text)}"
    result_expr = f"IF({is_fully_parsed}, IF(is_tagged, {_restore_exact_numbers('pair[0]')}, pair[0]), NULL)"
    return _parse_with_sentinel(
        text,
        _OBJECT_TYPE,
        f"""concat('{{"seal":"', {_sentinel_hash(text)}, '"}}')""",
        result_expr,
    )


def parse_objects(text: str) -> str:
    """Parse exactly one JSON array of objects into an array of maps; return null for any other input."""
    is_fully_parsed = (
        f"size(pair) = 2 AND get(pair[1], 0)['seal'] = {_sentinel_hash(text)}"
    )
    untagged = f"IF(is_tagged, transform(pair[0], element -> {_restore_exact_numbers('element')}), pair[0])"
    result_expr = f"IF({is_fully_parsed} AND forall(pair[0], element -> element IS NOT NULL), {untagged}, NULL)"
    return _parse_with_sentinel(
        text,
        f"array<{_OBJECT_TYPE}>",
        f"""concat('[{{"seal":"', {_sentinel_hash(text)}, '"}}]')""",
        result_expr,
    )


def tag_strings(text: str) -> str:
    """Tag JSON strings that start with ``[`` or ``{`` to distinguish them from nested values after parsing.

    In valid JSON, a closing quote is never followed by an opening bracket.
    """
    may_need_tagging = " OR ".join(
        f"contains({text}, {quote_text(prefix)})" for prefix in ('"[', '"{', r'"\u00')
    )
    return rf"""IF({may_need_tagging}, regexp_replace({text}, r'"(?=[\[{{]|\\u00[57][bB])', '"{_STRING_TAG}'), {text})"""


def untag_strings(tagged_array: str) -> str:
    """Strip the tags added by :func:`tag_strings` from an array of parsed field names or values."""
    return f"transform({tagged_array}, piece -> replace(piece, '{_STRING_TAG}'))"


def get_field_text(parsed: str, field_name: str) -> str:
    """Return one field of a :func:`parse_object` result, using the last occurrence of a duplicate key."""
    position = f"array_position(reverse(map_keys({parsed})), {quote_text(field_name)})"
    return f"get(map_values({parsed}), size({parsed}) - CAST({position} AS INT))"


def extract_typed_fields(text: str, parsed: str) -> str:
    """Return the top-level fields of a valid JSON object as an array of (name, kind, text) structs.

    ``parsed`` is the :func:`parse_object` result for ``text``. It does not distinguish ``"12"`` from ``12``, so
    the text is reparsed with every string prefixed by a letter, and each value's first character gives its type.
    Only the last occurrence of a duplicate key is kept.
    """
    prefixed_map = f"""from_json(regexp_replace({text}, r'{_STRING_TOKEN}', '"s$1"'), '{_OBJECT_TYPE}')"""
    json_type = """CASE left(coalesce(mark, 'n'), 1)
        WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    typed_fields = f"""zip_with(map_entries({parsed}), map_values({prefixed_map}),
        (entry, mark) -> named_struct('name', entry.key, 'kind', {json_type}, 'text', entry.value))"""
    # Deduplication takes quadratic time, so only run it on objects that have duplicate keys.
    is_last_occurrence = f"NOT array_contains(slice(map_keys({parsed}), i + 2, size({parsed})), member.name)"
    has_unique_keys = f"size(array_distinct(map_keys({parsed}))) = size({parsed})"
    return f"IF({has_unique_keys}, {typed_fields}, filter({typed_fields}, (member, i) -> {is_last_occurrence}))"


def _encode_string(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"


def _serialize_fields_except(text: str, parsed: str, field_name: str) -> str:
    """Serialize every field except ``field_name``, each with a trailing comma."""
    # In nested values, the parser returns characters above U+FFFF as escaped surrogate pairs.
    unescaped = _untag_numbers(f"to_json(try_parse_json({_tag_numbers('field.text')}))")
    encoded = rf"""CASE
        WHEN field.kind = 'string' THEN {_encode_string("field.text")}
        WHEN contains(field.text, r'\uD') THEN coalesce({unescaped}, field.text)
        ELSE coalesce(field.text, 'null') END"""
    other_fields = f"filter({extract_typed_fields(text, parsed)}, field -> field.name <> {quote_text(field_name)})"
    return f"array_join(transform({other_fields}, field -> concat({_encode_string('field.name')}, ':', {encoded}, ',')), '')"


def with_string_field(text: str, parsed: str, field_name: str, value: str) -> str:
    """Add or replace a field in a valid JSON object, returning a single line with non-ASCII characters unescaped.

    ``parsed`` is the :func:`parse_object` result for ``text``. Most objects contain neither the field nor Unicode
    escapes, so the field is inserted before the closing brace, at a tenth of the cost of reserializing.
    """
    # Line breaks in valid JSON only occur between tokens, so they are safe to strip.
    original_prefix = rf"concat(regexp_replace({text}, r'[\r\n]|\}}\s*+\z', ''), IF(size({parsed}) = 0, '', ','))"
    rewritten_prefix = (
        f"concat('{{', {_serialize_fields_except(text, parsed, field_name)})"
    )
    needs_rewriting = rf"contains({text}, r'\u') OR map_contains_key({parsed}, {quote_text(field_name)})"
    field_suffix = (
        f"substring(to_json(named_struct({quote_text(field_name)}, {value})), 2)"
    )
    return f"concat(IF({needs_rewriting}, {rewritten_prefix}, {original_prefix}), {field_suffix})"
