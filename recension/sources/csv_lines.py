"""Parse and format landing files (strict CSV, one record per line) using built-in Spark expressions.

Spark's CSV parser extracts the values, but it is too permissive to validate a file: it skips empty lines,
repairs malformed quoting and replaces invalid UTF-8 bytes. Each raw line is therefore also checked against
a regex. Lines are validated independently, so an error never affects other lines and files stay splittable.

A *lines* DataFrame has the columns `filename`, `pos` (the position within the file) and `line_bytes`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recension.functions.text import to_display_string, string_literal, matches
from recension.plans import along
from recension.plans.groups import SkewAwareGroups
from recension.spec import Field, TableSpec

LINES_SCHEMA = "filename string, pos bigint, line_bytes binary"

# An unbalanced quote turns the rest of a file into one record. Lines beyond this limit are dropped; the truncated
# record then ends inside quotes, which causes its file to be rejected.
MAX_RECORD_LINES = 10_000

# The parser never sees a bare line feed, so with this null marker only an unquoted empty field reads as null.
_CSV_OPTIONS = {"escape": '"', "nullValue": "\n"}

# The parser drops NUL, U+FFFF and a leading byte order mark. The first two are escaped as a line feed plus a
# digit, and a prepended empty field preserves the BOM. Literal line feeds are escaped with a digit too.
_SHIELDED = r"""
    ',' || IF(contains({0}, '\u0000') OR contains({0}, '\uffff'),
              replace(replace({0}, '\u0000', '\n0'), '\uffff', '\n1'), {0})"""
_UNSHIELDED = r"replace(replace({}, '\n0', '\u0000'), '\n1', '\uffff')"

_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Regexes for the accepted formats of each non-string type.
_SPELLINGS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?i:true|false|t|f|yes|no|y|n|1|0)",
    "timestamp_ntz": r"\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):\d\d:\d\d [AP]M"
    r"|(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d",
}
_HAVE_RANGES = ("int", "bigint", "double", "timestamp_ntz")

_LINE = "CAST(line_bytes AS STRING)"


def join_wrapped_lines(lines: DataFrame) -> DataFrame:
    """Combine physical lines into records, ending each record at the line that balances its quotes.

    `pos` must be a zero-based line index per file; in the output it is the record index. Lines are joined with
    line feeds, and one trailing carriage return is stripped from each record. Record boundaries are derived from
    running quote counts, so files stay splittable.
    """
    file_groups = SkewAwareGroups(lines, ["filename"])
    quote_count_sql = (
        f"octet_length(line_bytes) - octet_length(replace({_LINE}, '\"', ''))"
    )
    with_quote_counts = file_groups.scan(
        lines, ["pos"], _quotes=along.running_sum(quote_count_sql)
    )
    with_boundaries = file_groups.scan(
        with_quote_counts,
        ["pos"],
        _ends=along.running_sum("1 - _quotes % 2"),
        _last_end=along.last_non_null("IF(_quotes % 2 = 0, pos, NULL)"),
    )
    record_sql = rf"array_join(sort_array(collect_list(struct(pos, {_LINE} AS line))).line, '\n')"
    return (
        with_boundaries.filter(f"pos - coalesce(_last_end, -1) <= {MAX_RECORD_LINES}")
        .groupBy("filename", F.expr("_ends - (1 - _quotes % 2) AS record"))
        .agg(F.expr(f"{record_sql} AS text"))
        .selectExpr(
            "filename", "record AS pos", f"{strip_trailing_cr('text')} AS line_bytes"
        )
    )


def strip_trailing_cr(text: str) -> str:
    """Return SQL that casts `text` to binary and strips one trailing carriage return."""
    binary_sql = f"CAST({text} AS BINARY)"
    return rf"IF(endswith({text}, '\r'), substr({binary_sql}, 1, octet_length({text}) - 1), {binary_sql})"


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's typed columns, mapped by position, and a `fault` column to every line, including headers.

    `fault` is null for a valid record. Otherwise its `kind` is the first that applies of 'encoding',
    'shape', 'value', 'length' and 'null id', and its `column_name` is the leftmost column with that error.
    """
    string_schema = ", ".join(f"{name} string" for name in ["_lead", *spec.columns])
    validated_df = lines.selectExpr("*", f"{_first_invalid_field_sql(spec)} AS _misfit")
    line_sql = rf"replace({_LINE}, '\n', '\n2')" if spec.multiline else _LINE
    well_formed_line = F.expr(
        f"IF(_misfit IS NULL, NULL, {_SHIELDED.format(line_sql)})"
    )
    parsed_df = validated_df.withColumn(
        "_text", F.from_csv(well_formed_line, string_schema, _CSV_OPTIONS)
    )
    typed_df = parsed_df.selectExpr(
        "*",
        *(
            f"{_parse_field_sql(field, spec.multiline)} AS {field.name}"
            for field in spec.fields
        ),
    )
    return typed_df.selectExpr(
        *lines.columns, *spec.columns, f"{_fault_sql(spec)} AS fault"
    )


def format_line(spec: TableSpec) -> Column:
    """Serialize a row as a landing CSV line. Strings are always quoted to distinguish empty strings from null."""
    fields_sql = ", ".join(
        f"coalesce({_format_field_sql(field)}, '')" for field in spec.fields
    )
    return F.expr(f"concat_ws(',', {fields_sql})")


def _list_fault_types(spec: TableSpec) -> list[tuple[str, str | None]]:
    """Return every possible (kind, column) fault, most severe first.

    The checks use indexes into this list, which keeps their generated code small enough for the JIT.
    """
    return [
        ("encoding", None),
        ("shape", None),
        *(("value", name) for name in spec.columns),
        *(("length", name) for name in spec.columns),
        *(("null id", name) for name in spec.key),
    ]


def _first_invalid_field_sql(spec: TableSpec) -> str:
    """Return SQL for the `_list_fault_types` index of a line's first malformed or over-length field.

    Evaluates to the list's length if every field is valid, and to null if the quoting is malformed or the
    field count is wrong. A valid line needs only one regex match.
    """
    fault_types = _list_fault_types(spec)
    first_column = spec.columns[0]
    format_patterns = [_field_pattern(field, limit=None) for field in spec.fields]
    length_patterns = [_field_pattern(field, field.limit) for field in spec.fields]
    return f"""
        CASE WHEN {matches(_LINE, ",".join(length_patterns))} THEN {len(fault_types)}
             WHEN {matches(_LINE, ",".join(format_patterns))}
                 THEN {fault_types.index(("length", first_column))} + {_count_leading_matches(length_patterns)}
             WHEN {matches(_LINE, ",".join([_ANY_FIELD] * len(format_patterns)))}
                 THEN {fault_types.index(("value", first_column))} + {_count_leading_matches(format_patterns)} END"""


def _field_pattern(field: Field, limit: int | None) -> str:
    if type_pattern := _SPELLINGS.get(field.type):
        return f'(?:{type_pattern}|"(?:{type_pattern})"|)'
    if limit is None:
        return _ANY_FIELD
    return f'(?:"(?:[^"]|""){{0,{limit}}}+"|[^",]{{0,{limit}}}+)'


def _count_leading_matches(patterns: list[str]) -> str:
    """Return SQL counting the leading fields that match their patterns, assuming at least one field does not."""
    prefix_pattern = "".join(f"(?:{pattern}," for pattern in patterns[:-1]) + ")?" * (
        len(patterns) - 1
    )
    return f"regexp_count(regexp_extract({_LINE}, {string_literal(prefix_pattern)}, 0), {string_literal(_ANY_FIELD + ',')})"


def _parse_field_sql(field: Field, multiline: bool) -> str:
    """Return SQL that parses a well-formed field, yielding null if it is out of range or an invalid timestamp."""
    text = f"_text.{field.name}"
    if field.type == "string":
        text = _UNSHIELDED.format(text)
        return rf"replace({text}, '\n2', '\n')" if multiline else text
    if field.type == "timestamp_ntz":
        text = f"IF(endswith({text}, 'M'), {_us_timestamp_to_iso(text)}, {text})"
    return f"try_cast({text} AS {field.type})"


def _us_timestamp_to_iso(text: str) -> str:
    """Return SQL converting MM/dd/yyyy hh:mm:ss a to ISO. `try_to_timestamp` would apply the session time zone."""
    date_sql = (
        f"substr({text}, 7, 4), '-', substr({text}, 1, 2), '-', substr({text}, 4, 2)"
    )
    hour_sql = f"try_cast(substr({text}, 12, 2) AS INT) % 12 + IF(endswith({text}, 'PM'), 12, 0)"
    return f"concat({date_sql}, ' ', CAST({hour_sql} AS STRING), substr({text}, 14, 6))"


def _fault_sql(spec: TableSpec) -> str:
    fault_types = _list_fault_types(spec)
    post_parse_checks = [
        *(
            (_is_out_of_range(field), ("value", field.name))
            for field in spec.fields
            if field.type in _HAVE_RANGES
        ),
        *((f"{name} IS NULL", ("null id", name)) for name in spec.key),
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN {fault_types.index(fault)}"
        for condition, fault in post_parse_checks
    )
    fault_structs = ", ".join(
        f"struct('{kind}', {string_literal(column) if column else 'NULL'})"
        for kind, column in fault_types
    )
    return f"""
        get(CAST(array({fault_structs}) AS ARRAY<STRUCT<kind: STRING, column_name: STRING>>),
            CASE WHEN NOT is_valid_utf8({_LINE}) THEN {fault_types.index(("encoding", None))}
                 WHEN _misfit IS NULL THEN {fault_types.index(("shape", None))}
                 ELSE least(_misfit, CASE {when_clauses} END) END)"""


def _is_out_of_range(field: Field) -> str:
    if field.type == "double":
        return f"abs({field.name}) = double('inf')"
    return f"({field.name} IS NULL AND _text.{field.name} IS NOT NULL)"


def _format_field_sql(field: Field) -> str:
    if field.type == "string":
        return f"""concat('"', replace({field.name}, '"', '""'), '"')"""
    return (
        f"CAST({field.name} AS STRING)"
        if field.type == "double"
        else to_display_string(field.name, field.type)
    )
