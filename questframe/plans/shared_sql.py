"""Pieces of DuckDB SQL that several ``*_sql`` modules share.

Each of those modules states, in plain single-machine SQL over views named like the tables, what the queries of
the module beside it return. The tests compare the two. The SQL expects the UTC time zone.
"""

from questframe.sources.accounts import MEASURES

NEWEST_FIRST = "ORDER BY fetched_at DESC, response_id DESC"


def successful_responses(table: str, condition: str = "true") -> str:
    """The distinct responses with status 200 and well-formed JSON, which is parsed as ``doc``."""
    return f"""(SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
        FROM {table} WHERE status_code = 200 AND json_valid(payload) AND {condition})"""


def latest_responses(source: str, keys: str, condition: str = "true") -> str:
    """Per key, the newest of the responses that meet the condition."""
    return f"""(SELECT * FROM {source} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {keys} {NEWEST_FIRST}) = 1)"""


def elements(source: str, path: str, document: str = "doc") -> str:
    """One row per element ``e`` of the JSON list at ``path``, with its ``pos``."""
    items = f"json_extract({document}, '{path}[*]')"
    return f"(SELECT *, unnest({items}) AS e, (generate_subscripts({items}, 1) - 1)::INT AS pos FROM {source})"


def members(source: str, value: str) -> str:
    """One row per member of the JSON object ``value``, as ``key`` and ``member``."""
    entries = f"map_entries(try_cast({value} AS MAP(VARCHAR, JSON)))"
    return f"""(SELECT *, entry.key AS key, entry.value AS member
        FROM (SELECT *, unnest({entries}) AS entry FROM {source}))"""


def is_json_array(path: str) -> str:
    """Whether ``doc`` has a list at ``path``."""
    return f"json_type(doc, '{path}') IS NOT DISTINCT FROM 'ARRAY'"


def finite(name: str) -> str:
    """A number as a double, null unless it is finite."""
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


def number(text: str) -> str:
    """The finite decimal number that a text spells, or null."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return finite(
        f"(CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN try_cast({text} AS DOUBLE) END)"
    )


def format_per_measure(template: str, separator: str = ", ") -> str:
    """``template`` once per account measure, with ``{name}`` and its finite ``{value}`` filled in."""
    return separator.join(
        template.format(name=name, value=finite(name)) for name in MEASURES
    )


# One row per account and measure; `value` and `target` are null unless finite.
MEASURE_VALUES = "({})".format(
    format_per_measure(
        f"SELECT account_id, char_level, '{{name}}' AS feature, {{value}} AS value, {finite('hours_next')} AS target"
        " FROM player_activity",
        " UNION ALL ",
    )
)
