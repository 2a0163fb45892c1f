"""DuckDB SQL fragments for decoding messages, used by tests to verify the Spark jobs."""


def json_objects(table: str) -> str:
    """Build a subquery that deduplicates a topic's messages and adds a ``doc`` column.

    ``doc`` holds the payload if it is a standard JSON object, and is null otherwise.
    """
    return rf"""(
    SELECT * EXCLUDE (text),
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{{]')
                 AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i)nan|inf|,\s*[\]}}]')
                THEN text END AS doc
    FROM (SELECT DISTINCT *, try(decode(payload)) AS text FROM {table}))"""


def json_string(path: str) -> str:
    return f"(CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END)"


def json_boolean(path: str) -> str:
    return f"(CASE WHEN json_type(doc, '$.{path}') = 'BOOLEAN' THEN (doc ->> '$.{path}') = 'true' END)"


def json_integer(path: str) -> str:
    return (
        f"(CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(doc ->> '$.{path}' AS BIGINT) END)"
    )


def json_number(path: str) -> str:
    """Build an expression that returns the field if it is a finite number, otherwise null."""
    cast_expr = f"try_cast(doc ->> '$.{path}' AS DOUBLE)"
    return (
        f"(CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"AND isfinite({cast_expr}) THEN {cast_expr} END)"
    )
