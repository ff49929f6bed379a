"""Regex-based SQL expressions for normalizing and parsing logged MySQL statements."""

from rowtide.functions.sql import bind, string_literal, struct

_QUOTED_IDENTIFIER_PATTERN = r"`(?:[^`]++|``)*+`"
_STRING_PATTERN = r"""'(?:[^'\\]++|\\.|'')*+'|"(?:[^"\\]++|\\.|"")*+\""""
_COMMENT_PATTERN = r"/\*.*?\*/|(?:--\s|#)[^\n]*+"
_NUMBER_PATTERN = (
    r"(?<![\w$])(?:0x[0-9a-f]++|(?:\d++\.?+\d*+|\.\d++)(?:e[-+]?+\d++)?+)(?![\w$])"
)
_WORD_PATTERN = r"[\p{L}\d_$]++"
_IDENTIFIER_PATTERN = rf"(?:{_QUOTED_IDENTIFIER_PATTERN}|{_WORD_PATTERN})"

# Keywords after ADD or DROP that indicate the clause does not target a column.
_NON_COLUMN_KEYWORDS = (
    "INDEX|KEY|PRIMARY|UNIQUE|FOREIGN|CONSTRAINT|FULLTEXT|SPATIAL|CHECK|PARTITION"
)


def _replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {string_literal(pattern)}, {string_literal(replacement)})"


def _extract(text: str, pattern: str, group: int) -> str:
    return f"regexp_extract({text}, {string_literal(pattern)}, {group})"


def normalize_statement(sql_text: str) -> str:
    """Normalize a statement so that queries differing only in literals, comments or formatting compare equal.

    Literals become ``?`` and literal lists become ``(...)``. Unquoted words are uppercased; quoted identifiers are
    preserved.
    """
    literal_pattern = rf"(?:\b(?:[xbn]|_\w++))?(?:{_STRING_PATTERN})|{_NUMBER_PATTERN}"
    token_pattern = rf"(?is){_COMMENT_PATTERN}|{_QUOTED_IDENTIFIER_PATTERN}|{literal_pattern}|{_WORD_PATTERN}|[<>=!]++|\S"
    normalized_token = f"""CASE WHEN startswith(token, '`') THEN token
                      WHEN token RLIKE {string_literal(rf"(?s)\A(?:{_COMMENT_PATTERN})")} THEN NULL
                      WHEN token RLIKE {string_literal(rf"(?is)\A(?:{literal_pattern})\z")} THEN '?'
                      ELSE upper(token) END"""
    normalized = f"array_join(transform(regexp_extract_all({sql_text}, {string_literal(token_pattern)}, 0), token -> {normalized_token}), ' ')"
    normalized = _replace(normalized, r"(?<=[(,<>=] )[-+] \?", "?")
    value_list_pattern = r"\( (?:\?|NULL)(?: , (?:\?|NULL))*+ \)"
    normalized = _replace(
        normalized, f"{value_list_pattern}(?: , {value_list_pattern})*+", "(...)"
    )
    return _replace(
        normalized,
        rf"({_QUOTED_IDENTIFIER_PATTERN})|(?<=[(.]) (?!$)| (?=[),.])| ;\z",
        "$1",
    )


def _unquote_identifier(identifier: str) -> str:
    return f"replace({_replace(identifier, r'(?s)\A`(.*)`\z', '$1')}, '``', '`')"


def _mask_strings_and_comments(sql_text: str) -> str:
    """Replace string literals and comments with spaces so that their contents are not parsed as SQL."""
    return _replace(
        sql_text,
        rf"(?s)({_QUOTED_IDENTIFIER_PATTERN})|{_STRING_PATTERN}|{_COMMENT_PATTERN}",
        "$1 ",
    )


def parse_alter_table(sql_text: str, default_schema: str) -> str:
    """Parse an ALTER TABLE into a struct of the table and its column ``edits``. Other statements yield null.

    Each edit has an ``action`` (ADD, DROP, CHANGE, RENAME or MODIFY), the target ``column``, its ``new_name`` if it
    is renamed, and a ``places`` flag that is true if the clause positions the column with FIRST or AFTER.
    """
    alter_pattern = rf"(?is)\A\s*ALTER\s+(?:(?:ONLINE|IGNORE)\s+)*TABLE\s*(?:({_IDENTIFIER_PATTERN})\s*\.\s*)?({_IDENTIFIER_PATTERN})(.*)"
    clause_pattern = (
        rf"(?is)\A\s*(ADD|DROP|CHANGE|MODIFY|RENAME(?=\s+COLUMN\b))\b\s*+(?:COLUMN\b|(?!(?:{_NON_COLUMN_KEYWORDS})\b))\s*+"
        rf"(?:IF\s+(?:NOT\s+)?EXISTS\b\s*)?({_IDENTIFIER_PATTERN})\s*(?:TO\b\s*)?({_IDENTIFIER_PATTERN})?"
    )
    action = f"upper({_extract('clause', clause_pattern, 1)})"
    edit_struct = struct(
        action=action,
        column=_unquote_identifier(_extract("clause", clause_pattern, 2)),
        new_name=f"if({action} IN ('CHANGE', 'RENAME'), {_unquote_identifier(_extract('clause', clause_pattern, 3))}, NULL)",
        places=f"clause RLIKE {string_literal(rf'(?is)\s(?:FIRST|AFTER\s*{_IDENTIFIER_PATTERN})[\s;]*\z')}",
    )
    clause_split_pattern = string_literal(
        rf"(?:{_QUOTED_IDENTIFIER_PATTERN}|\([^()]*+\)|[^,])++"
    )
    clauses = f"regexp_extract_all({_extract('bare', alter_pattern, 3)}, {clause_split_pattern}, 0)"
    alter_struct = struct(
        event_schema_name=f"coalesce(nullif({_unquote_identifier(_extract('bare', alter_pattern, 1))}, ''), {default_schema})",
        event_table_name=_unquote_identifier(_extract("bare", alter_pattern, 2)),
        edits=f"filter(transform({clauses}, clause -> {edit_struct}), edit -> edit.action <> '')",
    )
    return bind(
        "bare",
        _mask_strings_and_comments(sql_text),
        f"if(bare RLIKE {string_literal(alter_pattern)}, {alter_struct}, NULL)",
    )
