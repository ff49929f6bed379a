"""Expressions that split ``event_rows`` into row images and serialize them back to JSON.

An image is a JSON object ``{"COLUMN_1":value,...}``, and a *cell* is the raw JSON text of one of its values. Cells are
extracted as substrings and never parsed, so ``1``, ``"1"``, ``1.50`` and nested documents stay exactly as logged.
"""

from rowtide.functions.sql import bind, string_literal, struct

IS_UPDATE = "event_type = 'UPDATE'"
IMAGES_PER_ROW = f"if({IS_UPDATE}, 2, 1)"
# Fast path: most events contain a single row, which can be detected without parsing the JSON.
ROW_COUNT = "if(contains(event_rows, '},{'), json_array_length(event_rows), 1)"

_FIRST_KEY = '{"COLUMN_1":'
_NEXT_IMAGE_PATTERN = r'(?:,\{|,"after":\{|\},\{"before":\{)"COLUMN_1":'
_IMAGE_BOUNDARY_PATTERN = rf"\}}{_NEXT_IMAGE_PATTERN}"
# A leading character class lets the regex engine skip most characters quickly.
_CELL_BOUNDARY_PATTERN = rf'[,}}](?:"COLUMN_\d+":|{_NEXT_IMAGE_PATTERN})'
_NON_BRACE_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"{}]++'


def split_event_cells() -> str:
    """Split an event into a flat array of cells, in image order."""
    return _split_event(
        _CELL_BOUNDARY_PATTERN, f"event_row_count * {IMAGES_PER_ROW} * column_count"
    )


def split_event_rows() -> str:
    """Split an event into changed rows, each with ``event_row_ix``, ``cells`` and, for updates, ``cells_before``."""
    row = struct(
        event_row_ix="r",
        cells_before=f"if({IS_UPDATE}, slice(flat, (2 * r - 2) * column_count + 1, column_count), NULL)",
        cells=f"slice(flat, ({IMAGES_PER_ROW} * r - 1) * column_count + 1, column_count)",
    )
    return bind(
        "flat",
        split_event_cells(),
        f"transform(sequence(1, event_row_count), r -> {row})",
    )


def split_event_images() -> str:
    """Split an event into images as JSON strings. An update yields its before image, then its after image."""
    fragments = _split_event(
        _IMAGE_BOUNDARY_PATTERN, f"event_row_count * {IMAGES_PER_ROW}"
    )
    return f"transform({fragments}, piece -> concat({string_literal(_FIRST_KEY)}, piece, '}}'))"


def split_image_cells(image: str) -> str:
    """Split a single image into cells."""
    return _split_at_boundaries(
        _strip_ends(image, len(_FIRST_KEY), len("}")),
        _CELL_BOUNDARY_PATTERN,
        f"size(json_object_keys({image}))",
    )


def _split_event(boundary: str, expected_count: str) -> str:
    prefix_length = f"""if({IS_UPDATE}, {len('[{"before":' + _FIRST_KEY)}, {len("[" + _FIRST_KEY)})"""
    suffix_length = f"if({IS_UPDATE}, {len('}}]')}, {len('}]')})"
    return _split_at_boundaries(
        _strip_ends("event_rows", prefix_length, suffix_length),
        boundary,
        expected_count,
    )


def _strip_ends(text: str, prefix_length: int | str, suffix_length: int | str) -> str:
    """Strip a prefix and a suffix. Both are ASCII, so slicing by bytes is safe and avoids counting characters."""
    return f"CAST(substring(CAST({text} AS BINARY), {prefix_length} + 1, octet_length({text}) - {prefix_length} - {suffix_length}) AS STRING)"


def _split_at_boundaries(text: str, boundary: str, expected_count: str) -> str:
    """Split text at each ``boundary`` match that is not inside a JSON value.

    Quotes inside strings are escaped, so only a nested document with COLUMN_n keys can cause a false match. That
    produces more fragments than expected, and only then does this fall back to the slower, nesting-aware split.
    """
    with_fallback = f"if(size(pieces) = {expected_count}, pieces, {_split_outside_nested_json(text, boundary)})"
    return bind("pieces", f"split({text}, {string_literal(boundary)})", with_fallback)


def _split_outside_nested_json(text: str, boundary: str) -> str:
    """Split before every boundary match, then rejoin the parts that start inside a nested document.

    Those parts run from just after the one with the n-th unclosed opening brace through the one with the n-th
    unmatched closing brace.
    """
    braces = f"regexp_replace(part, {string_literal(_NON_BRACE_PATTERN)}, '')"
    brace_balance = bind(
        "braces", braces, "length(braces) - 2 * length(replace(braces, '{'))"
    )
    open_indexes, close_indexes = (
        f"flatten(transform(balances, (net, n) -> array_repeat(n, {sign}net)))"
        for sign in "+-"
    )
    nested_indexes = f"flatten(zip_with({open_indexes}, {close_indexes}, (opens, closes) -> sequence(opens + 1, closes)))"
    nested_indexes = bind(
        "balances", f"transform(parts, part -> {brace_balance})", nested_indexes
    )
    rejoined = "array_join(slice(parts, cuts[k] + 1, cut - cuts[k]), '')"
    fragment = f"regexp_replace({rejoined}, {string_literal(f'^(?:{boundary})')}, '')"
    split_indexes = f"array_except(sequence(0, size(parts)), {nested_indexes})"
    fragments = bind(
        "cuts",
        split_indexes,
        f"transform(slice(cuts, 2, size(cuts)), (cut, k) -> {fragment})",
    )
    return bind(
        "parts", f"split({text}, {string_literal(f'(?={boundary})')})", fragments
    )


def json_string(text: str) -> str:
    """Encode text as a quoted JSON string."""
    return bind(
        "wrapped",
        f"to_json(array({text}))",
        "substring(wrapped, 2, length(wrapped) - 2)",
    )


def json_array(elements: str) -> str:
    return f"concat('[', array_join({elements}, ','), ']')"


def json_object(members: str) -> str:
    return f"concat('{{', array_join({members}, ','), '}}')"


def update_pair(before: str, after: str) -> str:
    return f"""concat('{{"before":', {before}, ',"after":', {after}, '}}')"""


def positional_image(cells: str) -> str:
    """Serialize cells as an image with COLUMN_n keys. Missing cells are written as null."""
    return json_object(
        f"""transform({cells}, (cell, n) -> concat('"COLUMN_', n + 1, '":', coalesce(cell, 'null')))"""
    )


def named_image(cells: str, quoted_names: str) -> str:
    """Serialize cells as an image keyed by column name. Extra cells are dropped and missing ones are null."""
    return json_object(
        f"transform({quoted_names}, (name, n) -> concat(name, ':', coalesce(get({cells}, n), 'null')))"
    )


def named_event_rows(cells: str, quoted_names: str) -> str:
    """Serialize all cells of an event as a JSON array of changed rows, keyed by the given column names."""
    image = bind(
        "image",
        "slice(cells, i * column_count + 1, column_count)",
        named_image("image", quoted_names),
    )
    prefix = f"""CASE WHEN NOT {IS_UPDATE} THEN '' WHEN i % 2 = 0 THEN '{{"before":' ELSE '"after":' END"""
    suffix = f"if({IS_UPDATE} AND i % 2 = 1, '}}', '')"
    images = f"transform(sequence(0, event_row_count * {IMAGES_PER_ROW} - 1), i -> concat({prefix}, {image}, {suffix}))"
    return bind("cells", cells, json_array(images))


def mask_unlogged_cells(cells: str, mask: str) -> str:
    """Replace the cells of unlogged columns with SQL null. A logged NULL remains the string ``null``."""
    return f"if(array_min({mask}), {cells}, transform({cells}, (cell, n) -> if(get({mask}, n), cell, NULL)))"


def latest_logged_values() -> str:
    """Return each column's new value if it was logged, falling back to its logged old value, then to SQL null."""
    value = "CASE WHEN included[n] THEN cell WHEN get(included_before, n) THEN cells_before[n] END"
    return f"if(array_min(included), cells, transform(cells, (cell, n) -> {value}))"


def changed_ordinals(before: str, after: str) -> str:
    """Return the ordinals of columns logged in an update's after image but unlogged or different in its before image."""
    is_unchanged = f"get(included_before, n - 1) AND {before}[n - 1] = {after}[n - 1]"
    return f"filter(sequence(1, column_count), n -> included[n - 1] AND ({is_unchanged}) IS NOT TRUE)"


def row_key(cells: str) -> str:
    """Build a JSON array of the cells at the table's ``key_ordinals``, or null if the table has no key."""
    return json_array(
        f"transform(key_ordinals, n -> coalesce(get({cells}, n - 1), 'null'))"
    )


def unquote_cell(cell: str) -> str:
    """Convert a scalar cell to plain text. Strings are unquoted and unescaped, and JSON null becomes SQL null."""
    return rf"""CASE WHEN NOT startswith({cell}, '"') THEN nullif({cell}, 'null')
                     WHEN contains({cell}, '\\') THEN get_json_object({cell}, '$')
                     ELSE substring({cell}, 2, length({cell}) - 2) END"""
