"""Flattening of deeply nested JSON to fit the parser's depth limit of 1,000 levels.

The input is split into bands of nesting levels. The outermost band is unchanged, and each value
below it is encoded as a string. So that the parser still validates those values, the deeper bands
are also collected in a flat array, each with an empty array as a placeholder for the next band.

The functions take and return SQL expressions.
"""

LEVELS_PER_BAND = 400

# Matches one bracket, or everything up to the next bracket outside a string literal.
_TOKEN = r'(?s)[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.?)*+"?)++'

# Groups tokens into segments: maximal runs of consecutive tokens in the same band.
_SEGMENT_TOKENS_SQL = f"""tokens -> aggregate(
    transform(tokens, token -> int(token IN ('[', '{{')) - int(token IN (']', '}}'))),
    struct(0 AS seen, 0 AS depth, array(struct(0 AS start, 0L AS band)) AS cuts),
    (walk, step) -> struct(
        walk.seen + 1,
        walk.depth + step,
        if(
            (walk.depth + step) div {LEVELS_PER_BAND} = walk.depth div {LEVELS_PER_BAND},
            walk.cuts,
            walk.cuts || array(struct(
                walk.seen + int(step < 0) AS start, (walk.depth + step) div {LEVELS_PER_BAND} AS band
            ))
        )
    ),
    walk -> zip_with(walk.cuts, slice(walk.cuts, 2, walk.seen), (cut, next) -> struct(
        cut.band,
        cut.start,
        next.band AS next_band,
        concat_ws('', slice(tokens, cut.start + 1, nvl(next.start, walk.seen) - cut.start)) AS text
    ))
)"""


def may_exceed_depth_sql(text: str) -> str:
    """Build SQL that checks whether ``text`` has enough brackets to fill two bands."""
    max_depth = 2 * LEVELS_PER_BAND
    return rf"(octet_length({text}) > {2 * max_depth} AND regexp_count({text}, r'[\[{{]') > {max_depth})"


def flatten_json_sql(text: str, sentinel: str) -> str:
    """Build SQL that flattens ``text`` to a depth of at most two bands.

    The result is valid JSON if and only if ``text`` is. ``sentinel`` must be an alphanumeric string
    that never occurs in the input.
    """
    deeper_bands = """concat_ws('', transform(
        sort_array(filter(stretches, deep -> deep.band > 0)),
        deep -> deep.text || if(deep.next_band > deep.band, '[]', ',')
    ))"""
    normalized = r"translate(part.text, '\t\n\r', '   ')"
    escaped = rf"""regexp_replace({normalized}, r'["\\]', r'{sentinel}\\$0')"""
    concat_segments = f"""stretches -> concat_ws('', transform(stretches, part -> CASE
        WHEN part.band > 0 THEN {escaped} || if(part.next_band = 0, '{sentinel}_to"]', '')
        WHEN part.next_band > 0 THEN concat(
            part.text, '["{sentinel}_bands",', if(part.start = 0, {deeper_bands}, ''), '"{sentinel}_from'
        )
        ELSE part.text
    END))"""
    tokens = f"regexp_extract_all({text}, r'{_TOKEN}', 0)"
    return f"transform(transform(array({tokens}), {_SEGMENT_TOKENS_SQL}), {concat_segments})[0]"


def flatten_marker_pattern(sentinel: str) -> str:
    """Return a regex matching everything that ``flatten_json_sql`` adds to a nested value."""
    return rf'\["{sentinel}_bands",(?s:.*?)"{sentinel}_from|{sentinel}_to"\]|{sentinel}\\(?=["\\])'
