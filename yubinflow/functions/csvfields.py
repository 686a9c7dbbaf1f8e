"""Split a feed CSV line into its positional fields with JVM-side regexes.

The feed's layout: comma separated, ``"`` quotes a field and ``""`` inside a
quoted field is one quote.  An unquoted empty field is NULL, a quoted empty
field is ``''``.  Nothing is trimmed or normalised, so a leading byte-order
mark stays in the first field and a trailing CR in the last one.

Every field is preceded by a comma once the line is prefixed with one, so
each regex match consumes at least one character and empty fields are
never skipped.  A token that starts with a quoted section is unquoted; any
text after its closing quote is kept, as CSV readers do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yubinflow.schemas import LANDED_FIELDS

# One field after its leading comma: a quoted section plus any tail, or a
# run of non-comma characters.  The quoted section is written as an
# unrolled loop with possessive quantifiers, so Java's regex engine scans
# long fields without recursion or backtracking.
FIELD_TOKEN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
QUOTED_PREFIX = r'^"[^"]*+(?:""[^"]*+)*+"'
QUOTED_BODY = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"'
QUOTED_TAIL = r'(?s)^"[^"]*+(?:""[^"]*+)*+"(.*)$'


def field_tokens(line: Column) -> Column:
    """Raw field tokens of a line; a blank line has one NULL token."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_TOKEN), 1)
    return F.when(line == "", F.array(F.lit(None).cast("string"))).otherwise(tokens)


def decode_token(token: Column) -> Column:
    """Value of one raw token: unquoted, NULL when bare and empty.

    Tokens without a quote, and tokens that are one quoted section with no
    quote inside, are decoded by plain string tests; only the rest (doubled
    quotes, text after the closing quote) take the regexes.
    """
    inner = F.substring(token, 2, F.length(token) - 2)
    plain_quoted = (
        token.startswith('"') & token.endswith('"') & (F.length(token) >= 2) & (F.instr(inner, '"') == 0)
    )
    body = F.regexp_replace(F.regexp_extract(token, QUOTED_BODY, 1), '""', '"')
    tail = F.regexp_extract(token, QUOTED_TAIL, 1)
    return (
        F.when(~token.contains('"'), F.when(token == "", F.lit(None).cast("string")).otherwise(token))
        .when(plain_quoted, inner)
        .when(token.rlike(QUOTED_PREFIX), F.concat(body, tail))
        .otherwise(token)
    )


def line_fields(line: Column) -> Column:
    """All decoded fields of a line as an array (one lambda, compact code)."""
    return F.transform(field_tokens(line), decode_token)


def bind_fields(fields: Column, names: list[str] = LANDED_FIELDS) -> list[Column]:
    """``n_fields`` and one column per name, bound by position.

    ``fields`` should be a column materialised from :func:`line_fields` so
    the regexes run once per line.  Missing positions are NULL and fields
    past the last name are dropped.
    """
    return [F.size(fields).cast("int").alias("n_fields")] + [
        F.try_element_at(fields, F.lit(i + 1)).alias(name)
        for i, name in enumerate(names)
    ]
