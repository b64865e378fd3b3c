"""Column expressions that parse SQL into statements, tokens and table references without executing it.

Every input produces a result, so one malformed script cannot fail a job that processes many.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    upper,
    url_encode,
    when,
)

IDENTIFIER_PATTERN = "[a-z0-9_#.]+"

# Unterminated comments and strings extend to the end of the input. Possessive quantifiers avoid stack overflows
# on long matches.
COMMENT = r"--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"
STRING_LITERAL_PATTERN = r"'[^']*+(?:''[^']*+)*+'?"
TOKEN_PATTERN = rf"""{COMMENT}|"++|({STRING_LITERAL_PATTERN}|[A-Za-z0-9_#."]++|\P{{IsWhite_Space}})"""

# Keywords that precede the target table of a write.
WRITE_KEYWORDS = (
    "insert into",
    "delete from",
    "update",
    "truncate table",
    "create table",
)


def _normalize_token(token: Column) -> Column:
    encoded_literal = replace(upper(url_encode(token)), lit("%27"), lit("'"))
    identifier = lower(replace(token, lit('"')))
    return (
        when(token.startswith("'"), encoded_literal)
        .when(F.ascii(token) < 128, identifier)
        .otherwise(token)
    )


def split_statements(script: Column) -> Column:
    """Split a script into non-empty, normalized statements with a single space before and after each token.

    Comments and double quotes are removed, and identifiers are lowercased. String literals are URL-encoded and
    uppercased, so they contain no spaces or semicolons and cannot be mistaken for identifiers.
    """
    tokens = transform(
        array_remove(regexp_extract_all(script, lit(TOKEN_PATTERN), 1), ""),
        _normalize_token,
    )
    return array_remove(split(join_tokens(tokens), ";"), " ")


def join_tokens(tokens: Column) -> Column:
    """Join tokens into the space-delimited format used by :func:`split_statements`."""
    return concat_ws(" ", lit(""), tokens, lit(""))


def tokens_of(statement: Column) -> Column:
    """Split a statement returned by :func:`split_statements` into tokens."""
    return split(trim(statement), " ")


def written_tables(statement: Column) -> Column:
    """Extract the distinct tables that a statement writes to, excluding temporary tables."""
    pattern = f" (?=(?:{'|'.join(WRITE_KEYWORDS)}) (?!#)({IDENTIFIER_PATTERN}) )"
    return array_distinct(regexp_extract_all(statement, lit(pattern), 1))


def extract_table_reads(statement: Column) -> Column:
    """Extract the distinct (``table_name``, ``alias``) pairs a statement reads, excluding temporary tables and CTEs.

    The alias is the identifier following the table name and an optional AS, or null if there is none.
    """
    cte_names = regexp_extract_all(
        statement, lit(rf" (?=(?:with|,) ({IDENTIFIER_PATTERN}) as \( )"), 1
    )
    # Add a sentinel after each FROM that does not introduce a source table, so the next identifier is not matched.
    masked_statement = regexp_replace(
        statement,
        rf" (?:delete|distinct|extract \( {IDENTIFIER_PATTERN}) from(?= )",
        "$0 !",
    )
    matches = regexp_extract_all(
        masked_statement,
        lit(
            f" (?=(?:from|join) (?!#)({IDENTIFIER_PATTERN}(?: as(?= ))?+(?: {IDENTIFIER_PATTERN})?) )"
        ),
        1,
    )

    def parse_table_ref(tokens: Column) -> Column:
        alias = get(tokens, when(get(tokens, 1) == "as", 2).otherwise(1))
        return struct(tokens[0].alias("table_name"), alias.alias("alias"))

    table_refs = transform(
        transform(array_distinct(matches), tokens_of), parse_table_ref
    )
    return F.filter(
        table_refs, lambda ref: ~array_contains(cte_names, ref["table_name"])
    )


def extract_qualified_names(statement: Column) -> Column:
    """Extract the distinct qualified names of the form ``alias.column``."""
    return array_distinct(
        regexp_extract_all(statement, lit(r" ([a-z0-9_#]+\.[a-z0-9_#]+)(?= )"), 1)
    )


def extract_call_arguments(statement: Column, function_name: str) -> Column:
    """Extract the argument text of each call to a function, in the format used by :func:`split_statements`.

    The text extends to the matching closing parenthesis, or to the end of the statement if there is none.
    """

    def track_depth(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token == "(", 1).when(token == ")", -1).otherwise(0)
        next_acc = struct(
            depth.alias("depth"),
            (acc["length"] + (depth > 0).cast("int")).alias("length"),
        )
        return when(acc["depth"] == 0, acc).otherwise(next_acc)

    def extract_argument_text(tokens: Column) -> Column:
        initial_acc = struct(lit(1).alias("depth"), lit(0).alias("length"))
        return join_tokens(
            F.slice(tokens, 1, aggregate(tokens, initial_acc, track_depth)["length"])
        )

    suffixes = regexp_extract_all(
        statement, lit(rf"(?s) {function_name} \((?=( .*))"), 1
    )
    return transform(transform(suffixes, tokens_of), extract_argument_text)
