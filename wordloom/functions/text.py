"""Line splitting and tokenization. Only ASCII whitespace is a delimiter; case and accents are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII control characters 0x00-0x1F and the space (0x20).
TRIMMED_CHARACTERS = "".join(map(chr, range(0x21)))
UNTRIMMED_CHARACTER = r"[^\x00-\x20]"
# One or more spaces, tabs, line feeds, vertical tabs, form feeds or carriage returns.
WHITESPACE_PATTERN = r"\s+"
LINE_END_PATTERN = r"\r\n?|\n"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(TRIMMED_CHARACTERS))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    return F.regexp_replace(text, WHITESPACE_PATTERN, " ")


def drop_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_lines(text: Column | str) -> Column:
    """Split on CRLF, CR or LF. Blank lines are kept so that array indices match line numbers."""
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.split(normalized, "\n")


def join_lines(text: Column | str) -> Column:
    """Drop one trailing line ending and replace the remaining ones with spaces."""
    return F.regexp_replace(
        F.regexp_replace(text, rf"(?:{LINE_END_PATTERN})\z", ""), LINE_END_PATTERN, " "
    )


def split_words(line: Column | str) -> Column:
    """Split a trimmed, non-empty line into words."""
    return F.split(line, WHITESPACE_PATTERN)


def split_raw_words(text: Column | str) -> Column:
    """Split untrimmed text into words. Null or blank text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN), "")


def split_raw_tokens(text: Column | str) -> Column:
    """Split untrimmed text into raw tokens for the tokenizer.

    Whitespace before the first word yields a leading empty token. Null or empty text yields a single empty token.
    """
    has_empty_token = F.coalesce(text, F.lit("")).rlike(r"^(?:\z|\s++\S)")
    words = split_raw_words(text)
    return F.when(has_empty_token, F.array_prepend(words, "")).otherwise(words)


def last_items(items: Column | str, count: int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return F.slice(items, F.greatest(F.size(items) - count + 1, F.lit(1)), count)
