"""Column expressions for tweet text: URL removal, word rules, masking, ROT13.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python worker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of these characters that holds a letter.
WORD_RUN_PATTERN = r"[A-Za-z0-9'-]+"

# Censoring candidates: maximal runs of ASCII letters and digits.
ALNUM_RUN_PATTERN = r"[A-Za-z0-9]+"

# The narrow URL rule: after the scheme, the first character may not be a
# backslash, one of the letters t r n, a space or one of / $ . ? #; the match
# then runs until a backslash, t, r, n or space.
NARROW_URL_PATTERN = r"(?:https?|ftp)://[^\\trn /$.?#][^\\trn ]*"

# The full URL rule: the match runs to the next white space.
FULL_URL_PATTERN = r"(?:https?|ftp)://[^\s/$.?#]\S*"

URL_PATTERNS = {"narrow": NARROW_URL_PATTERN, "full": FULL_URL_PATTERN}

# ROT13 maps each ASCII letter 13 places along its alphabet, keeping case.
ROT13_FROM = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ROT13_TO = "NOPQRSTUVWXYZABCDEFGHIJKLMnopqrstuvwxyzabcdefghijklm"


def strip_urls(text: Column, mode: str = "narrow") -> Column:
    """Delete every URL match, left to right without overlap, in one pass."""
    if mode not in URL_PATTERNS:
        raise ValueError(f"unknown URL mode {mode!r}; use 'narrow' or 'full'")
    return F.regexp_replace(text, URL_PATTERNS[mode], "")


def words(text: Column) -> Column:
    """Array of the words of a text, in order, case kept; null for null text."""
    runs = F.regexp_extract_all(text, F.lit(WORD_RUN_PATTERN), 0)
    return F.filter(runs, lambda run: run.rlike("[A-Za-z]"))


def alnum_runs(text: Column) -> Column:
    """Array of the maximal ASCII letter-and-digit runs of a text, in order."""
    return F.regexp_extract_all(text, F.lit(ALNUM_RUN_PATTERN), 0)


def mask_word(word: Column) -> Column:
    """First character, one '*' per inner character, last character."""
    n = F.length(word)
    return F.concat(
        word.substr(F.lit(1), F.lit(1)),
        F.repeat(F.lit("*"), n - 2),
        word.substr(n, F.lit(1)),
    )


def rot13(text: Column) -> Column:
    """Rotate ASCII letters by 13 places; every other character stays."""
    return F.translate(text, ROT13_FROM, ROT13_TO)


def drop_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def base64_text(text: Column) -> Column:
    """Standard padded Base64 of the UTF-8 bytes, without line breaks."""
    return F.translate(F.base64(text.cast("binary")), "\r\n", "")
