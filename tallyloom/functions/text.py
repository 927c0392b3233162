"""Word tokenization and character filtering."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Unicode letters, numbers and the underscore. The JVM's \w matches only ASCII by default, and
# in Unicode mode it also matches combining marks.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def words(line: Column) -> Column:
    """Tokenize a line into lowercase words, preserving order."""
    return regexp_extract_all(lower(line), lit(WORD_PATTERN), 0)


def explode_words(line: str) -> Column:
    """Explode the named column into one row per word, aliased as `word`."""
    return explode(words(col(line))).alias("word")


def ascii_only(text: Column) -> Column:
    """Remove non-ASCII characters and invalid UTF-8 bytes from `text`."""
    return regexp_replace(text, r"[^\x00-\x7F]+", "")
