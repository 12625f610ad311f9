"""Spark SQL expressions for word tokenization and n-gram hashing, used by JVM-only scans.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_TRANSLATE_FROM = string.ascii_uppercase + _SEPARATORS
_TRANSLATE_TO = string.ascii_lowercase + " " * len(_SEPARATORS)


def words_column() -> Column:
    """Tokenize the ``text`` column into a ``words`` array.

    Translating and then splitting on a single character is several times faster than a regex.
    """
    normalized = F.translate("text", _TRANSLATE_FROM, _TRANSLATE_TO)
    return F.array_remove(F.split(normalized, " "), "").alias("words")


def tokenize_text(text: str) -> list[str]:
    """Tokenize a Python string, such as a job parameter, the same way as :func:`words_column`."""
    normalized = text.translate(str.maketrans(_TRANSLATE_FROM, _TRANSLATE_TO))
    return [word for word in normalized.split(" ") if word]


def ngram_hash_expr(position: str, length: int) -> str:
    """Return SQL that hashes ``length`` elements of ``words``, starting at 0-based ``position``."""
    return f"xxhash64({', '.join(f'words[{position} + {offset}]' for offset in range(length))})"


def ngram_starts_expr(array: str, length: int) -> str:
    """Return SQL for the n-gram start positions in ``array``; null if shorter than ``length``."""
    return f"if(size({array}) >= {length}, sequence(0, size({array}) - {length}), NULL)"
