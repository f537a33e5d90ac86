"""Column expressions shared by the operators.  Everything here is a built-in
Spark expression, so it stays inside whole-stage code generation."""

from lodestar.functions.draws import keyed_uniform, at_least_one_success
from lodestar.functions.parsing import is_decimal_long, split_keep_inner
from lodestar.functions.text import DEFAULT_STOP_WORDS, WORD_PATTERN, words_of

__all__ = [
    "DEFAULT_STOP_WORDS",
    "WORD_PATTERN",
    "at_least_one_success",
    "is_decimal_long",
    "keyed_uniform",
    "split_keep_inner",
    "words_of",
]
