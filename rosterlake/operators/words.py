"""Case-insensitive literal substring matching against a word list."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import prevent_pushdown
from rosterlake.operators.joins import salted_join
from rosterlake.sources.scratch import with_row_ids

MAX_PATTERN_CHARACTERS = 1_000_000
# Deeper nesting would overflow the stack of Java's regex compiler.
_MAX_BRANCH_DEPTH = 50


class WordMatcher:
    """Match text against the non-empty values of the `word` column. An empty list matches nothing.

    Words are compiled into a regex to avoid a shuffle. The regex is sent to every task, so it is
    limited to `max_pattern_characters`, shortest words first. The remaining words stay distributed
    and are joined against substrings of the text. Streams are matched per micro-batch.
    """

    def __init__(
        self, words: DataFrame, max_pattern_characters: int = MAX_PATTERN_CHARACTERS
    ):
        self.words = (
            words.filter("word != ''").select(F.lower("word").alias("word")).distinct()
        )
        word_length = F.length("word")
        length_counts = sorted(self.words.groupBy(word_length).count().collect())
        cumulative_chars = list(
            accumulate(length * count for length, count in length_counts)
        )
        cutoff_index = bisect_right(cumulative_chars, max_pattern_characters)
        max_word_length = length_counts[cutoff_index - 1][0] if cutoff_index else 0
        regex_words = [
            word
            for (word,) in self.words.filter(word_length <= max_word_length).collect()
        ]
        self._patterns = [
            _build_pattern(group) for group in _split_prefix_free_groups(regex_words)
        ]
        self._joined_words = self.words.filter(word_length > max_word_length)
        self._joined_lengths = [length for length, _ in length_counts[cutoff_index:]]

    def flag(self, df: DataFrame, text_col: str, output_col: str = "flag") -> DataFrame:
        """Add a boolean `output_col` indicating whether `text_col` contains a listed word."""
        # The first pattern is enough: every word in a later group has a prefix in the first group.
        has_match = (
            F.lower(text_col).rlike(self._patterns[0])
            if self._patterns
            else F.lit(False)
        )
        df, join_matches = self._with_joined_hits(df, text_col)
        has_match = has_match.eqNullSafe(True) | (F.size(join_matches) > 0)
        return df.withColumn(output_col, prevent_pushdown(has_match)).drop("_joined")

    def matching(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return the rows where `text_col` contains a listed word."""
        return self.flag(df, text_col, "_found").filter("_found").drop("_found")

    def hits(self, df: DataFrame, text_col: str, output_col: str = "hits") -> DataFrame:
        """Return the matching rows with an array of their distinct matched words in `output_col`."""
        # Use a zero-width lookahead to capture overlapping matches.
        regex_matches = [
            F.regexp_extract_all(F.lower(text_col), F.lit(f"(?=({pattern}))"), 1)
            for pattern in self._patterns
        ]
        df, join_matches = self._with_joined_hits(self.matching(df, text_col), text_col)
        matched_words = F.array_distinct(F.concat(join_matches, *regex_matches))
        return df.withColumn(output_col, prevent_pushdown(matched_words)).drop(
            "_joined"
        )

    def _with_joined_hits(
        self, df: DataFrame, text_col: str
    ) -> tuple[DataFrame, Column]:
        """Join against the words not in a regex; return the rows and an array column of matches."""
        empty_array = F.array().cast("array<string>")
        if not self._joined_lengths:
            return df, empty_array
        indexed_df = with_row_ids(df)
        # Scan once per word length; `substring` would rescan the text for every position.
        ngram_pattern = F.format_string(r"(?s)(?!\p{Cs})(?=(.{%d}))", "length")
        ngrams = F.array_distinct(F.regexp_extract_all("lowered", ngram_pattern, 1))
        ngrams_df = (
            indexed_df.select("row_id", F.lower(text_col).alias("lowered"))
            .withColumn("length", F.explode(F.lit(self._joined_lengths)))
            .filter(F.col("length") <= F.length("lowered"))
            .select("row_id", F.explode(ngrams).alias("word"))
        )
        matches_df = (
            salted_join(ngrams_df, self._joined_words, ["word"], "inner")
            .groupBy("row_id")
            .agg(F.collect_set("word").alias("_joined"))
        )
        return indexed_df.join(matches_df, "row_id", "left").drop("row_id"), F.coalesce(
            "_joined", empty_array
        )


def _split_prefix_free_groups(words: Sequence[str]) -> list[list[str]]:
    """Group words by their number of listed prefixes, since a regex matches one word per position."""
    groups, prefixes = defaultdict(list), []
    for word in sorted(words):
        while prefixes and not word.startswith(prefixes[-1]):
            prefixes.pop()
        groups[len(prefixes)].append(word)
        prefixes.append(word)
    return list(groups.values())


def _build_pattern(words: Sequence[str]) -> str:
    """Build a Java regex from sorted, prefix-free words.

    A plain alternation would try every word at every position. This pattern first rejects
    positions where the shortest word cannot fit, then follows a trie one character at a time.
    """
    alphabet = _escape_regex("".join(sorted(set("".join(words)))))
    return f"(?=[{alphabet}]{{{min(map(len, words))}}}){_build_trie_pattern(words)}"


def _build_trie_pattern(words: Sequence[str], depth: int = 0) -> str:
    prefix = commonprefix(words)
    if len(words) == 1:
        return _escape_regex(prefix)
    suffixes = [word[len(prefix) :] for word in words]
    groups = groupby(
        suffixes, key=lambda suffix: suffix[0] if depth < _MAX_BRANCH_DEPTH else suffix
    )
    alternation = "|".join(
        _build_trie_pattern(list(group), depth + 1) for _, group in groups
    )
    return f"{_escape_regex(prefix)}(?:{alternation})"


def _escape_regex(text: str) -> str:
    return "".join(
        c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text
    )
