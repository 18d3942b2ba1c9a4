"""Test word matching against Python's `in` operator, using synthetic words and texts."""

from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from rosterlake.operators.words import MAX_PATTERN_CHARACTERS, WordMatcher
from rosterlake.sources.word_list import read_word_list, write_word_list
from tests.support import frame, physical_plan, collect_sorted_rows

BY_PATTERN = MAX_PATTERN_CHARACTERS
BY_BOTH = 100
BY_JOIN = 0


def make_matcher(spark, words, max_pattern_characters=BY_PATTERN):
    return WordMatcher(
        frame(spark, "word string", [(word,) for word in words]), max_pattern_characters
    )


@pytest.mark.parametrize("route", [BY_PATTERN, BY_BOTH, BY_JOIN])
def test_matching_is_literal_case_insensitive_and_includes_overlaps(spark, route):
    rng = Random(7)

    def generate_text(length):
        return "".join(rng.choices("aaabbAÉé.\\]^-& \n🙂", k=length))

    words = [generate_text(rng.randint(3, 5)) for _ in range(60)] + [
        "aab",
        "aaba",
        "aabab",
    ]
    texts = [generate_text(rng.randint(0, 12)) for _ in range(300)] + [
        "c" * 30_000 + "AABAB"
    ]
    expected_matches = {
        text: {w.lower() for w in words if w.lower() in text.lower()} for text in texts
    }
    texts_df = frame(spark, "text string", [(text,) for text in [*texts, None]])
    matcher = make_matcher(spark, [*words, "", None], route)

    expected_flags = [
        (None, False),
        *sorted((text, bool(expected_matches[text])) for text in texts),
    ]
    assert collect_sorted_rows(matcher.flag(texts_df, "text")) == expected_flags
    actual_matches = [
        (text, sorted(matches))
        for text, matches in collect_sorted_rows(matcher.hits(texts_df, "text"))
    ]
    assert actual_matches == sorted(
        (text, sorted(expected_matches[text]))
        for text in texts
        if expected_matches[text]
    )


def test_empty_word_list_matches_nothing(spark):
    texts_df = frame(spark, "text string", [("",), ("anything",)])
    assert (
        collect_sorted_rows(make_matcher(spark, ["", None]).matching(texts_df, "text"))
        == []
    )


@pytest.mark.parametrize("route", [BY_PATTERN, BY_JOIN])
def test_long_word_is_matched_without_truncation(spark, route):
    word = "ab" * 500
    texts_df = frame(spark, "text string", [(f"x{word}x",), (word[:-1],)])
    assert collect_sorted_rows(
        make_matcher(spark, [word], route).matching(texts_df, "text")
    ) == [(f"x{word}x",)]


def test_large_word_list_with_long_shared_prefixes_avoids_join(spark):
    rng = Random(1)
    words = [f"{rng.getrandbits(40):010x}" for _ in range(25_000)]
    words += ["q" * 1000, *("y" * length + "z" for length in range(5, 900))]
    texts = [
        f"-{words[7]}-{words[24_999]}",
        "q" * 1000,
        "q" * 999,
        words[3][:-1],
        "y" * 6 + "z",
    ]
    matches_df = make_matcher(spark, words).hits(
        frame(spark, "text string", zip(texts)), "text"
    )
    assert "Join" not in physical_plan(matches_df)
    expected = [
        (text, sorted(word for word in words if word in text)) for text in sorted(texts)
    ]
    assert [
        (text, sorted(matches)) for text, matches in collect_sorted_rows(matches_df)
    ] == [row for row in expected if row[1]]


def test_word_list_round_trip(spark, tmp_path):
    words = [("",), ('"quoted"',), ("GRAX",), ("two\nlines",), ("élb",)]
    write_word_list(frame(spark, "word string", words * 2), str(tmp_path / "words"))
    assert collect_sorted_rows(read_word_list(spark, str(tmp_path / "words"))) == words


def test_truncated_word_list_raises(spark, tmp_path):
    (tmp_path / "words.json").write_text('["GRAX", "XON')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_word_list(spark, str(tmp_path / "words.json")).collect()
