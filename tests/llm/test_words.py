"""Words are runs of letters, also beside signs that stand for numbers."""

from __future__ import annotations

import re
import sys

from cartwise.llm.language import words_of


def test_number_signs_part_words():
    assert words_of("a½b ②zwei drei3vier_fünf") == ["a", "b", "zwei", "drei", "vier", "fünf"]
    assert words_of("½ ② 12 _") == []


def test_every_character_is_told_apart():
    for sign in map(chr, range(sys.maxunicode + 1)):
        letter = bool(re.match(r"[^\W\d_]", sign)) and (sign.isalpha() or not sign.isnumeric())
        assert words_of(f"x{sign}y") == ([f"x{sign}y"] if letter else ["x", "y"])
