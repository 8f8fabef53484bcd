"""Token ids when the encoder has to forget words."""

from __future__ import annotations

import numpy as np
import pytest

from cartwise.llm.tokens import TextEncoder, tokenizer_path


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_forgotten_words_keep_their_ids(name):
    encoder = TextEncoder(tokenizer_path(name), keep=20)
    for start in range(0, 300, 10):
        text = " ".join(f"wordé{n % 70}\nLine{n}, plain{chr(97 + n % 26)}" for n in range(start, start + 30))
        plain = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain
    encoder.encode("one two")
    assert len(encoder.words) <= 20
