import os

import pytest

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")


@pytest.fixture(params=TOKENIZERS)
def tokenizer(request):
    """The path of each tokenizer file in turn."""
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="session")
def odd_texts():
    """Texts with unusual white space, signs, lengths and names of special tokens; made up for the tests."""
    return [None, "", " ", "\n\n", "Plain words here.", "two  spaces\tand\r\nbreaks ", " \n lead", "it's we'll 'S",
            "a\x1cb \x1d c", "non breaking    wide", "é É ́x", "<|endoftext|> x<|endoftext|>",
            "ÀÉÎ ß ΑΣ σ", "漢字かな 123 4567", "x" * 5000, "word " * 6000, "🙂🙂 ok", "tail ", "\x1f"]
