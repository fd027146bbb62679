"""Token ids from the cache of words equal those of the tokenizer itself."""

import os
import random

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from mediaspend.llm.packing import TokenCache

# Letters and signs that change under normalisation, join others or divide words.
SYMBOLS = "aAbsStTİıßẞKÅéÉǅªµΣσς',.!?-\"’ \n\t̸́̇<>=1२²你ʰɐÿŸſ"


def test_cached_ids_equal_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer, cache = Tokenizer.from_str(content), TokenCache(content, most=3000)
    assert "ß" in cache.letters and "1" not in cache.letters
    rng = random.Random(5)
    texts = ["", "Einkäufe, überall: ÉTÉ!", "it's they'll"]
    texts += ["".join(rng.choices(SYMBOLS, k=rng.randint(1, 25))) for _ in range(5000)]
    for text, ids in zip(texts, cache.ids(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_letters_that_a_tokenizer_keeps_apart_take_the_general_way():
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Whitespace(), pre_tokenizers.Split("b", "isolated")])
    cache = TokenCache(tokenizer.to_str())
    assert not cache.letters
    assert [np.frombuffer(ids, "<u4").tolist() for ids in cache.ids(["ab ba", ""])] == [[0, 1, 1, 0], []]
