"""Encoding against the tokenizers library, and an exact round trip."""

import os
import random

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from starcube.llm.bpe import (
    SPLIT, Lexicon, Vocabulary, compile_lexicon, compile_tokenizer, decode, encode, split_words)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_lexicon_finds_its_words_only():
    rng = random.Random(4)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))): [i, i + 1][:rng.randint(1, 2)] for i in range(300)}
    compiled = compile_lexicon(words)
    assert compiled[0] < 300  # shared states
    probes = list(words) + [bytes(rng.choices(b"abcd", k=rng.randint(1, 8))) for _ in range(500)] + [b""]
    for word, ids in zip(probes, Lexicon(compiled).find(probes)):
        assert (None if ids is None else ids.tolist()) == words.get(word)
    assert Lexicon(compile_lexicon({})).find([b"a", b""]) == [None, None]


def test_words_merged_together_keep_their_own_tokens(tokenizer):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinorst", k=length)) for length in range(1, 60) for _ in range(20)]
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    library = Tokenizer.from_file(tokenizer)
    merged = vocabulary.merge([b"", *(w.encode() for w in words)])
    assert [np.frombuffer(ids, np.int32).tolist() for ids in merged] == [
        [], *(library.encode(w, add_special_tokens=False).ids for w in words)]
    assert vocabulary.merge([]) == []


def test_words_of_different_lengths_share_their_steps(tokenizer, monkeypatch):
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    words = [b"onesteranthing"[:n] * 2 for n in range(1, 15)]
    steps = []
    together = vocabulary._merge_together
    monkeypatch.setattr(vocabulary, "_merge_together", lambda data: steps.append(len(data)) or together(data))
    sizes = [len(ids) // 4 for ids in vocabulary.merge(words)]
    assert steps == [len(words)]
    assert vocabulary.merged_sizes([b"", *words, b"x" * 100]).tolist() == [0, *sizes, len(vocabulary.merge([b"x" * 100])[0]) // 4]


def test_plain_character_classes_split_alike():
    rng = random.Random(2)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    texts = ["".join(rng.choices(characters, k=50)) + "".join(rng.choices("a é1²\u0085\x1c\n'sΩ!", k=50)) for _ in range(2000)]
    for text in [characters, " ".join(characters), characters + "🙂 a𝐀", *texts]:
        assert split_words(text) == regex.findall(SPLIT, text)


def test_same_as_library(spark, tokenizer):
    rng = random.Random(9)
    alphabet = list("abcdehlorst  \n\t'.,!?0123ÉéßñÑ日本語🙂 \u0085\u001c​̀½²　\r")
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(600)]
    texts += [None, "", " ", "it's we'll I'D  they've", "a<|endoftext|>b <|endoftext|>", "<|endoftext|>" * 3,
              "x" * 50_000, "the quick brown fox " * 3000, "  \n\n  x", "end  "]
    library = Tokenizer.from_file(tokenizer)
    docs = spark.createDataFrame([(t, i, [1]) for i, t in enumerate(texts)], "text string, id int, token_ids array<int>")
    compiled = compile_tokenizer(docs, tokenizer, 100)
    got = decode(encode(docs, compiled), compiled).orderBy("id").collect()
    for row, text in zip(got, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, text
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "text string")
    compiled = compile_tokenizer(docs, tokenizer)
    assert decode(encode(docs, compiled), compiled).count() == 0
