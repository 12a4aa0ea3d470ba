"""Counts after edits equal those of encoding the edited text anew."""

import os
import random

from tokenizers import Tokenizer

from starcube.llm.bpe import compile_tokenizer
from starcube.llm.token_counts import apply_edits, count_edited, count_tokens


def test_same_as_encoding_anew(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(6)
    parts = [" word", "the", "'", "'s", "re", "  ", "\n", "12", "é", "!?", " a", "x", "s", "🙂"]
    make = lambda n: "".join(rng.choices(parts, k=n))
    rows, expected = [], []
    for i in range(300):
        text = make(rng.choice([0, 1, 5, 60, 2000]))
        cuts = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(0, 4)) // 2 * 2))
        edits = [(a, b, make(rng.choice([0, 1, 3, 40])) or None) for a, b in zip(cuts[::2], cuts[1::2])]
        after = text
        for a, b, new in reversed(edits):
            after = after[:a] + (new or "") + after[b:]
        rows.append((i, text, edits or None))
        expected.append((text, after))
    rows += [(300, None, None), (301, None, [(0, 0, "new text")]), (302, "b" * 5000, [(5, 6, " " * 3000)]),
             (303, "one two", [None, (None, 2, "lost"), (3, None, " A"), (3, 3, " B"), (3, 4, "_")])]
    expected += [("", None), ("", "new text"), ("b" * 5000, "bbbbb" + " " * 3000 + "b" * 4994),
                 ("one two", "one A B_two")]
    docs = spark.createDataFrame(rows, "id int, text string, edits array<struct<start:int,end:int,new:string>>")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    size = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    compiled = compile_tokenizer(docs, path, 50)
    counted = count_tokens(docs, compiled)
    edited = apply_edits(counted, compiled)
    assert [r.n_tokens for r in counted.orderBy("id").collect()] == [size(t) for t, _ in expected]
    for row, (_, after) in zip(edited.orderBy("id").collect(), expected, strict=True):
        assert row.text == after and row.n_tokens == size(after) == sum(row.words.tokens)
        assert sum(row.words.chars) == len(after or "")
    both = {r.id: (r.n_tokens_before, r.n_tokens, r.n_reencoded) for r in count_edited(docs, compiled).collect()}
    before = {r.id: r.n_tokens for r in counted.collect()}
    assert both == {r.id: (before[r.id], r.n_tokens, r.n_reencoded) for r in edited.collect()}
    assert apply_edits(counted.limit(0), compiled).count() == 0
