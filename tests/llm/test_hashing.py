"""Substring hashes, also over sequences that a power of two as modulus can't tell apart."""

import numpy as np

from starcube.llm.hashing import Prefixes
from starcube.llm.lines import remove_repeated_lines


def regular(length: int) -> np.ndarray:
    """Whether each number has an odd count of one bits: sums of powers cancel over this pattern."""
    return np.array([bin(i).count("1") % 2 for i in range(length)])


def test_regular_sequences_differ():
    pattern = regular(4096)
    for values in (np.array([97, 98], np.uint8), np.array([5 << 40, 7 << 50], np.uint64)):
        both = np.concatenate([values[pattern], values[1 - pattern]])
        ends = np.array([0, 4096, 8192])
        one, other = Prefixes(both).part(ends[:-1], ends[1:])
        assert one != other


def test_parts_and_deletions_do_not_depend_on_the_place():
    data = np.frombuffer(b"xxabcdefgabcdefg--abXcdefg", np.uint8)
    hashes = Prefixes(data)
    at = np.array([2, 9])
    assert len(set(hashes.part(at, at + 7).tolist())) == 1
    cut = hashes.without(np.array([18]), np.array([20]), np.array([21]), np.array([26]))
    assert cut[0] == hashes.part(at, at + 7)[0] == Prefixes(data[2:9]).part(np.array([0]), np.array([7]))[0]


def test_line_with_other_words_everywhere_stays(spark):
    words = np.array(["left", "right"])
    lines = [" ".join(words[p]) for p in (regular(1024), 1 - regular(1024))]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["text"] for r in remove_repeated_lines(rows).collect()} == set(lines)
