"""Byte-level BPE encoding and decoding with a compiled word lexicon.

The most frequent words of a corpus are encoded once and compiled into a
minimal acyclic automaton: words share their prefixes and suffixes, and the
path of a word numbers it, which finds its token ids. Executors memory-map the
automaton; words it lacks are merged exactly by the tokenizer's rules.
"""

from __future__ import annotations

import heapq
import io
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from starcube.llm.hashing import slices
from starcube.session import new_run_dir

# The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEXICON_WORDS = 50_000
# Longer words are rare and have many merges; a queue finds these one by one.
_MERGED_TOGETHER = 40
_TOGETHER = 4096  # words, few enough to stay in the processor's cache
_REMEMBERED = 150_000
_REMEMBERED_SIZES = 300_000  # takes about as much memory as that many words with their ids
_NO_MERGE = np.int32(2**31 - 1)


def _plain_split(letters: str, numbers: str, spaces: str) -> re.Pattern:
    """The same split with plain character classes, which find it faster."""
    return re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
                      rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


@lru_cache(maxsize=1)
def _find_two_byte_words() -> Callable[[str], list[str]]:
    """The split for text of characters below U+10000."""
    plane = "".join(map(chr, range(0x10000)))
    return _plain_split(*("".join(f"\\u{m.start():04x}-\\u{m.end() - 1:04x}" for m in regex.finditer(kind, plane))
                          for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))).findall


_find_words, _find_ascii_words = regex.compile(SPLIT).findall, _plain_split("A-Za-z", "0-9", r"\t-\r ").findall


def split_words(text: str) -> list[str]:
    """The pieces of a text that are merged on their own."""
    if text.isascii():
        return _find_ascii_words(text)
    if len(text.encode("utf-16-le")) == 2 * len(text):
        return _find_two_byte_words()(text)
    return _find_words(text)


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens and merge rules of a byte-level BPE tokenizer file."""

    def __init__(self, content: str):
        file = json.loads(content)
        of_byte = _byte_characters()
        ids = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.tokens[i] = bytes(of_byte[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.of_byte = [ids[c] for c in sorted(of_byte, key=of_byte.get)]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b])
                       for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ")
                                                     for m in file["model"]["merges"])}
        # One id more than the vocabulary has fills up short words; it merges with nothing.
        self.base = len(self.tokens) + 1
        rules = np.array([(a * self.base + b, rank, new) for (a, b), (rank, new) in self.merges.items()],
                         np.int64).reshape(-1, 3)
        rules = rules[np.argsort(rules[:, 0])]
        self.pairs, self.pair_ranks = np.append(rules[:, 0], -1), np.append(rules[:, 1], _NO_MERGE).astype(np.int32)
        self.merged = np.zeros(len(file["model"]["merges"]), np.int32)
        self.merged[rules[:, 1]] = rules[:, 2]
        self.byte_ids = np.array([*self.of_byte, len(self.tokens)], np.int32)
        self.byte_ranks = self._ranks(self.byte_ids[:, None], self.byte_ids)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as 32-bit integers: always the merge of lowest rank, leftmost first."""
        out = [b""] * len(words)
        for place, ids, size in self._merged(words):
            data, width = ids.tobytes(), 4 * ids.shape[1]
            for row, (i, n) in enumerate(zip(place.tolist(), size.tolist())):
                out[i] = data[row * width:row * width + 4 * n]
        return out

    def merged_sizes(self, words: list[bytes]) -> np.ndarray:
        """Number of token ids of each word."""
        out = np.zeros(len(words), np.int64)
        for place, _, size in self._merged(words):
            out[place] = size
        return out

    def _merged(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of words, their token ids as rows of one width, and how many of these count.

        Words of similar length take their merges together, one each in a step.
        """
        size = np.array([len(w) for w in words], np.int64)
        order = np.argsort(size, kind="stable")
        short, long = np.searchsorted(size[order], [1, _MERGED_TOGETHER + 1])
        for i in order[long:]:
            ids = np.array([self._merge_long([self.of_byte[b] for b in words[i]])], np.int32)
            yield np.array([i]), ids, np.array([ids.shape[1]])
        for at in range(short, long, _TOGETHER):
            part = order[at:min(at + _TOGETHER, long)]
            data = np.full((len(part), size[part[-1]]), 256, np.int16)
            data[np.arange(data.shape[1]) < size[part, None]] = np.frombuffer(
                b"".join([words[i] for i in part]), np.uint8)
            for row, ids, merges in self._merge_together(data):
                yield part[row], ids, size[part[row]] - merges

    def _merge_together(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Rows of words that are done, their token ids and the merges each took."""
        ids, ranks = self.byte_ids[data], self.byte_ranks[data[:, :-1], data[:, 1:]]
        word = np.arange(len(data))
        for merges in range(data.shape[1]):
            width = ids.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(word), np.int64)
            best = ranks[np.arange(len(word)), at] if width > 1 else np.full(len(word), _NO_MERGE)
            done = best == _NO_MERGE
            if done.any():
                yield word[done], ids[done], merges
                ids, ranks, word, at, best = (x[~done] for x in (ids, ranks, word, at, best))
            if not len(word):
                return
            row = np.arange(len(word))
            ids[row, at] = self.merged[best]
            kept = np.ones(ids.shape, bool)
            kept[row, at + 1] = False
            ids = ids[kept].reshape(len(word), width - 1)
            ranks = ranks[kept[:, 1:]].reshape(len(word), width - 2)
            for left, there in ((at, at < width - 2), (at - 1, at > 0)):
                r, i = row[there], left[there]
                ranks[r, i] = self._ranks(ids[r, i], ids[r, i + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens."""
        key = left.astype(np.int64) * self.base + right
        place = np.searchsorted(self.pairs[:-1], key)
        return np.where(self.pairs[place] == key, self.pair_ranks[place], _NO_MERGE)

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*self.merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            _, new, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = new, None
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if (pair := (new, ids[after[i]])) in self.merges:
                    heapq.heappush(heap, (*self.merges[pair], i, *pair))
            if (h := before[i]) >= 0 and (pair := (ids[h], new)) in self.merges:
                heapq.heappush(heap, (*self.merges[pair], h, *pair))
        return [i for i in ids if i is not None]


def compile_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """Minimal acyclic automaton of the words, with their token ids, as one array."""
    states: dict[tuple, int] = {}
    path: list[tuple[dict[int, int], list[bool]]] = [({}, [False])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth:
            edges, final = path.pop()
            state = states.setdefault((final[0], *edges.items()), len(states))
            if path:
                path[-1][0][last[len(path) - 1]] = state

    ordered = sorted(words)
    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared + 1)
        path += [({}, [False]) for _ in word[shared:]]
        path[-1][1][0] = True
        last = word
    close(0)
    below = np.zeros(len(states), np.int64)
    edges = []
    for (final, *out), state in states.items():
        below[state] = final
        for byte, target in out:
            edges.append((state * 256 + byte, target, below[state]))
            below[state] += below[target]
    edges = np.array(edges, np.int64).reshape(-1, 3)
    ends = np.cumsum([len(words[w]) for w in ordered], dtype=np.int64)
    parts = [[final for final, *_ in states], *edges.T, [0, *ends], [i for w in ordered for i in words[w]]]
    return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64)


class Lexicon:
    """Lookup of many words at once in a compiled lexicon."""

    def __init__(self, compiled: np.ndarray):
        ends = len(compiled[:6]) + np.cumsum(compiled[:6])
        self.final, self.keys, self.targets, self.skips, self.ends, self.ids = (
            compiled[end - size:end] for end, size in zip(ends, compiled[:6]))

    def find(self, words: list[bytes]) -> list[np.ndarray | None]:
        """Token ids of each word, or None where the lexicon lacks it."""
        return [None if n < 0 else self.ids[self.ends[n]:self.ends[n + 1]] for n in self._numbers(words)]

    def sizes(self, words: list[bytes]) -> np.ndarray:
        """Number of token ids of each word, or -1 where the lexicon lacks it."""
        number = self._numbers(words)
        return np.where(number < 0, -1, self.ends[number + 1] - self.ends[number])

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the lexicon, or -1."""
        size = np.array([len(w) for w in words])
        begin = np.cumsum(size) - size
        data = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), len(self.final) - 1)
        number = np.zeros(len(words), np.int64)
        active, step = np.flatnonzero(size > 0), 0
        while len(active) and len(self.keys):
            key = state[active] * 256 + data[begin[active] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            state[active[~known]] = -1
            active, edge = active[known], edge[known]
            state[active] = self.targets[edge]
            number[active] += self.skips[edge]
            step += 1
            active = active[size[active] > step]
        return np.where((state >= 0) & (self.final[state] == 1), number, -1)


class Encoder:
    """Token ids of words and texts; remembers a bounded number of words."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.marks = regex.compile("|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
                                   or r"(?!)").search
        self.known: dict[str, bytes] = {}
        self.sizes: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Encode words that are not remembered yet."""
        new = list(set(words).difference(self.known))
        raw = [w.encode() for w in new]
        lacking = []
        for word, data, ids in zip(new, raw, self.lexicon.find(raw) if raw else ()):
            if ids is None:
                lacking.append((word, data))
            else:
                self.known[word] = ids.astype(np.int32).tobytes()
        self.known.update(zip([w for w, _ in lacking], self.vocabulary.merge([data for _, data in lacking])))

    def counts(self, words: set[str]) -> dict[str, int]:
        """Number of tokens of each word, among other words remembered from before."""
        if len(self.sizes) > _REMEMBERED_SIZES:
            self.sizes.clear()
        new = list(words.difference(self.sizes))
        if new:
            raw = [w.encode() for w in new]
            size = self.lexicon.sizes(raw)
            lacking = np.flatnonzero(size < 0)
            size[lacking] = self.vocabulary.merged_sizes([raw[i] for i in lacking])
            self.sizes.update(zip(new, size.tolist()))
        return self.sizes

    def words(self, text: str) -> list[str]:
        """The text in words; a special token's string stays whole."""
        if not self.marks(text):
            return split_words(text)
        out = []
        while found := self.marks(text):
            out += [*split_words(text[:found.start()]), found[0]]
            text = text[found.end():]
        return out + split_words(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as 32-bit integers."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for word, i in self.vocabulary.special.items():
            self.known[word] = np.int32(i).tobytes()
        words = [self.words(t) for t in texts]
        self.learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, ws)) for ws in words]


def compile_tokenizer(documents: DataFrame, tokenizer: str, size: int = LEXICON_WORDS) -> str:
    """Compile the tokenizer with the ``size`` most frequent words of all texts.

    Words are counted over the whole table. The compiled files go to the
    shared folder and from there to every executor, also to later ones.
    Returns their name for ``encode`` and ``decode``.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    vocabulary = Vocabulary(content)
    counted = (documents.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").count()
               .orderBy(F.desc("count"), "word").limit(size))
    words = [w.encode() for w in {
        w for row in counted.collect() for form in (row.word, " " + row.word) for w in split_words(form)}]
    lexicon = compile_lexicon({w: np.frombuffer(ids, np.int32).tolist() for w, ids in zip(words, vocabulary.merge(words))})
    out = io.BytesIO()
    np.save(out, lexicon)
    name = uuid.uuid4().hex
    _ship(spark, f"{name}.npy", out.getvalue())
    _ship(spark, f"{name}.json", content.encode())
    return name


def _ship(spark: SparkSession, name: str, content: bytes) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_run_dir(spark, 'tokenizer')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(content)
    out.close()
    spark.sparkContext.addFile(path.toString())


@lru_cache(maxsize=1)
def encoder(name: str) -> Encoder:
    """The compiled tokenizer in this worker process."""
    with open(SparkFiles.get(f"{name}.json"), encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    return Encoder(vocabulary, Lexicon(np.load(SparkFiles.get(f"{name}.npy"), mmap_mode="r")))


def encode(documents: DataFrame, compiled: str) -> DataFrame:
    """Add ``token_ids``: the token ids of each whole ``text``.

    Equals the tokenizer's own encoding without added template tokens; the
    string of a special token in a text becomes that token. Null texts read
    as empty and have no tokens. Other columns pass through; an input column
    ``token_ids`` is replaced.
    """
    documents = documents.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(compiled).encode
        for part in slices(batches, "text"):
            ids = encode_texts([t or "" for t in part["text"].to_pylist()])
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            yield part.append_column("token_ids", pa.ListArray.from_arrays(
                ends, pa.array(np.frombuffer(b"".join(ids), np.int32))))

    return documents.mapInArrow(run, StructType([*documents.schema, *StructType().add(
        "token_ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, compiled: str) -> DataFrame:
    """Add ``decoded``: the text of ``token_ids``, special tokens included.

    Bytes that form no character become U+FFFD; null ids give null. Other
    columns pass through; an input column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = encoder(compiled).vocabulary.tokens.__getitem__
        for batch in batches:
            texts = [None if ids is None else b"".join(map(token, ids.to_numpy().tolist())).decode(errors="replace")
                     for ids in (x.values for x in batch["token_ids"])]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, StructType([*encoded.schema, *StructType().add("decoded", "string")]))
