"""Secrets in texts: known patterns, and a small character network for all others.

Assignments, access keys and long hexadecimal strings are found by pattern.
Every other run of 16 or more characters of the kind that keys are made of is a
candidate. A convolutional network reads its characters and those around it
and decides. The network is trained on the findings of the patterns, shown
also in other alphabets and without the words that gave them away, against
candidates that no pattern marks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starcube.llm.hashing import slices

# Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_LENGTH = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# One of these words is in every assignment; whole batches are searched for them first.
ASSIGN_WORD = "(?i)password|passwd|secret|token|api_?key"

ALPHABETS = ("0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "abcdefghijklmnopqrstuvwxyz0123456789")

BEFORE, VALUE, AFTER = 24, 48, 8
WIDTH, FILTERS, CODES = 5, 24, 256
PART_ROWS = 20_000  # findings and candidates that one task learns from at a time


def known_spans(text: str, may_assign: bool = True) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of each pattern's findings, in order."""
    spans = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= ASSIGNED_LENGTH] if may_assign else []
    spans += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, known: Sequence[tuple[int, int, int, int]]) -> Iterator[tuple[int, int]]:
    """Key-like runs that no known span touches."""
    at, reached = 0, -1
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reached = max(reached, known[at][2])
            at += 1
        if reached <= m.start():
            yield m.span()


def windows(text: str, start: int, end: int) -> list[bytes]:
    """The characters of a candidate and around it, in pieces of equal size.

    Characters of the candidate are marked by their highest bit.
    """
    out = []
    for at in range(start, end, VALUE):
        first = max(0, at - BEFORE)
        piece = bytearray(text[first:at + VALUE + AFTER].encode("ascii", "replace"))
        for i in range(max(start - first, 0), min(end - first, len(piece))):
            piece[i] |= 128
        out.append(bytes(piece).rjust(len(piece) + BEFORE - (at - first), b"\0").ljust(BEFORE + VALUE + AFTER, b"\0"))
    return out


@dataclass
class Detector:
    """A convolution over characters, the strongest answer of each filter, and a logistic unit.

    ``threshold`` is the probability from which a candidate counts.
    """

    filters: np.ndarray = field(default_factory=lambda: np.zeros((WIDTH, CODES, FILTERS), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS, np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS + 1, np.float32))
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    @staticmethod
    def at_random(seed: int = 1) -> Detector:
        """A network to start learning from."""
        draw, net = np.random.default_rng(seed), Detector()
        net.filters = draw.normal(0, 0.1, net.filters.shape).astype(np.float32)
        net.weights = draw.normal(0, 0.3, net.weights.shape).astype(np.float32)
        return net

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.weights]

    def answers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter, and where it was."""
        places = codes.shape[1] - WIDTH + 1
        response = self.bias + sum(self.filters[w][codes[:, w:w + places]] for w in range(WIDTH))
        best = response.argmax(1)
        return np.maximum(np.take_along_axis(response, best[:, None], 1)[:, 0], 0), best

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.answers(codes[i:i + 512])[0] @ self.weights[:-1] + self.weights[-1]
                               for i in range(0, len(codes), 512)] or [np.zeros(0)])

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(codes) + self.shift, -30, 30)))


def _codes(pieces: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, BEFORE + VALUE + AFTER)


def train(codes: np.ndarray, labels: np.ndarray, net: Detector, seed: int, least_steps: int = 150) -> Detector:
    """Improve the network by Adam on balanced batches that go through every row at least once."""
    draw = np.random.default_rng(seed)
    net = replace(net, filters=net.filters.copy(), bias=net.bias.copy(), weights=net.weights.copy())
    parameters = net.parameters()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    classes = [np.flatnonzero(labels == c) for c in (0, 1)]
    steps = max(least_steps, *(-(-len(c) // 64) for c in classes))
    batches = np.concatenate([np.resize(draw.permutation(c), (steps, 64)) for c in classes], axis=1)
    for step, rows in enumerate(batches, 1):
        x, y = codes[rows], labels[rows]
        hidden, best = net.answers(x)
        error = (1 / (1 + np.exp(-np.clip(hidden @ net.weights[:-1] + net.weights[-1], -30, 30))) - y) / len(rows)
        back = error[:, None] * net.weights[:-1] * (hidden > 0)
        change = np.zeros_like(net.filters)
        for w in range(WIDTH):
            np.add.at(change[w], (np.take_along_axis(x, best + w, 1), np.arange(FILTERS)), back)
        gradients = [change + 1e-4 * net.filters, back.sum(0), np.append(error @ hidden, error.sum())]
        for p, g, (m, v) in zip(parameters, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def calibrate(net: Detector, z: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> Detector:
    """Turn logits into probabilities and set the highest threshold that keeps ``recall``.

    ``counts`` says how many rows have each logit and label.
    """
    share = counts * np.where(labels == 1, 0.5 / counts[labels == 1].sum(), 0.5 / counts[labels == 0].sum())
    for _ in range(300):
        error = share * (1 / (1 + np.exp(-np.clip(net.slope * z + net.shift, -30, 30))) - labels)
        net.slope, net.shift = max(net.slope - 0.5 * float(error @ z), 0.05), net.shift - 0.5 * float(error.sum())
    order = np.argsort(z[labels == 1])
    reached = np.cumsum(counts[labels == 1][order])
    lowest = z[labels == 1][order][np.searchsorted(reached, int((1 - recall) * reached[-1]), "right")]
    net.threshold = max(0.5, float(1 / (1 + np.exp(-np.clip(net.slope * lowest + net.shift, -30, 30)))))
    return net


def labelled_findings(documents: DataFrame) -> DataFrame:
    """``window, secret, held_out``: the findings of the patterns and all other candidates.

    A quarter of the values is held out, with all their copies.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for text in part["text"].to_pylist():
                known = known_spans(text or "")
                rows += [(windows(text, s[3], s[2])[0], True, text[s[3]:s[2]]) for s in known]
                rows += [(windows(text, *c)[0], False, text[slice(*c)]) for c in candidates(text or "", known)]
            if rows:
                window, secret, value = zip(*rows)
                yield pa.record_batch({"window": pa.array(window, pa.binary()), "secret": pa.array(secret),
                                       "value": pa.array(value)})

    found = documents.select("text").mapInArrow(collect, "window binary, secret boolean, value string")
    return found.select("window", "secret", (F.pmod(F.xxhash64("value"), F.lit(4)) == 0).alias("held_out")).distinct()


def examples(findings: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, labels and whether held out, of findings and of made keys like them."""
    findings = findings.sort_by([("held_out", "ascending"), ("window", "ascending")])  # the same in every run
    picked = [findings.filter(pc.equal(findings["secret"], secret)) for secret in (False, True)]
    others, secrets = (_codes(t["window"].to_pylist()) for t in picked)
    held_out = [t["held_out"].to_numpy() for t in picked]
    draw = np.random.default_rng(2)
    shown = [others, secrets]
    for alphabet in ALPHABETS:
        # The same lengths in another alphabet, and in the place of some other candidate.
        letters = np.frombuffer(alphabet.encode(), np.uint8) | 128
        other = others[draw.integers(0, len(others), len(secrets))].copy()
        other[:, BEFORE:] = np.tile(other[:, :BEFORE] & 127, 3)[:, :VALUE + AFTER]
        lengths = np.maximum((secrets >= 128).sum(1), 16)
        inside = np.arange(VALUE) < np.minimum(lengths + draw.integers(0, 17, len(lengths)), VALUE)[:, None]
        other[np.arange(len(other)), BEFORE + inside.sum(1)] = 32
        other[:, BEFORE:BEFORE + VALUE][inside] = draw.choice(letters, int(inside.sum()))
        shown.append(other)
        held_out.append(held_out[1])
    labels = np.repeat([0, 1], [len(others), sum(map(len, shown[1:]))])
    return np.concatenate(shown), labels, np.concatenate(held_out)


def learn_detector(documents: DataFrame, rounds: int = 3, recall: float = 0.98) -> Detector:
    """Train on every finding of the patterns and every other candidate in ``documents``.

    They are dealt into parts of about ``PART_ROWS``. In each round every
    part improves the network on all its rows, and the results are averaged.
    A quarter of the values is held out to calibrate the network. Without any
    finding, or any other candidate, nothing is learned, and the detector
    accepts none.
    """
    kept = found = labelled_findings(documents).persist()
    try:
        sizes = {(r["secret"], r["held_out"]): r["count"] for r in found.groupBy("secret", "held_out").count().collect()}
        if len({secret for secret, _ in sizes}) < 2:
            return Detector()
        if len(sizes) < 4:  # too few values to hold any out
            found = found.withColumn("held_out", F.lit(False))
            sizes = {(s, False): sum(n for (t, _), n in sizes.items() if t == s) for s in (False, True)}
        parts = sum(sizes.values()) // PART_ROWS + 1
        # Each part needs rows of every kind, so those of a rare kind go to several parts.
        copies = F.lit(1)
        for (secret, held_out), n in sizes.items():
            copies = F.when((F.col("secret") == secret) & (F.col("held_out") == held_out),
                            min(parts, -(-500 * parts // n))).otherwise(copies)
        dealt = found.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).groupBy(
            F.pmod(F.xxhash64("window") + F.col("copy"), F.lit(parts)).alias("part"))
        net = Detector.at_random()
        for seed in range(rounds):
            net = _average(dealt, net, seed)
        return _calibrated(dealt, net, len(sizes) == 4, recall)
    finally:
        kept.unpersist()


def _average(dealt: GroupedData, net: Detector, seed: int) -> Detector:
    """The mean of the networks that the parts make of ``net``."""
    def improve(findings: pa.Table) -> pa.Table:
        codes, labels, held_out = examples(findings)
        better = train(codes[~held_out], labels[~held_out], net, seed)
        values = np.concatenate([p.ravel() for p in better.parameters()])
        # Whole numbers add up to the same sum in any order.
        return pa.table({"place": np.arange(len(values)), "value": np.rint(values * 2.0 ** 32).astype(np.int64)})

    means = dealt.applyInArrow(improve, "place long, value long").groupBy("place").agg(
        (F.sum("value") / F.count("value")).alias("value")).orderBy("place").toArrow()["value"].to_numpy() / 2.0 ** 32
    ends = np.cumsum([p.size for p in net.parameters()])[:-1]
    filters, bias, weights = (v.reshape(p.shape).astype(np.float32) for v, p in zip(np.split(means, ends), net.parameters()))
    return Detector(filters, bias, weights)


def _calibrated(dealt: GroupedData, net: Detector, on_held_out: bool, recall: float) -> Detector:
    """``net``, calibrated on how many rows of all parts have each logit, in steps of 1/64."""
    def judge(findings: pa.Table) -> pa.Table:
        codes, labels, held_out = examples(findings)
        test = held_out == on_held_out
        steps = np.floor(np.clip(net.logits(codes[test]), -1000, 1000) * 64).astype(np.int64)
        return pa.table({"step": steps, "label": labels[test]})

    seen = dealt.applyInArrow(judge, "step long, label long").groupBy("step", "label").count().orderBy("step", "label").toArrow()
    return calibrate(net, seen["step"].to_numpy() / 64, seen["label"].to_numpy(), seen["count"].to_numpy(), recall)


def find_secrets(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add ``secrets``: kind, start, end and score of every secret in ``text``.

    Places count characters, the end is exclusive. Spans are ordered by start,
    then kind. Findings of the patterns have score 1 and always stay; the
    detector adds spans of kind ``learned`` between them. Null and empty texts
    have no secrets; other columns stay, but for an older ``secrets``.
    """
    schema = "secrets array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    kept = documents.drop("secrets")
    shared = documents.sparkSession.sparkContext.broadcast(detector)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for part in slices(batches, "text"):
            assigned = pc.fill_null(pc.match_substring_regex(part["text"], ASSIGN_WORD), False).to_pylist()
            spans, pieces, owners = [], [], []
            for row, (text, may_assign) in enumerate(zip(part["text"].to_pylist(), assigned)):
                known = known_spans(text or "", may_assign)
                spans.append([(s, k, e, 1.0) for s, k, e, _ in known])
                for start, end in candidates(text or "", known):
                    cut = windows(text, start, end)
                    pieces += cut
                    owners += [(row, start, end)] * len(cut)
            if pieces and net.threshold <= 1:
                scores = net.probabilities(_codes(pieces))
                best: dict[tuple[int, int, int], float] = {}
                for i in np.flatnonzero(scores >= net.threshold).tolist():
                    best[owners[i]] = max(best.get(owners[i], 0), float(scores[i]))
                for (row, start, end), score in best.items():
                    spans[row].append((start, 3, end, score))
            yield part.append_column("secrets", pa.array([
                [{"kind": KINDS[k], "start": s, "end": e, "score": p} for s, k, e, p in sorted(found)]
                for found in spans], kind))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(scan, f"{fields}, {schema}")
