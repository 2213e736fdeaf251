"""Search for passwords, keys and tokens in texts.

Fixed patterns find the well-known forms. A small character network judges every other long
token together with the characters around it. It learns from tokens that the patterns have
labelled, half of the time in other surroundings, so that it also knows a key where no pattern
applies. A table with few such tokens is helped out by a fixed series of invented ones.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.words import blocks

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "learned")

BEFORE, VALUE, AFTER = 24, 32, 8
WIDTH = BEFORE + VALUE + AFTER
STEP = 8
LEARNED_CHARS = 512
CODES, TAPS, FILTERS = 97, 5, 16
SAMPLE_FINDINGS = 3_000
FEW_FINDINGS = 400
RECALL = 0.95


WORDS = """
about access account address after archive article background between binary board browser build business category
center change children class client collection column comment common community company computer config connection
content country current customer database default description design details development directory document download
education english environment error example exchange experience express feature filter first following foreign format
function gallery government group health history holiday image important include information instance international
journal kitchen knowledge language level library little location management market material member method million
module mountain national network newsletter number object office option package parameter people picture platform
position possible private problem process product profile program project public quality question record reference
register report request research resource response result school science search section security server settings
shipping should simple small source special standard statement storage street string structure student support system
table technology template through together tracking traffic translation travel understand university update upload
user value version video weather website welcome without world write
""".split()


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def rule_spans(text: str) -> list[Span]:
    """What the fixed patterns find, in order. Matches of one pattern never overlap."""
    found = []
    low = text.lower()
    if any(name in low for name in ASSIGN_NAMES):
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _encoded(text: str, start: int, end: int) -> bytes:
    """The characters before a token, those after it and the token, one byte each."""
    around = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[end:end + AFTER].ljust(AFTER, "\0")
    return (around + text[start:end]).encode("latin-1", "replace")


def _windows(encoded: bytes) -> Iterator[bytes]:
    """The token's overlapping windows of 32 characters, each between the token's surroundings."""
    before, after, token = encoded[:BEFORE], encoded[BEFORE:BEFORE + AFTER], encoded[BEFORE + AFTER:]
    last = max(0, len(token) - VALUE)
    for at in (*range(0, last, STEP), last):
        yield before + token[at:at + VALUE].ljust(VALUE, b"\0") + after


def _codes(windows: list[bytes]) -> np.ndarray:
    """Codes 1 to 95 for printable ASCII, 96 for all else and 0 for nothing there."""
    raw = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH)
    return np.where(raw == 0, 0, np.where((raw >= 32) & (raw < 127), raw - 31, 96)).astype(np.uint8)


@dataclass
class Detector:
    """One convolution over characters, pooled inside and before the token, and a logistic unit.

    Thresholds are for tokens of hexadecimal digits alone and for all others. precision is the
    share of secrets among the held-out tokens that reach them.
    """

    taps: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    thresholds: tuple[float, float] = (2.0, 2.0)
    precision: float = 0.0

    def features(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pooled features, the convolution's output, and where each filter peaks before the token."""
        places = WIDTH - TAPS + 1
        out = self.bias + sum(self.taps[k][codes[:, k:k + places]] for k in range(TAPS))
        out = np.maximum(out, 0)
        peak = out[:, :BEFORE].argmax(axis=1)
        most = np.take_along_axis(out, peak[:, None], axis=1)[:, 0]
        return np.concatenate([out[:, BEFORE:BEFORE + VALUE].mean(axis=1), most], axis=1), out, peak

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return self.features(codes)[0] @ self.weights + self.offset

    def all_logits(self, codes: np.ndarray) -> np.ndarray:
        """The logits of any number of windows, computed in blocks."""
        return np.concatenate([np.zeros(0), *(self.logits(codes[i:i + 2048]) for i in range(0, len(codes), 2048))])

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probabilities that the tokens are secrets."""
        return 1 / (1 + np.exp(-(self.scale * self.all_logits(codes) + self.shift)))

    def step(self, codes: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the logistic loss."""
        pooled, out, peak = self.features(codes)
        error = (1 / (1 + np.exp(-(pooled @ self.weights + self.offset))) - labels) / len(labels)
        back = error[:, None] * self.weights
        grad = np.zeros_like(out)
        grad[:, BEFORE:BEFORE + VALUE] = back[:, None, :FILTERS] / VALUE
        np.put_along_axis(grad, peak[:, None], back[:, None, FILTERS:], axis=1)
        grad *= out > 0
        self.weights -= rate * (error @ pooled)
        self.offset -= rate * error.sum()
        self.bias -= rate * grad.sum(axis=(0, 1))
        present = np.eye(CODES, dtype=np.float32)[codes]
        for k in range(TAPS):
            seen = present[:, k:k + out.shape[1]].reshape(-1, CODES)
            self.taps[k] -= rate * (seen.T @ grad.reshape(-1, FILTERS))


def judged(tokens: Iterable[bytes], detector: Detector) -> tuple[np.ndarray, np.ndarray]:
    """For each encoded token, its most suspicious window's chance and whether it is all hexadecimal."""
    windows = ((i, w) for i, token in enumerate(tokens) for w in _windows(token))
    most: list[float] = []
    plain: list[bool] = []
    while part := list(islice(windows, 2048)):
        codes = _codes([w for _, w in part])
        for (i, _), chance, digits in zip(part, detector.chances(codes).tolist(), _hexadecimal(codes).tolist(), strict=True):
            if i == len(most):
                most.append(chance)
                plain.append(digits)
            else:
                most[i], plain[i] = max(most[i], chance), plain[i] and digits
    return np.array(most, float), np.array(plain, bool)


def _hexadecimal(codes: np.ndarray) -> np.ndarray:
    value = codes[:, BEFORE:BEFORE + VALUE] + 31
    return (((value >= 48) & (value <= 57)) | ((value >= 97) & (value <= 102)) | (value == 31)).all(axis=1)


def train_detector(encoded: list[bytes], labels: list[bool], recall: float = RECALL, rounds: int = 12) -> Detector:
    """Fits the network on three quarters of the labelled tokens and its thresholds on the rest.

    A token counts as its most suspicious window, in training as in use. The rest, each in the
    surroundings of another token, calibrates the probabilities. Each threshold is the highest that still finds
    `recall` of the secrets, and the precision at the thresholds is measured there too. Without tokens of both labels there is
    nothing to learn and the detector finds nothing.
    """
    rng = np.random.default_rng(11)
    detector = Detector(rng.normal(0, 0.1, (TAPS, CODES, FILTERS)).astype(np.float32), np.full(FILTERS, 0.1, np.float32),
                        rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32), 0.0)
    truth = np.array(labels, np.float32)
    if truth.all() or not truth.any():
        return detector
    windows = [list(_windows(token)) for token in encoded]
    starts = np.cumsum([0, *map(len, windows)])
    codes = _codes([w for own in windows for w in own])
    owner = np.repeat(np.arange(len(encoded)), np.diff(starts))
    plain_places = starts[:-1][truth == 0]

    def put(windows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Codes of the windows, each in the surroundings of the window in `places`."""
        out = codes[places]
        out[:, BEFORE:BEFORE + VALUE] = codes[windows, BEFORE:BEFORE + VALUE]
        return out

    order = rng.permutation(len(encoded))
    held, used = order[:len(order) // 4], order[len(order) // 4:]
    for turn in range(rounds):
        top = np.lexsort((detector.all_logits(codes), owner))[starts[1:] - 1]
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            # half of them go where a token stands that is no secret
            places = np.where(rng.random(len(part)) < 0.5, rng.choice(plain_places, len(part)), top[part])
            detector.step(put(top[part], places), truth[part], 1.0 / (1 + turn / 5))
    sizes = np.diff(starts)[held]
    first = np.cumsum(sizes) - sizes
    tested = put(np.arange(sizes.sum()) + np.repeat(starts[held] - first, sizes), np.repeat(rng.choice(plain_places, len(held)), sizes))
    logits, known = np.maximum.reduceat(detector.all_logits(tested), first), truth[held]
    for _ in range(500):
        error = 1 / (1 + np.exp(-(detector.scale * logits + detector.shift))) - known
        detector.scale -= 0.05 * float((error * logits).mean())
        detector.shift -= 0.05 * float(error.mean())
    chances = np.maximum.reduceat(detector.chances(tested), first)
    plain = np.logical_and.reduceat(_hexadecimal(tested), first)
    secret = known > 0
    limits = []
    for group in (plain, ~plain):
        own = chances[secret & group] if (secret & group).sum() >= 20 else chances[secret]
        limits.append(float(np.quantile(own, 1 - recall, method="lower")) if len(own) else 2.0)
    detector.thresholds = tuple(limits)
    found = chances >= np.where(plain, *limits)
    detector.precision = float(known[found].mean()) if found.any() else 0.0
    return detector


def invented_tokens(secret: bool, n: int = FEW_FINDINGS) -> list[bytes]:
    """The first `n` of a fixed series of invented tokens, encoded with their surroundings.

    Secrets are random letters and digits, hexadecimal digits or base64 of 20 to 64 characters
    in an assignment. The others are long words, names, paths, dates and ruled lines in prose.
    """
    rng = random.Random(17)
    alphabets = (string.ascii_letters + string.digits, "0123456789abcdef", string.ascii_letters + string.digits + "+/",
                 string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits)

    def word(least: int = 2) -> str:
        out = rng.choice(WORDS) if rng.random() < 0.7 else ""
        while len(out) < least:
            out += rng.choice(WORDS) if rng.random() < 0.2 else rng.choice("bcdfghklmnprstvwz") + rng.choice(("a", "e", "i", "o", "u", "er", "in", "on", "ou"))
        return out

    def plain() -> str:
        kind = rng.randrange(6)
        if kind < 2:
            return word(16)
        if kind == 5:
            return rng.choice((rng.choice("-=_") * rng.randint(16, 80), f"20{rng.randint(10, 30)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}_10-30-00"))
        return rng.choice("/_-").join(word(5) for _ in range(rng.randint(4, 9)))

    out = []
    for _ in range(n):
        before, after = (" ".join(word(rng.randint(2, 9)) for _ in range(6)) for _ in range(2))
        if secret:
            name, sign = rng.choice(("password", "secret", "token", "api_key", "apikey")), rng.choice((' = "', ": ", '": "', "='"))
            before, token, after = f"{before} {name}{sign}", "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 64))), f'" {after}'
        else:
            before, token, after = f"{before} ", plain(), f"{rng.choice((' ', '. ', ', '))}{after}"
        out.append(_encoded(before + token + after, len(before), len(before) + len(token)))
    return out


def learn_from_rules(docs: DataFrame, sample: int = SAMPLE_FINDINGS) -> Detector:
    """A detector for `docs` (text), trained on tokens that the patterns label.

    Tokens inside an assignment or access key are secrets and all others are not, but for
    hexadecimal ones, which stay out as they may be either. All texts are searched for them;
    of each label, the `sample` different ones with the lowest hashes are used. A label with
    under 400 is filled up with invented tokens. Tokens teach with their first 512 characters.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[dict[int, bytes], dict[int, bytes]] = ({}, {})
        for batch in blocks(batches):
            for text in filter(None, batch.column("text").to_pylist()):
                tokens = list(TOKEN.finditer(text))
                spans = rule_spans(text) if tokens else []
                for m in tokens:
                    inside = [s.kind for s in spans if s.start < m.end() and m.start() < s.end]
                    if not inside or min(inside) < 2:
                        token = _encoded(text, *m.span())[:BEFORE + AFTER + LEARNED_CHARS]
                        place = int.from_bytes(hashlib.blake2b(token, digest_size=8).digest(), "big", signed=True)
                        held[bool(inside)][place] = token
                        if len(held[bool(inside)]) > 2 * sample:
                            for far in sorted(held[bool(inside)])[sample:]:
                                del held[bool(inside)][far]
        for secret, own in enumerate(held):
            lowest = sorted(own)[:sample]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lowest, pa.int64()), pa.array([own[i] for i in lowest], pa.binary()), pa.array([bool(secret)] * len(lowest), pa.bool_())],
                ["place", "token", "secret"],
            )

    tokens = docs.select("text").mapInArrow(label, "place long, token binary, secret boolean").distinct()
    tokens = stored(tokens, "labelled-tokens")
    secrets, others = (
        [bytes(r.token) for r in tokens.where(F.col("secret") == flag).orderBy("place").limit(sample).collect()]
        for flag in (True, False)
    )
    secrets += invented_tokens(True, max(0, FEW_FINDINGS - len(secrets)))
    others += invented_tokens(False, max(0, FEW_FINDINGS - len(others)))
    return train_detector(secrets + others, [True] * len(secrets) + [False] * len(others))


def _covered(start: int, end: int, spans: list[Span]) -> bool:
    """Whether pattern matches together cover every character from start to end."""
    for s in sorted(spans):
        if s.kind < 3 and s.start <= start:
            start = max(start, s.end)
    return start >= end


def all_spans(texts: list[str], detector: Detector) -> list[list[Span]]:
    """Pattern matches of each text, and the tokens that the network finds and they don't cover."""
    found = [rule_spans(text) for text in texts]
    tokens = [(i, m.start(), m.end()) for i, text in enumerate(texts) for m in TOKEN.finditer(text)]
    chances, plain = judged((_encoded(texts[i], a, b) for i, a, b in tokens), detector)
    for n in np.flatnonzero(chances >= np.where(plain, *detector.thresholds)):
        i, a, b = tokens[n]
        if not _covered(a, b, found[i]):
            found[i].append(Span(a, 3, b))
    return [sorted(spans) for spans in found]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


FOUND = "doc_id long, n_assign long, n_access long, n_hex long, n_learned long, base_sha256 string, spans string"


def find_secrets(docs: DataFrame, detector: Detector) -> DataFrame:
    """One row per row of `docs` (doc_id, text): how many secrets of each kind, and where.

    spans lists them as kind:start:end in characters, by start, the end not included.
    base_sha256 is the SHA-256 of that list without the learned ones. Null texts hold none;
    repeated rows are answered each; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            spans = all_spans([t or "" for t in batch.column("text").to_pylist()], detector)
            counts = [pa.array([sum(s.kind == k for s in x) for x in spans], pa.int64()) for k in range(4)]
            digest = [hashlib.sha256(_listed([s for s in x if s.kind < 3]).encode()).hexdigest() for x in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digest, pa.string()), pa.array(map(_listed, spans), pa.string())],
                [f.split()[0] for f in FOUND.split(", ")],
            )

    return docs.select("doc_id", "text").mapInArrow(find, FOUND)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each secret, or run of overlapping ones, replaced by its kind in brackets."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at:s.start], f"[{KINDS[s.kind]} removed]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, detector: Detector) -> DataFrame:
    """`docs` with the secrets in its text column replaced; all rows and columns stay."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = batch.column("text").to_pylist()
            spans = all_spans([t or "" for t in texts], detector)
            clean = [t if t is None else redacted(t, s) for t, s in zip(texts, spans, strict=True)]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(clean, batch.schema.field(place).type))

    return docs.mapInArrow(redact, docs.schema)
