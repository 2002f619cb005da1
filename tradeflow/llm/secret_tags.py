"""Finding secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments to telling names, access keys and long hexadecimal strings.
The random field tags each word as the beginning of a secret, inside or outside of one, from
the word's shape, the words around it and features of the whole text.  It is trained on what
the patterns find in a bounded sample, and so learns what secrets and their surroundings
look like; what it tags beyond the patterns is added under the kind ``tagged``.
Words that look like keys but match no pattern may be secrets of another format: they train it
neither way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.texts import WORD_PATTERN, map_batches, utf8
from tradeflow.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")
MASK = "[SECRET]"

_NAMES = (b"password", b"passwd", b"secret", b"token", b"api")
_HEX_DIGITS = bytes(49 if chr(i) in "0123456789abcdef" else 48 for i in range(256))
_WORD = re.compile(WORD_PATTERN)
_EDGES = b"\"'`,;:.()[]{}<>!?*$%&#|"

_SIGNS = (b"=", b":", b"{", b"=>")  # how much a text looks like code or settings

# Letters and digits in turn, as in random keys; addresses, dates and version numbers have signs between.
_KEY = re.compile(rb"(?=.{12}).*[0-9][A-Za-z]+[0-9]", re.S)

OUTSIDE, BEGIN, INSIDE = range(3)
UNKNOWN = -1  # in training: any of the tags
SHAPES, WORDS, FILES, LOOKS = 1536, 2048, 16, 4
NOTHING = 0  # word and shape number beyond a text's ends
Span = tuple[int, int, int]  # start and end in code points, kind's place in KINDS


def pattern_spans(raw: bytes) -> tuple[list[Span], list[tuple[int, int]]]:
    """What the patterns find in a UTF-8 text, in order, and where the secret values lie."""
    lowered = raw.lower()
    named = any(name in lowered for name in _NAMES)
    keyed = b"AKIA" in raw
    hexed = b"1" * 24 in raw.translate(_HEX_DIGITS)
    if not (named or keyed or hexed):
        return [], []
    text = raw.decode("utf-8")
    matches = [(m, 0, 2) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if named else []
    matches += [(m, 1, 0) for m in ACCESS.finditer(text)] if keyed else []
    matches += [(m, 2, 0) for m in HEX.finditer(text)] if hexed else []
    matches.sort(key=lambda found: (found[0].start(), found[1]))
    return [(*m.span(), kind) for m, kind, _ in matches], [m.span(value) for m, _, value in matches]


class _WordFeatures(dict):
    """Shape and word number of each distinct word, worked out once."""

    def __missing__(self, word: bytes) -> int:
        core = word.strip(_EDGES) or word
        digits = len(core) - len(core.translate(None, b"0123456789"))
        upper, lower = core != core.lower(), core != core.upper()
        inner = not core.isalnum() and core.isascii()
        runs = min(3, len(re.findall(rb"[0-9]+", core))) if digits else 0
        hexadecimal = not core.translate(None, b"0123456789abcdef")
        shape = min(5, len(core) // 7)
        for value, size in ((min(3, 4 * digits // len(core)), 4), (upper, 2), (lower, 2), (inner, 2), (runs, 4), (hexadecimal, 2)):
            shape = shape * size + value
        number = 1 + crc32(word.lower()) % (WORDS - 1)
        self[word] = made = shape * WORDS + number
        return made


def text_features(words: list[bytes], known: _WordFeatures) -> np.ndarray:
    """Feature numbers of each word: shape, coarse look, two words before, one after, the file's."""
    both = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    shapes, numbers = both // WORDS, both % WORDS
    padded = np.concatenate([[NOTHING, NOTHING], numbers, [NOTHING]])
    signs = min(3, 64 * sum(map(words.count, _SIGNS)) // len(words))
    file = min(3, len(words).bit_length() // 4) * 4 + signs
    # Long or not, and letters mixed with several runs of digits or not: common to all kinds of keys.
    looks = 2 * (shapes // 2 % 4 > 1) + (shapes // 256 > 1)
    return np.stack([shapes, looks, padded[1:-2], padded[:-3], padded[3:], np.full(len(words), file)], axis=1)


class SecretTagger:
    """A conditional random field over the tags outside, begin and inside."""

    def __init__(self) -> None:
        self.tables = [np.zeros((size, 3)) for size in (SHAPES, LOOKS, WORDS, WORDS, WORDS, FILES)]
        self.moves = np.zeros((3, 3))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[..., i]] for i, table in enumerate(self.tables))

    def train(self, features: np.ndarray, tags: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> None:
        """Raise the likelihood of ``tags`` (sequences, words) by Adam on exact gradients.

        Where a tag is ``UNKNOWN``, the likelihood is summed over all tags.
        """
        n = len(tags)
        given = np.eye(3)[tags]
        pairs = np.einsum("nti,ntj->ij", given[:, :-1], given[:, 1:])
        vague = np.nonzero((tags == UNKNOWN).any(axis=1))[0]
        barred = (tags[vague, :, None] != UNKNOWN) & (given[vague] == 0)
        pairs -= np.einsum("nti,ntj->ij", given[vague, :-1], given[vague, 1:])
        weights = [*self.tables, self.moves]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            scores = self.emissions(features)
            off, moves = self._expected(scores)
            moves -= pairs
            if len(vague):
                given[vague], met = self._expected(np.where(barred, -np.inf, scores[vague]))
                moves -= met
            off -= given
            slopes = [np.stack([np.bincount(features[..., i].ravel(), off[..., tag].ravel(), len(table)) for tag in range(3)], axis=1)
                      for i, table in enumerate(self.tables)]
            for w, g, m, s in zip(weights, [*slopes, moves], mean, square):
                g = g / n + decay * w
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chances of the tags, and how often each tag is expected to follow each."""
        n, length, _ = scores.shape
        ahead, behind = np.zeros((length, n, 3)), np.zeros((length, n, 3))
        ahead[0] = scores[:, 0]
        for t in range(1, length):
            ahead[t] = scores[:, t] + _log_sum(ahead[t - 1][:, :, None] + self.moves, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(self.moves + (scores[:, t + 1] + behind[t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[-1], 1)
        moves = np.zeros((3, 3))
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + self.moves + (scores[:, t] + behind[t])[:, None, :] - whole[:, None, None]
            moves += np.exp(pair).sum(axis=0)
        return np.exp(ahead + behind - whole[:, None]).transpose(1, 0, 2), moves

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best tag sequence (Viterbi), computed only where it can leave ``OUTSIDE``.

        Swapping one word's tag for ``OUTSIDE`` changes two transitions.  Where the word's own
        score for ``OUTSIDE`` leads by more than those can ever make up, the best sequence has
        that tag, whatever its neighbours are; the stretches between are solved on their own.
        """
        scores = self.emissions(features)
        through = np.moveaxis(self.moves[:, :, None] + self.moves[None, :, :], 1, 0)  # tag, before, after
        most = max(0.0, float((through[1:] - through[0]).max()), float((self.moves[:, 1:] - self.moves[:, :1]).max()),
                   float((self.moves[1:] - self.moves[:1]).max()))
        unsure = np.nonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= most)[0]
        tags = np.zeros(len(scores), dtype=np.int8)
        for run in np.split(unsure, np.nonzero(np.diff(unsure) > 1)[0] + 1) if len(unsure) else ():
            first, last = int(run[0]), int(run[-1])
            best = scores[first] + (self.moves[OUTSIDE] if first else 0)
            came = []
            for t in range(first + 1, last + 1):
                paths = best[:, None] + self.moves
                came.append(paths.argmax(axis=0))
                best = paths.max(axis=0) + scores[t]
            tag = int((best + (self.moves[:, OUTSIDE] if last + 1 < len(scores) else 0)).argmax())
            tags[last] = tag
            for t in range(last - 1, first - 1, -1):
                tags[t] = tag = int(came[t - first][tag])
        return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _tags_of(text: str, count: int, values: list[tuple[int, int]]) -> np.ndarray:
    """Tags of the text's words from the places of its secret values."""
    tags = np.zeros(count, dtype=np.int64)
    if values:
        places = [m.span() for m in _WORD.finditer(text)]
        for start, end in values:
            hit = [i for i, (a, b) in enumerate(places) if a < end and b > start]
            tags[hit] = INSIDE
            tags[hit[0]] = BEGIN
    return tags


def fit_tagger(docs: DataFrame, sample_docs: int = 6000, around: int = 12) -> SecretTagger | None:
    """Train on spans of words from about ``sample_docs`` documents, picked by a hash of their id.

    Each secret that the patterns find there gives the ``2 * around`` words about it, every
fourth document one more stretch, and those about words with many digits that are no keys.
    Returns None if the sample has no secret.
    """
    total = docs.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    length = 2 * around

    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        known, made = _WordFeatures(), []
        for doc_id, raw in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            words = (raw or b"").split()
            if len(words) < length:
                continue
            tags = _tags_of(raw.decode("utf-8"), len(words), pattern_spans(raw)[1])
            tags[[i for i in np.nonzero(tags == OUTSIDE)[0].tolist() if _KEY.match(words[i])]] = UNKNOWN
            features = text_features(words, known)
            alike = np.nonzero((features[:, 1] > 1) & (tags == OUTSIDE))[0]
            centres = np.concatenate([np.nonzero(tags == BEGIN)[0][:20], alike[:3]])
            starts = np.clip(centres - around, 0, len(words) - length).tolist()
            if crc32(raw) % 4 == 0:
                starts.append(crc32(raw) % (len(words) - length + 1))
            made += [(doc_id, features[i:i + length].astype(np.int32).tobytes(), tags[i:i + length].astype(np.int8).tobytes())
                     for i in starts]
        if made:
            yield dict(zip(("doc_id", "features", "tags"), map(list, zip(*made))))

    sample = map_batches(docs.where(draw < sample_docs / max(1, total)), ["doc_id", "text"], work,
                         "doc_id long, features binary, tags binary").orderBy("doc_id", "features").collect()
    if not sample:
        return None
    tags = np.stack([np.frombuffer(bytes(row["tags"]), np.int8) for row in sample]).astype(np.int64)
    if not (tags > OUTSIDE).any():
        return None
    features = np.stack([np.frombuffer(bytes(row["features"]), np.int32).reshape(length, -1) for row in sample])
    tagger = SecretTagger()
    tagger.train(*_blurred(features, tags))
    return tagger


def _blurred(features: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches, and those with secrets again with half of the exact shapes and words swapped.

    Without these a tagger leans on the few names and lengths that its sample happens to hold.
    """
    rng = np.random.default_rng(0)
    held = np.repeat(np.nonzero((tags > OUTSIDE).any(axis=1))[0], 8)
    copies = features[held]
    for column, size in ((0, SHAPES), (2, WORDS), (3, WORDS), (4, WORDS)):
        other = rng.integers(size, size=copies.shape[:2])
        copies[..., column] = np.where(rng.random(copies.shape[:2]) < 0.5, other, copies[..., column])
    return np.concatenate([features, copies]), np.concatenate([tags, tags[held]])


def _rest_of_word(text: str, start: int, end: int, met: list[tuple[Span, tuple[int, int]]]) -> list[Span]:
    """The parts of a tagged word that the patterns' spans in it leave.

    A name before the value and what follows a closing quote are no part of the secret, and
    neither are signs alone.
    """
    (first, _, kind), _ = met[0]
    at = first if kind == 0 else max(start, *(text.rfind(sign, start, first) + 1 for sign in "\"'=:"))
    opened, closed = max((value for _, value in met), key=lambda value: value[1])
    if text[opened - 1:opened] in ("'", '"') and (quote := text.find(text[opened - 1], closed, end)) >= 0:
        end = quote
    rest = []
    for (a, b, _), _ in [*met, ((end, end, 0), None)]:
        if any(map(str.isalnum, text[at:a])):
            rest.append((at, a, 3))
        at = max(at, b)
    return rest


def find_secrets(raw: bytes | None, tagger: SecretTagger | None, known: _WordFeatures | None = None) -> list[Span]:
    """All secrets of a UTF-8 text by place, then kind: the patterns' and what is tagged beside them."""
    if not raw or not (words := raw.split()):
        return []
    spans, values = pattern_spans(raw)
    if tagger is None:
        return spans
    tags = tagger.decode(text_features(words, _WordFeatures() if known is None else known))
    tagged = np.nonzero(tags)[0]
    if len(tagged):
        text = raw.decode("utf-8")
        places = [m.span() for m in _WORD.finditer(text)]
        added: list[Span] = []
        for i in tagged.tolist():
            start, end = places[i]
            met = [(span, value) for span, value in zip(spans, values) if span[0] < end and span[1] > start]
            if met:
                added += _rest_of_word(text, start, end, met)
            elif tags[i] == INSIDE and added and tags[i - 1] and added[-1][1] == places[i - 1][1]:
                added[-1] = (added[-1][0], end, 3)
            else:
                added.append((start, end, 3))
        spans = sorted(spans + added, key=lambda s: (s[0], s[2]))
    return spans


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan_documents(docs: DataFrame, tagger: SecretTagger | None) -> DataFrame:
    """``doc_id``, counts and digest of the patterns' spans, and all spans, for every row.

    Null texts count as empty and have no spans.
    """
    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        known = _WordFeatures()
        found = [find_secrets(raw, tagger, known) for raw in utf8(batch.column(1))]
        count = lambda kind: [sum(k == kind for _, _, k in spans) for spans in found]
        yield {"doc_id": batch.column(0), "n_assign": count(0), "n_access": count(1), "n_hex": count(2),
               "base_sha256": [hashlib.sha256(written([s for s in spans if s[2] < 3]).encode()).hexdigest() for spans in found],
               "spans": [written(spans) for spans in found]}

    return map_batches(docs, ["doc_id", "text"], work,
                       "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def masked(raw: bytes | None, spans: list[Span]) -> str | None:
    """The text with every secret, overlapping and touching ones together, replaced by ``MASK``."""
    if raw is None:
        return None
    text, parts, at = raw.decode("utf-8"), [], 0
    for start, end, _ in spans:
        if start > at or not parts:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars`` brought up to date."""
    tagger = fit_tagger(docs)
    schema = docs.schema
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            known = _WordFeatures()
            texts = [masked(raw, find_secrets(raw, tagger, known)) for raw in utf8(batch.column(at))]
            arrays = batch.columns
            arrays[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    clean = docs.mapInArrow(run, schema)
    return clean.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    docs = read_table(spark, data_dir, "documents")
    return scan_documents(docs, fit_tagger(docs))
