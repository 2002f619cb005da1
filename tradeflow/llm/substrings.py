"""Removing passages that an earlier text already holds.

Every run of ``WINDOW`` words is compared with all others of the corpus.  To bring equal
windows together without sending each one, a window is named by its minimiser, the smallest
hash among its short word runs.  Consecutive windows mostly share it, and travel together as
one packed string to the minimiser's bucket.  There the windows are hashed and sorted; equal
hashes are compared word by word, so the result is exact.

Strings that repeat within a batch of documents are settled before the shuffle: only the
first one travels.  A group of copies thus sends one string per batch, however large it is.

A short line that very many documents share has other neighbours each time, so its
minimiser's bucket would grow with the corpus.  Buckets are therefore measured first.  The
strings of crowded ones are taken apart: each window travels as a 128-bit digest to a bucket
that the digest names, which brings equal windows together all the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.texts import map_batches, utf8
from tradeflow.sources.tables import read_table

WINDOW = 20
RUN = 3  # words hashed together to find the minimiser
BUCKET_BYTES = 16 << 20
WINDOW_PLACE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc", "<i8"), ("place", "<i8")])

_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def minimisers(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The minimiser of each window of a text, and whether each word run occurs twice in it."""
    hashed = np.fromiter(map(crc32, words), np.uint64, len(words))
    runs = sum(hashed[i:len(words) - RUN + 1 + i] * m for i, m in enumerate(_MIXERS))
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    least, span, needed = runs, 1, WINDOW - RUN + 1
    while span < needed:
        step = min(span, needed - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    twice = np.zeros(len(runs), dtype=bool)
    twice[order[1:][same]] = True
    return least, twice


@dataclass
class Strings:
    """Different packed strings of some documents, by document and place, and the copies settled among them."""

    texts: list[bytes]
    marks: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    inner: np.ndarray  # whether a word run occurs twice in the string's text there
    known: list[tuple[int, int, int]]

    def buckets(self, count: int) -> np.ndarray:
        return ((self.marks >> np.uint64(20)) % np.uint64(count)).astype(np.int64)


def packed_strings(batch: pa.RecordBatch, at_once: int = 4096) -> Iterator[Strings]:
    """The strings of consecutive windows with one minimiser, for ``at_once`` documents at a time."""
    for i in range(0, batch.num_rows, at_once):
        found = _strings(batch.slice(i, at_once))
        if found.texts:
            yield found


def _strings(batch: pa.RecordBatch) -> Strings:
    ids, texts = batch.column(0).to_pylist(), utf8(batch.column(1))
    first: dict[bytes, int] = {}
    strings, marks, docs, starts, inner = [], [], [], [], []
    known: list[tuple[int, int, int]] = []
    for i in sorted((i for i in range(len(ids)) if ids[i] is not None), key=ids.__getitem__):
        words = (texts[i] or b"").split()
        if len(words) < WINDOW:
            continue
        least, twice = minimisers(words)
        begins = np.concatenate([[0], np.nonzero(least[1:] != least[:-1])[0] + 1])
        ends = np.append(begins[1:], len(least)) + WINDOW - 1  # in words, exclusive
        joined = b" ".join(words)
        offsets = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        repeats = np.concatenate([[0], np.cumsum(twice)])
        within = repeats[ends - RUN + 1] > repeats[begins]
        cuts = zip(begins.tolist(), ends.tolist(), np.where(begins > 0, offsets[begins - 1], 0).tolist(),
                   (offsets[ends - 1] - 1).tolist(), least[begins].tolist(), within.tolist())
        for start, end, a, b, mark, has_repeat in cuts:
            string = joined[a:b]
            at = first.setdefault(string, len(strings))
            if at < len(strings):
                if (docs[at], starts[at]) != (ids[i], start):
                    known.append((ids[i], start, end))
                continue
            strings.append(string)
            marks.append(mark)
            docs.append(ids[i])
            starts.append(start)
            inner.append(has_repeat)
    return Strings(strings, np.array(marks, np.uint64), np.array(docs, np.int64), np.array(starts, np.int32), np.array(inner, bool), known)


def _measure(buckets: int):
    """Work on batches of documents: the bytes of strings that each bucket gets."""
    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        for found in packed_strings(batch):
            bucket, at = np.unique(found.buckets(buckets), return_inverse=True)
            yield {"bucket": bucket, "size": np.bincount(at, list(map(len, found.texts))).astype(np.int64)}

    return work


def _pack(buckets: int, crowded: np.ndarray, more_buckets: int):
    """Work on batches of documents: packed strings by bucket, and copies settled here.

    Windows of strings for ``crowded`` buckets go to ``more_buckets`` further ones.
    """
    columns = ("bucket", "strings", "marks", "docs", "starts", "inner", "known", "windows")

    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        for found in packed_strings(batch):
            yield dict(zip(columns, map(list, zip(*rows(found)))))

    def rows(found: Strings) -> Iterator[tuple]:
        bucket, known = found.buckets(buckets), found.known
        apart = np.isin(bucket, crowded)
        if apart.any():
            windows, settled = _windows(found, np.nonzero(apart)[0].tolist())
            known = known + settled
            part = (windows["high"] % np.uint64(more_buckets)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            for at in np.split(order, np.nonzero(np.diff(part[order]))[0] + 1):
                yield (buckets + int(part[at[0]]), *[None] * 6, windows[at].tobytes())
        order = np.argsort(bucket, kind="stable")
        order = order[~apart[order]]
        zip_up = zstandard.ZstdCompressor(3).compress
        fields = (found.marks, found.docs, found.starts, found.inner)
        for at in np.split(order, np.nonzero(np.diff(bucket[order]))[0] + 1) if len(order) else ():
            text = b"\n".join([found.texts[i] for i in at.tolist()])
            yield (int(bucket[at[0]]), zip_up(text), *(f[at].tobytes() for f in fields), None, None)
        if known:
            # Settled spans only pass through; they go to any bucket.
            yield (crc32(found.texts[0]) % buckets, *[None] * 5, np.array(known, np.int64).tobytes(), None)

    return work


def _windows(found: Strings, picked: list[int]) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The first of each different window in the ``picked`` strings, and the spans of the others."""
    seen: set[bytes] = set()
    docs, places, later = [], [], []
    digests = []
    for i in picked:
        words, doc, start = found.texts[i].split(b" "), int(found.docs[i]), int(found.starts[i])
        for at in range(len(words) - WINDOW + 1):
            digest = blake2b(b" ".join(words[at:at + WINDOW]), digest_size=16).digest()
            if digest in seen:
                later.append((doc, start + at, start + at + WINDOW))
                continue
            seen.add(digest)
            digests.append(digest)
            docs.append(doc)
            places.append(start + at)
    out = np.empty(len(docs), WINDOW_PLACE)
    both = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    out["high"], out["low"], out["doc"], out["place"] = both[:, 0], both[:, 1], docs, places
    return out, later


def repeated_windows(strings: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of each window of ``strings`` that equals an earlier one."""
    numbers: dict[bytes, int] = {}
    split = [s.split(b" ") for s in strings]
    words = np.array([numbers.setdefault(w, len(numbers)) for s in split for w in s], dtype=np.int64)
    sizes = np.array([len(s) for s in split])
    windows = sizes - WINDOW + 1
    nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    at = np.repeat(np.cumsum(sizes) - sizes, windows) + nth
    doc, place = np.repeat(docs, windows), np.repeat(starts, windows) + nth
    rng = np.random.default_rng(0)
    while True:
        hashed = np.zeros(len(at), np.uint64)
        spread = rng.integers(1 << 63, size=len(numbers), dtype=np.uint64)
        for i, factor in enumerate(rng.integers(1 << 63, size=WINDOW, dtype=np.uint64)):
            hashed += spread[words[at + i]] * (factor | np.uint64(1))
        order = np.lexsort((place, doc, hashed))
        same = np.nonzero(hashed[order[1:]] == hashed[order[:-1]])[0]
        left, right = at[order[same]], at[order[same + 1]]
        if all((words[left + i] == words[right + i]).all() for i in range(WINDOW)):
            break  # else two different windows met by chance: hash anew
    heads = np.concatenate([[True], hashed[order[1:]] != hashed[order[:-1]]])
    leader = order[np.nonzero(heads)[0][np.cumsum(heads) - 1]]
    later = (doc[order] != doc[leader]) | (place[order] != place[leader])
    return doc[order[later]], place[order[later]]


def _settle(table: pa.Table) -> pa.Table:
    """Spans of one bucket that equal earlier ones."""
    spans = [np.zeros((0, 3), np.int64)]
    strings: list[bytes] = []
    columns: tuple[list, ...] = ([], [], [], [])
    unzip = zstandard.ZstdDecompressor().decompress
    windows: list[np.ndarray] = []
    for row in table.drop_columns("bucket").to_pylist():
        if row["windows"] is not None:
            windows.append(np.frombuffer(row["windows"], WINDOW_PLACE))
            continue
        if row["known"] is not None:
            spans.append(np.frombuffer(row["known"], np.int64).reshape(-1, 3))
            continue
        strings += unzip(row["strings"]).split(b"\n")
        for column, name, kind in zip(columns, ("marks", "docs", "starts", "inner"), (np.uint64, np.int64, np.int32, bool)):
            column.append(np.frombuffer(row[name], kind))
    if strings:
        marks, docs, starts, inner = map(np.concatenate, columns)
        # Equal windows share a minimiser: one that only a single string has needs no look.
        order = np.argsort(marks)
        alone = np.ones(len(marks), dtype=bool)
        met = np.nonzero(marks[order[1:]] == marks[order[:-1]])[0]
        alone[order[met]] = alone[order[met + 1]] = False
        looked_at = np.nonzero(~alone | inner)[0]
        if len(looked_at):
            doc, place = repeated_windows([strings[i] for i in looked_at], docs[looked_at], starts[looked_at])
            order = np.lexsort((place, doc))
            doc, place = doc[order], place[order]
            new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)]) if len(doc) else np.zeros(0, bool)
            last = np.append(new[1:], True) if len(doc) else new
            spans.append(np.stack([doc[new], place[new], place[last] + WINDOW], axis=1))
    if windows:
        met = np.concatenate(windows)
        met = met[np.lexsort((met["place"], met["doc"], met["low"], met["high"]))]
        same = (met["high"][1:] == met["high"][:-1]) & (met["low"][1:] == met["low"][:-1])
        # A repeated row of the table has the same id and place as its first copy, and stays.
        heads = np.concatenate([[True], ~same])
        first = met[np.nonzero(heads)[0][np.cumsum(heads) - 1]]
        later = met[(met["doc"] != first["doc"]) | (met["place"] != first["place"])]
        spans.append(np.stack([later["doc"], later["place"], later["place"] + WINDOW], axis=1))
    found = np.concatenate(spans)
    return pa.table({"doc_id": found[:, 0], "start": found[:, 1], "stop": found[:, 2]})


def repeated_spans(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, start, stop``: runs of words covered by windows that also start earlier.

    Earlier means in a document with a smaller id, or further to the front of the same one.
    Spans may overlap.  Rows without a ``doc_id`` take no part.

    Buckets with over four times ``bucket_bytes`` of strings are crowded.  Strings hold about
    three times the text, so there is at most one crowded bucket for each ``bucket_bytes`` of
    text; only their numbers go to the tasks.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, 3 * size // bucket_bytes)
    sizes = map_batches(docs, ["doc_id", "text"], _measure(buckets), "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size"))
    crowded = sizes.where(F.col("size") > 4 * bucket_bytes).collect()
    # A window's digest and place take about five times the bytes that it adds to a string.
    more_buckets = 1 + 5 * sum(n for _, n in crowded) // bucket_bytes
    packed = map_batches(docs, ["doc_id", "text"], _pack(buckets, np.array([b for b, _ in crowded], np.int64), more_buckets),
                         "bucket long, strings binary, marks binary, docs binary, starts binary, inner binary, known binary, windows binary")
    return packed.groupBy("bucket").applyInArrow(_settle, "doc_id long, start long, stop long")


def without_repeats(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` (UTF-8 words joined by spaces) for every row of ``docs``.

    Texts of fewer than ``WINDOW`` words stay whole; null texts have no words.
    """
    spans = (repeated_spans(docs, bucket_bytes).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))

    def squeeze(batch: pa.RecordBatch) -> Iterable[dict]:
        zip_up = zstandard.ZstdCompressor(3).compress
        yield {"doc_id": batch.column(0), "text": [zip_up(text or b"") for text in utf8(batch.column(1))]}

    def cut(batch: pa.RecordBatch) -> Iterable[dict]:
        unzip = zstandard.ZstdDecompressor().decompress
        counts, removed, kept = [], [], []
        for text, starts, stops in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            words = unzip(text).split()
            counts.append(len(words))
            if starts:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, stops, -1)
                words = [words[i] for i in np.nonzero(np.cumsum(change[:-1]) == 0)[0].tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        yield {"doc_id": batch.column(0), "n_words": counts, "n_removed": removed, "kept": kept}

    small = map_batches(docs, ["doc_id", "text"], squeeze, "doc_id long, text binary")
    return map_batches(small.join(spans, "doc_id", "left"), ["doc_id", "text", "starts", "stops"], cut,
                       "doc_id long, n_words long, n_removed long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages, and a digest of the rest."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
