"""Encoding texts into subword pieces with joins and a fold, and decoding them.

The piece table is a SentencePiece vocabulary.  Spaces are written as a visible mark, and
since no piece reaches over the start of a word, each distinct word is solved once: its
substrings of bounded length are exploded, an equi-join with the piece table leaves those
that are pieces (the edges of the word's lattice), edges are grouped by word, and a fold over
them picks the segmentation.

There are two folds.  Unigram vocabularies score every piece, and the best path through the
lattice is wanted (Viterbi).  Byte-pair vocabularies rank merges instead, and a path's sum
means nothing; there the fold replays the merges in the order of their ranks, which gives the
pieces that the vocabulary's own encoder gives.

Words that are frequent in a sample are looked up where texts are read, and so are the frequent
parts of other words, such as a comma.  All others are gathered from the documents, solved in
the same way and sent back to them.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.byte_pairs import merge_pairs
from tradeflow.llm.texts import binary, map_batches, utf8
from tradeflow.session import ensure_checkpoint_dir
from tradeflow.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
OWN_MARK = "\ud800"  # stands for the space mark where a text itself holds it; no text holds this
# Runs that no piece reaches out of: letters, digits, or signs (carriage returns are some), each with the spaces before it.
ATOM = re.compile(rf"{SPACE}*(?:[^\W\d_]+|(?:[^{SPACE}{OWN_MARK}\w\x00-\x0c\x0e-\x1f]|_)+|\d+)|{SPACE}+|[\x00-\x1f]|.", re.S)
LONGEST = 1000  # characters of an atom that joins and folds solve; their time grows with the square
SPACED_WORD = re.compile(rb"(?:^| )( *[^ ]+| *$)")
BATCH = 1000  # texts encoded at once

# The first entry is no substring; it keeps words without any piece in the lattice.
_SUBSTRINGS = """concat(array(struct(0 as s, 0 as e, '' as piece)), if(length(word) < {least}, array(),
    flatten(transform(sequence(0, length(word) - {least}), s -> transform(sequence({least}, least({most}, length(word) - s)), n ->
        struct(s, s + n as e, substring(word, s + 1, n) as piece))))))"""
# Joins the two parts between s and e if both ends still are boundaries with one other between.
_MERGE = """aggregate(edges, sequence(0, length(word)), (b, x) ->
    if(array_position(b, x.s) > 0 and get(b, int(array_position(b, x.s)) + 1) = x.e,
       array_remove(b, get(b, int(array_position(b, x.s)))), b))"""
# best[i] is the best path to place i; edges come by their end, so paths to their start are final.
_BEST_PATH = """aggregate(edges,
    transform(sequence(0, length(word)), i -> struct(if(i = 0, 0D, -1e300D) as score, array(0) as path)),
    (best, x) -> if(get(best, x.s).score + x.score > get(best, x.e).score,
        transform(best, (old, i) -> if(i = x.e,
            struct(get(best, x.s).score + x.score as score, array_append(get(best, x.s).path, x.e) as path), old)), best),
    best -> element_at(best, -1).path)"""
_PARTS = "array_join(transform(sequence(1, size(b) - 1), i -> substring(word, get(b, i - 1) + 1, get(b, i) - get(b, i - 1))), '\\n')"


def segment(words: DataFrame, pieces: DataFrame, merges: bool = True, longest: int = 16) -> DataFrame:
    """Add ``parts`` to each distinct ``word``: its pieces in order, joined by line breaks.

    ``pieces`` has ``piece, score``, at most ``longest`` characters each; it is as large as one
    vocabulary and is broadcast.  With ``merges`` scores rank byte-pair merges, highest first.
    Words have at least one character and no line break; other columns are carried along.
    Characters that are no piece stay single; in a best path they cost more than any piece.
    """
    others = [c for c in words.columns if c != "word"]
    # Other columns go with a word's first entry only.  Merges make nothing of single characters.
    spans = (words.select(*words.columns, F.explode(F.expr(_SUBSTRINGS.format(least=2 if merges else 1, most=longest))).alias("x"))
             .select("word", *[F.when(F.col("x.e") == 0, F.col(c)).alias(c) for c in others], "x.*"))
    found = spans.join(F.broadcast(pieces), "piece", "left")
    if merges:
        edges = found.where("e = 0 or score is not null").select(*words.columns, F.struct((-F.col("score")).alias("rank"), "s", "e").alias("edge"))
    else:
        edges = (found.where("score is not null or e <= s + 1")
                 .select(*words.columns, F.struct("e", "s", F.coalesce("score", F.lit(-1e6)).alias("score")).alias("edge")))
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list("edge")).alias("edges"), *[F.first(c, ignorenulls=True).alias(c) for c in others])
    return lattice.withColumn("b", F.expr(_MERGE if merges else _BEST_PATH)).select(*words.columns, F.expr(_PARTS).alias("parts"))


def is_control(atom: str) -> bool:
    """Whether the atom has fixed pieces: control characters and a text's own space marks."""
    return atom < " " and atom[0] != "\r" or atom == OWN_MARK


def is_looked_up(atom: str) -> bool:
    """Whether the atom is solved with others of its kind, not where it is read."""
    return len(atom) <= LONGEST and not is_control(atom)


def split_atoms(word: str) -> list[str]:
    """The atoms of a word and the space before it, spaces written as marks."""
    if word.isalpha():
        return [SPACE + word]
    return ATOM.findall(SPACE + word.replace(SPACE, OWN_MARK).replace(" ", SPACE))


def as_strings(words: pa.Array) -> list[str]:
    return words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of UTF-8 texts, cut at single spaces; further spaces stay before their word.

    Null and empty texts have no words.
    """
    texts = pc.replace_with_mask(texts, pc.equal(pc.binary_length(texts), 0), pa.scalar(None, texts.type))
    if pc.any(pc.or_(pc.starts_with(texts, " "), pc.match_substring(texts, "  "))).as_py():
        return pa.array([text and SPACED_WORD.findall(text) for text in texts.to_pylist()], pa.list_(pa.binary()))
    return pc.split_pattern(texts, " ")


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece model file whose text is taken as it is."""

    numbers: dict[str, int]
    scores: dict[str, float]
    bytes_at: int  # number of the piece for byte 0
    frequent: pa.Array = field(default_factory=lambda: pa.array([], pa.binary()))  # words after one space
    spelled: pa.Array = field(default_factory=lambda: pa.array([], pa.list_(pa.int32())))  # their piece numbers
    atoms: dict[str, list[int]] = field(default_factory=dict)  # piece numbers of frequent atoms

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        numbers = {model.id_to_piece(i): i for i in plain}
        return cls(numbers, {p: model.get_score(i) for p, i in numbers.items()}, model.piece_to_id("<0x00>"))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.scores.items()), "piece string, score double")

    def spell(self, parts: str) -> list[int]:
        """Piece numbers of ``parts``; a character that is no piece gives its UTF-8 bytes' pieces."""
        made: list[int] = []
        for part in parts.split("\n"):
            number = self.numbers.get(part)
            made += [number] if number is not None else [self.bytes_at + b for b in part.encode()]
        return made

    def control(self, character: str) -> list[int]:
        """Numbers of a control character, as its own piece or as its byte."""
        if character == OWN_MARK:
            return [self.bytes_at + b for b in SPACE.encode()]
        return [self.numbers.get(character, self.bytes_at + ord(character))]

    def join_atoms(self, word: str, atoms: dict[str, list[int]]) -> list[int]:
        """Piece numbers of a word whose atoms are frequent or in ``atoms``."""
        split = split_atoms(word)
        if len(split) == 1 and split[0] in atoms:
            return atoms[split[0]]
        return [i for atom in split for i in (self.control(atom) if is_control(atom) else self.merge(atom) if len(atom) > LONGEST
                                              else self.atoms.get(atom) or atoms[atom])]

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """The rank and the piece of each two pieces that are one together."""
        ranks = {piece: rank for rank, piece in enumerate(sorted(self.numbers, key=self.scores.__getitem__, reverse=True))}
        return {(self.numbers[piece[:i]], self.numbers[piece[i:]]): (ranks[piece], number) for piece, number in self.numbers.items()
                for i in range(1, len(piece)) if piece[:i] in self.numbers and piece[i:] in self.numbers}

    def merge(self, atom: str) -> list[int]:
        """Piece numbers of a very long atom, merged in one go."""
        no_piece = 1 << 20  # from here on, characters that are no piece
        merged = merge_pairs([self.numbers.get(c, no_piece + ord(c)) for c in atom], self._merges)
        return [i for t in merged for i in ([t] if t < no_piece else [self.bytes_at + b for b in chr(t - no_piece).encode()])]

    def unknown_words(self, texts: pa.Array) -> tuple[list[int], list[str]]:
        """Words of ``texts`` that are not frequent, each with the place of its text."""
        words = split_words(texts)
        unknown = pc.is_null(pc.index_in(words.values, self.frequent))
        return pc.list_parent_indices(words).filter(unknown).to_numpy().tolist(), as_strings(words.values.filter(unknown))

    def encode(self, texts: pa.Array, atoms: dict[str, list[int]]) -> pa.ListArray:
        """Piece numbers of UTF-8 texts; ``atoms`` has all atoms that are not frequent."""
        words = split_words(texts)
        at = pc.index_in(words.values, self.frequent)
        unknown = pc.is_null(at)
        own = [self.join_atoms(word, atoms) for word in as_strings(words.values.filter(unknown))]
        at = pc.replace_with_mask(at, unknown, pa.array(range(len(self.frequent), len(self.frequent) + len(own)), pa.int32()))
        spelled = pa.concat_arrays([self.spelled, pa.array(own, self.spelled.type)]).take(at)
        return pa.ListArray.from_arrays(spelled.offsets.take(words.offsets), spelled.values)

    def decode(self, encoded: pa.ListArray) -> list[bytes]:
        """The texts that lists of piece numbers stand for."""
        spoken = self._spoken.take(encoded.values)
        ends = np.frombuffer(spoken.buffers()[1], np.int64)[encoded.offsets.to_numpy()].tolist()
        text = memoryview(spoken.buffers()[2] or b"")
        return [bytes(text[start + 1:end]) for start, end in zip(ends, ends[1:])]  # without the space before the text

    @cached_property
    def _spoken(self) -> pa.Array:
        table = [b""] * (max(max(self.numbers.values()), self.bytes_at + 255) + 1)
        for piece, i in self.numbers.items():
            table[i] = piece.replace(SPACE, " ").encode()
        for byte in range(256):
            table[self.bytes_at + byte] = bytes([byte])
        return pa.array(table, pa.large_binary())


def learn_frequent(docs: DataFrame, vocabulary: Vocabulary, sample_docs: int = 20_000, words: int = 200_000,
                   atoms: int = 250_000) -> None:
    """Have ``vocabulary`` know the most frequent words and atoms of about ``sample_docs`` documents.

    The atoms of frequent words are known as well.  All bounds only decide what is looked up and what is joined, not the result.
    """
    spark = docs.sparkSession
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def count(batch: pa.RecordBatch) -> Iterable[dict]:
        seen: Counter = Counter()
        for text in utf8(batch.column(0)):
            seen.update((text or b"").split(b" "))
        yield {"word": list(seen), "n": list(seen.values())}

    sample = map_batches(docs.where(draw < sample_docs / max(1, docs.count())), ["text"], count, "word binary, n long")
    counted = sample.where("length(word) > 0").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()

    def count_atoms(batch: pa.RecordBatch) -> Iterable[dict]:
        seen: Counter = Counter()
        for word, n in zip(as_strings(binary(batch.column(0))), batch.column(1).to_pylist()):
            for atom in split_atoms(word):
                if is_looked_up(atom):
                    seen[atom] += n
        yield {"word": list(seen), "n": list(seen.values())}

    # Many rare words may share an atom that is no part of any frequent word.
    shared = (map_batches(counted, ["word", "n"], count_atoms, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "word").limit(atoms).select("word").toArrow().column(0).to_pylist())
    top = (counted.orderBy(F.desc("n"), "word").limit(words).select("word").toArrow().column(0).combine_chunks())
    distinct = sorted({atom for word in as_strings(top) for atom in split_atoms(word) if is_looked_up(atom)}.union(shared))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = spark.createDataFrame(pa.table({"word": pa.array(distinct, pa.string())})).repartition(slices, "word")
    solved = segment(table, vocabulary.table(spark)).toArrow()
    vocabulary.atoms = {word.as_py(): vocabulary.spell(parts.as_py()) for word, parts in zip(solved.column("word"), solved.column("parts"))}
    vocabulary.frequent = top
    vocabulary.spelled = pa.array([vocabulary.join_atoms(word, vocabulary.atoms) for word in as_strings(top)], pa.list_(pa.int32()))


def document_keys(batch: pa.RecordBatch) -> list[int]:
    """The id of each row, or a hash of its text where it has none."""
    return [key if key is not None else xxhash.xxh64_intdigest(text.as_py() or "") >> 1 for key, text in zip(batch.column(0).to_pylist(), batch.column(1))]


def learn_compression(docs: DataFrame, sample_docs: int = 2000) -> bytes | None:
    """What about ``sample_docs`` texts have in common, so that single texts compress well; None for too few texts."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("compression")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    texts = docs.where(draw < sample_docs / max(1, docs.count())).select(F.substring("text", 1, 10_000).alias("text")).where("text > ''")
    try:
        return zstandard.train_dictionary(112_640, [text.encode() for text in texts.toArrow().column(0).to_pylist()]).as_bytes()
    except zstandard.ZstdError:
        return None


def rare_atoms(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word, keys``: atoms that ``vocabulary`` does not know, and the keys of documents with them."""
    def find(batch: pa.RecordBatch) -> Iterable[dict]:
        keys, held = document_keys(batch), {}
        for place, word in zip(*vocabulary.unknown_words(binary(batch.column(1)))):
            for atom in split_atoms(word):
                if atom not in vocabulary.atoms and is_looked_up(atom):
                    held.setdefault(atom, set()).add(keys[place])
        yield {"word": list(held), "keys": list(map(list, held.values()))}

    return map_batches(docs, ["doc_id", "text"], find, "word string, keys array<long>")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """``doc_id, ids, n_tokens, round_trip`` for every row of ``docs``, from its whole text.

    ``ids`` are the piece numbers, empty for null and empty texts; ``round_trip`` says whether
    decoding them gives the text again.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    vocabulary = vocabulary or Vocabulary.load()
    learn_frequent(docs, vocabulary)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = learn_compression(docs)

    def squeeze(batch: pa.RecordBatch) -> Iterable[dict]:
        zip_up = zstandard.ZstdCompressor(3, dict_data=common and zstandard.ZstdCompressionDict(common)).compress
        yield {"doc_id": batch.column(0), "key": document_keys(batch),
               "text": [None if text is None else zip_up(text) for text in utf8(batch.column(1))]}

    def assemble(batch: pa.RecordBatch) -> Iterable[dict]:
        unzip = zstandard.ZstdDecompressor(dict_data=common and zstandard.ZstdCompressionDict(common)).decompress
        for i in range(0, batch.num_rows, BATCH):
            doc_ids, zipped, solved = batch.slice(i, BATCH).columns
            texts = [unzip(text) if text else b"" for text in zipped.to_pylist()]
            atoms = {parts.replace("\n", ""): vocabulary.spell(parts) for parts in solved.flatten().to_pylist()}
            ids = vocabulary.encode(pa.array(texts, pa.binary()), atoms)
            yield {"doc_id": doc_ids, "ids": ids, "n_tokens": pc.list_value_length(ids),
                   "round_trip": list(map(eq, vocabulary.decode(ids), texts))}

    # An atom is here because it is itself rare in the sample, so its list of documents is short.
    rest = (rare_atoms(docs, vocabulary).repartition(slices, "word")
            .groupBy("word").agg(F.flatten(F.collect_list("keys")).alias("keys")))
    solved = segment(rest, vocabulary.table(spark))
    by_document = (solved.select(F.explode("keys").alias("key"), "parts").repartition(slices, "key")
                   .groupBy("key").agg(F.collect_set("parts").alias("parts")))
    texts = map_batches(docs, ["doc_id", "text"], squeeze, "doc_id long, key long, text binary")
    return map_batches(texts.join(by_document, "key", "left"), ["doc_id", "text", "parts"], assemble,
                       "doc_id long, ids array<int>, n_tokens long, round_trip boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece numbers."""
    return encode_documents(read_table(spark, data_dir, "documents"))
