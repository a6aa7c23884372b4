"""SentencePiece encoding and decoding in numpy, for whole batches of texts at once.

A batch's texts are split into words, and each different word is encoded once.
Words of equal length advance together, and the hashes of their substrings
probe the sorted hashes of the pieces. What follows depends on the vocabulary:

* unigram: a Viterbi search keeps, for every word and position, the best-scored
  way to get there and where its last piece starts. Of paths with equal scores
  the one with the longest last piece wins; sums are in double precision, so
  paths that differ only in the order of their pieces can fall out otherwise
  than in the original library, which sums in single precision.
* byte-pair encoding: each round merges the best pair of neighbours in every
  word. Long words take their pairs from a heap, one word at a time, so that
  time grows nearly in proportion to their length.

Characters without a piece become one piece per UTF-8 byte. In a vocabulary
without bytes, each run of them becomes the unknown piece.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.byte_hashes import BASE, mixed
from postlens.llm.expressions import read_table

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
# Pieces hold blanks only in front, so no piece crosses these bounds.
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
WORDS_AT_ONCE = 1 << 14
# A task remembers the pieces of words of this many characters in all, then starts anew.
REMEMBERED = 1 << 21
# Rounds of merges cost time in the square of a word's length; longer words use the heap.
LONG_WORD = 200
# A character without a piece scores this much less than the worst piece of a unigram vocabulary.
UNKNOWN_PENALTY = 10.0


class Pieces:
    """A SentencePiece vocabulary as sorted arrays."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model = SentencePieceProcessor(model_file=model_file)
        kind = ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type
        if kind not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError(f"neither a unigram nor a byte-pair vocabulary: {model_file}")
        self.unigram = kind == TrainerSpec.UNIGRAM
        self.unknown = model.unk_id()
        ids = range(model.vocab_size())
        self.names = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.longest = max(len(self.names[i]) for i in plain)
        hashes = mixed(np.array([self._hash(self.names[i]) for i in plain], np.uint64))
        order = np.argsort(hashes)
        # One more entry than hashes: place -1 stands for "no piece".
        self.hashes, self.ids = hashes[order], np.append(np.array(plain, np.int32)[order], np.int32(-1))
        # Whether any piece's hash starts with these bits: most substrings are no piece and need no search.
        self.some = np.zeros(1 << 22, bool)
        self.some[hashes >> np.uint64(42)] = True
        self.scores = np.array([model.get_score(int(i)) for i in self.ids[:-1]] + [-np.inf])
        self.plain = {self.names[i]: (model.get_score(i), i) for i in plain}
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        values = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else n.replace(BLANK, " ").encode() for i, n in zip(ids, self.names, strict=True)]
        self.values, lengths = np.frombuffer(b"".join(values), np.uint8), np.array([len(v) for v in values])
        self.value_start = np.append(0, np.cumsum(lengths))
        self.known: dict[str, bytes] = {}
        self.known_size = 0

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for character in piece:
            value = (value * int(BASE) + ord(character) + 1) % (1 << 64)
        return value

    def places(self, points: np.ndarray) -> np.ndarray:
        """For equally long words (rows of code points): each substring's place among the pieces, by word, start and width."""
        count, length = points.shape
        widths = min(length, self.longest)
        places = np.full((count, length, widths + 1), -1, np.int32)
        hashes = np.zeros((count, length), np.uint64)
        for width in range(1, widths + 1):
            hashes = hashes[:, : length - width + 1] * BASE + points[:, width - 1 :] + np.uint64(1)
            probes = mixed(hashes)
            row, start = np.nonzero(self.some[probes >> np.uint64(42)])
            probes = probes[row, start]
            at = np.minimum(np.searchsorted(self.hashes, probes), len(self.hashes) - 1)
            hit = self.hashes[at] == probes
            places[row[hit], start[hit], width] = at[hit]
        return places

    def searched(self, places: np.ndarray) -> np.ndarray:
        """Where the best path's pieces end that start at each position of each word; inside a piece, the position itself."""
        count, length, widths = places.shape
        rows = np.arange(count)
        best, back = np.zeros((count, length + 1)), np.zeros((count, length + 1), np.int32)
        unknown = self.scores[:-1].min() - UNKNOWN_PENALTY
        for end in range(1, length + 1):
            # From the longest last piece to the shortest: the longest of equals wins.
            width = np.arange(min(end, widths - 1), 0, -1)
            scores = self.scores[places[:, end - width, width]]
            scores[:, -1] = np.where(np.isinf(scores[:, -1]), unknown, scores[:, -1])
            scores += best[:, end - width]
            choice = scores.argmax(1)
            best[:, end], back[:, end] = scores[rows, choice], end - width[choice]
        ends, at = np.tile(np.arange(length), (count, 1)), np.full(count, length)
        while rows.size:
            start = back[rows, at]
            ends[rows, start] = at
            rows, at = rows[start > 0], start[start > 0]
        return ends

    def merged(self, places: np.ndarray) -> np.ndarray:
        """The same for the pieces that merging leaves."""
        count, length, widths = places.shape
        start, ends = np.arange(length), np.tile(np.arange(1, length + 1), (count, 1))
        rows = np.arange(count)
        while rows.size:
            # The best-scored pair of neighbouring pieces in each word, the leftmost of equals, becomes one piece.
            after = np.take_along_axis(np.hstack((ends[rows], np.full((len(rows), 1), -1))), ends[rows], 1)
            width = after - start
            fits = (ends[rows] > start) & (after > 0) & (width < widths)
            pair = self.scores[places[rows[:, None], start, np.where(fits, width, 0)]]
            best = pair.argmax(1)
            more = pair[np.arange(len(rows)), best] > -np.inf
            rows, best, after = rows[more], best[more], after[more]
            middle = ends[rows, best]
            ends[rows, best] = after[np.arange(len(rows)), best]
            ends[rows, middle] = middle  # no piece starts here any more
        return ends

    def merge_long(self, word: str) -> bytes:
        """Piece ids of one word, whose best pair always lies on top of a heap."""
        length = len(word)
        ends, before = list(range(1, length + 1)), list(range(-1, length))
        heap: list[tuple[float, int, int, int]] = []

        def propose(start: int, middle: int) -> None:
            if start >= 0 and middle < length and (piece := self.plain.get(word[start : ends[middle]])):
                heapq.heappush(heap, (-piece[0], start, middle, ends[middle]))

        for start in range(length - 1):
            propose(start, start + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], before[end] = end, -1, start
                propose(before[start], start)
                propose(start, end)
        ids, start = [], 0
        while start < length:
            piece = self.plain.get(word[start : ends[start]])
            ids += [piece[1]] if piece else self.spelled(word[start])
            start = ends[start]
        return np.array(ids, np.int32).tobytes()

    def spelled(self, character: str) -> list[int]:
        """The pieces of a character's bytes, or the unknown piece."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Piece ids of each word, as 32-bit integers in one byte string."""
        out = [b""] * len(words)
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for length, same in by_length.items():
            if length > LONG_WORD and not self.unigram:
                for i in same:
                    out[i] = self.merge_long(words[i])
                continue
            step = max(1, WORDS_AT_ONCE // length)
            for first in range(0, len(same), step):
                part = same[first : first + step]
                points = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), "<u4").reshape(len(part), length)
                places = self.places(points)
                ends = self.searched(places) if self.unigram else self.merged(places)
                row, start = np.nonzero(ends > np.arange(length))
                path = self.ids[places[row, start, ends[row, start] - start]]
                stops = np.cumsum(np.bincount(row, minlength=len(part)))
                flat, unmatched = path.tobytes(), set(row[path < 0].tolist())
                for k, (i, stop) in enumerate(zip(part, stops.tolist(), strict=True)):
                    first_piece = int(stops[k - 1]) if k else 0
                    out[i] = flat[4 * first_piece : 4 * stop]
                    if k in unmatched:
                        spelling = []
                        for at, piece in zip(start[first_piece:stop].tolist(), path[first_piece:stop].tolist(), strict=True):
                            spelling += [piece] if piece >= 0 else self.spelled(words[i][at])
                        out[i] = np.array(spelling, np.int32).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; a blank is put in front, as the models expect."""
        split = [WORD.findall((" " + text).replace(" ", BLANK)) if text else [] for text in texts]
        if self.known_size > REMEMBERED:
            self.known, self.known_size = {}, 0
        words = list({word for text in split for word in text if word not in self.known})
        self.known.update(zip(words, self.encode_words(words), strict=True))
        self.known_size += sum(map(len, words))
        ids = [np.frombuffer(b"".join([self.known[w] for w in text]), np.int32) for text in split]
        if self.bytes:
            return ids
        return [x[(x != self.unknown) | (np.append(-1, x[:-1]) != self.unknown)] if x.size else x for x in ids]

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 bytes of a text, without the blank that encoding put in front."""
        start, length = self.value_start[ids], self.value_start[ids + 1] - self.value_start[ids]
        shift = np.repeat(start - (np.cumsum(length) - length), length)
        return self.values[np.arange(len(shift)) + shift].tobytes()[1:]


@functools.cache
def vocabulary(model_file: str) -> Pieces:
    """The pieces of a model file, read once per Python worker."""
    return Pieces(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of the whole text; none for a null or empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = pieces.encode([x or "" for x in part.column("text").to_pylist()])
                ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column("doc_id"), values], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, put together again from the pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in batches:
            ids = batch.column("ids")
            texts = [pieces.decode(x.values.to_numpy(zero_copy_only=False)).decode("utf-8", "replace") if x.is_valid else None for x in ids]
            yield pa.record_batch([batch.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, with a digest of the text that they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    decoded = decode(encode(read_table(spark, folder, "documents"), model_file), model_file)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))
