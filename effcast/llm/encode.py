"""Token ids of whole texts from public tokenizers, inside tasks.

Tokenizer files have a fixed size.  They are read once where the job starts and
travel with the task, so executors need no copy.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: White space beyond ASCII's splits texts in other places, so texts with it are encoded whole.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
SPACE = frozenset(" \t\n\r\f\v")
#: Distinct pieces that a worker remembers before it forgets the older half, the longest that it keeps, and new ones
#: encoded together.
REMEMBERED, LONGEST, TOGETHER = 500_000, 64, 50


def kept_by_worker(spark: SparkSession, make: Callable) -> Callable:
    """A function that returns what ``make`` makes, once in each Python worker, which keeps it for later tasks."""
    kept = spark.sparkContext.broadcast({})  # each worker process has one copy of a broadcast value

    def get():
        if not kept.value:
            kept.value["made"] = make()
        return kept.value["made"]

    return get


def distinct_pieces(data: bytes, bounds: np.ndarray) -> pa.DictionaryArray:
    """The pieces of ``data`` from each bound to the next."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()


def remembered(known: dict, pieces: pa.DictionaryArray, make: Callable[[list[str]], Iterable]) -> list:
    """What ``make`` gives for each distinct piece; it is only asked for those that aren't ``known``, which then are."""
    if len(known) > REMEMBERED:
        for piece in list(islice(known, len(known) // 2)):
            del known[piece]
    distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    found = list(map(known.get, distinct))
    unknown = [place for place, made in enumerate(found) if made is None]
    for place, made in zip(unknown, make([distinct[place].decode() for place in unknown])):
        found[place] = made
        if len(distinct[place]) <= LONGEST:  # long pieces hardly return
            known[distinct[place]] = made
    return found


class ByteLevelEncoder:
    """Ids of a byte-level BPE tokenizer, as little-endian unsigned 32-bit integers.

    Byte-level BPE never merges from other characters into white space, or from a
    letter or digit into punctuation.  Texts are cut there, and a piece that
    returns is encoded once.  ``plain`` takes the names of special tokens inside
    texts for ordinary text.
    """

    def __init__(self, model: bytes, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share a machine already
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.encode_special_tokens = plain
        self.sizes = np.array([len(token) for token in self.token_bytes()])
        self.known: dict[bytes, bytes] = {}
        named = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        marks = set(string.punctuation) - set(named)  # names of special tokens stay in one piece
        words = set(string.ascii_letters + string.digits)
        chars = [chr(byte) for byte in range(256)]
        # A text is cut between two bytes if the first one's entry in `before` shares a bit with the second one's in `after`.
        self.before = bytes(0 if char in SPACE else 3 if char in words else 1 for char in chars)
        self.after = bytes(1 if char in SPACE else 2 if char in marks else 0 for char in chars)

    def encode(self, texts: list[str]) -> list[bytes]:
        encoded = [text.encode() for text in texts]
        data, ends = b"".join(encoded), np.cumsum([0, *map(len, encoded)])
        cuts = np.zeros(len(data) + 1, dtype=np.uint8)
        before, after = (np.frombuffer(data.translate(table), dtype=np.uint8) for table in (self.before, self.after))
        np.bitwise_and(before[:-1], after[1:], out=cuts[1:-1])
        for text, start, end in zip(texts, ends.tolist(), ends[1:].tolist()):
            if not text.isascii() and OTHER_SPACE.search(text):
                cuts[start:end] = 0
        cuts[ends] = 1
        bounds = np.flatnonzero(cuts)
        pieces = distinct_pieces(data, bounds)
        ids = pa.array(remembered(self.known, pieces, self.encode_new), pa.large_binary())
        by_text = pa.LargeListArray.from_arrays(np.searchsorted(bounds, ends), ids.take(pieces.indices))
        return pc.binary_join(by_text, pa.scalar(b"", pa.large_binary())).to_pylist()

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        words = [piece[:1] in SPACE and not piece[-1:].isspace() for piece in pieces]
        others = iter(map(self._ids, self._encodings([piece for piece, word in zip(pieces, words) if not word])))
        found = iter(self._encode_words(list(compress(pieces, words))))
        return [next(found if word else others) for word in words]

    def _encodings(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    @staticmethod
    def _ids(encoding) -> bytes:
        return array("I", encoding.ids).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode many pieces that start with white space and end without it as one text, and cut that where they end."""
        joined = ["".join(words[i:i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        ids = b"".join(map(self._ids, self._encodings(joined)))
        token_ends = np.cumsum(self.sizes[np.frombuffer(ids, dtype=np.uint32)])
        word_ends = np.cumsum([len(word.encode()) for word in words])
        cuts = [0, *(4 * np.searchsorted(token_ends, word_ends) + 4).tolist()]
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
        out = [b""] * self.tokenizer.get_vocab_size()
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if all(char in byte_of for char in token):
                out[number] = bytes(byte_of[char] for char in token)
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            out[number] = token.content.encode()
        return out


class PieceEncoder:
    """Ids of a sentence-piece tokenizer, which puts a space before each text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.processor.encode(texts, num_threads=1)]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for: ``<0xHH>`` is one byte, U+2581 a space; control tokens have none."""
        pieces = self.processor
        return [b"" if pieces.is_control(i) or pieces.is_unknown(i)
                else bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


def token_serializer(spark: SparkSession, model: bytes, end: int,
                     kind: str = "<u4") -> Callable[[], Callable[[list], list[bytes]]]:
    """Serializer of texts, null ones as empty, to the ids of a byte-level BPE tokenizer and an ``end`` id.

    ``kind`` is the type of a written id; two bytes hold vocabularies of up to 65,536 tokens.
    """
    closing, kept = array("I", [end]).tobytes(), kept_by_worker(spark, lambda: ByteLevelEncoder(model))

    def start():
        encoder = kept()
        if len(encoder.sizes) > np.iinfo(kind).max + 1:
            raise ValueError(f"ids of {len(encoder.sizes)} tokens don't fit {kind}")
        written = lambda ids: np.frombuffer(ids + closing, dtype=np.uint32).astype(kind).tobytes()
        return lambda texts: [written(ids) for ids in encoder.encode([text or "" for text in texts])]

    return start


def widened(data: bytes) -> bytes:
    """Ids written with two bytes each, with four."""
    return np.frombuffer(data, dtype="<u2").astype("<u4").tobytes()
