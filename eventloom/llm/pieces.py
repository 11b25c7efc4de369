"""SentencePiece encoding and decoding as a streaming Viterbi search with a bounded window.

The vocabulary is that of a byte-fallback BPE model.  The search runs over the characters of a text and
keeps, for every boundary in its window, the one piece that may end there: the piece that the model's own
merge order leaves in place next to the piece before it.  Paths that start from different boundaries soon
lead back to a common one.  Whenever they do, the ids up to that boundary are final and are written out,
so memory depends on the longest piece and not on the text.

Where no piece of the vocabulary runs from a word into the space or punctuation after it, the search always
converges there.  That makes the ids of a word independent of its surroundings, and they are remembered.
The search of a word that is a remembered one and one piece more only has to look at that piece.

Results for odd rows: null gives null; an empty text has no ids; characters outside the vocabulary become
bytes; texts without any space are searched through the window.  Decoding restores the text exactly, but
for the character U+2581, which the model itself uses for a space.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"

#: A word with the spaces and marks before it.  It ends before a space, at a line end, and where an ASCII mark
#: follows a Latin letter or digit.
_LATIN, _OTHER = "A-Za-z0-9À-ɏ", r"[^\x00-\x7FÀ-ɏ▁]"
_BEGINNING = rf"[^{SPACE}\n{_LATIN}]*[{_LATIN}]*"
_WORDS = re.compile(rf"\n|{SPACE}*{_BEGINNING}(?:{_OTHER}{_BEGINNING})*")
#: Longer words are searched without being remembered.
_LONGEST_REMEMBERED = 40
_REMEMBERED = 200_000
PART_TEXTS = 200


class Remembered(dict):
    """Results of ``find`` for short words: those met lately, and those met before them."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.find(word)
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class PieceCoder:
    """Encoder and decoder over the vocabulary of a serialised model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        m, size = self.model, self.model.get_piece_size()
        special = {i for i in range(size) if m.is_control(i) or m.is_unknown(i) or m.is_unused(i) or m.is_byte(i)}
        self.ids = {m.id_to_piece(i): i for i in range(size) if i not in special}
        self.rank = {piece: -m.get_score(i) for piece, i in self.ids.items()}
        self.independent = all(map(_WORDS.fullmatch, self.ids))
        self.longest = max(map(len, self.ids))
        self.byte_ids = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.grown: dict[str, tuple | None] = {}
        #: For a piece, whether another may follow it; bounded by the pairs of the vocabulary that occur.
        self.fits: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.packed = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        self.pieces = {i: piece for piece, i in self.packed.items()}
        self.words = Remembered(self.word)
        self.decoded = [b"" if i in special else m.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for byte, i in enumerate(self.byte_ids):
            self.decoded[i] = bytes([byte])

    def merged(self, text: str) -> tuple[list[str], list[str], list[str]]:
        """Pieces of a short text by the model's merge order: best rank first, leftmost on ties.

        Also the forms that the first and the last piece went through, from one character on.
        """
        parts = list(text)
        firsts, lasts = parts[:1], parts[-1:]
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                firsts.append(parts[0])
            if i == len(parts) - 1:
                lasts.append(parts[-1])
        return parts, firsts, lasts

    def growth(self, piece: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]] | None:
        """Ranks and forms of the piece's first and last part while it is built; null if it never is."""
        if piece not in self.grown:
            parts, firsts, lasts = self.merged(piece)
            self.grown[piece] = None if len(parts) > 1 else tuple(
                [*((self.rank.get(form, -1.0), form) for form in forms), (np.inf, "")] for forms in (firsts, lasts))
        return self.grown[piece]

    def adjacent(self, left: str, right: str) -> bool:
        """Whether the merge order leaves these two pieces side by side.

        It does unless, at some point, the parts at the seam would merge before either grows on its own side.
        """
        lasts, firsts = self.growth(left)[1], self.growth(right)[0]
        i = j = 0
        while True:
            seam, grow_left, grow_right = self.rank.get(lasts[i][1] + firsts[j][1], np.inf), lasts[i + 1][0], firsts[j + 1][0]
            if seam < grow_left and seam <= grow_right:
                return False
            if grow_left == grow_right == np.inf:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def fits_after(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``last``, which is empty at the start of a text."""
        fit = self.growth(piece) is not None and (not last or self.adjacent(last, piece))
        self.fits[last][piece] = fit
        return fit

    def search(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, each as soon as it is certain.

        Only one piece may end at a boundary, so the shorter ones are tried first and the others are left out.
        """
        ids, fits, done, length = self.ids, self.fits, 0, 4 * self.longest
        # For each boundary of the window, the piece that ends there and which pieces may follow it.
        ending, following = [""], [fits[""]]
        while done < len(text):
            window = text[done:done + length]
            for end in range(len(ending), len(window) + 1):
                start = end
                while start:
                    start -= 1
                    piece = window[start:end]
                    fit = following[start].get(piece)
                    if fit is None and (piece in ids or start == end - 1):
                        fit = self.fits_after(ending[start], piece)
                    if fit:
                        ending.append(piece)
                        following.append(fits[piece])
                        break
            at = settled = len(window) if done + len(window) == len(text) else self.common_boundary(ending)
            path = []
            while at:
                path.append(ending[at])
                at -= len(ending[at])
            yield from reversed(path)
            done += settled
            del ending[:settled], following[:settled]
            # Without a common boundary the window grows.
            length = 4 * self.longest if settled else 2 * length

    def common_boundary(self, ending: list[str]) -> int:
        """The last boundary of the window that every path that can still go on leads through."""
        open_ends = set(range(max(0, len(ending) - self.longest), len(ending)))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(max(0, latest - len(ending[latest])))
        return open_ends.pop()

    def word(self, word: str) -> bytes:
        """Ids of a word as packed 32-bit integers."""
        return self.lengthened(word) or self.packed_ids(self.search(word))

    def packed_ids(self, pieces: Iterable[str]) -> bytes:
        ids: list[int] = []
        for piece in pieces:
            found = self.ids.get(piece)
            ids.extend([self.byte_ids[b] for b in piece.encode()] if found is None else [found])
        return array("i", ids).tobytes()

    def lengthened(self, word: str) -> bytes | None:
        """Ids of a word that is a remembered one and one piece more, if that piece may end there."""
        for start in range(len(word) - 1, max(0, len(word) - self.longest - 1), -1):
            piece = word[start:]
            if piece in self.ids:
                known = self.words.get(word[:start])
                last = known and self.pieces.get(known[-4:])
                if last:
                    fit = self.fits[last].get(piece)
                    if self.fits_after(last, piece) if fit is None else fit:
                        return known + self.packed[piece]
        return None

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as the model's own library gives them."""
        if not text:
            return np.empty(0, np.int32)
        text = SPACE + text.replace(" ", SPACE)
        words = _WORDS.findall(text) if self.independent else [text]
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids from :meth:`encode`."""
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def coder_for(model: bytes) -> PieceCoder:
    """The coder of a model, kept with its remembered words for the life of a worker."""
    return PieceCoder(model)


def read_model(path: str | None = None) -> bytes:
    """A serialised model; by default the BPE model in the folder that ``TOKENIZER_DIR`` names.

    It is read where the job starts and travels with the functions below, so executors need no file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def packed(ids: list[int] | None) -> np.ndarray | None:
    """Ids in 4 bytes each, since a batch holds those of thousands of texts."""
    return None if ids is None else np.array(ids, np.int32)


def encode_pieces(text: Column, model: bytes) -> Column:
    """Piece ids of ``text`` as ``array<int>``."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = coder_for(model)
        for texts in batches:
            for start in range(0, len(texts), PART_TEXTS):
                yield texts.iloc[start:start + PART_TEXTS].map(lambda text: packed(coder.encode(text)), na_action="ignore")

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of an ``array<int>`` of piece ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = coder_for(model)
        for rows in batches:
            yield rows.map(coder.decode, na_action="ignore")

    return decode(ids)


def with_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with the piece ids of their texts as ``piece_ids``, in place of any such column."""
    return docs.withColumn("piece_ids", encode_pieces(F.col("text"), read_model()))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    model = read_model()

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = coder_for(model)
        for batch in batches:
            # A batch holds thousands of texts; small parts keep few of their ids at a time.
            for start in range(0, len(batch), PART_TEXTS):
                part = batch.slice(start, PART_TEXTS)
                ids, exact = [], []
                for text in part.column("text"):
                    text = text.as_py()
                    found = None if text is None else coder.encode(text)
                    exact.append(found is None or coder.decode(found) == text)
                    ids.append(packed(found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(exact)], ["doc_id", "piece_ids", "exact"])

    coded = docs.mapInArrow(code, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>, exact boolean")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "exact")
