"""Token ids of texts under a SentencePiece BPE model, and texts from ids.

Merging pieces step by step takes time that grows faster than the length of a
word.  Here a word is read once from left to right instead.  For every prefix
there is exactly one piece that can end its encoding: of the pieces an automaton
finds to end there, the one that the model would leave standing next to the last
piece of the prefix before it.  Those last pieces are stored, and following them
back from the end of the word gives its ids.
"""

from __future__ import annotations

import re
from array import array
from functools import cache, lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Words of up to so many characters, and pairs of pieces, remembered by each Python worker: some 60 MB in all.
#: Others are worked out again.
WORD_CACHE, LONGEST = 1 << 17, 32
PAIR_CACHE = 1 << 17


class PrefixTable:
    """Encoder for one model file.

    Pieces may hold the space mark only in front (runs of marks included), as
    trained by default; another model is refused.
    """

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(self.model.vocab_size()) if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.pieces = {self.model.id_to_piece(i): i for i in ids}
        self.costs = {piece: -self.model.get_score(i) for piece, i in self.pieces.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the model has pieces that reach across words")
        self.automaton = Automaton()
        for piece in self.pieces:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words = re.compile(self._word_pattern())
        self.stay_apart = lru_cache(PAIR_CACHE)(self._stay_apart)
        self.known_word_ids = lru_cache(WORD_CACHE)(self._word_ids)

    def _word_pattern(self) -> str:
        """Pattern of a word with the marks of the spaces before it, or of the marks at the end of a text.

        Words also end where no piece reaches across: around line ends, and between a
        letter or digit and the punctuation that no piece joins to one.
        """
        joined = {pair for piece in self.pieces for pair in zip(piece, piece[1:], strict=False) if pair[0] != SPACE}
        # Larger characters would keep the pattern from using one table look-up for each character.
        stops = {c for piece in self.pieces for c in piece
                 if c < "\U00010000" and not (c.isalpha() or c.isdecimal() or c == SPACE)}
        while bound := {b for a, b in joined if b in stops and a not in stops}:
            stops -= bound
        line_end = "" if any("\n" in piece for piece in self.pieces) else "\n"
        marks = re.escape("".join(sorted(stops)))
        inner = f"[^{SPACE}{line_end}{marks}]"
        return "|".join([f"{SPACE}*{inner}+", *([f"{SPACE}*[{marks}]+{inner}*"] if marks else []), f"{SPACE}+|\n"])

    def merged(self, text: str) -> list[str]:
        """Pieces left when the best-scored neighbours, leftmost first, are merged until none fit."""
        parts = list(text)
        costs = [self.costs.get(a + b, inf) for a, b in zip(parts, parts[1:], strict=False)]
        while costs and (least := min(costs)) < inf:
            i = costs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = self.costs.get(parts[i - 1] + parts[i], inf)
            if i < len(costs):
                costs[i] = self.costs.get(parts[i] + parts[i + 1], inf)
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the model leaves two pieces next to each other as they are."""
        return left + right not in self.pieces and self.merged(left + right) == [left, right]

    def _outside(self, char: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, or the unknown id in a model without byte pieces."""
        ids = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in char.encode()]
        unknown = self.model.unk_id()
        return [unknown] if unknown in ids else ids

    def _word_ids(self, word: str) -> bytes:
        last = []  # for each prefix, the piece that ends its encoding
        for end, piece in self.automaton.iter(word):
            known = len(last)
            if end < known:
                continue
            if end > known:
                last += word[known:end]
            start = end + 1 - len(piece)
            if not start or self.stay_apart(last[start - 1], piece):
                last.append(piece)
        last += word[len(last):]
        ids, end = array("i"), len(word)
        while end:
            piece = last[end - 1]
            end -= len(piece)
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            else:
                ids.extend(reversed(self._outside(piece)))
        ids.reverse()
        return ids.tobytes()

    def word_ids(self, word: str) -> bytes:
        return self.known_word_ids(word) if len(word) <= LONGEST else self._word_ids(word)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as the sentencepiece library's ``encode`` gives them."""
        words = self.words.findall(self.model.normalize(text))
        return np.frombuffer(b"".join(map(self.word_ids, words)), dtype=np.int32)


@cache
def table(model_file: str) -> PrefixTable:
    """The encoder of a model, made once in each Python worker."""
    return PrefixTable(model_file)


@cache
def decoder(model_file: str) -> SentencePieceProcessor:
    """The library's own decoder, which needs none of the encoder's tables."""
    return SentencePieceProcessor(model_file=model_file)


def _encoded(texts: pa.Array, model_file: str) -> pa.ListArray:
    ids = [table(model_file).encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.int32)]))


def _decoded(lists: pa.Array, model_file: str) -> pa.Array:
    each = (x.values.to_numpy().tolist() if x.is_valid else [] for x in lists)
    return pa.array([decoder(model_file).decode(x) for x in each], pa.string())


def token_ids(text: Column | str, model_file: str) -> Column:
    """Ids of a text column as array<int>, without begin or end ids; NULL counts as the empty text.

    Every executor needs ``model_file`` under the same path.
    """
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _encoded(texts, model_file)

    return encoded(text)


def text_of_ids(ids: Column | str, model_file: str) -> Column:
    """Text that a column of token ids stands for; NULL and no ids give the empty text."""
    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return _decoded(lists, model_file)

    return decoded(ids)


def round_trip(text: Column | str, model_file: str) -> Column:
    """struct<ids, text>: the ids of a text column, and the text that they decode to.

    Spark would encode a text twice if both were asked for by the two functions above.
    """
    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, model_file)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model_file)], ["ids", "text"])

    return both(text)
