"""Encode texts with a merge-type sentencepiece vocabulary, and decode them again.

A text starts as single characters.  An agenda holds the adjacent pairs that together form a piece of the
vocabulary; the pair with the highest score is merged first, the leftmost of equals, and the merged piece may form
new pairs with its neighbours.  What no piece covers becomes bytes.

No piece goes on after a word into the space that follows, so the stretches between can be encoded apart, and within
them letters apart from punctuation.  A task runs the agenda only once for each of these parts that it meets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from wattlake.llm.arrays import text_blocks
from wattlake.llm.corpus import map_blocks, numbered_texts

MODEL_NAME = "piece_bpe_32k.model"
#: The mark that stands for a space in pieces.
SPACE = "▁"
#: Letters and digits, without raised and lowered ones, and all other characters.
_LETTER, _OTHER = r"[^\W_²³¹⁰-₟]", rf"(?:(?!{SPACE})[\W_²³¹⁰-₟])"
#: Words whose pieces a task remembers; then it starts anew.  Longer stretches than KEPT_CHARS are not remembered.
KEPT_WORDS, KEPT_CHARS = 600_000, 100


def default_model() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


class PieceEncoder(dict):
    """Ids of stretches of normalised text, found by merging pairs of symbols.

    The vocabulary must hold all bytes, put a mark before the text, keep all spaces, and have neither unused nor
    user-defined pieces.  `disputed` gathers stretches that the library encodes otherwise.
    """

    def __init__(self, processor):
        super().__init__()
        pieces = range(processor.get_piece_size())
        self._bytes = [i for i in pieces if processor.is_byte(i)]
        if len(self._bytes) != 256 or any(processor.is_unused(i) for i in pieces):
            raise ValueError("the vocabulary needs a piece for every byte and no unused pieces")
        if processor.normalize(" a  b ") != "  a  b ".replace(" ", SPACE):
            raise ValueError("the vocabulary must put a mark before the text and keep all spaces")
        self._processor = processor
        self._new: list[tuple[str, tuple[int, ...]]] = []
        self.disputed: set[str] = set()
        apart = set(self._bytes)
        self._ids = {processor.id_to_piece(i): i for i in pieces
                     if i not in apart and not processor.is_control(i) and not processor.is_unknown(i)}
        self._costs = {piece: -processor.get_score(i) for piece, i in self._ids.items()}
        stretches, parts = f"{SPACE}*[^{SPACE}]+|{SPACE}+", f"{SPACE}*{_LETTER}+|{SPACE}*{_OTHER}+|{SPACE}+"
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._ids):
            stretches = parts = ".+"
        elif any(re.search(f"{_LETTER}{_OTHER}|{_OTHER}{_LETTER}", piece) for piece in self._ids):
            parts = ".+"
        self._stretches, self._parts = re.compile(stretches, re.DOTALL), re.compile(parts, re.DOTALL)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        return list(chain.from_iterable(map(self.__getitem__, self._stretches_of(text))))

    def agrees(self, texts: list[str]) -> list[bool]:
        """Whether the library finds the same ids; it is asked once about every stretch encoded since the last call."""
        new, self._new = self._new, []
        plain = [stretch.removeprefix(SPACE).replace(SPACE, " ") for stretch, _ in new]
        self.disputed.update(stretch for (stretch, ids), found in zip(new, self._processor.encode(plain, num_threads=1), strict=True)
                             if list(ids) != found)
        return [not self.disputed or self.disputed.isdisjoint(self._stretches_of(text)) for text in texts]

    def _stretches_of(self, text: str) -> list[str]:
        return self._stretches.findall(self._processor.normalize(text))

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        parts = self._parts.findall(stretch)
        ids = tuple(chain.from_iterable(map(self.__getitem__, parts) if len(parts) > 1 else map(self._ids_of, self.merged(stretch))))
        if stretch[0] == SPACE and stretch != SPACE:  # other parts are seen as parts only
            self._new.append((stretch, ids))
        if len(stretch) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[stretch] = ids
        return ids

    def _ids_of(self, piece: str) -> Sequence[int]:
        return (self._ids[piece],) if piece in self._ids else [self._bytes[b] for b in piece.encode()]

    def merged(self, stretch: str) -> list[str]:
        """The pieces of a stretch when no adjacent pair can be merged any more."""
        symbols = list(stretch)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                cost = self._costs.get(piece := symbols[left] + symbols[right])
                if cost is not None:
                    heappush(agenda, (cost, left, right, piece))

        for left in range(len(symbols) - 1):
            propose(left, left + 1)
        while agenda:
            _, left, right, piece = heappop(agenda)
            # either symbol may have been merged with another since
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
            propose(before[left], left)
            propose(left, following)
        return [symbol for symbol in symbols if symbol]


def encode_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",), model_file: str | None = None) -> DataFrame:
    """(row, ids, decoded, agrees) of every document; `row` holds the columns `keep`.

    `ids` are the pieces of the whole text without begin or end marks, `decoded` what the sentencepiece library makes
    of them.  `agrees` is false if the library itself would encode a stretch of the text otherwise, which no text
    should show.  A null text is empty and has no ids.  Repeated rows give equal rows.
    """
    with open(model_file or default_model(), "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        encoder = PieceEncoder(processor)
        for rows, _ in text_blocks(batches):
            texts = rows.column("text").to_pylist()
            found = [encoder.encode(text) for text in texts]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.array(np.fromiter(chain.from_iterable(found), np.int32, int(offsets[-1])))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.ListArray.from_arrays(pa.array(offsets), ids),
                 pa.array([processor.decode(ids) for ids in found], pa.string()), pa.array(encoder.agrees(texts))],
                ["row", "ids", "decoded", "agrees"])

    texts = numbered_texts(docs, keep)
    return map_blocks(texts, encode, StructType([
        texts.schema["row"], StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType()),
        StructField("agrees", BooleanType())]))
