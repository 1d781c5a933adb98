"""SentencePiece encoding and decoding with a unigram model.

Every text is cut into the pieces with the highest sum of log scores (Viterbi).
Pieces lie in a double-array trie. Characters without a piece fall back to one
piece per byte. A blank is the whitespace marker of the pieces; a marker character
that stands in a text itself goes through bytes, so decoding gives back every text
exactly.

Pieces hold blanks only at their start, so words can be encoded apart. Each slice of
texts encodes its distinct words once, all of them in step with NumPy.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.words import mix, ranges, slices, text_buffer

MARKER = "▁"
ENCODED = "doc_id long, n_tokens long, token_ids array<int>, round_trip boolean"
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Trie:
    """A double array: from state s, byte b leads to ``base[s] + b + 1`` if ``check`` there is s."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, keys: dict[bytes, int]) -> Trie:
        """A trie that maps each key to its number."""
        nodes: dict[bytes, list[int]] = {b"": []}
        for key in keys:
            for end in range(len(key), 0, -1):
                children = nodes.setdefault(key[:end - 1], [])
                known = key[:end] in nodes
                nodes.setdefault(key[:end], [])
                if known and key[end - 1] in children:
                    break
                children.append(key[end - 1])
        size = 2 * len(nodes) + 1024
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        states, low, wide = {b"": 0}, 257, 0
        check[0] = 0
        for prefix in sorted(nodes, key=len):
            state = states[prefix]
            value[state] = keys.get(prefix, -1)
            if not nodes[prefix]:
                continue
            steps = np.sort(np.array(nodes[prefix])) + 1
            while check[low] >= 0:
                low += 1
            start, found = max(low - steps[0], wide * (len(steps) > 1)), None
            while found is None:
                if start + 1400 > len(check):
                    base, check, value = (np.append(a, np.full(len(a), fill, np.int32))
                                          for a, fill in ((base, 0), (check, -1), (value, -1)))
                fits = (check[np.arange(start, start + 1024)[:, None] + steps] < 0).all(axis=1)
                found = start + int(fits.argmax()) if fits.any() else None
                start += 1024
            if len(steps) > 1:
                wide = found
            base[state] = found
            check[found + steps] = state
            states.update((prefix + bytes([step - 1]), found + step) for step in steps.tolist())
        return cls(np.append(base, np.zeros(300, np.int32)), np.append(check, np.full(300, -1, np.int32)),
                   np.append(value, np.full(300, -1, np.int32)))

    def matches(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All keys in ``data`` as (start, length, number); one from place i ends by ``ends[i]``."""
        at, state, length, found = np.arange(len(data)), np.zeros(len(data), np.int64), 0, []
        while len(at):
            step = self.base[state] + data[at + length] + 1
            alive = self.check[step] == state
            at, state, length = at[alive], step[alive], length + 1
            number = self.value[state]
            full = number >= 0
            found.append((at[full], np.full(int(full.sum()), length), number[full]))
            inside = at + length < ends[at]
            at, state = at[inside], state[inside]
        return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: the bytes of each piece id, log scores, the trie, and the ids of the 256 byte pieces."""

    spelled: list[bytes]
    scores: np.ndarray
    trie: Trie
    byte_ids: np.ndarray

    @classmethod
    def of(cls, pieces: dict[int, str], scores: dict[int, float], byte_ids: list[int]) -> Pieces:
        """From ordinary pieces with their log scores by id, and the ids that stand for bytes 0 to 255."""
        top = max([*pieces, *byte_ids]) + 1
        spelled, values = [b""] * top, np.zeros(top)
        for i, piece in pieces.items():
            spelled[i], values[i] = piece.replace(MARKER, " ").encode(), scores[i]
            if b" " in spelled[i].lstrip(b" "):
                raise ValueError(f"piece {piece!r} has a marker behind other characters")
        for byte, i in enumerate(byte_ids):
            spelled[i], values[i] = bytes([byte]), min(scores.values(), default=0.0) - 10
        return cls(spelled, values, Trie.build({spelled[i]: i for i in pieces if spelled[i]}), np.array(byte_ids))

    @classmethod
    def load(cls, path: str) -> Pieces:
        """From a SentencePiece model file with byte pieces.

        A model that ranks its pieces (by merges) rather than scoring them gets log scores by
        Zipf's law: the piece of rank r has a probability in proportion to 1 / (r + 1).
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        byte_ids = {model.id_to_piece(i): i for i in every if model.is_byte(i)}
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(float(s).is_integer() for s in scores.values()):
            total = np.log(np.sum(1 / np.arange(1, len(plain) + 1)))
            scores = {i: -float(np.log1p(-s) + total) for i, s in scores.items()}
        return cls.of({i: model.id_to_piece(i) for i in plain}, scores, [byte_ids[f"<0x{b:02X}>"] for b in range(256)])

    def best(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of each stretch ``bounds[i]:bounds[i + 1]`` of ``data``, and the bounds of its pieces."""
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        start, length, piece = self.trie.matches(data, bounds[1:][owner])
        start = np.concatenate([np.arange(len(data)), start])
        length = np.concatenate([np.ones(len(data), np.int64), length])
        piece = np.concatenate([self.byte_ids[data], piece])
        depth = start - bounds[owner[start]]
        order = np.argsort(depth.astype(np.uint16 if depth.max(initial=0) < 1 << 16 else np.int64), kind="stable")
        start, length, piece, depth = start[order], length[order], piece[order], depth[order]
        # One slot more than bytes per stretch, for its end. Edges from one depth end in different slots,
        # but for a byte and a piece of one byte: the piece comes later and scores more.
        slot = start + owner[start]
        score = self.scores[piece]
        total = np.full(len(data) + len(sizes), -np.inf)
        total[bounds[:-1] + np.arange(len(sizes))] = 0
        through, back = np.zeros(len(total), np.int32), np.zeros(len(total), np.int64)
        cuts = np.flatnonzero(np.diff(depth)) + 1
        for first, last in zip(np.append(0, cuts), np.append(cuts, len(depth)), strict=True):
            end = slot[first:last] + length[first:last]
            value = total[slot[first:last]] + score[first:last]
            better = value > total[end]
            end = end[better]
            total[end], through[end], back[end] = value[better], piece[first:last][better], length[first:last][better]
        begin = bounds[:-1] + np.arange(len(sizes))
        at, rows, steps = begin + sizes, np.arange(len(sizes)), []
        while len(rows):
            open_ = at > begin[rows]
            at, rows = at[open_], rows[open_]
            steps.append((rows, through[at]))
            at = at - back[at]
        counts = np.bincount(np.concatenate([r for r, _ in steps]), minlength=len(sizes)) if steps else np.zeros(0, int)
        ends = np.cumsum(counts)
        out = np.zeros(ends[-1] if len(ends) else 0, np.int32)
        for step, (rows, ids) in enumerate(steps):
            out[ends[rows] - 1 - step] = ids
        return out, np.append(0, ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and each text's bounds in it. A null or empty text has none."""
        data, bounds = text_buffer(texts)
        full = np.diff(bounds) > 0
        begins = bounds[:-1][full]
        data = np.insert(data, begins, 32)
        begins = begins + np.arange(len(begins))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        blank = data == 32
        first = blank.copy()
        first[1:] &= ~blank[:-1]
        first[begins] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(data)))
        place = np.arange(len(data)) - np.repeat(starts, sizes)
        powers = np.multiply.accumulate(np.full(int(sizes.max()), _BASE, np.uint64))
        keys = mix(np.add.reduceat((data + np.uint64(1)) * powers[place], starts))
        _, one, which = np.unique(keys, return_index=True, return_inverse=True)
        word_bounds = np.append(0, np.cumsum(sizes[one]))
        ids, id_bounds = self.best(data[ranges(starts[one], sizes[one])], word_bounds)
        counts = np.diff(id_bounds)[which]
        out = ids[ranges(id_bounds[:-1][which], counts)]
        ends = np.append(0, np.cumsum(counts))
        text_bounds = np.zeros(len(bounds), np.int64)
        words = np.diff(np.append(np.searchsorted(starts, begins), len(starts)))
        text_bounds[1:][full] = words
        return out, ends[np.cumsum(text_bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts behind piece ids; ids that stand for no text (control pieces) give nothing."""
        sizes = np.array([len(s) for s in self.spelled])
        starts = np.cumsum(sizes) - sizes
        pool = np.frombuffer(b"".join(self.spelled), np.uint8)
        data = pool[ranges(starts[ids], sizes[ids])]
        ends = np.append(0, np.cumsum(sizes[ids]))[bounds]
        led = ends[:-1][np.diff(ends) > 0]
        led = led[data[led] == 32]
        data = np.delete(data, led)
        ends = ends - np.searchsorted(led, ends)
        return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids, round_trip`` for every row of ``docs``.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    It is read once, by the driver. ``round_trip`` says whether decoding gave the text back.
    Null and empty texts have no tokens. Other columns of ``docs`` are not read.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(
        Pieces.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))

    def run(batches):
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            ids, bounds = pieces.value.encode(texts)
            back = pieces.value.decode(ids, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), pa.compute.equal(texts, back)],
                names=["doc_id", "n_tokens", "token_ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ENCODED)
