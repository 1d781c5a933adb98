"""Language of a text by compression.

Each language has a Zstandard dictionary of raw text. A text is compressed in short
blocks with every dictionary, and the language with the smallest total wins. When
the runner-up is nearly as small the operator answers "undetermined", but still names
the nearest language.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.words import slices, text_buffer

UNDETERMINED = "und"
SAMPLE_DOCS = 400
"""About so many documents of each language are sampled for its dictionary."""
SAMPLE_CHARS = 300
"""Each gives so many characters, from a place anywhere in its text."""
BLOCK_BYTES = 2048
LEVEL = 6
MARGIN = 0.01
"""The smallest total must be this much below the next, as a share of it."""

_ASCII_LETTER = re.compile(rb"[A-Za-z]")
PREDICTED = "doc_id long, lang string, nearest string, score double"


def dictionaries(examples: DataFrame) -> dict[str, bytes]:
    """Raw dictionary content by language from ``examples (doc_id, text, lang)``.

    Rows without a language or text are left out. The sample and the place of each excerpt follow
    hashes of the id, so they are the same on every run, and the size depends on the number of
    languages alone. Headers and licences weigh no more than their share of the text.
    """
    examples = examples.where("lang IS NOT NULL AND trim(text) <> ''")
    counts = examples.groupBy("lang").count()
    shares = F.create_map(*[F.lit(x) for row in counts.collect()
                            for x in (row["lang"], min(1.0, SAMPLE_DOCS / row["count"]))] or [F.lit(""), F.lit(0.0)])
    chosen = examples.where(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53) <= F.element_at(shares, F.col("lang")))
    starts = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), starts) + 1).cast("int")
    rows = chosen.select("lang", F.substring("text", start, SAMPLE_CHARS).alias("text"), F.xxhash64("doc_id").alias("place"))
    found: dict[str, list[str]] = {}
    for row in rows.orderBy("lang", "place", "text").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts).encode() for lang, texts in found.items()}


def compressors(content: dict[str, bytes], level: int = LEVEL) -> dict[str, zstandard.ZstdCompressor]:
    """A compressor for each language."""
    out = {}
    for lang, data in sorted(content.items()):
        own = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(level=level)
        out[lang] = zstandard.ZstdCompressor(dict_data=own, write_content_size=False)
    return out


def sizes(text: memoryview, packers: dict[str, zstandard.ZstdCompressor]) -> np.ndarray:
    """Compressed bytes of the whole text with each compressor."""
    blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return np.array([sum(len(p.compress(b)) for b in blocks) for p in packers.values()], float)


def _has_letter(text: memoryview) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, str(text, "utf-8")))


def predicted(docs: DataFrame, content: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """``doc_id, lang, nearest, score`` for every row of ``docs``.

    ``nearest`` is the language with the smallest total, ``lang`` the same or "und" when the
    margin is narrow, and ``score`` the weight of ``nearest`` when each byte saved doubles a
    language's weight. A null text or one without letters is "und" with score 0, and so is
    every text if there are no dictionaries. Equal totals go to the first name in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def run(batches):
        packers = compressors(shared.value)
        names = list(packers)
        for batch in slices(batches):
            data, bounds = text_buffer(batch.column("text"))
            data, rows = memoryview(data), []
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                text = data[first:last]
                if not names or not _has_letter(text):
                    rows.append((UNDETERMINED, UNDETERMINED, 0.0))
                    continue
                totals = sizes(text, packers)
                best = int(totals.argmin())
                near = len(totals) > 1 and np.partition(totals, 1)[1] * (1 - margin) < totals[best]
                rows.append((UNDETERMINED if near else names[best], names[best],
                             1 / np.exp2(np.maximum(totals[best] - totals, -60)).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in zip(*rows, strict=True))],
                names=["doc_id", "lang", "nearest", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PREDICTED)
