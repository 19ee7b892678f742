"""Token counts of whole documents with a SentencePiece model.

Short texts are encoded in one call. A huge text is encoded in overlapping
chunks. Between two neighbouring characters that no vocabulary piece holds side
by side, no merge can ever cross, so the text on either side encodes on its own.
Chunks are spliced at such a place, inside their overlap, where both encodings
also have a token boundary. If an overlap has none, it is widened until it has
one, at most to the end of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.text_arrays import ENCODED_BYTES, slices
from quire.llm.tokenizer_files import broadcast_file, tokenizer_path
from quire.tables import read_table

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
_BLANK = "▁"


class ChunkedCounter:
    """Counts tokens of texts of any length.

    ``model`` is a SentencePiece model with identity normalisation and a
    leading blank added to each text (checked on a sample string).
    """

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        import sentencepiece

        if not 0 < overlap < chunk:
            raise ValueError("the overlap must be shorter than a chunk")
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        kinds = (self.model.is_byte, self.model.is_control, self.model.is_unknown)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                  if not any(kind(i) for kind in kinds)]
        self.known = set("".join(pieces))
        self.joined = {pair for p in pieces for pair in zip(p, p[1:])}
        probe = " Ａ  b "
        self.plain = self.model.normalize(probe) == (_BLANK + probe).replace(" ", _BLANK)

    def counts(self, texts: list[str]) -> list[int]:
        short = [t for t in texts if len(t) <= self.chunk or not self.plain]
        counted = iter([len(ids) for ids in self.model.encode(short, num_threads=1)] if short else [])
        return [next(counted) if len(t) <= self.chunk or not self.plain else self._long(t) for t in texts]

    def _stable(self, text: str, at: int) -> bool:
        """No merge crosses ``at``, and the text after it starts with a blank,
        which stands for the one that the model adds to a chunk."""
        before, after = text[at - 1].replace(" ", _BLANK), text[at].replace(" ", _BLANK)
        return (after == _BLANK and before in self.known and (before, after) not in self.joined)

    def _boundaries(self, text: str, start: int, stop: int) -> dict[int, int]:
        """Tokens of ``text[start:stop]`` before each token boundary, by its
        position in the text. A chunk after the first starts at a blank, which
        the model adds again, so it is left out of the encoded string."""
        skip = start + (start > 0)
        tokens = self.model.encode(text[skip:stop], return_type="proto").pieces
        raw = np.frombuffer(text[skip:stop].encode("utf-8"), dtype=np.uint8)
        begins = np.array([t.begin for t in tokens], dtype=np.int64)  # in bytes
        begins = skip + np.searchsorted(np.flatnonzero(raw & 0xC0 != 0x80), begins)
        at = dict(zip(begins[::-1].tolist(), range(len(tokens) - 1, -1, -1)))
        if start > 0:
            at.pop(skip, None)  # inside the first token, or just after the added blank
            at[start] = 0
        return at | {stop: len(tokens)}

    def _long(self, text: str) -> int:
        total, start, stop = 0, 0, self.chunk
        left = self._boundaries(text, start, stop)
        splice = start  # tokens of the current chunk count from here on
        while stop < len(text):
            overlap = self.overlap
            while True:
                # The next chunk starts at a stable blank inside this chunk's last characters.
                low = max(splice + 1, stop - overlap)
                begin = next((p for p in range(low, stop) if self._stable(text, p)), None)
                if begin is not None:
                    end = min(len(text), begin + self.chunk)
                    right = self._boundaries(text, begin, end)
                    shared = [p for p in range(begin, stop) if p in left and p in right and self._stable(text, p)]
                    if shared:
                        break
                if low == splice + 1:  # nothing stable in the whole chunk: lengthen it
                    stop = min(len(text), stop + max(self.chunk, stop - start))
                    left = self._boundaries(text, start, stop)
                    if stop == len(text):
                        return total + left[stop] - left[splice]
                    overlap = self.overlap
                else:
                    overlap *= 2
            cut = shared[len(shared) // 2]
            total += left[cut] - left[splice]
            start, stop, left, splice = begin, end, right, cut
        return total + left[stop] - left[splice]


def token_count(text: str | Column, spark: SparkSession, model_path: str,
                chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Column:
    """Number of tokens of each text (``long``); NULL and empty texts have 0."""
    model = broadcast_file(spark, model_path)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = ChunkedCounter(model.value, chunk, overlap)
        for column in columns:
            yield pa.array([n for part in slices(column, ENCODED_BYTES)
                            for n in counter.counts(pc.fill_null(part, "").to_pylist())], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, token_limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether
    the count is over ``token_limit``. NULL texts count as empty. Other
    columns are not read. Repeated rows give repeated results."""
    counted = docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text_col, docs.sparkSession, model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and which exceed a 4,096-token context."""
    return count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
