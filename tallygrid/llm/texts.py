"""Byte-array representation of texts for vectorised tokenization and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2**20

_LINE_FEED = 0x0A


@dataclass(frozen=True)
class TokenSpans:
    """Token byte spans in text order. Text `i` has tokens `bounds[i]` up to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return arrays.hash_spans(self.data, self.starts, self.stops)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the tokens at `indices` as strings."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        tokens_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return tokens_and_gaps.take(2 * indices)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct tokens and each token's index into them."""
        encoded = self.strings(np.arange(len(self.starts))).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def in_lower_case(self) -> pa.DictionaryArray:
        """Return the tokens with Unicode-aware lowercasing applied."""
        vocab, indices = self.vocabulary()
        encoded = pc.utf8_lower(vocab).dictionary_encode()
        return encoded.take(indices)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each terminated by a line feed. Nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        data, offsets = get_bytes_and_offsets(column)
        return cls(
            np.insert(data, offsets[1:], _LINE_FEED), offsets + np.arange(len(offsets))
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            self.data + _between(self.data, "A", "Z") * np.uint8(32), self.bounds
        )

    def words(self) -> TokenSpans:
        """Return the spans that match `WORD_PATTERN`."""
        return self.tokens(~(_between(self.data, "\t", "\r") | (self.data == ord(" "))))

    def tokens(self, token_mask: np.ndarray) -> TokenSpans:
        """Return the spans of consecutive bytes where `token_mask` is true."""
        starts, stops = arrays.find_true_runs(token_mask)
        return TokenSpans(
            self.data, starts, stops, np.searchsorted(starts, self.bounds)
        )

    def is_digit(self) -> np.ndarray:
        return _between(self.data, "0", "9")

    def is_letter(self) -> np.ndarray:
        """Return a byte mask of ASCII letters and non-ASCII characters.

        U+0080 to U+00BF and U+2000 to U+2FFF are excluded because they contain typographic quotes,
        dashes, spaces and symbols.
        """
        letter_mask = _between(self.data | 32, "a", "z") | (self.data >= 0x80)
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            symbol_starts = np.flatnonzero(self.data == lead_byte)
            letter_mask.put(
                symbol_starts[:, None] + np.arange(length), False, mode="clip"
            )
        return letter_mask


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and row offsets of a string or binary column."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Yield a text column in chunks of at most `max_bytes`. A longer text gets its own chunk."""
    for start, stop in arrays.iter_chunk_ranges(_padded_offsets(column), max_bytes):
        yield Texts.of(column[start:stop])


def iter_row_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their `text` column, as in `iter_text_chunks`."""
    for batch in batches:
        for start, stop in arrays.iter_chunk_ranges(
            _padded_offsets(batch["text"]), max_bytes
        ):
            yield batch.slice(start, stop - start)


def _padded_offsets(column: pa.Array) -> np.ndarray:
    return arrays.lengths_to_offsets(
        pc.binary_length(column).fill_null(0).to_numpy() + 1
    )


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)
