"""Arrow and NumPy helpers for vectorized text processing in Spark tasks, in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh32_intdigest

MAX_SLICE_BYTES = 1 << 20

_ROWS_PER_BATCH = 256


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text i are `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        return group_indices_from_sizes(np.diff(self.bounds))


def apply_text_udf(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_slice_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as a scalar Arrow UDF, replacing invalid UTF-8 with U+FFFD."""

    def process_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in slice_by_bytes(texts, max_slice_bytes)
            ]
        )

    return arrow_udf(process_slices, return_type)(make_valid_utf8(text))


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's columns as keyword arguments and return the yielded tuples as rows.

    Intended for sequential work on rows already narrowed down by joins, such as pairwise alignment.
    """
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(list(to_arrow_schema(output_schema)))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
            for result in func(**row)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_batches, output_schema)


def slice_by_bytes(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> list[slice]:
    """Split an array into slices, each exceeding `max_bytes` by at most the size of its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key values, rows) for each run of equal `keys` per sorted batch. Keys must be non-null."""
    for batch in filter(len, batches):
        change_masks = (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        key_changed = np.any(
            [mask.to_numpy(zero_copy_only=False) for mask in change_masks], axis=0
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            yield tuple(batch[key][start].as_py() for key in keys), batch[start:stop]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = word_lists.value_lengths().fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets(word_counts)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh32_intdigest, encoded), np.uint32, len(strings))


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit them."""
    _, byte_offsets, data = (binary_array := strings.cast(pa.large_binary())).buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def strings_from_bytes(
    data: np.ndarray, byte_offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array without copying the bytes. Inverse of `strings_to_bytes`."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(byte_offsets) - 1, buffers)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null strings and the length of each string."""
    concatenated = strings_to_bytes(strings)[0].tobytes().decode()
    return (
        np.frombuffer(concatenated.encode("utf-32-le"), np.int32),
        pc.utf8_length(strings).to_numpy(),
    )


def build_list_array(
    values: np.ndarray | pa.Array, list_offsets: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets: [2, 3] -> [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index: [2, 3] -> [0, 0, 1, 1, 1]."""
    return np.repeat(np.arange(len(sizes)), sizes)


def places(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group: [2, 3] -> [0, 1, 0, 1, 2]."""
    group_offsets = offsets(sizes)
    return np.arange(group_offsets[-1]) - np.repeat(group_offsets[:-1], sizes)


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first row is always flagged."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_changed


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run: [True, False, True, False] -> [0, 0, 2, 2]."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
