"""Small helpers over Arrow text columns, shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F

#: Text handled at once; numpy needs up to some hundred bytes of memory for each byte of it.
SLICE_BYTES = 1 << 20
#: The model that this process keeps between tasks.
_KEPT: dict[Hashable, Any] = {}


def kept_model(name: Hashable, make: Callable[[], Any]) -> Any:
    """This process's model of that name, made on first use; it takes the place of any other one."""
    if name not in _KEPT:
        forget_models()
        _KEPT[name] = make()
    return _KEPT[name]


def forget_models() -> None:
    """Free the model kept from an earlier operator, as worker processes are used again.

    Operators that need memory for other things call this first.
    """
    if _KEPT:
        _KEPT.clear()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:  # glibc holds freed memory back otherwise
            trim(0)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about ``max_bytes`` each, whole rows only.

    Null texts come out empty. A single text longer than ``max_bytes`` is a run of its own.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(at, to - at)
        at = to
    # Worker processes are reused: what a batch needed goes back before the next operator starts.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and the rows' bounds in it (n + 1 offsets)."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = bounds.astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def fold(id_col: str | Column, folds: int) -> Column:
    """The row's fold: the crc32 of its id written as text, modulo ``folds``; null for a null id."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(col.cast("string").cast("binary")) % folds


def hash_share(id_col: str | Column, share: float | Column) -> Column:
    """True for about ``share`` of the ids, always the same ones."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.xxhash64(col, F.lit("share")), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share
