"""Texts of an Arrow batch as one numpy byte array, for vectorised scans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are scanned in blocks of about this many bytes, so that working arrays
# stay small whatever the size of the Arrow batch.
BLOCK_BYTES = 1 << 21


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple]:
    """Yield ``(first_row, bytes, bounds)`` for consecutive rows of ``texts``.

    ``bounds`` has one entry more than the block has rows: text ``i`` of the block
    is ``bytes[bounds[i]:bounds[i + 1]]``.  A null text has no bytes.  A block holds
    ``limit`` bytes or a single longer text.
    """
    if not len(texts):
        return
    flat = pa.concat_arrays([texts.cast(pa.large_binary())])
    _, offsets, data = flat.buffers()
    offsets = np.frombuffer(offsets, np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(flat):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        low, high = offsets[row], offsets[end]
        yield row, data[low:high], offsets[row:end + 1] - low
        row = end
