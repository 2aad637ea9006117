"""Cache tokenization results per word, since most words in a text have been seen before."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_BYTES = 128 << 20
# Approximate Python memory overhead per entry, excluding its characters and token ids.
ENTRY_BYTES = 140


class BoundedCache:
    """A cache that is cleared once it exceeds its memory budget. Caching never affects results."""

    def __init__(self, budget: int = MEMO_BYTES) -> None:
        self._budget, self._used = budget, 0
        self._known: dict[str, bytes] = {}

    def look_up(
        self, words: Sequence[str], encode: Callable[[list[str]], list[bytes]]
    ) -> pa.LargeBinaryArray:
        """Return the token ids of each word. Cache misses are deduplicated and passed to ``encode`` in one batch."""
        if self._used > self._budget:
            self._known, self._used = {}, 0
        cached = pa.array(list(map(self._known.get, words)), pa.large_binary())
        misses = [words[index] for index in np.flatnonzero(cached.is_null()).tolist()]
        if not misses:
            return cached
        new_words = list(dict.fromkeys(misses))
        new_entries = dict(zip(new_words, encode(new_words), strict=True))
        self._known |= new_entries
        self._used += (
            ENTRY_BYTES * len(new_words)
            + sum(map(len, new_words))
            + sum(map(len, new_entries.values()))
        )
        return pc.replace_with_mask(
            cached,
            cached.is_null(),
            pa.array(list(map(new_entries.get, misses)), cached.type),
        )
