"""Find benchmark items inside documents, small edits included.

An item of n words may differ from its place in a document by up to
k = 20% of n word edits. Cut into k + 1 pieces, at least one piece must then
stand there unchanged. All pieces are looked up by hash in every document,
and around each hit the item is compared with the document's words by the
bit-parallel edit distance of Myers. Items of fewer than five words allow no
edit and are found where they stand exactly. In scripts written without
spaces every character counts as a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cartwheel.llm.word_arrays import slices, words_of

EDIT_SHARE = 0.2
ITEMS_PER_BLOCK = 20_000
FILTER_BITS = 22


def edit_distance(item: list[int], text: list[int]) -> tuple[int, int]:
    """The fewest edits between ``item`` and any run of ``text``, and where the run ends."""
    size = len(item)
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, edits = full, 0, size
    best = (size, 0)
    for at, word in enumerate(text, 1):
        equal = places.get(word, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise = down | ~(horizontal | up)
        fall = up & horizontal
        edits += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1, fall << 1
        up = (fall | ~(vertical | rise)) & full
        down = rise & vertical & full
        best = min(best, (edits, at))
    return best


class ItemIndex:
    """The pieces of a block of benchmark items, by length and hash."""

    def __init__(self, ids: list[int], texts: list[str], edit_share: float = EDIT_SHARE):
        words = words_of(pa.array(texts, pa.string()), single=True)
        self.ids, self.items, self.edits = [], [], []
        pieces = defaultdict(list)
        windows: dict[int, np.ndarray] = {}
        for item_id, low, high in zip(ids, words.first, words.first[1:]):
            size = int(high - low)
            if not size:
                continue
            edits = int(edit_share * size)
            cuts = [size * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                if b - a not in windows:
                    hashes, at = words.windows(b - a)
                    windows[b - a] = np.zeros(len(words.hashes), dtype=np.uint64)
                    windows[b - a][at] = hashes
                pieces[b - a].append((int(windows[b - a][low + a]), len(self.ids), a))
            self.ids.append(item_id)
            self.items.append(words.hashes[low:high].tolist())
            self.edits.append(edits)
        self.lengths = {}
        for length, found in pieces.items():
            found.sort()
            hashes = np.array([h for h, _, _ in found], dtype=np.uint64)
            self.lengths[length] = (hashes, [(item, offset) for _, item, offset in found])

    def _filters(self) -> dict[int, np.ndarray]:
        filters = {}
        for length, (hashes, _) in self.lengths.items():
            filters[length] = np.zeros(1 << FILTER_BITS, dtype=bool)
            filters[length][hashes >> np.uint64(64 - FILTER_BITS)] = True
        return filters

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, int, int]]]]:
        """Each slice of rows with its matches: (row, item, edits, first word)."""
        filters = self._filters()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = words_of(batch.column("text"), single=True)
            owner = words.owner
            places: dict[tuple[int, int], list[int]] = defaultdict(list)
            for length, (known, found) in self.lengths.items():
                hashes, at = words.windows(length)
                maybe = np.flatnonzero(filters[length][hashes >> np.uint64(64 - FILTER_BITS)])
                low, high = (np.searchsorted(known, hashes[maybe], side) for side in ("left", "right"))
                for i in np.flatnonzero(high > low):
                    word = int(at[maybe[i]])
                    for item, offset in found[low[i]:high[i]]:
                        place = int(owner[word]), item
                        if self.edits[item] or place not in places:  # the first exact match is as good as any
                            places[place].append(word - offset)
            yield batch, [match for (row, item), starts in places.items() if (match := self._verify(words, row, item, starts))]

    def _verify(self, words, row: int, item: int, starts: list[int]) -> tuple[int, int, int, int] | None:
        """The best match of an item around its piece hits, overlapping places taken together."""
        first, end = int(words.first[row]), int(words.first[row + 1])
        size, edits = len(self.items[item]), self.edits[item]
        best = None
        low = high = None
        for start in [*sorted(set(starts)), None]:
            if high is not None and (start is None or start - edits > high):
                found, at = edit_distance(self.items[item], words.hashes[max(low, first):min(high, end)].tolist())
                if found <= edits and (best is None or found < best[2]):
                    best = (row, item, found, max(0, max(low, first) + at - size - first))
                high = None
            if start is not None:
                low = start - edits if high is None else low
                high = start + size + edits
        return best


def _blocks(benchmark: DataFrame, edit_share: float) -> Iterator[ItemIndex]:
    """The items in blocks small enough to send to every task."""
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    blocks = items.count() // ITEMS_PER_BLOCK + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield ItemIndex([r.item_id for r in rows], [r.text for r in rows], edit_share)


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``edits`` counts word edits and ``first_word`` is where the best match
    starts (words from 0). NULL and empty texts hold nothing, and items without
    a letter or digit are in no document. Repeated documents and repeated items
    each give their own rows.
    """
    rows = docs.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], benchmark.schema["item_id"],
                           T.StructField("edits", T.IntegerType()), T.StructField("first_word", T.LongType())])
    id_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _blocks(benchmark, edit_share):

        def leaks(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch, matches in index.search(batches):
                if matches:
                    row, item, edits, first = zip(*matches)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), pa.array([index.ids[i] for i in item], id_type),
                         pa.array(edits, pa.int32()), pa.array(first, pa.int64())], schema.names)

        found = found.unionByName(rows.mapInArrow(leaks, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no benchmark item, unchanged; NULL and empty texts hold none."""
    for index in _blocks(benchmark, edit_share):

        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch, matches in index.search(batches):
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[match[0] for match in matches]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
