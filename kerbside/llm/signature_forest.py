"""An LSH forest kept as sorted orders of MinHash signatures.

Each tree sorts the documents by its own part of their signatures, so documents
that share a long prefix become neighbours.  A region is a stretch in which any
two neighbours share at least SHALLOWEST minima.  Crowded regions are cut where
neighbours share the shortest prefix, so the depth adapts to each region.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.shingles import DEPTH, TREES
from kerbside.llm.tables import stored

# Neighbours that share fewer minima than this belong to different regions
SHALLOWEST = 4
# Bytes of the tree and of one minimum in a sort key; the last place orders documents that agree in all minima by a hash
PLACE, PLACES = 4, 1 + DEPTH + 1
ROW = np.dtype([("key", ">u4", PLACES), ("doc_id", "i8"), ("n_shingles", "i8"), ("bits", "u8", 2), ("cut", "?")])
PLACED = "key binary, doc_id long, n_shingles long, bits_a long, bits_b long, cut boolean"
FOUND_ROWS = 10_000


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches and then None, for readers that hold back unfinished rows."""
    yield from batches
    yield None


def most_different_bits(similarity: int) -> int:
    """Signature bits in which linked documents may differ: the mean at ``similarity`` and 5.5 deviations."""
    bits, chance = TREES * DEPTH, (1 - similarity / 100) / 2
    return round(bits * chance + 5.5 * (bits * chance * (1 - chance)) ** 0.5)


def spread(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For items 0 to ``count`` - 1, the first item each is connected with.

    ``linked(i, others)`` says which of ``others`` are linked with ``i``.  It is
    asked only for items not reached yet, so a dense group costs little more
    than one comparison each.
    """
    root, left = np.arange(count), np.arange(count)
    while len(left) > 1:
        start, left = left[0], left[1:]
        waiting = [start]
        while waiting and len(left):
            hit = linked(waiting.pop(), left)
            root[left[hit]] = start
            waiting.extend(left[hit])
            left = left[~hit]
    return root


def loose_groups(rows: np.ndarray, similarity: int) -> np.ndarray:
    """For each row of a region, the place of the first row that similar signatures connect it with."""
    sizes, bits, most = rows["n_shingles"], rows["bits"], most_different_bits(similarity)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        different = np.bitwise_count(bits[others] ^ bits[i]).sum(1)
        return (different <= most) & (100 * np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i]))

    return spread(len(rows), linked)


def regions(stretch: Iterator[np.ndarray | None], crowd: int) -> Iterator[tuple[np.ndarray, bool, bool]]:
    """Regions of two rows or more in one sorted stretch, which comes in parts and ends with None.

    Each comes with whether it touches an end of the stretch, beyond which it
    may go on, and whether it was cut because more than ``crowd`` rows were in it.
    At the ends and after a cut, single rows are regions too.
    """
    rest, first, cut = np.zeros(0, ROW), True, False
    for part in stretch:
        rows = rest if part is None else np.concatenate([rest, part])
        if not len(rows):
            continue
        keys = rows["key"]
        shared = np.append(0, np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(1))
        starts = np.flatnonzero(shared <= SHALLOWEST)  # the tree is one more place
        ends = np.append(starts[1:], len(rows))
        wanted = ends - starts > 1
        wanted[[0, -1]] = True
        for start, end in zip(starts[wanted], ends[wanted]):
            last = end == len(rows)
            while end - start > crowd:
                nearest = start + crowd // 2 + 1
                at = nearest + int(np.argmin(shared[nearest:start + crowd + 1]))
                yield rows[start:at], first, True
                start, first, cut = at, False, True
            if last and part is not None:  # it may go on in the next part
                rest = rows[start:end]
            else:
                if end - start > 1 or first or last or cut:
                    yield rows[start:end], bool(first or last), cut
                first = cut = False


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and tree: its sort key there, and the lowest bits of its whole signature."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy()
        minima = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, TREES, DEPTH)
        bits = np.packbits((minima & 1).astype(np.uint8).reshape(len(minima), -1), axis=1).view(np.int64)
        keys = np.empty((len(minima), TREES, PLACES), ">u4")
        keys[:, :, 0] = np.arange(TREES)
        keys[:, :, 1:-1] = minima
        mixed = (ids.astype(np.uint64)[:, None] + np.arange(1, TREES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        keys[:, :, -1] = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)
        each = [pa.array(np.repeat(x, TREES)) for x in (ids, batch.column(1).to_numpy(), bits[:, 0], bits[:, 1])]
        yield pa.RecordBatch.from_arrays([_binary(keys), *each, pa.array(np.zeros(len(ids) * TREES, bool))], ["key", "doc_id", "n_shingles", "bits_a", "bits_b", "cut"])


def _binary(keys: np.ndarray) -> pa.Array:
    size = PLACE * PLACES
    raw = np.ascontiguousarray(keys).tobytes()
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(raw) // size, [None, pa.py_buffer(raw)]).cast(pa.binary())


def _rows(batch: pa.RecordBatch | None) -> np.ndarray | None:
    if batch is None:
        return None
    rows = np.empty(batch.num_rows, ROW)
    rows["key"] = np.frombuffer(b"".join(batch.column(0).to_pylist()), ">u4").reshape(-1, PLACES)
    rows["doc_id"], rows["n_shingles"] = batch.column(1).to_numpy(), batch.column(2).to_numpy()
    rows["bits"] = np.stack([batch.column(3).to_numpy(), batch.column(4).to_numpy()], 1).view(np.uint64)
    rows["cut"] = batch.column(5).to_numpy(zero_copy_only=False)
    return rows


def _compare(similarity: int, crowd: int, whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Loose groups within the regions of a sorted stretch; unless all regions are ``whole``, those at its ends are handed on."""

    def out(rows: list[np.ndarray], roots: list[np.ndarray], edge: bool) -> pa.RecordBatch:
        found = np.concatenate(rows) if rows else np.zeros(0, ROW)
        bits = found["bits"].view(np.int64)
        root = pa.nulls(len(found), pa.int64()) if edge or not rows else pa.array(np.concatenate(roots))
        return pa.RecordBatch.from_arrays(
            [_binary(found["key"]), *(pa.array(np.ascontiguousarray(x)) for x in (found["doc_id"], found["n_shingles"], bits[:, 0], bits[:, 1], found["cut"])),
             pa.array(found["key"][:, 0].astype(np.int32)), root],
            ["key", "doc_id", "n_shingles", "bits_a", "bits_b", "cut", "tree", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, roots, held = [], [], 0
        for rows, edge, cut in regions(map(_rows, with_end(batches)), crowd):
            rows = rows.copy()
            rows["cut"] = cut or rows["cut"].any()
            if edge and not whole:
                yield out([rows], [], True)
                continue
            root = loose_groups(rows, similarity)
            keep = rows["cut"] | (np.bincount(root, minlength=len(rows))[root] > 1)
            if keep.any():
                found.append(rows[keep])
                roots.append(rows["doc_id"][root[keep]])
                held += len(found[-1])
            if held >= FOUND_ROWS:
                yield out(found, roots, False)
                found, roots, held = [], [], 0
        if held:
            yield out(found, roots, False)

    return compare


def similar_neighbours(documents: DataFrame, similarity: int, crowd: int) -> DataFrame:
    """Documents with similar signatures that are neighbours in a tree: ``tree, doc_id, root, cut``.

    ``documents`` has ``doc_id, n_shingles, minima``.  Documents of one region
    with the same ``root`` look similar.  ``cut`` marks those that did not meet
    everyone in their region, as it held more than ``crowd`` documents; they are
    listed in any case.  The orders are dealt to tasks by ranges, so a prefix
    that very many documents share lies in many tasks.  What lies at the ends of
    a range meets its neighbours from the next one in a second step.
    """
    schema = f"{PLACED}, tree int, root long"
    placed = documents.select("doc_id", "n_shingles", "minima").mapInArrow(_place, PLACED)
    inner = stored(placed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_compare(similarity, crowd, False), schema), "forest-order")
    prefix = F.substring("key", 1, PLACE * (1 + SHALLOWEST))
    ends = inner.where("root IS NULL").drop("tree", "root").repartition(prefix).sortWithinPartitions("key")
    columns = ["tree", "doc_id", "root", "cut"]
    return stored(inner.where("root IS NOT NULL").select(*columns).unionAll(
        ends.mapInArrow(_compare(similarity, crowd, True), schema).select(*columns)), "forest-neighbours")
