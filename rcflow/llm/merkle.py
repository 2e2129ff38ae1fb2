"""A manifest of a dataset as a tree of SHA-256 digests that keeps the hash's states.

Documents are leaves, one tree for each source, and the sources' roots are the
leaves of one more tree. A parent is the digest of up to three children in a
row. As a child's digest in hexadecimal digits is just one block of SHA-256, the hash's
whole state before each child is eight numbers, and the parent keeps a copy of
it for each child's place. If a child changes, the parent is folded anew from the
state before it: only the replacement and what stands to its right are hashed.

A tree is cut into blocks of 3^7 leaves. A task builds blocks with vectors, one
level of all blocks at once, and hands on one node for each, so that few tables,
each a fraction of the one before, lead from any number of documents to the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rcflow.llm.staging import staged

WIDTH, BLOCK_LEVELS = 3, 7
BLOCK = WIDTH**BLOCK_LEVELS
#: What a parent keeps: its number of children, the state before each child, and their digests.
PARENT = np.dtype([("width", "u1"), ("states", "<u4", (WIDTH, 8)), ("children", "<u4", (WIDTH, 8))])
#: A parent on the way from a node to the root, and the place at which the way comes in.
STEP = np.dtype([("slot", "u1"), ("parent", PARENT)])
_TREE = "tree string, pos long, size long, digest binary"


def _primes(n: int) -> list[int]:
    found: list[int] = []
    k = 2
    while len(found) < n:
        if all(k % p for p in found):
            found.append(k)
        k += 1
    return found


def _cube_root(n: int) -> int:
    low, high = 0, 1 << (n.bit_length() // 3 + 1)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if middle**3 <= n else (low, middle - 1)
    return low


#: The hash's constants: 32 bits after the point of the square roots of 8 primes and of the cube roots of 64.
_START = np.array([[isqrt(p << 64) & 0xFFFFFFFF] for p in _primes(8)], np.uint32)
_ROUNDS = np.array([_cube_root(p << 96) & 0xFFFFFFFF for p in _primes(64)], np.uint32)
#: Four hexadecimal digits, as one number of 32 bits, for each number of 16 bits.
_DIGITS = np.frombuffer(b"".join(b"%04x" % i for i in range(1 << 16)), ">u4").astype(np.uint32)


def _turned(x: np.ndarray, n: int) -> np.ndarray:
    return x >> n | x << (32 - n)


def resumed(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """SHA-256 states (8 x n) after one more block each (16 x n)."""
    words = list(block)
    for k in range(16, 64):
        x, y = words[k - 15], words[k - 2]
        words.append(words[k - 16] + words[k - 7] + (_turned(x, 7) ^ _turned(x, 18) ^ x >> 3)
                     + (_turned(y, 17) ^ _turned(y, 19) ^ y >> 10))
    a, b, c, d, e, f, g, h = state
    for constant, word in zip(_ROUNDS, words):
        one = h + (_turned(e, 6) ^ _turned(e, 11) ^ _turned(e, 25)) + (g ^ e & (f ^ g)) + constant + word
        two = (_turned(a, 2) ^ _turned(a, 13) ^ _turned(a, 22)) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return state + np.stack((a, b, c, d, e, f, g, h))


def _digits(digests: np.ndarray) -> np.ndarray:
    """Digests (8 x n) in hexadecimal digits, which fill one block each (16 x n)."""
    return np.stack((_DIGITS[digests >> 16], _DIGITS[digests & 0xFFFF]), axis=1).reshape(16, -1)


def _finished(state: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The digests (8 x n) of states that so many blocks have led to."""
    last = np.zeros((16, state.shape[1]), np.uint32)
    last[0], last[15] = 1 << 31, blocks * 512
    return resumed(state, last)


def _add(state: np.ndarray, digests: np.ndarray, where: np.ndarray) -> None:
    """Hashes the digests' digits into the states at ``where``."""
    if where.any():
        state[:, where] = resumed(state[:, where], _digits(digests[:, where]))


def _numbers(digests: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8).T.astype(np.uint32)


def _binary(digests: np.ndarray) -> list[bytes]:
    raw = digests.T.astype(">u4").tobytes()
    return [raw[i:i + 32] for i in range(0, len(raw), 32)]


def _levels(size: np.ndarray) -> np.ndarray:
    """Levels between a block's leaves and its top, in trees of ``size`` leaves."""
    return np.searchsorted(WIDTH ** np.arange(BLOCK_LEVELS), size)


def _up(sizes: np.ndarray) -> np.ndarray:
    return (sizes + WIDTH - 1) // WIDTH


def build_blocks(digests: np.ndarray, sizes: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The top of each block and its parents, level by level from below.

    ``digests`` are the leaves of all blocks in order, ``sizes`` how many each block has.
    """
    tops, blocks, owners, parents = np.zeros((8, len(sizes)), np.uint32), np.arange(len(sizes)), [], []
    for level in range(BLOCK_LEVELS + 1):
        done = levels[blocks] == level
        tops[:, blocks[done]] = digests[:, np.repeat(done, sizes)]
        digests, blocks, sizes = digests[:, np.repeat(~done, sizes)], blocks[~done], sizes[~done]
        if not len(blocks):
            break
        place = np.arange(digests.shape[1]) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        above = _up(sizes)
        parent, slot = np.repeat(np.cumsum(above) - above, sizes) + place // WIDTH, place % WIDTH
        made = np.zeros(above.sum(), PARENT)
        made["width"] = np.bincount(parent, minlength=len(made))
        made["children"][parent, slot] = digests.T
        state = np.repeat(_START, len(made), axis=1)
        for k in range(WIDTH):
            made["states"][:, k] = state.T
            _add(state, made["children"][:, k].T, made["width"] > k)
        digests = _finished(state, made["width"].astype(np.uint32))
        owners.append(np.repeat(blocks, above))
        parents.append(made)
        sizes = above
    if not parents:
        return tops, [b""] * tops.shape[1]
    owner, made = np.concatenate(owners), np.concatenate(parents)
    made = made[np.argsort(owner, kind="stable")]
    ends = np.cumsum(np.bincount(owner, minlength=tops.shape[1]))
    return tops, [made[i:j].tobytes() for i, j in zip(np.append(0, ends[:-1]), ends)]


def steps_up(place: np.ndarray, size: np.ndarray, levels: np.ndarray, first: np.ndarray,
             parents: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Level by level, which nodes have a parent in their block, and that :data:`STEP`.

    A node is number ``place`` of ``size`` in its block, whose parents begin at ``first``.
    """
    for level in range(levels.max(initial=0)):
        size = _up(size)
        going = levels > level
        steps = np.zeros(going.sum(), STEP)
        steps["slot"], steps["parent"] = place[going] % WIDTH, parents[(first + place // WIDTH)[going]]
        yield going, steps
        place, first = place // WIDTH, first + size


@dataclass
class Fold:
    """Folds nodes up to the root, and hashes the siblings met on the way as a proof."""

    node: np.ndarray

    def __post_init__(self):
        self._proof = np.repeat(_START, self.node.shape[1], axis=1)
        self._siblings = np.zeros(self.node.shape[1], np.uint32)

    def up(self, going: np.ndarray, steps: np.ndarray) -> None:
        """One step for the nodes at ``going``: on from the state before each, with it and what stands to its right."""
        parent, slot = steps["parent"], steps["slot"]
        state = resumed(parent["states"][np.arange(len(slot)), slot].T, _digits(self.node[:, going]))
        proof, n = self._proof[:, going], self._siblings[going]
        for k in range(WIDTH):
            child, there = parent["children"][:, k].T, parent["width"] > k
            _add(state, child, there & (slot < k))
            _add(proof, child, there & (slot != k))
            n += there & (slot != k)
        self.node[:, going], self._proof[:, going], self._siblings[going] = _finished(state, parent["width"].astype(np.uint32)), proof, n

    def proof(self) -> np.ndarray:
        return _finished(self._proof, self._siblings)


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, cut only between blocks."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch.iloc[-1]
        old = ~((batch["tree"] == last["tree"]) & (batch["block"] == last["block"])).to_numpy()
        if old.any() or kept and (kept[0][["tree", "block"]].iloc[-1] != last[["tree", "block"]]).any():
            yield pd.concat([*kept, batch[old]], ignore_index=True)
            kept = []
        kept.append(batch[~old])
    if kept:
        yield pd.concat(kept, ignore_index=True)


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of ``nodes``: a node of the next tier, with the ``parents`` inside the block."""
    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_blocks(batches):
            first = np.flatnonzero(rows["pos"] % BLOCK == 0)
            size = rows["size"].to_numpy()[first]
            tops, parents = build_blocks(_numbers(rows["digest"]), np.diff(np.append(first, len(rows))), _levels(size))
            yield pd.DataFrame({"tree": rows["tree"].to_numpy()[first], "pos": rows["block"].to_numpy()[first],
                                "size": -(-size // BLOCK), "digest": _binary(tops), "parents": parents})

    rows = nodes.select("tree", "pos", "size", "digest", F.expr(f"pos div {BLOCK}").alias("block"))
    rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")
    return staged(rows.mapInPandas(built, _TREE + ", parents binary"), "merkle-tier")


def _tiers(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Tables of nodes from ``nodes`` up to one node a tree, where the largest tree has ``largest`` leaves."""
    tiers = [nodes, _blocks(nodes)]
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        tiers.append(_blocks(tiers[-1]))
    return tiers


def _with_blocks(nodes: DataFrame, blocks: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``nodes``, each block of them after a row (of ``pos`` -1) with its parents, ``path`` and ``subroot``."""
    none = lambda kind, names: [F.lit(None).cast(kind).alias(c) for c in names]
    heads = blocks.select("tree", F.col("pos").alias("block"), F.lit(-1).cast("long").alias("pos"), F.lit(0).cast("long").alias("size"),
                          "parents", "path", "subroot", *[F.lit(None).cast(nodes.schema[c].dataType).alias(c) for c in columns])
    rows = nodes.select("tree", F.expr(f"pos div {BLOCK}").alias("block"), "pos", "size",
                        *none("binary", ("parents", "path", "subroot")), *columns)
    return heads.union(rows).repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")


def _climbing(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray, Iterator]:
    """From whole blocks: the heads, the nodes, the head of each node, and the steps inside the blocks."""
    head = (rows["pos"] == -1).to_numpy()
    heads, nodes, own = rows[head], rows[~head], (np.cumsum(head) - 1)[~head]
    lengths = heads["parents"].str.len().to_numpy(np.int64) // PARENT.itemsize
    parents = np.frombuffer(b"".join(heads["parents"]), PARENT)
    first, inside = (np.cumsum(lengths) - lengths)[own], np.bincount(own, minlength=len(heads))[own]
    return heads, nodes, own, steps_up(nodes["pos"].to_numpy() % BLOCK, inside, _levels(nodes["size"].to_numpy()), first, parents)


def _paths(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` with ``path``, all steps from each to the root, given those of their ``blocks``; and with ``subroot``."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_blocks(batches):
            heads, own_nodes, own, steps = _climbing(rows)
            paths = [[] for _ in own]
            for going, taken in steps:
                for i, step in zip(np.flatnonzero(going), taken):
                    paths[i].append(step.tobytes())
            above = heads["path"].to_numpy()[own]
            yield own_nodes[["tree", "pos"]].assign(path=[b"".join([*p, rest]) for p, rest in zip(paths, above)],
                                                    subroot=heads["subroot"].to_numpy()[own])

    ways = _with_blocks(nodes, blocks).mapInPandas(found, "tree string, pos long, path binary, subroot binary")
    return nodes.join(ways, ["tree", "pos"])


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, their place in their tree by ``order``, and ``size``, the leaves of the tree.

    Rows are sorted in ranges; only the number of rows that each tree has in each range is summed up.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = staged(ranges.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "merkle-order")
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranges.join(runs, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def leaf_digest(values: Sequence[Column]) -> Column:
    """The SHA-256 (binary) of values in a row, each written as its bytes, a colon and itself, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*written), 256))


@dataclass
class Manifest:
    """The ``root`` (hexadecimal digits; None without documents), the ``leaves``, and the tables of nodes over them.

    ``tiers`` are stored tables; each row is a block's top with the parents inside, as :data:`PARENT` records.
    """

    root: str | None
    leaves: DataFrame
    tiers: list[DataFrame]
    sources: list[DataFrame]


def build_manifest(docs: DataFrame, columns: Sequence[str], copy: Mapping[str, Column] | None = None, id_col: str = "doc_id",
                   source_col: str = "source") -> Manifest:
    """The manifest of ``docs`` over the values of ``columns``.

    Each source has a tree of its documents in ascending order of id (null
    first; rows that repeat an id by their digests); the sources' roots in
    order of their names (null first) are the leaves of the last tree. ``copy`` may give
    the values that a copy under test has in some columns, for :func:`fold_copies`. Repeated rows are
    leaves of their own. Texts are read once and never shuffled.
    """
    own = leaf_digest([F.col(c) for c in columns])
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("tree"), F.col(id_col).alias("id"), own.alias("digest"),
        (leaf_digest([copy.get(c, F.col(c)) for c in columns]) if copy else own).alias("copied"))
    leaves = staged(_numbered(staged(leaves, "merkle-leaves"), ["id", "digest"]), "merkle-leaves")
    tiers = _tiers(leaves, leaves.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0])
    roots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    roots = staged(_numbered(roots, ["name"]), "merkle-sources")
    sources = _tiers(roots, roots.count())
    top = sources[-1].select(F.lower(F.hex("digest"))).first()
    return Manifest(top and top[0], leaves, tiers, sources)


def fold_copies(manifest: Manifest) -> DataFrame:
    """Each document's way to the root, and the root that its copy would give.

    Returns ``id, leaf, subroot`` (its source's root), ``proof`` (digest of all
    siblings on the way, from below, left to right) and ``folded_root``, all but the id in
    hexadecimal digits. Only the copy's digest and the manifest are used.
    """
    above = manifest.sources[-1].withColumns({"path": F.lit(b""), "subroot": F.lit(b"")})
    for nodes in manifest.sources[-2::-1]:
        above = _paths(nodes, above)
    names = above.select(F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"))
    above = manifest.tiers[-1].join(names, "tree")
    for nodes in manifest.tiers[-2:0:-1]:
        above = _paths(nodes, above)

    def folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_blocks(batches):
            heads, nodes, own, steps = _climbing(rows)
            fold = Fold(_numbers(nodes["copied"]))
            for going, taken in steps:
                fold.up(going, taken)
            lengths = heads["path"].str.len().to_numpy(np.int64) // STEP.itemsize
            path, first = np.frombuffer(b"".join(heads["path"]), STEP), np.cumsum(lengths) - lengths
            for k in range(lengths.max(initial=0)):
                going = (lengths > k)[own]
                fold.up(going, path[(first + k)[own[going]]])
            yield nodes[["name", "digest"]].assign(proof=_binary(fold.proof()), folded=_binary(fold.node),
                                                   subroot=heads["subroot"].to_numpy()[own])

    # Python would turn whole numbers with nulls among them into fractions.
    leaves, kind = manifest.leaves, manifest.leaves.schema["id"].dataType
    ways = _with_blocks(leaves.withColumn("name", F.col("id").cast("string")), above, "name", "digest", "copied").mapInPandas(
        folded, "name string, digest binary, proof binary, folded binary, subroot binary")
    digits = lambda c: F.lower(F.hex(c))
    return ways.select(F.col("name").cast(kind).alias("id"), digits("digest").alias("leaf"), digits("subroot").alias("subroot"),
                       digits("proof").alias("proof"), digits("folded").alias("folded_root"))


def verify_copies(docs: DataFrame, columns: Sequence[str], copy: Mapping[str, Column], id_col: str = "doc_id",
                  source_col: str = "source") -> DataFrame:
    """Whether a copy of each document still leads to the root of the manifest of ``docs``; see :func:`build_manifest`.

    Returns the id, ``leaf, subroot, root, proof_sha256, folded_root`` and ``verified``.
    """
    manifest = build_manifest(docs, columns, copy, id_col, source_col)
    return fold_copies(manifest).select(
        F.col("id").alias(id_col), "leaf", "subroot", F.lit(manifest.root).alias("root"), F.col("proof").alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.lit(manifest.root)).alias("verified"))
