"""Conversation prefix trie: which conversations open with the same turns, and what sharing them saves.

A node is a distinct sequence of opening turns; the root has none. The trie is never built from the
top. Equal conversations are merged first, then sorted by their turns, so that a node's members lie
side by side. Every task peels its stretch in one pass: from the deepest turn on, it strips the last
turn of a path, merges what is left with conversations that end there, and regroups, which both
finds and adds up the nodes. Only nodes on the first and last path of a stretch may go on elsewhere;
those two paths move on to a smaller round, until one task holds the rest.

A task holds one path at a time, whatever the size of a node. A conversation travels as one row of
turn digests, so a single conversation may have some ten million turns.

Defined results for odd input: rows without a conversation id take no part; a null place comes
first, and turns of the same place are put in one fixed order; a null role or text is an empty one;
conversations named in ``conversations`` but without turns are members of the root alone; an empty
table has no nodes; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.runtime import reliable_checkpoint

PATHS_AT_ONCE = 20_000  # open paths that the last round may hold
BUSY_PARENTS = 10_000  # most parents that are broadcast

SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE = f"key binary, parent binary, depth long, {SUMS}"
PATH = f"path array<struct<turn: binary, chars: long>>, held array<struct<depth: long, {SUMS.replace(' ', ': ').replace(',:', ',')}>>"

_SUMS = [("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
_NODE = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), *_SUMS])
_PATH = pa.schema([("path", pa.list_(pa.struct([("turn", pa.binary()), ("chars", pa.int64())]))), ("held", pa.list_(pa.struct([("depth", pa.int64()), *_SUMS])))])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, order_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv_id, path, whole): the turns' digests and lengths in order, and a digest of them all."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)))
    steps = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.struct(F.col(order_col).alias("place"), digest.alias("turn"), F.char_length(text).cast("long").alias("chars")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = steps.dropna(subset=["conv_id"]).groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    path = F.transform("steps", lambda s: F.struct(s["turn"].alias("turn"), s["chars"].alias("chars")))
    return ordered.select("conv_id", path.alias("path"), F.unhex(F.md5(F.array_join(F.transform("steps", lambda s: F.base64(s["turn"])), ""))).alias("whole"))


def equal_conversations(paths: DataFrame) -> DataFrame:
    """(conv_id, n_convs, ends_sha256) of every distinct path: smallest id, number and hash of all ids.

    The ids of one path are sorted and joined over as many tasks as they fill; the hash, which has
    to see them in order, then streams over the joined pieces.
    """

    def join(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            whole, ids = (c.to_pylist() for c in part.columns)
            starts = [k for k in range(len(ids)) if k == 0 or whole[k] != whole[k - 1]]
            runs = list(zip(starts, [*starts[1:], len(ids)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([whole[a] for a, _ in runs], pa.binary()), pa.array([ids[a] for a, _ in runs], pa.int64()), pa.array([b - a for a, b in runs], pa.int64()),
                 pa.array([",".join(map(str, ids[a:b])) for a, b in runs], pa.string())], ["whole", "first", "n", "ids"])

    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, n, sha = None, 0, 0, None
        for part in parts:
            done = []
            for whole, low, count, ids in zip(*(c.to_pylist() for c in part.columns)):
                if whole == last:
                    n += count
                    sha.update(b"," + ids.encode())
                else:
                    if sha:
                        done.append((first, n, sha.hexdigest()))
                    last, first, n, sha = whole, low, count, hashlib.sha256(ids.encode())
            if done:
                yield _columns(done, ENDS)
        if sha:
            yield _columns([(first, n, sha.hexdigest())], ENDS)

    pieces = paths.select("whole", "conv_id").repartitionByRange("whole", "conv_id").sortWithinPartitions("whole", "conv_id").mapInArrow(join, "whole binary, first long, n long, ids string")
    return pieces.repartition("whole").sortWithinPartitions("whole", "first").mapInArrow(digest, "conv_id long, n_convs long, ends_sha256 string")


ENDS = pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])


def _columns(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


class Node:
    """Sums over the part of a node that has been seen so far."""

    __slots__ = ("turn", "chars", "key", "conv_id", "n", "children", "leaves", "saved", "ends")

    def __init__(self, turn: bytes, chars: int, parent: bytes):
        self.turn, self.chars = turn, chars
        self.key = hashlib.blake2b(parent + turn, digest_size=16).digest() if turn else b""
        self.conv_id, self.ends = None, None
        self.n = self.children = self.leaves = self.saved = 0

    def add(self, conv_id: int, n: int, children: int, leaves: int, saved: int, ends: str | None = None) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.n += n
        self.children += children
        self.leaves += leaves
        self.saved += saved
        self.ends = ends or self.ends

    def sums(self) -> tuple:
        return self.conv_id, self.n, self.children, self.leaves, self.saved, self.ends


NO_ENDS = hashlib.sha256().hexdigest()


def peel(paths: Iterator[tuple[list[dict], list[dict]]], last_round: bool) -> Iterator[tuple]:
    """Finished nodes, as rows of ``NODE``, and unfinished paths, as (path, held), of sorted paths.

    ``held`` lists what is known of nodes on the path. The nodes of the first and the last path
    stay unfinished unless this is the last round.
    """
    line: list[Node] = []  # the current path from the root
    opening: list[Node] = []  # the first path
    shared = -1  # depth to which the current path is the first one
    left: dict[int, tuple] = {}  # nodes of the first path that the pass has left

    def strip() -> Iterator[tuple]:
        """Take the last turn off the current path and merge its node into the one above."""
        node, depth = line.pop(), len(line)
        if depth <= shared and not last_round:
            left[depth] = node.sums()
            return
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.chars
        if line:
            line[-1].add(node.conv_id, node.n, 1, leaves, saved)
        yield node.key, line[-1].key if line else None, depth, node.conv_id, node.n, node.children, leaves, saved, node.ends or NO_ENDS

    for path, held in paths:
        same = 0
        while same < len(path) and same + 1 < len(line) and line[same + 1].turn == path[same]["turn"]:
            same += 1
        while len(line) > same + 1:
            yield from strip()
        first = not line
        if first:
            line.append(Node(b"", 0, b""))
        for step in path[same:]:
            line.append(Node(step["turn"], step["chars"], line[-1].key))
        if first:
            opening, shared = line[:], len(path)
        shared = min(shared, same) if not first else shared
        for known in held:
            line[known["depth"]].add(*list(known.values())[1:])
    if last_round:
        while line:
            yield from strip()
    for nodes, known in ((opening, left), (line, {d: x.sums() for d, x in enumerate(line)})):
        if known:
            yield [(x.turn, x.chars) for x in nodes[1:]], [(d, *s) for d, s in sorted(known.items()) if s[1]]


def _round(paths: DataFrame, last_round: bool) -> DataFrame:
    """One round of peeling over sorted partitions of ``PATH``."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in parts for row in zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
        nodes = []

        def batch(nodes: list[tuple], paths: list[tuple]) -> pa.RecordBatch:
            known = _columns(nodes, _NODE).columns if nodes else [pa.nulls(len(paths), f.type) for f in _NODE]
            rest = _columns(paths, _PATH).columns if paths else [pa.nulls(len(nodes), f.type) for f in _PATH]
            return pa.RecordBatch.from_arrays([*known, *rest], schema=pa.schema([*_NODE, *_PATH]))

        for found in peel(rows, last_round):
            if len(found) == 2:
                yield batch([], [found])
                continue
            nodes.append(found)
            if len(nodes) == 10_000:
                yield batch(nodes, [])
                nodes = []
        if nodes:
            yield batch(nodes, [])

    return reliable_checkpoint(paths.sortWithinPartitions("path").mapInArrow(run, f"{NODE}, {PATH}"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the smallest member of each one's parent.

    A parent with very many children would fill one task of a join. There can be no more than
    ``BUSY_PARENTS`` of them, so they are broadcast.
    """
    many = nodes.count() // BUSY_PARENTS
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = nodes.join(F.broadcast(parents.where(F.col("n_children") > many).drop("n_children")), "parent", "left")
    others = busy.where("parent_conv_id is null and depth > 0").drop("parent_conv_id").join(parents.where(F.col("n_children") <= many).drop("n_children"), "parent")
    return busy.where("parent_conv_id is not null or depth = 0").unionByName(others)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node of the trie over the conversations in ``turns``.

    conv_id is the node's smallest member and, with depth, its name; parent_conv_id names the node
    one turn shorter. n_convs counts members, n_children the next turns, n_leaves the childless nodes
    of the subtree. saved_tokens is the text, in characters, that the subtree's nodes would repeat if
    nothing were shared. ends_sha256 is the hash of the members that end here.
    """
    paths = reliable_checkpoint(conversation_paths(turns, conversations, id_col, order_col, role_col, text_col))
    end = F.struct(F.size("path").cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("n_children"), F.lit(0).cast("long").alias("n_leaves"),
                   F.lit(0).cast("long").alias("saved_tokens"), "ends_sha256")
    left = paths.select("conv_id", "path").join(equal_conversations(paths), "conv_id").select("path", F.array(end).alias("held")).repartitionByRange("path")
    rounds = []
    while True:
        rounds.append(_round(left, False))
        left = rounds[-1].where("path is not null").select("path", "held")
        open_paths = left.count()
        if open_paths <= PATHS_AT_ONCE:
            break
        left = left.repartitionByRange(open_paths // 1000 + 1, "path")
    nodes = _round(left.coalesce(1), True)
    for done in rounds:
        nodes = nodes.unionByName(done.where("key is not null"))
    return with_parents(nodes.drop("path", "held")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
