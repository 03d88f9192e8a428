"""A prefix trie over conversations: which openings they share, and what sharing saves.

A node stands for the first turns of one or more conversations.  Each task
puts its conversations into Z-fast tries, which keep one entry per branch
instead of one per turn, and gives their nodes turn by turn.  A grouping by
prefix merges them, so an opening that a third of all conversations share
reaches the shuffle once per trie.

Prefixes are told apart by 128-bit digests, each of a turn and the digest
before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.columns import stream_rows
from botsift.sources.tables import kept

ROOT = b""
#: Conversations that are put into a trie together.
BATCH = 1_000
#: Turns after which a task hands its trie on and starts the next.
TRIE_TURNS = 500_000
#: Conversation ids whose text a task joins before they are digested.
ENDS_CHUNK = 10_000


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Branch:
    """A compacted node: the prefixes ``above + 1`` to ``depth`` of ``path``, which the same conversations share."""

    __slots__ = ("above", "depth", "path", "sizes", "children", "ends", "least")

    def __init__(self, above: int, depth: int, path: list, sizes: list, ends: int, least: int | None):
        self.above, self.depth, self.path, self.sizes = above, depth, path, sizes
        self.children: dict[bytes, Branch] = {}
        self.ends, self.least = ends, least


class ZFastTrie:
    """Branches by the digest of their handle, the prefix at the two-fattest depth of the branch.

    A sequence is a list of prefix digests, so two sequences share a prefix
    if they agree in one place.
    """

    def __init__(self):
        self.root = Branch(0, 0, [], [], 0, None)
        self.handles: dict[bytes, Branch] = {}
        self.turns = 0

    def exit_branch(self, path: list) -> Branch:
        """The branch at which ``path`` leaves the trie, found by fat binary search over depths."""
        found, low, high = self.root, 0, len(path)
        while low < high:
            at = fattest(low, high)
            branch = self.handles.get(path[at - 1])
            if branch is None:
                high = at - 1
            else:
                found, low = branch, branch.depth
        if found.depth < len(path) and (found is self.root or found.path[found.depth - 1] == path[found.depth - 1]):
            return found.children.get(path[found.depth], found)
        return found

    def insert(self, conversations: list[tuple[int, list, list]]) -> None:
        """Add a batch of (id, prefix digests, bytes per turn); equal sequences are searched once."""
        for _, same in groupby(sorted(conversations, key=lambda c: (c[1][-1] if c[1] else ROOT, c[0])), key=lambda c: c[1][-1] if c[1] else ROOT):
            least, path, sizes = next(same)
            self.add(path, sizes, 1 + sum(1 for _ in same), least)

    def add(self, path: list, sizes: list, ends: int, least: int) -> None:
        branch = self.exit_branch(path)
        shared = self.shared_depth(branch, path)
        if shared < branch.depth:
            branch = self.split(branch, shared)
        if shared < len(path):
            leaf = Branch(shared, len(path), path, sizes, ends, least)
            branch.children[path[shared]] = leaf
            self.handles[path[fattest(shared, len(path)) - 1]] = leaf
            self.turns += len(path)
        else:
            branch.ends += ends
            branch.least = least if branch.least is None else min(branch.least, least)

    @staticmethod
    def shared_depth(branch: Branch, path: list) -> int:
        """Number of turns that ``path`` has in common with ``branch``, at least those above it."""
        low, high = branch.above, min(branch.depth, len(path))
        while low < high:
            middle = (low + high + 1) // 2
            if branch.path[middle - 1] == path[middle - 1]:
                low = middle
            else:
                high = middle - 1
        return low

    def split(self, lower: Branch, depth: int) -> Branch:
        """Cut ``lower`` at ``depth``; returns the new branch above the cut."""
        upper = Branch(lower.above, depth, lower.path, lower.sizes, 0, None)
        del self.handles[lower.path[fattest(lower.above, lower.depth) - 1]]
        parent = self.parent(lower)
        parent.children[lower.path[lower.above]] = upper
        upper.children[lower.path[depth]] = lower
        lower.above = depth
        for branch in (upper, lower):
            self.handles[branch.path[fattest(branch.above, branch.depth) - 1]] = branch
        return upper

    def parent(self, branch: Branch) -> Branch:
        """The branch that ends where ``branch`` begins."""
        found, low, high = self.root, 0, branch.above
        while low < high:
            at = fattest(low, high)
            above = self.handles.get(branch.path[at - 1])
            if above is None:
                high = at - 1
            else:
                found, low = above, above.depth
        return found

    def nodes(self) -> Iterator[tuple]:
        """(prefix, parent's prefix, depth, bytes of the last turn, least id, conversations) of every prefix."""
        order = [self.root]
        for branch in order:
            order.extend(branch.children.values())
        totals: dict[int, tuple[int, int | None]] = {}
        for branch in reversed(order):
            below = [totals.pop(id(child)) for child in branch.children.values()]
            count = branch.ends + sum(n for n, _ in below)
            least = min((x for x in (branch.least, *(x for _, x in below)) if x is not None), default=None)
            totals[id(branch)] = count, least
            for depth in range(branch.above + 1, branch.depth + 1):
                yield branch.path[depth - 1], branch.path[depth - 2] if depth > 1 else ROOT, depth, branch.sizes[depth - 1], least, count
        count, least = totals[id(self.root)]
        if count:
            yield ROOT, None, 0, 0, least, count


def sequences(turns: DataFrame, conversations: DataFrame | None, conv_id: str, order: str, role: str, text: str) -> DataFrame:
    """``conv_id``, ``prefixes`` (a digest per turn) and ``sizes`` (bytes of text per turn) of each conversation."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    # Turns are digested before the shuffle, which then moves no texts.
    digest = F.sha2(F.concat(F.char_length(said[0]).cast("string"), F.lit(":"), *said), 256)
    rows = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.col(order).alias("turn"), digest.alias("said"), F.octet_length(said[1]).cast("bigint").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_id).cast("bigint").alias("conv_id")), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said")

    def link(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, own in groupby(rows, key=lambda r: r[0]):
            prefixes, sizes, last = [], [], ROOT
            for _, _, said, size in own:
                if said is not None:
                    last = hashlib.blake2b(last + said, digest_size=16).digest()
                    prefixes.append(last)
                    sizes.append(size)
            yield key, prefixes, sizes

    return stream_rows(rows, "conv_id BIGINT, prefixes ARRAY<BINARY>, sizes ARRAY<BIGINT>", link)


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix of the ``sequences``: ``prefix``, ``parent``, ``depth``, ``size``, ``conv_id``, ``n_convs``."""
    def build(rows: Iterator[tuple]) -> Iterator[tuple]:
        trie = ZFastTrie()
        while batch := list(islice(rows, BATCH)):
            trie.insert(batch)
            if trie.turns >= TRIE_TURNS:
                yield from trie.nodes()
                trie = ZFastTrie()
        yield from trie.nodes()

    parts = stream_rows(paths, "prefix BINARY, parent BINARY, depth BIGINT, size BIGINT, conv_id BIGINT, n_convs BIGINT", build)
    return parts.groupBy("prefix").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
                                       F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))


def ends_digests(paths: DataFrame) -> DataFrame:
    """``prefix`` and ``ends_sha256``, of the ids of conversations that are just this prefix, ascending and comma-joined.

    Ids are joined in chunks, so that a prefix with very many of them is
    digested from few rows.
    """
    ends = paths.select(F.coalesce(F.try_element_at("prefixes", F.lit(-1)), F.lit(ROOT)).alias("prefix"), "conv_id")

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for prefix, own in groupby(rows, key=lambda r: r[0]):
            ids = (key for _, key in own)
            while part := list(islice(ids, ENDS_CHUNK)):
                yield prefix, part[0], ",".join(map(str, part))

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for prefix, own in groupby(rows, key=lambda r: r[0]):
            state = hashlib.sha256(next(own)[2])
            for _, _, part in own:
                state.update(b"," + part)
            yield prefix, state.hexdigest()

    chunks = stream_rows(ends.repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id"),
                         "prefix BINARY, first BIGINT, ids STRING", join)
    return stream_rows(chunks.repartition("prefix").sortWithinPartitions("prefix", "first"), "prefix BINARY, ends_sha256 STRING", digest)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, *, conv_id: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    Conversations are ordered by ``turn``, nulls first, ties by a digest of
    what is said; null roles and texts are empty; repeated rows are turns of
    their own.  ``conversations`` names, by ``conv_id``, conversations that may
    have no turn.  Rows without a conversation id are left out.  A task holds
    one conversation's digests at a time, about 60 bytes a turn.

    ``conv_id``, the least one that begins so; ``depth``, its number of turns
    (0 for the root); ``parent_conv_id``, the parent's; ``n_convs``;
    ``n_children``; ``n_leaves`` of the subtree; ``saved_bytes``, text bytes of
    the subtree that need not be repeated if each node's last turn is kept
    once; ``ends_sha256``, of the ids of conversations that end here.
    """
    paths = kept(sequences(turns, conversations, conv_id, turn, role, text))
    nodes = kept(trie_nodes(paths))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    nodes = kept(nodes.join(children, "prefix", "left").na.fill(0, ["n_children"]))
    # A conversation is the least one on a run of nodes that reaches down to its end.  Above the run, its nodes belong
    # to others, and get the run's sums from it; inside the run, sums go from the end up.
    saved, leaf = (F.col("n_convs") - 1) * F.col("size"), (F.col("n_children") == 0).cast("bigint")
    runs = kept(nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.min_by("parent", "depth").alias("parent"),
                                             F.sum(saved).alias("saved"), F.sum(leaf).alias("leaves")))
    above = F.when(F.col("top") > 0, F.concat(F.array(F.lit(ROOT)), F.slice("prefixes", 1, F.greatest(F.col("top") - 1, F.lit(0)).cast("int"))))
    given = (paths.join(runs, "conv_id").select(F.explode(above).alias("prefix"), "saved", "leaves")
             .groupBy("prefix").agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("leaves_below")))
    least = nodes.where("depth = 0").select("conv_id").first()
    parents = runs.where("top > 1").select(F.col("conv_id").alias("run"), "parent").join(
        nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv")), "parent").select("run", "parent_conv")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    first_of_run = F.lead("depth").over(upwards).isNull()
    summed = (nodes.withColumn("saved_own", F.sum(saved).over(upwards)).withColumn("leaves_own", F.sum(leaf).over(upwards))
              .withColumn("first_of_run", first_of_run).join(parents, F.col("conv_id") == F.col("run"), "left"))
    parent = (F.when(F.col("depth") == 0, None).when(~F.col("first_of_run"), F.col("conv_id"))
              .when(F.col("depth") == 1, F.lit(least.conv_id if least else None)).otherwise(F.col("parent_conv")))
    none = F.lit(hashlib.sha256().hexdigest())
    return summed.join(given, "prefix", "left").join(ends_digests(paths), "prefix", "left").select(
        "conv_id", "depth", parent.cast("bigint").alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaves_own") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("saved_own") + F.coalesce("saved_below", F.lit(0))).alias("saved_bytes"), F.coalesce("ends_sha256", none).alias("ends_sha256"))
