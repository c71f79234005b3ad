"""A trie of conversations: which beginnings they share, and what sharing them saves.

Each turn becomes an id. The conversations are sorted by their turn ids and cut into
shards of neighbours. A shard is a matrix of ids, one row for each conversation, padded to
one width. In sorted order, the conversations below a node are neighbours, and a node
starts where a row differs from the row before it in any column so far. Sums over these
runs give all nodes of a depth at once.

Only the beginnings of a shard's first and last conversation can go on in other shards.
Their nodes have a key and are added up afterwards, less what the two sides of a cut have
both counted.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nestflow.llm.storage import stored
from nestflow.operators.enrich import lookup_join

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Turns in a shard, on average.
SHARD_TURNS = 20_000
#: Columns of a matrix of turn ids. Longer conversations take several matrices, one after the other.
WIDTH = 32
#: Children of a node from which they are spread over several tasks, should the join with their parents shuffle.
HOT_PARENT = 1_000_000

#: A shard's nodes, then one row about its first and last conversation.
SHARD = pa.schema([
    ("shard", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("own_parent", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("ends", pa.string()), ("ends_sha256", pa.string()),
    ("first_keys", pa.list_(pa.binary())), ("first_sums", pa.list_(pa.int64())), ("last_keys", pa.list_(pa.binary())),
])
SHARD_COLUMNS = from_arrow_schema(SHARD)
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of role and text in the order of ``turn``, null first.

    Null roles and texts become empty. Equal turn numbers are ordered by role, then text.
    Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", role, text).alias("turn"))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda turn: turn.dropFields("turn")).alias("turns"))


def id_matrix(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, left: int) -> np.ndarray:
    """Up to :data:`WIDTH` columns of turn ids from column ``left`` on, one row for each conversation, padded with zeros."""
    columns = np.arange(left, min(left + WIDTH, lengths.max()))
    inside = columns < lengths[:, None]
    return np.where(inside, ids[np.where(inside, starts[:, None] + columns, 0)], 0)


def sorted_rows(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv_ids: np.ndarray) -> np.ndarray:
    """Conversations in the order of their turn ids, then of their own ids."""
    rows = np.argsort(conv_ids, kind="stable")
    for left in reversed(range(0, lengths.max(), WIDTH)):
        longer = lengths[rows] > left  # the others have only padding here, which comes first
        some = rows[longer]
        order = np.lexsort(id_matrix(ids, starts[some], lengths[some], left).T[::-1])
        rows = np.concatenate([rows[~longer], some[order]])
    return rows


def node_starts(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For every turn of sorted conversations, whether no conversation before begins with the same turns."""
    new, changed = np.empty(len(ids), bool), np.arange(len(lengths)) == 0
    for left in range(0, lengths.max(), WIDTH):
        matrix = id_matrix(ids, starts, lengths, left)
        change = np.diff(matrix, axis=0, prepend=0) != 0
        change[:, 0] |= changed
        change = np.logical_or.accumulate(change, axis=1)
        changed = change[:, -1]
        row, column = np.nonzero(matrix)
        new[starts[row] + left + column] = change[row, column]
    return new


def path_keys(turns: np.ndarray) -> list[bytes]:
    """A key for each beginning of a conversation, the empty one first."""
    keys = [b""]
    for turn in turns:
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def shard_nodes(conv_ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, sizes: np.ndarray, shard: int) -> pa.Table:
    """The nodes of neighbouring conversations in the form of :data:`SHARD`.

    ``turns`` has two columns that tell turns apart and ``sizes`` the bytes of their texts,
    both for the turns of all conversations, one conversation after the other.
    """
    starts = np.cumsum(lengths) - lengths
    ids = np.unique(np.ascontiguousarray(turns).view("i8,i8").ravel(), return_inverse=True)[1] + 1
    rows = sorted_rows(ids, starts, lengths, conv_ids)
    place = np.concatenate([np.arange(starts[row], starts[row] + lengths[row]) for row in rows])
    conv_ids, lengths, ids, turns, sizes = conv_ids[rows], lengths[rows], ids[place], turns[place], sizes[place]
    starts = np.cumsum(lengths) - lengths
    new = node_starts(ids, starts, lengths)

    # what a text's repetitions save, summed from the first turn on
    saved = np.r_[0, np.cumsum(np.where(new, 0, sizes))]
    # a conversation ends at a leaf, unless the next one begins with all its turns
    leaf, own, after = np.ones(len(rows), bool), lengths[:-1], lengths[1:]
    same_depth = np.minimum(starts[1:] + own - 1, len(new))
    leaf[:-1] = (after < own) | ((own > 0) & np.append(new, True)[same_depth])

    found, node_of, count = [], np.zeros(len(rows), np.int64), 0
    on_edge = ([], [])  # the nodes along the first and the last conversation
    alive = np.arange(len(rows))
    for depth in range(lengths.max() + 1):
        alive = alive[lengths[alive] >= depth]
        last_text = starts[alive] + max(depth, 1) - 1
        run = np.flatnonzero(new[last_text]) if depth else np.array([0])
        sums = np.add.reduceat(np.column_stack([leaf[alive], saved[(starts + lengths)[alive]] - saved[last_text], lengths[alive] == depth]).astype(np.int64), run)
        members = np.diff(run, append=len(alive))
        found.append(np.column_stack([np.full(len(run), depth), node_of[alive[run]], np.minimum.reduceat(conv_ids[alive], run), members, alive[run], sums]))
        node_of[alive] = np.repeat(np.arange(count, count + len(run)), members)
        count += len(run)
        for edge, row in zip(on_edge, (0, -1)):
            if lengths[row] >= depth:
                edge.append(node_of[row])
    depth, parent, smallest, members, row, leaves, saving, ending = np.concatenate(found).T

    keys = np.full(count, None)
    first_keys, last_keys = path_keys(turns[: lengths[0]]), path_keys(turns[len(turns) - lengths[-1] :])
    for nodes, path in zip(on_edge, (first_keys, last_keys)):
        keys[nodes] = np.array(path, object)
    # those who end at a node are the first of its run
    ends = [",".join(map(str, conv_ids[at : at + n].tolist())) for at, n in zip(row.tolist(), ending.tolist())]
    inner = np.ones(count, bool)
    inner[on_edge[0] + on_edge[1]] = False
    columns = {
        "shard": np.full(count, shard), "key": keys, "parent_key": np.where(depth > 0, keys[parent], None), "conv_id": smallest, "depth": depth,
        "own_parent": np.where(depth > 0, smallest[parent], None), "n_convs": members, "n_children": np.bincount(parent[1:], minlength=count),
        "n_leaves": leaves, "saved_tokens": saving, "ends": np.where(inner, None, ends),
        "ends_sha256": [hashlib.sha256(text.encode()).hexdigest() if whole else None for whole, text in zip(inner, ends)],
    }
    edges = {"shard": [shard], "first_keys": [first_keys], "first_sums": [np.r_[0, np.cumsum(sizes[: lengths[0]])]], "last_keys": [last_keys]}
    return pa.concat_tables([pa.table({field.name: pa.array(part.get(field.name, [None] * n), field.type) for field in SHARD}) for part, n in ((columns, count), (edges, 1))])


def shards(conversations: DataFrame) -> DataFrame:
    """The nodes of all shards, each computed in one task."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else []
        if len(rows):
            turns = rows["turns"].combine_chunks()
            lengths = np.diff(turns.offsets.to_numpy()).astype(np.int64)
            first, second, size = (turns.flatten().field(i).to_numpy() for i in range(3))
            yield from shard_nodes(rows["conv_id"].to_numpy(), lengths, np.column_stack([first, second]), size, TaskContext.get().partitionId()).to_batches()

    text, role = (lambda turn, name=name: F.coalesce(turn[name].cast("string"), F.lit("")) for name in ("text", "role"))
    # two hashes of 64 bits tell turns apart
    turn = lambda t: F.struct(F.xxhash64(role(t), text(t)).alias("a"), F.xxhash64(F.lit(1), role(t), text(t)).alias("b"), F.octet_length(text(t)).cast("long").alias("size"))
    rows = conversations.select("conv_id", F.transform(F.coalesce("turns", F.array()), turn).alias("turns"))
    rows = stored(rows, "conversations")
    count = rows.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    return rows.repartitionByRange(-(-count // SHARD_TURNS) or 1, "turns", "conv_id").mapInArrow(nodes, SHARD_COLUMNS)


def counted_twice(edges: DataFrame) -> DataFrame:
    """What to add to the nodes that the last conversation of one shard and the first of the next share.

    The next shard took these nodes for new ones: it counted them as children, and none of
    their texts as saved. The shard before took its last conversation's end for a leaf.
    """
    before = Window.orderBy("shard")
    edges = edges.select("first_keys", "first_sums", F.lag("last_keys").over(before).alias("before")).where("before IS NOT NULL")
    edges = edges.withColumn("shared", F.size(F.array_intersect("first_keys", "before")) - 1)
    nodes = edges.select("*", F.posexplode(F.slice("first_keys", F.lit(1), F.col("shared") + 1)).alias("depth", "key"))
    goes_on = F.col("shared") == F.size("before") - 1
    saved = F.element_at("first_sums", F.col("shared") + 1) - F.element_at("first_sums", F.greatest("depth", F.lit(1)))
    return nodes.select("key", F.lit(None).cast("binary").alias("parent_key"), F.lit(None).cast("long").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
                        F.lit(0).alias("n_convs"), F.when(F.col("depth") < F.col("shared"), -1).otherwise(0).alias("n_children"),
                        F.when(goes_on, -1).otherwise(0).alias("n_leaves"), saved.alias("saved_tokens"))


def digests(ends: DataFrame) -> DataFrame:
    """``ends_key`` and the SHA-256 of its shards' ``ends``, joined by commas in the shards' order.

    A digest is taken in one task, which reads a text for each shard and holds one at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        done = lambda: pa.RecordBatch.from_pydict({"ends_key": [key], "digest": [state.hexdigest()]})
        for batch in batches:
            for next_key, text in zip(batch["key"].to_pylist(), batch["ends"]):
                if next_key == key:
                    state.update(b",")
                else:
                    if state:
                        yield done()
                    key, state = next_key, hashlib.sha256()
                state.update(text.as_buffer())
        if state:
            yield done()

    return ends.repartition("key").sortWithinPartitions("key", "shard").select("key", "ends").mapInArrow(digest, "ends_key binary, digest string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``conversations`` has ``conv_id`` (long) and ``turns``, an array of role and text. Null
    roles, texts and turns count as empty, a null array as no turns; rows without a
    ``conv_id`` are left out, and each row counts by itself. Columns of a node:

    * ``conv_id``, the smallest among its members, which are the conversations that begin so, and ``depth``, its number of turns
    * ``parent_conv_id``, the ``conv_id`` of the node one turn shorter; null for the empty beginning
    * ``n_convs`` members, ``n_children`` nodes one turn longer, ``n_leaves`` nodes without children at or below it
    * ``saved_tokens``, the bytes of text at or below it that need not be processed again if members share them
    * ``ends_sha256``, SHA-256 of the ascending ids, joined by commas, of members without further turns

    No conversations give no rows.
    """
    parts = stored(shards(conversations.where("conv_id IS NOT NULL")), "trie-shards")
    nodes = parts.where("first_keys IS NULL")
    inner, edge = nodes.where("key IS NULL"), nodes.where("key IS NOT NULL")
    columns = ["key", "parent_key", "conv_id", "depth", *COUNTS]
    whole = edge.select(*columns).union(counted_twice(parts.where("first_keys IS NOT NULL"))).groupBy("key", "depth").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in COUNTS])
    ends = digests(edge.where("ends != ''"))
    none = hashlib.sha256().hexdigest()
    whole = stored(whole.join(ends, whole["key"] == ends["ends_key"], "left").select(
        "parent_key", "conv_id", F.lit(None).cast("long").alias("own_parent"), "depth", *COUNTS, F.coalesce("digest", F.lit(none)).alias("ends_sha256"), "key"), "trie-edges")
    every = inner.select(*whole.columns).union(whole).drop("key")
    parents = whole.select(F.col("key").alias("node_key"), F.col("conv_id").alias("found_parent"))
    joined = lookup_join(every, parents, "parent_key", "node_key", hot_key_rows=HOT_PARENT)
    return joined.select("conv_id", "depth", F.coalesce("found_parent", "own_parent").alias("parent_conv_id"), *COUNTS, "ends_sha256")
