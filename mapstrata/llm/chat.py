"""Format conversations for training, merging those with a common prefix into prefix trees.

Each turn in a tree is stored once, in depth-first order. Position ids resume from the parent at every branch, and
each turn lists the token intervals of its ancestors, so a model sees every conversation as an independent sequence.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from mapstrata.frames import aliased_columns, materialize, with_columns
from mapstrata.llm.chat_template import ChatTemplate, Turn, split_turns, unescape
from mapstrata.llm.corpus import TEXT, choose_num_partitions, with_row_number
from mapstrata.llm.tokenizing import read_tokenizer
from mapstrata.operators.joins import look_up

_TOKENS_PER_BATCH = 2**19

_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_FIELDS = {
    **_INTERVAL_FIELDS,
    "parent": pa.int32(),
    "n_conversations": pa.int32(),
    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
}
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_node": pa.int32()})
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "tree_id": pa.string(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


def build_prefix_trees(
    turns: DataFrame,
    tokenizer: str | os.PathLike,
    max_tokens: int = 16_384,
    max_conversations: int = 64,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Build one row per prefix tree from rows of `conv_id`, `turn`, `role` and `text`. `tokenizer` is a tiktoken file.

    `input_ids`, `position_ids` and `loss_mask` have one entry per token. The mask covers assistant messages and,
    with `learn_to_stop`, their end-of-turn token. Each entry in `nodes` is a turn: a token attends to the earlier
    tokens of its node and to the node's `ancestors`. `conversations` records each conversation's last node.

    Conversations with the same first turn are sorted and split into blocks of `max_conversations`, so a widely
    shared system prompt does not cause skew. A tree exceeds `max_tokens` only to hold a single longer conversation,
    which is never truncated and must fit in one task.

    A null role or text is treated as empty. Rows are ordered by `turn` (nulls last), then by role and text. Every row
    is a turn, including duplicates. Rows with a null `conv_id` form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    if max_tokens < 1 or max_conversations < 1:
        raise ValueError("max_tokens and max_conversations must be positive")
    columns = aliased_columns(
        key="struct(bigint(conv_id) AS conv_id)",
        turn="turn",
        role="coalesce(role, '')",
        text=TEXT,
    )
    df = _partition_by_block(
        with_columns(turns.select(columns), is_last="turn IS NULL"), max_conversations
    )
    df = df.sortWithinPartitions("block", "nth", "is_last", "turn", "role", "text")
    build_fn = partial(
        _build_trees,
        ranks=read_tokenizer(tokenizer),
        max_tokens=max_tokens,
        learn_to_stop=learn_to_stop,
    )
    return df.select("block", "key.conv_id", "role", "text").mapInArrow(
        build_fn, from_arrow_schema(_TREE_SCHEMA)
    )


def decode_conversations(trees: DataFrame, tokenizer: str | os.PathLike) -> DataFrame:
    """Decode each conversation into its `formatted` text, its `turns` and the `loss_text` covered by the loss mask.

    All three come from the tokens that its last turn can attend to. `turns` and `loss_text` are unescaped.
    """
    decode_fn = partial(_decode_trees, ranks=read_tokenizer(tokenizer))
    return trees.drop("position_ids").mapInArrow(
        decode_fn, from_arrow_schema(_CONVERSATION_SCHEMA)
    )


def _partition_by_block(turns: DataFrame, max_conversations: int) -> DataFrame:
    """Colocate the turns of each `block` in one partition. `nth` ranks conversations with the same first turn.

    Conversations are sorted by their turn hashes, which keeps the text out of the sort. Text is shuffled by
    conversation, and shuffled a second time only for conversations that share a first turn.
    """
    hashed_turn = "struct(is_last, turn, xxhash64(role, text) AS step)"
    paths = turns.groupBy("key").agg(
        *aliased_columns(path=f"sort_array(collect_list({hashed_turn})).step")
    )
    paths = materialize(with_columns(paths, root="path[0]"))
    shared_roots = paths.groupBy("root").count().where("count > 1").select("root")
    ranked_paths = with_row_number(
        look_up(paths, shared_roots, "root"), ["root"], ["path", "key"], "nth"
    )
    ranked_turns = turns.join(
        materialize(ranked_paths.select("key", "root", "nth")), "key", "left"
    )

    block = f"concat(lower(hex(root)), '-', nth DIV {max_conversations})"
    shared_root_df = with_columns(
        ranked_turns.where("nth IS NOT NULL"), block=block
    ).repartition(choose_num_partitions(turns), "block")
    unique_root_df = with_columns(
        ranked_turns.where("nth IS NULL"),
        root=f"(min({hashed_turn}) OVER (PARTITION BY key)).step",
        nth="0L",
    )
    return shared_root_df.unionByName(with_columns(unique_root_df, block=block))


@dataclass
class _PrefixTree:
    """A prefix tree built from conversations in sorted (depth-first) order. `path` holds the latest one's nodes."""

    turns: list[Turn] = field(default_factory=list)
    nodes: list[dict[str, Any]] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    n_tokens: int = 0

    def shared_turns(self, conversation: list[tuple[str, str]]) -> list[Turn]:
        prefix = []
        for node, message in zip(self.path, conversation):
            if self.turns[node].said != message:
                break
            prefix.append(self.turns[node])
        return prefix

    def add(self, conv_id: int | None, n_shared: int, new_turns: list[Turn]) -> None:
        del self.path[n_shared:]
        for turn in new_turns:
            parent = self.path[-1] if self.path else None
            start = self.n_tokens
            self.n_tokens += len(turn.ids)
            node = {
                "start": start,
                "end": self.n_tokens,
                "parent": parent,
                "n_conversations": 0,
            }
            self.path.append(len(self.nodes))
            self.nodes.append(
                node
                | {
                    "ancestors": (
                        [] if parent is None else _visible_intervals(self.nodes[parent])
                    )
                }
            )
            self.turns.append(turn)
        for node in self.path:
            self.nodes[node]["n_conversations"] += 1
        self.conversations.append((conv_id, self.path[-1]))

    def as_row(self, tree_id: str) -> dict[str, Any]:
        offsets = (
            sum(interval["end"] - interval["start"] for interval in node["ancestors"])
            for node in self.nodes
        )
        positions = [
            np.arange(offset, offset + len(turn.ids), dtype=np.int32)
            for offset, turn in zip(offsets, self.turns)
        ]
        return {
            "tree_id": tree_id,
            "input_ids": np.concatenate([turn.ids for turn in self.turns]),
            "position_ids": np.concatenate(positions),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _visible_intervals(node: dict[str, Any]) -> list[dict[str, int]]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    start = node["start"]
    if ancestors and ancestors[-1]["end"] == start:
        ancestors, start = ancestors[:-1], ancestors[-1]["start"]
    return [*ancestors, {"start": start, "end": node["end"]}]


def _build_trees(
    batches: Iterator[pa.RecordBatch], ranks: str, max_tokens: int, learn_to_stop: bool
) -> Iterator[pa.RecordBatch]:
    template = ChatTemplate(ranks)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))

    def iter_trees() -> Iterator[tuple[dict[str, Any], int]]:
        for block, block_rows in groupby(rows, itemgetter(0)):
            tree, tree_index = _PrefixTree(), 0
            for conv_id, conv_rows in groupby(block_rows, itemgetter(1)):
                conversation = [(role, text) for _, _, role, text in conv_rows]
                prefix = tree.shared_turns(conversation)
                new_turns = [
                    template.encode(*message, learn_to_stop)
                    for message in conversation[len(prefix) :]
                ]
                if (
                    tree.nodes
                    and new_turns
                    and tree.n_tokens + sum(len(turn.ids) for turn in new_turns)
                    > max_tokens
                ):
                    yield tree.as_row(f"{block}-{tree_index}"), tree.n_tokens
                    tree, tree_index, prefix, new_turns = (
                        _PrefixTree(),
                        tree_index + 1,
                        [],
                        prefix + new_turns,
                    )
                tree.add(conv_id, len(prefix), new_turns)
            yield tree.as_row(f"{block}-{tree_index}"), tree.n_tokens

    return _to_record_batches(iter_trees(), _TREE_SCHEMA)


def _decode_trees(
    batches: Iterator[pa.RecordBatch], ranks: str
) -> Iterator[pa.RecordBatch]:
    template = ChatTemplate(ranks)

    def iter_conversations() -> Iterator[tuple[dict[str, Any], int]]:
        for tree in (tree for batch in batches for tree in batch.to_struct_array()):
            ids = np.asarray(tree["input_ids"].values)
            loss_mask = np.asarray(tree["loss_mask"].values)
            for conv_id, last_node in map(dict.values, tree["conversations"].as_py()):
                intervals = _visible_intervals(tree["nodes"][last_node].as_py())
                indices = np.concatenate(
                    [
                        np.arange(interval["start"], interval["end"])
                        for interval in intervals
                    ]
                )
                segments = np.split(
                    ids[indices], np.flatnonzero(np.diff(loss_mask[indices])) + 1
                )
                loss_text = "".join(
                    unescape(template.decode(segment)) for segment in segments[1::2]
                )
                formatted = template.decode(ids[indices])
                values = (
                    conv_id,
                    tree["tree_id"].as_py(),
                    formatted,
                    split_turns(formatted),
                    loss_text,
                )
                yield dict(zip(_CONVERSATION_SCHEMA.names, values)), len(indices)

    return _to_record_batches(iter_conversations(), _CONVERSATION_SCHEMA)


def _to_record_batches(
    rows_with_token_counts: Iterable[tuple[dict[str, Any], int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_tokens = [], 0
    for row, n_tokens in rows_with_token_counts:
        rows.append(row)
        if (buffered_tokens := buffered_tokens + n_tokens) >= _TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_tokens = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
