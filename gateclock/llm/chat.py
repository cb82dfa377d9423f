"""Format conversations as prefix trees for training, so that shared turns are encoded once.

Sorting conversations by their turns puts them in depth-first prefix tree order, so each task only holds the current
tree in memory. Range partitioning avoids skew by spreading a common system prompt or a heavily duplicated conversation
across tasks; each tree stores its own copy of the turns it needs.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gateclock.llm.batches import iter_chunks, sanitize_utf8, to_record_batches
from gateclock.llm.bpe import Decoder, Encoder
from gateclock.llm.chat_template import ChatTemplate
from gateclock.llm.skew import lookup, with_preceding_size
from gateclock.llm.tokenizer import Tokenizer
from gateclock.runtime import checkpoint_with_count, register_package_by_value

MAX_TREE_TOKENS = 16_384
MAX_TREE_CONVERSATIONS = 1024
# Well beyond a model's context window. Caps the turns per row, however many input rows share a `conv_id`.
MAX_TURNS_PER_PART = 4096
LOSS_ROLE = "assistant"

_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_NODE_FIELDS = _INTERVAL_FIELDS | {
    "parent": pa.int32(),
    "weight": pa.int32(),
    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
}
_CONVERSATION_PART_FIELDS = {
    "conv_id": pa.int64(),
    "part": pa.int64(),
    "parts": pa.int64(),
}
TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "conversations": pa.list_(
            pa.struct(_CONVERSATION_PART_FIELDS | {"last_node": pa.int32()})
        ),
    }
)
CONVERSATION_SCHEMA = pa.schema(
    {
        **_CONVERSATION_PART_FIELDS,
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


class _Turn(NamedTuple):
    """An encoded turn: its (role, text) pair, token IDs and loss mask."""

    content: tuple[str, str]
    token_ids: np.ndarray
    loss_mask: np.ndarray


class _PrefixTree:
    """A prefix tree built incrementally from conversations in depth-first order."""

    def __init__(self):
        self.turns: list[_Turn] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.tokens = 0
        # Node path of the last conversation added. Later conversations cannot share any other existing node.
        self._branch: list[int] = []

    def shared_turns(self, turns: Sequence[_Turn]) -> int:
        """Return the length of the common prefix of `turns` and the current branch."""
        matches = [
            self.turns[node].content == turn.content
            for node, turn in zip(self._branch, turns)
        ]
        return [*matches, False].index(False)

    def add(self, metadata: dict, turns: Sequence[_Turn]) -> None:
        del self._branch[self.shared_turns(turns) :]
        for turn in turns[len(self._branch) :]:
            parent = self._branch[-1] if self._branch else None
            ancestors = (
                [] if parent is None else _attention_intervals(self.nodes[parent])
            )
            start, self.tokens = self.tokens, self.tokens + len(turn.token_ids)
            self._branch.append(len(self.nodes))
            self.turns.append(turn)
            self.nodes.append(
                dict(
                    start=start,
                    end=self.tokens,
                    parent=parent,
                    weight=0,
                    ancestors=ancestors,
                )
            )
        for node in self._branch:
            self.nodes[node]["weight"] += 1
        self.conversations.append(metadata | {"last_node": self._branch[-1]})

    def row(self) -> dict:
        offsets = (
            sum(span["end"] - span["start"] for span in node["ancestors"])
            for node in self.nodes
        )
        positions = [
            offset + np.arange(len(turn.token_ids), dtype=np.int32)
            for offset, turn in zip(offsets, self.turns)
        ]
        return {
            "token_ids": np.concatenate([turn.token_ids for turn in self.turns]),
            "position_ids": np.concatenate(positions),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self.turns]),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def _attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _encode_conversations(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, loss_role: str
) -> Iterator[tuple[dict, list]]:
    """Yield each conversation's metadata and encoded turns.

    Text is encoded separately from its delimiters so that the loss mask covers exactly the text.
    """
    encoder = Encoder(tokenizer)
    template = ChatTemplate(tokenizer.special)
    for chunk in iter_chunks(batches):
        conversations = [
            [(turn["role"], turn["text"]) for turn in turns]
            for turns in chunk["turns"].to_pylist()
        ]
        distinct_contents = list(
            {content for turns in conversations for content in turns}
        )
        segments = encoder.encode(
            [
                segment
                for content in distinct_contents
                for segment in template.parts(*content)
            ]
        )
        encoded_turns = {}
        for content, *ids in zip(
            distinct_contents, segments[::3], segments[1::3], segments[2::3]
        ):
            loss_mask = np.repeat(
                [False, content[0] == loss_role, False], list(map(len, ids))
            )
            encoded_turns[content] = _Turn(content, np.concatenate(ids), loss_mask)
        for metadata, turns in zip(
            chunk.select(list(_CONVERSATION_PART_FIELDS)).to_pylist(), conversations
        ):
            yield metadata, [encoded_turns[content] for content in turns]


def _pack_trees(
    conversations: Iterable[tuple[dict, list]], max_tokens: int, max_conversations: int
) -> Iterator[dict]:
    tree = _PrefixTree()
    for metadata, turns in conversations:
        num_shared_turns = tree.shared_turns(turns)
        new_tokens = sum(len(turn.token_ids) for turn in turns[num_shared_turns:])
        has_capacity = len(tree.conversations) < max_conversations and (
            not new_tokens or tree.tokens + new_tokens <= max_tokens
        )
        if tree.conversations and not (num_shared_turns and has_capacity):
            yield tree.row()
            tree = _PrefixTree()
        tree.add(metadata, turns)
    if tree.conversations:
        yield tree.row()


def _group_short_conversations(entries_df: DataFrame) -> DataFrame:
    """Collect the sorted `turns` of conversations that are known to fit in a single part."""
    grouped_df = entries_df.groupBy("conversation").agg(
        F.sort_array(F.collect_list("entry"))["content"].alias("turns")
    )
    return grouped_df.withColumns(
        {"part": F.lit(0).cast("bigint"), "parts": F.lit(1).cast("bigint")}
    )


def _split_long_conversations(
    entries_df: DataFrame, part_counts_df: DataFrame, part_turns: int
) -> DataFrame:
    """Split long conversations into parts of at most `part_turns` turns, computing turn offsets across tasks.

    Duplicate rows stay run-length encoded until they are grouped into a part.
    """
    runs_df = entries_df.groupBy("conversation", "entry").agg(
        F.count("*").alias("size")
    )
    start = F.col("before")
    end = F.col("before") + F.col("size")
    part = F.col("part")
    overlapping_parts = F.sequence(
        F.floor(start / part_turns), F.floor((end - 1) / part_turns)
    )
    run_length = (
        F.least(end, (part + 1) * part_turns) - F.greatest(start, part * part_turns)
    ).cast("int")
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("before", "entry.content", run_length.alias("repeats")))
    )
    return (
        with_preceding_size(runs_df, part_counts_df, "conversation", "entry")
        .withColumn("part", F.explode(overlapping_parts))
        .groupBy("conversation", "part", "parts")
        .agg(
            F.flatten(
                F.transform(
                    sorted_runs, lambda run: F.array_repeat(run.content, run.repeats)
                )
            ).alias("turns")
        )
    )


def _assemble_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Collect each conversation's `turns` in order, split into parts of at most `part_turns` turns.

    Turns are first counted using only the IDs, so that a long conversation is never shuffled to a single task.
    """
    content = F.struct(
        sanitize_utf8("role").alias("role"), sanitize_utf8("text").alias("text")
    ).alias("content")
    entries_df = turns_df.select(
        # Wrap the ID in a struct to make the join key null-safe.
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias(
            "conversation"
        ),
        F.struct(F.isnull("turn").alias("is_unnumbered"), "turn", content).alias(
            "entry"
        ),
    )
    counts_df = entries_df.groupBy("conversation").agg(
        F.ceil(F.count("*") / part_turns).alias("parts")
    )
    part_counts_df, num_long_conversations = checkpoint_with_count(
        counts_df.where("parts > 1")
    )
    joined_df = lookup(
        entries_df,
        part_counts_df,
        num_long_conversations,
        "conversation",
        F.col("entry"),
    )
    parts_df = _group_short_conversations(joined_df.where("parts IS NULL"))
    if num_long_conversations:
        parts_df = parts_df.unionByName(
            _split_long_conversations(
                joined_df.where("parts IS NOT NULL"), part_counts_df, part_turns
            )
        )
    return parts_df.select("conversation.conv_id", "part", "parts", "turns")


def build_prefix_trees(
    turns_df: DataFrame,
    tokenizer: Tokenizer,
    max_tokens: int = MAX_TREE_TOKENS,
    max_conversations: int = MAX_TREE_CONVERSATIONS,
    loss_role: str = LOSS_ROLE,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Pack conversations that share a first turn into prefix trees, one tree per output row.

    The input needs `conv_id`, `turn`, `role` and `text` columns. In the output:

    - `token_ids` holds each turn of the tree once, in depth-first order. `position_ids` holds each token's position
      within its conversations, and `loss_mask` selects the text of `loss_role` turns.
    - `nodes` has one entry per turn: its token range (`start`, `end`), `parent`, `weight` (the number of conversations
      containing it) and the token intervals of its `ancestors`. A token attends to those intervals and, causally, to
      its own node.
    - `conversations` lists each `conv_id` with its `last_node`, `part` index and total number of `parts`.

    A tree that would exceed `max_tokens` or `max_conversations` continues in a new row. A single conversation longer
    than `max_tokens` produces an oversized row. Only conversations with more than `part_turns` turns are split into
    parts, with no attention across parts.

    Null roles and texts are treated as empty strings. Turns are sorted by `turn` (nulls last), then by role and text,
    and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces no rows.
    """
    paths_df = _assemble_conversations(turns_df, part_turns).withColumn(
        "path", F.transform("turns", lambda turn: F.xxhash64(turn))
    )
    sort_keys = ("path", "conv_id", "part")
    sorted_df = (
        paths_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("path")
    )

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = _pack_trees(
            _encode_conversations(batches, tokenizer, loss_role),
            max_tokens,
            max_conversations,
        )
        return to_record_batches(
            trees, TREE_SCHEMA, lambda tree: tree["token_ids"].nbytes
        )

    register_package_by_value()
    return sorted_df.mapInArrow(build_partition_trees, from_arrow_schema(TREE_SCHEMA))


def _iter_branches(
    trees: pa.RecordBatch,
) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray]]:
    """For each terminal node, yield the conversations ending there and its branch's token IDs and loss mask."""
    for index, (nodes, conversations) in enumerate(
        zip(trees["nodes"].to_pylist(), trees["conversations"].to_pylist())
    ):
        token_arrays = (
            trees[name][index].values
            for name in ("token_ids", "position_ids", "loss_mask")
        )
        ids, positions, loss_mask = (
            values.to_numpy(zero_copy_only=False) for values in token_arrays
        )
        conversations_by_last_node: dict[int, list[dict]] = {}
        for metadata in conversations:
            conversations_by_last_node.setdefault(metadata["last_node"], []).append(
                metadata
            )
        for node, branch_conversations in conversations_by_last_node.items():
            indices = np.concatenate(
                [
                    np.arange(span["start"], span["end"])
                    for span in _attention_intervals(nodes[node])
                ]
            )
            if not np.array_equal(positions[indices], np.arange(len(indices))):
                raise ValueError(
                    f"The positions of {branch_conversations[0]} do not follow its intervals"
                )
            yield branch_conversations, ids[indices], loss_mask[indices]


def decode_conversations(trees_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each conversation in the output of `build_prefix_trees` from the tokens its last turn attends to.

    Returns `conv_id`, `part`, `parts`, the `formatted` text, its parsed `turns`, and the unescaped `loss_text` selected
    by the loss mask.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        decoder = Decoder(tokenizer)
        template = ChatTemplate(tokenizer.special)
        for chunk in iter_chunks(batches):
            for conversations, ids, loss_mask in _iter_branches(chunk):
                formatted, loss_text = decoder.decode(pa.array([ids, ids[loss_mask]]))
                decoded = dict(
                    formatted=formatted,
                    turns=template.turns(formatted),
                    loss_text=template.unescape(loss_text),
                )
                yield from (metadata | decoded for metadata in conversations)

    register_package_by_value()
    return trees_df.select(*TREE_SCHEMA.names).mapInArrow(
        lambda batches: to_record_batches(
            decode_partition(batches),
            CONVERSATION_SCHEMA,
            lambda row: len(row["formatted"]),
        ),
        from_arrow_schema(CONVERSATION_SCHEMA),
    )
