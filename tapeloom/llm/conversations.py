"""Repair conversation structure with minimum-cost edits and report the faults found.

Messages are shuffled once by conversation, and `edit_search` computes each repair. A conversation with too many
messages for one row is instead range-partitioned and split into segments, identified by the `stretch` column. Each
segment is searched for every pair of entry and exit states, and only these small cost summaries are grouped to select
the overall path. The result does not depend on the segment boundaries.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, product
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapeloom.llm.corpus import limit_arrow_batch_size
from tapeloom.llm.edit_search import (
    TERMINAL_COSTS,
    EDIT_COSTS,
    DELETE,
    INSERT,
    KEEP,
    NEXT_ROLE,
    START,
    STATES,
    Shape,
    cheapest_edits,
    get_next_state,
)
from tapeloom.operators.skew import balanced_join
from tapeloom.workspace import materialize, materialize_with_count

MESSAGES_PER_SEGMENT = 512
SHAPE_CACHE_SIZE = 4096
MAX_COUNT = 2**63 - 1

WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
SORT_COLUMNS = ["conv_id", "turn", "role", "text"]

SEGMENT_KEY_FIELDS = {"conv_id": pa.int64(), "stretch": pa.int64()}
AUDIT_FIELDS = dict.fromkeys(COUNT_COLUMNS, pa.int64()) | {"audit": pa.string()}
MESSAGE_FIELDS = dict.fromkeys(("position", "turn"), pa.int64()) | dict.fromkeys(
    ("role", "text", "edit"), pa.string()
)
EDIT_PATH_FIELDS = dict.fromkeys(("entry", "goal", "cost", "kept"), pa.int64())
LAST_MESSAGE_FIELDS = {"last_turn": pa.int64(), "last_initial": pa.string()}
REPAIRED_SCHEMA = pa.schema(
    SEGMENT_KEY_FIELDS
    | AUDIT_FIELDS
    | {"messages": pa.list_(pa.struct(MESSAGE_FIELDS))}
)
EDIT_PATHS_SCHEMA = pa.schema(
    SEGMENT_KEY_FIELDS
    | LAST_MESSAGE_FIELDS
    | {"routes": pa.list_(pa.struct(EDIT_PATH_FIELDS))}
)
# A segment's entry and exit states, its first output `position`, and the previous segment's last turn and role initial.
SEGMENT_BOUNDARY_SCHEMA = pa.schema(
    SEGMENT_KEY_FIELDS
    | LAST_MESSAGE_FIELDS
    | dict.fromkeys(("entry", "goal", "position"), pa.int64())
)
REPORT_SCHEMA = pa.schema(
    {"conv_id": pa.int64()} | AUDIT_FIELDS | {"repaired_sha256": pa.string()}
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations: `whole` has one row per unsplit conversation, and `split` has one row per segment."""

    whole: DataFrame
    split: DataFrame

    def messages(self) -> DataFrame:
        """Return repaired messages as (conv_id, position, turn, role, text, edit). Insertions have a null `turn`."""
        return self.whole.union(self.split).select("conv_id", F.inline("messages"))

    def report(self, expected_df: DataFrame | None = None) -> DataFrame:
        """Return each conversation's fault counts, edit `cost`, edit codes (`audit`) and a digest of the result.

        `gaps` counts missing turn numbers between the first and last turn, and `illegal` counts invalid role
        transitions between adjacent messages. The digest covers the `role:text` lines and is computed incrementally
        for split conversations. Any `conv_id` in `expected_df` without messages is reported as an empty conversation.
        """
        lines = F.concat_ws(
            "\n",
            F.transform(
                "messages",
                lambda message: F.concat_ws(":", message["role"], message["text"]),
            ),
        )
        segments_df = self.split.select(
            *SEGMENT_KEY_FIELDS, *AUDIT_FIELDS, lines.cast("binary").alias("lines")
        ).repartition("conv_id")
        report_df = self.whole.select(
            "conv_id", *AUDIT_FIELDS, F.sha2(lines, 256).alias("repaired_sha256")
        ).union(
            segments_df.sortWithinPartitions(*SEGMENT_KEY_FIELDS).mapInArrow(
                _aggregate_segments, from_arrow_schema(REPORT_SCHEMA)
            )
        )
        if expected_df is None:
            return report_df
        expected_ids_df = expected_df.select(
            F.col("conv_id").cast("long").alias("wanted")
        ).distinct()
        return (
            report_df.join(
                expected_ids_df, F.col("conv_id").eqNullSafe(F.col("wanted")), "full"
            )
            .select(
                F.coalesce("conv_id", "wanted").alias("conv_id"),
                *REPORT_SCHEMA.names[1:],
            )
            .fillna(
                dict.fromkeys(COUNT_COLUMNS, 0)
                | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
            )
        )


def repair_conversations(
    messages_df: DataFrame, messages_per_segment: int = MESSAGES_PER_SEGMENT
) -> RepairResult:
    """Repair each conversation in (conv_id, turn, role, text) rows so that it is valid as defined in `edit_search`.

    A message is classified by the first fault that applies: blank, duplicate (same role and text as an earlier one) or
    truncated (not ending in . ! or ?). Blanks and duplicates are always deleted. Other messages are kept, deleted or
    assigned the expected role, and empty messages may be inserted. At most `messages_per_segment` input messages are
    collected into a single row.

    Messages are ordered by turn (nulls first), then by role and text. A null role or text is treated as a single space,
    and rows with a null ID form one conversation. Repeated rows count as duplicates, other columns are ignored, texts
    are never truncated, and empty input produces empty output.
    """
    limit_arrow_batch_size(messages_df.sparkSession)
    normalised_df = messages_df.select(
        *[F.col(name).cast("long").alias(name) for name in ("conv_id", "turn")],
        *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")],
    ).withColumn("lot", F.xxhash64("conv_id"))
    long_keys_df, long_key_count = materialize_with_count(
        normalised_df.groupBy("lot")
        .count()
        .where(F.col("count") > messages_per_segment),
        "long",
    )
    if not long_key_count:
        repaired_df = _repair_segments(_collect_segment_messages(normalised_df))
        return RepairResult(repaired_df, repaired_df.limit(0))
    short_df, long_df = (
        balanced_join(
            normalised_df, long_keys_df, ["lot"], F.struct(*SORT_COLUMNS), how
        )
        for how in ("left_anti", "left_semi")
    )
    segments_df = materialize(
        _collect_segment_messages(_split_into_segments(long_df, messages_per_segment)),
        "stretches",
    )
    paths_df = segments_df.mapInArrow(
        _make_segment_mapper(_find_edit_paths, EDIT_PATHS_SCHEMA),
        from_arrow_schema(EDIT_PATHS_SCHEMA),
    )
    boundaries_df = paths_df.groupBy("conv_id").applyInArrow(
        _select_min_cost_paths, from_arrow_schema(SEGMENT_BOUNDARY_SCHEMA)
    )
    keyed_dfs = [
        df.withColumn("place", F.struct(*SEGMENT_KEY_FIELDS))
        for df in (segments_df, boundaries_df)
    ]
    return RepairResult(
        _repair_segments(_collect_segment_messages(short_df)),
        _repair_segments(
            keyed_dfs[0]
            .join(keyed_dfs[1].drop(*SEGMENT_KEY_FIELDS), "place")
            .drop("place")
        ),
    )


def _collect_segment_messages(df: DataFrame) -> DataFrame:
    """Return one row per segment with its sorted `messages`. Unsplit input yields one segment per conversation."""
    if "stretch" not in df.columns:
        df = df.withColumns(
            {"stretch": F.lit(0), "copies": F.lit(1), "seen": F.lit(False)}
        )
    sorted_messages = F.sort_array(
        F.collect_list(F.struct(*SORT_COLUMNS[1:], "copies", "seen"))
    )
    return df.groupBy(*SEGMENT_KEY_FIELDS).agg(sorted_messages.alias("messages"))


def _split_into_segments(df: DataFrame, messages_per_segment: int) -> DataFrame:
    """Deduplicate rows and assign each a segment ID (`stretch`).

    `copies` counts identical rows, and `seen` flags content that already appeared in an earlier turn.
    """
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    # Wrap the turn in a struct so that min() treats null as the smallest value instead of ignoring it.
    first_turns_df = df.groupBy(content_hash.alias("content")).agg(
        F.min(F.struct("turn")).alias("first")
    )
    deduplicated_df = (
        df.groupBy(*SORT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("content", content_hash)
    )
    sorted_df = (
        balanced_join(deduplicated_df, first_turns_df, ["content"], "turn")
        .select(
            *SORT_COLUMNS,
            "copies",
            (~F.col("turn").eqNullSafe(F.col("first.turn"))).alias("seen"),
        )
        .repartitionByRange(*SORT_COLUMNS)
        .sortWithinPartitions(*SORT_COLUMNS)
    )
    # The rows are distinct and sorted, so the generated IDs are stable across task retries.
    return sorted_df.withColumn(
        "stretch", F.expr(f"monotonically_increasing_id() div {messages_per_segment}")
    )


def _repair_segments(segments_df: DataFrame) -> DataFrame:
    return segments_df.mapInArrow(
        _make_segment_mapper(_repair_segment, REPAIRED_SCHEMA),
        from_arrow_schema(REPAIRED_SCHEMA),
    )


def _make_segment_mapper(
    process_segment: Callable[[dict, Callable], dict], schema: pa.Schema
) -> Callable:
    """Build a `mapInArrow` function that applies `process_segment` to each row.

    Search results are cached per task because most conversations share one of a few shapes.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = lru_cache(SHAPE_CACHE_SIZE)(cheapest_edits)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    segment | process_segment(segment, search)
                    for segment in batch.to_pylist()
                ],
                schema,
            )

    return map_batches


def _detect_faults(messages: list[dict]) -> tuple[list[str | None], Shape]:
    """Return each message's first fault and the shape of the messages that are neither blank nor duplicates.

    Mandatory deletions can be excluded from the search because they do not change the state and sort before insertions.
    """
    faults, shape, seen = [], [], set()
    for message in messages:
        content = (message["role"], message["text"])
        last_char = message["text"].rstrip(WHITESPACE)[-1:]
        if not last_char or message["seen"] or content in seen:
            faults.append(DUPLICATE if last_char else BLANK)
        else:
            faults.append(None if last_char in SENTENCE_TERMINATORS else TRUNCATED)
            shape.append((message["role"][:1], last_char not in SENTENCE_TERMINATORS))
            seen.add(content)
    return faults, tuple(shape)


def _repair_segment(stretch: dict, search: Callable) -> dict:
    messages = stretch["messages"]
    state = stretch.get("entry", START)
    faults, shape = _detect_faults(messages)
    edits, cost = search(shape, state, stretch.get("goal"))
    audit, repaired_messages = [], []
    for edit, message, repeat_count in _align_edits(edits, messages, faults):
        audit.append(edit * repeat_count)
        if edit != DELETE:
            role = message["role"] if edit == KEEP else NEXT_ROLE[state]
            repaired_messages.append(
                (
                    stretch.get("position", 0) + len(repaired_messages),
                    message["turn"],
                    role,
                    message["text"],
                    edit,
                )
            )
            state = get_next_state(state, edit, role[:1])
    counts = _count_faults(
        messages, faults, stretch.get("last_turn"), stretch.get("last_initial")
    )
    counts["cost"] = cost + EDIT_COSTS[DELETE] * (counts[BLANK] + counts[DUPLICATE])
    return {name: min(counts[name], MAX_COUNT) for name in COUNT_COLUMNS} | {
        "audit": "".join(audit),
        "messages": repaired_messages,
    }


def _align_edits(
    edits: str, messages: list[dict], faults: list[str | None]
) -> Iterator[tuple[str, dict, int]]:
    """Yield (edit, message, repeat count), interleaving the search's `edits` with the mandatory deletions."""
    remaining_edits = iter(edits)
    empty_message = {"turn": None, "text": ""}
    for message, fault in zip(messages, faults):
        was_searched = fault not in (BLANK, DUPLICATE)
        if was_searched:
            while (edit := next(remaining_edits)) == INSERT:
                yield edit, empty_message, 1
            yield edit, message, 1
        yield DELETE, message, message["copies"] - was_searched
    yield from ((edit, empty_message, 1) for edit in remaining_edits)


def _count_faults(
    messages: list[dict],
    faults: list[str | None],
    prev_turn: int | None,
    prev_initial: str | None,
) -> Counter:
    """Count faults by type. `prev_turn` and `prev_initial` describe the message preceding this segment."""
    counts = Counter()
    for message, fault in zip(messages, faults):
        extra_copies = message["copies"] - 1
        counts[fault] += 1
        counts[BLANK if fault == BLANK else DUPLICATE] += extra_copies
        counts["illegal"] += extra_copies + (
            prev_initial is not None
            and prev_initial + message["role"][:1] not in VALID_ROLE_TRANSITIONS
        )
        counts["gaps"] += (
            0 if prev_turn is None else max(message["turn"] - prev_turn - 1, 0)
        )
        prev_turn = message["turn"]
        prev_initial = message["role"][:1]
    return counts


def _find_edit_paths(stretch: dict, search: Callable) -> dict:
    """Find a segment's minimum-cost path for each feasible (entry, goal) pair, in ASCII order of the edit strings."""
    _, shape = _detect_faults(stretch["messages"])
    candidates = sorted(
        (*result, *state_pair)
        for state_pair in product(STATES, STATES)
        if (result := search(shape, *state_pair))
    )
    paths = [
        (entry, goal, cost, len(edits) - edits.count(DELETE))
        for edits, cost, entry, goal in candidates
    ]
    last_message = stretch["messages"][-1]
    return {
        "routes": paths,
        "last_turn": last_message["turn"],
        "last_initial": last_message["role"][:1],
    }


def _select_min_cost_paths(conversation: pa.Table) -> pa.Table:
    """Select each segment's first path that achieves the minimum total cost, and return the segment boundaries."""
    segments = conversation.sort_by("stretch").to_pylist()
    cost_to_go = TERMINAL_COSTS
    for segment in reversed(segments):
        paths = segment.pop("routes")
        next_cost_to_go = cost_to_go
        cost_to_go = [inf] * len(STATES)
        segment["best"] = [None] * len(STATES)
        for entry, goal, cost, message_count in map(dict.values, paths):
            if cost + next_cost_to_go[goal] < cost_to_go[entry]:
                cost_to_go[entry], segment["best"][entry] = cost + next_cost_to_go[
                    goal
                ], (goal, message_count)
    boundaries = []
    boundary = {"entry": START, "position": 0, **dict.fromkeys(LAST_MESSAGE_FIELDS)}
    for segment in segments:
        goal, message_count = segment["best"][boundary["entry"]]
        boundaries.append(
            segment | boundary | {"goal": None if segment is segments[-1] else goal}
        )
        boundary = {
            "entry": goal,
            "position": boundary["position"] + message_count,
            **{name: segment[name] for name in LAST_MESSAGE_FIELDS},
        }
    return pa.Table.from_pylist(boundaries, SEGMENT_BOUNDARY_SCHEMA)


def _aggregate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, segments in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        counts, audit, digest, separator = Counter(), [], hashlib.sha256(), b""
        for segment in segments:
            counts.update({name: segment[name] for name in COUNT_COLUMNS})
            audit.append(segment["audit"])
            if segment["lines"]:
                digest.update(separator + segment["lines"])
                separator = b"\n"
        values = [
            conv_id,
            *(min(counts[name], MAX_COUNT) for name in COUNT_COLUMNS),
            "".join(audit),
            digest.hexdigest(),
        ]
        yield pa.record_batch([[value] for value in values], REPORT_SCHEMA)
