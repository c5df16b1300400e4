"""Repair the structure of chat transcripts with minimum-cost edits, found by survivor-coalescence Viterbi decoding.

A valid conversation is either empty or an optional system message followed by user/assistant message pairs.
Roles are identified by their first letter, so the grammar is ``(s?(ua)+)?``. A message can be kept (K), reassigned
to the expected role (R) or deleted (D), and an empty message can be inserted (I).

Messages are shuffled once, by conversation and *segment* (a range of turn numbers), and streamed through the
decoder, which buffers only those whose edit is undecided. A multi-segment conversation is spread across tasks. Each
segment first computes the minimum-cost transition between every pair of states, the same decoder finds the best path
through these small summaries, and the segments are then repaired in parallel with their chosen entry and exit states.
"""

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, groupby, product
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    isnotnull,
    length,
    lit,
    rtrim,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gridmill.llm.ranking import MAX_SCORE
from gridmill.llm.segments import MESSAGE_ORDER, SEGMENT_KEY, split_into_segments
from gridmill.llm.survivors import Transition, SurvivorPaths
from gridmill.llm.words import text_or_empty
from gridmill.workspace import materialize, repartition_by_keys

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_MARKS = (".", "!", "?")
COUNT_COLUMNS = ("blank", "duplicate", "truncated", "illegal", "cost")

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _END = range(5)
# Maps each state to its allowed role initials and the resulting next states.
_TRANSITIONS = {
    _START: {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    _AFTER_SYSTEM: {"u": _AFTER_USER},
    _AFTER_USER: {"a": _AFTER_ASSISTANT},
    _AFTER_ASSISTANT: {"u": _AFTER_USER},
}
_VALID_ROLE_PAIRS = ("su", "ua", "au")

_COUNTS_SCHEMA = ", ".join(
    f"{name} long" for name in ("first_turn", "last_turn", "n_turns", *COUNT_COLUMNS)
)
_MESSAGES_TYPE = "array<struct<turn: long, role: string, text: string>>"
_ROWS_PER_BATCH = 512
_MESSAGE_OVERHEAD_CHARS = 64


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a message is free; ``truncated`` is a penalty for retaining a truncated message."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


def repair_conversations(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    segment_turns: int = 4096,
    part_chars: int = 1 << 18,
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation usually produces one row, flagged ``whole``. If it spans multiple segments of ``segment_turns``
    turn numbers or exceeds ``part_chars`` characters, it is split into rows to be read in ``segment``, ``part`` order;
    neither size affects the repair. Each row has the repaired ``messages`` (``turn``, ``role``, ``text``), an ``audit``
    string of edit codes in order, the ``COUNT_COLUMNS``, and the ``first_turn``, ``last_turn`` and ``n_turns`` of its
    input. Inserted messages have a null ``turn``. A heavily skewed turn, including null, is spread over multiple
    segments; see ``split_into_segments``.

    Only a message's first fault is counted: ``blank`` (whitespace only), ``duplicate`` (same role and text as an
    earlier message) or ``truncated`` (does not end in one of ``SENTENCE_MARKS``). Blank and duplicate messages are
    always deleted. ``illegal`` counts invalid role transitions between adjacent messages. Ties in cost are broken
    by the lexicographically smallest audit.

    Messages are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, a
    repeated row is a duplicate, and text length is unlimited. Rows with a null ``conv_id`` are dropped, and empty
    input produces no rows.
    """
    if segment_turns < 1 or part_chars < 1:
        raise ValueError("segment_turns and part_chars must be at least 1")
    valid_df = messages.where(isnotnull("conv_id"))
    df = valid_df.select(
        "conv_id", col("turn").cast("long"), text_or_empty("role"), text_or_empty()
    )
    df, split_segments_df = split_into_segments(df, segment_turns)
    df = _annotate_messages(df)
    grammar = _Grammar(costs)
    schema_ddl = f"segment long, part int, whole boolean, audit string, {_COUNTS_SCHEMA}, messages {_MESSAGES_TYPE}"
    return _map_segments(
        df,
        _borders(df, split_segments_df, grammar),
        partial(_repair_segment, grammar, part_chars),
        schema_ddl,
    )


def audit_conversations(
    repaired_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` to one row per conversation.

    Each row has ``gaps``, the ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``. ``gaps`` counts the turn numbers
    missing between the first and last turn, and ``repaired_sha256`` hashes the ``role:text`` lines. A ``conv_id`` in
    ``expected_df`` with no messages gets zero counts, an empty audit and the digest of the empty string. SHA-256 is
    sequential, so all parts of a long conversation stream through one task; ``whole`` conversations are hashed
    up front so their text is not shuffled again.
    """
    lines_sql = "array_join(transform(messages, message -> concat(message.role, ':', message.text)), '\\n')"
    parts_df = repaired_df.selectExpr(
        "* EXCEPT (messages, whole)",
        f"if(whole, sha2({lines_sql}, 256), NULL) AS digest",
        f"if(whole OR size(messages) = 0, NULL, binary({lines_sql})) AS lines",
    )
    if expected_df is not None:
        parts_df = parts_df.unionByName(
            expected_df.select("conv_id").dropna().distinct(), allowMissingColumns=True
        )

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        return (
            (conv_id, *_audit_parts(parts))
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )

    schema_ddl = ", ".join(
        [
            *(f"{name} long" for name in ("gaps", *COUNT_COLUMNS)),
            "audit string, repaired_sha256 string",
        ]
    )
    return _map_partitions(
        repartition_by_keys(parts_df, "conv_id").sortWithinPartitions(
            *SEGMENT_KEY, "part"
        ),
        audit_partition,
        schema_ddl,
    )


class _Message(NamedTuple):
    conv_id: object
    segment: int
    turn: int | None
    role: str
    text: str
    fault: str | None
    digest: bytes
    border: dict | None


class _SegmentBoundary(NamedTuple):
    """Context a segment needs from the rest of its conversation. Defaults describe a single-segment conversation."""

    seen: Iterable[bytes] = ()
    entry: int = _START
    exit: int = _END
    initial_before: str | None = None


class _Grammar:
    """Decoder transitions. Each is zero or more insertions followed by one message edit or the conversation's end."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        message_types = product(
            ("s", "u", "a", ""), (None, "blank", "duplicate", "truncated")
        )
        self._moves = {
            message_type: self._cheapest_moves(*message_type)
            for message_type in message_types
        }
        accepting_states = (_START, _AFTER_ASSISTANT)
        self.closing = [
            transition._replace(target=_END)
            for transition in self._insertions()
            if transition.target in accepting_states
        ]
        # Dominance rules for pruning: _AFTER_ASSISTANT allows everything _START does, except keeping one system message.
        self.hopeless = (
            (_START, _AFTER_ASSISTANT, costs.delete),
            (_AFTER_SYSTEM, _AFTER_ASSISTANT, 0),
        )

    def moves(self, message: _Message) -> list[Transition]:
        return (
            self._moves.get((message.role[:1], message.fault))
            or self._moves["", message.fault]
        )

    def _insertions(self) -> Iterator[Transition]:
        for source in _TRANSITIONS:
            state = source
            for edits in ("", "I", "II"):
                yield Transition(source, state, len(edits) * self._costs.insert, edits)
                state = _TRANSITIONS[state][_expected_role(state)[0]]

    def _cheapest_moves(self, role_initial: str, fault: str | None) -> list[Transition]:
        costs, candidates = self._costs, []
        penalty = costs.truncated if fault == "truncated" else 0
        for source, state, insert_cost, edits in self._insertions():
            candidates.append(
                Transition(source, state, insert_cost + costs.delete, edits + "D")
            )
            if fault in (None, "truncated"):
                next_state = _TRANSITIONS[state][_expected_role(state)[0]]
                candidates.append(
                    Transition(
                        source,
                        next_state,
                        insert_cost + costs.rerole + penalty,
                        edits + "R",
                    )
                )
                if role_initial in _TRANSITIONS[state]:
                    candidates.append(
                        Transition(
                            source,
                            _TRANSITIONS[state][role_initial],
                            insert_cost + penalty,
                            edits + "K",
                        )
                    )
        return [
            next(group) for _, group in groupby(sorted(candidates), itemgetter(0, 1))
        ]


def _expected_role(state: int) -> str:
    return "assistant" if state == _AFTER_USER else "user"


def _annotate_messages(df: DataFrame) -> DataFrame:
    """Add a ``digest`` of role and text, and any ``fault`` that can be detected from the row alone."""
    last_char = substring(rtrim("text", lit(WHITE_SPACE)), -1, 1)
    return df.withColumns(
        {
            "fault": when(last_char == "", "blank").when(
                ~last_char.isin(*SENTENCE_MARKS), "truncated"
            ),
            "digest": unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256)),
        }
    )


def _borders(
    df: DataFrame, split_segments_df: DataFrame | None, grammar: _Grammar
) -> DataFrame:
    """Compute the ``border`` struct for each segment of the multi-segment conversations."""
    if split_segments_df is None:
        return df.where("false").selectExpr(
            *SEGMENT_KEY, f"struct({_START} AS entry) AS border"
        )
    df = df.join(split_segments_df, SEGMENT_KEY, "semi")
    first_segment = F.min("segment").over(Window.partitionBy("conv_id", "digest"))
    digests_df = (
        df.select(*SEGMENT_KEY, "digest")
        .distinct()
        .withColumn("first_said", first_segment)
    )
    seen_df = materialize(
        digests_df.where("segment > first_said")
        .groupBy(SEGMENT_KEY)
        .agg(collect_list("digest").alias("seen"))
    )
    summaries_df = _map_segments(
        df,
        seen_df.selectExpr(*SEGMENT_KEY, "struct(seen) AS border"),
        partial(_segment_transition_costs, grammar),
        "segment long, initial string, ways array<array<long>>",
    )

    def resolve_partition_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple]:
        for conv_id, summaries in groupby(_iter_tuples(batches), itemgetter(0)):
            yield from (
                (conv_id, *boundary)
                for boundary in _resolve_segment_boundaries(grammar, summaries)
            )

    sorted_df = summaries_df.repartition("conv_id").sortWithinPartitions(SEGMENT_KEY)
    boundaries_df = _map_partitions(
        sorted_df,
        resolve_partition_boundaries,
        "segment long, entry int, exit int, initial_before string",
    )
    return boundaries_df.join(seen_df, SEGMENT_KEY, "left").select(
        *SEGMENT_KEY, struct(*_SegmentBoundary._fields).alias("border")
    )


def _segment_transition_costs(
    grammar: _Grammar, messages: Iterator[_Message], _: _SegmentBoundary
) -> Iterator[tuple]:
    """Yield a segment's last role initial and its minimum-cost transitions between all pairs of states."""
    decoders = [SurvivorPaths(state, grammar.hopeless) for state in _TRANSITIONS]
    for message in messages:
        for decoder in decoders:
            decoder.advance(grammar.moves(message))
    yield message.role[:1], [
        list(transition) for decoder in decoders for transition in decoder.as_moves()
    ]


def _resolve_segment_boundaries(
    grammar: _Grammar, summaries: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each segment of a conversation with its entry state, exit state and preceding role initial."""
    steps = (
        ((segment, role_initial), map(Transition._make, transitions))
        for _, segment, role_initial, transitions in summaries
    )
    best_path = _decode(grammar, steps, _SegmentBoundary())
    prev_initial = None
    (segment, role_initial), transition = next(best_path)
    for next_item, next_transition in best_path:
        yield segment, transition.source, (
            transition.target if next_item else _END
        ), prev_initial
        if next_item:
            prev_initial, (segment, role_initial), transition = (
                role_initial,
                next_item,
                next_transition,
            )


def _decode[T](
    grammar: _Grammar,
    steps: Iterable[tuple[T, Iterable[Transition]]],
    border: _SegmentBoundary,
) -> Iterator[tuple[T | None, Transition]]:
    """Yield each item with its optimal transition as soon as it is decided. A closing transition has item ``None``."""
    survivors = SurvivorPaths(border.entry, grammar.hopeless)
    pending_items = deque()
    for item, transitions in chain(
        steps, [(None, grammar.closing)] if border.exit == _END else []
    ):
        pending_items.append(item)
        for transition in survivors.advance(transitions):
            yield pending_items.popleft(), transition
    yield from zip(pending_items, survivors.finish(border.exit))


class _OutputRowBuffer:
    """Accumulates the edits, messages and counts for one output row."""

    def __init__(self, part_number: int):
        self.number, self.chars = part_number, 0
        self.letters = []
        self.turns = []
        self.messages = []
        self.counts = dict.fromkeys(COUNT_COLUMNS, 0)

    def apply(self, transition: Transition, message: _Message | None) -> None:
        self.letters.append(transition.label)
        self.counts["cost"] += transition.cost
        state = transition.source
        for edit in transition.label.removesuffix("D"):
            role = message.role if edit == "K" else _expected_role(state)
            self.messages.append(
                (None, role, "") if edit == "I" else (message.turn, role, message.text)
            )
            state = _TRANSITIONS[state][role[0]]

    def row(self, whole: bool) -> tuple:
        turn_stats = (
            min(self.turns, default=None),
            max(self.turns, default=None),
            len(self.turns),
        )
        return (
            self.number,
            whole,
            "".join(self.letters),
            *turn_stats,
            *self.counts.values(),
            self.messages,
        )


def _repair_segment(
    grammar: _Grammar,
    part_chars: int,
    messages: Iterator[_Message],
    border: _SegmentBoundary,
) -> Iterator[tuple]:
    part = _OutputRowBuffer(0)
    prev_initial = border.initial_before
    prev_turn = None
    for message, transition in _decode(
        grammar, ((message, grammar.moves(message)) for message in messages), border
    ):
        if message:
            if part.chars > part_chars:
                yield part.row(whole=False)
                part = _OutputRowBuffer(part.number + 1)
            part.chars += len(message.text) + _MESSAGE_OVERHEAD_CHARS
            part.counts["illegal"] += (
                prev_initial is not None
                and prev_initial + message.role[:1] not in _VALID_ROLE_PAIRS
            )
            if message.fault:
                part.counts[message.fault] += 1
            if message.turn != prev_turn:
                part.turns.append(message.turn)
            prev_initial = message.role[:1]
            prev_turn = message.turn
        part.apply(transition, message)
    yield part.row(whole=part.number == 0 and border == _SegmentBoundary())


def _audit_parts(parts: Iterator[dict]) -> tuple:
    counts, audit, first_turn, last_turn, n_turns = (
        [0] * len(COUNT_COLUMNS),
        [],
        None,
        None,
        0,
    )
    hasher = hashlib.sha256()
    digest = None
    separator = b""
    for part in parts:
        if part["audit"] is None:
            continue
        counts = [count + part[name] for count, name in zip(counts, COUNT_COLUMNS)]
        audit.append(part["audit"])
        if part["n_turns"]:
            n_turns += part["n_turns"] - (part["first_turn"] == last_turn)
            first_turn = part["first_turn"] if first_turn is None else first_turn
            last_turn = part["last_turn"]
        if part["lines"] is not None:
            hasher.update(separator + part["lines"])
            separator = b"\n"
        digest = part["digest"]
    gaps = min(last_turn - first_turn + 1 - n_turns, MAX_SCORE) if n_turns else 0
    return gaps, *counts, "".join(audit), digest or hasher.hexdigest()


def _map_segments(
    df: DataFrame,
    boundaries_df: DataFrame,
    func: Callable[[Iterator[_Message], _SegmentBoundary], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each segment's messages through ``func``, in order and with duplicates marked.

    A segment's boundary is unioned in as a separate row that sorts first; a join would copy it onto every message.
    """

    def process_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, messages in groupby(
            map(_Message._make, _iter_tuples(batches)), attrgetter(*SEGMENT_KEY)
        ):
            first_row = next(messages)
            boundary = _SegmentBoundary(**(first_row.border or {}))
            marked_messages = _mark_duplicates(
                messages if first_row.border else chain([first_row], messages),
                set(boundary.seen or ()),
            )
            for result in func(marked_messages, boundary):
                yield *key, *result

    partitioned_df = repartition_by_keys(
        df.unionByName(boundaries_df, allowMissingColumns=True), *SEGMENT_KEY
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *SEGMENT_KEY, *MESSAGE_ORDER
    ).select(*_Message._fields)
    return _map_partitions(sorted_df, process_segments, schema_ddl)


def _mark_duplicates(
    messages: Iterable[_Message], seen_digests: set[bytes]
) -> Iterator[_Message]:
    for message in messages:
        yield (
            message._replace(fault="duplicate")
            if message.digest in seen_digests and message.fault != "blank"
            else message
        )
        seen_digests.add(message.digest)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield tuples of ``conv_id`` and the columns in ``schema_ddl``.

    Output is flushed whenever ``func`` has read another input batch, so at most one batch's results are buffered.
    """
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(schema_ddl)])
    row_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_index = 0

        def track_batches() -> Iterator[pa.RecordBatch]:
            nonlocal batch_index
            for batch_index, batch in enumerate(batches):
                yield batch

        for _, results in groupby(func(track_batches()), lambda _: batch_index):
            yield pa.RecordBatch.from_struct_array(pa.array(list(results), row_type))

    return df.mapInArrow(process_partition, schema)
