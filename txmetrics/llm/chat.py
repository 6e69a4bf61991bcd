"""Format conversations for fine-tuning, with a loss mask, using only Spark expressions.

The template is `<turn>role\\ntext</turn>\\n`. Consecutive rows with the same role share a turn,
separated by `<part>`. In texts, `&` and `<` are escaped as `&amp;` and `&lt;`; roles also escape
newlines as `&#10;`. This prevents marker injection and lets the output be parsed back into rows.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.expressions import let, sanitize_text
from txmetrics.llm.runtime import ship_library
from txmetrics.llm.words import SPANS_TYPE
from txmetrics.operators.running import with_running_sums
from txmetrics.operators.skew import isolate_hot_keys

TURN_START = "<turn>"
TURN_END = "</turn>\n"
PART = "<part>"

_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": "&#10;"}
_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", segment_rows: int = 256
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one `text` per `conv_id` and `segment`.

    `loss_spans` holds the zero-based, end-exclusive code point ranges of the `loss_role` texts.

    Conversations longer than `segment_rows` rows are split into segments to bound task memory.
    Rows are ordered by `turn` (nulls last), then by role and text. Duplicate rows are preserved,
    a null role or text is treated as empty, and null ids are grouped into one conversation.
    """
    sanitized_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )

    def split_into_segments(df: DataFrame) -> DataFrame:
        # Collapse duplicate rows into counts first, since range partitioning cannot split them.
        counts_df = df.groupBy("conv_id", *_SORT_COLUMNS).count()
        offsets_df = with_running_sums(
            counts_df, ["conv_id"], _SORT_COLUMNS, {"end": F.col("count")}
        )
        end, segment = F.col("end"), F.col("segment")
        start = end - F.col("count")
        segments = F.sequence(
            F.floor(start / segment_rows), F.floor((end - 1) / segment_rows)
        )
        segment_start = segment * segment_rows
        copies = F.least(end, segment_start + segment_rows) - F.greatest(
            start, segment_start
        )
        return (
            offsets_df.withColumn("segment", F.explode(segments))
            .withColumn("copies", copies.cast("int"))
            .drop("count", "end")
        )

    def assign_single_segment(df: DataFrame) -> DataFrame:
        return df.withColumns({"segment": F.lit(0).cast("long"), "copies": F.lit(1)})

    segmented_df = isolate_hot_keys(
        sanitized_df,
        ["conv_id"],
        segment_rows,
        quiet=assign_single_segment,
        busy=split_into_segments,
    )
    collected = F.sort_array(F.collect_list(F.struct(*_SORT_COLUMNS, "copies")))
    sorted_rows = F.flatten(
        F.transform(collected, lambda row: F.array_repeat(row, row["copies"]))
    )
    merged_df = segmented_df.groupBy("conv_id", "segment").agg(
        _merge_consecutive_roles(sorted_rows).alias("turns")
    )
    return merged_df.select(
        "conv_id",
        "segment",
        F.array_join(F.transform("turns", _render_turn), "").alias("text"),
        _loss_spans(F.col("turns"), loss_role).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted text back into the `role` and `text` of each input row."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = _unescape(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.transform(
            F.split(F.substr(turn, F.length(header) + 2), PART),
            lambda part: F.struct(role.alias("role"), _unescape(part).alias("text")),
        )

    return F.flatten(
        F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss spans, concatenated and unescaped."""
    parts = F.transform(
        spans, lambda s: text.substr(s["start"] + 1, s["end"] - s["start"])
    )
    return _unescape(F.array_join(parts, ""))


def summarize_formatted(formatted_df: DataFrame) -> DataFrame:
    """Parse stored segments and compute sizes and SHA-256 digests for each `conv_id`.

    `n_turns` and `turns_sha256` cover every row, serialized as role, newline, text, newline;
    `loss_chars` and `loss_sha256` cover the text in the loss spans.
    """
    turns = parse_turns(F.col("text"))
    lines = F.transform(
        "turns", lambda row: F.concat_ws("\n", row["role"], row["text"], F.lit(""))
    )
    parsed_df = formatted_df.withColumn("turns", turns).select(
        "conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"),
    )

    def hash_single_segment(df: DataFrame) -> DataFrame:
        return df.select(
            "conv_id",
            "n_turns",
            F.sha2("turns", 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )

    def hash_incrementally(df: DataFrame) -> DataFrame:
        ship_library(df.sparkSession)
        sorted_df = df.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
        return sorted_df.mapInArrow(
            _stream_digests, f"conv_id {df.dtypes[0][1]}, {_SUMMARY_SCHEMA}"
        )

    return isolate_hot_keys(
        parsed_df, ["conv_id"], 1, quiet=hash_single_segment, busy=hash_incrementally
    )


def _merge_consecutive_roles(rows: Column) -> Column:
    """Merge consecutive same-role rows into turns, each with a `role` and its escaped `parts`."""

    def append_row(turns: Column, row: Column) -> Column:
        def merge_or_append(last_turn: Column) -> Column:
            same_role = last_turn["role"].eqNullSafe(row["role"])
            previous_parts = F.when(same_role, last_turn["parts"]).otherwise(F.array())
            parts = F.concat(
                previous_parts, F.array(_escape(row["text"], _TEXT_ESCAPES))
            )
            turn = F.struct(row["role"].alias("role"), parts.alias("parts"))
            return F.concat(
                F.slice(turns, 1, F.size(turns) - same_role.cast("int")), F.array(turn)
            )

        return let(F.try_element_at(turns, F.lit(-1)), merge_or_append)

    return F.aggregate(
        rows,
        F.array().cast("array<struct<role string, parts array<string>>>"),
        append_row,
    )


def _render_header(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START), _escape(turn["role"], _ROLE_ESCAPES), F.lit("\n")
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(
        _render_header(turn), F.array_join(turn["parts"], PART), F.lit(TURN_END)
    )


def _loss_spans(turns: Column, loss_role: str) -> Column:
    """Compute the start and end offsets of each `loss_role` part in the rendered text."""

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def scan_turn(turn_acc: Column, turn: Column) -> Column:
        def scan_part(part_acc: Column, part: Column) -> Column:
            end = part_acc["at"] + F.length(part)
            span = F.array(F.struct(part_acc["at"].alias("start"), end.alias("end")))
            new_spans = F.when(turn["role"] == loss_role, span).otherwise(F.array())
            return make_state(end + len(PART), F.concat(part_acc["spans"], new_spans))

        return F.aggregate(
            turn["parts"],
            make_state(
                turn_acc["at"] + F.length(_render_header(turn)), turn_acc["spans"]
            ),
            scan_part,
            lambda acc: make_state(acc["at"] + len(TURN_END) - len(PART), acc["spans"]),
        )

    initial_state = make_state(F.lit(0), F.array()).cast(
        f"struct<at: int, spans: {SPANS_TYPE}>"
    )
    return F.aggregate(turns, initial_state, scan_turn, lambda acc: acc["spans"])


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for char, escaped in escapes.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for char, escaped in reversed(_ROLE_ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation segment by segment, since partial SHA-256 digests cannot be merged."""
    rows = (
        {name: batch[name][i] for name in batch.column_names}
        for batch in batches
        for i in range(len(batch))
    )
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for segment in segments:
            turns_hash.update(segment["turns"].as_buffer())
            loss_hash.update(segment["loss"].as_buffer())
            n_turns += segment["n_turns"].as_py()
            loss_chars += len(segment["loss"].as_py())
            formatted_chars += segment["formatted_chars"].as_py()
        yield pa.record_batch(
            {
                "conv_id": pa.repeat(conv_id, 1),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
        )
