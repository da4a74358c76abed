r"""Format conversations as training text with a loss mask, and parse them back into turns.

A turn consists of `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. In roles and
texts, backslashes are doubled and `<|` is escaped as `<\|`, so content cannot open or close a turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def format_conversations(
    records: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    section_turns: int = 256,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Format records with `conv_id`, `turn` and normalized `turns` as training text.

    Returns (conv_id, section, part, n_turns, text, loss_spans), typically one row per conversation.
    Very long conversations are split at turn boundaries into sections of `section_turns` turn
    numbers, then into parts of about `part_chars` characters. Concatenating by section and part,
    nulls last, reconstructs the conversation. Sections are formatted by separate tasks.

    `loss_spans` holds the `start` and `end` offsets (0-based, in code points) of the text of each
    turn whose role is in `loss_roles`. Records are ordered by `turn`, nulls last, with ties broken
    by content. Duplicate records produce duplicate turns. Records with a null `conv_id` form one
    conversation, and records without turns are skipped. Other columns are ignored.
    """
    turns = records.select(
        "conv_id",
        F.floor(F.col("turn") / section_turns).alias("section"),
        "turn",
        # Keep each record's turns contiguous when several records share a turn number.
        F.when(F.size("turns") > 1, F.xxhash64("turns")).alias("record"),
        "turns",
    ).select(
        "conv_id",
        "section",
        "turn",
        "record",
        F.posexplode("turns").alias("place", "said"),
    )
    sort_keys = F.asc_nulls_last("turn"), "record", "place", "said"
    cumulative_window = (
        Window.partitionBy("conv_id", "section")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    role = F.replace(_escape(F.col("said.role")), F.lit("\n"), F.lit(r"\n"))
    header = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    text = F.concat(header, _escape(F.col("said.text")), F.lit(TURN_END))
    with_offsets = turns.withColumn(
        "end", F.sum(F.length(text)).over(cumulative_window)
    ).withColumns({"start": F.col("end") - F.length(text), "text": text})
    span = F.struct(
        (F.col("start") + F.length(header)).alias("start"),
        (F.col("end") - len(TURN_END)).alias("end"),
    )
    parts = with_offsets.groupBy(
        "conv_id", "section", F.expr(f"start DIV {part_chars} AS part")
    ).agg(
        F.min("start").alias("origin"),
        F.sort_array(F.collect_list(F.struct("start", "text"))).alias("turns"),
        F.sort_array(
            F.collect_list(F.when(F.col("said.role").isin(*loss_roles), span))
        ).alias("spans"),
    )
    return parts.selectExpr(
        "conv_id",
        "section",
        "part",
        "bigint(size(turns)) AS n_turns",
        "array_join(turns.text, '') AS text",
        "transform(spans, s -> struct(s.start - origin AS start, s.end - origin AS end)) AS loss_spans",
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: match[1].replace("n", "\n"), text)


def _escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit(r"<\|")
    )
