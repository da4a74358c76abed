"""Deduplicate runs of lines within and across documents, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloom.llm.suffix_array import build_suffix_array, find_longest_repeats
from trackloom.llm.tables import wrap_row, document_key, keeps_only_result, unwrap_row
from trackloom.operators.numbering import number_rows
from trackloom.sources.scratch import materialize


@keeps_only_result
def repeated_runs(
    docs: DataFrame, doublings_per_pass: int = 2, min_count: int = 5
) -> DataFrame:
    """Return (document, runs) with the maximal runs of lines that also occur earlier in the corpus.

    Lines are split on line feeds and compared exactly, using a 128-bit digest. Occurrences are
    ordered by `doc_id`, then line number, and may overlap. Each run holds its first `line`
    (zero-based), `n_lines`, and the `source_doc_id` and `source_line` of an earlier occurrence.
    A run is `frequent` if it contains a non-blank line that occurs at least `min_count` times.
    """
    has_text = F.col("line").rlike(r"(?U)\S")
    lines = materialize(
        docs.select(document_key().alias("sequence"), "text")
        .select(
            "sequence", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .select(
            "sequence",
            "position",
            F.unhex(F.md5("line")).alias("digest"),
            has_text.alias("has_text"),
        )
    )
    # Rows with identical id and text are the same document, so count their lines only once.
    line_counts = lines.distinct().groupBy("digest", "has_text").count()
    is_frequent = F.col("has_text") & (F.col("count") >= min_count)
    # A unique line cannot be part of a repeat. It gets no id, which terminates the preceding suffixes.
    duplicate_lines = line_counts.filter("count > 1").select(
        "digest", is_frequent.alias("frequent")
    )
    line_ids = number_rows(duplicate_lines, ["digest"], "symbol").rows
    # Avoid broadcast joins: these tables grow with the corpus and are far larger in memory than on disk.
    symbols = lines.join(line_ids.hint("merge"), "digest")
    suffix_array = build_suffix_array(
        symbols.select("sequence", "position", "symbol"), doublings_per_pass
    )
    frequent_lines = symbols.filter("frequent").select(
        "sequence", "position", "frequent"
    )
    repeats = find_longest_repeats(suffix_array).join(
        frequent_lines.hint("merge"), ["sequence", "position"], "left"
    )

    end = F.col("position") + F.col("n")
    asc_window = Window.partitionBy("sequence").orderBy("position")
    desc_window = Window.partitionBy("sequence").orderBy(F.desc("position"))
    next_frequent_pos = F.min(F.when(F.col("frequent"), F.col("position"))).over(
        desc_window
    )
    maximal_runs = repeats.withColumns(
        {
            "new": end > F.lag(end, 1, 0).over(asc_window),
            "frequent": F.coalesce(next_frequent_pos, end) < end,
        }
    ).filter("new")
    run = F.expr(
        "struct(position AS line, n AS n_lines,"
        " source.sequence.doc_id AS source_doc_id, source.position AS source_line, frequent)"
    )
    return (
        maximal_runs.groupBy("sequence")
        .agg(F.sort_array(F.collect_list(run)))
        .toDF("document", "runs")
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    doublings_per_pass: int = 2,
    min_count: int = 5,
) -> DataFrame:
    """Remove repeated runs of lines from `text`, keeping the first occurrence of each run.

    Adds or replaces `n_lines_removed` and `removed_runs` (see `repeated_runs`). All rows and other
    columns are preserved. A null text stays null, and a text with all lines removed becomes empty.
    Null ids sort first, and texts with the same id are ordered by hash. Rows with identical id and
    text are treated as one document and get the same result.

    Args:
        min_chars: Runs shorter than this, excluding line feeds, are kept if all their lines are
            blank or infrequent, since such runs repeat by chance.
        min_count: A non-blank line with at least this many occurrences is boilerplate, and any run
            containing it is removed regardless of length. With 2, only blank lines can still repeat.
    """
    runs = repeated_runs(docs, doublings_per_pass, min_count)
    joined = wrap_row(docs, document=document_key()).join(
        runs.hint("merge"), "document", "left"
    )
    meets_min_chars = (
        f"length(array_join(slice(lines, r.line + 1, r.n_lines), '')) >= {min_chars}"
    )
    removed_indices = (
        "flatten(transform(runs, r -> sequence(r.line, r.line + r.n_lines - 1)))"
    )
    retained_lines = f"transform(array_except(sequence(0, size(lines) - 1), {removed_indices}), i -> lines[i])"
    runs_to_remove = f"filter(runs, r -> r.frequent OR {meets_min_chars})"
    annotated = joined.withColumn("runs", _with_lines(runs_to_remove, "array()"))
    return unwrap_row(
        annotated,
        text=_with_lines(rf"array_join({retained_lines}, '\n')", "row.text"),
        n_lines_removed=F.expr(f"bigint(size(array_distinct({removed_indices})))"),
        removed_runs=F.transform("runs", lambda run: run.dropFields("frequent")),
    )


def _with_lines(expression: str, fallback: str) -> Column:
    """Evaluate `expression` over the text's `lines` for rows with runs, and `fallback` otherwise.

    `lines` is bound as a lambda argument. If it were a column, Spark would inline its definition
    when pushing down a later filter and split the text again for every line.
    """
    bound_expr = rf"transform(array(split(row.text, '\n')), lines -> {expression})[0]"
    return F.expr(f"if(size(runs) > 0, {bound_expr}, {fallback})")
