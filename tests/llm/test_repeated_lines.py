"""Tests for the suffix array and repeated-line removal against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix

import pytest

from tests.builders import collect_multiset, make_df, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_texts,
    with_conflicting_columns,
)
from trackloom.llm import jobs, suffix_array, tables
from trackloom.llm.repeated_lines import remove_repeated_lines
from trackloom.sources.scratch import materialize


def reference_line_dedup(texts: dict, min_chars: int, min_count: int = 5) -> dict:
    counts = Counter(
        line
        for text in texts.values()
        for line in (text or "").split("\n")
        if line.strip()
    )
    seen, result = defaultdict(list), {}
    for doc_id, text in texts.items():
        lines, to_remove = [] if text is None else text.split("\n"), set()
        for pos, line in enumerate(lines):
            n = max(
                (len(commonprefix([lines[pos:], earlier])) for earlier in seen[line]),
                default=0,
            )
            run = lines[pos : pos + n]
            if len("".join(run)) >= min_chars or any(
                counts[run_line] >= min_count for run_line in run
            ):
                to_remove.update(range(pos, pos + n))
            seen[line].append(lines[pos:])
        result[doc_id] = text and "\n".join(
            line for pos, line in enumerate(lines) if pos not in to_remove
        )
    return result


@pytest.mark.parametrize("doublings_per_pass", [1, 2])
def test_suffix_ranks_lcp_and_longest_repeats_match_brute_force(
    spark, monkeypatch, doublings_per_pass
):
    monkeypatch.setattr(suffix_array, "_BLOCK", 6)
    rng = random.Random(doublings_per_pass)
    sequences = [
        tuple(rng.choices([1, 2, 3], [6, 3, 1], k=rng.randint(1, 25)))
        for _ in range(25)
    ]
    sequences += [
        sequences[3],
        (1,) * 30,
        (1, 2) * 14,
        *(tuple(range(4, 4 + n)) for n in range(1, 10)),
    ]
    suffixes = {
        (i, pos): seq[pos:]
        for i, seq in enumerate(sequences)
        for pos in range(len(seq))
    }
    rows = [(*location, suffix[0]) for location, suffix in suffixes.items()]
    symbols = make_df(
        spark, "sequence bigint, position bigint, symbol bigint", rows + rows[::5]
    )
    array = suffix_array.build_suffix_array(symbols, doublings_per_pass)

    sorted_suffixes = [(), *sorted(set(suffixes.values()))]
    ranks = Counter(
        (*location, sorted_suffixes.index(suffix))
        for location, suffix in suffixes.items()
    )
    assert collect_multiset(array.suffixes, "sequence", "position", "rank") == ranks
    lcp_lengths = [len(commonprefix(pair)) for pair in pairwise(sorted_suffixes)]
    assert sorted(collect_rows(suffix_array.compute_lcp_array(array))) == list(
        enumerate(lcp_lengths, start=1)
    )

    repeats = {
        (i, pos): (n, tuple(source))
        for i, pos, n, source in collect_rows(suffix_array.find_longest_repeats(array))
    }
    for location, suffix in suffixes.items():
        lengths = {
            other: len(commonprefix([suffix, suffixes[other]]))
            for other in suffixes
            if other < location
        }
        n, source = repeats.get(location, (0, None))
        assert n == max(lengths.values(), default=0) == lengths.get(source, 0)


def test_line_dedup_matches_reference_on_sample_documents(spark, data_root):
    texts = dict(sorted(read_sample_texts(data_root / "sf0.001").items()))
    result = dict(
        collect_rows(
            jobs.deduplicated_lines(spark, str(data_root / "sf0.001")), "doc_id", "text"
        )
    )
    assert result == reference_line_dedup(texts, 20) != texts


def test_handles_edge_case_rows_and_runs_of_short_lines(spark):
    run = "if a:\n\n  b()\nelse:\n  c()"
    long_line = "y" * 2_000_000
    texts = [
        run,
        f"new\n{run}\nend",
        "else:\nalone",
        run,
        long_line,
        f"{long_line}\nz\n{long_line}",
    ]
    texts_by_id = {
        None: "first of all\r\nx",
        **dict(enumerate([*texts, *EDGE_CASE_TEXTS * 2, "first of all\r"])),
    }
    rows = [*texts_by_id.items(), (0, run), (3, run)]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "runs", "lines", "document", "n_lines_removed"
    )
    result = remove_repeated_lines(docs, min_chars=10)

    expected = reference_line_dedup(texts_by_id, 10)
    assert [expected[i] for i in range(4)] == [run, "new\nend", "else:\nalone", ""]
    assert collect_multiset(result, "doc_id", "text") == Counter(
        (doc_id, expected[doc_id]) for doc_id, _ in rows
    )
    assert result.columns == [*docs.columns, "removed_runs"]
    report = collect_rows(
        result.filter("doc_id = 1"), "runs", "n_lines_removed", "removed_runs"
    )
    assert report == [("decoy", 5, [(1, 5, 0, 0)])]


def test_keeps_only_first_occurrence_of_frequent_short_line(spark):
    # Synthetic pages with one short boilerplate line surrounded by unique lines.
    texts = {
        i: f"top {i}\nShare\nmid {i}\n\nlow {i}\n \xa0\nend {i}" for i in range(30)
    }
    expected = {
        i: text.replace("Share\n", "") if i else text for i, text in texts.items()
    }
    texts |= {
        30: "Oh.\nShare",
        31: "a\nOh.\nShare",
        32: "b\nOh.",
        33: "Up\n1\nUp\n2\nUp\n3\nUp\n4\nUp",
    }
    expected |= {30: "Oh.", 31: "a", 32: "b\nOh.", 33: "Up\n1\n2\n3\n4"}
    rows = [*texts.items(), *[(32, texts[32])] * 5]
    result = remove_repeated_lines(make_documents_df(spark, rows))

    assert collect_multiset(result, "doc_id", "text") == Counter(
        (doc_id, expected[doc_id]) for doc_id, _ in rows
    )
    assert collect_rows(
        result.filter("doc_id = 1"), "n_lines_removed", "removed_runs"
    ) == [(1, [(1, 1, 0, 1)])]


def test_filtering_result_does_not_take_quadratic_time(spark):
    lines = [f"line {number} of a very long document" for number in range(200_000)]
    result = remove_repeated_lines(
        make_documents_df(spark, [(1, lines[0]), (2, "\n".join(lines))])
    )
    assert collect_rows(result.filter("text LIKE 'line 1 %'"), "text") == [
        "\n".join(lines[1:])
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_suffix_array_avoids_broadcast_joins_even_for_small_tables(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(
        suffix_array, "materialize", lambda df: df.explain() or materialize(df)
    )
    rows = [(i, pos, pos + 1) for i in range(2) for pos in range(5)]
    symbols = make_df(spark, "sequence bigint, position bigint, symbol bigint", rows)
    suffix_array.find_longest_repeats(
        suffix_array.build_suffix_array(symbols)
    ).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_line_ids_and_runs_are_not_broadcast(spark, monkeypatch, capsys):
    for module in (suffix_array, tables):
        monkeypatch.setattr(
            module, "materialize", lambda df: df.explain() or materialize(df)
        )
    result = remove_repeated_lines(
        make_documents_df(spark, [(1, "a\nb"), (2, "a\nb\nc")]), min_chars=2
    )
    result.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert dict(collect_rows(result, "doc_id", "text")) == {1: "a\nb", 2: "c"}
