"""Split CSV files into records in parallel, even when quoted values contain line breaks.

A task that starts in the middle of a file cannot tell whether it is inside quotes. Each split therefore tracks quote
parity for both possible start states and summarizes the resulting end states. A prefix scan over those summaries then
gives each split its actual start state and the number of preceding records (Ge et al., "Speculative distributed CSV
data parsing for big data analytics", 2019, describe this as the two-pass approach).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import to_columns
from watchfloor.operators.joins import lookup_join
from watchfloor.session import Materializer

# Match a partial record whose last field has an unclosed quote. Only a quote at the start of a field opens a quoted
# value, so a literal quote, as in 5" disk, does not change the parity.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED_FIELD_PATTERN}\z'

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_records(text_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per CSV ``record``, excluding file headers, from a text source read with LF as the line separator.

    Records end with LF or CRLF, and blank lines between them are skipped. As in Spark's own reader, line breaks inside
    values are normalized to LF in CRLF files. The result depends on intermediate tables stored by ``materialize``.
    """
    lines_df = materialize(_compute_line_quote_states(text_df))
    splits_df = materialize(_scan_splits(lines_df))
    numbered_df = lookup_join(
        lines_df, splits_df, ["file", "split"], "inner"
    ).selectExpr(
        "file",
        "records_before + ended_before[entered_inside] AS number",
        "struct(split, line) AS place",
        r"if(crlf AND endswith(value, '\r'), left(value, length(value) - 1), value) AS value",
        "inside_before[entered_inside] OR inside_after[entered_inside] AS is_part",
        "ends_record[entered_inside] AS ends_record",
    )
    data_lines_df = numbered_df.where("number > 0")
    record_expr = expr(
        r"array_join(sort_array(collect_list(struct(place, value))).value, '\n') AS record"
    )
    multiline_df = (
        data_lines_df.where("is_part")
        .groupBy("file", "number")
        .agg(record_expr)
        .select("record")
    )
    return (
        data_lines_df.where("ends_record AND NOT is_part")
        .selectExpr("value AS record")
        .union(multiline_df)
    )


def _compute_line_quote_states(text_df: DataFrame) -> DataFrame:
    """Compute each line's quote states as pairs: index 0 if its split starts outside quotes, index 1 if inside."""
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
        f"""contains(value, '"') AND value RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS from_outside""",
        f"""NOT contains(value, '"') OR concat('"', value) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS from_inside""",
    )
    split_window = "PARTITION BY file, split ORDER BY line"
    start_states = (0, 1)

    def build_state_array(template: str) -> str:
        return f"array({', '.join(map(template.format, start_states))})"

    ends_record_template = (
        r"NOT inside_after[{0}] AND (inside_before[{0}] OR value NOT IN ('', '\r'))"
    )
    return (
        _with_quote_state(lines_df, split_window)
        .selectExpr(
            "*",
            f"{build_state_array('if(inside_before[{}], from_inside, from_outside)')} AS inside_after",
        )
        .selectExpr("*", f"{build_state_array(ends_record_template)} AS ends_record")
        .selectExpr(
            "*",
            f"{build_state_array(f'count_if(ends_record[{{}}]) OVER ({split_window} {_PRECEDING_ROWS_FRAME})')} AS ended_before",
        )
    )


def _scan_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's start state (``entered_inside``), record offset (``records_before``) and file line ending."""
    summaries_df = lines_df.groupBy("file", "split").agg(
        *to_columns(
            "max_by(inside_after[0], line) AS from_outside",
            "max_by(inside_after[1], line) AS from_inside",
            "array(count_if(ends_record[0]), count_if(ends_record[1])) AS records",
            r"min_by(endswith(value, '\r'), line) AS crlf",
        )
    )
    file_window = "PARTITION BY file ORDER BY split"
    return _with_quote_state(summaries_df, file_window).selectExpr(
        "file",
        "split",
        "int(inside_before[0]) AS entered_inside",
        f"coalesce(sum(records[int(inside_before[0])]) OVER ({file_window} {_PRECEDING_ROWS_FRAME}), 0) AS records_before",
        f"first(crlf) OVER ({file_window}) AS crlf",
    )


def _with_quote_state(chunks_df: DataFrame, window: str) -> DataFrame:
    """Add the ``inside_before`` pair to text chunks, given their end states ``from_outside`` and ``from_inside``.

    Most chunks preserve or toggle the quote state. A chunk with the same end state for both start states resets it.
    """
    reset_state_expr = "if(from_outside = from_inside, int(from_outside) + flips, NULL)"
    return (
        chunks_df.selectExpr(
            "*",
            f"count_if(from_outside AND NOT from_inside) OVER ({window} {_PRECEDING_ROWS_FRAME}) AS flips",
        )
        .selectExpr(
            "*",
            f"last({reset_state_expr}) IGNORE NULLS OVER ({window} {_PRECEDING_ROWS_FRAME}) AS settled",
        )
        .selectExpr(
            "* EXCEPT (flips, settled)",
            "array((coalesce(settled, 0) + flips) % 2 = 1, (coalesce(settled, 1) + flips) % 2 = 1) AS inside_before",
        )
    )
