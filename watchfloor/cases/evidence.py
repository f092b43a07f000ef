"""Read recommendation evidence, stored either inline or by reference.

Imported recommendations store it inline in ``evidence``, a JSON object mapping each tool name to the rows it returned.
Those generated by watchfloor reference ``evidence_calls``, whose rows are stored once per call in ``tool_outputs``.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from watchfloor.functions.jsontext import members, parse_json_strict
from watchfloor.functions.sql import with_columns_evaluated_once, sql_string_list
from watchfloor.operators.joins import lookup_join, narrow
from watchfloor.operators.ordered import number_rows
from watchfloor.sources.schemas import Tables
from watchfloor.vocabulary import TOOL_PARAMETERS

# Fields that may contain a semicolon-delimited list.
DELIMITED_FIELDS = ("tags", "sibling_indicators")


def rows_in(calls_expr: str) -> str:
    """Return a SQL expression for the total row count of an array of tool calls."""
    return f"aggregate({calls_expr}, 0L, (total, call) -> total + call.row_count)"


# Maps each tool in a recommendation's evidence to its row count. The count is null if an inline value is not an array,
# and the whole map is null if the inline evidence is not a JSON object.
EVIDENCE_ROW_COUNTS = f"""if(
    evidence_calls IS NULL,
    transform_values({members("evidence")}, (name, listing) -> bigint(json_array_length(listing))),
    map_from_entries(transform(array_distinct(evidence_calls.tool),
                               name -> struct(name, {rows_in("filter(evidence_calls, own -> own.tool = name)")}))))"""


def with_output_row_numbers(outputs: DataFrame) -> DataFrame:
    """Add a 1-based ``row_no`` within each call to ``tool_outputs`` rows, following the tool's output order."""
    order = ["rank", asc_nulls_last("tie_break"), "output"]
    return number_rows(outputs, order, within=["call_id"]).withColumnRenamed(
        "position", "row_no"
    )


def get_referenced_outputs(recommendations: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return each output row of the calls referenced by ``recommendations`` once, with the call's reference count.

    Returns ``(call_id, tool, argument, recommendations, row_no, output)``. A call with no output still yields one row.
    """
    call_refs = recommendations.selectExpr("inline(evidence_calls)")
    calls = call_refs.groupBy(*call_refs.columns).agg(
        expr("count(*) AS recommendations")
    )
    numbered = with_output_row_numbers(narrow(outputs, call_refs, ["call_id"])).select(
        "call_id", "row_no", "output"
    )
    matched = lookup_join(numbered, calls, ["call_id"], "inner")
    return (
        calls.where("row_count = 0")
        .unionByName(matched, allowMissingColumns=True)
        .drop("row_count")
    )


def parse_evidence(evidence: str, cell_type: str) -> str:
    """Return SQL that parses evidence into a map of tool to rows (field-to-cell maps), or null on a schema mismatch."""
    parsed = parse_json_strict(
        evidence, f"map<string, array<map<string, {cell_type}>>>"
    )
    is_valid = "forall(map_values(tools), rows -> rows IS NOT NULL AND forall(rows, cells -> cells IS NOT NULL))"
    return f"transform(array({parsed}), tools -> if({is_valid}, tools, NULL))[0]"


def explode_evidence_cells(recommendations: DataFrame, tables: Tables) -> DataFrame:
    """Explode evidence into one row per recommendation, tool, row, field and list item so it can be queried with SQL.

    Empty tool outputs and empty cells each yield one row with nulls. A call's cells are repeated for every
    recommendation that references it; to store the cells of a whole queue, use :func:`explode_output_cells` instead.
    """
    documents = recommendations.select("recommendation_id", "evidence")
    referenced_cells = []
    if "tool_outputs" in tables:
        offset = rows_in(
            "filter(slice(evidence_calls, 1, place), own -> own.tool = cited.tool)"
        )
        call_refs = recommendations.selectExpr(
            "*", "posexplode(evidence_calls) AS (place, cited)"
        ).selectExpr(
            "recommendation_id",
            "cited.call_id",
            "cited.tool",
            f"{offset} AS before",
            f"{EVIDENCE_ROW_COUNTS} AS sizes",
        )
        empty_outputs = (
            call_refs.where("sizes[tool] = 0")
            .selectExpr("recommendation_id", _evidence_json_expr("''"))
            .distinct()
        )
        documents = documents.union(empty_outputs)
        output_cells = explode_output_cells(
            narrow(tables["tool_outputs"], call_refs, ["call_id"])
        )
        matched = call_refs.select("recommendation_id", "call_id", "before").join(
            output_cells, "call_id"
        )
        referenced_cells.append(
            matched.withColumn("row_no", expr("int(before + row_no)")).drop(
                "call_id", "argument", "before"
            )
        )
    return reduce(DataFrame.unionByName, referenced_cells, _explode_cells(documents))


def explode_output_cells(outputs: DataFrame) -> DataFrame:
    """Explode ``tool_outputs`` rows like :func:`explode_evidence_cells`, keyed by ``call_id`` and ``argument``.

    Each row is parsed once.
    """
    documents = with_output_row_numbers(outputs).selectExpr(
        "call_id", "argument", "row_no - 1 AS in_call", _evidence_json_expr("output")
    )
    return (
        _explode_cells(documents).withColumn("row_no", col("in_call")).drop("in_call")
    )


def _evidence_json_expr(rows_expr: str) -> str:
    return f"""concat('{{"', tool, '":[', {rows_expr}, ']}}') AS evidence"""


def _explode_cells(documents: DataFrame) -> DataFrame:
    """Parse the ``evidence`` column and explode it into one row per cell item.

    The steps after parsing avoid lambdas, so whole-stage codegen fuses them into one loop without copying rows.
    """
    keys = [column for column in documents.columns if column != "evidence"]
    parsed = with_columns_evaluated_once(
        documents,
        tools=parse_evidence("evidence", "string"),
        strings=_string_cell_flags("evidence"),
    )
    tools = parsed.selectExpr(*keys, "strings", "explode(tools) AS (tool, rows)")
    tool_rows = tools.selectExpr(
        *keys,
        "tool",
        f"int(array_position(array({sql_string_list(TOOL_PARAMETERS)}, tool), tool)) AS tool_order",
        "strings",
        "rows",
    ).selectExpr("* EXCEPT (rows)", "posexplode_outer(rows) AS (row_no, line)")
    cells = tool_rows.where("line IS NULL OR size(line) > 0").selectExpr(
        "*", "explode_outer(line) AS (field, text)"
    )
    items = f"""CASE
        WHEN left(text, 1) IN ('[', '{{') AND get(strings[tool], row_no)[field] IS NOT TRUE
            THEN coalesce(from_json(text, 'array<string>'), array(text))
        WHEN field IN ({sql_string_list(DELIMITED_FIELDS)}) THEN array_remove(split(text, ';'), '')
        WHEN text <> '' THEN array(text) END"""
    return cells.selectExpr(
        "* EXCEPT (strings, line, text)", f"posexplode_outer({items}) AS (place, item)"
    ).selectExpr(
        "* EXCEPT (place, item)",
        "if(field IS NULL, NULL, coalesce(place, 0)) AS item_no",
        "if(place IS NULL, NULL, coalesce(item, 'null')) AS value",
    )


def _string_cell_flags(evidence: str) -> str:
    """Return SQL that flags which evidence cells are JSON strings, or null if no cell is ambiguous.

    When parsed as text, an array or object is indistinguishable from a string containing the same JSON. Only evidence
    with a string that starts with a bracket or brace needs a second, typed parse.
    """
    is_ambiguous = rf"""{evidence} RLIKE r'"(?:[\[{{]|\\u00[57][bB])'"""
    is_string = (
        """transform_values(cells, (field, value) -> startswith(to_json(value), '"'))"""
    )
    typed = parse_evidence(evidence, "variant")
    return f"if({is_ambiguous}, transform_values({typed}, (tool, rows) -> transform(rows, cells -> {is_string})), NULL)"
