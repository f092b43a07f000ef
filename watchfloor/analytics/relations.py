"""Join and aggregate tables along their many-to-one relations without double counting.

The relations form trees. A query uses the smallest subtree that connects its tables and traverses it bottom-up.
Each table is aggregated before it is joined to its parent, which prevents join fan-out between sibling tables.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from watchfloor.functions.measures import (
    SEVERE_ACTIVE_CAMPAIGN,
    is_severe,
    technique_count,
)
from watchfloor.functions.sql import to_columns
from watchfloor.operators.joins import lookup_join
from watchfloor.operators.reduce import first_per_key
from watchfloor.sources.schemas import Tables


@dataclass(frozen=True)
class Relation:
    column: str
    parent: str
    parent_key: str


# Foreign key relation from each child table to its parent.
RELATIONS = {
    "campaigns": Relation("actor_id", "threat_actors", "actor_id"),
    "indicators": Relation("campaign_id", "campaigns", "campaign_id"),
    "account_risk_scores": Relation("account_id", "accounts", "account_id"),
    "risk_signals": Relation("account_id", "accounts", "account_id"),
    "account_actions": Relation("account_id", "accounts", "account_id"),
    "investigations": Relation("related_account_id", "accounts", "account_id"),
}

# In these tables, rows with the same ID are duplicates caused by redelivery.
DEDUP_KEYS = {
    "risk_signals": "signal_id",
    "account_risk_scores": "score_id",
    "account_actions": "action_id",
}

# Shared expressions that queries can reference like any other column of the table.
DERIVED_COLUMNS = {
    "campaigns": {
        "technique_count": technique_count("mitre_ttps"),
        "is_severe_active": SEVERE_ACTIVE_CAMPAIGN,
    },
    "account_risk_scores": {
        "score_month": "trunc(score_date, 'month')",
        "is_high_risk": is_severe("risk_band"),
    },
}

# Maps each function to its partial aggregates and the template for its final expression.
_AGGREGATE_FUNCTIONS = {
    "count": (("count",), "coalesce({count}, 0)"),
    "distinct": (("count",), "{count}"),
    "sum": (("sum",), "{sum}"),
    "min": (("min",), "{min}"),
    "max": (("max",), "{max}"),
    "mean": (("sum", "count"), "try_divide({sum}, {count})"),
}


@dataclass(frozen=True)
class Measure:
    """A 'count', 'distinct' count, 'sum', 'min', 'max' or 'mean' of a SQL expression on one table, ignoring nulls."""

    function: str
    table: str
    value: str = "1"

    def __post_init__(self) -> None:
        if self.function not in _AGGREGATE_FUNCTIONS:
            raise ValueError(
                f"there is no function {self.function!r}; the functions are {', '.join(_AGGREGATE_FUNCTIONS)}"
            )


def with_parent_columns(
    df: DataFrame, child: str, tables: Tables, *columns: str
) -> DataFrame:
    """Add parent table expressions to ``df``, which holds rows of the ``child`` table. Orphan rows get nulls."""
    relation = RELATIONS[child]
    parent_df = tables[relation.parent].selectExpr(
        f"{relation.parent_key} AS {relation.column}", *columns
    )
    return lookup_join(df, parent_df, [relation.column])


def resolve_join_tree(names: Collection[str]) -> tuple[str, list[str]]:
    """Return the lowest common ancestor of the named tables, and the tables on their paths to it."""
    paths = [_path_to_root(name) for name in names]
    root = next(
        (
            table
            for path in paths[:1]
            for table in path
            if all(table in other for other in paths)
        ),
        None,
    )
    if root is None:
        raise ValueError(f"no chain of relations links the tables {', '.join(names)}")
    return root, list(
        dict.fromkeys(table for path in paths for table in path[: path.index(root)])
    )


def summarise(
    tables: Tables,
    group_by: Sequence[str],
    measures: Mapping[str, Measure],
    where: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``measures`` grouped by columns of any related tables, each given as 'table.column'.

    A root table row belongs to one group per combination of its children's values, with null for any table in which
    it has no children. Every row of every table is counted once per group. Rows with no ancestor in the root table
    are ignored. Grouping columns keep their names, prefixed with the table name if there is a collision.

    ``where`` maps tables to SQL predicates. A row that fails its predicate is excluded along with its descendants,
    as is any parent with no remaining rows in a filtered table.
    """
    columns = [tuple(name.split(".", 1)) for name in group_by]
    if not measures or any(len(column) < 2 for column in columns):
        raise ValueError(
            "name at least one measure, and each grouping column as table.column"
        )
    table_names = [
        *(table for table, _ in columns),
        *(measure.table for measure in measures.values()),
        *(where or ()),
    ]
    tree = _JoinTree(tables, *resolve_join_tree(table_names), where or {})
    group_keys = {f"_by{index}": column for index, column in enumerate(columns)}
    indexed = dict(enumerate(measures.values()))

    # Distinct counts are not additive, so each propagates its values to the root as an extra grouping column.
    additive = {
        index: measure
        for index, measure in indexed.items()
        if measure.function != "distinct"
    }
    aggregates = [tree.aggregated(tree.root, group_keys, additive)] if additive else []
    for index in sorted(indexed.keys() - additive.keys()):
        values = tree.aggregated(
            tree.root,
            group_keys | {"_value": (indexed[index].table, indexed[index].value)},
            {},
        )
        aggregates.append(
            values.groupBy(*group_keys).agg(F.expr(f"count(_value) AS _count{index}"))
        )
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aggregates)
    if len(aggregates) > 1:
        df = df.groupBy(*group_keys).agg(
            *(F.max(name).alias(name) for name in df.columns if name not in group_keys)
        )

    output_names = [*(column for _, column in columns), *measures]
    select_exprs = [
        f"_by{index} AS `{column if output_names.count(column) == 1 else f'{table}_{column}'}`"
        for index, (table, column) in enumerate(columns)
    ]
    for index, (alias, measure) in enumerate(measures.items()):
        partial_funcs, template = _AGGREGATE_FUNCTIONS[measure.function]
        select_exprs.append(
            f"{template.format_map({func: f'_{func}{index}' for func in partial_funcs})} AS `{alias}`"
        )
    return df.selectExpr(*select_exprs)


def join_tables(tables: Tables, *names: str) -> DataFrame:
    """Join the named tables, given in any order, through any intermediate tables. Each becomes a struct column.

    A parent-child chain yields one row per row of the finest-grained table, with null for a missing parent. Sibling
    tables yield one row per parent, with each sibling's row count in ``rows``; use :func:`summarise` for other
    measures.
    """
    root, descendants = resolve_join_tree(names)
    siblings = [name for name in descendants if RELATIONS[name].parent == root]
    if len(siblings) > 1:
        key = RELATIONS[siblings[0]].parent_key
        measures = {name: {name: Measure("count", name)} for name in siblings}
        counts = {
            name: summarise(
                tables, [f"{name}.{RELATIONS[name].column}"], measures[name]
            )
            for name in siblings
        }
        df = join_child_aggregates(
            _resolve_table(tables, root).selectExpr(key, f"struct(*) AS {root}"),
            root,
            counts,
        )
        return df.selectExpr(
            *(
                name if name == root else f"struct(nvl({name}, 0) AS rows) AS {name}"
                for name in names
            )
        )
    path = max(map(_path_to_root, names), key=len)
    df = _resolve_table(tables, path[0]).selectExpr(f"struct(*) AS {path[0]}")
    for child in path[: path.index(root)]:
        relation = RELATIONS[child]
        parent_df = _resolve_table(tables, relation.parent).selectExpr(
            f"{relation.parent_key} AS _key", f"struct(*) AS {relation.parent}"
        )
        df = lookup_join(
            df.withColumn("_key", col(f"{child}.{relation.column}")),
            parent_df,
            ["_key"],
        )
    return df.select(*names)


def join_child_aggregates(
    parent_df: DataFrame, parent: str, child_aggregates: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join child table aggregates to rows of the ``parent`` table. Each must have at most one row per parent."""
    for child, aggregate_df in child_aggregates.items():
        relation = RELATIONS.get(child)
        if relation is None or relation.parent != parent:
            raise ValueError(f"no relation leads from {child} to {parent}")
        keyed_df = aggregate_df.withColumnRenamed(relation.column, relation.parent_key)
        parent_df = parent_df.join(keyed_df, relation.parent_key, "left")
    return parent_df


@dataclass(frozen=True)
class _JoinTree:
    """The tables and filter predicates of a single query."""

    tables: Tables
    root: str
    below: Sequence[str]
    where: Mapping[str, str]

    def aggregated(
        self,
        name: str,
        group_keys: Mapping[str, tuple[str, str]],
        measures: Mapping[int, Measure],
    ) -> DataFrame:
        """Compute partial aggregates for a table's subtree, by its parent key and the subtree's ``group_keys``."""
        children = [child for child in self.below if RELATIONS[child].parent == name]
        projection = {
            alias: expr for alias, (table, expr) in group_keys.items() if table == name
        }
        projection |= {
            f"_of{index}": measure.value
            for index, measure in measures.items()
            if measure.table == name
        }
        projection |= {"_parent": RELATIONS[name].column} if name != self.root else {}
        projection |= {"_key": RELATIONS[children[0]].parent_key} if children else {}
        projection |= {"_id": DEDUP_KEYS[name]} if name in DEDUP_KEYS else {}
        derived = (
            f"{expr} AS {alias}"
            for alias, expr in DERIVED_COLUMNS.get(name, {}).items()
        )
        df = (
            _resolve_table(self.tables, name)
            .selectExpr("*", *derived)
            .where(self.where.get(name, "true"))
        )
        df = df.selectExpr(
            *(f"{expr} AS {alias}" for alias, expr in projection.items())
        )
        df = df.distinct() if name in DEDUP_KEYS else df
        for child in children:
            how = (
                "inner"
                if any(child in _path_to_root(table) for table in self.where)
                else "left"
            )
            df = df.join(
                self.aggregated(child, group_keys, measures).withColumnRenamed(
                    "_parent", "_key"
                ),
                "_key",
                how,
            )

        agg_exprs = []
        for index, measure in measures.items():
            for func in _AGGREGATE_FUNCTIONS[measure.function][0]:
                if measure.table == name:
                    agg_exprs.append(f"{func}(_of{index}) AS _{func}{index}")
                elif f"_{func}{index}" in df.columns:
                    agg_exprs.append(
                        f"{'sum' if func == 'count' else func}(_{func}{index}) AS _{func}{index}"
                    )
        group_cols = [
            column for column in df.columns if column in (*group_keys, "_parent")
        ]
        return (
            df.groupBy(*group_cols).agg(*to_columns(*agg_exprs))
            if agg_exprs
            else df.select(*group_cols).distinct()
        )


def _path_to_root(name: str) -> list[str]:
    return (
        [name, *_path_to_root(RELATIONS[name].parent)] if name in RELATIONS else [name]
    )


def _resolve_table(tables: Tables, name: str) -> DataFrame:
    """Return the named table, deriving ``threat_actors`` from the record nested in each actor's first campaign."""
    if name != "threat_actors":
        return tables[name]
    attributed = tables["campaigns"].where("actor_id IS NOT NULL AND actor IS NOT NULL")
    actors = first_per_key(
        attributed.select("actor_id", "campaign_id", "actor"),
        ["actor_id"],
        ["campaign_id"],
    )
    return actors.select("actor_id", "actor.*")
