"""Run the library's jobs against a warehouse."""

import argparse
import csv
import getpass
import logging
import pkgutil
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from fractions import Fraction
from functools import partial

from watchfloor.analytics.relations import Measure, summarise
from watchfloor.cases.evidence import explode_output_cells, explode_evidence_cells
from watchfloor.cases.files import build_case_files
from watchfloor.feed.exports import (
    publish_feed,
    publish_urls,
    read_published_indicators,
)
from watchfloor.feed.indicators import extract_indicators
from watchfloor.feed.merge import merge_feed
from watchfloor.feed.statuses import upsert_url_statuses
from watchfloor.foundation.catalog import (
    profile_tables,
    publish_catalog,
    register_views,
)
from watchfloor.foundation.job import build_foundation
from watchfloor.foundation.load import SOURCE_TIERS, load_table
from watchfloor.foundation.tenants import Tenant
from watchfloor.functions.sql import create_literal_df
from watchfloor.governance.memberships import update_memberships, signed_in
from watchfloor.governance.policy import Policy
from watchfloor.governance.redaction import publish_redacted
from watchfloor.learning import classifier
from watchfloor.models.agent import Agent, investigate_and_recommend, answer_chats
from watchfloor.models.extraction import HAS_FEATURES, extract_with_model
from watchfloor.models.ledger import ReplyLedger
from watchfloor.models.prompting import Model, ConcurrencyConfig
from watchfloor.models.routing import HAS_RULE_ID, route_with_model
from watchfloor.models.synthesis import draft_with_ledger
from watchfloor.operators.joins import filter_by_keys
from watchfloor.runbook.induction import InductionConfig
from watchfloor.runbook.job import build_runbook
from watchfloor.runbook.review import apply_decisions, approve_all, pending_rules
from watchfloor.runbook.shortlist import SHORTLIST_LENGTH, consolidate, shortlist
from watchfloor.session import build_session
from watchfloor.sources.schemas import TABLES
from watchfloor.sources.warehouse import Warehouse
from watchfloor.streaming.feed import start_feed_register
from watchfloor.streaming.incidents import start_exposure_tracking, start_triage
from watchfloor.streaming.landing import LandingConfig
from watchfloor.streaming.risk import start_current_risk, start_signal_bursts
from watchfloor.tools.enrichment import upsert_enrichments
from watchfloor.tools.registry import TOOLS, call_tool
from watchfloor.triage.gaps import extend_runbook, evaluate_on_holdout
from watchfloor.triage.job import (
    SCHEDULED_BATCH_SIZE,
    next_batch,
    recover_stopped_run,
    run_triage,
    triage_uncovered,
)
from watchfloor.triage.loop import (
    learn_runbook,
    reset_loop,
    run_closed_loop,
    run_feedback_loop,
)
from watchfloor.triage.matching import match_incidents, uncovered_incidents
from watchfloor.triage.scoring import ACCURACY_THRESHOLD

Options = argparse.Namespace

RULE_DISPLAY_COLUMNS = (
    "rule_id",
    "name",
    "symptom_pattern",
    "evidence_count",
    "confidence",
)

STREAMS = {
    "triage": start_triage,
    "feed": start_feed_register,
    "current-risk": start_current_risk,
    "exposures": start_exposure_tracking,
    "signal-bursts": start_signal_bursts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("watchfloor").setLevel(logging.INFO)
    options.policy = Policy(
        options.privileged_group,
        options.extra_users,
        _read_memberships(options.memberships),
    )
    spark = build_session(f"watchfloor {options.job}")
    warehouse = Warehouse(spark, options.warehouse, options.source)
    return options.run(signed_in(warehouse, options.policy, options.user), options) or 0


def _foundation(warehouse: Warehouse, options: Options) -> None:
    """Load the source tables from CSV and publish them with masks, safe views and tools."""
    tenant = Tenant.of_user(warehouse.spark, options.user, options.prefix)
    build_foundation(
        warehouse,
        options.csv_folder,
        tenant,
        options.policy,
        options.single_line,
        options.whole_files,
    )
    profile_tables(warehouse.spark, tenant).show(truncate=False)


def _load(warehouse: Warehouse, options: Options) -> None:
    """Overwrite one source table with its CSV export."""
    load_table(
        warehouse,
        options.table,
        options.csv_folder,
        options.single_line,
        options.whole_files,
    )


def _publish_catalog(warehouse: Warehouse, options: Options) -> None:
    """Register tables, safe views and tools in the SQL catalog. The entries reflect all later writes."""
    publish_catalog(
        warehouse,
        Tenant.of_user(warehouse.spark, options.user, options.prefix),
        options.policy,
    )


def _members(warehouse: Warehouse, options: Options) -> None:
    """Add or remove a group's users in the memberships table, then list its members."""
    if options.add or options.remove:
        additions, removals = (
            [(user, options.group) for user in users]
            for users in (options.add, options.remove)
        )
        update_memberships(warehouse, additions, removals)
    filter_by_keys(warehouse["memberships"], "`group`", options.group).show(
        options.rows, truncate=False
    )


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Compact a table into a single version whose files have non-overlapping key ranges."""
    warehouse.compact(options.table, options.files)


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Run a SQL statement against the tables, safe views and tools with the user's permissions."""
    register_views(warehouse)
    warehouse.spark.sql(options.statement).show(options.rows, truncate=False)


def _summarise(warehouse: Warehouse, options: Options) -> None:
    """Aggregate across tables joined by their documented relationships, without double counting rows."""
    measures = {name: Measure(*definition) for name, *definition in options.measure}
    conditions = defaultdict(list)
    for table, condition in options.where:
        conditions[table].append(f"({condition})")
    result = summarise(
        warehouse,
        options.by,
        measures,
        {table: " AND ".join(clauses) for table, clauses in conditions.items()},
    )
    result.orderBy(*range(1, len(result.columns) + 1)).show(
        options.rows, truncate=False
    )


def _publish_feed(warehouse: Warehouse, options: Options) -> None:
    """Publish the landed feed as indicator, payload and URL files."""
    publish_feed(warehouse["feed_records"], f"{options.folder}/feed", options.tasks)
    publish_urls(warehouse["feed_records"], f"{options.folder}/urls")


def _merge_feed(warehouse: Warehouse, options: Options) -> None:
    """Merge the landed feed into URL statuses, indicators, verdicts and campaigns."""
    if options.indicators:
        indicators = read_published_indicators(warehouse.spark, options.indicators)
    else:
        upsert_url_statuses(warehouse, warehouse["feed_records"])
        indicators = extract_indicators(warehouse["feed_records"])
    merge_feed(warehouse, indicators, options.pull_date)


def _enrich(warehouse: Warehouse, options: Options) -> None:
    """Upsert the feed verdict for every artifact in the open incident queue."""
    upsert_enrichments(warehouse, next_batch(warehouse).select("indicator_value"))


def _tool(warehouse: Warehouse, options: Options) -> None:
    """Call one investigation tool."""
    call_tool(warehouse, options.name, options.argument).show(
        options.rows, truncate=False
    )


def _case(warehouse: Warehouse, options: Options) -> None:
    """Show one incident's case file."""
    build_case_files(warehouse, options.incident_id).show(truncate=False, vertical=True)


def _evidence(warehouse: Warehouse, options: Options) -> None:
    """Show the evidence for an incident's recommendations, one row per cell."""
    recommendations = filter_by_keys(
        warehouse["triage_recommendations"], "incident_id", options.incident_id
    )
    cells = explode_evidence_cells(recommendations, warehouse)
    cells.orderBy("recommendation_id", "tool_order", "row_no", "field", "item_no").show(
        options.rows, truncate=False
    )


def _export_cells(warehouse: Warehouse, options: Options) -> None:
    """Export each stored tool output once as searchable cells, even if several recommendations reference it."""
    explode_output_cells(warehouse["tool_outputs"]).write.parquet(options.output)


def _build_runbook(warehouse: Warehouse, options: Options) -> None:
    """Replace the runbook with rules mined from past investigations, all pending review."""
    steps = {}
    if options.model:
        model = _model(options)
        reply_cache = _build_reply_cache(warehouse, options)
        extraction_cache = reply_cache.expecting(HAS_FEATURES)
        steps["extract"] = partial(
            extract_with_model,
            model=model,
            pace=_build_concurrency_config(options),
            ask=extraction_cache.ask,
        )
        steps["draft"] = partial(draft_with_ledger, model=model, ledger=reply_cache)
    build_runbook(warehouse, **steps).select(*RULE_DISPLAY_COLUMNS).show(truncate=False)


def _learn_runbook(warehouse: Warehouse, options: Options) -> None:
    """Replace the runbook with rules learned from past investigations and uncovered incidents, all pending review."""
    learn_runbook(warehouse, _build_induction_config(options)).select(
        *RULE_DISPLAY_COLUMNS
    ).show(options.rows, truncate=False)


def _extend_runbook(warehouse: Warehouse, options: Options) -> None:
    """Add proposed rules for incidents that no approved rule matches, leaving other rules unchanged."""
    new_rules = extend_runbook(warehouse, _build_induction_config(options))
    new_rules.orderBy("rule_id").select(
        *RULE_DISPLAY_COLUMNS, "recovered", "diverted"
    ).show(options.rows, truncate=False)


def _try_runbook(warehouse: Warehouse, options: Options) -> None:
    """Learn a runbook without saving it, and evaluate each rule on held-out investigations."""
    uncovered_df = uncovered_incidents(warehouse["incidents"])
    rule_metrics = evaluate_on_holdout(
        warehouse["investigations"], uncovered_df, _build_induction_config(options)
    )
    rule_metrics.orderBy("rule_id").show(options.rows, truncate=False)


def _feedback_loop(warehouse: Warehouse, options: Options) -> None:
    """Run triage, learn a runbook using the uncovered incidents, approve it, and triage those incidents again."""
    rules = run_feedback_loop(warehouse, _build_induction_config(options)).rules
    rules.orderBy("rule_id").select(*RULE_DISPLAY_COLUMNS, "recovered").show(
        options.rows, truncate=False
    )


def _shortlist(warehouse: Warehouse, options: Options) -> None:
    """Show a shortlist of proposed rules that together add the most coverage. No rule is changed."""
    select_rules = consolidate if options.afresh else shortlist
    ranked_rules = select_rules(
        warehouse["runbook_rules"], warehouse["incidents"], options.length
    )
    ranked_rules.orderBy(ranked_rules["position"].asc_nulls_last(), "rule_id").show(
        options.rows, truncate=False
    )


def _review(warehouse: Warehouse, options: Options) -> None:
    """Approve or reject rules, then show those still pending."""
    decisions = [
        {"rule_id": rule_id, "status": "approved"} for rule_id in options.approve
    ]
    decisions += [
        {"rule_id": rule_id, "status": "rejected"} for rule_id in options.reject
    ]
    if decisions:
        apply_decisions(
            warehouse,
            create_literal_df(
                warehouse.spark, decisions, "rule_id string, status string"
            ),
        )
    if options.approve_all:
        approve_all(warehouse)
    pending_rules(warehouse["runbook_rules"]).orderBy("position").show(
        options.rows, truncate=False, vertical=True
    )


def _triage(warehouse: Warehouse, options: Options) -> None:
    """Recover any interrupted run, then triage the oldest new incidents or retry the uncovered ones."""
    router = match_incidents
    if options.model:
        reply_cache = _build_reply_cache(warehouse, options).expecting(HAS_RULE_ID)
        router = partial(
            route_with_model,
            model=_model(options),
            pace=_build_concurrency_config(options),
            ask=reply_cache.answered,
        )
    recover_stopped_run(warehouse)
    if options.uncovered:
        print(triage_uncovered(warehouse, router).summary())
    else:
        run_triage(warehouse, None if options.all else options.limit, router)


def _agent(warehouse: Warehouse, options: Options) -> None:
    """Use a language model to investigate new incidents that have no recommendation yet."""
    processed_ids = warehouse["triage_recommendations"].select("incident_id").distinct()
    pending_df = next_batch(warehouse).join(processed_ids, "incident_id", "left_anti")
    investigate_and_recommend(
        warehouse, pending_df, _build_agent(warehouse, options)
    ).groupBy("outcome").count().show()


def _chats(warehouse: Warehouse, options: Options) -> None:
    """Use a language model to answer every chat in the conversations table, applying each caller's masks."""
    callers = warehouse.spark.read.parquet(options.callers)
    agent = _build_agent(warehouse, options)
    answer_chats(
        warehouse, warehouse["conversations"], callers, options.policy, agent
    ).write.parquet(options.output)


def _redact(warehouse: Warehouse, options: Options) -> None:
    """Publish a copy of the recommendations and all their evidence with names and scores redacted."""
    publish_redacted(warehouse)


def _reset(warehouse: Warehouse, options: Options) -> None:
    """Clear rules and recommendations, and requeue handled incidents."""
    reset_loop(warehouse)


def _closed_loop(warehouse: Warehouse, options: Options) -> int:
    """Reset, mine, approve, triage and score. Exits with 1 if accuracy is below the threshold."""
    result = run_closed_loop(warehouse, options.threshold)
    result.by_label.orderBy("scenario_label").show(options.rows, truncate=False)
    return 0 if result.passed else 1


def _train(warehouse: Warehouse, options: Options) -> None:
    """Train and save the scenario classifier on the handled incidents."""
    model = classifier.train_classifier(warehouse["incidents"].where("status <> 'new'"))
    if model is None:
        raise ValueError("no handled incident has a scenario label to learn from")
    classifier.save_classifier(
        warehouse.spark, model, warehouse.folder("scenario_classifier")
    )


def _classify(warehouse: Warehouse, options: Options) -> None:
    """Predict and store a scenario for each new incident using the saved classifier."""
    model = classifier.load_classifier(
        warehouse.spark, warehouse.folder("scenario_classifier")
    )
    warehouse.replace(
        "predicted_scenarios", classifier.classify(next_batch(warehouse), model)
    )


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Update a table by streaming files from a landing directory."""
    landing_config = LandingConfig(
        options.folder, options.format, options.files_per_batch, options.every
    )
    streams = warehouse.spark.streams
    streams.resetTerminated()  # Ignore failures from earlier queries in a shared session
    refresh_kwargs = (
        {"max_age_seconds": 3_600 * options.renew_hours}
        if options.name == "triage"
        else {}
    )
    queries = STREAMS[options.name](warehouse, landing_config, **refresh_kwargs)
    while any(query.isActive for query in queries):
        streams.awaitAnyTermination(1)  # Raises as soon as any query fails
        streams.resetTerminated()
    for query in queries:
        query.awaitTermination()


def _build_induction_config(options: Options) -> InductionConfig:
    return InductionConfig(options.min_rules, options.max_rules, options.min_share)


def _model(options: Options) -> Model:
    return pkgutil.resolve_name(options.model)


def _build_reply_cache(warehouse: Warehouse, options: Options) -> ReplyLedger:
    return ReplyLedger(warehouse, options.model_name or options.model, options.attempts)


def _build_agent(warehouse: Warehouse, options: Options) -> Agent:
    return Agent(
        _model(options),
        _build_concurrency_config(options),
        ask=_build_reply_cache(warehouse, options).ask,
    )


def _build_concurrency_config(options: Options) -> ConcurrencyConfig:
    return ConcurrencyConfig(options.tasks, options.concurrency)


def _read_memberships(path: str | None) -> dict[str, list[str]]:
    groups_by_user = defaultdict(list)
    if path:
        with open(path, newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                groups_by_user[row["user"]].append(row["group"])
    return dict(groups_by_user)


def _non_empty_string(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be blank")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchfloor", description=__doc__)
    parser.add_argument(
        "--warehouse",
        required=True,
        type=_non_empty_string,
        help="folder that jobs write to",
    )
    parser.add_argument("--source", help="read-only folder of <table>.parquet inputs")
    parser.add_argument(
        "--privileged-group",
        required=True,
        type=_non_empty_string,
        help="its members see through the masks",
    )
    parser.add_argument(
        "--extra-users",
        default="",
        help="further privileged users, separated by commas",
    )
    parser.add_argument(
        "--memberships",
        help="CSV file of initial members (user, group); ignored once any are stored",
    )
    parser.add_argument(
        "--user",
        default=getpass.getuser(),
        help="on whose behalf to run (default: the login name)",
    )
    parser.add_argument(
        "--prefix", help="namespace prefix (default: derived from the user)"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")

    def add_job(
        name: str, handler: Callable[[Warehouse, Options], int | None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_model_args(
        subparser: argparse.ArgumentParser, required: bool = False
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--model", required=required, help="package.module:function"
        )
        subparser.add_argument(
            "--model-name",
            help="under which replies are stored and reused (default: as --model)",
        )
        subparser.add_argument(
            "--attempts",
            type=int,
            default=ReplyLedger.max_attempts,
            help="calls per prompt and run",
        )
        subparser.add_argument(
            "--tasks",
            type=int,
            help="tasks that call the model (default: those that read the rows)",
        )
        subparser.add_argument(
            "--concurrency", type=int, default=1, help="model calls in flight per task"
        )
        return subparser

    foundation_parser = add_job("foundation", _foundation)
    load_parser = add_job("load", _load)
    load_parser.add_argument("table", choices=SOURCE_TIERS)
    for subparser in (foundation_parser, load_parser):
        subparser.add_argument(
            "csv_folder", type=_non_empty_string, help="folder of <table>.csv exports"
        )
        subparser.add_argument(
            "--single-line",
            nargs="+",
            default=[],
            choices=SOURCE_TIERS,
            metavar="TABLE",
            help="tables without line breaks in their values, which need no search for the borders of records",
        )
        subparser.add_argument(
            "--whole-files",
            action="store_true",
            help="one task a file, for many small or gzip files",
        )
    add_job("publish-catalog", _publish_catalog)
    members_parser = add_job("members", _members)
    members_parser.add_argument("group")
    members_parser.add_argument("--add", nargs="+", default=[], metavar="USER")
    members_parser.add_argument("--remove", nargs="+", default=[], metavar="USER")
    compact_parser = add_job("compact", _compact)
    compact_parser.add_argument("table", choices=TABLES, metavar="table")
    compact_parser.add_argument(
        "--files",
        type=int,
        help="how many to write (default: as the table's size calls for)",
    )
    add_job("sql", _sql).add_argument("statement")
    summary_parser = add_job("summarise", _summarise)
    summary_parser.add_argument("--by", nargs="+", default=[], metavar="TABLE.COLUMN")
    measure_fields = ("NAME", "FUNCTION", "TABLE", "VALUE")
    summary_parser.add_argument(
        "--measure",
        nargs=len(measure_fields),
        action="append",
        required=True,
        metavar=measure_fields,
    )
    summary_parser.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("TABLE", "CONDITION")
    )
    publish_parser = add_job("publish-feed", _publish_feed)
    publish_parser.add_argument("folder", type=_non_empty_string)
    publish_parser.add_argument(
        "--tasks",
        type=int,
        help="tasks that parse the records (default: those that read them)",
    )
    merge_parser = add_job("merge-feed", _merge_feed)
    merge_parser.add_argument(
        "--indicators",
        help="published JSON lines to merge in place of the landed records",
    )
    merge_parser.add_argument(
        "--pull-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="for entries without a date",
    )
    add_job("enrich", _enrich)
    tool_parser = add_job("tool", _tool)
    tool_parser.add_argument("name", choices=TOOLS)
    tool_parser.add_argument("argument")
    add_job("case", _case).add_argument("incident_id")
    add_job("evidence", _evidence).add_argument("incident_id")
    add_job("export-cells", _export_cells).add_argument(
        "output", help="new folder for the cells"
    )

    add_model_args(add_job("build-runbook", _build_runbook))
    induction_parsers = [
        add_job("learn-runbook", _learn_runbook),
        add_job("try-runbook", _try_runbook),
    ]
    induction_parsers.append(add_job("feedback-loop", _feedback_loop))
    for subparser in induction_parsers:
        subparser.add_argument(
            "--min-rules", type=int, default=InductionConfig.min_rules
        )
    extend_parser = add_job("extend-runbook", _extend_runbook)
    extend_parser.set_defaults(min_rules=1)
    for subparser in (*induction_parsers, extend_parser):
        subparser.add_argument(
            "--max-rules", type=int, default=InductionConfig.max_rules
        )
        subparser.add_argument(
            "--min-share",
            type=Fraction,
            default=InductionConfig.min_share,
            help="of gaps, for a new term",
        )
    shortlist_parser = add_job("shortlist", _shortlist)
    shortlist_parser.add_argument(
        "--length",
        type=int,
        default=SHORTLIST_LENGTH,
        help="rules at most (default: %(default)s)",
    )
    shortlist_parser.add_argument(
        "--afresh",
        action="store_true",
        help="let approved rules compete, and say which could go",
    )
    review_parser = add_job("review", _review)
    review_parser.add_argument("--approve", nargs="+", default=[], metavar="RULE_ID")
    review_parser.add_argument("--reject", nargs="+", default=[], metavar="RULE_ID")
    review_parser.add_argument(
        "--approve-all",
        action="store_true",
        help="approve every rule that is still proposed",
    )
    triage_parser = add_model_args(add_job("triage", _triage))
    triage_parser.add_argument(
        "--limit",
        type=int,
        default=SCHEDULED_BATCH_SIZE,
        help="incidents to take (default: %(default)s)",
    )
    triage_parser.add_argument(
        "--all", action="store_true", help="take the whole backlog"
    )
    triage_parser.add_argument(
        "--uncovered",
        action="store_true",
        help="take all uncovered incidents instead of new ones",
    )
    add_model_args(add_job("agent", _agent), required=True)
    chats_parser = add_model_args(add_job("chats", _chats), required=True)
    chats_parser.add_argument(
        "callers", help="Parquet table with the conv_id and caller of each chat"
    )
    chats_parser.add_argument("output", help="new folder for the answers")
    add_job("redact", _redact)
    add_job("reset", _reset)
    add_job("closed-loop", _closed_loop).add_argument(
        "--threshold", type=float, default=ACCURACY_THRESHOLD
    )
    add_job("train", _train)
    add_job("classify", _classify)

    stream_parser = add_job("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("folder", type=_non_empty_string)
    stream_parser.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every", help="such as '15 minutes' (default: stop when nothing is left)"
    )
    stream_parser.add_argument(
        "--renew-hours",
        type=float,
        default=24,
        help="greatest age of the tools' answers in triage",
    )
    return parser
