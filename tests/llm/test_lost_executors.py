"""Verify that jobs with shuffles produce identical results when shuffle files are lost during execution."""

import pytest

from tests.support import LARGE_DATA_CONF, to_multiset, settings
from watchfloor.llm import queries
from watchfloor.llm.token_files import count_written_tokens, write_token_files
from watchfloor.session import new_scratch_dir


def token_counts(spark, tables):
    docs = queries.read_table(spark, tables, "documents")
    separator_id = 50_256
    token_files = write_token_files(
        docs,
        queries.load_byte_pair_codec(),
        new_scratch_dir(spark, "tokens"),
        separator_id,
    )
    return count_written_tokens(token_files, separator_id)


JOBS = [
    token_counts,
    queries.packed_pieces,
    queries.near_duplicate_components,
    queries.toxicity_scores,
    queries.deduplicated_paragraphs,
    queries.quality_scores,
    queries.deduplicated_bytes,
    queries.nearest_neighbours,
    queries.benchmark_contamination,
]


@pytest.mark.parametrize("query", JOBS)
def test_results_are_unchanged_after_shuffle_file_loss(
    spark, request, tiny_tables, query
):
    expected = to_multiset(query(spark, tiny_tables))
    affected_shuffle_ids = request.getfixturevalue("losses")
    with settings(spark, LARGE_DATA_CONF):
        assert to_multiset(query(spark, tiny_tables)) == expected
    assert affected_shuffle_ids
