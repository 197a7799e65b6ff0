"""Test every built-in job on recorded data against reference SQL, a brute-force implementation or accuracy bounds."""

from __future__ import annotations

import bisect
import hashlib
import math
import uuid
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from millrace.plans import jobs
from millrace.storage.tables import FILE_STREAM_OPTIONS, Table
from millrace.storage.warehouse import Warehouse
from tests.support import assert_matches_sql, rows_of, fetch_sql_rows

# These jobs have dedicated tests because SQL cannot fully specify their output.
PARTIALLY_SPECIFIED_JOBS = {
    "cdc_keyed_raw_messages",
    "cdc_lag_quantiles",
    "cdc_daily_distinct_keys",
    "land_remote_files",
    "csv_column_profile",
    "silver_cluster_layout",
    "pair_prompts",
    "match_one_to_one",
    "nearest_candidates_approx",
    "vector_index_cells",
    "learned_pair_verifier",
    "learned_text_retrieval",
    "resolve_entities_hosted_models",
}
# These columns must be populated, but their values are not compared.
IGNORED_COLUMNS = {
    "cdc_files_to_bronze": ["processed_ts", "processed_dt"],
    "cdc_files_to_silver": ["processed_ts"],
    "cdc_broker_to_silver": ["processed_ts"],
    "cdc_current_state": ["processed_ts"],
    "cdc_reparse_widened": ["processed_ts"],
    "resolve_entities": ["reason"],
    "verify_pairs": ["reason"],
}
APPROX_COLUMN_BY_JOB = {
    "cdc_hourly_tag_stats": "avg_value",
    "flood_zone_summary": "total_area",
}


@pytest.fixture
def run(spark, data_dir):
    return lambda name: jobs()[name](spark, data_dir).toArrow()


@pytest.mark.parametrize(
    "name",
    [
        "cdc_history_scd2",
        "cdc_dedup_stream",
        "cdc_limit_episodes",
        "flood_zone_summary",
    ],
)
def test_streaming_job_matches_sql_after_three_micro_batches(
    spark, data_dir, duck, name, tmp_path, monkeypatch
):
    for table in ("change_lines", "broker_records", "landing_lines", "config_files"):
        source_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        source_df.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    monkeypatch.setitem(FILE_STREAM_OPTIONS, "maxBytesPerTrigger", "1")
    result_df = jobs()[name](spark, str(tmp_path))
    assert any(
        "_segment=3" in path or "batch-2" in path for path in result_df.inputFiles()
    )
    assert_matches_sql(
        result_df.toArrow(), duck, name, summed=APPROX_COLUMN_BY_JOB.get(name)
    )


@pytest.fixture
def side_table(warehouse, monkeypatch):
    """Return a function that reads a job's side output table by name."""
    monkeypatch.setattr(Warehouse, "scratch", lambda spark, label: warehouse)
    return lambda name: Table(warehouse, name).read()


def test_invalid_replies_are_quarantined_with_raw_text(run, duck, side_table):
    run("verdict_validation")
    replies = dict(duck.sql("SELECT call_id, reply FROM verifier_replies").fetchall())
    invalid_rows = [
        row
        for row in fetch_sql_rows(duck, "verdict_validation")
        if row["status"] != "valid"
    ]
    expected = sorted(
        (row["call_id"], row["status"], replies[row["call_id"]]) for row in invalid_rows
    )
    assert (
        rows_of(side_table("reply_quarantine"), "call_id", "status", "reply")
        == expected
        != []
    )


def test_unmatched_records_are_written_to_review_table(run, duck, side_table):
    run("master_fill_from_matches")
    unmatched = sorted(
        (row["doc_id"],)
        for row in fetch_sql_rows(duck, "entity_clusters")
        if row["cluster_id"] is None
    )
    assert rows_of(side_table("records_to_review"), "record_id") == unmatched != []


def test_raw_message_keys_are_unique_and_stable(spark, data_dir, duck):
    stored_df = jobs()["cdc_keyed_raw_messages"](spark, data_dir)
    result = stored_df.toArrow()
    assert_matches_sql(result, duck, "cdc_keyed_raw_messages", ["key"])
    keys = {str(uuid.UUID(key)) for key in result["key"].to_pylist()}
    assert len(keys) == result.num_rows
    assert keys == {row.key for row in stored_df.select("key").collect()}


def test_lag_quantiles_are_within_rank_tolerance(run, duck):
    expected = {
        (row["db"], row["landed_date"]): row
        for row in fetch_sql_rows(duck, "cdc_lag_quantiles")
    }
    result = run("cdc_lag_quantiles").to_pylist()
    assert len(result) == len(expected)
    for row in result:
        lags = expected[row["db"], row["landed_date"]]["lags"]
        assert (row["n_lines"], row["max_lag_ms"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            min_rank = bisect.bisect_left(lags, estimate) + 1
            max_rank = bisect.bisect(lags, estimate)
            tolerance = 1 + 0.005 * len(lags)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(lags)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    ("name", "estimates"),
    [
        ("cdc_daily_distinct_keys", ["n_machines", "n_tags", "n_tags_so_far"]),
        ("csv_column_profile", ["n_distinct"]),
    ],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_are_exact(
    run, duck, name, estimates
):
    def index_by_exact_columns(rows):
        return {
            (
                column,
                *(value for field, value in row.items() if field not in estimates),
            ): row[column]
            for row in rows
            for column in estimates
        }

    expected = index_by_exact_columns(fetch_sql_rows(duck, name))
    assert index_by_exact_columns(run(name).to_pylist()) == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_manifest_matches_landed_files(run, duck):
    result = run("land_remote_files")
    assert_matches_sql(result, duck, "land_remote_files", ["path", "error"])
    for row in result.to_pylist():
        if row["landed"]:
            assert row["error"] is None
            assert (
                hashlib.sha256(Path(row["path"]).read_bytes()).hexdigest()
                == row["sha256"]
            )
        else:
            assert row["error"] and row["path"] is None


def test_clustered_files_have_disjoint_key_ranges(run, duck):
    result = run("silver_cluster_layout")
    assert_matches_sql(result, duck, "silver_cluster_layout", ["file_no"])
    file_numbers = result.sort_by("OBJECTID")["file_no"].to_pylist()
    assert file_numbers == sorted(file_numbers)
    assert set(file_numbers) == set(range(1, file_numbers[-1] + 1))
    assert max(Counter(file_numbers).values()) <= len(file_numbers) / 2


def test_prompts_contain_fields_in_order(run, duck):
    result = run("pair_prompts")
    assert_matches_sql(result, duck, "pair_prompts", ["prompt"])
    for row in result.to_pylist():
        remaining = row["prompt"]
        for part in (
            row["shown_id"],
            str(row["shown_score"]),
            row["entity_1"],
            row["entity_2"],
        ):
            _, found, remaining = remaining.partition(part)
            assert found


def test_one_to_one_equals_sequential_greedy_matching(run, duck):
    pairs = fetch_sql_rows(duck, "nearest_candidates")
    match_by_record, matched_entity_ids = {}, set()
    for pair in sorted(
        pairs,
        key=lambda pair: (
            -pair["similarity_score"],
            pair["record_id"],
            pair["entity_id"],
        ),
    ):
        if (
            pair["record_id"] not in match_by_record
            and pair["entity_id"] not in matched_entity_ids
        ):
            match_by_record[pair["record_id"]] = pair
            matched_entity_ids.add(pair["entity_id"])
    assert run("match_one_to_one").sort_by("record_id").to_pylist() == [
        match_by_record[key] for key in sorted(match_by_record)
    ]


def _load_unit_vectors(duck, query_name: str) -> dict[int, np.ndarray]:
    return {
        row["doc_id"]: np.array(row["vector"]) / row["norm"]
        for row in fetch_sql_rows(duck, query_name)
        if row["vector"]
    }


def _validate_ranked_pairs(rows: list[dict]) -> set[tuple[int, int]]:
    """Check that candidates are unique and correctly ranked, then return their (record_id, entity_id) pairs."""
    ranks_by_record = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-row["similarity_score"], row["entity_id"])
    ):
        ranks_by_record[row["record_id"]].append(row["rank"])
    assert all(ranks == [1, 2, 3][: len(ranks)] for ranks in ranks_by_record.values())
    pairs = {(row["record_id"], row["entity_id"]) for row in rows}
    assert len(pairs) == len(rows)
    return pairs


def test_approximate_search_meets_recall_thresholds(run, duck):
    result = run("nearest_candidates_approx").to_pylist()
    retrieved_pairs = _validate_ranked_pairs(result)
    exact_rows = fetch_sql_rows(duck, "nearest_candidates")
    record_vectors = _load_unit_vectors(duck, "records")
    entity_vectors = _load_unit_vectors(duck, "entities")
    expected_scores = [
        record_vectors[row["record_id"]] @ entity_vectors[row["entity_id"]]
        for row in result
    ]
    assert [row["similarity_score"] for row in result] == pytest.approx(
        expected_scores, abs=1e-6
    )
    for min_score, min_recall in ((0.8, 0.9), (-1, 0.6)):
        hits = [
            (row["record_id"], row["entity_id"]) in retrieved_pairs
            for row in exact_rows
            if row["similarity_score"] >= min_score
        ]
        assert np.mean(hits) >= min_recall


def test_index_cells_are_compact_and_stable(run, duck):
    result = run("vector_index_cells").to_pydict()
    vectors = {
        key: vector
        for key, vector in _load_unit_vectors(duck, "entities").items()
        if vector.any()
    }
    assert sorted(result["entity_id"]) == sorted(vectors)
    points = np.array([vectors[key] for key in result["entity_id"]])
    cell_ids, assignments = np.unique(result["cell"], return_inverse=True)
    assert 0 <= cell_ids[0] and cell_ids[-1] < math.ceil(math.sqrt(len(points)))
    distances = np.column_stack(
        [
            ((points - points[assignments == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(len(cell_ids))
        ]
    )
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert result["distance"] == pytest.approx(assigned_distances, abs=1e-5)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.9
    assert (
        len(points) < 300
        or assigned_distances.sum()
        <= 0.85 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_learned_verifier_is_accurate_on_unseen_records(run, duck):
    result = run("learned_pair_verifier")
    assert_matches_sql(
        result, duck, "learned_pair_verifier", ["confidence_score", "predicted"]
    )
    labels = result["label"].to_numpy()
    scores = result["confidence_score"].to_numpy()
    assert (result["predicted"].to_numpy() == (scores >= 0.5)).all()
    assert ((scores >= 0) & (scores <= 1)).all()
    if len(labels) >= 300:
        negative_scores = np.sort(scores[~labels])
        ranks_among_negatives = [
            np.searchsorted(negative_scores, scores[labels], side)
            for side in ("left", "right")
        ]
        assert np.mean(ranks_among_negatives) / len(negative_scores) >= 0.95
        assert np.mean((scores - labels) ** 2) <= 0.06


def test_learned_retrieval_meets_recall_threshold(run, duck):
    retrieved_pairs = _validate_ranked_pairs(run("learned_text_retrieval").to_pylist())
    hits = [
        (row["record_id"], row["entity_id"]) in retrieved_pairs
        for row in fetch_sql_rows(duck, "learned_pair_verifier")
        if row["label"]
    ]
    assert np.mean(hits) >= 0.85


def test_every_job_is_listed_in_the_documentation():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in jobs() if f"| `{name}` |" not in docs_text] == []
