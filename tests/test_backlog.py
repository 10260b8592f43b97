"""Test that the backlog assigns each record the correct queue position in large and small windows."""

from __future__ import annotations

import random
from collections import Counter

from ratebreaker import Limits
from ratebreaker.streaming import backlog
from tests.builders import make_record, collect_sorted_rows, parse_token, window_of
from tests.spies import spy_on_row_counts

LIMITS = Limits(device_threshold=2)


def reference_release_windows(records):
    next_position, assignments = Counter(), Counter()
    valid_records = [
        row for row in records if row["fetched_at"] and parse_token(row) is not None
    ]
    for row in sorted(
        valid_records, key=lambda row: (row["fetched_at"], row["record_id"] or 0)
    ):
        position = max(next_position[parse_token(row)], window_of(row) // 600 * 2)
        next_position[parse_token(row)] = position + 1
        assignments[
            row["record_id"], row["payload"], position, position // 2 * 600
        ] += 1
    return assignments


def released(job):
    return Counter(
        collect_sorted_rows(
            job.released(), "record_id", "payload", "place", "release_begin"
        )
    )


def test_only_the_largest_windows_are_ranked_in_blocks(
    spark, tmp_path, inbox, monkeypatch
):
    ranked_row_counts = spy_on_row_counts(monkeypatch, backlog, "with_totals_before")
    records = [make_record(f"d{n % 500}", n) for n in range(2000)]
    records += [make_record("hot", 5)] * 500 + [make_record(None, 200_000)]
    job = backlog.BacklogRelease(spark, tmp_path / "job", LIMITS)
    inbox.feed(job, records)
    assert released(job) == reference_release_windows(records)
    assert 500 <= sum(ranked_row_counts) < 600


def test_release_matches_reference_with_ties_duplicates_and_nulls(
    spark, tmp_path, inbox
):
    rng = random.Random(5)
    tokens = ["a", "b", "c", "", None]
    ids = [None, 1, 2]
    records = [
        make_record(rng.choice(tokens), 200 * (n // 6), record_id=rng.choice(ids))
        for n in range(600)
    ]
    # Use distinct payloads to distinguish rows with the same timestamp and ID.
    for n, row in enumerate(records):
        row["payload"] = row["payload"].replace("ping", str(-n))
    edge_cases = [
        make_record("a", 0, fetched_at=None),
        make_record("a", 1, payload=None),
        *records[:300:4],
    ]
    batches = [records[:300] + edge_cases, [*records[300:], make_record(None, 200_000)]]
    job = backlog.BacklogRelease(spark, tmp_path / "job", LIMITS)
    inbox.feed(job, *batches)
    assert released(job) == reference_release_windows(batches[0] + batches[1])
