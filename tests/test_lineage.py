"""Test Merkle roots, inclusion proofs and the audit ledger against a reference implementation."""

from datetime import timedelta
from operator import itemgetter

import pytest

from ratewright.model import NUMERIC_COLUMNS
from ratewright.operators.lineage import (
    BATCH_COLUMNS,
    compute_batch_roots,
    verify_batches,
)
from ratewright.queries import lineage
from ratewright.queries.defaults import AS_OF, HISTORY_END
from ratewright.queries.sql import load_sql_definition
from ratewright.sources import schemas
from tests.brute_force import merkle_root, merkle_siblings, sha256, format_ten_decimals
from tests.support import assert_rows_equal, at, group_rows


def with_leaf_hashes(rows: list[dict]) -> list[dict]:
    for row in rows:
        day = row["timestamp"].date()
        currency_codes = row["currency_pair"].replace("/", "|")
        row["month"] = day.replace(day=1)
        row["leaf_hash"] = sha256(
            f"{day}|{currency_codes}|{format_ten_decimals(row['close'])}|ECB_REFERENCE_RATE"
        )
    return sorted(
        rows, key=itemgetter("data_source", "currency_pair", "timestamp", "close")
    )


def get_leaf_hashes(rows: list[dict]) -> list[str]:
    return [row["leaf_hash"] for row in rows]


def expected_batch_seals(rows: list[dict]) -> dict[tuple, dict]:
    return {
        batch_key: batch_rows[0]
        | {
            "record_count": len(batch_rows),
            "merkle_root": merkle_root(get_leaf_hashes(batch_rows)),
        }
        for batch_key, batch_rows in group_rows(
            with_leaf_hashes(rows), *BATCH_COLUMNS
        ).items()
    }


def test_batch_roots_match_reference(spark, data):
    assert_rows_equal(
        lineage.merkle_roots(spark, data.path),
        list(expected_batch_seals(data.rows("rates")).values()),
    )


def test_replica_is_verified_per_batch(spark, data):
    hashable_rows = data.sql("""
        FROM fx_rate_replica
        WHERE data_source || currency_pair IS NOT NULL AND timestamp IS NOT NULL
            AND isfinite(close)""")
    proofs_by_side = {
        "sealed": expected_batch_seals(data.rows("rates")),
        "found": expected_batch_seals(hashable_rows),
    }
    expected = []
    for batch_key in proofs_by_side["sealed"].keys() | proofs_by_side["found"].keys():
        row = dict(zip(BATCH_COLUMNS, batch_key))
        seals = []
        for side, proofs in proofs_by_side.items():
            proof = proofs.get(batch_key, {})
            seals.append([proof.get("record_count"), proof.get("merkle_root")])
            row[f"{side}_count"], row[f"{side}_root"] = seals[-1]
        unmatched_status = (
            "missing"
            if not row["found_count"]
            else "new" if not row["sealed_count"] else None
        )
        matched_status = "intact" if seals[0] == seals[1] else "changed"
        expected.append(row | {"status": unmatched_status or matched_status})
    assert_rows_equal(lineage.verify_batches(spark, data.path), expected)


@pytest.mark.parametrize(
    ("days_and_closes", "status", "same_root"),
    [
        ([(3, 1.3), (1, 1.1), (2, 1.2)], "intact", True),
        ([(1, 1.1), (2, 1.2001), (3, 1.3)], "changed", False),
        ([(1, 1.1), (2, 1.2), (3, 1.3), (3, 1.3)], "changed", True),
    ],
)
def test_detects_one_pip_change_or_duplicate_last_row(
    spark, days_and_closes, status, same_root
):
    def create_rates_df(daily_closes):
        rows = [
            ("s", "CHF/SEK", at(f"2025-03-0{day}"), close)
            for day, close in daily_closes
        ]
        return spark.createDataFrame(rows, f"{schemas.KEY}, close double")

    roots_df = compute_batch_roots(create_rates_df([(1, 1.1), (2, 1.2), (3, 1.3)]))
    [result] = verify_batches(create_rates_df(days_and_closes), roots_df).collect()
    assert (result.status, result.sealed_root == result.found_root) == (
        status,
        same_root,
    )


def test_corrected_records_get_inclusion_proofs(spark, data):
    expected = [
        row
        | {
            "position": position,
            "siblings": merkle_siblings(get_leaf_hashes(batch_rows), position),
        }
        | {"merkle_root": merkle_root(get_leaf_hashes(batch_rows))}
        for batch_rows in group_rows(
            with_leaf_hashes(data.rows("rates")), *BATCH_COLUMNS
        ).values()
        for position, row in enumerate(batch_rows)
        if row["updated_at"] > row["ingested_at"]
    ]
    assert_rows_equal(lineage.inclusion_proofs(spark, data.path), expected)


def test_replica_records_are_verified_against_inclusion_proofs(spark, data):
    expected = data.sql(
        """
        SELECT data_source, currency_pair, timestamp, count(c.timestamp) AS copies,
            CASE
                WHEN copies = 0 THEN 'missing'
                WHEN bool_and(c.close IS NOT DISTINCT FROM r.close) THEN 'proven'
                ELSE 'altered'
            END AS status
        FROM fx_rates r LEFT JOIN fx_rate_replica c USING (data_source, currency_pair, timestamp)
        WHERE updated_at > ingested_at GROUP BY data_source, currency_pair, timestamp"""
    )
    assert len({row["status"] for row in expected}) > 1
    assert_rows_equal(
        lineage.verify_inclusion_proofs(spark, data.path).drop("merkle_root"), expected
    )


def test_anchor_digest_is_merkle_root_of_monthly_batch_roots(spark, data):
    expected = [
        {"month": month, "batch_count": len(proofs)}
        | {"record_count": sum(proof["record_count"] for proof in proofs)}
        | {"anchor_digest": merkle_root([proof["merkle_root"] for proof in proofs])}
        for (month,), proofs in group_rows(
            expected_batch_seals(data.rows("rates")).values(), "month"
        ).items()
    ]
    assert_rows_equal(lineage.anchor_digests(spark, data.path), expected)


def test_dataset_roots_cover_full_provider_history(spark, data):
    expected = [
        {
            "data_source": source,
            "record_count": len(rows),
            "levels": (len(rows) - 1).bit_length(),
        }
        | {"dataset_root": merkle_root(get_leaf_hashes(rows))}
        for (source,), rows in group_rows(
            with_leaf_hashes(data.rows("rates")), "data_source"
        ).items()
    ]
    assert_rows_equal(lineage.dataset_version_roots(spark, data.path), expected)


def test_reference_feed_has_one_merkle_root_per_pair(spark, data):
    live_rows = data.sql(
        f"FROM ({load_sql_definition('with_fallback')}) WHERE NOT is_fallback ORDER BY ALL"
    )
    leaf_template = "{rate_date}|{base}|{quote}|{rate:.10f}|ECB_REFERENCE_RATE"
    expected = [
        rows[0]
        | {"first_date": rows[0]["rate_date"], "last_date": rows[-1]["rate_date"]}
        | {"record_count": len(rows)}
        | {
            "merkle_root": merkle_root(
                [sha256(leaf_template.format(**row)) for row in rows]
            )
        }
        for rows in group_rows(live_rows, "base", "quote").values()
    ]
    assert_rows_equal(lineage.reference_proofs(spark, data.path), expected)


def test_audit_ledger_links_each_batch_to_previous_root(spark, data):
    seals_before = expected_batch_seals(data.rows("rates"))
    seals_after = expected_batch_seals(
        data.sql(load_sql_definition("incremental_load"))
    )
    first_run = {"run_id": "seal-1", "recorded_at": HISTORY_END, "previous_root": None}
    second_run = {"run_id": "seal-2", "recorded_at": AS_OF}
    expected = [proof | first_run for proof in seals_before.values()] + [
        proof
        | second_run
        | {"previous_root": seals_before.get(batch_key, {}).get("merkle_root")}
        for batch_key, proof in seals_after.items()
    ]
    assert_rows_equal(lineage.audit_events(spark, data.path), expected)


def test_full_record_roots_cover_every_field_of_every_row(spark, data):
    def compute_expected_roots(table_name: str) -> dict[tuple, str]:
        rows = data.rows(table_name)
        for row in rows:
            timestamp = row["timestamp"]
            epoch_micros = timestamp and (timestamp - at("1970-01-01")) // timedelta(
                microseconds=1
            )
            source, pair, kind = (
                None if row[name] is None else f"{len(row[name])}:{row[name]}"
                for name in ("data_source", "currency_pair", "source_kind")
            )
            numeric_fields = [
                None if row[name] is None else format_ten_decimals(row[name])
                for name in NUMERIC_COLUMNS
            ]
            fields = ["v2", source, pair, epoch_micros, kind, *numeric_fields]
            row["leaf_hash"] = sha256(
                "|".join("" if f is None else str(f) for f in fields)
            )
            row["month"] = timestamp and timestamp.date().replace(day=1)
        return {
            batch_key: merkle_root(
                get_leaf_hashes(
                    sorted(batch_rows, key=itemgetter("timestamp", "leaf_hash"))
                )
            )
            for batch_key, batch_rows in group_rows(rows, *BATCH_COLUMNS).items()
        }

    actual = lineage.full_record_proofs(spark, data.path).collect()
    for root_column, table_name in (
        ("sealed_root", "rates"),
        ("found_root", "rate_replica"),
    ):
        assert {
            row[:3]: row[root_column] for row in actual if row[root_column]
        } == compute_expected_roots(table_name)
    assert len({row[:3] for row in actual}) == len(actual)
