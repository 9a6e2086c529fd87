"""Tests for streaming jobs across micro-batches, including recovery from mid-batch failures."""

import os
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paytally.model import (
    STATUS_AMOUNT_MISMATCH,
    STATUS_INVOICE_ONLY,
    STATUS_LEDGER_ONLY,
)
from paytally.sources.folders import watch_folder
from paytally.sources.stored import StoredTable
from paytally.sources.tables import SCHEMAS
from paytally.streaming.feeds import (
    DailyIntakeJob,
    DivergenceAlertsJob,
    InvoiceTotalsJob,
    LedgerMergeJob,
)
from paytally.streaming.job import await_all
from paytally.streaming.uploads import ActiveFilesJob, ReadyCyclesJob, WorkbookAuditJob
from tests.builders import build_arrow_table, timestamp_at, table, build_workbook_rows
from tests.support import to_multiset, get_executed_plan, settings
from tests.worked_example import EXPECTED_RESULTS, UNIMED, ExampleMonth


@pytest.fixture(params=["smooth", "crashing"])
def deliver(request, spark, tmp_path, monkeypatch):
    """Write input rows and run a job. In "crashing" mode, fail after the first write, then restart."""
    file_counter = count()
    original_replace = StoredTable.replace

    def run_job(job, **tables: list[dict]) -> None:
        streams = []
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                build_arrow_table(name, rows),
                tmp_path / name / f"{next(file_counter)}.parquet",
            )
            streams.append(
                spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name))
            )
        if request.param == "crashing":
            write_counter = count()

            def fail_after_first_write(*args, **kwargs):
                if next(write_counter) == 0:
                    original_replace(*args, **kwargs)
                raise OSError("lost")

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(StoredTable, "replace", fail_after_first_write)
                await_all(job.start(*streams))
        await_all(job.start(*streams))

    return run_job


def make_upload_event(file_id: int, file_name: str, offset_seconds: int) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name,
        "arrived_at": timestamp_at(offset_seconds),
    }


def test_active_files(spark, deliver, tmp_path):
    job = ActiveFilesJob(spark, f"{tmp_path}/job")
    initial_events = [
        make_upload_event(2, "unimed", 5),
        make_upload_event(7, "férias", 1),
    ]
    deliver(job, uploads=initial_events)
    late_events = [
        make_upload_event(9, "unimed", 4),
        make_upload_event(1, "unimed", 5),
        make_upload_event(8, "férias", 1),
    ]
    deliver(job, uploads=initial_events + late_events)
    assert to_multiset(job.active.read().select("slot", "file_id")) == {(UNIMED, 2): 1}
    assert to_multiset(job.unrecognized.read().select("file_id")) == {(7,): 1, (8,): 1}


def test_ready_cycle_is_announced_once(spark, deliver, tmp_path):
    job = ReadyCyclesJob(spark, f"{tmp_path}/job")
    deliver(
        job,
        uploads=[make_upload_event(1, "unimed", 5), make_upload_event(2, "férias", 1)],
    )
    assert job.announcements.read().isEmpty()
    deliver(job, uploads=[make_upload_event(3, "descontos proventos", 8)])
    deliver(job, uploads=[make_upload_event(4, "descontos proventos", 2)])
    assert to_multiset(job.ready.read().select("ready_at")) == {
        (timestamp_at(5).timestamp(),): 1
    }
    announcements_df = job.announcements.read().select("ready_at", "batch_id")
    assert to_multiset(announcements_df) == {(timestamp_at(8).timestamp(), 1): 1}


def test_latest_workbook_replaces_results_and_errors(spark, deliver, tmp_path):
    job = WorkbookAuditJob(spark, f"{tmp_path}/job")
    unimed, *other_invoices, ledger = build_workbook_rows(
        [*ExampleMonth().files.values()]
    )
    corrupt_invoice = unimed | {
        "file_id": 20,
        "arrived_at": timestamp_at(20),
        "content": b"torn",
    }

    deliver(job, workbooks=[unimed, ledger])
    assert job.results.read().count() == 6

    deliver(
        job,
        workbooks=[
            corrupt_invoice,
            corrupt_invoice | {"file_id": 30, "file_name": "férias"},
        ],
    )
    assert to_multiset(job.unrecognized.read().select("file_id")) == {(30,): 1}
    assert job.results.read().isEmpty()
    assert to_multiset(job.errors.read().select("file_id", "code")) == {
        (20, "INVOICE_UNREADABLE"): 1
    }

    outdated_ledger = ledger | {
        "file_id": 21,
        "arrived_at": timestamp_at(-1),
        "content": b"torn",
    }
    corrected_invoice = unimed | {"file_id": 22, "arrived_at": timestamp_at(20)}
    deliver(job, workbooks=[*other_invoices, outdated_ledger, corrected_invoice])
    assert to_multiset(job.results.read()) == Counter(
        (1, "2026-03", *row) for row in EXPECTED_RESULTS
    )
    assert job.errors.read().isEmpty()


def test_storing_new_workbooks_reuses_selection_without_shuffle(
    spark, tmp_path, monkeypatch
):
    plans, original_replace = [], StoredTable.replace

    def capture_plan(stored, df, **options):
        if stored.path.endswith("/contents"):
            plans.append(get_executed_plan(df))
        original_replace(stored, df, **options)

    monkeypatch.setattr(StoredTable, "replace", capture_plan)
    workbooks_df = table(
        spark, "workbooks", build_workbook_rows([*ExampleMonth().files.values()])
    )
    workbooks_df.write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(workbooks_df.schema).parquet(f"{tmp_path}/in")
    await_all(WorkbookAuditJob(spark, f"{tmp_path}/job").start(stream))
    [plan] = plans
    assert "Exchange" not in plan


def test_micro_batch_prunes_other_month_partitions(spark, tmp_path):
    audit_job = WorkbookAuditJob(spark, f"{tmp_path}/a")
    alerts_job = DivergenceAlertsJob(spark, f"{tmp_path}/b")

    def build_stream(name: str, rows: list[dict], ciclo: str):
        (tmp_path / name).mkdir(exist_ok=True)
        arrow_table = build_arrow_table(name, [row | {"ciclo": ciclo} for row in rows])
        pq.write_table(arrow_table, tmp_path / name / f"{ciclo}.parquet")
        return spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name))

    for ciclo in ("2026-02", "2026-03"):
        # Deliberately corrupted, so that opening an earlier month's file would fail the batch.
        for file in tmp_path.rglob("ciclo=*/bucket=*/*.parquet"):
            file.write_bytes(bytes(file.stat().st_size))
        workbook_stream = build_stream(
            "workbooks", build_workbook_rows([*ExampleMonth().files.values()]), ciclo
        )
        invoice_stream = build_stream(
            "invoice_lines", [{"matricula": 1, "desconto": 5}], ciclo
        )
        ledger_stream = build_stream("ledger_entries", [{"matricula": 1}], ciclo)
        await_all(
            audit_job.start(workbook_stream)
            + alerts_job.start(invoice_stream, ledger_stream)
        )
    assert len(list(tmp_path.rglob("ciclo=2026-02/bucket=*"))) == 4
    assert (audit_job.results.read().count(), alerts_job.alerts.read().count()) == (
        2 * len(EXPECTED_RESULTS),
        2,
    )


def test_watched_folder_is_audited_incrementally(spark, tmp_path):
    job = WorkbookAuditJob(spark, f"{tmp_path}/job")
    folder = tmp_path / "in/empresa_id=1/ciclo=2026-03"
    folder.mkdir(parents=True)
    *invoices, ledger = build_workbook_rows([*ExampleMonth().files.values()])
    for files, modified_at in (
        (invoices, timestamp_at(0)),
        ([ledger], timestamp_at(-1e8)),
    ):
        for file in files:
            (folder / file["file_name"]).write_bytes(file["content"])
            os.utime(folder / file["file_name"], (0, modified_at.timestamp()))
        await_all(job.start(watch_folder(spark, f"{tmp_path}/in")))
    assert to_multiset(job.results.read()) == Counter(
        (1, "2026-03", *row) for row in EXPECTED_RESULTS
    )


def test_lines_are_counted_exactly_once_including_late_data(spark, deliver, tmp_path):
    job = InvoiceTotalsJob(spark, f"{tmp_path}/job")
    line = {"matricula": 5, "desconto": 10, "custo": 1}
    deliver(job, invoice_lines=[line, {"line_id": 7, "matricula": 0, "desconto": 1}])
    deliver(
        job,
        invoice_lines=[
            line | {"line_id": 8, "sent_at": timestamp_at(-1e8)},
            {"line_id": 9},
        ],
    )
    [totals] = to_multiset(job.totals.read()).elements()
    assert totals[3:] == (5, 20, 2, 2, timestamp_at(0).timestamp())
    assert to_multiset(job.quarantine.read().select("line_id")) == {(7,): 1, (9,): 1}


def test_late_line_updates_its_utc_day(spark, deliver, tmp_path):
    job = DailyIntakeJob(spark, f"{tmp_path}/job")
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        deliver(
            job,
            invoice_lines=[
                {"matricula": 5, "desconto": 10},
                {"sent_at": timestamp_at(-0.5)},
            ],
        )
        deliver(
            job,
            invoice_lines=[
                {"matricula": 5, "desconto": -4, "sent_at": timestamp_at(-60)}
            ],
        )
    daily_totals = {str(row.sent_day): row[2:] for row in job.days.read().collect()}
    assert daily_totals == {"2026-02-28": (2, 1, -4), "2026-03-01": (1, 0, 10)}


def test_stale_change_does_not_restore_deleted_account(spark, deliver, tmp_path):
    job = LedgerMergeJob(spark, f"{tmp_path}/job")
    job.ledger.load(
        table(spark, "ledger_entries", [{"matricula": 5}, {"matricula": 5}, {}])
    )
    deliver(job, ledger_changes=[{"change_id": 2, "matricula": 5, "is_delete": True}])
    stale_change = {"change_id": 1, "matricula": 5}
    unrelated_change = {"change_id": 3, "matricula": 6}
    deliver(job, ledger_changes=[stale_change, unrelated_change])
    assert to_multiset(job.ledger.read().select("matricula", "change_id")) == {
        (None, None): 1,
        (6, 3): 1,
    }


def test_alerts_are_created_updated_and_cleared(spark, deliver, tmp_path):
    job = DivergenceAlertsJob(spark, f"{tmp_path}/job")

    def run_batch(invoice_amounts: dict, ledger_amounts: dict) -> dict:
        deliver(
            job,
            invoice_lines=[
                {"matricula": key, "desconto": amount}
                for key, amount in invoice_amounts.items()
            ],
            ledger_entries=[
                {"matricula": key, "desconto_esperado": amount}
                for key, amount in ledger_amounts.items()
            ],
        )
        return {
            row.matricula: (row.diferenca, row.status)
            for row in job.alerts.read().collect()
        }

    assert run_batch({1: 10, 2: 30, 3: 5}, {}) == {}
    assert run_batch({}, {1: 25}) == {
        1: (-15, STATUS_AMOUNT_MISMATCH),
        2: (30, STATUS_INVOICE_ONLY),
        3: (5, STATUS_INVOICE_ONLY),
    }
    assert run_batch({1: 15}, {2: 20}) == {
        2: (10, STATUS_AMOUNT_MISMATCH),
        3: (5, STATUS_INVOICE_ONLY),
    }


@pytest.mark.parametrize("broadcast_invoices", [0, 100])
def test_only_duplicate_ledger_accounts_require_join(
    spark, tmp_path, monkeypatch, broadcast_invoices
):
    joined_accounts = []
    original_audit = DivergenceAlertsJob._audit

    def capture_accounts(job, deductions_df):
        joined_accounts.append({row.matricula for row in deductions_df.collect()})
        return original_audit(job, deductions_df)

    monkeypatch.setattr(DivergenceAlertsJob, "_audit", capture_accounts)
    monkeypatch.setattr(
        "paytally.streaming.feeds._MAX_BROADCAST_INVOICES", broadcast_invoices
    )
    job = DivergenceAlertsJob(spark, f"{tmp_path}/job")

    def build_stream(name: str, column: str, amounts: list[tuple]):
        (tmp_path / name).mkdir(exist_ok=True)
        arrow_table = build_arrow_table(
            name, [{"matricula": key, column: amount} for key, amount in amounts]
        )
        pq.write_table(arrow_table, tmp_path / name / f"{len(joined_accounts)}.parquet")
        return spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name))

    def run_batch(
        invoice_amounts: list[tuple], ledger_amounts: list[tuple]
    ) -> list[tuple]:
        ledger_stream = build_stream(
            "ledger_entries", "desconto_esperado", ledger_amounts
        )
        await_all(
            job.start(
                build_stream("invoice_lines", "desconto", invoice_amounts),
                ledger_stream,
            )
        )
        alerts_df = job.alerts.read().select(
            "matricula", "diferenca", "status", "rows_open"
        )
        return sorted(to_multiset(alerts_df).elements())

    assert run_batch([(1, 10), (2, 5)], [(1, 30), (1, 30), (2, 5), (3, -4)]) == [
        (1, -20, STATUS_AMOUNT_MISMATCH, 2),
        (3, 4, STATUS_LEDGER_ONLY, 1),
    ]
    assert run_batch([(1, 20)], [(2, 0)]) == [
        (2, 5, STATUS_INVOICE_ONLY, 1),
        (3, 4, STATUS_LEDGER_ONLY, 1),
    ]
    assert joined_accounts == [{1}, {1, 2}]
