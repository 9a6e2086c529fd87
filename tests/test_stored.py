"""Tests for stored tables, incremental updates and resumable backfills."""

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paytally import reconcile
from paytally.plans.backfill import Backfill
from paytally.plans.records import ResultExport, StoredLedger, StoredResults
from paytally.queries import records_sql
from paytally.sources.stored import StoredTable
from paytally.sources.tables import read_table
from paytally.sources.workspace import (
    checkpoint,
    get_shared_folder,
    stage,
    temporary_stages,
)
from tests.builders import as_cell_tables, table
from tests.support import assert_same_rows, to_multiset, run_sql
from tests.worked_example import EXPECTED_RESULTS, ExampleMonth


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "k string, v int")


@pytest.fixture
def feeds(spark, awkward_dir):
    names = ("invoice_lines", "ledger_entries", "invoice_resends", "ledger_changes")
    return [read_table(spark, awkward_dir, name) for name in names]


def test_replace_upserts_and_deletes_only_given_keys(spark, pairs, tmp_path):
    stored = StoredTable(spark, f"{tmp_path}/a [b]", "k string, v int", ["k"])
    assert stored.read().isEmpty()
    stored.load(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5), (None, 5)))
    snapshot_df = stored.read()
    for _ in range(2):
        stored.replace(
            pairs(("a", 6), ("a", 6), ("d", 7)), cleared=pairs(("a", 0), ("b", 0))
        )
    assert to_multiset(stored.read()) == {
        ("a", 6): 2,
        ("c", 4): 1,
        ("d", 7): 1,
        (None, 5): 2,
    }
    assert snapshot_df.count() == 6
    stored.clear()
    assert stored.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, pairs, tmp_path):
    stored = StoredTable(spark, str(tmp_path), "k string, v int", ["k"])
    stored.load(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        stored.replace(pairs(("a", 2), ("a", 3)).withColumn("v", 6 / (F.col("v") - 3)))
    assert to_multiset(stored.read()) == {("a", 1): 1}
    stored.replace(pairs(("a", 4)))
    assert to_multiset(stored.read()) == {("a", 4): 1}


def test_compaction_limits_folders_scanned(spark, pairs, tmp_path):
    stored = StoredTable(
        spark, str(tmp_path), "k string, v int", ["k"], ["k"], compact_after=2
    )
    for value, key in enumerate(["a", "", "a", "b/c", ""]):
        stored.replace(pairs((key, value)))
    assert to_multiset(stored.read()) == Counter([("a", 2), ("b/c", 3), ("", 4)])
    assert len({Path(file).parents[1] for file in stored.read().inputFiles()}) == 1


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, tmp_path):
    def build_range_df(start: int, end: int, value):
        return spark.range(start, end, numPartitions=1).select("id", value.alias("v"))

    stored = StoredTable(spark, str(tmp_path), "id bigint, v bigint", ["id"])
    stored.load(build_range_df(0, 100_000, F.xxhash64("id")))
    [base_folder] = stored.live_folders()
    for i in range(200):
        upsert_df = build_range_df(i % 50, i % 50 + 1, F.lit(i))
        stored.replace(
            upsert_df, cleared=None if i else build_range_df(50, 60, F.lit(0))
        )
        assert (
            stored.live_folders()[0] == base_folder and len(stored.live_folders()) <= 8
        )
    assert to_multiset(stored.read().where("id < 60")) == Counter(
        (key, 150 + key) for key in range(50)
    )
    assert stored.read().count() == 99_990 and len(stored.read().inputFiles()) <= 8


def test_single_account_merge_prunes_other_months_and_buckets(spark, tmp_path):
    months = ("2026-02", "2026-03")
    entries = [
        {"matricula": key, "ciclo": ciclo} for key in range(40) for ciclo in months
    ]
    StoredLedger(spark, str(tmp_path), buckets=4).load(
        table(spark, "ledger_entries", entries)
    )
    file_contents = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    for file in file_contents:
        if (
            "2026-03" not in str(file)
            or 5 not in pq.read_table(file)["matricula"].to_pylist()
        ):
            # Deliberately corrupted, so that opening the file would fail the merge.
            file.write_bytes(bytes(len(file_contents[file])))
    ledger = StoredLedger(spark, str(tmp_path))
    for change_id in (2, 1):
        ledger.merge(
            table(spark, "ledger_changes", [{"change_id": change_id, "matricula": 5}])
        )
    for file, content in file_contents.items():
        file.write_bytes(content)
    assert len(file_contents) == 8 and to_multiset(
        ledger.read().select("change_id")
    ) == {(2,): 1, (None,): 79}


def test_temporary_stages_cleans_up_checkpoints(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(folder.iterdir())
    with temporary_stages(spark):
        checkpoint(spark.range(3))
        assert set(folder.iterdir()) - existing_paths
    assert set(folder.iterdir()) <= existing_paths


def test_temporary_stages_removes_only_stages_created_in_context(spark):
    outer_df = stage(spark.range(3))
    with temporary_stages(spark):
        [file] = stage(outer_df.coalesce(1)).inputFiles()
    assert not Path(file.removeprefix("file://")).parent.exists()
    assert outer_df.count() == 3


def test_shared_folder_uses_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert get_shared_folder(session) == "hdfs:/shared"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_export_overwrites_entire_month(spark, feeds, tmp_path):
    results_df = stage(reconcile(*feeds[:2]))
    is_march = F.col("ciclo") == "2026-03"
    rerun_df = results_df.where(is_march & (F.col("fornecedor") == "Unimed"))
    export = ResultExport(spark, str(tmp_path))
    export.write(results_df, date(2026, 4, 2))
    export.write(rerun_df, date(2026, 5, 4))

    assert 0 < rerun_df.count() < results_df.where(is_march).count()
    other_months_df = results_df.where(~is_march).withColumn(
        "export_stamp", F.lit("042026")
    )
    assert_same_rows(
        export.read(),
        other_months_df.union(rerun_df.withColumn("export_stamp", F.lit("052026"))),
    )
    assert any(tmp_path.rglob("ciclo=2026-03/fornecedor=Unimed"))
    export.publish(f"{tmp_path}/plain")
    published_df = spark.read.parquet(f"{tmp_path}/plain").fillna("", "fornecedor")
    assert_same_rows(published_df.select(other_months_df.columns), export.read())

    export.write(rerun_df.where(F.lit(False)), date(2026, 6, 1), months=["2026-03"])
    assert_same_rows(export.read(), other_months_df)


def test_apply_resends_handles_out_of_order_and_duplicate_batches(
    spark, feeds, awkward_dir, tmp_path
):
    lines_df, ledger_df, resends_df, _ = feeds
    stored = StoredResults(spark, str(tmp_path))
    stored.load(reconcile(lines_df, ledger_df))
    for resend_id in (2, 3, 1, 3):
        stored.apply_resends(
            resends_df.where(F.col("resend_id") == resend_id), ledger_df
        )
    assert_same_rows(
        stored.read(), run_sql(awkward_dir, records_sql.APPLY_RESENT_INVOICES)
    )


def test_merge_ignores_stale_and_duplicate_changes(spark, feeds, awkward_dir, tmp_path):
    _, entries_df, _, changes_df = feeds
    is_latest = F.col("changed_at") == changes_df.agg(F.max("changed_at")).first()[0]
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.load(entries_df)
    for batch_df in (
        changes_df.where(is_latest),
        changes_df.where(~is_latest),
        changes_df.where(~is_latest),
    ):
        ledger.merge(batch_df)
    assert_same_rows(
        ledger.read(), run_sql(awkward_dir, records_sql.MERGE_LEDGER_CHANGES)
    )


def test_backfill_skips_finished_months_and_overwrites_unfinished_month(
    spark, tmp_path
):
    months = {
        ciclo: ExampleMonth(ciclo=ciclo) for ciclo in ("2026-03", "2026-01", "2026-02")
    }

    def build_backfill() -> Backfill:
        files = [file for month in months.values() for file in month.files.values()]
        return Backfill(spark, as_cell_tables(spark, files), str(tmp_path))

    for month in build_backfill().steps():
        if month == "2026-02":
            break
    assert build_backfill().finished_months() == {"2026-01"}
    assert build_backfill().results.read().count() == 2 * len(EXPECTED_RESULTS)

    months["2026-01"].files["ledger"].sheets = (
        months["2026-02"].files["ledger"].sheets
    ) = None
    assert build_backfill().run(months_per_pass=2) == ["2026-02", "2026-03"]
    assert build_backfill().run() == []
    assert sorted(row[1:6] for row in build_backfill().outcomes().collect()) == [
        ("2026-01", "complete", 3, 0, 20),
        ("2026-02", "failed", 0, 3, 0),
        ("2026-03", "complete", 3, 0, 20),
    ]
