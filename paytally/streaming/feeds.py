"""Streaming jobs for invoice lines, ledger rows and ledger corrections."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paytally.functions.dates import to_utc_date
from paytally.functions.money import is_divergent, total
from paytally.model import (
    ACCOUNT_KEY,
    ACCOUNT_SCHEMA,
    INVOICE_KEY,
    INVOICE_SCHEMA,
    TOLERANCE,
    TOTAL,
)
from paytally.operators.matching import (
    classify,
    union_deductions,
    invoice_aggregates,
    is_usable_line,
    filter_usable_lines,
)
from paytally.operators.skew import lookup_join
from paytally.plans.concurrency import run_concurrently
from paytally.plans.feed_audit import FeedAudit
from paytally.plans.records import StoredLedger
from paytally.sources.tables import SCHEMAS
from paytally.sources.workspace import stage
from paytally.streaming.job import StreamJob

_MAX_BROADCAST_INVOICES = 250_000


class InvoiceTotalsJob(StreamJob):
    """Maintains invoice ``totals`` per employee and writes unusable lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, **options) -> None:
        super().__init__(spark, folder, **options)
        schema = (
            f"{ACCOUNT_SCHEMA}, desconto_fatura {TOTAL}, custo_fatura {TOTAL}, qtd_vidas bigint, "
            "last_sent_at timestamp"
        )
        self.totals = self._table("totals", schema, ACCOUNT_KEY)
        self.quarantine = self._table(
            "quarantine", SCHEMAS["invoice_lines"], ["line_id"]
        )

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of invoice lines."""
        last_sent_at = F.max("sent_at").alias("last_sent_at")
        totals = (
            filter_usable_lines(lines)
            .groupBy(ACCOUNT_KEY)
            .agg(*invoice_aggregates(), last_sent_at)
        )
        return [
            self._upsert(totals, "totals", self.totals),
            self._upsert(lines.where(~is_usable_line()), "quarantine", self.quarantine),
        ]


class DailyIntakeJob(StreamJob):
    """Aggregates line counts, unusable counts and deductions by supplier and day into ``days``."""

    def __init__(self, spark: SparkSession, folder: str, **options) -> None:
        super().__init__(spark, folder, **options)
        schema = f"fornecedor string, sent_day date, received bigint, unusable bigint, desconto {TOTAL}"
        self.days = self._table("days", schema, ["fornecedor", "sent_day"])

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of invoice lines, grouping by the UTC date of ``sent_at``."""
        daily_stats = lines.groupBy(
            "fornecedor", to_utc_date(F.col("sent_at")).alias("sent_day")
        ).agg(
            F.count("*").alias("received"),
            F.count_if(~is_usable_line()).alias("unusable"),
            total("desconto", where=is_usable_line()).alias("desconto"),
        )
        return [self._upsert(daily_stats, "days", self.days)]


class LedgerMergeJob(StreamJob):
    """Merges a stream of corrections into ``ledger``, which tracks the changes already applied."""

    def __init__(self, spark: SparkSession, folder: str, **options) -> None:
        super().__init__(spark, folder, **options)
        self.ledger = StoredLedger(spark, f"{folder}/ledger", self._buckets)

    def start(self, changes: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of ledger corrections."""
        return [self._each_batch(changes, "ledger", self._merge)]

    def _merge(self, batch_df: DataFrame, _: int) -> None:
        self.ledger.merge(self._hold(batch_df))


class DivergenceAlertsJob(StreamJob):
    """Maintains one row in ``alerts`` for each currently divergent account.

    A stream-stream join cannot retract a row that a later line invalidates, so both feeds are
    persisted on arrival, with invoice lines summed per account. Each micro-batch re-audits only
    the accounts it contains, plus all accounts of any invoice that now has both invoice and ledger
    data for the first time. A single aggregation reconciles them, except for the few accounts with
    multiple ledger rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: Decimal = TOLERANCE,
        **options,
    ):
        super().__init__(spark, folder, **options)
        self._tolerance = tolerance
        received_schema = (
            f"{ACCOUNT_SCHEMA}, billed boolean, amount {TOTAL}, batch_id bigint"
        )
        sides_schema = f"{INVOICE_SCHEMA}, billed boolean, batch_id bigint"
        alerts_schema = (
            f"{ACCOUNT_SCHEMA}, desconto_esperado {TOTAL}, desconto_fatura {TOTAL}, "
            f"diferenca {TOTAL}, status string, rows_open bigint"
        )
        self._received = self._table(
            "received", received_schema, [], bucket_by=ACCOUNT_KEY
        )
        self._sides = self._table("sides", sides_schema, [], bucket_by=INVOICE_KEY)
        self.alerts = self._table("alerts", alerts_schema, ACCOUNT_KEY)

    def start(self, lines: DataFrame, ledger: DataFrame) -> list[StreamingQuery]:
        """Start the job on a stream of invoice lines and a stream of ledger rows."""
        return [
            self._each_batch(union_deductions(lines, ledger), "alerts", self._renew)
        ]

    def _renew(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_batch = self._hold(batch_df)
        sides = stage(self._sides_after(staged_batch, batch_id))
        is_new = F.col("batch_id") == batch_id
        grouped_lines = staged_batch.where("billed").groupBy(*ACCOUNT_KEY, "billed")
        billed_totals = grouped_lines.agg(total("amount").alias("amount"))
        received = billed_totals.unionByName(staged_batch.where("NOT billed"))
        received = received.withColumn("batch_id", F.lit(batch_id))
        run_concurrently(
            self._spark,
            lambda: self._received.replace(received, batch_id=batch_id),
            lambda: self._sides.replace(sides.where(is_new), batch_id=batch_id),
        )
        completion_batch_id = F.when(F.count("*") == 2, F.max("batch_id")).alias(
            "batch_id"
        )
        complete_invoices = sides.groupBy(INVOICE_KEY).agg(completion_batch_id).dropna()
        invoices = stage(
            complete_invoices.select(*INVOICE_KEY, is_new.alias("completed"))
        )
        deductions = self._received_around(staged_batch, invoices)
        accounts = stage(self._accounts(deductions, batch_id))

        def get_affected_accounts(condition: Column) -> DataFrame:
            return lookup_join(accounts.where(condition), invoices, INVOICE_KEY).where(
                "touched OR completed"
            )

        has_duplicates = F.col("repeated")
        duplicate_account_rows = lookup_join(
            deductions,
            stage(get_affected_accounts(has_duplicates).select(ACCOUNT_KEY)),
            ACCOUNT_KEY,
            "semi",
        )
        alerts = get_open_alerts(self._audit(stage(duplicate_account_rows)))
        single_row_alerts = get_affected_accounts(
            ~has_duplicates & is_divergent()
        ).withColumn("rows_open", F.lit(1))
        accounts_to_clear = accounts.where(
            F.col("touched") & (has_duplicates | ~is_divergent())
        )
        self.alerts.replace(
            alerts.union(single_row_alerts.select(alerts.columns)), accounts_to_clear
        )

    def _received_around(self, batch_df: DataFrame, invoices: DataFrame) -> DataFrame:
        """Read all stored rows of the affected accounts. May include other accounts in full."""
        months = invoices.where("completed").select("ciclo").distinct()
        other_month_rows = batch_df.join(F.broadcast(months), "ciclo", "anti")
        stored_rows = self._received.read(months).union(
            self._received.read(other_month_rows)
        )
        if invoices.count() > _MAX_BROADCAST_INVOICES:
            return stored_rows
        invoice_hashes = F.broadcast(
            invoices.select(F.xxhash64(*INVOICE_KEY).alias("wanted"))
        )
        return stored_rows.join(
            invoice_hashes, F.xxhash64(*INVOICE_KEY) == F.col("wanted"), "semi"
        )

    def _accounts(self, deductions: DataFrame, batch_id: int) -> DataFrame:
        """Return accounts that diverge, appear in the batch or have multiple ledger rows.

        The last two cases are flagged as ``touched`` and ``repeated``. Amounts match the account's
        audit result row, except for ``repeated`` accounts, which have several result rows.
        """
        is_billed = F.col("billed")
        accounts = deductions.groupBy(ACCOUNT_KEY).agg(
            total("amount", where=is_billed).alias("desconto_fatura"),
            F.max(F.when(~is_billed, F.col("amount"))).alias("desconto_esperado"),
            (F.count_if(~is_billed) > 1).alias("repeated"),
            F.max("batch_id").eqNullSafe(batch_id).alias("touched"),
        )
        classified = classify(accounts.withColumns(_unused()), self._tolerance).drop(
            *_unused()
        )
        return classified.where(F.col("touched") | F.col("repeated") | is_divergent())

    def _sides_after(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the first batch ID of each side (invoice or ledger) of the batch's invoices."""
        batch_sides = batch_df.select(
            *INVOICE_KEY, "billed", F.lit(batch_id).alias("batch_id")
        ).distinct()
        stored_sides = self._sides.read(touching=batch_sides).join(
            batch_sides, INVOICE_KEY, "semi"
        )
        all_sides = stored_sides.unionByName(batch_sides)
        return all_sides.groupBy(*INVOICE_KEY, "billed").agg(
            F.min("batch_id").alias("batch_id")
        )

    def _audit(self, deductions: DataFrame) -> DataFrame:
        df = deductions.withColumns(_unused())
        lines = df.where(F.col("billed")).withColumnRenamed("amount", "desconto")
        ledger = df.where(~F.col("billed")).withColumnRenamed(
            "amount", "desconto_esperado"
        )
        return FeedAudit(lines, ledger, self._tolerance).matched


def _unused() -> dict[str, Column]:
    """Return placeholders for names and costs, which do not affect alerts and so are not stored."""
    cost_columns = ("custo", "custo_fatura", "fatura_esperada", "custo_esperado")
    return {"nome": F.lit(""), **dict.fromkeys(cost_columns, F.lit(0))}


def get_open_alerts(results: DataFrame) -> DataFrame:
    """Return each divergent account's largest discrepancy and its count of divergent rows."""
    value_columns = ["desconto_esperado", "desconto_fatura", "diferenca", "status"]
    largest_discrepancy = F.min(
        F.struct((-F.abs("diferenca")).alias("mildness"), *value_columns)
    )
    return (
        results.where(is_divergent())
        .groupBy(ACCOUNT_KEY)
        .agg(largest_discrepancy.alias("worst"), F.count("*").alias("rows_open"))
        .select(*ACCOUNT_KEY, *(f"worst.{name}" for name in value_columns), "rows_open")
    )
