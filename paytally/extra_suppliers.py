"""Two plug-in suppliers: one defined by a sheet layout, the other by a custom reader."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.cells import (
    cell_at,
    parse_employee_id,
    heading_of,
    parse_amount_strict,
)
from paytally.model import MONEY_TYPE
from paytally.operators.matching import aggregate_by_employee
from paytally.operators.ordering import forward_fill
from paytally.suppliers import Supplier


def read_family_sections(rows: DataFrame) -> DataFrame:
    """Parse sheets where a ``Titular`` row holds the employee id for the ``Vida`` rows below it.

    Input amounts are in cents. A section with a non-numeric id is dropped rather than merged into
    the previous section.
    """
    label = heading_of(cell_at(0))
    section = F.when(
        label == "titular", F.struct(parse_employee_id(cell_at(1)).alias("matricula"))
    )
    parsed_df = rows.select(
        "file_id",
        "row_idx",
        section.alias("section"),
        F.when(label == "vida", parse_amount_strict(cell_at(2)) / 100)
        .cast(MONEY_TYPE)
        .alias("desconto"),
        (parse_amount_strict(cell_at(3)) / 100).cast(MONEY_TYPE).alias("custo"),
    )
    lines_df = (
        forward_fill(parsed_df, ["file_id"], "row_idx", "section")
        .withColumn("matricula", F.col("section.matricula"))
        .dropna(subset=["matricula", "desconto"])
    )
    return aggregate_by_employee(lines_df, ["file_id", "matricula"])


ZEFIRA_ODONTO = Supplier(
    keywords=("zefira", "odonto"),
    ledger_label="zefira",
    sheet="cobranca",
    key_header="registro titular",
    deduction_header="valor em folha",
    cost_headers=("parte empresa",),
)

QUILVARA = Supplier(
    keywords=("quilvara",),
    ledger_label="quilvara",
    sheet="apolice",
    reader=read_family_sections,
)
