"""Ledger of the ID ranges allocated per table, owner and run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from varve.operators.expectations import Rule, enforce_rules
from varve.operators.joins import lookup_join
from varve.operators.ordering import with_row_number, with_running_total
from varve.operators.shape import conform_to_schema, union_all
from varve.session import materialize
from varve.sources.tables import AppendOnlyTable

LEDGER_COLUMNS = {
    "table_name": "string",
    "owner": "string",
    "run_date": "date",
    "start_id": "bigint",
    "end_id": "bigint",
    "n_rows": "bigint",
}
ALLOCATION_KEY = ("run_date", "owner")
FITS_RECORDED_RANGE = Rule("requests fit the recorded id range", "new_id <= end_id")


class IdRangeLedger:
    """Tracks one ID range per table, owner and run date, from `start_id` + 1 through `end_id`.

    A new range starts above all existing IDs and previously allocated ranges. Allocation is
    idempotent: a rerun for the same table, owner and date gets the recorded range.
    """

    def __init__(self, table: AppendOnlyTable) -> None:
        self._table = table

    def read(self) -> DataFrame:
        return self._table.read_or_empty(
            like=conform_to_schema(self._table.spark.range(0), LEDGER_COLUMNS)
        )

    def record(
        self, table_name: str, owner: str, run_date: date, ids: DataFrame
    ) -> None:
        """Record the range of externally assigned IDs, given as a single-column DataFrame."""
        id_range = ids.toDF("id").selectExpr(
            "try_subtract(min(id), 1) AS start_id",
            "max(id) AS end_id",
            "count(*) AS n_rows",
        )
        entry = id_range.where("n_rows > 0").withColumns(
            _build_allocation_columns(table_name, owner, run_date)
        )
        self._table.append(
            conform_to_schema(entry, LEDGER_COLUMNS), f"{table_name}.{owner}.{run_date}"
        )

    def allocate(
        self,
        table_name: str,
        owner: str,
        run_date: date,
        n_rows: int,
        existing_ids: DataFrame,
    ) -> int:
        """Reserve `n_rows` IDs and return `start_id`, the exclusive lower bound of the range."""
        allocation_columns = _build_allocation_columns(table_name, owner, run_date)
        is_same_run = (col("owner") == owner) & (col("run_date") == run_date)
        entry = self._entries(table_name).where(is_same_run).first()
        if entry is None:
            range_size = lit(n_rows)
            new_range = self._highest_id(table_name, existing_ids).withColumns(
                {
                    **allocation_columns,
                    "end_id": col("start_id") + range_size,
                    "n_rows": range_size,
                }
            )
            entry = self._table.append(
                conform_to_schema(new_range, LEDGER_COLUMNS)
            ).first()
        if n_rows > entry.n_rows:
            raise ValueError(
                f"{n_rows} ids do not fit the recorded range {entry.asDict()}"
            )
        return entry.start_id

    def allocate_each(
        self,
        table_name: str,
        requests: DataFrame,
        order_by: str,
        existing_ids: DataFrame,
    ) -> DataFrame:
        """Assign each request a `new_id` from the range for its `run_date` and `owner`.

        Missing ranges are allocated in a single write, ordered by date and then by owner. Within
        a range, IDs are assigned in order of the `order_by` column.
        """
        numbered = with_row_number(requests, [order_by], "_number", by=ALLOCATION_KEY)
        request_counts = numbered.groupBy(*ALLOCATION_KEY).agg(
            count("*").alias("n_rows")
        )
        unallocated = materialize(
            request_counts.join(
                self._entries(table_name), list(ALLOCATION_KEY), "left_anti"
            )
        )
        if not unallocated.isEmpty():
            max_id = self._highest_id(table_name, existing_ids).first().start_id
            end_id = col("_total") + max_id
            new_ranges = with_running_total(
                unallocated, ALLOCATION_KEY, "n_rows", "_total"
            ).withColumns(
                {
                    "table_name": lit(table_name),
                    "start_id": end_id - col("n_rows"),
                    "end_id": end_id,
                }
            )
            self._table.append(conform_to_schema(new_ranges, LEDGER_COLUMNS))
        recorded_ranges = self._entries(table_name).select(
            *ALLOCATION_KEY, "start_id", "end_id"
        )
        assigned = lookup_join(numbered, recorded_ranges, *ALLOCATION_KEY).selectExpr(
            *requests.columns, "start_id", "end_id", "start_id + _number AS new_id"
        )
        return enforce_rules(assigned, [FITS_RECORDED_RANGE])

    def _entries(self, table_name: str) -> DataFrame:
        return self.read().where(col("table_name") == table_name)

    def _highest_id(self, table_name: str, existing_ids: DataFrame) -> DataFrame:
        used_ids = union_all(
            [existing_ids.toDF("end_id"), self._entries(table_name).select("end_id")]
        )
        return used_ids.selectExpr("coalesce(max(end_id), 0) AS start_id")


def _build_allocation_columns(
    table_name: str, owner: str, run_date: date
) -> dict[str, Column]:
    return {
        "table_name": lit(table_name),
        "owner": lit(owner),
        "run_date": lit(run_date),
    }
