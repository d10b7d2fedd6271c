"""Row-level security and column masking, implemented as SQL UDFs on silver and gold tables.

Data is stored unmasked and policies are applied at query time. There are two limitations:

* Spark does not authenticate readers. The caller supplies the reader's groups, and anyone with
  direct file access can bypass the policies, so grant access to the restricted views only.
* Data is only pseudonymized. The user hash is unsalted to preserve joins and distinct counts,
  `row_hash` is not masked, and aggregates for older dates can be recomputed from silver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from clickmill.sources.warehouse import TableSpec, Warehouse, sql_name, sql_text
from clickmill.tables import DAILY_ACTIONS, SILVER_EVENTS, USER_SESSIONS

PRIVILEGED_GROUP = "senior_analysts"
ROW_FILTER = "rls_recent_date_filter"
FIRST_VISIBLE_DAY = "date_sub({today}, 2)"


@dataclass(frozen=True)
class Reader:
    """A reader's direct and inherited groups, and the query date (defaults to the current date)."""

    groups: tuple[str, ...] = ()
    today: date | None = None

    @property
    def groups_sql(self) -> str:
        """SQL expression for the `reader_groups` argument of the policy UDFs."""
        return f"CAST(array({', '.join(map(sql_text, self.groups))}) AS ARRAY<STRING>)"

    @property
    def today_sql(self) -> str:
        """SQL expression for the `today` argument of the row filter."""
        return f"DATE '{self.today.isoformat()}'" if self.today else "current_date()"


@dataclass(frozen=True)
class Mask:
    """A column mask for unprivileged readers: a UDF name and SQL template over string `{value}`."""

    function: str
    sql: str

    def apply(self, column: str) -> Column:
        """Return the masked column expression, for DataFrames that are not stored tables."""
        return expr(self.sql.format(value=column))


MASK_USER_ID = Mask("cls_mask_user_id", "'MASKED_' || sha2({value}, 256)")
MASK_EVENT_ID = Mask("cls_mask_event_id", "'REDACTED'")
MASK_URI = Mask("cls_mask_uri", "try_parse_url({value}, 'HOST') || '/***'")
EVENT_MASKS = {"user_id": MASK_USER_ID, "event_id": MASK_EVENT_ID, "uri": MASK_URI}


@dataclass(frozen=True)
class PolicyBinding:
    """A table's column masks and the date column used by its row filter, if any."""

    table: TableSpec
    masks: Mapping[str, Mask] = field(default_factory=dict)
    filtered_on: str | None = None


POLICY_BINDINGS = {
    binding.table.name: binding
    for binding in (
        PolicyBinding(SILVER_EVENTS, masks=EVENT_MASKS),
        PolicyBinding(USER_SESSIONS, masks={"user_id": MASK_USER_ID}),
        PolicyBinding(DAILY_ACTIONS, filtered_on="event_date"),
    )
}


def first_visible_day(today_sql: str) -> Column:
    """Return the earliest date visible to unprivileged readers; `today_sql` is a SQL expression."""
    return expr(FIRST_VISIBLE_DAY.format(today=today_sql))


class AccessPolicies:
    """Access policies for a warehouse. The UDFs can be registered in a separate namespace."""

    def __init__(
        self, warehouse: Warehouse, function_namespace: str | None = None
    ) -> None:
        self.warehouse = warehouse
        self.function_namespace = sql_name(function_namespace or warehouse.namespace)

    def register_functions(self) -> None:
        """Create or replace the four policy UDFs. The privileged group is exempt from each."""
        spark = self.warehouse.spark
        location = sql_text(f"{self.warehouse.location}/functions")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.function_namespace} LOCATION {location}"
        )
        is_privileged = f"array_contains(reader_groups, {sql_text(PRIVILEGED_GROUP)})"
        for mask in EVENT_MASKS.values():
            spark.sql(
                f"CREATE OR REPLACE FUNCTION {self._function(mask.function)}"
                "(value STRING, reader_groups ARRAY<STRING>) RETURNS STRING "
                f"RETURN if({is_privileged}, value, {mask.sql.format(value='value')})"
            )
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {self._function(ROW_FILTER)}"
            "(day DATE, reader_groups ARRAY<STRING>, today DATE DEFAULT current_date()) "
            "RETURNS BOOLEAN "
            f"RETURN ({is_privileged} OR day >= {FIRST_VISIBLE_DAY.format(today='today')}) IS TRUE"
        )

    def apply(self, *tables: TableSpec) -> None:
        """Register the UDFs and apply them to `tables` (by default, all tables with a policy).

        Creates a `<table>_restricted` view of each table for unprivileged readers. This is
        idempotent, and the views reflect later refreshes of the underlying tables.
        """
        self.register_functions()
        for table in tables or [binding.table for binding in POLICY_BINDINGS.values()]:
            view = self.warehouse.name_of(f"{table.name}_restricted")
            self.warehouse.create_view(view, table, self._select(table, Reader()))

    def read(self, table: TableSpec, reader: Reader) -> DataFrame:
        """Read a table with its policies applied for `reader`.

        Raises `PermissionError` if the table has no access policy.
        """
        return self.warehouse.spark.sql(self._select(table, reader))

    def mask_call(self, mask: Mask, column: str, reader: Reader) -> str:
        """Build the SQL expression that calls a registered mask UDF on a string column."""
        return f"{self._function(mask.function)}({column}, {reader.groups_sql})"

    def filter_call(self, column: str, reader: Reader) -> str:
        """Build the SQL expression that calls the registered row filter UDF on a date column."""
        return f"{self._function(ROW_FILTER)}({column}, {reader.groups_sql}, {reader.today_sql})"

    def _function(self, name: str) -> str:
        return f"{self.function_namespace}.{name}"

    def _select(self, table: TableSpec, reader: Reader) -> str:
        if table.name not in POLICY_BINDINGS:
            raise PermissionError(f"{table.name} has no access policy")
        binding = POLICY_BINDINGS[table.name]
        columns = {name: name for name in table.columns}
        for name, mask in binding.masks.items():
            columns[name] = f"{self.mask_call(mask, name, reader)} AS {name}"
        query = f"SELECT {', '.join(columns.values())} FROM {self.warehouse.name_of(table.name)}"
        if binding.filtered_on:
            query += f" WHERE {self.filter_call(binding.filtered_on, reader)}"
        return query
