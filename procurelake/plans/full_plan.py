"""The whole migration planned lazily, each stage as if the earlier ones loaded in full.

This is the read-only view of a migration: what each stage would add or change and which rules
the candidates break, without writing any table. The stage-level reports (next states, added keys,
constraint violations) are projections of it. Each stage's result is written once to the shared
checkpoint folder the first time it is needed, so later stages and reports read it back instead of
recomputing the stages before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.operators import migrate as M
from procurelake.operators.constraints import explode_violations
from procurelake.operators.records import header_rows, line_copies, typed_headers, typed_lines
from procurelake.schemas import BUSINESS_TABLES
from procurelake.session import materialize


STAGES = ("supplier", "orders", "lines")


@dataclass
class FullPlan:
    staging: DataFrame
    tables: dict[str, DataFrame]

    @classmethod
    def of(cls, staging: DataFrame, tables: dict[str, DataFrame]) -> FullPlan:
        return cls(staging, tables)

    @cached_property
    def headers(self) -> DataFrame:
        return materialize(typed_headers(header_rows(self.staging)), "plan-headers")

    @property
    def lines(self) -> DataFrame:
        """Typed line records, with their copies. They are stored only once their orders are resolved."""
        return typed_lines(line_copies(self.staging))

    @cached_property
    def floor(self) -> int:
        """Smallest arrival number of any header or line record."""
        return self.staging.where("order_ref <> ''").agg(F.min("_seq")).first()[0] or 0

    def _largest_id(self, table: str) -> int:
        return self.tables[table].agg(F.max(BUSINESS_TABLES[table][1])).first()[0] or 0

    # suppliers
    def supplier_groups(self) -> DataFrame:
        return self._groups

    @cached_property
    def _groups(self) -> DataFrame:
        return materialize(M.supplier_group_checks(M.supplier_groups(self.headers)), "plan-supplier-groups")

    def supplier_upsert(self) -> DataFrame:
        return self._upsert

    @cached_property
    def _upsert(self) -> DataFrame:
        upsert = M.supplier_upsert(self._groups, self.tables["supplier"], self._largest_id("supplier"), self.floor)
        return materialize(upsert, "plan-supplier-upsert")

    def supplier_next(self) -> DataFrame:
        return self.supplier_upsert().select(*self.tables["supplier"].columns)

    # orders
    def order_inserts(self) -> DataFrame:
        return self._order_inserts

    @cached_property
    def _order_inserts(self) -> DataFrame:
        new = M.new_orders(M.order_firsts(self.headers), self.tables["orders"])
        inserts = M.order_checks(M.order_inserts(new, self.supplier_next(), self._largest_id("orders"), self.floor))
        return materialize(inserts, "plan-order-inserts")

    def orders_next(self) -> DataFrame:
        cols = self.tables["orders"].columns
        return self.tables["orders"].unionByName(self.order_inserts().select(*cols))

    # lines
    def resolved_lines(self) -> DataFrame:
        return self._resolved

    @cached_property
    def _resolved(self) -> DataFrame:
        return materialize(M.resolve_lines(self.lines, self.orders_next()), "plan-lines-resolved")

    def line_inserts(self) -> DataFrame:
        return self._line_inserts

    @cached_property
    def _line_inserts(self) -> DataFrame:
        t = self.tables
        added = M.new_lines(self._resolved, t["order_line"], t["invoice_line"], t["invoice"])
        bases = {name: self._largest_id(name) for name in ("order_line", "invoice", "invoice_line")}
        return materialize(M.line_inserts(added, bases, self.floor), "plan-line-inserts")

    def order_line_next(self) -> DataFrame:
        return self.tables["order_line"].unionByName(M.order_line_rows(self.line_inserts()))

    def invoice_next(self) -> DataFrame:
        return self.tables["invoice"].unionByName(M.invoice_rows(self.line_inserts()))

    def invoice_line_next(self) -> DataFrame:
        return self.tables["invoice_line"].unionByName(M.invoice_line_rows(self.line_inserts()))

    # violations
    def stage_violations(self, stage: str) -> DataFrame:
        """The rules that one stage's candidates break: table_name, _seq, column_name, rule."""
        if stage == "supplier":
            return explode_violations(self.supplier_groups(), "supplier")
        if stage == "orders":
            return explode_violations(self.order_inserts(), "orders")
        left_out = M.left_out_checks(M.left_out_lines(self.resolved_lines()))
        return explode_violations(self.line_inserts(), F.col("v.table_name")).unionByName(
            explode_violations(left_out, F.col("v.table_name"))
        )

    def violations(self) -> DataFrame:
        first, *others = [self.stage_violations(stage) for stage in STAGES]
        for more in others:
            first = first.unionByName(more)
        return first

    def added_keys(self) -> DataFrame:
        """One row per added row: table_name, the record's _seq and the new id."""
        sup = self.supplier_upsert().where(F.col("change") == "insert")
        ins = self.line_inserts()
        invoiced = ins.where(F.col("invoice_reference").isNotNull())
        return (
            sup.select(F.lit("supplier").alias("table_name"), "_seq", F.col("supplier_id").alias("id"))
            .unionByName(self.order_inserts().select(F.lit("orders").alias("table_name"), "_seq", F.col("order_id").alias("id")))
            .unionByName(ins.select(F.lit("order_line").alias("table_name"), "_seq", F.col("order_line_id").alias("id")))
            .unionByName(invoiced.select(F.lit("invoice").alias("table_name"), "_seq", F.col("invoice_id").alias("id")))
            .unionByName(invoiced.select(F.lit("invoice_line").alias("table_name"), "_seq", F.col("invoice_line_id").alias("id")))
        )
