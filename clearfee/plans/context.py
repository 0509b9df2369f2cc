"""Shared, lazily built pieces of the jobs over one landing area.

``Landing(spark, root)`` reads the tables of ``root`` and builds each pipeline
stage on first use: decoded lines, assembled records, typed fields, resolved
ranges, enriched and priced transactions.  Every stage is a lazy DataFrame, so
a job only runs what its result needs and Catalyst plans the whole chain at
once.  Row-count bounds of base tables (answered from Parquet footers) decide
which side tables may be broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.operators import enrich as E
from clearfee.operators import fees as FEES
from clearfee.operators import layout as LAYOUT
from clearfee.operators import ranges as RANGES
from clearfee.operators import records as REC
from clearfee.operators import rules as RULES
from clearfee.operators.files import attach_file_context, file_registry
from clearfee.session import configure, ensure_checkpoint_dir
from clearfee.sources import landing as LANDING
from clearfee.sources import masterdata as MD
from clearfee.sources.tables import read_table, row_bound

FILE_CONTEXT = ("brand_id", "file_type", "file_processing_date")

# Facts about tables, keyed by (kind, table, digest of the file listing).
_FACTS: dict[tuple[str, str, str], object] = {}


class Landing:
    """The tables of one landing area and the stages built from them."""

    def __init__(self, spark: SparkSession, root: str, signed_amounts: bool = False,
                 ignore_case: bool = False, fee_fx: str = FEES.FEE_FX_SOURCE_TO_FEE):
        """``signed_amounts`` applies the overpunch sign of zoned decimals;
        ``ignore_case`` matches list criteria regardless of the value's case;
        ``fee_fx`` picks the rate fee terms convert at.  All default to the
        established results, which existing fee figures were computed with."""
        self.spark = configure(spark)
        self.root = root
        self.signed_amounts = signed_amounts
        self.ignore_case = ignore_case
        self.fee_fx = fee_fx
        self._tables: dict[str, DataFrame] = {}

    # ------------------------------------------------------------ tables

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def with_table(self, name: str, content: DataFrame) -> Landing:
        """The same landing area with another content of one table."""
        other = Landing(self.spark, self.root, self.signed_amounts, self.ignore_case, self.fee_fx)
        other._tables = self._tables | {name: content}
        return other

    def fact(self, kind: str, table: str, compute: Callable[[], object]) -> object:
        """A fact about a table (such as a row count), computed once per
        exact set of the table's Parquet files.

        Parquet files are immutable once written, so a fact keyed by the
        table's file listing stays true until the listing changes; jobs over
        the same landing area then share it instead of re-running the count.
        """
        files = sorted(self.table(table).inputFiles())
        key = (kind, table, hashlib.sha1("\n".join(files).encode("utf-8")).hexdigest())
        if key not in _FACTS:
            _FACTS[key] = compute()
        return _FACTS[key]

    @cached_property
    def control_rows(self) -> int:
        return self.fact("rows", "file_control", lambda: row_bound(self.table("file_control")))

    @cached_property
    def range_rows(self) -> int:
        return self.fact("rows", "account_range", lambda: row_bound(self.table("account_range")))

    @cached_property
    def rule_rows(self) -> int:
        return self.fact("rows", "fee_rule", lambda: row_bound(self.table("fee_rule")))

    @cached_property
    def rate_rows(self) -> int:
        return self.fact("rows", "fx_rate", lambda: row_bound(self.table("fx_rate")))

    # ------------------------------------------------------------ files

    @cached_property
    def registry(self) -> DataFrame:
        return file_registry(self.table("file_control"))

    @cached_property
    def dates(self) -> DataFrame:
        """Distinct processing dates of registered files."""
        return self.table("file_control").select("file_processing_date").where(
            F.col("file_processing_date").isNotNull()).distinct()

    def with_file_context(self, df: DataFrame, columns=FILE_CONTEXT) -> DataFrame:
        return attach_file_context(df, self.table("file_control"), self.control_rows, columns)

    # ------------------------------------------------------------ lines and records

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct usable, width-normalised lines partitioned by (file, chunk)."""
        return LANDING.partitioned_lines(self.table("landing_line"))

    @cached_property
    def draft_records(self) -> DataFrame:
        return REC.assemble_draft_records(self.lines)

    @cached_property
    def _sms(self) -> tuple[DataFrame, DataFrame]:
        return REC.assemble_sms_records(self.lines)

    @property
    def sms_records(self) -> DataFrame:
        return self._sms[0]

    @property
    def sms_rejects(self) -> DataFrame:
        return self._sms[1]

    def keep_records(self) -> None:
        """Store the assembled drafts and messages, so that a job which reads them
        several times assembles them once."""
        ensure_checkpoint_dir(self.spark)
        self.draft_records = self.draft_records.checkpoint()
        self._sms = self.sms_records.checkpoint(), self.sms_rejects

    @cached_property
    def settlement_records(self) -> DataFrame:
        return REC.assemble_settlement_records(self.lines)

    # ------------------------------------------------------------ layout

    def layout(self, type_record: str) -> list[LAYOUT.Field]:
        # Read once per job and never shared: a layout can be replaced in place.
        key = f"layout:{type_record}"
        if key not in self.__dict__:
            self.__dict__[key] = LAYOUT.load_layout(self.table("field_layout"), type_record)
        return self.__dict__[key]

    @cached_property
    def settlement_layouts(self) -> dict[str, list[LAYOUT.Field]]:
        return {t: self.layout(f"vss_{t}") for t in REC.SETTLEMENT_TYPES}

    @cached_property
    def draft_extracted(self) -> DataFrame:
        return LAYOUT.extract_fields(self.draft_records, self.layout("draft"))

    @cached_property
    def sms_extracted(self) -> DataFrame:
        return LAYOUT.extract_fields(self.sms_records, self.layout("sms"))

    @cached_property
    def settlement_extracted(self) -> DataFrame:
        return LAYOUT.extract_settlement_fields(self.settlement_records, self.settlement_layouts)

    def typed(self, family: str) -> DataFrame:
        """Typed fields of a family with the file context columns."""
        key = f"typed:{family}"
        if key not in self.__dict__:
            extracted = self.draft_extracted if family == "draft" else self.sms_extracted
            with_ctx = self.with_file_context(extracted)
            self.__dict__[key] = LAYOUT.clean_fields(
                with_ctx, self.layout(family), F.col("file_processing_date"), keep=FILE_CONTEXT,
                signed=self.signed_amounts)
        return self.__dict__[key]

    def rejected_values(self, family: str) -> DataFrame:
        extracted = self.draft_extracted if family == "draft" else self.sms_extracted
        with_ctx = self.with_file_context(extracted, ("file_processing_date",))
        return LAYOUT.rejected_values(with_ctx, self.layout(family),
                                      F.col("file_processing_date"), family)

    # ------------------------------------------------------------ master data

    @cached_property
    def account_ranges(self) -> DataFrame:
        return MD.load_account_ranges(self.table("account_range"))

    @cached_property
    def range_periods(self) -> DataFrame:
        """Ranges with the periods in which they apply, stored once per content of the
        range table and shared by the session's jobs."""
        ensure_checkpoint_dir(self.spark)
        session = self.spark.sparkContext.applicationId
        return self.fact(f"periods of {session}", "account_range",
                         lambda: RANGES.range_periods(self.account_ranges).checkpoint())

    @property
    def resolved_ranges(self) -> DataFrame:
        return RANGES.ranges_on_dates(self.range_periods, self.dates, self.date_count)

    @cached_property
    def date_count(self) -> int:
        """Distinct processing dates (read from the small control table)."""
        return self.fact("dates", "file_control", lambda: self.dates.count())

    @cached_property
    def bucket_bound(self) -> int:
        """Rows of the range periods once they are dealt to key buckets."""
        return self.fact("buckets", "account_range",
                         lambda: RANGES.bucketed_ranges(self.range_periods).count())

    @cached_property
    def rates(self) -> DataFrame:
        return MD.load_exchange_rates(self.table("fx_rate"))

    @cached_property
    def rate_maps(self) -> DataFrame:
        return FEES.rate_maps(self.rates)

    @cached_property
    def client_bins(self) -> DataFrame:
        return MD.client_bin_arrays(self.table("client"))

    def rule_sets(self, family: str) -> DataFrame:
        key = f"rules:{family}"
        if key not in self.__dict__:
            self.__dict__[key] = RULES.rule_sets(self.table("fee_rule"), family)
        return self.__dict__[key]

    # ------------------------------------------------------------ enrichment

    def looked_up(self, family: str) -> DataFrame:
        key = f"lookups:{family}"
        if key not in self.__dict__:
            self.__dict__[key] = E.attach_lookups(
                self.typed(family), family, range_periods=self.range_periods,
                bucket_bound=self.bucket_bound, country=self.table("country"),
                currency=self.table("currency"), client_bins=self.client_bins)
        return self.__dict__[key]

    def calculated(self, family: str, names: list[str] | None = None,
                   keep_lookups: bool = False) -> DataFrame:
        """Typed fields plus calculated fields (all by default)."""
        out = E.with_calculated_fields(self.looked_up(family), family, names,
                                       transaction_type=self.table("transaction_type"))
        return out if keep_lookups else E.drop_lookups(out)

    def matched(self, family: str, dates: dict[str, str] | None = None) -> DataFrame:
        """Calculated records with the day's rates and their first matching rule."""
        return self.match(self.calculated(family), family, dates)

    def match(self, calculated: DataFrame, family: str, dates: dict[str, str] | None = None,
              keep_rules: bool = False) -> DataFrame:
        """Add the day's rates and the first matching rule to calculated records."""
        with_rates = FEES.attach_rates(calculated, self.rate_maps, self.rate_rows)
        return RULES.assign_fee_rule(with_rates, self.rule_sets(family), family, self.rule_rows,
                                     self.ignore_case, dates, keep_rules)

    def priced(self, family: str) -> DataFrame:
        """Typed, calculated and fee columns of every record of a family."""
        key = f"priced:{family}"
        if key not in self.__dict__:
            matched = self.matched(family)
            self.__dict__[key] = self.price(matched).drop("rates")
        return self.__dict__[key]

    def price(self, matched: DataFrame, rule: str = "matched_rule") -> DataFrame:
        """Add the fee columns of the rule in column ``rule``, which goes."""
        if self.fee_fx == FEES.FEE_FX_FEE_TO_SOURCE:
            matched = FEES.attach_fee_currency_rates(matched, self.rate_maps, self.rate_rows, rule)
        return FEES.price(matched, rule, self.fee_fx)
