"""Rules, bindings and their resolution into Column predicates.

A *binding* ties a rule to an entity, optionally a column and a text parameter.  Before any
data is read, each binding is resolved against the data's schema: the rule name must be known,
its column must exist, its parameter must be usable and a date pattern must be accepted by
Spark's parser.  A resolved binding (a :class:`Check`) carries the Column expressions that
decide, for one row, whether that row violates the rule.

Rule families:

* row rules decide on the row alone (null, empty string, date format, column length, custom);
* gated rules (expected value, minimum, maximum) also fail rows whose value is NULL, but only
  when at least one row of the table violates the rule; a binding's ``nulls`` can make NULL rows
  always fail or never;
* table rules are written by users and return the failing rows of the whole table;
* key rules (primary key, duplicate values) and the duplicate-records rule depend on how often
  a value or a whole row occurs in the table.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qualis.functions.text import as_text, col

log = logging.getLogger(__name__)

# The ten built-in rule names, exactly as they appear in the rule master's rule_name column.
NULL_CHECK = "null_check"
EMPTY_STRING_CHECK = "empty_string_check"
PRIMARY_KEY_CHECK = "primary_key_uniqueness_check"
DUPLICATE_RECORDS_CHECK = "duplicate_records_check"
DUPLICATE_VALUES_CHECK = "duplicate_values_check"
EXPECTED_VALUE_CHECK = "expected_value_check"
DATE_FORMAT_CHECK = "date_format_check"
MIN_VALUE_CHECK = "min_value_constraint_check"
MAX_VALUE_CHECK = "max_value_constraint_check"
COLUMN_LENGTH_CHECK = "column_length_check"

BUILTIN_RULES = (
    NULL_CHECK,
    EMPTY_STRING_CHECK,
    PRIMARY_KEY_CHECK,
    DUPLICATE_RECORDS_CHECK,
    DUPLICATE_VALUES_CHECK,
    EXPECTED_VALUE_CHECK,
    DATE_FORMAT_CHECK,
    MIN_VALUE_CHECK,
    MAX_VALUE_CHECK,
    COLUMN_LENGTH_CHECK,
)

ROW_RULES = (NULL_CHECK, EMPTY_STRING_CHECK, DATE_FORMAT_CHECK, COLUMN_LENGTH_CHECK)
GATED_RULES = (EXPECTED_VALUE_CHECK, MIN_VALUE_CHECK, MAX_VALUE_CHECK)
KEY_RULES = (PRIMARY_KEY_CHECK, DUPLICATE_VALUES_CHECK)
PARAMETER_RULES = (EXPECTED_VALUE_CHECK, DATE_FORMAT_CHECK, MIN_VALUE_CHECK, MAX_VALUE_CHECK,
                   COLUMN_LENGTH_CHECK)

# What expected value, minimum and maximum do with NULL rows: fail them when another row fails,
# always or never.
NULL_MODES = ON_FAILURE, FAIL, IGNORE = "on_failure", "fail", "ignore"

# Resolution outcomes, in the order they are tested.
OK = "ok"
UNKNOWN_RULE = "unknown_rule"
MISSING_COLUMN = "missing_column"
BAD_PARAMETER = "bad_parameter"
BAD_PATTERN = "bad_pattern"
RULE_ERROR = "rule_error"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)
_INTEGER_TEXT = re.compile(r"\s*[+-]?\d+\s*")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _INTEGRAL + _FRACTIONAL + (T.DecimalType,))


@dataclass(frozen=True)
class Binding:
    """One row of the bindings table, with the rule name joined from the rule master."""

    ep_id: int | None
    rule_id: int | None
    entity_id: int | None
    rule_name: str | None
    column_name: str | None = None
    parameter_value: str | None = None
    is_critical: str | None = None
    is_active: str | None = "Y"
    nulls: str = ON_FAILURE

    def __post_init__(self):
        if self.nulls not in NULL_MODES:
            raise ValueError(f"nulls must be one of {', '.join(NULL_MODES)}")

    @property
    def label(self) -> str:
        """Label written next to each failing record: ``'<column>':'<rule>'``."""
        return f"'{self.column_name if self.column_name is not None else 'None'}':'{self.rule_name}'"

    @property
    def critical(self) -> bool:
        return self.is_critical == "Y"


@dataclass(frozen=True)
class CustomRule:
    """A user rule: ``predicate(column, parameter)`` is true for each failing row.

    With ``whole_table`` it is called as ``predicate(data, column_name, parameter)`` instead and
    returns the failing rows of ``data``, columns unchanged.
    """

    name: str
    predicate: Callable[..., Column | DataFrame]
    needs_column: bool = True
    needs_parameter: bool = False
    whole_table: bool = False


@dataclass
class RuleRegistry:
    """Custom rules a suite may bind by name, next to the built-in ones."""

    rules: dict[str, CustomRule] = field(default_factory=dict)

    def register(self, name: str, needs_column: bool = True, needs_parameter: bool = False,
                 whole_table: bool = False):
        """Decorator registering a :class:`CustomRule` under ``name``."""
        if name in BUILTIN_RULES:
            raise ValueError(f"{name} is a built-in rule")

        def wrap(fn):
            self.rules[name] = CustomRule(name, fn, needs_column, needs_parameter, whole_table)
            return fn

        return wrap

    def knows(self, name: str | None) -> bool:
        return name in BUILTIN_RULES or name in self.rules


@dataclass
class Check:
    """A binding resolved against a schema.

    ``kind`` is ``row``, ``gated``, ``key``, ``records`` or ``table``.  For row rules ``fails`` is the
    failing-row predicate; for gated rules it is the violation predicate and ``nulls`` marks
    the rows that fail only when the rule has a violation.  For table rules ``rows`` gives the
    failing rows of the data.
    """

    binding: Binding
    status: str
    kind: str | None = None
    fails: Column | None = None
    nulls: Column | None = None
    key: str | None = None
    rows: Callable[[DataFrame], DataFrame] | None = None

    @property
    def ok(self) -> bool:
        return self.status == OK


def _number(text: str) -> Decimal | None:
    try:
        value = Decimal(text.strip())
    except (InvalidOperation, ValueError):
        return None
    return value if value.is_finite() else None


def _number_literal(value: Decimal, dtype: T.DataType) -> Column:
    """``value`` as a literal comparable with a column of ``dtype`` without rounding."""
    if isinstance(dtype, _FRACTIONAL):
        return F.lit(float(value))
    plain = format(value, "f")
    sign, digits, exponent = value.as_tuple()
    scale = max(0, -exponent)
    precision = max(len(plain.lstrip("-").replace(".", "").lstrip("0")), scale, 1)
    if precision > 38:
        return F.lit(float(value))
    return F.lit(plain).cast(T.DecimalType(precision, scale))


def _coalesce_false(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _gated(binding: Binding, violation: Column, null: Column) -> Check:
    violation = _coalesce_false(violation)
    if binding.nulls == ON_FAILURE:
        return Check(binding, OK, "gated", violation, null)
    return Check(binding, OK, "row", violation | null if binding.nulls == FAIL else violation)


def parsed_date(text: Column, pattern: str) -> Column:
    """``text`` as a date under a Spark datetime pattern, NULL where it does not fit.

    For a four-letter year the parser also takes a sign and more digits, which the pattern does not.
    """
    date = F.try_to_date(text, pattern)
    return F.when(F.year(date).between(0, 9999), date) if "yyyy" in pattern else date


def date_pattern_ok(spark: SparkSession, pattern: str, _cache: dict = {}) -> bool:
    """Whether Spark's datetime parser accepts ``pattern`` (one tiny query per pattern)."""
    key = (id(spark), pattern)
    if key not in _cache:
        try:
            spark.range(1).select(F.try_to_date(F.lit("2000-01-01"), pattern)).collect()
            _cache[key] = True
        except Exception:
            _cache[key] = False
    return _cache[key]


def resolve(
    binding: Binding,
    schema: T.StructType,
    spark: SparkSession | None = None,
    registry: RuleRegistry | None = None,
) -> Check:
    """Resolve ``binding`` against ``schema``; the first failing test sets the status."""
    registry = registry or RuleRegistry()
    name = binding.rule_name
    if not registry.knows(name):
        return Check(binding, UNKNOWN_RULE)
    custom = registry.rules.get(name)
    needs_column = custom.needs_column if custom else name != DUPLICATE_RECORDS_CHECK
    fields = {f.name: f.dataType for f in schema.fields}
    column = binding.column_name
    if needs_column and (column is None or column == "" or column not in fields):
        return Check(binding, MISSING_COLUMN)
    param = binding.parameter_value
    needs_param = custom.needs_parameter if custom else name in PARAMETER_RULES
    if needs_param and (param is None or param == ""):
        return Check(binding, BAD_PARAMETER)
    c = col(column) if needs_column else None
    dtype = fields.get(column)

    if custom and custom.whole_table:
        return Check(binding, OK, "table", rows=partial(
            custom.predicate, column_name=column, parameter=param))
    if custom:
        try:
            return Check(binding, OK, "row", _coalesce_false(custom.predicate(c, param)))
        except Exception as error:  # a faulty user rule must not end the other bindings
            log.error("rule %s of binding %s: %s", name, binding.ep_id, error)
            return Check(binding, RULE_ERROR)
    if name == NULL_CHECK:
        return Check(binding, OK, "row", c.isNull())
    if name == EMPTY_STRING_CHECK:
        text = c if isinstance(dtype, T.StringType) else as_text(c, dtype)
        return Check(binding, OK, "row", _coalesce_false(F.trim(text) == F.lit("")))
    if name == COLUMN_LENGTH_CHECK:
        if not _INTEGER_TEXT.fullmatch(param):
            return Check(binding, BAD_PARAMETER)
        text = c if isinstance(dtype, T.StringType) else as_text(c, dtype)
        return Check(binding, OK, "row", _coalesce_false(F.length(text) != F.lit(int(param))))
    if name == DATE_FORMAT_CHECK:
        if spark is not None and not date_pattern_ok(spark, param):
            return Check(binding, BAD_PATTERN)
        return Check(binding, OK, "row", parsed_date(c, param).isNull())
    if name in (MIN_VALUE_CHECK, MAX_VALUE_CHECK):
        if is_numeric(dtype):
            value = _number(param)
            if value is None:
                return Check(binding, BAD_PARAMETER)
            bound = _number_literal(value, dtype)
        elif isinstance(dtype, T.StringType):
            bound = F.lit(param)
        else:
            bound = F.lit(param).try_cast(dtype)
        violation = c < bound if name == MIN_VALUE_CHECK else c > bound
        return _gated(binding, violation, c.isNull())
    if name == EXPECTED_VALUE_CHECK:
        if isinstance(dtype, T.StringType):
            violation = c != F.lit(param)
        elif is_numeric(dtype):
            value = _number(param)
            violation = c.isNotNull() if value is None else c != _number_literal(value, dtype)
        else:
            violation = as_text(c, dtype) != F.lit(param)
        return _gated(binding, violation, c.isNull())
    if name in KEY_RULES:
        return Check(binding, OK, "key", key=column)
    return Check(binding, OK, "records")


def resolve_all(bindings, schema, spark=None, registry=None) -> list[Check]:
    return [resolve(b, schema, spark, registry) for b in bindings]
